"""What a ship that leaves port will do: how long it sails, and where it stops next.

Both models learn from the trips of ships that are not held out.  All they know
of a trip is what was known when the ship left.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.functions.category import CATEGORIES, ship_category
from shipwake.functions.geo import haversine_km
from shipwake.functions.timeparse import seconds_between
from shipwake.session import materialize

#: Ships whose number this divides take no part in training.
HELD_OUT = 5
#: Training ships are dealt into so many groups, and no trip is predicted by a model that saw its own ship.
GROUPS = 3
#: Ships often shorten a destination; its first letters tell ports apart.
NAME_LETTERS = 5

_FEATURES = ["km_ahead", "category", "stay_hours", "prior_km", "prior_hours", "prior_speed"]


def _known_at_departure(departures: DataFrame) -> DataFrame:
    sailed = haversine_km(F.col("prior_Latitude"), F.col("prior_Longitude"), F.col("Latitude"), F.col("Longitude"))
    hours = lambda later, earlier: seconds_between(F.col(later), F.col(earlier)) / 3600
    return departures.select(
        "*", (F.col("ShipMMSI") % HELD_OUT == 0).alias("held_out"), hours("next_arrived", "left_at").alias("actual_hours"),
        F.substring("left_for", 1, NAME_LETTERS).alias("name"), hours("left_at", "arrived").alias("stay_hours"),
        F.array_position(F.array(*map(F.lit, CATEGORIES)), ship_category(F.col("ship_type"))).cast("double").alias("category"),
        sailed.alias("prior_km"), hours("arrived", "prior_left_at").alias("prior_hours")).withColumn(
        "prior_speed", F.col("prior_km") / F.greatest("prior_hours", F.lit(0.1)))


def _named_places(trips: DataFrame) -> DataFrame:
    """Where ships that announce a name mostly stop next."""
    stops = trips.filter("name IS NOT NULL").groupBy(
        "name", F.round("next_Latitude", 1).alias("cell_lat"), F.round("next_Longitude", 1).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("next_Latitude").alias("lat"), F.avg("next_Longitude").alias("lon"))
    return stops.groupBy("name").agg(F.max(F.struct("n", "lat", "lon")).alias("place"))


def _sailing_hours(trips: DataFrame, rows: DataFrame) -> DataFrame:
    """Predict the hours at sea of ``rows`` from finished ``trips``: by a random forest, or 0 without any trip."""
    if trips.isEmpty():
        return rows.withColumn("predicted_hours", F.lit(0.0))
    places = materialize(_named_places(trips))
    ahead = haversine_km(F.col("Latitude"), F.col("Longitude"), F.col("place.lat"), F.col("place.lon"))
    located = lambda df: df.join(places, "name", "left").withColumn("km_ahead", ahead).fillna(-1.0, _FEATURES)
    forest = RandomForestRegressor(featuresCol="_features", labelCol="_log", predictionCol="_predicted", numTrees=40, maxDepth=7, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="_features"), forest]).fit(
        located(trips).withColumn("_log", F.log(F.col("actual_hours") + 0.01)))
    # Means of logarithms lie near the median, which keeps the absolute error small.
    return model.transform(located(rows)).withColumn("predicted_hours", F.greatest(F.exp("_predicted") - 0.01, F.lit(0.0)))


def predict_arrival_time(departures: DataFrame) -> DataFrame:
    """Hours from each departure to the ship's next stop."""
    group = F.when(F.col("held_out"), GROUPS).otherwise(F.pmod(F.xxhash64("ShipMMSI"), F.lit(GROUPS)))
    rows = materialize(_known_at_departure(departures).withColumn("group", group))
    trips = rows.filter("NOT held_out AND actual_hours IS NOT NULL")
    columns = ["ShipMMSI", F.col("left_seq").alias("from_seq"), F.col("left_at").alias("departed_at"), "actual_hours", "held_out", "predicted_hours"]
    parts = [_sailing_hours(trips.filter(F.col("group") != g), rows.filter(F.col("group") == g)).select(*columns) for g in range(GROUPS + 1)]
    predicted = parts[0]
    for part in parts[1:]:
        predicted = predicted.unionByName(part)
    return predicted


def predict_next_port(departures: DataFrame) -> DataFrame:
    """The port at which each ship stops next, by what followed the same circumstances before.

    Circumstances are tried from the most to the least special: the port
    together with the announced destination, the destination, the last two
    ports, and the port.  The one whose commonest outcome has the largest share of its trips counts; few
    trips weigh less.  Without any, ships go where most go.
    """
    rows = materialize(_known_at_departure(departures))
    trips = rows.filter("NOT held_out AND next_port_id IS NOT NULL")
    common = trips.groupBy("next_port_id").count().orderBy(F.desc("count"), "next_port_id").first()
    known, shares = rows, []
    for i, same in enumerate((["port_id", "name"], ["name"], ["prior_port_id", "port_id"], ["port_id"])):
        outcomes = trips.dropna(subset=same).groupBy(*same, "next_port_id").agg(F.count(F.lit(1)).alias("n"))
        best = outcomes.groupBy(*same).agg(F.max(F.struct("n", (-F.col("next_port_id")).alias("port"))).alias("most"), F.sum("n").alias("all"))
        share = F.struct((F.col("most.n") / (F.col("all") + 1)).alias("share"), F.lit(-i).alias("special"), (-F.col("most.port")).alias("port"))
        known = known.join(best.select(*same, share.alias(f"_{i}")), same, "left")
        shares.append(F.col(f"_{i}"))
    fallback = F.lit(common["next_port_id"]) if common else F.col("port_id")
    return known.select("ShipMMSI", F.col("left_seq").alias("from_seq"), F.col("left_at").alias("departed_at"), F.col("port_id").alias("from_port"),
                        F.col("next_port_id").alias("actual_port"), "held_out",
                        F.coalesce(F.array_max(F.array(*shares))["port"], fallback).alias("predicted_port"))
