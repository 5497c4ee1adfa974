"""Voyages: where ships stop, the ports that these stays reveal, and the trips between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwake.functions import json as J
from shipwake.functions.geo import haversine_km, valid_coordinates
from shipwake.functions.text import normalize_destination
from shipwake.functions.timeparse import parse_event_time, seconds_between
from shipwake.operators.messages import POSITION_REPORT, SHIP_STATIC, readable_messages
from shipwake.operators.nearby import group_places
from shipwake.operators.sequences import by_hour, carry_forward, number_runs, pieces
from shipwake.operators.voyages import STILL_KNOTS
from shipwake.session import materialize

ORDER = ["event_time", "seq"]
STAY_SECONDS = 1800
PORT_KM = 1.0


def sailing_fixes(feed: DataFrame) -> DataFrame:
    """Position reports with a known place, speed and time, each with the fix before it and what the ship said of itself last.

    ``destination`` and ``ship_type`` are what the ship's last static report up to
    the fix says; reports without one don't count.  ``last`` is null for a ship's first fix.
    """
    body = lambda name: J.body(POSITION_REPORT, name, "double")
    events = readable_messages(feed, {
        "kind": J.message_type(), "ShipMMSI": J.mmsi("int").cast("bigint"),
        "event_time": parse_event_time(J.meta("time_utc", "string")),
        "Latitude": body("Latitude"), "Longitude": body("Longitude"), "Sog": body("Sog"),
        "announced": normalize_destination(J.body(SHIP_STATIC, "Destination", "string")), "type": J.body(SHIP_STATIC, "Type", "int")})
    is_fix = ((F.col("kind") == POSITION_REPORT) & valid_coordinates(F.col("Latitude"), F.col("Longitude"))
              & (F.col("Sog") < 102.3) & ~F.isnan("Sog"))
    known = events.filter(F.col("ShipMMSI").isNotNull() & F.col("event_time").isNotNull()) \
        .withColumn("is_fix", F.coalesce(is_fix, F.lit(False))) \
        .withColumns({c: F.when(F.col("kind") == SHIP_STATIC, F.col(c)) for c in ("announced", "type")}) \
        .filter("is_fix OR announced IS NOT NULL OR type IS NOT NULL").drop("kind")
    fix = F.when(F.col("is_fix"), F.struct("event_time", "seq", "Latitude", "Longitude", "Sog"))
    followed = carry_forward(materialize(known), "ShipMMSI", ORDER, by_hour(), 
                             latest={"destination": F.col("announced"), "ship_type": F.col("type")}, before={"last": fix})
    return followed.filter("is_fix").drop("is_fix", "announced", "type")


def stays(fixes: DataFrame) -> DataFrame:
    """Runs of fixes under 0.5 knots that last half an hour or more.

    Returns ShipMMSI, and of the first and last fix: seq and event_time
    (``stay``, ``arrived``, ``left_seq``, ``left_at``); Latitude, Longitude and
    destination are those of the first, ``left_for`` and ship_type what the ship said by the last.
    """
    slow = fixes.withColumn("slow", F.col("Sog") < STILL_KNOTS)
    parts = pieces(slow, "ShipMMSI", ORDER, by_hour(), ["slow"], [
        F.min(F.struct(*ORDER, "Latitude", "Longitude", "destination")).alias("first"),
        F.max(F.struct(*ORDER, "destination", "ship_type")).alias("end")])
    runs = number_runs(parts, "ShipMMSI", ["slow"]).filter("slow").groupBy("ShipMMSI", "run").agg(
        F.min("first").alias("first"), F.max("end").alias("end"))
    return runs.filter(seconds_between(F.col("end.event_time"), F.col("first.event_time")) >= STAY_SECONDS).select(
        "ShipMMSI", F.col("first.seq").alias("stay"), F.col("first.event_time").alias("arrived"), F.col("end.seq").alias("left_seq"),
        F.col("end.event_time").alias("left_at"), "first.Latitude", "first.Longitude", "first.destination",
        F.col("end.destination").alias("left_for"), "end.ship_type")


def _leg_pieces(fixes: DataFrame) -> DataFrame:
    """Successive legs of an hour with the same destination, apart from legs at rest; ``lying`` marks those of a stay."""
    legs = fixes.filter("last IS NOT NULL").withColumns({
        "still": (F.col("Sog") < STILL_KNOTS) & (F.col("last.Sog") < STILL_KNOTS),
        "seconds": seconds_between(F.col("event_time"), F.col("last.event_time")),
        "km": haversine_km(F.col("last.Latitude"), F.col("last.Longitude"), F.col("Latitude"), F.col("Longitude"))})
    parts = pieces(legs, "ShipMMSI", ORDER, by_hour(), ["still", "destination"], [
        F.min(F.struct("last.event_time", "last.seq")).alias("from"), F.max(F.struct(*ORDER)).alias("to"),
        F.sum("km").alias("km"), F.sum("seconds").alias("seconds")])
    rest = Window.partitionBy("ShipMMSI", "rest")
    lasting = seconds_between(F.max("to.event_time").over(rest), F.min("from.event_time").over(rest))
    return number_runs(parts, "ShipMMSI", ["still"], "rest").withColumn("lying", F.col("still") & (lasting >= STAY_SECONDS))


def voyages(fixes: DataFrame) -> DataFrame:
    """Tracks split at stays and where the announced destination changes, with duration and distance."""
    runs = number_runs(_leg_pieces(fixes), "ShipMMSI", ["lying", "destination"]).filter("NOT lying")
    return runs.groupBy("ShipMMSI", "run", "destination").agg(
        F.min("from").alias("from"), F.max("to").alias("to"), F.sum("km").alias("distance_km")).select(
        "ShipMMSI", F.col("from.seq").alias("from_seq"), F.col("to.seq").alias("to_seq"), F.col("from.event_time").alias("from_time"),
        F.col("to.event_time").alias("to_time"), "destination",
        (seconds_between(F.col("to.event_time"), F.col("from.event_time")) / 3600).alias("hours"), "distance_km")


def with_ports(stay_rows: DataFrame) -> DataFrame:
    """Add the port of each stay, named by its smallest stay number: stays at most 1 km apart, or linked by others, share one."""
    grouped = materialize(group_places(stay_rows, PORT_KM, "_port"))
    return grouped.join(grouped.groupBy("_port").agg(F.min("stay").alias("port_id")), "_port").drop("_port")


def describe_ports(port_stays: DataFrame) -> DataFrame:
    """One row per port: place and number of stays, and its commonest announced name."""
    hours = seconds_between(F.col("left_at"), F.col("arrived")) / 3600
    ports = port_stays.groupBy("port_id").agg(
        F.min(F.struct("stay", "Latitude", "Longitude")).alias("first"), F.count(F.lit(1)).alias("n_stays"),
        F.avg(hours).alias("mean_hours"))
    ships = port_stays.select("port_id", "ShipMMSI").distinct().groupBy("port_id").agg(F.count(F.lit(1)).alias("n_ships"))
    names = port_stays.filter("destination IS NOT NULL").groupBy("port_id", "destination").count()
    named = names.groupBy("port_id").agg(F.min(F.struct((-F.col("count")).alias("n"), "destination")).alias("name"))
    return ports.join(ships, "port_id").join(named, "port_id", "left").select(
        "port_id", F.col("name.destination").alias("port_name"), F.col("first.Latitude").alias("latitude"),
        F.col("first.Longitude").alias("longitude"), "n_stays", "n_ships", "mean_hours")


def trips(fixes: DataFrame, port_stays: DataFrame) -> DataFrame:
    """From each stay to the ship's next one: ports, hours and km sailed."""
    following = Window.partitionBy("ShipMMSI").orderBy("arrived", "stay")
    ends = port_stays.select("ShipMMSI", "stay", F.col("port_id").alias("from_port"), F.lead("port_id").over(following).alias("to_port"),
                             (seconds_between(F.lead("arrived").over(following), F.col("left_at")) / 3600).alias("hours"),
                             F.row_number().over(following).alias("n")).filter("to_port IS NOT NULL")
    parts = _leg_pieces(fixes)
    ordered = Window.partitionBy("ShipMMSI").orderBy("_bucket", "_piece")
    begins = F.col("lying") & ~F.coalesce(F.lag("lying").over(ordered), F.lit(False))
    counted = parts.withColumn("_begins", begins.cast("int")).withColumn("n", F.sum("_begins").over(ordered))
    sailed = counted.filter("NOT lying").groupBy("ShipMMSI", "n").agg(F.sum("km").alias("km"))
    return ends.join(sailed, ["ShipMMSI", "n"], "left").select(
        "ShipMMSI", "stay", "from_port", "to_port", "hours", F.coalesce("km", F.lit(0.0)).alias("km"))


def departures(fixes: DataFrame, stay_rows: DataFrame) -> DataFrame:
    """Stays after which the ship was heard again, with its stays before and after (null: none, or still at sea)."""
    following = Window.partitionBy("ShipMMSI").orderBy("arrived", "stay")
    around = [step(c).over(following).alias(f"{name}_{c}") for name, step in (("next", F.lead), ("prior", F.lag))
              for c in stay_rows.columns if c != "ShipMMSI"]
    heard = fixes.groupBy("ShipMMSI").agg(F.max(F.struct(*ORDER)).alias("heard"))
    return stay_rows.select("*", *around).join(heard, "ShipMMSI").filter(F.struct(F.col("left_at"), F.col("left_seq")) < F.col("heard")).drop("heard")


def exact_median(df: DataFrame, keys: list[str], value: str, step: float, out: str) -> DataFrame:
    """The median of each group, without a whole group in one task.

    Values are counted in steps; only those of the step that holds the middle are put in order.
    """
    binned = df.select(*keys, value, F.floor(F.col(value) / step).alias("_step"))
    counts = binned.groupBy(*keys, "_step").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    middle = counts.select("*", F.sum("_n").over(group).alias("_all"), F.sum("_n").over(group.orderBy("_step")).alias("_upto")).filter(
        (F.col("_upto") >= F.floor((F.col("_all") + 1) / 2)) & (F.col("_upto") - F.col("_n") < F.floor((F.col("_all") + 2) / 2)))
    ranked = binned.join(middle, [*keys, "_step"]).withColumn(
        "_rank", F.col("_upto") - F.col("_n") + F.row_number().over(Window.partitionBy(*keys, "_step").orderBy(value)))
    return ranked.filter(F.col("_rank").isin(F.floor((F.col("_all") + 1) / 2), F.floor((F.col("_all") + 2) / 2))) \
        .groupBy(*keys).agg(F.avg(value).alias(out))


def port_flows(trip_rows: DataFrame) -> DataFrame:
    """Trips between each pair of ports: how many, by how many ships, how long in time and distance."""
    pair = ["from_port", "to_port"]
    totals = trip_rows.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_trips"), F.avg("km").alias("mean_km"))
    ships = trip_rows.select(*pair, "ShipMMSI").distinct().groupBy(*pair).agg(F.count(F.lit(1)).alias("n_ships"))
    return totals.join(ships, pair).join(exact_median(trip_rows, pair, "hours", 0.1, "median_hours"), pair).select(
        *pair, "n_trips", "n_ships", "median_hours", "mean_km")


def congestion(port_stays: DataFrame) -> DataFrame:
    """Hour by hour, how many ships arrive at and leave each port, and how many lie there at once.

    Each stay is put in the hours that it touches, so a port's busy years don't meet in one task.
    """
    next_hour = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    hourly = port_stays.withColumn("hour", F.explode(F.sequence(
        F.date_trunc("hour", "arrived"), F.date_trunc("hour", "left_at"), F.expr("INTERVAL 1 HOUR")))).withColumns({
            "begins": F.col("arrived") >= F.col("hour"), "ends": F.col("left_at") < next_hour,
            "since": F.greatest("arrived", "hour"), "until": F.least("left_at", next_hour)})
    keys = ["port_id", "hour"]
    totals = hourly.groupBy(*keys).agg(
        F.sum(F.col("begins").cast("long")).alias("arrivals"), F.sum(F.col("ends").cast("long")).alias("departures"),
        (F.sum(seconds_between(F.col("until"), F.col("since"))) / 3600).alias("ship_hours"))
    # A ship that leaves the moment another one arrives still lies there with it.
    change = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(0).alias("left"), F.lit(1).alias("by")),
                               F.struct(F.col("until").alias("at"), F.lit(1).alias("left"), F.lit(-1).alias("by"))))
    moments = Window.partitionBy(*keys).orderBy("at", "left").rowsBetween(Window.unboundedPreceding, 0)
    most = hourly.select(*keys, change.alias("c")).select(*keys, "c.*").withColumn("lying", F.sum("by").over(moments)) \
        .groupBy(*keys).agg(F.max("lying").alias("most_at_once"))
    return totals.join(most, keys).select(*keys, "arrivals", "departures", "most_at_once", "ship_hours")


def fleet_activity(fixes: DataFrame, categories: DataFrame) -> DataFrame:
    """Time in port and at sea per day and ship category, with subtotals named ``all``; ``categories`` has ShipMMSI and category."""
    hours = lambda lying: F.coalesce(F.sum(F.when(F.col("lying") == lying, F.col("seconds"))), F.lit(0.0)) / 3600
    per_ship = _leg_pieces(fixes).groupBy("ShipMMSI", F.date_format("_bucket", "yyyy-MM-dd").alias("day")).agg(
        hours(True).alias("port_hours"), hours(False).alias("sea_hours"),
        F.coalesce(F.sum(F.when(~F.col("lying"), F.col("km"))), F.lit(0.0)).alias("sea_km"))
    known = per_ship.join(categories, "ShipMMSI", "left").withColumn("category", F.coalesce("category", F.lit("unknown")))
    return known.cube("day", "category").agg(
        F.count_distinct("ShipMMSI").alias("n_ships"), *[F.sum(c).alias(c) for c in ("port_hours", "sea_hours", "sea_km")]).select(
        F.coalesce("day", F.lit("all")).alias("day"), F.coalesce("category", F.lit("all")).alias("category"),
        "n_ships", "port_hours", "sea_hours", "sea_km")
