"""Ships that come close to each other, and ships that are about to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwake.functions.geo import KM_PER_NAUTICAL_MILE, destination_point
from shipwake.functions.timeparse import parse_event_time
from shipwake.operators.nearby import close_pairs
from shipwake.operators.sequences import by_hour, carry_forward
from shipwake.operators.voyages import STILL_KNOTS
from shipwake.session import materialize

#: Positions are compared every half minute, between fixes at most half an hour apart.
INSTANT_US, MOST_APART_US = 30_000_000, 1_800_000_000


def half_minute_positions(fix_rows: DataFrame) -> DataFrame:
    """Where each ship was at every full and half minute, on the straight way between its fixes."""
    before = F.struct(F.unix_micros("event_time").alias("us"), "Latitude", "Longitude")
    linked = carry_forward(materialize(fix_rows), "ShipMMSI", ["event_time", "seq"], by_hour(), before={"last": before})
    now, then = F.unix_micros("event_time"), F.col("last.us")
    first, end = F.ceil(then / INSTANT_US), F.ceil(now / INSTANT_US) - 1
    legs = linked.filter((now - then <= MOST_APART_US) & (first <= end)).withColumn("instant", F.explode(F.sequence(first, end)))
    share = (F.col("instant") * INSTANT_US - then) / (now - then)
    # The shorter way round, which may cross the date line.
    turn = F.pmod(F.col("Longitude") - F.col("last.Longitude") + 180.0, F.lit(360.0)) - 180.0
    return legs.select("ShipMMSI", "instant", (F.col("last.Latitude") + share * (F.col("Latitude") - F.col("last.Latitude"))).alias("Latitude"),
                       (F.col("last.Longitude") + share * turn).alias("Longitude"))


def encounters(fix_rows: DataFrame, limit_km: float = 0.5) -> DataFrame:
    """Unbroken times during which two ships were within ``limit_km`` of each other."""
    met = close_pairs(half_minute_positions(fix_rows), "instant", "ShipMMSI", limit_km)
    pair, hour = ["ShipMMSI_a", "ShipMMSI_b"], F.floor(F.col("instant") / 120)
    within = Window.partitionBy(*pair, "hour").orderBy("instant")
    # Instants in a row keep the same distance from their rank.
    parts = met.withColumn("hour", hour).withColumn("part", F.col("instant") - F.row_number().over(within)).groupBy(*pair, "hour", "part").agg(
        F.min("instant").alias("start"), F.max("instant").alias("end"), F.min("km").alias("km"))
    across = Window.partitionBy(*pair).orderBy("start")
    new = F.when(F.col("start") - F.lag("end").over(across) == 1, 0).otherwise(1)
    runs = parts.withColumn("new", new).withColumn("run", F.sum("new").over(across)).groupBy(*pair, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("km").alias("min_distance_km"))
    return runs.select(F.col("ShipMMSI_a").alias("mmsi_a"), F.col("ShipMMSI_b").alias("mmsi_b"),
                       F.timestamp_micros(F.col("start") * INSTANT_US).alias("start_time"),
                       F.timestamp_micros(F.col("end") * INSTANT_US).alias("end_time"), "min_distance_km")


def collision_risks(reports: DataFrame, minutes: int = 30, limit_km: float = KM_PER_NAUTICAL_MILE) -> DataFrame:
    """Pairs of ships that pass within ``limit_km`` in the coming ``minutes`` if they keep speed and course.

    ``reports`` are usable position reports.  Each ship goes on from its latest
    one, if that is at most half an hour older than the latest of all.
    Ships that both lie still are no risk to each other.
    """
    timed = reports.withColumn("event_time", parse_event_time(F.col("time_utc"))).filter("event_time IS NOT NULL")
    latest = materialize(timed.groupBy("MMSI").agg(F.max(F.struct("event_time", "seq", "Latitude", "Longitude", "Sog", "Cog")).alias("r"))
                         .select("MMSI", "r.*"))
    as_of = latest.agg(F.max(F.unix_micros("event_time"))).first()[0] or 0
    age = (F.lit(as_of) - F.unix_micros("event_time")) / 60_000_000
    ahead = latest.filter(age <= 30).withColumn("minute", F.explode(F.sequence(F.lit(0), F.lit(minutes))))
    lat, lon = destination_point(F.col("Latitude"), F.col("Longitude"), F.col("Sog"), F.col("Cog"), age + F.col("minute"))
    met = close_pairs(ahead.select("MMSI", "minute", lat.alias("Latitude"), lon.alias("Longitude")), "minute", "MMSI", limit_km)
    closest = met.groupBy("MMSI_a", "MMSI_b").agg(F.min(F.struct("km", "minute")).alias("at"))
    still = latest.filter(F.col("Sog") < STILL_KNOTS).select("MMSI")
    both = closest.join(still.select(F.col("MMSI").alias("MMSI_a"), F.lit(True).alias("a_still")), "MMSI_a", "left") \
        .join(still.select(F.col("MMSI").alias("MMSI_b"), F.lit(True).alias("b_still")), "MMSI_b", "left")
    return both.filter("a_still IS NULL OR b_still IS NULL").select(
        F.col("MMSI_a").alias("mmsi_a"), F.col("MMSI_b").alias("mmsi_b"), F.col("at.km").alias("closest_km"),
        F.timestamp_micros(F.lit(as_of) + F.col("at.minute") * 60_000_000).alias("closest_at"))
