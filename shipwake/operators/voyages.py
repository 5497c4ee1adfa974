"""Voyages: silences in a ship's reporting and its stays in port.

Stays are runs of consecutive slow reports of one ship in event-time order.
Numbering the runs is a running count over the ship's reports; as with
trajectory links, it runs per (ship, time bucket) and each bucket adds the
count of the ship's earlier buckets from a table of one row per (ship,
bucket), so no task holds a whole ship.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwake.functions.geo import knots
from shipwake.functions.timeparse import seconds_between
from shipwake.operators.tracks import link_previous

STILL_KNOTS = 0.5


def reporting_gaps(leg_rows: DataFrame, min_minutes: float = 30.0) -> DataFrame:
    """Legs spanning more than ``min_minutes`` of silence, with how far the ship moved meanwhile."""
    gaps = leg_rows.filter(F.col("seconds") > min_minutes * 60)
    return gaps.select("ShipMMSI", "from_seq", "to_seq", F.col("from_time").alias("gap_start"),
                       F.col("to_time").alias("gap_end"), (F.col("seconds") / 60.0).alias("gap_minutes"),
                       "distance_km", knots(F.col("distance_km"), F.col("seconds")).alias("implied_knots"))


def running_count(df: DataFrame, key: str, order: list[str], bucket: Column, flag: str, out: str) -> DataFrame:
    """Running sum of a 0/1 ``flag`` per ``key`` in ``order``; ``bucket`` must not decrease along ``order``."""
    local_w = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_bucket", bucket).withColumn("_local", F.sum(F.col(flag)).over(local_w))
    totals = local.groupBy(key, "_bucket").agg(F.sum(F.col(flag)).alias("_bucket_total"))
    before_w = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bucket", F.coalesce(F.sum("_bucket_total").over(before_w), F.lit(0)).alias("_before"))
    return (local.join(offsets.hint("merge"), [key, "_bucket"])
            .withColumn(out, (F.col("_before") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_before"))


def port_calls(reports: DataFrame, min_minutes: float = 30.0, still_knots: float = STILL_KNOTS) -> DataFrame:
    """Stays of each ship: runs of reports under ``still_knots`` lasting at least ``min_minutes``.

    ``reports`` has MMSI, seq, event_time, Sog, Latitude, Longitude.  A stay
    runs from its first slow report to its last one before the ship moves
    again; its place is the mean of its reports.
    """
    bucket = F.date_trunc("hour", F.col("event_time"))
    slow = reports.withColumn("_slow", (F.col("Sog") < still_knots).cast("int"))
    linked = link_previous(slow, "MMSI", ["event_time", "seq"], bucket, ["_slow"])
    starts = linked.withColumn("_start", ((F.col("_slow") == 1) & F.coalesce(F.col("prev__slow") == 0, F.lit(True)))
                               .cast("int"))
    numbered = running_count(starts, "MMSI", ["event_time", "seq"], bucket, "_start", "stay")
    stays = numbered.filter(F.col("_slow") == 1).groupBy("MMSI", "stay").agg(
        F.min("event_time").alias("arrival"), F.max("event_time").alias("departure"),
        F.avg("Latitude").alias("Latitude"), F.avg("Longitude").alias("Longitude"),
        F.count(F.lit(1)).alias("n_reports"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    minutes = seconds_between(F.col("departure"), F.col("arrival")) / 60.0
    return (stays.withColumn("stay_minutes", minutes).filter(F.col("stay_minutes") >= min_minutes)
            .select("MMSI", "first_seq", "last_seq", "arrival", "departure", "stay_minutes", "Latitude", "Longitude",
                    "n_reports"))
