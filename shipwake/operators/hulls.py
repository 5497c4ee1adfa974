"""Telling apart the ships that transmit under one shared or false identity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.functions.geo import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE, haversine_km
from shipwake.operators.sequences import by_hour, carry_forward
from shipwake.session import materialize

#: How far a ship can be from its last fix: this far, and the way at this speed.
SLACK_KM, TOP_KNOTS = 0.5, 60.0
_KM_PER_US = TOP_KNOTS * KM_PER_NAUTICAL_MILE / 3_600_000_000


def _km(a: tuple, lat: float, lon: float) -> float:
    phi, other = math.radians(a[1]), math.radians(lat)
    h = math.sin(math.radians(lat - a[1]) / 2) ** 2 + math.cos(phi) * math.cos(other) * math.sin(math.radians(lon - a[2]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(h))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal a partition's fixes, in order, to the tracks of their ship; only the last fix of each track is kept."""
    ship, tracks = None, []
    for batch in batches:
        numbers = []
        for mmsi, us, lat, lon in zip(*(batch.column(c).to_pylist() for c in ("ShipMMSI", "us", "Latitude", "Longitude"))):
            if mmsi != ship:
                ship, tracks = mmsi, []
            reach = [(km, i) for i, last in enumerate(tracks) if (km := _km(last, lat, lon)) <= SLACK_KM + (us - last[0]) * _KM_PER_US]
            track = min(reach)[1] if reach else len(tracks)
            tracks[track:track + 1] = [(us, lat, lon)]
            numbers.append(track + 1)
        yield pa.RecordBatch.from_arrays([batch.column("seq"), pa.array(numbers, pa.int64())], ["seq", "track_no"])


def separate_tracks(fixes: DataFrame) -> DataFrame:
    """Number the tracks of each ShipMMSI, so that every track can be that of one hull.

    A fix joins the nearest track that it can continue, or starts a new one.
    Where each of a ship's fixes can continue from the one before, there is one
    track; that is seen without bringing the ship's fixes together.  Only
    those from a ship's first impossible leg on are followed one after another, a batch at a time.
    """
    before = F.struct("event_time", "Latitude", "Longitude")
    linked = materialize(carry_forward(materialize(fixes), "ShipMMSI", ["event_time", "seq"], by_hour(), before={"last": before}))
    km = haversine_km(F.col("last.Latitude"), F.col("last.Longitude"), F.col("Latitude"), F.col("Longitude"))
    passed = F.unix_micros("event_time") - F.unix_micros("last.event_time")
    # Close to the limit a ship is followed too, as the last digits of a distance depend on who computes it.
    jumps = linked.filter(km > (SLACK_KM + passed * _KM_PER_US) * (1 - 1e-9)).groupBy("ShipMMSI").agg(
        F.min(F.struct("event_time", "seq")).alias("jump"), F.min_by("last", F.struct("event_time", "seq")).alias("from"))
    placed = linked.join(jumps, "ShipMMSI", "left")
    one = placed.filter(F.col("jump").isNull() | (F.struct("event_time", "seq") < F.col("jump"))).withColumn("track_no", F.lit(1).cast("long"))
    rest = placed.filter(F.struct("event_time", "seq") >= F.col("jump"))
    # The last fix before the jump, where the first track stands, comes first; it has no number of its own.
    start = jumps.select("ShipMMSI", F.lit(None).cast("long").alias("seq"), F.col("from.event_time").alias("event_time"),
                         F.col("from.Latitude").alias("Latitude"), F.col("from.Longitude").alias("Longitude"))
    columns = ["ShipMMSI", "seq", F.unix_micros("event_time").alias("us"), "Latitude", "Longitude"]
    ordered = start.select(*columns, F.lit(0).alias("_n")).unionByName(rest.select(*columns, F.lit(1).alias("_n"))) \
        .repartition("ShipMMSI").sortWithinPartitions("ShipMMSI", "_n", "us", "seq")
    numbers = ordered.mapInArrow(_follow, "seq long, track_no long").filter("seq IS NOT NULL")
    out = ["seq", "ShipMMSI", "track_no", "event_time", "Latitude", "Longitude"]
    return one.select(*out).unionByName(rest.join(numbers, "seq").select(*out))
