"""Tracks: consecutive fixes linked into legs, summaries, jumps and dead reckoning.

A single ship can send a large share of all messages, so ships are followed
through time buckets; see :mod:`shipwake.operators.sequences`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwake.functions import json as J
from shipwake.functions.geo import destination_point, haversine_km, knots, valid_coordinates
from shipwake.functions.timeparse import parse_event_time, seconds_between
from shipwake.operators.live import plottable, project_to_pixels
from shipwake.operators.messages import POSITION_REPORT, readable_messages, route_message_type
from shipwake.operators.sequences import by_hour, carry_forward, number_runs, pieces
from shipwake.session import materialize


def link_previous(df: DataFrame, key: str, order: list[str], bucket: Column, carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: the value in the previous row of ``key`` in ``order``.

    ``bucket`` must never decrease along ``order`` within a key.  No window
    partition holds more than one bucket of one key.  ``df`` is stored first, so what it is made from is read once.
    """
    linked = carry_forward(materialize(df), key, order, bucket, before={"_last": F.struct(*carry)})
    return linked.select(*df.columns, *[F.col(f"_last.{c}").alias(f"prev_{c}") for c in carry])


def fixes(feed: DataFrame, message_type: str | None = None) -> DataFrame:
    """Fixes with a usable MetaData position and a parseable event time, one per seq; of one message type if given."""
    kind = {"message_type": J.message_type()} if message_type else {}
    msgs = readable_messages(feed, kind | {
        "ShipMMSI": J.mmsi("int").cast("bigint"),
        "Latitude": J.meta("latitude", "double"),
        "Longitude": J.meta("longitude", "double"),
        "event_time": parse_event_time(J.meta("time_utc", "string")),
    })
    if message_type:
        msgs = route_message_type(msgs, message_type).drop("message_type")
    return msgs.filter(F.col("ShipMMSI").isNotNull() & F.col("event_time").isNotNull()
                       & valid_coordinates(F.col("Latitude"), F.col("Longitude")))


def legs(fix_rows: DataFrame, by_event_time: bool = True) -> DataFrame:
    """Link each fix to its ship's previous fix: by (event_time, seq), or by arrival (seq) only."""
    if by_event_time:
        order = ["event_time", "seq"]
        bucket = F.date_trunc("hour", F.col("event_time"))
    else:
        order = ["seq"]
        bucket = F.floor(F.col("seq") / F.lit(1 << 20))
    linked = link_previous(fix_rows, "ShipMMSI", order, bucket, ["seq", "event_time", "Latitude", "Longitude"])
    linked = linked.filter(F.col("prev_seq").isNotNull())
    return linked.select(
        "ShipMMSI",
        F.col("prev_seq").alias("from_seq"), F.col("seq").alias("to_seq"),
        F.col("prev_event_time").alias("from_time"), F.col("event_time").alias("to_time"),
        seconds_between(F.col("event_time"), F.col("prev_event_time")).alias("seconds"),
        haversine_km(F.col("prev_Latitude"), F.col("prev_Longitude"), F.col("Latitude"), F.col("Longitude"))
        .alias("distance_km"))


def map_tracks(fix_rows: DataFrame) -> DataFrame:
    """Each ship's path over the map: successive fixes on one pixel form a point, and points are numbered along the path."""
    plotted = project_to_pixels(plottable(fix_rows))
    aggregates = [F.min("event_time").alias("entered_at"), F.max("event_time").alias("left_at"), F.count(F.lit(1)).alias("n_fixes")]
    parts = pieces(plotted, "ShipMMSI", ["event_time", "seq"], by_hour(), ["x", "y"], aggregates)
    points = number_runs(parts, "ShipMMSI", ["x", "y"], "step").groupBy("ShipMMSI", "step", "x", "y").agg(
        F.min("entered_at").alias("entered_at"), F.max("left_at").alias("left_at"), F.sum("n_fixes").alias("n_fixes"))
    return points.select("ShipMMSI", "step", "x", "y", "entered_at", "left_at", "n_fixes")


def track_summary(fix_rows: DataFrame, leg_rows: DataFrame) -> DataFrame:
    """Per ship: fixes, time span, distance travelled and fastest leg in knots."""
    per_fix = fix_rows.groupBy("ShipMMSI").agg(
        F.count(F.lit(1)).alias("n_fixes"), F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"))
    per_leg = leg_rows.groupBy("ShipMMSI").agg(
        F.sum("distance_km").alias("total_km"),
        F.max(knots(F.col("distance_km"), F.col("seconds"))).alias("max_knots"))
    return (per_fix.join(per_leg, "ShipMMSI", "left")
            .select("ShipMMSI", "n_fixes", "first_time", "last_time",
                    F.coalesce("total_km", F.lit(0.0)).alias("total_km"), "max_knots"))


def speed_anomalies(leg_rows: DataFrame, limit_knots: float = 60.0, still_km: float = 0.5) -> DataFrame:
    """Legs faster than a ship can go, and jumps of more than ``still_km`` in no time."""
    k = knots(F.col("distance_km"), F.col("seconds"))
    flagged = leg_rows.withColumn("knots", k).filter(
        ((F.col("seconds") > 0) & (F.col("knots") > limit_knots))
        | ((F.col("seconds") == 0) & (F.col("distance_km") > still_km)))
    return flagged.select("ShipMMSI", "from_seq", "to_seq", "distance_km", "seconds", "knots")


def usable_position_reports(feed: DataFrame) -> DataFrame:
    """PositionReport messages with a known MMSI, valid body coordinates, speed and course."""
    t = POSITION_REPORT
    msgs = readable_messages(feed, {
        "message_type": J.message_type(),
        "MMSI": J.mmsi(),
        "Latitude": J.body(t, "Latitude", "double"),
        "Longitude": J.body(t, "Longitude", "double"),
        "Sog": J.body(t, "Sog", "double"),
        "Cog": J.body(t, "Cog", "double"),
        "time_utc": J.meta("time_utc", "string"),
    })
    return (route_message_type(msgs, t).drop("message_type")
            .filter(F.col("MMSI").isNotNull() & valid_coordinates(F.col("Latitude"), F.col("Longitude"))
                    & F.col("Sog").between(0.0, 102.2) & (F.col("Cog") >= 0.0) & (F.col("Cog") < 360.0)))


def forecast_positions(reports: DataFrame, minutes: float = 60.0) -> DataFrame:
    """Move each ship on from its latest usable report along a great circle."""
    latest = reports.groupBy("MMSI").agg(
        F.max("seq").alias("from_seq"),
        *[F.max_by(c, "seq").alias(c) for c in ("Latitude", "Longitude", "Sog", "Cog", "time_utc")])
    lat2, lon2 = destination_point(F.col("Latitude"), F.col("Longitude"), F.col("Sog"), F.col("Cog"), minutes)
    forecast_time = parse_event_time(F.col("time_utc")) + F.make_dt_interval(mins=F.lit(int(minutes)))
    return latest.select("MMSI", "from_seq", lat2.alias("Latitude"), lon2.alias("Longitude"),
                         forecast_time.alias("forecast_time"))
