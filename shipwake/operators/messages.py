"""Decoding the raw feed into messages, positions and static reports.

Every operator here parses each message once (into a variant), projects only
the fields its caller needs, and only then removes replayed copies by
``seq``.  Replays are byte-identical rows, so deduplicating after the narrow
projection gives the same result while shuffling far fewer bytes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwake.functions import json as J
from shipwake.functions.text import trim_spaces

SHIP_STATIC = "ShipStaticData"
POSITION_REPORT = "PositionReport"
CLASS_B_EXTENDED = "ExtendedClassBPositionReport"

_READABLE = "_readable"


def decode(feed: DataFrame) -> DataFrame:
    """Attach the parsed message (``_msg``) and its readability flag to every feed row.

    The variant comes out of a one-element ``explode``.  Catalyst pushes
    filters through projections by inlining them, which would re-parse the
    JSON once per field a filter reads; it cannot push a filter on a
    generator's output below the generator, so every message is parsed
    exactly once and filters still run before any shuffle.
    """
    J.accept_repeated_keys(feed.sparkSession)
    if J.MSG in feed.columns:
        # A feed stored already decoded (see shipwake.sources.decoded): no parse.
        if _READABLE in feed.columns:
            return feed
        return feed.withColumn(_READABLE, J.readable(F.col("msg_value"), F.col(J.MSG)))
    return (feed
            .withColumn(J.MSG, F.explode(F.array(J.parse_message(F.col("msg_value")))))
            .withColumn(_READABLE, J.readable(F.col("msg_value"), F.col(J.MSG))))


def unique_records(df: DataFrame) -> DataFrame:
    """Rows that share ``seq`` are replayed copies: keep one of each.

    Copies are identical in every column, so a plain ``distinct`` over the
    projected columns removes them; it plans as a hash aggregate with a
    map-side partial step, cheaper than keeping ``first`` values per seq.
    """
    return df.distinct()


def readable_messages(feed: DataFrame, columns: Mapping[str, Column], keep: tuple[str, ...] = ("seq",),
                      dedupe: bool = True) -> DataFrame:
    """Readable messages with the requested columns, one row per ``seq``.

    ``columns`` map output names to expressions over the parsed message
    (see :mod:`shipwake.functions.json`).  ``keep`` lists feed columns to carry.
    """
    decoded = decode(feed)
    projected = decoded.select(*keep, F.col(_READABLE), *[expr.alias(name) for name, expr in columns.items()])
    if dedupe:
        projected = unique_records(projected)
    return projected.filter(F.col(_READABLE)).drop(_READABLE)


def rejected_records(feed: DataFrame) -> DataFrame:
    """Feed records the bridge must skip, with the first failing check as ``reject_reason``."""
    decoded = decode(feed.select("seq", "msg_value", *[c for c in feed.columns if c in (J.MSG, _READABLE)]))
    reasons = decoded.select("seq", J.reject_reason(F.col("msg_value"), F.col(J.MSG)).alias("reject_reason"))
    return unique_records(reasons).filter(F.col("reject_reason").isNotNull())


def metadata(feed: DataFrame) -> DataFrame:
    """The common MetaData block of every readable message, read with the fixed partial schema."""
    return readable_messages(feed, {
        "message_type": J.message_type(),
        "MMSI": J.mmsi("int"),
        "MMSI_String": J.meta_as_written("MMSI_String"),
        "ShipName": J.meta("ShipName", "string"),
        "latitude": J.meta("latitude", "double"),
        "longitude": J.meta("longitude", "double"),
        "time_utc": J.meta("time_utc", "string"),
    })


def position_fields() -> dict[str, Column]:
    """Position of any message, from MetaData: 32-bit MMSI (null beyond), latitude, longitude."""
    return {
        "ShipMMSI": J.mmsi("int").cast("bigint"),
        "Latitude": J.meta("latitude", "double"),
        "Longitude": J.meta("longitude", "double"),
    }


def raw_positions(feed: DataFrame, keep: tuple[str, ...] = ("seq",), extra: Mapping[str, Column] | None = None,
                  dedupe: bool = True) -> DataFrame:
    """One position record per readable message of any type, before any null check."""
    columns = dict(position_fields())
    columns.update(extra or {})
    return readable_messages(feed, columns, keep=keep, dedupe=dedupe)


def position_records(feed: DataFrame, keep: tuple[str, ...] = ("seq", "batch_id"), dedupe: bool = True) -> DataFrame:
    """Position records that satisfy the wire contract: no null field; zeros and 91/181 stay."""
    return (raw_positions(feed, keep=keep, dedupe=dedupe)
            .filter(F.col("ShipMMSI").isNotNull() & F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()))


def with_record_key(positions: DataFrame) -> DataFrame:
    """Key position records by the MMSI as decimal text, so each ship's records stay in order."""
    return positions.withColumn("record_key", F.col("ShipMMSI").cast("string"))


def filter_message_types(messages: DataFrame, types: list[str] | None = None, column: str = "message_type") -> DataFrame:
    """Keep messages whose tag is one of ``types`` exactly (case matters); no list keeps all."""
    if types is None:
        return messages
    return messages.filter(F.col(column).isin(list(types)))


def route_message_type(messages: DataFrame, type_name: str, column: str = "message_type") -> DataFrame:
    """Keep exactly one message type, case-sensitively."""
    return messages.filter(F.col(column) == F.lit(type_name))


def static_reports(feed: DataFrame, keep: tuple[str, ...] = ("seq", "batch_id")) -> DataFrame:
    """Every ShipStaticData message flattened to identity, name and hull columns, nothing dropped."""
    t = SHIP_STATIC
    msgs = readable_messages(feed, {
        "message_type": J.message_type(),
        "MMSI": J.mmsi(),
        "ShipName": trim_spaces(J.meta("ShipName", "string")),
        "ImoNumber": J.body(t, "ImoNumber", "bigint"),
        "MaximumStaticDraught": J.body(t, "MaximumStaticDraught", "double"),
        "A": J.body(t, "Dimension.A", "double"),
        "B": J.body(t, "Dimension.B", "double"),
        "C": J.body(t, "Dimension.C", "double"),
        "D": J.body(t, "Dimension.D", "double"),
        "Type": J.body(t, "Type", "int"),
        "Destination": J.body(t, "Destination", "string"),
        "CallSign": J.body(t, "CallSign", "string"),
    }, keep=keep)
    return route_message_type(msgs, t).drop("message_type")


def position_reports(feed: DataFrame) -> DataFrame:
    """Class A PositionReport messages flattened to the 13-column debug report (coordinates from the body)."""
    t = POSITION_REPORT
    msgs = readable_messages(feed, {
        "message_type": J.message_type(),
        "MMSI": J.mmsi(),
        "ShipName": J.meta("ShipName", "string"),
        "UserID": J.body(t, "UserID", "bigint"),
        "Latitude": J.body(t, "Latitude", "double"),
        "Longitude": J.body(t, "Longitude", "double"),
        "SOG": J.body(t, "Sog", "double"),
        "Cog": J.body(t, "Cog", "double"),
        "NavigationalStatus": J.body(t, "NavigationalStatus", "int"),
        "PositionAccuracy": J.body(t, "PositionAccuracy", "boolean"),
        "time_utc": J.meta("time_utc", "string"),
        "RateOfTurn": J.body(t, "RateOfTurn", "int"),
        "TrueHeading": J.body(t, "TrueHeading", "int"),
    }, keep=("seq", "broker_time"))
    return (route_message_type(msgs, t)
            .select("seq", F.col("broker_time").alias("timestamp"), "MMSI", "ShipName", "UserID", "Latitude",
                    "Longitude", "SOG", "Cog", "NavigationalStatus", "PositionAccuracy", "time_utc",
                    "RateOfTurn", "TrueHeading"))


def first_n_reports(reports: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` reports that arrived first (a top-n by seq, not a sample)."""
    return reports.orderBy("seq").limit(n)


# A registry of message handlers: each turns one message type into a flat
# table from its tag and a projection of its body.  Users add their own with
# ``register_handler``.
_HANDLERS: dict[str, dict[str, tuple[str, str]]] = {}


def register_handler(type_name: str, fields: Mapping[str, tuple[str, str]]) -> None:
    """Register a message type: ``fields`` maps output column -> (body path, Spark type)."""
    _HANDLERS[type_name] = dict(fields)


def extract_message_type(feed: DataFrame, type_name: str, fields: Mapping[str, tuple[str, str]] | None = None,
                         keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Flatten one message type with a registered (or given) body projection."""
    spec = dict(fields) if fields is not None else _HANDLERS[type_name]
    columns = {"message_type": J.message_type()}
    columns.update({name: J.body(type_name, path, type_) for name, (path, type_) in spec.items()})
    return route_message_type(readable_messages(feed, columns, keep=keep), type_name).drop("message_type")


register_handler(CLASS_B_EXTENDED, {
    "UserID": ("UserID", "bigint"),
    "Name": ("Name", "string"),
    "Type": ("Type", "int"),
    "Latitude": ("Latitude", "double"),
    "Longitude": ("Longitude", "double"),
    "Sog": ("Sog", "double"),
    "Cog": ("Cog", "double"),
    "TrueHeading": ("TrueHeading", "int"),
    "A": ("Dimension.A", "int"),
    "B": ("Dimension.B", "int"),
    "C": ("Dimension.C", "int"),
    "D": ("Dimension.D", "int"),
})
