"""Reading AIS JSON messages with Spark's variant type.

Each message is parsed once into a variant; fields are then read with
``try_variant_get``, which gives null for a missing member or a value that
does not fit the requested type (for example an MMSI beyond 32 bits).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MSG = "_msg"
_END = "end of message"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let objects that repeat a key be parsed (the last value counts) instead of called unreadable."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def message_text(value: Column) -> Column:
    """The message bytes as text (no validation)."""
    return value.cast("string")


def parse_message(value: Column) -> Column:
    """Parse message bytes into a variant; null when the text is not one complete JSON value.

    The parser stops after the first value of a text.  The message is therefore
    read as the first of two elements, and counts only if nothing comes between
    it and the second.  Both are read from the item of an array, as an expression that
    is used twice would parse the message twice.
    """
    parsed = F.array(F.try_parse_json(F.concat(F.lit("["), message_text(value), F.lit(f', "{_END}"]'))))
    complete = lambda both: F.try_variant_get(both, "$[1]", "string") == _END
    return F.transform(parsed, lambda both: F.when(complete(both), F.try_variant_get(both, "$[0]", "variant")))[0]


def tag_is_string(msg: Column) -> Column:
    """True when the top-level object has a ``MessageType`` member that is a JSON string."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get(msg, "$.MessageType", "variant")) == "STRING",
                      F.lit(False))


def readable(value: Column, msg: Column) -> Column:
    """A readable message: non-null, valid UTF-8, a JSON object with a string MessageType."""
    return F.coalesce(value.isNotNull() & F.is_valid_utf8(message_text(value)) & tag_is_string(msg), F.lit(False))


def reject_reason(value: Column, msg: Column) -> Column:
    """The first failing check of a feed record, or null when it is readable."""
    text = message_text(value)
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
            .when(tag_is_string(msg), F.lit(None).cast("string"))
            .when(msg.isNull() | ~F.schema_of_variant(msg).startswith("OBJECT"), F.lit("not_json"))
            .otherwise(F.lit("no_message_type")))


def field(path: str, type_name: str, msg: Column | None = None) -> Column:
    """A typed member of the parsed message, null when missing or of another type."""
    return F.try_variant_get(msg if msg is not None else F.col(MSG), path, type_name)


def message_type(msg: Column | None = None) -> Column:
    return field("$.MessageType", "string", msg)


def meta(name: str, type_name: str, msg: Column | None = None) -> Column:
    """A member of the common ``MetaData`` block (names are case-sensitive)."""
    return field(f"$.MetaData.{name}", type_name, msg)


def meta_as_written(name: str, value: Column | None = None) -> Column:
    """A member of ``MetaData`` as text; a number keeps the digits that it has in the message."""
    text = message_text(value if value is not None else F.col("msg_value"))
    digits = F.regexp_extract(text, rf'"MetaData"\s*:\s*\{{[^{{}}]*"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    number = F.schema_of_variant(meta(name, "variant")).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")
    return F.coalesce(F.when(number & (digits != ""), digits), meta(name, "string"))


def mmsi(type_name: str = "bigint", msg: Column | None = None) -> Column:
    """The sender's MMSI; null when missing, written as text or with a fraction, or too large for the type."""
    whole = F.schema_of_variant(meta("MMSI", "variant", msg)) == "BIGINT"
    return F.when(whole, meta("MMSI", type_name, msg))


def body(message_type_name: str, name: str, type_name: str, msg: Column | None = None) -> Column:
    """A member of the message body ``Message.<type>``."""
    return field(f"$.Message.{message_type_name}.{name}", type_name, msg)


def member_json(name: str, msg: Column | None = None) -> Column:
    """A top-level member rendered back to JSON text."""
    return F.to_json(F.try_variant_get(msg if msg is not None else F.col(MSG), f"$.{name}", "variant"))
