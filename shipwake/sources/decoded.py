"""The feed stored decoded: each message's parsed variant kept next to its bytes.

Parsing JSON is the main cost of every job over the feed.  Writing the feed
once with its parsed form (Spark's variant type, stored natively in
Parquet) lets every later job read fields straight from the variant: the
operators skip the parse when their input already has the ``_msg`` column.
The readability flag is stored too, so jobs that only need readable
messages never read the raw bytes back.  Large feeds should be partitioned
by ``batch_id`` (or a date) so jobs over recent batches prune folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.functions import json as J


def decode_feed(feed: DataFrame) -> DataFrame:
    """The feed's columns plus the parsed message and whether it is readable."""
    J.accept_repeated_keys(feed.sparkSession)
    parsed = feed.withColumn(J.MSG, J.parse_message(F.col("msg_value")))
    return parsed.withColumn("_readable", J.readable(F.col("msg_value"), F.col(J.MSG)))


def write_decoded_feed(feed: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = decode_feed(feed).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_decoded_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
