"""Reading the project's Parquet tables from a folder.

Tables are read with explicit column lists where an operator needs only a
few columns, so that the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED = "ais_feed"
VOYAGE_FEED = "voyage_feed"
SHIP_REGISTER = "ship_register"
STORED_POSITIONS = "stored_positions"
MAP_PROBES = "map_probes"
WATCH_BOXES = "watch_boxes"
ARCHIVE_LINES = "archive_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """The raw message topic as a batch table (seq, batch_id, broker_time, msg_key, msg_value, ...).

    ``partitions`` deals the messages out anew, for feeds that were written as
    a few large row groups.
    """
    feed = read_table(spark, data_dir, FEED)
    return feed.repartition(partitions) if partitions else feed
