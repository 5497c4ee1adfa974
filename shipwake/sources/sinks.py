"""Record and table sinks: ship and position records to files, and the two tables over JDBC.

Records go to Parquet by default, or Avro, which the topics carry; Avro
needs Spark's Avro module, loaded here by its class name when the short
name is not registered.  The ships and positions tables can be appended to
a database over JDBC in batches, as the table connectors do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"
TABLE_WRITE_BATCH = 500


def _format(fmt: str) -> str:
    return AVRO_CLASS if fmt == "avro" else fmt


def write_records(records: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write records as Parquet, Avro or JSON to ``path``, which must be new."""
    writer = records.write.format(_format(fmt))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_records(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    reader = spark.read.format(_format(fmt))
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = TABLE_WRITE_BATCH) -> None:
    """Insert rows into a database table in batches (an insert, never an upsert)."""
    options = dict(properties or {})
    options.setdefault("batchsize", str(batch_size))
    rows.write.mode("append").jdbc(url, table, properties=options)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
