"""The raw topic on Kafka: reading it and publishing to it.

These need the ``spark-sql-kafka`` package on the classpath.  Offline, the
same columns come from :mod:`shipwake.sources.replay`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def raw_stream_source(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest", min_partitions: int | None = None) -> DataFrame:
    """Subscribe to the raw topic, for :func:`shipwake.streaming.jobs.ingest_topic` to number and store."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"), F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))


def replay_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Read everything still retained, from the earliest offset, without committing consumer offsets."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load())


def publish_by_type(messages: DataFrame) -> DataFrame:
    """Key each message by its type tag, ready for a Kafka sink (key, value as binary)."""
    return messages.select(F.col("message_type").cast("binary").alias("key"), F.col("msg_value").alias("value"))


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Publish a stream of (key, value) records to a topic, with a checkpoint for restarts."""
    return (records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())
