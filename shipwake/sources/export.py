"""Exports of flat reports to JSON or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_reports(reports: DataFrame, path: str, fmt: str = "json") -> None:
    """Write reports as JSON lines or CSV with a header."""
    writer = reports.write
    if fmt == "json":
        writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    elif fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        raise ValueError(f"unknown format {fmt}")


def read_exported_reports(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
