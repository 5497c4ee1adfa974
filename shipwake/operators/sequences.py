"""Following each ship's rows in order, without a whole ship in one task.

A busy ship can send a large share of a feed.  Rows are therefore grouped by
ship and time bucket, and only a few rows per bucket are put in order across
buckets: what a bucket hands on to the next, or the stretches it consists of.
``bucket`` must never decrease along ``order`` within a ship.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def by_hour() -> Column:
    """A bucket for rows in order of event time."""
    return F.date_trunc("hour", F.col("event_time"))


def carry_forward(df: DataFrame, key: str, order: list[str], bucket: Column, latest: dict[str, Column] | None = None,
                  before: dict[str, Column] | None = None) -> DataFrame:
    """Add the last non-null value of some expressions along ``order``.

    ``latest`` counts the row itself, ``before`` only earlier rows.  ``df`` is
    read twice, so store it first if it is costly.
    """
    latest, before = latest or {}, before or {}
    values, rank = latest | before, F.struct(*order)
    keyed = df.withColumn("_bucket", bucket)
    ordered = Window.partitionBy(key, "_bucket").orderBy(*order)
    upto = {name: ordered.rowsBetween(Window.unboundedPreceding, 0 if name in latest else -1) for name in values}
    ends = keyed.groupBy(key, "_bucket").agg(*[F.max_by(v, F.when(v.isNotNull(), rank)).alias(f"_{n}") for n, v in values.items()])
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(key, "_bucket", *[F.last(f"_{n}", True).over(earlier).alias(f"_{n}") for n in values])
    local = keyed.select("*", *[F.last(v, True).over(upto[n]).alias(f"_own_{n}") for n, v in values.items()])
    # There is a row for each key and bucket, too many to send to every task of a long feed.
    return local.join(handed.hint("merge"), [key, "_bucket"]).select(
        *df.columns, *[F.coalesce(f"_own_{n}", f"_{n}").alias(n) for n in values])


def _new(same: list[str], ordered: Window) -> Column:
    """Whether a row begins a stretch: it is the first, or differs from the row before it."""
    return F.row_number().over(ordered).eqNullSafe(1) | reduce(
        lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(ordered)) for c in same])


def pieces(df: DataFrame, key: str, order: list[str], bucket: Column, same: list[str], aggregates: list[Column]) -> DataFrame:
    """Successive rows of a key and bucket that are equal in ``same`` become one row; ``_bucket`` and ``_piece`` order them."""
    ordered = Window.partitionBy(key, "_bucket").orderBy(*order)
    marked = df.withColumn("_bucket", bucket).withColumn("_new", _new(same, ordered).cast("int"))
    numbered = marked.withColumn("_piece", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_bucket", "_piece", *same).agg(*aggregates)


def number_runs(parts: DataFrame, key: str, same: list[str], run: str = "run") -> DataFrame:
    """Number each key's runs of successive pieces that are equal in ``same``: 1, 2, ..."""
    ordered = Window.partitionBy(key).orderBy("_bucket", "_piece")
    return parts.withColumn("_new", _new(same, ordered).cast("long")).withColumn(
        run, F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")
