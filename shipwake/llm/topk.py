"""Exact search for the vectors with the largest inner products, pruned by segment statistics.

A vector is summarised by the mean and the deviation of its segments.  For any
two vectors these bound the inner product from above (and so the distance from
below): within a segment of n values it is at most n times the product of the
means plus the product of the deviations.  A few long segments rule out most
candidates, more and shorter ones rule out most of the rest, and only the
survivors are compared value by value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Segments of a vector at each level, coarse to fine.
LEVELS = (4, 16)
#: Rows that meet in one task.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 16384
#: Queries that a task compares at once.
TOGETHER = 64
_LARGEST_EXACT = 1 << 52


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products bound those of the vectors from above."""
    width = vectors.shape[1]
    starts = np.unique(np.arange(min(segments, width)) * width // min(segments, width))
    lengths = np.diff(np.append(starts, width))
    means = np.add.reduceat(vectors, starts, axis=1) / lengths
    rest = vectors - np.repeat(means, lengths, axis=1)
    deviations = np.sqrt(np.add.reduceat(rest * rest, starts, axis=1))
    return np.hstack([means * np.sqrt(lengths), deviations])


def best_products(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of its ``k`` largest products; ties go to the smaller id.

    ``own`` holds the id that each query must not find.
    """
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if top < _LARGEST_EXACT else np.int64
    known, wanted = vectors.astype(kind), queries.astype(kind)
    levels = [(_summary(queries.astype(float), n), _summary(vectors.astype(float), n)) for n in LEVELS]
    found = []
    for start in range(0, len(queries), TOGETHER):
        here = slice(start, start + TOGETHER)
        left, at = ids != own[here, None], np.arange(len(ids))
        least = np.full((len(left), 1), -np.inf)
        for level, (of_queries, of_vectors) in enumerate(levels):
            bound = np.where(left, of_queries[here] @ of_vectors[at].T, -np.inf)
            if not level and len(ids) > k:
                # The k candidates with the best bounds set a score to beat.
                first = np.argpartition(-bound, k - 1, axis=1)[:, :k]
                scores = np.einsum("qkd,qd->qk", known[first], wanted[here])
                sure = np.take_along_axis(left, first, axis=1).all(axis=1)
                least[sure, 0] = scores[sure].min(axis=1) - 1e-9 * top
            left &= bound >= least
            some = left.any(axis=0)
            left, at = left[:, some], at[some]
        products = wanted[here] @ known[at].T
        for alive, scores in zip(left, products):
            some = np.flatnonzero(alive)
            if len(some) > k:
                some = some[scores[some] >= np.partition(scores[some], -k)[-k]]
            order = some[np.lexsort((ids[at[some]], -scores[some]))[:k]]
            found.append((ids[at[order]], scores[order].astype(np.int64)))
    return found


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "vector") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, for each row of ``queries``.

    Both hold an integer id and an array of integers.  Returns ``query_id``,
    ``rank`` from 1, the id and the ``score``; ties go to the smaller id.  A row
    with the query's own id is never its answer; vectors of other lengths, and
    rows whose id or vector is null, take no part.  Every query meets every
    vector, in blocks of fixed size, wherever the blocks lie.
    """

    def blocks(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("v"))
        rows = rows.filter("id IS NOT NULL AND size(v) > 0").withColumn("width", F.size("v"))
        n = -(-rows.count() // size) or 1
        return rows.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")), n

    asked, n_asked = blocks(queries, QUERY_BLOCK)
    known, n_known = blocks(vectors, CANDIDATE_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.select("id", "v", "width", F.col("own").alias("q"), every(n_known).alias("c"))
    known = known.select("id", "v", "width", every(n_asked).alias("q"), F.col("own").alias("c"))

    def meet(asked_rows: pa.Table, known_rows: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(3)]
        if asked_rows.num_rows and known_rows.num_rows:
            (own, wanted), (ids, rows) = ((t["id"].to_numpy(), _matrix(t["v"])) for t in (asked_rows, known_rows))
            for mine, (best, scores) in zip(own, best_products(wanted, own, rows, ids, k)):
                for column, values in zip(columns, (np.full(len(best), mine), best, scores)):
                    column.append(values)
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, columns))))

    tile = ["width", "q", "c"]
    best = asked.groupBy(tile).cogroup(known.groupBy(tile)).applyInArrow(
        lambda a, b: meet(a, b), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (best.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy().reshape(len(chunk), -1) for chunk in column.chunks if len(chunk)])
