"""Finding what distant parts of a corpus share, by exchanging hashes between blocks.

Documents are dealt into blocks.  A block asks about its distinct hashes; each
question goes to the bucket that owns that range of hash values, and the
bucket, which sees the questions of all blocks, sends one byte back for each.
Questions and answers keep the order of the sorted hashes, so neither needs to
name a document or a position.  A hash that fills a third of the corpus is
asked about once per block, never once per row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.llm.textscan import repeated

QUESTIONS = "_block int, _step int, _bucket int, asked binary"
ANSWERS = "_block int, _step int, _bucket int, flags binary"
_LAST = (1 << 63) - 1


def partitions_of(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deal_by_order(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add ``_order`` (the id; null counts as last) and ``_block``, whose numbers rise with the id.

    Equal ids share a block.  There are as many blocks as shuffle partitions, so
    the shuffle setting that fits the corpus also bounds the size of a block.
    """
    blocks = partitions_of(docs)
    known = docs.filter(F.col(id_column).isNotNull())
    steps = [i / blocks for i in range(1, blocks)]
    bounds = np.unique(np.array(steps and known.approxQuantile(id_column, steps, 0.25 / blocks), np.float64))

    @F.pandas_udf("int")
    def block_of(order: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, order.to_numpy(np.float64), "right"), dtype="int32")

    ordered = docs.withColumn("_order", F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)))
    return ordered.withColumn("_block", block_of("_order"))


def questions(block: int, step: int, keys: np.ndarray, buckets: int, records: np.ndarray | None = None) -> pa.Table:
    """One row for each bucket that owns some of the sorted ``keys``.

    ``records`` are sent in place of the keys where a bucket must know more.
    Keys that agree in their upper half go to the same bucket.
    """
    records = keys if records is None else records
    low = [((b << 32) // buckets) << 32 for b in range(1, buckets)]
    cuts = [0, *np.searchsorted(keys, np.array(low, np.uint64)).tolist(), len(keys)]
    filled = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
    return pa.table({
        "_block": pa.array([block] * len(filled), pa.int32()), "_step": pa.array([step] * len(filled), pa.int32()),
        "_bucket": pa.array(filled, pa.int32()),
        "asked": pa.array([records[cuts[b]:cuts[b + 1]].tobytes() for b in filled], pa.binary())})


def answer(asked: DataFrame, judge: Callable[[np.ndarray, np.ndarray], np.ndarray],
           record: np.dtype | type = np.uint64) -> DataFrame:
    """Answer the questions of all blocks.

    ``judge`` gets all records that a bucket was asked about and the blocks
    that asked, and returns one value for each.
    """

    def reply(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part, record) for part in table["asked"].to_pylist()]
        lengths = np.array([len(part) for part in parts])
        found = judge(np.concatenate(parts), np.repeat(table["_block"].to_numpy(), lengths))
        ends = np.cumsum(lengths)
        flags = [found[end - n:end].tobytes() for end, n in zip(ends, lengths)]
        return table.drop_columns(["asked"]).append_column("flags", pa.array(flags, pa.binary()))

    return asked.groupBy("_bucket").applyInArrow(reply, ANSWERS)


def answers(replies: pa.Table, step: int, kind: type = np.uint8) -> np.ndarray:
    """What came back, in the order of the sorted keys of that step."""
    rows = sorted((b, f) for s, b, f in zip(*(replies[c].to_pylist() for c in ("_step", "_bucket", "flags"))) if s == step)
    return np.frombuffer(b"".join(f for _, f in rows), kind)


def asked_elsewhere(keys: np.ndarray, block: np.ndarray) -> np.ndarray:
    """1 for the keys that two or more blocks asked about."""
    return repeated(keys).astype(np.uint8)
