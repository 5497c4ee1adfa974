"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are compared exactly, in tiles, with exclusive-or and bit counts.
Two rules keep tiles apart that cannot hold a pair:

* fingerprints that differ in at most ``radius`` bits agree on ``SHARED`` of
  ``radius + SHARED`` parts of their bits, so only those that agree on some
  such choice of parts share a tile;
* within a tile, rows are ordered by population count, and rows whose counts
  differ beyond the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.llm.bpe import with_column
from shipwake.llm.blocks import partitions_of
from shipwake.llm.components import connected_components
from shipwake.llm.textscan import find_words, joined_words, runs, text_buffers
from shipwake.session import materialize

#: Parts of the bits that near fingerprints must share; more make smaller tiles, but more of them.
SHARED = 2
#: Fingerprints in a tile; a larger group is compared as pairs of tiles.
TILE = 4096
#: Pairs that are compared at once.
PAIRS = 1 << 21


def _fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int, seed: int) -> np.ndarray:
    """The fingerprints of one run of lower-case texts."""
    words = find_words(data, offsets)
    spaced, at = text_buffers(joined_words(data, offsets, words, np.ones(len(words.start), bool)))
    words = find_words(spaced, at)
    # A text of fewer words is one shingle.
    length = np.minimum(shingle, words.count)[words.doc]
    first = np.flatnonzero(words.index + length <= words.count[words.doc])
    stop = words.end[first + length[first] - 1]
    text = spaced.tobytes()
    hashes = np.array([xxhash.xxh64_intdigest(text[a:b], seed) for a, b in
                       zip(words.start[first].tolist(), stop.tolist())], np.uint64)
    result = np.zeros(len(offsets) - 1, np.uint64)
    count = np.bincount(words.doc[first], minlength=len(result))
    filled = np.flatnonzero(count)
    if len(filled):
        starts = (np.cumsum(count) - count)[filled]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int64), starts)
            result[filled] |= (2 * ones > count[filled]).astype(np.uint64) << np.uint64(bit)
    return result


def add_fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42, text_column: str = "text") -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of each whole text as a signed integer.

    A-Z are lower-cased; the shingles are runs of ``shingle`` words, repeats
    included, hashed by XXH64.  A text without words, or null, gets zero.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.arange(256, dtype=np.uint8)
        upper[65:91] += 32
        for batch in batches:
            data, offsets = text_buffers(batch[text_column])
            found = [_fingerprints(upper[d], o, shingle, seed) for _, _, d, o in runs(data, offsets)]
            column = pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "fingerprint"])

    return with_column(docs, "fingerprint", "long", add)


def _masks(radius: int) -> list[int]:
    """The bits of each choice of ``SHARED`` parts, as signed integers."""
    parts = radius + SHARED
    cuts = [64 * i // parts for i in range(parts + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(bits, SHARED))]


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the rows of linked pairs, and all rows linked to them before, their smallest label."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_ = low != high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(labels, high, low)
        while (shorter := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = shorter


def _near(tile: np.ndarray, own: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, in each tile, all fingerprints with a chain of near ones between them.

    ``own`` is -1, or tells the two halves of a pair of tiles apart, whose
    inner pairs belong to other tiles.
    """
    count = np.bitwise_count(prints).astype(np.int64)
    order = np.lexsort((count, tile))
    tile, own, prints, count = tile[order], own[order], prints[order], count[order]
    place = np.cumsum(np.append(0, tile[1:] != tile[:-1])) * 128 + count
    # The rows of a tile that follow a row, up to those with too many bits set.
    ahead = np.searchsorted(place, place + radius, "right") - np.arange(len(place)) - 1
    labels, first = np.arange(len(prints)), 0
    total = np.cumsum(ahead)
    while first < len(prints):
        done = total[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(total, done + PAIRS, "right")))
        n = ahead[first:end]
        a = np.repeat(np.arange(first, end), n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        near = np.bitwise_count(prints[a] ^ prints[b]) <= radius
        near &= (own[a] < 0) | (own[a] != own[b])
        _join(labels, a[near], b[near])
        first = end
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return prints[linked], prints[labels[linked]]


def near_fingerprints(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``radius`` bits of each other.

    Chains stay connected, but not every near pair is returned.
    """
    groups = 4 * partitions_of(prints)
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(_masks(radius))))
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    sizes = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).filter("n > 1")
    sized = keyed.join(sizes, ["choice", "bits"]).withColumn("tiles", F.ceil(F.col("n") / TILE).cast("int"))
    sized = sized.withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
    paired = sized.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tile = F.xxhash64("choice", "bits", F.least("own", "other"), F.greatest("own", "other"))
    inner = F.expr("tiles = 1 OR own = other")
    tiled = paired.select("fingerprint", tile.alias("tile"), F.when(inner, -1).otherwise(F.col("own")).alias("own"))

    def compare(table: pa.Table) -> pa.Table:
        a, b = _near(table["tile"].to_numpy(), table["own"].to_numpy(),
                     table["fingerprint"].to_numpy().view(np.uint64), radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (tiled.groupBy(F.pmod("tile", F.lit(groups)).alias("_group"))
            .applyInArrow(lambda table: compare(table), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, seed: int = 42,
                          text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per document: the id, ``fingerprint`` (signed) and
    ``component_id``, the smallest id in its group.  Texts without words share
    the fingerprint zero, and are linked like any other.  Null ids are never a
    group's id unless it has no other.
    """
    marked = materialize(add_fingerprints(docs.select(id_column, text_column), shingle, seed, text_column).drop(text_column))
    prints = marked.groupBy("fingerprint").agg(F.min(id_column).alias("least"))
    roots = connected_components(near_fingerprints(prints.select("fingerprint"), radius))
    rooted = (prints.join(roots, prints.fingerprint == roots.node, "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, seed: int = 42,
                         text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents without an id stay, and so do all rows that bear the id of a kept one.
    """
    groups = near_duplicate_groups(docs, shingle, radius, seed, text_column, id_column)
    return docs.join(groups.filter(F.col(id_column) != F.col("component_id")).select(id_column), id_column, "left_anti")
