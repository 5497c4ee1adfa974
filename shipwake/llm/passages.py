"""Removing long word passages that a corpus holds more than once.

Every window of ``window`` words whose word sequence also starts anywhere else
is repeated, and the words it covers go.  Hashing every window of the corpus
would move more data than the corpus itself, so anchors come first: short
windows that start at word positions whose remainder modulo ``PERIOD`` lies in
a difference cover.  For any two positions some shift below ``PERIOD`` takes
both into the cover, so two equal long windows always hold an equal anchor at
the same place.  Only windows around anchors that occur twice are extended to
their full length and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipwake.llm import blocks
from shipwake.llm.textscan import (Rolling, covered, distinct, duplicates, find_words, is_in, joined_words,
                                   kept_bytes, runs, sums_by_text, text_buffers)

#: Every difference modulo 21 is a difference of two of these remainders.
PERIOD, COVER = 21, (0, 1, 6, 8, 18)

_IN_COVER = np.isin(np.arange(PERIOD), COVER)


class _Run:
    """Word windows of one run of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self.data, self.offsets, self.window = data, offsets, window
        self.words = find_words(data, offsets)
        self.left = self.words.count[self.words.doc] - self.words.index
        self.hashes = Rolling(Rolling.of_bytes(data).hash(self.words.start, self.words.end))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors."""
        length = self.window - PERIOD + 1
        at = np.flatnonzero(_IN_COVER[self.words.index % PERIOD] & (self.left >= length))
        return at, self.hashes.hash(at, at + length)

    def without(self, gone: np.ndarray) -> pa.Array:
        """The texts as they were, less the marked words and the white space between them."""
        start, end, doc = (part[gone] for part in (self.words.start, self.words.end, self.words.doc))
        at = np.flatnonzero(gone)
        follows = np.flatnonzero((at[1:] == at[:-1] + 1) & (doc[1:] == doc[:-1])) + 1
        start[follows] = end[follows - 1]
        return kept_bytes(self.data, self.offsets, ~covered(start, end - start, len(self.data)))

    def around(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the full windows that hold one of the anchors."""
        first = anchors - np.minimum(self.words.index[anchors], PERIOD - 1)
        near = covered(first, anchors - first + 1, len(self.left))
        at = np.flatnonzero(near & (self.left >= self.window))
        return at, self.hashes.hash(at, at + self.window)


def _known(keys: np.ndarray, replies: pa.Table, step: int) -> np.ndarray:
    """The keys (all of a block's, sorted) that occur twice, in this block or in the corpus."""
    once = distinct(keys)
    return once[(blocks.answers(replies, step) > 0) | is_in(once, duplicates(keys))]


def _all(keys: list[np.ndarray]) -> np.ndarray:
    return np.sort(np.concatenate([np.empty(0, np.uint64), *keys]))


def remove_repeated_passages(docs: DataFrame, window: int = 35, text_column: str = "text",
                             id_column: str = "doc_id", keep_layout: bool = False) -> DataFrame:
    """Drop the words of every ``window``-word passage that occurs elsewhere in the corpus.

    Returns one row per document: its columns but the text, and in place of any
    of these names ``n_words``, ``n_removed`` and ``kept`` (the other words,
    joined by one space, or with ``keep_layout`` in the line breaks and
    indentation of the text).  Windows are judged on the input, so every copy of a passage goes, the first one too.  A null text has
    no words; a null id is returned as it came; rows that repeat an id are
    separate documents.  Words are compared byte by byte through 64-bit hashes.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be longer than {PERIOD} words")
    buckets = blocks.partitions_of(docs)
    added = ["n_words", "n_removed", "kept"]
    docs = docs.drop(*added)
    texts = blocks.deal_by_order(docs, id_column)
    carried = [name for name in docs.columns if name != text_column]
    by_block = texts.groupBy("_block")

    def scan(table: pa.Table) -> list[_Run]:
        data, offsets = text_buffers(table[text_column])
        return [_Run(d, o, window) for _, _, d, o in runs(data, offsets)]

    def ask_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys = _all([run.anchors()[1] for run in scan(table)])
        return blocks.questions(key[0].as_py(), 1, distinct(keys), buckets)

    def full_windows(table: pa.Table, replies: pa.Table):
        found = scan(table)
        anchors = [run.anchors() for run in found]
        shared = _known(_all([keys for _, keys in anchors]), replies, 1)
        return [(run, *run.around(at[is_in(keys, shared)])) for run, (at, keys) in zip(found, anchors)]

    def ask_windows(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        keys = _all([keys for _, _, keys in full_windows(table, replies)])
        return blocks.questions(key[0].as_py(), 2, distinct(keys), buckets)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        found = full_windows(table, replies)
        shared = _known(_all([keys for _, _, keys in found]), replies, 2)
        n_words, n_removed, kept = [], [], []
        for run, at, keys in found:
            gone = covered(at[is_in(keys, shared)], window, len(run.left))
            ends = np.concatenate([[0], np.cumsum(run.words.count)])
            n_words.append(pa.array(run.words.count, pa.int64()))
            n_removed.append(pa.array(sums_by_text(gone, ends), pa.int64()))
            kept.append(run.without(gone) if keep_layout else joined_words(run.data, run.offsets, run.words, ~gone))
        columns = [pa.chunked_array(n_words, pa.int64()), pa.chunked_array(n_removed, pa.int64()),
                   pa.chunked_array(kept, pa.large_string()).cast(pa.string())]
        return pa.table([*(table[name] for name in carried), *columns], [*carried, *added])

    anchors = blocks.answer(by_block.applyInArrow(ask_anchors, blocks.QUESTIONS), blocks.asked_elsewhere)
    asked = by_block.cogroup(anchors.groupBy("_block")).applyInArrow(ask_windows, blocks.QUESTIONS)
    windows = blocks.answer(asked, blocks.asked_elsewhere)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in carried]
    result = ", ".join([*fields, "n_words long", "n_removed long", "kept string"])
    return by_block.cogroup(anchors.union(windows).groupBy("_block")).applyInArrow(remove, result)
