"""Removing byte strings that an earlier document already holds, by prefix-free parsing.

A rolling hash over ``GRAM`` bytes picks a trigger in every string of ``length``
bytes: its smallest gram.  Triggers cut the corpus into phrases in the same way
wherever a text recurs, so a highly repetitive corpus has a small dictionary
of phrases.  A phrase is taken with the bytes that its strings reach into, and
each distinct one is looked at once:

* where an earlier document holds the same phrase, all of its strings go;
* where only the trigger is shared, the strings are put in corpus order.  What
  goes on from the triggers is sorted first (the suffix array of the parse).  The
  bytes before them, taken back one at a time, rank the phrases' own suffixes
  (the suffix array of the dictionary), and ties keep the order of the parse.
  Neighbours in that order that agree on ``length`` bytes are the same string,
  and its earliest document keeps it.

Equal strings have equal triggers and need no longer order than ``length``
bytes, so buckets of triggers build their parts of the order side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipwake.llm import blocks
from shipwake.llm.textscan import (Rolling, covered, distinct, is_in, kept_bytes, mix, runs,
                                   sums_by_text, text_buffers)

#: Bytes that the rolling hash covers.
GRAM = 16

_UPPER = np.uint64(0xFFFFFFFF00000000)
_LOWER = np.uint64(0x00000000FFFFFFFF)
_SHARED_BEFORE, _SHARED_TRIGGER = 1, 2

#: What a phrase is known by: the hashes of its trigger and of all its bytes.
_KEY = np.dtype([("trigger", "u8"), ("phrase", "u8")])


def _changes(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the trigger and where the phrase of sorted keys differ from those before."""
    trigger, phrase = (ordered[name][1:] != ordered[name][:-1] for name in ("trigger", "phrase"))
    return trigger, trigger | phrase


def _heads(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal pairs."""
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return new


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` neighbours."""
    n, span = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span:width - span + n])


class _Run:
    """The phrases of one run of texts.

    ``first`` and ``last`` are the starts of the first and last string whose
    trigger is ``trigger``; ``key`` holds the hashes of the trigger and of the
    whole phrase.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.data, self.offsets = data, offsets
        rolling = Rolling.of_bytes(data)
        grams = rolling.windows(GRAM)
        at = (grams & _UPPER) | np.arange(len(grams), dtype=np.uint64)
        trigger = (_smallest(at, length - GRAM + 1) & _LOWER).astype(np.int64)
        end = np.repeat(offsets[1:], np.diff(offsets))[:len(trigger)]
        start = np.flatnonzero(np.arange(length, length + len(trigger)) <= end)
        trigger = trigger[start]
        new = np.ones(len(start), bool)
        new[1:] = (trigger[1:] != trigger[:-1]) | (start[1:] != start[:-1] + 1)
        head = np.flatnonzero(new)
        self.first, self.trigger = start[head], trigger[head]
        self.last = start[np.append(head[1:], len(start)) - 1] if len(head) else start
        self.key = np.empty(len(head), _KEY)
        # A trigger has the smallest hash around, so that hash is mixed again to spread over all buckets.
        self.key["trigger"] = mix(grams[self.trigger])
        self.key["phrase"] = rolling.hash(self.first, self.last + length)
        self.doc = np.searchsorted(offsets, self.first, "right") - 1


def _context_type(length: int) -> np.dtype:
    """What a bucket must know of a phrase to order its strings."""
    return np.dtype([("trigger", "u8"), ("order", "i8"), ("before", "u1"), ("after", "u1"),
                     ("left", "u1", length - GRAM), ("right", "u1", length)])


def _contexts(run: _Run, some: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    made = np.zeros(len(some), _context_type(length))
    trigger = run.trigger[some]
    made["trigger"], made["order"] = run.key["trigger"][some], order[run.doc[some]]
    made["before"], made["after"] = trigger - run.first[some], run.last[some] + length - trigger
    reach = np.arange(-(length - GRAM), length)
    inside = (reach >= -made["before"].astype(np.int64)[:, None]) & (reach < made["after"][:, None])
    text = np.where(inside, run.data[np.clip(trigger[:, None] + reach, 0, len(run.data) - 1)], 0)
    made["left"], made["right"] = text[:, :length - GRAM], text[:, length - GRAM:]
    return made


def _judge_phrases(keys: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Does a block of earlier documents hold the phrase; do other phrases share its trigger."""
    order = np.lexsort((block, keys["phrase"], keys["trigger"]))
    ordered = keys[order]
    new_trigger, new_phrase = _changes(ordered)
    flags = np.zeros(len(keys), np.uint8)
    flags[order[1:]] = ~new_phrase * np.uint8(_SHARED_BEFORE)
    triggers = distinct(ordered["trigger"][1:][new_phrase & ~new_trigger])
    return flags | is_in(keys["trigger"], triggers) * np.uint8(_SHARED_TRIGGER)


def _judge_strings(phrases: np.ndarray, block: np.ndarray) -> np.ndarray:
    """For each phrase, bit d is set if an earlier document holds its string that starts d bytes before the trigger.

    The parse is put in order by what follows from the trigger on.  The order of
    the strings that start one byte earlier follows from it by a stable sort on that byte alone, and so on back.
    """
    length = phrases["right"].shape[1]
    wide = np.zeros((len(phrases), -(-length // 8) * 8), np.uint8)
    wide[:, :length] = phrases["right"]
    parse = np.lexsort(wide.view(">u8").T[::-1])
    phrases, right = phrases[parse], phrases["right"][parse]
    differs = right[1:] != right[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    order, left, before, after = (np.ascontiguousarray(phrases[name]) for name in ("order", "left", "before", "after"))
    found, follows = np.zeros(len(phrases), np.uint64), np.zeros(len(phrases), np.int64)
    # The phrases in corpus order of their strings, and each one's rank among the beginnings that end at a trigger.
    corpus, begins = np.arange(len(phrases)), np.zeros(len(phrases), np.int64)
    for d in range(length - GRAM + 1):
        if d:
            corpus = corpus[before[corpus] >= d]
            byte = left[corpus, -d]
            by_byte = np.argsort(byte, kind="stable")
            corpus = corpus[by_byte]
            begins[corpus] = np.cumsum(_heads(byte[by_byte], begins[corpus]))
        np.cumsum(common < length - d, out=follows[1:])
        some = corpus[after[corpus] >= length - d]
        if not len(some):
            continue
        new = _heads(begins[some], follows[some])
        earliest = np.minimum.reduceat(order[some], np.flatnonzero(new))[np.cumsum(new) - 1]
        found[some[order[some] > earliest]] |= np.uint64(1 << d)
    result = np.empty(len(phrases), np.uint64)
    result[parse] = found
    return result


class _Block:
    """The phrases of one block of documents, and what the corpus said about them."""

    def __init__(self, table: pa.Table, text_column: str, length: int):
        data, offsets = text_buffers(table[text_column])
        order = table["_order"].to_numpy()
        self.length = length
        self.runs = [(_Run(d, o, length), order[a:b]) for a, b, d, o in runs(data, offsets)]
        self.key = np.concatenate([np.empty(0, _KEY), *(run.key for run, _ in self.runs)])
        self.order = np.concatenate([np.empty(0, np.int64), *(ids[run.doc] for run, ids in self.runs)])
        self.sorted = np.lexsort((self.order, self.key["phrase"], self.key["trigger"]))
        ordered = self.key[self.sorted]
        new = np.ones(len(ordered), bool)
        _, new[1:] = _changes(ordered)
        self.heads = self.sorted[new]
        self.rank = np.empty(len(ordered), np.int64)
        self.rank[self.sorted] = np.cumsum(new) - 1
        self.keys = self.key[self.heads]

    def open_phrases(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """What is known of the distinct phrases, and which of them the first judgement leaves open."""
        flags = blocks.answers(replies, 1)
        return flags, np.flatnonzero(flags == _SHARED_TRIGGER)

    def contexts(self, some: np.ndarray) -> np.ndarray:
        """Contexts of the first occurrence of some distinct phrases."""
        made = np.zeros(len(some), _context_type(self.length))
        at, begin = self.heads[some], 0
        for run, ids in self.runs:
            here = np.flatnonzero((at >= begin) & (at < begin + len(run.key)))
            made[here] = _contexts(run, at[here] - begin, ids, self.length)
            begin += len(run.key)
        return made

    def removed(self, replies: pa.Table) -> list[np.ndarray]:
        """Marks the bytes of each run that go."""
        flags, some = self.open_phrases(replies)
        strings = np.zeros(len(self.keys), np.uint64)
        strings[some] = blocks.answers(replies, 2, np.uint64)
        whole = (flags[self.rank] & _SHARED_BEFORE > 0) | (self.order > self.order[self.heads][self.rank])
        part = np.where(whole, np.uint64(0), strings[self.rank])
        gone, begin = [], 0
        for run, _ in self.runs:
            here = slice(begin, begin + len(run.key))
            begin += len(run.key)
            starts, lengths = [run.first[whole[here]]], [(run.last - run.first)[whole[here]] + self.length]
            open_ = np.flatnonzero(part[here])
            for d in range(self.length - GRAM + 1):
                hit = open_[part[here][open_] >> np.uint64(d) & np.uint64(1) > 0]
                starts.append(run.trigger[hit] - d)
                lengths.append(np.full(len(hit), self.length))
            gone.append(covered(np.concatenate(starts), np.concatenate(lengths), len(run.data)))
        return gone


def remove_earlier_strings(docs: DataFrame, length: int = 50, text_column: str = "text",
                           id_column: str = "doc_id") -> DataFrame:
    """Drop the bytes of every ``length``-byte string that a document with a smaller id also holds.

    Returns one row per document: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed stretches) and ``kept`` (the other bytes,
    which may begin or end within a character).  Strings are judged on the
    input and never cross documents.  A null text is empty.  A null id counts
    as later than all others; rows with equal ids take nothing from each other.
    """
    if not GRAM < length <= GRAM + 63:
        raise ValueError(f"length must be {GRAM + 1} to {GRAM + 63} bytes")
    buckets = blocks.partitions_of(docs)
    by_block = blocks.deal_by_order(docs.select(id_column, text_column), id_column).groupBy("_block")

    def ask_phrases(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys = _Block(table, text_column, length).keys
        return blocks.questions(key[0].as_py(), 1, keys["trigger"], buckets, keys)

    def ask_strings(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, text_column, length)
        _, some = block.open_phrases(replies)
        return blocks.questions(key[0].as_py(), 2, block.keys["trigger"][some], buckets, block.contexts(some))

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, text_column, length)
        columns: list[list] = [[], [], [], []]
        for (run, _), gone in zip(block.runs, block.removed(replies)):
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[run.offsets[:-1][np.diff(run.offsets) > 0]] = gone[run.offsets[:-1][np.diff(run.offsets) > 0]]
            for column, values in zip(columns, (np.diff(run.offsets), sums_by_text(gone, run.offsets),
                                                sums_by_text(begins, run.offsets))):
                column.append(pa.array(values, pa.int64()))
            columns[3].append(kept_bytes(run.data, run.offsets, ~gone, binary=True))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.large_binary())
        made = [pa.chunked_array(c, kind) for c, kind in zip(columns, kinds)]
        return pa.table([table[id_column], *made[:3], made[3].cast(pa.binary())],
                        [id_column, "n_bytes", "n_removed", "n_spans", "kept"])

    phrases = blocks.answer(by_block.applyInArrow(ask_phrases, blocks.QUESTIONS), _judge_phrases, _KEY)
    asked = by_block.cogroup(phrases.groupBy("_block")).applyInArrow(ask_strings, blocks.QUESTIONS)
    strings = blocks.answer(asked, _judge_strings, _context_type(length))
    result = f"{id_column} {dict(docs.dtypes)[id_column]}, n_bytes long, n_removed long, n_spans long, kept binary"
    return by_block.cogroup(phrases.union(strings).groupBy("_block")).applyInArrow(remove, result)
