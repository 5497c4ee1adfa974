"""Phrases that occur far more often together than their parts do, per language.

Phrases are counted by fingerprint, shortest first.  Prefix sums of a polynomial
over a text's bytes give the fingerprint of any run of words in two lookups.  A
phrase can only be frequent if the phrases inside it are, so each length counts
just the runs whose parts passed before; a bitmap of fixed size, in which frequent
fingerprints leave a mark, tells tasks which.  A last pass takes the text behind
each marked fingerprint from one place where it occurs, after comparing the
other places with it byte by byte, and counts by text.  So neither fingerprints
nor marks that coincide change a count, and only frequent phrases become strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwake.llm.textscan import Rolling, mix, runs, text_buffers
from shipwake.session import materialize

#: Words are parted by space and tab; a phrase does not reach across the other marks.
_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.full(256, _WORD, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

#: Fingerprints that a task gathers before it counts them and sends them on.
GATHERED = 1 << 22
#: The bitmap of frequent fingerprints takes 2 ** MARK_BITS bits (16 MB), however many there are.
MARK_BITS = 27
#: The best phrases of a language are first chosen in this many parts.
RANKED_PARTS = 64

COUNTS = "fingerprint long, n long"
PHRASES = "lang string, words int, phrase string, n long, doc_id long"


class Phrases:
    """The words of a run of texts, lower-cased and each followed by one space."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, salts: np.ndarray):
        kind = _KIND[data]
        word = kind == _WORD
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = True
        beside = np.zeros(len(data) + 2, bool)
        beside[1:-1] = word
        first = np.flatnonzero(word & (border[:-1] | ~beside[:-2]))
        lengths = np.flatnonzero(word & (border[1:] | ~beside[2:])) + 1 - first
        self.doc = np.searchsorted(offsets, first, "right") - 1
        self.piece = (np.cumsum(kind == _BREAK) + np.cumsum(border[:-1]))[first]
        self.end = np.cumsum(lengths + 1) - 1
        self.start = self.end - lengths
        letters = np.ones(int(self.end[-1]) + 1 if len(first) else 0, bool)
        letters[self.end] = False
        self.bytes = np.full(len(letters), 0x20, np.uint8)
        self.bytes[letters] = _LOWER[data[word]]
        self._rolling = Rolling.of_bytes(self.bytes)
        self._salts = salts[self.doc]

    def fingerprints(self, at: np.ndarray, words: int) -> np.ndarray:
        """Fingerprints of the phrases of so many words that start at the given words."""
        return mix(self._rolling.hash(self.start[at], self.end[at + words - 1]) + self._salts[at])

    def frequent(self, marks: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length up to ``longest``, the phrases whose shorter parts are marked, and their fingerprints."""
        joined = self.piece[1:] == self.piece[:-1]
        at = np.arange(len(self.start))
        for words in range(1, longest + 1):
            found = self.fingerprints(at, words)
            yield words, at, found
            passed = np.zeros(len(self.start), bool)
            passed[at[marked(marks, found)]] = True
            at = np.flatnonzero(passed[:-1] & passed[1:] & joined) if len(passed) else at

    def same_text(self, a: np.ndarray, b: np.ndarray, words: int) -> np.ndarray:
        """Whether the phrases that start at the words ``a`` and ``b`` are equal, byte by byte."""
        from_a, from_b = self.start[a], self.start[b]
        length = self.end[a + words - 1] - from_a
        same = length == self.end[b + words - 1] - from_b
        eights = np.ascontiguousarray(np.ndarray(len(self.bytes), "<u8", np.append(self.bytes, np.zeros(8, np.uint8)), strides=(1,)))
        open_, done = np.flatnonzero(same), 0
        while len(open_):
            differing = eights[from_a[open_] + done] ^ eights[from_b[open_] + done]
            left = np.minimum(length[open_] - done, 8).astype(np.uint64)
            differing <<= np.uint64(64) - np.uint64(8) * left
            same[open_[differing != 0]] = False
            done += 8
            open_ = open_[(differing == 0) & (length[open_] > done)]
        return same


def marked(marks: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Which fingerprints have their bit set."""
    bit = fingerprints >> np.uint64(64 - MARK_BITS)
    return (marks[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Phrases, np.ndarray, list[str]]]:
    """The phrases of each run of texts, with the texts' ids and languages."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        salt = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(langs)}
        salts = np.array([salt[x] for x in langs], np.uint64)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        data, offsets = text_buffers(batch.column("text"))
        for first, end, part, at in runs(data, offsets):
            yield Phrases(part, at, salts[first:end]), ids[first:end], langs[first:end]


def _count(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    found, n = np.unique(np.concatenate(gathered), return_counts=True)
    for i in range(0, len(found), 1 << 16):
        yield pa.RecordBatch.from_arrays([pa.array(found[i:i + (1 << 16)].view(np.int64)), pa.array(n[i:i + (1 << 16)])],
                                         ["fingerprint", "n"])


def _count_fingerprints(texts: DataFrame, marks: np.ndarray, words: int) -> DataFrame:
    """How often each phrase of ``words`` words occurs whose shorter parts are marked, by fingerprint."""
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for text, _, _ in _phrases(batches):
            for length, _, found in text.frequent(shared.value, words):
                if length == words:
                    gathered.append(found)
                    size += len(found)
            if size >= GATHERED:
                yield from _count(gathered)
                gathered, size = [], 0
        if gathered:
            yield from _count(gathered)

    return texts.mapInArrow(count, COUNTS).groupBy("fingerprint").agg(F.sum("n").alias("n"))


def _mark(marks: np.ndarray, frequent: DataFrame) -> np.ndarray:
    """The bitmap with the bits of more fingerprints set; the driver gets at most its 64-bit cells."""
    bit = F.shiftrightunsigned("fingerprint", 64 - MARK_BITS)
    cells = frequent.groupBy(F.shiftrightunsigned(bit, 6).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))).alias("bits")).toArrow()
    marks = marks.copy()
    marks[cells["cell"].to_numpy()] |= cells["bits"].to_numpy().view(np.uint64)
    return marks


def _count_texts(texts: DataFrame, marks: np.ndarray, longest: int) -> DataFrame:
    """Marked phrases as text, with their exact number and the first document that holds them.

    The phrase of no words stands for the language and counts all its words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, ids, langs in _phrases(batches):
            raw = text.bytes.tobytes()
            in_doc = np.bincount(text.doc, minlength=len(langs))
            rows = [(langs, [0] * len(langs), [""] * len(langs), in_doc, ids)]
            for words, at, found in text.frequent(shared.value, longest):
                keep = marked(shared.value, found)
                at, found = at[keep], found[keep]
                if not len(at):
                    break
                order = np.argsort(found, kind="stable")
                at, found = at[order], found[order]
                new = np.ones(len(at), bool)
                new[1:] = found[1:] != found[:-1]
                again = np.flatnonzero(~new)
                new[again] = ~text.same_text(at[again - 1], at[again], words)
                groups = np.flatnonzero(new)
                one = at[groups]
                rows.append(([langs[d] for d in text.doc[one]], [words] * len(one),
                             [raw[s:e].decode() for s, e in zip(text.start[one], text.end[one + words - 1])],
                             np.diff(np.append(groups, len(at))), np.minimum.reduceat(ids[text.doc[at]], groups)))
            for lang, words, phrase, n, doc in rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lang, pa.string()), pa.array(words, pa.int32()), pa.array(phrase, pa.string()),
                     pa.array(n, pa.int64()), pa.array(doc, pa.int64())], ["lang", "words", "phrase", "n", "doc_id"])

    return texts.mapInArrow(count, PHRASES).groupBy("lang", "words", "phrase").agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first_doc"))


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    ``docs`` has doc_id, text and lang; a null text is empty, and a null lang
    counts as ``und``.  Returns lang, words, phrase, n and first_doc, and for each
    language a row of no words whose n is the number of all its words.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    marks = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    for words in range(1, longest + 1):
        marks = _mark(marks, _count_fingerprints(texts, marks, words).filter(F.col("n") >= least))
    return _count_texts(texts, marks, longest).filter((F.col("n") >= least) | (F.col("words") == 0))


def _inner_phrases(phrase: F.Column, words: F.Column) -> F.Column:
    """All phrases of two words or more that lie inside a longer one."""
    parts = F.split(phrase, " ")
    return F.when(words > 2, F.flatten(F.transform(
        F.sequence(F.lit(2), words - 1),
        lambda m: F.transform(F.sequence(F.lit(1), words - m + 1), lambda i: F.array_join(F.slice(parts, i, m), " ")))))


def mine_collocations(docs: DataFrame, longest: int = 4, least: int = 30, best: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The ``best`` phrases of each language by how closely their words keep together.

    A phrase of 2 to ``longest`` words that occurs ``a`` times scores
    floor(2000000 a / (l + r)), where l and r count its two parts at the cut that
    scores lowest.  Phrases that mostly occur inside one longer phrase, in at
    least ``inside_percent`` of 100 cases, are left out.  Equal scores are ranked
    by a, then by phrase in byte order.  See :func:`frequent_phrases` for
    ``docs`` and for nulls; a table without frequent phrases gives no rows.
    """
    counted = materialize(frequent_phrases(docs, longest, least))
    part = counted.filter("words > 0").select("lang", "phrase", "n")
    phrases = counted.filter("words > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "first_doc", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    scored = (cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (l + r)")))
    lowest = scored.groupBy("lang", "phrase", "a", "first_doc").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inside = (phrases.select("lang", F.explode(_inner_phrases(F.col("phrase"), F.col("words"))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    chosen = lowest.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    parted = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS))).orderBy(*order)
    finalists = chosen.withColumn("rank", F.row_number().over(parted)).filter(F.col("rank") <= best)
    ranked = finalists.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = counted.filter("words = 0").select("lang", "n")
    return ranked.filter(F.col("rank") <= best).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "first_doc")
