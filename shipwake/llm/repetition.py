"""Quality rules on repetition: how much of a text lies in repeated word n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipwake.llm.textscan import (IS_SPACE, Rolling, covered, find_words, mix, repeated, repeats_earlier, runs,
                                   sums_by_text, text_buffers)

#: Largest share of a text's word characters that may lie in repeats of earlier n-grams, by words in the n-gram.
MOST_IN_NGRAMS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of the lines that may repeat an earlier line, and of the word characters in such lines.
MOST_LINES, MOST_IN_LINES = 0.30, 0.20

MIN_WORDS = 50
MOST_REPEATED_WORDS_PERCENT = 50

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"[#*$%&|<>]")] = True

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measure(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of each text, and whether repetition stays within all limits."""
    rolling, words = Rolling.of_bytes(data), find_words(data, offsets)
    ends = np.concatenate([[0], np.cumsum(words.count)])
    characters = ((data & 0xC0) != 0x80) & ~IS_SPACE[data]
    chars_before = np.concatenate([[0], np.cumsum(characters)])
    of_word = chars_before[words.end] - chars_before[words.start]
    word_chars = sums_by_text(characters, offsets)
    own = mix(np.arange(1, len(offsets), dtype=np.uint64))
    fine = np.ones(len(offsets) - 1, bool)

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    text = np.searchsorted(offsets, starts, "right") - 1
    # A break that ends a text leaves an empty line behind it, which holds no word.
    text = np.minimum(text, len(own) - 1)
    stops = np.append(starts[1:], len(data))
    stops -= (stops > starts) & (data[np.maximum(stops, 1) - 1] == 0x0A) if len(data) else 0
    line_chars = chars_before[stops] - chars_before[starts]
    some = np.flatnonzero(line_chars > 0)
    again = some[repeats_earlier(rolling.hash(starts[some], stops[some]) + own[text[some]])]
    n_lines, n_dup_lines = (np.bincount(text[x], minlength=len(own)) for x in (some, again))
    in_lines = np.bincount(text[again], line_chars[again], len(own))
    fine &= (n_dup_lines <= MOST_LINES * n_lines) & (in_lines <= MOST_IN_LINES * word_chars)

    sequence = Rolling(rolling.hash(words.start, words.end))
    left = words.count[words.doc] - words.index

    def grams(at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        at = at[left[at] >= n]
        return at, sequence.hash(at, at + n) + own[words.doc[at]]

    at, keys = grams(np.arange(len(left)), 3)
    at = at[repeated(keys)]
    n_repeat_words = sums_by_text(covered(at, 3, len(left)), ends)
    for n, most in MOST_IN_NGRAMS.items():
        # Only where a shorter n-gram recurs can a longer one.
        at, keys = grams(at, n)
        some = repeated(keys)
        at, keys = at[some], keys[some]
        inside = covered(at[repeats_earlier(keys)], n, len(left))
        fine &= sums_by_text(of_word * inside, ends) <= most * word_chars
    counts = (words.count, word_chars, sums_by_text(_IS_SYMBOL[data], offsets), n_dup_lines, n_repeat_words)
    return dict(zip(_COUNTS, counts)), fine


def judge_repetition(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the repetition counts of each whole text and the verdicts ``base_failed`` and ``kept``.

    ``base_failed``: under ``MIN_WORDS`` words, or over half of them in
    three-word windows found twice or more.  ``kept``: not so, and the
    characters inside repeated n-grams of five to ten words and inside
    repeated lines stay within the limits above.  A null text has no words,
    so it fails.  Columns of ``docs`` that bear a name of a result are replaced.
    """
    added = [*_COUNTS, "base_failed", "kept"]
    carried = docs.drop(*added)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch[text_column])
            for first, end, some, at in runs(data, offsets):
                counts, fine = _measure(some, at)
                failed = (counts["n_words"] < MIN_WORDS) | (
                    100 * counts["n_repeat_words"] > MOST_REPEATED_WORDS_PERCENT * counts["n_words"])
                columns = [pa.array(counts[c], pa.int64()) for c in _COUNTS] + [pa.array(failed), pa.array(fine & ~failed)]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, *columns],
                                                 [*batch.schema.names, *added])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema]
    fields += [f"{c} long" for c in _COUNTS] + ["base_failed boolean", "kept boolean"]
    return carried.mapInArrow(judge, ", ".join(fields))
