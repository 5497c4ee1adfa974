"""Vectorised scanning of Arrow text columns: words, rolling hashes, repeated keys.

All functions work on one run of documents at a time: the UTF-8 bytes of their
texts, one after another, and the offsets where each text begins.  Hashes are
64-bit polynomial hashes taken from prefix sums, so the hash of any stretch of
bytes or words costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words are runs of bytes other than space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Texts are scanned in runs of about this many bytes, so that scratch arrays stay small.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES * 2)
        grown = []
        for base in (_BASE, _INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            grown.append(np.multiply.accumulate(factors))
        _powers, _inverses = grown
    return _powers[:n], _inverses[:n]


class Rolling:
    """Hashes of any stretch of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        powers, self._inverses = _weights(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[:-1], out=self._sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> "Rolling":
        return cls(_BYTE_CODES[data])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverses[start])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the window of ``length`` codes that starts at each position."""
        n = len(self._sums) - length
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverses[:n])


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its values; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts: (first, end, bytes, offsets) of about ``CHUNK_BYTES``."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


@dataclass
class Words:
    """Where each word of a run of texts lies, and the text it belongs to."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    #: Position of the word within its text.
    index: np.ndarray
    #: Words in each text.
    count: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    space = IS_SPACE[data]
    filled = offsets[:-1][np.diff(offsets) > 0]
    before = np.ones(len(data) + 1, bool)
    before[1:] = space
    before[filled] = True
    start = np.flatnonzero(~space & before[:-1])
    after = np.ones(len(data) + 1, bool)
    after[:-1] = space
    after[filled] = True
    end = np.flatnonzero(~space & after[1:]) + 1
    doc = np.searchsorted(offsets, start, "right") - 1
    count = np.bincount(doc, minlength=len(offsets) - 1)
    index = np.arange(len(start)) - (np.cumsum(count) - count)[doc]
    return Words(start, end, doc, index, count)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur twice or more."""
    return is_in(keys, duplicates(np.sort(keys)))


def duplicates(ordered: np.ndarray) -> np.ndarray:
    """The keys that a sorted array holds more than once."""
    return distinct(ordered[1:][ordered[1:] == ordered[:-1]])


def distinct(ordered: np.ndarray) -> np.ndarray:
    """A sorted array without its repeats."""
    if not len(ordered):
        return ordered
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


def is_in(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Marks the keys that a sorted array holds."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(ordered, keys)
    at[at == len(ordered)] = 0
    return ordered[at] == keys


def repeats_earlier(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that equal a key before them."""
    found = np.zeros(len(keys), bool)
    some = np.flatnonzero(repeated(keys))
    order = some[np.argsort(keys[some], kind="stable")]
    found[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return found


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Marks the positions below ``n`` that lie in a stretch [start, start + length)."""
    steps = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(starts + lengths, minlength=n + 1)[:n + 1]
    return np.cumsum(steps[:n]) > 0


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a value per byte (or per word) over each text."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def kept_bytes(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray, binary: bool = False) -> pa.Array:
    """A text column made of the marked bytes of each text."""
    lengths = sums_by_text(keep, offsets)
    at = np.zeros(len(offsets), np.int64)
    np.cumsum(lengths, out=at[1:])
    kind = pa.large_binary() if binary else pa.large_string()
    return pa.Array.from_buffers(kind, len(lengths), [None, pa.py_buffer(at.tobytes()), pa.py_buffer(data[keep].tobytes())])


def joined_words(data: np.ndarray, offsets: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """A text column of the marked words of each text, joined by one space."""
    start, end, doc = words.start[keep], words.end[keep], words.doc[keep]
    later = np.zeros(len(start), np.int64)
    later[1:] = doc[1:] == doc[:-1]
    spaced = np.where(IS_SPACE[data], np.uint8(0x20), data)
    return kept_bytes(spaced, offsets, covered(start - later, end - start + later, len(data)))
