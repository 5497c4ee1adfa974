"""Encoding texts chunk by chunk, where chunks are runs without white space."""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Memory that a worker's remembered chunks may take.
MOST_BYTES = 64 << 20
#: What a remembered chunk takes beside its text and its ids.
ENTRY_BYTES = 100

#: ``str.split`` also cuts at these four separators, which vocabularies take for symbols.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_CHUNK = re.compile("[^\t-\r \x85\xa0  -     　]+")

#: Tokens in one Arrow batch, so that long texts do not pile up.
BATCH_TOKENS = 1 << 20


def chunks_of(text: str | None) -> list[str]:
    """The chunks of a text, in order."""
    if not text:
        return []
    return _CHUNK.findall(text) if _SEPARATORS.search(text) else text.split()


class ChunkEncoder(dict):
    """Maps chunks to their ids as packed 32-bit integers, and encodes the ones it has not seen.

    When half of the memory is filled, what it holds becomes the older half, and the older half
    before it goes.  Chunks found in the older half are kept on, so common ones stay.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode = encode
        self._half = MOST_BYTES // 2
        self._older: dict[str, bytes] = {}
        self._newer_bytes = self._older_bytes = 0

    @property
    def held(self) -> int:
        """About how much memory the remembered chunks take."""
        return self._newer_bytes + self._older_bytes

    def __missing__(self, chunk: str) -> bytes:
        packed = self._older.get(chunk)
        if packed is None:
            packed = self.pack(chunk)
        size = ENTRY_BYTES + sys.getsizeof(chunk) + sys.getsizeof(packed)
        if size <= self._half:
            if self._newer_bytes + size > self._half:
                self._older, self._older_bytes = dict(self), self._newer_bytes
                self.clear()
                self._newer_bytes = 0
            self[chunk] = packed
            self._newer_bytes += size
        return packed

    def pack(self, chunk: str) -> bytes:
        """Encode a chunk that is not remembered."""
        return array("I", self._encode(chunk)).tobytes()

    def recall(self, chunk: str) -> bytes | None:
        """The ids of a chunk, if they are remembered."""
        return self.get(chunk) or self._older.get(chunk)

    def text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, chunks_of(text)))


def add_column(batch: pa.RecordBatch, name: str, kind: pa.DataType, make: Callable[[object], bytes],
               source: str, item_bytes: int = 4) -> Iterator[pa.RecordBatch]:
    """Append a column whose cells ``make`` packs from another column's values.

    ``kind`` is a list of fixed-width items, or string or binary (one byte
    each).  A batch is cut where its new cells grow large.
    """
    done, cells, size = 0, [], 0
    values = batch.column(source)
    for row in range(batch.num_rows):
        cells.append(make(values[row]))
        size += len(cells[-1]) // item_bytes
        if size >= BATCH_TOKENS or row + 1 == batch.num_rows:
            offsets = np.zeros(len(cells) + 1, np.int32)
            np.cumsum([len(cell) // item_bytes for cell in cells], out=offsets[1:])
            packed = pa.py_buffer(b"".join(cells))
            if pa.types.is_list(kind):
                items = pa.Array.from_buffers(kind.value_type, int(offsets[-1]), [None, packed])
                column = pa.ListArray.from_arrays(pa.array(offsets), items)
            else:
                column = pa.Array.from_buffers(kind, len(cells), [None, pa.py_buffer(offsets), packed])
            yield pa.RecordBatch.from_arrays([*batch.slice(done, len(cells)).columns, column],
                                             [*batch.schema.names, name])
            done, cells, size = row + 1, [], 0
