"""Packing token sequences by minimum bin slack.

Documents longer than a sequence fill whole sequences first; what remains of
each document is an item.  For each new sequence a subset-sum program over the
multiset of remaining lengths finds the fill closest to its capacity: the sums
that lengths can reach are the bits of one integer, and going back through the
steps tells how many items of each length to take.  Where no choice of whole
items fills a sequence, one more item is cut to close the gap, and the rest of
it is an item again.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shipwake.llm.bpe import read_vocabulary
from shipwake.llm.wordcache import ChunkEncoder

#: Documents that are packed together; more choice fills sequences better, but holds more tokens in memory.
POOL = 1024

PIECES = ("doc_tokens long, start long, length long, sequence_id long, offset long, ids binary")


#: Latin letters with one form each, and marks other than the apostrophe, which may belong to letters.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_LATIN = re.compile(f"[{LETTERS}]+")


class LibraryEncoder(ChunkEncoder):
    """Encodes chunks by the tokenizers library.

    The rules that fold a text and find its words cost more than the merges within a
    word, and most chunks are letters with some marks behind them.  If the vocabulary folds
    letters one by one, to small ones, and parts them from marks, its model takes such words directly.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        super().__init__(lambda chunk: self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        self.merge = self.tokenizer.model.tokenize
        self.marks = lru_cache(maxsize=4096)(super().pack)
        self.folded = {ord(c): "".join(self.words(c)) for c in LETTERS}
        together = [LETTERS.translate(self.folded)]
        added = (token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.direct = (self.words(LETTERS) == self.words(LETTERS.lower()) == together
                       and self.words(ascii_lowercase) == [ascii_lowercase]
                       and all(self.words(LETTERS + mark)[:1] == together for mark in MARKS)
                       and all(token.rstrip(MARKS).strip(LETTERS) for token in added))

    def words(self, text: str) -> list[str]:
        """The words of a text as the model takes them."""
        fold, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        folded = fold.normalize_str(text) if fold else text
        return [word for word, _ in split.pre_tokenize_str(folded)] if split else [folded]

    def pack(self, chunk: str) -> bytes:
        """Encode a chunk that is not remembered; its word may be, in small letters and without marks."""
        word = chunk.rstrip(MARKS)
        if not (self.direct and word.isalpha() and (word.isascii() or _LATIN.fullmatch(word))):
            return super().pack(chunk)
        small = word.lower()
        packed = self.recall(small) if small != chunk else None
        if packed is None:
            folded = small if small.isascii() else small.translate(self.folded)
            packed = array("I", [token.id for token in self.merge(folded)]).tobytes()
        return packed + self.marks(chunk[len(word):]) if len(word) < len(chunk) else packed


@lru_cache(maxsize=1)
def _worker_encoder(vocabulary: str) -> LibraryEncoder:
    """The encoder of this worker process, which remembers words from one task to the next."""
    return LibraryEncoder(vocabulary)


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many items of each length to take for the largest sum within ``capacity``.

    ``counts`` tells how many items there are of each length.
    """
    everything = (1 << capacity + 1) - 1
    sums, steps = 1, []
    for length in sorted(counts, reverse=True):
        left, batch = min(counts[length], capacity // length), 1
        while left > 0:
            # One, two, four ... items at a time reach every number of them.
            taken = min(batch, left)
            steps.append((length, taken, sums))
            sums |= sums << length * taken & everything
            left, batch = left - taken, batch * 2
        if sums >> capacity:
            break
    total, chosen = sums.bit_length() - 1, defaultdict(int)
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += taken
            total -= length * taken
    return dict(chosen)


def pack_lengths(lengths: list[int], capacity: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold every token once.

    All sequences are full but the last ones, whose lengths are powers of two
    that add up to what is left.
    """
    items = defaultdict(list)
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            yield [(doc, start, capacity)]
        if rest := n % capacity:
            items[rest].append((doc, n - rest, rest))
    while items:
        longest = max(items)
        first = items[longest].pop()
        counts = {length: len(same) for length, same in items.items() if same}
        chosen = closest_fill(counts, capacity - longest)
        pieces = [first, *(items[length].pop() for length, n in chosen.items() for _ in range(n))]
        items = defaultdict(list, {length: same for length, same in items.items() if same})
        if gap := capacity - sum(p[2] for p in pieces):
            if not items:
                yield from _cut(pieces)
                return
            # Every item left is longer than the gap, or it would have been taken whole.
            length = max(items)
            doc, start, _ = items[length].pop()
            if not items[length]:
                del items[length]
            pieces.append((doc, start, gap))
            items[length - gap].append((doc, start + gap, length - gap))
        yield pieces


def _cut(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Fill sequences whose lengths are falling powers of two, cutting pieces where one ends."""
    left = sum(length for _, _, length in pieces)
    room, sequence = 0, []
    for doc, start, length in pieces:
        while length:
            if not room:
                if sequence:
                    yield sequence
                room, sequence = 1 << left.bit_length() - 1, []
            taken = min(room, length)
            sequence.append((doc, start, taken))
            start, length, room, left = start + taken, length - taken, room - taken, left - taken
    if sequence:
        yield sequence


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int = 2, capacity: int = 4096,
                   text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Encode whole documents and pack them into sequences of at most ``capacity`` tokens.

    Each document ends with ``end_id``, so a null or empty text is one token.
    Returns a row per piece: the document's id, ``doc_tokens`` (its length),
    ``start`` and ``length`` of the piece in it, ``sequence_id``, the piece's
    ``offset`` there, and its ``ids`` as little-endian 32-bit integers.  Rows
    that repeat an id, or have none, are separate documents.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _worker_encoder(vocabulary.value)
        sequence = TaskContext.get().partitionId() << 32
        for batch in batches:
            for pool in (batch.slice(i, POOL) for i in range(0, batch.num_rows, POOL)):
                tokens = [known.text(text.as_py()) + end for text in pool[text_column]]
                rows = []
                for pieces in pack_lengths([len(t) // 4 for t in tokens], capacity):
                    offset = 0
                    for doc, start, length in pieces:
                        rows.append((doc, len(tokens[doc]) // 4, start, length, sequence, offset))
                        offset += length
                    sequence += 1
                of = np.array(rows, np.int64).reshape(-1, 6)
                ids = pa.array([tokens[doc][4 * start:4 * (start + n)] for doc, _, start, n, _, _ in rows], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pool[id_column].take(pa.array(of[:, 0])), *(pa.array(of[:, i]) for i in range(1, 6)), ids],
                    [id_column, "doc_tokens", "start", "length", "sequence_id", "offset", "ids"])

    kind = dict(docs.dtypes)[id_column]
    return docs.select(id_column, text_column).mapInArrow(pack, f"`{id_column}` {kind}, {PIECES}")
