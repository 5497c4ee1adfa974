"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A word starts as a doubly linked list of symbols.  A priority queue holds the
adjacent pairs that the vocabulary can merge, lowest rank first; each merge
links the new symbol to its neighbours and queues the pairs that arise, and
entries whose symbols have changed meanwhile are skipped when they surface.
Words recur, so each worker keeps the ids of words that it has seen.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shipwake.llm.wordcache import ChunkEncoder, add_column


#: Words whose ids a worker keeps, some 100 MB in all.
REMEMBERED_WORDS = 1 << 18
LONGEST_REMEMBERED = 40
#: Marks that end a word and are words of their own.
ENDS = frozenset(".,;:!?")


class WordEncoder:
    """Encodes pieces of text that hold no white space."""

    def __init__(self, vocabulary: str):
        described = json.loads(vocabulary)
        model = described["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.added = {t["content"]: t["id"] for t in described["added_tokens"]}
        #: The vocabulary's own rules for folding text and finding words in it.
        rules = Tokenizer.from_str(vocabulary)
        self.fold, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        #: Words recur in other case and beside other punctuation.
        self.known = lru_cache(maxsize=REMEMBERED_WORDS)(self.merge)

    def merge(self, word: str) -> list[int]:
        """Ids of one word, whose bytes are given as the vocabulary's letters."""
        letters = list(word)
        letters[-1] += self.suffix
        symbols = [self.ids[x] for x in letters if x in self.ids]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.ranks
        queue = [(*found, i, symbols[i], symbols[i + 1]) for i in range(n - 1)
                 if (found := ranks.get((symbols[i], symbols[i + 1])))]
        queue = [(rank, i, merged, left, right) for rank, merged, i, left, right in queue]
        heapq.heapify(queue)
        while queue:
            _, i, merged, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := ranks.get((merged, symbols[k])):
                    heapq.heappush(queue, (found[0], i, found[1], merged, symbols[k]))
            h = before[i]
            if h >= 0 and (found := ranks.get((symbols[h], merged))):
                heapq.heappush(queue, (found[0], h, found[1], symbols[h], merged))
        return [s for s in symbols if s >= 0]

    def encode(self, chunk: str) -> list[int]:
        """Ids of a piece of text; special tokens in it keep their own ids."""
        ids_of = self.known if len(chunk) <= LONGEST_REMEMBERED else self.merge
        if chunk.isascii() and chunk.isalpha():
            return ids_of(chunk.lower())
        if chunk[-1:] in ENDS and chunk.isascii() and chunk[:-1].isalpha():
            return [*ids_of(chunk[:-1].lower()), *ids_of(chunk[-1])]
        for content, token in self.added.items():
            if content in chunk:
                before, _, after = chunk.partition(content)
                return [*self.encode(before), token, *self.encode(after)]
        return [i for word, _ in self.split(self.fold(chunk)) for i in ids_of(word)]


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file in JSON, read where the job is started."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_columns(df: DataFrame, kinds: dict[str, str], add) -> DataFrame:
    """Run ``add`` over Arrow batches; it appends the named columns, in place of any of those names."""
    carried = df.drop(*kinds)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema]
    return carried.mapInArrow(add, ", ".join([*fields, *(f"`{name}` {kind}" for name, kind in kinds.items())]))


def with_column(df: DataFrame, name: str, kind: str, add) -> DataFrame:
    """:func:`with_columns` for one column."""
    return with_columns(df, {name: kind}, add)


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> ChunkEncoder:
    """The encoder of this worker process, which remembers words from one task to the next."""
    return ChunkEncoder(WordEncoder(vocabulary).encode)


@lru_cache(maxsize=1)
def worker_strings(vocabulary: str) -> dict[int, bytes]:
    """The string of each id, kept by this worker process."""
    described = json.loads(vocabulary)
    added = ((t["content"], t["id"]) for t in described["added_tokens"])
    return {i: s.encode() for s, i in [*described["model"]["vocab"].items(), *added]}


def text_of(ids: pa.ListScalar, strings: dict[int, bytes]) -> bytes:
    """The strings that ids stand for, joined by one space."""
    found = map(strings.get, ids.values.to_numpy().tolist() if ids.is_valid else ())
    return b" ".join(s for s in found if s is not None)


def encode_texts(docs: DataFrame, vocabulary_path: str, text_column: str = "text", ids_column: str = "ids",
                 decoded_column: str | None = None) -> DataFrame:
    """Add the token ids of each whole text, and if asked for, the text that they decode to.

    No special tokens are added and nothing is cut or padded.  A null or blank
    text has no ids.  Existing columns of the new names are replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_encoder(vocabulary.value)
        for batch in batches:
            encoded = add_column(batch, ids_column, pa.list_(pa.int32()), lambda x: known.text(x.as_py()), text_column)
            if decoded_column:
                strings = worker_strings(vocabulary.value)
                for part in encoded:
                    yield from add_column(part, decoded_column, pa.string(), lambda x: text_of(x, strings), ids_column, item_bytes=1)
            else:
                yield from encoded

    if decoded_column:
        return with_columns(docs, {ids_column: "array<int>", decoded_column: "string"}, encode)
    return with_columns(docs, {ids_column: "array<int>"}, encode)


def decode_ids(encoded: DataFrame, vocabulary_path: str, ids_column: str = "ids",
               decoded_column: str = "decoded") -> DataFrame:
    """Add the text that ids stand for: their vocabulary strings, joined by one space.

    Ids outside the vocabulary are skipped, and a null list gives an empty text.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = worker_strings(vocabulary.value)
        for batch in batches:
            yield from add_column(batch, decoded_column, pa.string(), lambda x: text_of(x, strings), ids_column, item_bytes=1)

    return with_columns(encoded, {decoded_column: "string"}, decode)
