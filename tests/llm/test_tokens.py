"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from shipwake.llm import wordcache
from shipwake.llm.bpe import decode_ids, encode_texts
from shipwake.llm.packing import LibraryEncoder, closest_fill, pack_documents, pack_lengths


def test_ids_and_decoded_text_equal_the_library(docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    for row in decode_ids(encode_texts(docs, vocabulary), vocabulary).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_one_pass_encodes_and_decodes(docs, vocabulary):
    both = encode_texts(docs, vocabulary, decoded_column="kept").select("doc_id", "ids", "kept")
    apart = decode_ids(encode_texts(docs, vocabulary), vocabulary, decoded_column="kept").select("doc_id", "ids", "kept")
    assert sorted(both.collect()) == sorted(apart.collect())


def test_remembered_chunks_stay_within_their_memory(monkeypatch):
    monkeypatch.setattr(wordcache, "MOST_BYTES", 20_000)
    encoder = wordcache.ChunkEncoder(lambda chunk: [len(chunk)] * len(chunk))
    for n in [*range(1, 300), 50_000, 1, 2]:
        assert encoder.text("汉" * n) == np.full(n, n, "<u4").tobytes()
        assert sum(len(packed) for packed in encoder.values()) <= encoder.held <= 20_000


def test_common_chunks_stay_remembered_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(wordcache, "MOST_BYTES", 20_000)
    asked = []
    encoder = wordcache.ChunkEncoder(lambda chunk: asked.append(chunk) or [len(chunk)])
    for i in range(1000):
        encoder.text(f"common rare{i}")
    assert asked.count("common") == 1 and len(asked) == 1001


def test_plain_words_skip_the_general_rules(vocabulary, monkeypatch):
    library = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        encoder = LibraryEncoder(file.read())
    asked, by_rules = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda chunk: asked.append(chunk) or by_rules(chunk))
    plain = ["harbour", "Harbour,", "HARBOUR", "Çà", "çà...", "straße", "ÿÝ!?", "a_", "x<|", "über"]
    others = ["it's", "7th", "a-b", "a<|endoftext|>", "<|endoftext|>.", "e\u0301t", "ªº", "İx", "ΣΑΣ", "汉"]
    for mark in (",", "...", "!?", "_", "<|"):
        encoder.marks(mark)
    asked.clear()
    for chunk in [*plain, *others, *plain]:
        assert encoder.text(chunk) == np.array(library.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
    assert asked == others


def test_pieces_hold_every_token_once_without_padding(docs, texts, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    documents, sequences = {}, {}
    for r in pack_documents(docs, vocabulary).collect():
        documents.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert b"".join(part for _, part in sorted(documents[i])) == np.array(ids, "<u4").tobytes()
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0


def test_closest_fill_is_the_best_subset_sum():
    draw = random.Random(5)
    for _ in range(50):
        lengths = [draw.randint(1, 30) for _ in range(draw.randint(0, 10))]
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        capacity = draw.randint(0, 80)
        chosen = closest_fill({n: lengths.count(n) for n in lengths}, capacity)
        assert all(n <= lengths.count(length) for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= capacity)


def test_a_gap_that_no_document_fits_cuts_only_one():
    draw = random.Random(7)
    lengths = [4090, 4000, *(draw.randint(100, 1500) for _ in range(500))]
    sequences = list(pack_lengths(lengths, 4096))
    documents = {}
    for doc, start, length in (piece for pieces in sequences for piece in pieces):
        documents.setdefault(doc, []).append((start, length))
    for doc, n in enumerate(lengths):
        end = 0
        for start, length in sorted(documents[doc]):
            assert start == end
            end += length
        assert end == n
    full = [pieces for pieces in sequences if sum(length for _, _, length in pieces) == 4096]
    assert len(full) == sum(lengths) // 4096
    assert sum(len(pieces) > 1 for pieces in documents.values()) < len(full) / 5


def test_no_documents(no_docs, vocabulary):
    assert encode_texts(no_docs, vocabulary).collect() == []
    assert pack_documents(no_docs, vocabulary).collect() == []
