"""Repeated passages, strings, lines and n-grams against plain counting."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from texts import words

from corpus_pipeline import cut_repeated_passages
from shipwake.llm.passages import remove_repeated_passages
from shipwake.llm.phrases import _Block, remove_earlier_strings
from shipwake.llm.repetition import judge_repetition


def test_every_word_of_a_repeated_window_goes(docs, texts):
    split = [words(t) for t in texts]
    count = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    expected = {}
    for i, w in enumerate(split):
        gone = set()
        for at in range(len(w) - 34):
            if count[tuple(w[at:at + 35])] > 1:
                gone.update(range(at, at + 35))
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect()}
    assert found == expected
    assert 0 < sum(e[1] for e in expected.values()) < sum(e[0] for e in expected.values())


def test_documents_keep_their_layout(spark):
    passage = "\n".join(f"p{i}" for i in range(40))
    texts = ["def f():\n\treturn  1\n", f"One\n\n{passage}\n  two\n", f"{passage} three\n\n four", None]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = {r.doc_id: (r.text, r.n_chars) for r in cut_repeated_passages(spark, docs, "").collect()}
    expected = [texts[0], "One\n\n\n  two\n", " three\n\n four", ""]
    assert kept == {i: (text, len(text)) for i, text in enumerate(expected)}


def test_strings_stay_with_their_first_document(docs, texts):
    raw, first = [(t or "").encode() for t in texts], {}
    for i, b in enumerate(raw):
        for at in range(len(b) - 49):
            first.setdefault(b[at:at + 50], i)
    expected = {}
    for i, b in enumerate(raw):
        gone = set()
        for at in range(len(b) - 49):
            if first[b[at:at + 50]] < i:
                gone.update(range(at, at + 50))
        spans = sum(j - 1 not in gone for j in gone)
        expected[i] = (len(b), len(gone), spans, bytes(x for j, x in enumerate(b) if j not in gone))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_earlier_strings(docs).collect()}
    assert found == expected


def test_texts_of_few_letters(spark):
    draw = np.random.default_rng(5)
    raw = [bytes(draw.choice([97, 98], n).tolist()) * 3 for n in draw.integers(1, 70, 40)]
    raw += [b"a" * 300, b"a" * 49 + b"b" + b"a" * 300, b"ab" * 90, raw[3][:60] + raw[5][-60:]]
    first = {}
    for i, b in enumerate(raw):
        for at in range(len(b) - 49):
            first.setdefault(b[at:at + 50], i)
    gone = [len({j for at in range(len(b) - 49) if first[b[at:at + 50]] < i for j in range(at, at + 50)}) for i, b in enumerate(raw)]
    rows = spark.createDataFrame([(i, b.decode()) for i, b in enumerate(raw)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_earlier_strings(rows).collect()} == dict(enumerate(gone))
    assert any(gone)


def test_unlike_strings_with_half_a_hash_in_common_stay(spark):
    # Made up so that the texts of a pair share their trigger and 32 bits of the hash of all their bytes.
    pairs = [(333775, 742557), (655232, 646891), (916723, 616788), (502342, 763856)]
    texts = [f"harbour no137456, berth {n:07d} is free today.!!!!" for pair in pairs for n in pair]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.n_removed for r in remove_earlier_strings(rows).collect()} == {0}


def test_triggers_spread_evenly_over_buckets():
    text = " ".join(map(str, range(50_000)))
    block = _Block(pa.table({"text": [text], "_order": [0]}), "text", 50)
    shares = np.bincount((block.keys["trigger"] >> np.uint64(58)).astype(np.int64), minlength=64) / len(block.keys)
    assert 0.5 / 64 < shares.min() and shares.max() < 2 / 64


def test_rows_without_id_or_with_equal_ids(spark):
    text = " ".join(map(str, range(60)))
    twins = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_earlier_strings(twins).collect()) == [(0, len(text)), (1, 0), (1, 0)]
    assert [r.n_removed for r in remove_repeated_passages(twins).collect()] == [60] * 3


def test_counts_of_repetition(docs, texts):
    for row in judge_repetition(docs).collect():
        w, seen, lines = words(row.text), set(), 0
        for line in (row.text or "").split("\n"):
            if words(line):
                lines += line in seen
                seen.add(line)
        count = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        again = {j for i in range(len(w) - 2) if count[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
        symbols = len(re.findall(r"[#*$%&|<>]", row.text or ""))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), symbols, lines, len(again))
        assert row.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w))


def test_repeated_sentences_fail_and_varied_texts_pass(spark):
    varied = " ".join(f"w{i}" for i in range(200))
    half = varied + " " + " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(1, varied), (2, half), (3, "one line of words\n" * 20)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in judge_repetition(rows).collect()} == {1: True, 2: False, 3: False}


def test_no_documents(no_docs):
    for operator in (remove_repeated_passages, remove_earlier_strings, judge_repetition):
        assert operator(no_docs).collect() == []


def test_one_partition_gives_the_same(spark, docs, monkeypatch):
    some = docs.filter("doc_id < 60")
    jobs = (remove_repeated_passages, remove_earlier_strings)
    many = [sorted(map(str, job(some).collect())) for job in jobs]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert [sorted(map(str, job(some).collect())) for job in jobs] == many
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
