"""Phrase mining against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shipwake.llm.collocations import Phrases, mine_collocations


def expected(rows, least, best, longest=4):
    """The definition, word by word."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["Sea", "port", "of", "the", "ÉTÉ", "été", "a", "b", "日本", "long" * 9, "x'y"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\x0b", "\x1c"]
    made = [None, "", " .,\n", "one", "the the the the the the", "a " * 4000, "." * 50]
    made += ["".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randint(0, 60))) for _ in range(150)]
    made += ["Rio de Janeiro Bay"] * 12
    return [(i, t, draw.choice(["en", "fr", None])) for i, t in enumerate(made)]


def mined(spark, rows, **limits):
    docs = spark.createDataFrame([(*r, "other", 1) for r in rows], "doc_id long, text string, lang string, phrase string, n int")
    return sorted(tuple(r)[:8] for r in mine_collocations(docs.repartition(3), **limits).collect())


@pytest.mark.parametrize("least,best", [(4, 2000), (9, 7)])
def test_phrases_equal_plain_counting(spark, rows, least, best):
    want = expected(rows, least, best)
    assert len(want) > 10
    assert mined(spark, rows, least=least, best=best) == want


def test_places_are_compared_byte_by_byte():
    text = Phrases(np.frombuffer(b"aa bb AA  cc aa long-words-here long-words-herd", np.uint8), np.array([0, 47]), np.zeros(1, np.uint64))
    assert text.same_text(np.array([0, 0, 1, 5]), np.array([2, 1, 3, 6]), 1).tolist() == [True, False, False, False]
    assert text.same_text(np.array([0, 4]), np.array([2, 4]), 2).tolist() == [False, True]


def test_first_document_and_no_documents(spark):
    docs = spark.createDataFrame([(7, "sea port"), (3, "Sea  port"), (9, "sea port")], "doc_id long, text string") \
        .selectExpr("*", "cast(null as string) lang")
    row, = mine_collocations(docs, least=3).collect()
    assert (row.lang, row.phrase, row.first_doc, row.score) == ("und", "sea port", 3, 1000000)
    assert mine_collocations(docs.limit(0)).collect() == []
