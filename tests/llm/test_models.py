"""Held-out accuracy of the trained models, and licence notices."""

from __future__ import annotations

import random

from shipwake.llm.labelled_pages import labelled_pages
from shipwake.llm.licenses import all_notices, find_licences
from shipwake.llm.maintext import extract_main_text, main_text, train
from shipwake.llm.pageblocks import cut_page
from shipwake.llm.quality import score_quality

# A made-up page with the parts that surround an article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to remember what you like.</p></div><article><h1>Fish &amp; chips</h1><p>First  part
of the story, <b>told</b> at some length.<p>And&nbsp;a second part of it, &lt;longer&gt; than the first.</p><script>var t="</p>";</script>
<form><label>Mail</label><input></form></article><section class="comments"><p>I liked it very much, thanks for it.</p></section>
<footer>&copy; somebody</footer></body></html>"""


def test_labels_of_unseen_pages():
    field, right, total = train(labelled_pages(300)), 0, 0
    for page in labelled_pages(150, seed=99):
        blocks = [b for b in cut_page(page) if b.label]
        right += sum((b.label == "main") == bool(x) for b, x in zip(blocks, field.label(blocks)))
        total += len(blocks)
    assert right > 0.97 * total
    assert main_text(field, PAGE) == ("Fish & chips\n\nFirst part of the story, told at some length.\n\n"
                                      "And a second part of it, <longer> than the first.")


def test_a_head_ends_where_the_body_begins_without_tags():
    head = "<head><title>T</title>\n<noscript><img src=/x></noscript><template><p>Not shown</p></template><meta name=a>"
    for page, texts in ((f"{head}<article><p>One<p>Two</article>", ["One", "Two"]), (f"{head}<b>One</b> two", ["One two"]),
                        (f"{head}One<p>Two", ["One", "Two"]), (f"{head}</head><body>One", ["One"])):
        assert [b.text for b in cut_page(page)] == texts
    bare = PAGE.replace("</head><body>", "")
    assert [b.text for b in cut_page(bare)] == [b.text for b in cut_page(PAGE)]


def test_broken_and_deep_pages_are_read_in_time():
    for page, texts in (("<p>One<![foo[x]]><p>Two", ["One", "Two"]), ("<p>One<![ b", ["One"]), ("<p>One<!-- open <p>Two", ["One"]),
                        ("<div>" * 100_000 + "One", ["One"]), ("<p><button>" + "<div>" * 100_000 + "One", ["One"])):
        assert [b.text for b in cut_page(page)] == texts


def test_pages_that_are_null_or_empty(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "", None), (3, PAGE, "old")], "page_id long, html string, text string")
    texts = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert texts[1] == texts[2] == "" and texts[3].startswith("Fish & chips")
    assert extract_main_text(pages.limit(0)).collect() == []


def test_quality_of_unlabelled_documents(spark):
    draw, rows, labels = random.Random(4), [], []
    for i in range(900):
        text = " ".join("".join(draw.choices("aeiourstln", k=5)) for _ in range(draw.randint(30, 90)))
        kind = draw.choice(["good", "good", "junk", "toxic"])
        # Made-up junk is in capitals; a made-up toxic text holds one word that others don't.
        rows.append((i, {"junk": text.upper(), "toxic": text + " blorgh"}.get(kind, text), None if i % 9 else "src", kind))
        if i % 2:
            labels.append((i, int(kind != "junk"), int(kind == "toxic")))
    docs = spark.createDataFrame([*rows, (None, None, None, "none")], "doc_id long, text string, source string, kind string")
    known = spark.createDataFrame([*labels, (3, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    scored = [r for r in score_quality(docs, known, metadata=("source",)).collect() if r.doc_id is not None and r.doc_id % 2 == 0]
    assert sum(r.kept == (r.kind == "good") for r in scored) > 0.97 * len(scored)
    assert {r.score for r in score_quality(docs, known.limit(0), metadata=("source",)).collect()} == {0.5}


def test_views_teach_each_other_about_unlabelled_documents(spark):
    """Made-up junk from one source; its telling word never occurs in a labelled document."""
    draw, rows = random.Random(6), []
    for i in range(1500):
        junk = draw.random() < 0.4
        words = ["".join(draw.choices("aeiourstln", k=5)) for _ in range(30)]
        rows.append((i, " ".join([*words, "zzyzx"] if junk and i >= 300 else words), "spam" if junk else "press", not junk))
    labels = spark.createDataFrame([(i, int(good), 0) for i, _, _, good in rows[:300]], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, good boolean")
    alone, taught = ([r for r in score_quality(docs, labels, rounds=n, metadata=("source",)).collect() if r.doc_id >= 300] for n in (0, 1))
    right = lambda found: sum((r.text_score >= 0.5) == r.good for r in found) / len(found)
    assert right(alone) < 0.7
    assert all(r.kept == r.good for r in taught)


def test_licence_notices(spark):
    texts = ["x " * 50 + "Licensed under the Apache License,\nVersion 2.0.", "released under THE mit license",
             "the license under which it was released", None, "", "This work is licensed under the GNU General Public License, version 3.",
             "All data is licensed under CC0 1.0.", "Licensed under the BSD 3-Clause License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.licence, r.word_index) for r in find_licences(docs).collect())
    assert found == [(0, "Apache-2.0", 50), (1, "MIT", 0), (5, "GPL-3.0", 0), (6, "CC0-1.0", 3), (7, "BSD-3-Clause", 0)]
    assert find_licences(docs.limit(0)).collect() == []


def test_headers_and_full_texts_speak_for_one_licence(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
              "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    cases = [(header.format(name, version), licence) for name, version, licence in (
        ("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Lesser General", "2.1", "LGPL-2.1"),
        ("Lesser General", "3", "LGPL-3.0"), ("Affero General", "3", "AGPL-3.0"))]
    for licence, notices in all_notices().items():
        cases += [(f"some words before it {notice} and some after", licence) for notice in notices]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {}
    for row in find_licences(docs).collect():
        found.setdefault(row.doc_id, []).append(row.licence)
    wrong = [(text[:80], licence, found.get(i)) for i, (text, licence) in enumerate(cases) if found.get(i) != [licence]]
    assert wrong == []
