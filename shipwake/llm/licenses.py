"""Finding licence notices in documents.

Overlapping windows of a text are summarised by MinHash values of their
three-word shingles.  A window that shares one value with a notice retrieves
it, and the notice counts as found if the window holds enough of its shingles.
Licences share much of their wording, so each passage speaks only for the
licence whose notice explains most of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipwake.llm.textscan import Rolling, Words, distinct, find_words, is_in, mix, runs, text_buffers

_GNU = "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License"
_GNU_ONLY = "under the terms of the GNU {} Public License version {} as published by the Free Software Foundation"
_CC_TEXT = "bound by the terms and conditions of this Creative Commons {} 4.0 International Public License"

#: Wording by which public licences are declared, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2",
                _GNU.format("General", "2"), _GNU_ONLY.format("General", "2")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                _GNU.format("General", "3"), _GNU_ONLY.format("General", "3"),
                "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.0": [_GNU.format("Library General", "2"), _GNU_ONLY.format("Library General", "2")],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1",
                 _GNU.format("Lesser General", "2.1"), _GNU_ONLY.format("Lesser General", "2.1")],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3",
                 _GNU.format("Lesser General", "3"), _GNU_ONLY.format("Lesser General", "3")],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3",
                 _GNU.format("Affero General", "3"), _GNU_ONLY.format("Affero General", "3"),
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0", "Eclipse Public License - v 1.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0",
                "made available under the terms of the Eclipse Public License v. 2.0", "Eclipse Public License - v 2.0"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted", "Licensed under the ISC License"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"],
    "CC0-1.0": ["Licensed under CC0 1.0", "Licensed under CC0 1.0 Universal"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License",
                  _CC_TEXT.format("Attribution")],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                     _CC_TEXT.format("Attribution-ShareAlike")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                     _CC_TEXT.format("Attribution-NonCommercial")],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0",
                        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
                        _CC_TEXT.format("Attribution-NonCommercial-ShareAlike")],
}

SHINGLE = 3
#: A notice of up to this many words lies whole in one of the windows of twice as many words.
SPANS = tuple(8 << i for i in range(11))
#: MinHash values of a window, each a band.  The shingles of a notice are an eighth or more of those
#: of its window, so all bands miss with a probability of at most (7/8) ** 64, or 0.0002.
BANDS = 64

_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
_CODES = np.arange(256)
_SOLID = ((_CODES | 32) >= 97) & ((_CODES | 32) <= 122) | (_CODES >= 48) & (_CODES <= 57) | (_CODES >= 0x80)
_FOLDED = np.where(_SOLID, np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES), 0x20).astype(np.uint8)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words without case and punctuation; the words that begin a shingle; the shingles' hashes."""
    words = find_words(_FOLDED[data], offsets)
    sequence = Rolling(Rolling.of_bytes(_FOLDED[data]).hash(words.start, words.end))
    first = np.flatnonzero(words.index + SHINGLE <= words.count[words.doc])
    return words, first, sequence.hash(first, first + SHINGLE)


def all_notices() -> dict[str, list[str]]:
    """``NOTICES`` with each licence's SPDX line and, where it is at hand, its full text."""
    made = {licence: [*texts, f"SPDX-License-Identifier: {licence}"] for licence, texts in NOTICES.items()}
    for file in resources.files("shipwake.llm").joinpath("licence_texts").iterdir():
        made[file.name.removesuffix(".txt")].append(file.read_text("utf-8"))
    return made


def _known(notices: dict[str, list[str]]) -> list[tuple[str, int, np.ndarray]]:
    """Each notice's licence, span and sorted shingles."""
    made = []
    for licence, texts in notices.items():
        for text in texts:
            data = np.frombuffer(text.encode(), np.uint8)
            words, _, hashes = _shingles(data, np.array([0, len(data)]))
            span = next((s for s in SPANS if s >= len(words.start)), None)
            if span is None or not len(hashes):
                raise ValueError(f"a notice must have {SHINGLE} to {SPANS[-1]} words: {text!r}")
            made.append((licence, span, distinct(np.sort(hashes))))
    return made


def _find(data: np.ndarray, offsets: np.ndarray, known: list[tuple[str, int, np.ndarray]],
          least: float) -> list[tuple[int, str, int, float]]:
    """(text, licence, first word, share of its shingles) of each notice in a run of texts, best share first."""
    words, first, hashes = _shingles(data, offsets)
    if not len(first):
        return []
    doc, index = words.doc[first], words.index[first]
    matches = []
    inner = np.flatnonzero(index % SPANS[0] == 0)
    smallest = [np.minimum.reduceat(hashes * factor, inner) for factor in _FACTORS]
    for span in SPANS:
        notices = [(licence, shingles) for licence, s, shingles in known if s == span]
        starts = inner[index[inner] % span == 0]
        within = np.searchsorted(inner, starts)
        inner = starts
        joins = np.append(doc[starts[1:]] == doc[starts[:-1]], False)
        retrieved = np.zeros((len(notices), len(starts)), bool)
        for band, factor in enumerate(_FACTORS):
            smallest[band] = least_here = np.minimum.reduceat(smallest[band], within)
            in_window = np.where(joins, np.minimum(least_here, np.append(least_here[1:], 0)), least_here)
            for i, (_, shingles) in enumerate(notices):
                retrieved[i] |= in_window == (shingles * factor).min()
        stops = np.append(starts[1:], len(hashes))
        stops = np.where(joins, np.append(stops[1:], 0), stops)
        for i, window in zip(*np.nonzero(retrieved)):
            licence, shingles = notices[i]
            here = slice(starts[window], stops[window])
            inside = is_in(hashes[here], shingles)
            held = len(distinct(np.sort(hashes[here][inside])))
            if held / len(shingles) >= least:
                # What the notice explains, less what it says and the text doesn't.
                matches.append((2 * held - len(shingles), held / len(shingles), licence, here.start + np.flatnonzero(inside)))
    return _best_explained(matches, doc, index)


def _best_explained(matches: list[tuple[int, float, str, np.ndarray]], doc: np.ndarray,
                    index: np.ndarray) -> list[tuple[int, str, int, float]]:
    """Leave out matches that lie mostly in shingles which a better match of another licence explains."""
    found: dict[tuple[int, str], tuple[float, int]] = {}
    owner = np.full(len(doc), "", object)
    for _, share, licence, at in sorted(matches, key=lambda match: match[:2], reverse=True):
        free = owner[at] == ""
        if 2 * np.count_nonzero(~free & (owner[at] != licence)) > len(at):
            continue
        owner[at[free]] = licence
        key = (int(doc[at[0]]), licence)
        found[key] = min(found.get(key, (0.0, 0)), (-share, int(index[at[0]])))
    return [(text, licence, at, -share) for (text, licence), (share, at) in sorted(found.items())]


def find_licences(docs: DataFrame, notices: dict[str, list[str]] | None = None, containment: float = 0.9,
                  text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The licences that each document declares, over its whole text.

    Returns a row per document and licence whose notice it holds to a share of
    ``containment`` or more of its shingles: the id, ``licence``,
    ``word_index`` (where the best match begins, in words of letters and
    digits) and ``containment``.  Null texts declare nothing; rows that repeat
    an id are separate documents.  ``notices`` are ``all_notices()`` if not given.
    """
    known = _known(all_notices() if notices is None else notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch[text_column])
            rows = [(first + text, *rest) for first, _, d, o in runs(data, offsets)
                    for text, *rest in _find(d, o, known, containment)]
            of, licence, at, share = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch[id_column].take(pa.array(of, pa.int64())), pa.array(licence, pa.string()),
                 pa.array(at, pa.int64()), pa.array(share, pa.float64())],
                [id_column, "licence", "word_index", "containment"])

    kind = dict(docs.dtypes)[id_column]
    return docs.select(id_column, text_column).mapInArrow(
        scan, f"`{id_column}` {kind}, licence string, word_index long, containment double")
