"""A quality classifier trained by two views of each page that teach each other.

One classifier sees the text (its words and its style), the other the page's
metadata.  Each is trained on labelled rows and calibrated on others that it
has not seen.  Over some rounds each labels all the documents that it is sure
of.  (Labelled ones among them are few, and leaving them out would move all texts
between machines.)  Spark counts how often each feature of the other view occurs among
them, and the other view learns from these counts, so what is gathered depends on the
number of features and not on that of documents.  The score of a document adds
what both calibrated views say of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.llm.textscan import IS_SPACE, Rolling, distinct, find_words, runs, sums_by_text, text_buffers
from shipwake.session import materialize

#: Words fall into this many features, after which come the bins of the style measures.
WORD_FEATURES, BINS = 1 << 20, 16
FEATURES = WORD_FEATURES + 24 * BINS
#: Standard errors by which a feature's share must differ to be learnt from.
BEYOND_CHANCE = 4

_CODES = np.arange(256)
_LETTER = ((_CODES | 32) >= 97) & ((_CODES | 32) <= 122) | (_CODES >= 0x80)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_FOLDED = np.where(_LETTER, np.where(_UPPER, _CODES + 32, _CODES), 0x20).astype(np.uint8)


def _text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that each text of a run has, one text after another, and how many."""
    n = len(offsets) - 1
    folded = _FOLDED[data]
    words = find_words(folded, offsets)
    word = Rolling.of_bytes(folded).hash(words.start, words.end)
    again = word[1:] == word[:-1]
    feature = word & np.uint64(WORD_FEATURES - 1)
    seen = distinct(np.sort(words.doc.astype(np.uint64) << np.uint64(32) | feature))
    doc, feature = (seen >> np.uint64(32)).astype(np.int64), (seen & np.uint64(0xFFFFFFFF)).astype(np.int64)
    space, size = IS_SPACE[data], np.maximum(np.diff(offsets), 1)
    letters = np.maximum(sums_by_text(_LETTER[data], offsets), 1)
    chunks = np.maximum(find_words(data, offsets).count, 1)
    found = np.bincount(doc, minlength=n)
    style = [sums_by_text(_UPPER[data], offsets) / letters,
             sums_by_text(~_LETTER[data] & ~space, offsets) / size,
             found / np.maximum(words.count, 1),
             sums_by_text(~space, offsets) / chunks / 20,
             np.bincount(words.doc[1:][again], minlength=n) / np.maximum(words.count, 1),
             np.log2(chunks + 1) / 16]
    binned = [np.minimum(np.sqrt(np.clip(s, 0, 1)) * BINS, BINS - 1).astype(np.int64) for s in style]
    # How varied a text should be depends on its length.
    bins = [WORD_FEATURES + i * BINS + b for i, b in enumerate(binned)]
    bins.append(WORD_FEATURES + (len(bins) + binned[2]) * BINS + binned[-1])
    order = np.argsort(np.concatenate([doc, np.tile(np.arange(n), len(bins))]), kind="stable")
    return np.concatenate([feature, *bins])[order].astype(np.int32), found + len(bins)


def _metadata_features(batch: pa.RecordBatch, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One feature for each column of a page: its value, or the magnitude of a number."""
    made = []
    for name in columns:
        column = batch.column(name).dictionary_encode()
        numeric = pa.types.is_integer(column.dictionary.type) or pa.types.is_floating(column.dictionary.type)
        values = [int(np.log2(abs(v) + 1)) if numeric and np.isfinite(v) else v for v in column.dictionary.to_pylist()]
        codes = np.array([*(crc32(f"{name}={v}".encode()) for v in values), crc32(name.encode())], np.int64)
        made.append(codes[column.indices.fill_null(-1).to_numpy(zero_copy_only=False)] % WORD_FEATURES)
    return np.stack(made, axis=1).astype(np.int32).ravel(), np.full(batch.num_rows, len(columns))


def _features(batch: pa.RecordBatch, text_column: str, columns: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features of both views."""
    data, offsets = text_buffers(batch[text_column])
    parts = [_text_features(d, o) for _, _, d, o in runs(data, offsets)]
    text = tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int32), np.empty(0, np.int64))
    return [text, _metadata_features(batch, columns)]


def _sums(weights: np.ndarray, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights[features])])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


@dataclass
class View:
    """A logistic classifier over the features of one view, with a calibrated score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES, np.float32))
    bias: float = 0.0
    #: What the other views' labels say of each feature.
    taught: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES, np.float32))
    #: Weights of the classifier's own score, of what it was taught, and of a constant.
    scale: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def _evidence(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.stack([_sums(self.weights, features, counts) + self.bias,
                         _sums(self.taught, features, counts) / np.sqrt(np.maximum(counts, 1)), np.ones(len(counts))], axis=1)

    def log_odds(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._evidence(features, counts) @ self.scale

    def fit(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 120) -> None:
        """Train on the features whose share differs between good and bad rows beyond chance."""
        good, bad = max(labels.sum(), 1), max(len(labels) - labels.sum(), 1)
        number = np.bincount(features, minlength=len(self.weights))
        among_good = np.bincount(features, np.repeat(labels, counts), len(self.weights))
        share = number / max(len(labels), 1)
        chance = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / good + 1 / bad))
        telling = np.abs(among_good / good - (number - among_good) / bad) > BEYOND_CHANCE * chance
        rows = np.repeat(np.arange(len(counts)), counts)[telling[features]]
        place = np.cumsum(telling) - 1
        features, counts = place[features[telling[features]]], np.bincount(rows, minlength=len(counts))
        weights, seen, bias = np.zeros(telling.sum()), np.full(telling.sum(), 1e-6), float(np.log(good / bad))
        for _ in range(steps):
            wrong = 1 / (1 + np.exp(-np.clip(_sums(weights, features, counts) + bias, -30, 30))) - labels
            slope = np.bincount(features, np.repeat(wrong, counts), len(weights)) / len(labels) + 1e-5 * weights
            seen += slope * slope
            weights -= 0.5 * slope / np.sqrt(seen)
            bias -= 0.5 * wrong.mean()
        self.weights[:], self.bias = 0, bias
        self.weights[telling] = weights

    def calibrate(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> None:
        """Fit the weights that turn the evidence into log-odds, on rows held out from training."""
        known = self._evidence(features, counts)
        # One imagined row of each kind keeps the fit finite where the view makes no mistake.
        target = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2))
        self.scale = np.zeros(3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(known @ self.scale, -30, 30)))
            curve = (known * (p * (1 - p))[:, None]).T @ known + 1e-3 * np.eye(3)
            self.scale -= np.linalg.solve(curve, known.T @ (p - target) + 1e-3 * self.scale)


def _take(view: tuple[np.ndarray, np.ndarray], some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = view
    ends = np.cumsum(counts)
    n = counts[some]
    at = np.repeat((ends - counts)[some] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    return features[at], n


def _teach(docs: DataFrame, models: list[View], features_of, sure: float) -> None:
    """Let each view learn from the documents of which another view is sure.

    Only features whose share differs between documents called good and bad beyond chance reach the driver.
    """
    shared, limit = docs.sparkSession.sparkContext.broadcast(models), np.log(sure / (1 - sure))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The cell after the last feature counts documents.
        found = np.zeros((len(shared.value), 2, FEATURES + 1), np.int64)
        for batch in batches:
            views = features_of(batch)
            for teacher, (model, seen) in enumerate(zip(shared.value, views)):
                odds = model.log_odds(*seen)
                for label, chosen in enumerate((odds <= -limit, odds >= limit)):
                    rows = np.flatnonzero(chosen)
                    for learner, view in enumerate(views):
                        if learner != teacher:
                            found[learner, label, :FEATURES] += np.bincount(_take(view, rows)[0], minlength=FEATURES)
                            found[learner, label, FEATURES] += len(rows)
        for view, (bad, good) in enumerate(found):
            some = np.flatnonzero(bad + good)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), view, np.int32)), pa.array(some), pa.array(bad[some]),
                                              pa.array(good[some])], ["view", "feature", "bad", "good"])

    counts = materialize(docs.mapInArrow(count, "view int, feature long, bad long, good long")
                         .groupBy("view", "feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    for view, _, all_bad, all_good in counts.filter(F.col("feature") == FEATURES).collect():
        models[view].taught[:] = 0
        if not all_bad or not all_good:
            continue
        share = (F.col("bad") + F.col("good")) / (all_bad + all_good)
        chance = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-12)) * (1 / all_bad + 1 / all_good))
        telling = counts.filter((F.col("view") == view) & (F.col("feature") < FEATURES)
                                & (F.abs(F.col("good") / all_good - F.col("bad") / all_bad) > BEYOND_CHANCE * chance)).toArrow()
        good, bad = ((telling[c].to_numpy() + 1) / (n + 2) for c, n in (("good", all_good), ("bad", all_bad)))
        models[view].taught[telling["feature"].to_numpy()] = np.log(good / bad)


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 8000, rounds: int = 2, sure: float = 0.97,
                  metadata: tuple[str, ...] = ("source", "lang", "n_chars"), text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Score every document by a text and a metadata classifier trained together.

    ``labels`` has ``quality`` (1 is good) and ``toxic`` (1 is toxic) for some
    ids; a document is good if it is of quality and not toxic.  The classifiers
    are trained on at most ``sample`` labelled documents, chosen by a hash of
    their ids, every fifth of them for calibration.  In each of ``rounds`` a
    view then labels all documents that it gives a probability of
    ``sure`` or more, either way, and the other learns from them.  All documents
    are scored, over their whole texts.  Adds ``text_score`` and ``metadata_score`` (calibrated
    probabilities), ``score`` and ``kept`` (a score of one half or more), in
    place of any such columns.  A null text is empty, and nulls in metadata are
    a value of their own.  Without labels every document scores one half.
    """
    added = ["text_score", "metadata_score", "score", "kept"]
    carried, columns = docs.drop(*added), list(metadata)
    good = labels.filter("quality IS NOT NULL").groupBy(id_column).agg(
        F.min(F.expr("int(quality = 1 AND coalesce(toxic, 0) != 1)")).alias("good"))
    known = good.join(docs.select(id_column), id_column, "left_semi").orderBy(F.xxhash64(id_column), id_column).limit(sample)
    read = docs.select(id_column, text_column, *columns)
    chosen = read.join(F.broadcast(known), id_column)
    features_of = lambda batch: _features(batch, text_column, columns)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(f))
                     for f, n in features_of(batch)]
            yield pa.RecordBatch.from_arrays([batch[id_column], batch["good"].cast(pa.int32()), *cells],
                                             ["id", "good", "text", "metadata"])

    kind = dict(docs.dtypes)[id_column]
    table = chosen.mapInArrow(extract, f"id {kind}, good int, text array<int>, metadata array<int>").toArrow()
    table = table.sort_by("id").combine_chunks()
    views = [(np.concatenate([np.empty(0, np.int32), *(c.flatten().to_numpy() for c in table[v].chunks)]),
              np.concatenate([np.empty(0, np.int64), *(c.value_lengths().to_numpy() for c in table[v].chunks)]).astype(np.int64))
             for v in ("text", "metadata")]
    truth = table["good"].to_numpy()
    models, base = [View() for _ in views], 0.0
    if len(set(truth.tolist())) == 2:
        held = np.arange(0, len(truth), 5)
        used = np.delete(np.arange(len(truth)), held)
        base = float(np.log((truth.sum() + 1) / (len(truth) - truth.sum() + 1)))
        for turn in range(rounds + 1):
            if turn:
                _teach(read, models, features_of, sure)
            for model, view in zip(models, views):
                if not turn:
                    model.fit(*_take(view, used), truth[used])
                model.calibrate(*_take(view, held), truth[held])
    shared = docs.sparkSession.sparkContext.broadcast((models, base))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, base = shared.value
        for batch in batches:
            odds = [m.log_odds(*view) for m, view in zip(models, features_of(batch))]
            # Both views start from the share of good documents, which counts once.
            scores = [1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (*odds, sum(odds) - base)]
            cells = [*map(pa.array, scores), pa.array(scores[-1] >= 0.5)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *cells], [*batch.schema.names, *added])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema]
    return carried.mapInArrow(score, ", ".join([*fields, *(f"{c} double" for c in added[:3]), "kept boolean"]))
