"""Extracting the main text of web pages with a linear-chain conditional random field.

A page is a chain of text blocks.  Each block's features are the elements and
class names around it and a few measures of its text; the field weighs them
together with the label of the block before.  It is trained on labelled pages,
and the best labelling of a page is found by Viterbi's algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipwake.llm.labelled_pages import labelled_pages
from shipwake.llm.pageblocks import Block, cut_page

OTHER, MAIN = 0, 1
#: Wrappers that say nothing of what they hold.
_SILENT = frozenset(["html", "body", "div", "span"])


def features_of(block: Block) -> list[str]:
    text = block.text
    return ["any", *(name for name in block.ancestors if name not in _SILENT),
            f"size{min(len(text).bit_length(), 9)}", f"linked{round(3 * min(block.linked / len(text), 1))}",
            "sentence" if text[-1] in ".!?:\"'”»" else "open", *["mark"] * (text[0] in "©®")]


@dataclass
class ChainField:
    """Weights of each feature and of each step from one label to the next, for both labels."""

    weights: dict[str, tuple[float, float]]
    steps: list[list[float]]

    def label(self, blocks: list[Block]) -> list[int]:
        """The most probable labels of a page's blocks."""
        best, back = [0.0, 0.0], []
        for i, block in enumerate(blocks):
            known = [self.weights[f] for f in features_of(block) if f in self.weights]
            own = [sum(w[label] for w in known) for label in (OTHER, MAIN)]
            if i:
                came = [max((OTHER, MAIN), key=lambda a: best[a] + self.steps[a][b]) for b in (OTHER, MAIN)]
                best = [best[came[b]] + self.steps[came[b]][b] + own[b] for b in (OTHER, MAIN)]
                back.append(came)
            else:
                best = own
        labels = [int(best[MAIN] > best[OTHER])]
        for came in reversed(back):
            labels.append(came[labels[-1]])
        return labels[::-1] if blocks else []


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(pages: list[str], rounds: int = 150) -> ChainField:
    """Fit the field to pages whose ``data-label`` marks the main text, by the likelihood of their labels."""
    chains = [chain for page in pages if (chain := [b for b in cut_page(page) if b.label])]
    names = sorted({f for chain in chains for b in chain for f in features_of(b)})
    place = {name: i for i, name in enumerate(names)}
    longest = max(map(len, chains))
    inside = np.array([[i < len(chain) for i in range(longest)] for chain in chains])
    truth = np.array([[int(i < len(c) and c[i].label == "main") for i in range(longest)] for c in chains])
    has = np.zeros((len(chains), longest, len(names)), np.float32)
    for c, chain in enumerate(chains):
        for i, block in enumerate(chain):
            has[c, i, [place[f] for f in features_of(block)]] = 1
    right = np.eye(2)[truth] * inside[..., None]
    both = inside[:, 1:, None, None] * right[:, :-1, :, None] * right[:, 1:, None, :]
    weights, steps = np.zeros((len(names), 2)), np.zeros((2, 2))
    seen = [np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)]
    for _ in range(rounds):
        own = has @ weights
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for i in range(1, longest):
            moved = _log_sum(ahead[:, i - 1, :, None] + steps, 1) + own[:, i]
            ahead[:, i] = np.where(inside[:, i, None], moved, ahead[:, i - 1])
        for i in range(longest - 2, -1, -1):
            moved = _log_sum(steps + (own[:, i + 1] + behind[:, i + 1])[:, None, :], 2)
            behind[:, i] = np.where(inside[:, i + 1, None], moved, 0)
        total = _log_sum(ahead[:, -1], 1)
        single = np.exp(ahead + behind - total[:, None, None]) * inside[..., None]
        pair = np.exp(ahead[:, :-1, :, None] + steps + (own + behind)[:, 1:, None, :] - total[:, None, None, None])
        slopes = [np.tensordot(has, single - right, ((0, 1), (0, 1))) / len(chains) + 1e-3 * weights,
                  (pair * inside[:, 1:, None, None] - both).sum(axis=(0, 1)) / len(chains) + 1e-3 * steps]
        for value, slope, size in zip((weights, steps), slopes, seen):
            size += slope * slope
            value -= 0.3 * slope / np.sqrt(size)
    return ChainField({n: (float(w[0]), float(w[1])) for n, w in zip(names, weights)}, steps.tolist())


def main_text(field: ChainField, html: str | None) -> str:
    """The main blocks of a page, two line feeds apart."""
    blocks = cut_page(html)
    return "\n\n".join(b.text for b, label in zip(blocks, field.label(blocks)) if label == MAIN)


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text",
                      training_pages: list[str] | None = None) -> DataFrame:
    """Add the main text of each whole page: the article without what surrounds it.

    The field is trained on ``training_pages`` (by default, pages put together
    from common layouts) where the job is started, and each page is labelled on its own.  A null or
    empty page has an empty text.  An existing column ``text_column`` is replaced.
    """
    field = pages.sparkSession.sparkContext.broadcast(train(training_pages or labelled_pages()))
    carried = pages.drop(text_column)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(field.value, html.as_py()) for html in batch[html_column]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, text_column])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema]
    return carried.mapInArrow(extract, ", ".join([*fields, f"`{text_column}` string"]))
