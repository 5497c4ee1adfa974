"""The rows of registered jobs against their definitions, over a small copy of the tables with nulls and repeats."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq

from shipwake.llm import queries
from test_collocations import expected
from test_secrets import plain


def table(d, name):
    return pq.read_table(f"{d}/{name}.parquet").to_pylist()


def test_phrase_collocations(spark, odd_dir):
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in table(odd_dir, "documents")]
    got = sorted(tuple(r)[:8] for r in queries.phrase_collocations(spark, odd_dir).collect())
    want = expected(rows, 30, 2000)
    assert len(want) > 100 and got == want


def test_leaked_secrets(spark, odd_dir):
    got = sorted(tuple(r)[:5] for r in queries.leaked_secrets(spark, odd_dir).collect())
    want = []
    for r in table(odd_dir, "documents"):
        found = plain(r["text"])
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in found).encode()).hexdigest()
        want.append((r["doc_id"], *(sum(k == kind for k, _, _ in found) for kind in ("assign", "access", "hex")), digest))
    assert got == sorted(want) and any(w[1] for w in want)


def test_whitened_embeddings(spark, odd_dir):
    kept = [r for r in table(odd_dir, "embeddings") if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    x = np.array([[math.floor(1024 * c) + 100000 for c in r["embedding"]] for r in kept])
    n, sums = len(x), [int(s) for s in x.sum(0)]
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(0)) @ vectors / np.sqrt(values))[:, ::-1][:, :8]
    got = queries.whitened_embeddings(spark, odd_dir).orderBy("vec_id", "component").collect()
    assert len(got) == 8 * n
    order = np.argsort([r["vec_id"] for r in kept], kind="stable")
    exact = sorted((r["vec_id"], sum((n * int(v) - s) ** 2 for v, s in zip(row, sums))) for r, row in zip(kept, x))
    assert sorted((r.vec_id, r.deviation) for r in got if r.component == 1) == exact
    if len({r["vec_id"] for r in kept}) == n:
        found = np.array([r.whitened for r in got]).reshape(n, 8)
        assert np.allclose(found * np.sign(found[0]), want[order] * np.sign(want[order][0]), atol=1e-6)
    assert np.allclose([r.explained for r in got[:8]], values[::-1][:8] / values.sum(), rtol=1e-9)
    assert got[0].identity_error < 1e-8 and got[0].n == n
