"""Whitening of vectors: shift, turn and scale them so that their parts are uncorrelated and vary alike.

Spark sums the vectors and, around their mean, the products of their entries.
What the driver gets depends on the dimension alone.  There the covariance is
taken apart by spectral division: the orthogonal polar factor of the shifted
matrix has the eigenvalues 1 and -1, so it tells the directions with more
variance than the shift from those with less.  Each of the two subspaces is split
again, down to single directions.  The directions are then sent to all tasks,
which turn and scale the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.session import materialize

_EPS = np.finfo(float).eps
#: Shifts are tried around the mean eigenvalue, in steps of their spread, until none lies on an eigenvalue.
_SHIFTS = (0.0, 0.11, -0.13, 0.29, -0.31, 0.53, -0.59, 0.83)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps.

    Each step brings all singular values closer to 1.  Its weights follow from
    ``low``, a bound below the smallest one.
    """
    n = len(a)
    eye = np.eye(n)
    x = a / np.linalg.norm(a)
    low = _EPS / n
    for _ in range(20):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = math.sqrt(1 + d)
        p = root + math.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        if r > 100:
            basis, _ = np.linalg.qr(np.vstack([math.sqrt(r) * x, eye]))
            new = q / r * x + (p - q / r) / math.sqrt(r) * basis[:n] @ basis[n:].T
        else:
            new = q / r * x + (p - q / r) * np.linalg.solve(eye + r * x.T @ x, x.T).T
        change = np.linalg.norm(new - x)
        x = (new + new.T) / 2
        low = min(1.0, low * (p + q * square) / (1 + r * square))
        if 1 - low < 10 * _EPS and change < np.cbrt(_EPS):
            break
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces of a symmetric matrix; None if it only scales."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / math.sqrt(n)
    if spread <= n * _EPS * abs(mean):
        return None
    for step in _SHIFTS:
        projector = (polar_factor(a - (mean + step * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < n and np.linalg.norm(projector @ projector - projector) < 1e-9:
            break
    else:
        return None
    found = np.random.default_rng(rank).standard_normal((n, rank))
    for _ in range(3):
        found, _ = np.linalg.qr(projector @ found)
    whole, _ = np.linalg.qr(found, mode="complete")
    return found, whole[:, rank:]


def principal_directions(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns."""
    values, vectors = [], []
    open_ = [np.eye(len(a))]
    while open_:
        basis = open_.pop()
        inner = basis.T @ a @ basis
        parts = split((inner + inner.T) / 2) if len(inner) > 1 else None
        if parts:
            open_ += [basis @ part for part in parts]
        else:
            values.append(np.diag(inner))
            vectors.append(basis)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    return values[order], vectors * np.where(vectors[np.abs(vectors).argmax(0), range(len(a))] < 0, -1.0, 1.0)


def _rows(batch: pa.RecordBatch, name: str, dimension: int) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def covariance(vectors: DataFrame, name: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of a column of vectors around their mean, with divisor ``n``."""
    dimension = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension, dimension))
        for batch in batches:
            centred = _rows(batch, name, dimension) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"line": pa.array(range(dimension), pa.int32()), "products": pa.array(list(total))})

    lines = vectors.select(name).mapInArrow(products, "line int, products array<double>").groupBy("line").agg(
        vector_to_array(Summarizer.sum(array_to_vector("products"))).alias("products")).orderBy("line").collect()
    found = np.array([line["products"] for line in lines]) / n
    return (found + found.T) / 2


def _sums(vectors: DataFrame, name: str, dimension: int) -> tuple[int, list[int]]:
    """Number and exact sums of whole-number vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [batch.num_rows, *_rows(batch, name, dimension).sum(0).tolist()]
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(dimension + 1), pa.int32()), "total": pa.array(sums, pa.int64())})

    lines = vectors.select(name).mapInArrow(add, "line int, total long").groupBy("line").agg(
        F.sum(F.col("total").cast("decimal(38,0)"))).orderBy("line").collect()
    n, *sums = [int(total) for _, total in lines] or [0]
    return n, sums


def squared_deviations(rows: np.ndarray, n: int, sums: list[int]) -> list[str]:
    """For each row, the exact sum of (n x - sum) ** 2 over its entries, as decimal digits."""
    whole, rest = (np.array(x, object) for x in zip(*(divmod(s, n) for s in sums)))
    off = rows - whole.astype(np.int64)
    small = n < 1 << 32 and len(sums) <= 64 and (not len(off) or np.abs(off).max() < 1 << 24)
    kind = np.int64 if small else object
    off, left = off.astype(kind), rest.astype(kind)
    squares, crossed = (off * off).sum(1).astype(object), (off * left).sum(1).astype(object)
    return [str(x) for x in n * n * squares - 2 * n * crossed + int((rest * rest).sum())]


def whiten(vectors: DataFrame, name: str = "vector", components: int = 8) -> DataFrame:
    """Add the whitened form of each vector of whole numbers, in the directions of most variance.

    New columns: ``whitened`` and ``explained`` (arrays by component: the
    value, and the component's share of all variance), ``n`` (vectors fitted on,
    which are all), ``deviation`` (squared distance of n times the vector from the sum of all,
    exact; null beyond 38 digits) and ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity matrix at most).

    Rows whose vector is null, holds a null or has another length than most are
    left out.  A direction without variance gives 0.  Other columns stay, but for those of these names.
    """
    new = ("whitened", "explained", "n", "deviation", "identity_error")
    usable = vectors.drop(*new).filter(F.coalesce(F.forall(name, lambda x: x.isNotNull()), F.lit(False))) \
        .withColumn(name, F.col(name).cast("array<long>"))
    common = usable.groupBy(F.size(name).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimension = common["size"] if common else 0
    usable = usable.filter(F.size(name) == dimension)
    n, sums = _sums(usable, name, dimension) if dimension else (0, [])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in usable.schema)
    schema = f"{fields}, whitened array<double>, deviation string"
    if not n:
        turned, shares, error = usable.limit(0).selectExpr("*", "array(0D) whitened", "'' deviation"), [], 0.0
    else:
        mean = np.array([s / n for s in sums])
        spread = covariance(usable, name, mean, n)
        values, directions = principal_directions(spread)
        total = np.trace(spread)
        values, directions = values[:components], directions[:, :components]
        varied = values > total * dimension * _EPS
        scaled = np.where(varied, directions / np.sqrt(np.where(varied, values, 1.0)), 0.0)
        shares = (values / total if total > 0 else np.zeros(len(values))).tolist()
        fitted = usable.sparkSession.sparkContext.broadcast((scaled, mean))

        def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scaled, mean = fitted.value
            for batch in batches:
                rows = _rows(batch, name, dimension)
                whitened = pa.array(list((rows - mean) @ scaled), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, whitened, pa.array(squared_deviations(rows, n, sums), pa.string())],
                                                 [*batch.schema.names, "whitened", "deviation"])

        turned = materialize(usable.mapInArrow(turn, schema))
        error = float(np.abs(covariance(turned, "whitened", np.zeros(len(values)), n) - np.eye(len(values))).max())
    return turned.withColumns({
        "explained": F.array(*map(F.lit, shares)).cast("array<double>"), "n": F.lit(n).cast("long"),
        "deviation": F.col("deviation").try_cast("decimal(38,0)"), "identity_error": F.lit(error)})
