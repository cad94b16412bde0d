"""Whitening of embeddings by shifted CholeskyQR.

Vectors are quantised to integers first (``floor(scale * entry)``), and each distinct integer vector counts once in all
statistics. The principal axes come from a QR factorisation of the centred vectors that never holds them in one
place: a pass over the table adds up the Gram matrix of its rows, the matrix's Cholesky factor orthogonalises the
rows in the next pass through a triangular solve, and so on until the rows are orthonormal. Gram matrices are
shifted by a trifle, so that they have a factor even where columns depend on each other. The product R of
the factors has the singular values and right singular vectors of the centred vectors.

What the driver holds is of the size of the Gram matrix: the square of the number of dimensions.

Rows whose vector is null or holds a null or non-finite entry are left out. Shorter vectors count as filled up with
zeros. Where the vectors vary in fewer directions than components are asked for, the others have ``explained`` 0 and a
null ``whitened``. ``deviation`` is null where it exceeds a long. An empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callflow.llm.common import stored

SCALE = 256
#: Integers are kept within this bound, which only entries beyond 2^54 reach.
MOST = 1 << 62
#: Orthonormal enough: one more factor then leaves an error near the square of this.
ORTHONORMAL = 1e-7


def integers(column: pa.Array, size: int, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a list column can be used, and their quantised vectors, ``size`` entries each."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null entries become NaN
    x = np.zeros((len(column), size))
    x[np.arange(size) < lengths[:, None]] = entries
    good = np.isfinite(x).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    return good, np.clip(np.floor(scale * x[good]), -MOST, MOST).astype(np.int64)


def triangular_solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, column by column."""
    out = np.empty_like(rows)
    for k in range(rows.shape[1]):
        out[:, k] = (rows[:, k] - out[:, :k] @ factor[:k, k]) / factor[k, k]
    return out


@dataclass
class Axes:
    """Principal axes of the distinct vectors."""

    n: int
    sums: list[int]  # of each dimension, exact
    axes: np.ndarray  # one unit vector a column
    variance: np.ndarray
    total: float
    error: float | None = None  # how far the whitened vectors' covariance is from the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of integer vectors; NaN along axes without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variance > 0, self.centred(x) @ self.axes / np.sqrt(self.variance), np.nan)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum over dimensions of (n * entry - sum)^2 for each vector."""
        most = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) * self.n + max(map(abs, self.sums), default=0)
        if most * most * max(1, len(self.sums)) < 1 << 63:
            d = x * self.n - np.array(self.sums, dtype=np.int64)
            return (d * d).sum(axis=1).tolist()
        exact = ((x.astype(object) * self.n - np.array(self.sums, dtype=object)) ** 2).sum(axis=1).tolist()
        return [v if v < 1 << 63 else None for v in exact]


def distinct_vectors(vectors: DataFrame, column: str, size: int, scale: int = SCALE) -> DataFrame:
    """Each distinct quantised vector once, as the bytes of its little-endian longs in column ``x``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = integers(batch.column(0), size, scale)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x.astype("<i8")], pa.binary())], names=["x"])

    return vectors.select(column).mapInArrow(run, "x binary").distinct()


def _total(fit: DataFrame, size: int, terms: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``terms(x)``, a flat array of one length, over all batches of vectors.

    Tasks add up their own batches and Spark adds up the tasks, so one number for each entry reaches the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = terms(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<i8").reshape(-1, size))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["k", "v"])

    rows = fit.mapInArrow(run, f"k bigint, v {kind}").groupBy("k").agg(F.sum("v").alias("v")).toPandas()
    return rows.sort_values("k")["v"].to_numpy()


def _gram(fit: DataFrame, size: int, rows: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Gram matrix of ``rows(x)``, which has ``width`` columns."""
    upper = np.triu_indices(width)

    def terms(x: np.ndarray) -> np.ndarray:
        a = rows(x)
        return (a.T @ a)[upper]

    out = np.zeros((width, width))
    out[upper] = _total(fit, size, terms)
    return np.triu(out) + np.triu(out, 1).T


def _orthogonalise(fit: DataFrame, size: int, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """A matrix R with R'R equal to the Gram matrix of the centred vectors, by repeated Cholesky factors."""
    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        rows = centred(x)
        for factor in factors:
            rows = triangular_solve(rows, factor)
        return rows

    while True:
        gram = _gram(fit, size, orthogonal, size)
        if factors and (len(factors) == 3 or np.abs(gram - np.eye(size)).max() < ORTHONORMAL):
            # the last factor: a symmetric root, which exists for dependent columns too
            values, vectors = np.linalg.eigh(gram)
            out = np.sqrt(np.maximum(values, 0))[:, None] * vectors.T
            for factor in reversed(factors):
                out = out @ factor
            return out
        if not gram.any():
            return gram
        # the shift keeps rounding errors from making the matrix indefinite
        shift = 11 * (n + size + 1) * np.finfo(float).eps * np.trace(gram)
        factors.append(np.linalg.cholesky(gram + shift * np.eye(size)).T)


def fit_axes(vectors: DataFrame, *, column: str = "embedding", components: int = 4, scale: int = SCALE) -> Axes | None:
    """Principal axes of the distinct quantised vectors; None if there are none."""
    size = vectors.agg(F.max(F.size(column))).first()[0]
    if not size or size < 1:
        return None
    fit = stored(distinct_vectors(vectors, column, size, scale), "distinct-vectors")
    low = (1 << 32) - 1
    parts = _total(fit, size, lambda x: np.concatenate([(x & low).sum(axis=0), (x >> 32).sum(axis=0), [len(x)]]), "bigint")
    if not len(parts):
        return None
    n = int(parts[-1])
    sums = [int(a) + (int(b) << 32) for a, b in zip(parts[:size], parts[size:-1], strict=True)]
    found = Axes(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    _, singular, right = np.linalg.svd(_orthogonalise(fit, size, found.centred, n))
    variance = singular ** 2 / n
    found.total = float(variance.sum())
    variance[singular <= singular[0] * size * 1e-13] = 0.0
    right = right * np.where(right[np.arange(size), np.abs(right).argmax(axis=1)] < 0, -1.0, 1.0)[:, None]
    found.axes, found.variance = right[:components].T, variance[:components]
    used = int((found.variance > 0).sum())
    if used:
        covariance = _gram(fit, size, lambda x: found.whiten(x)[:, :used], used) / n
        found.error = float(np.abs(covariance - np.eye(used)).max())
    return found


def whiten_vectors(vectors: DataFrame, *, id_column: str = "vec_id", column: str = "embedding", components: int = 4,
                   scale: int = SCALE) -> DataFrame:
    """One row for each usable vector and each of the first ``components`` axes, by falling variance.

    ``n``: distinct vectors; ``deviation``: sum over dimensions of (n * entry - sum)^2; ``whitened``: the centred vector's
    coordinate over the axis's standard deviation; ``explained``: the axis's share of all variance;
    ``identity_error``: the greatest difference between the whitened distinct vectors' covariance and the identity matrix.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = (f"{id_column} {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    found = fit_axes(vectors, column=column, components=components, scale=scale)
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, width = found.axes.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = found.variance / found.total if found.total else np.zeros(width)
        for batch in batches:
            good, x = integers(batch.column(1), size, scale)
            rows = len(x)
            white = found.whiten(x).reshape(-1)
            columns = [batch.column(0).filter(pa.array(good)).take(pa.array(np.repeat(np.arange(rows), width))),
                       pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                       pa.array(np.full(rows * width, found.n)),
                       pa.array(found.deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(rows), width))),
                       pa.array(white, mask=np.isnan(white)), pa.array(np.tile(share, rows)),
                       pa.array([found.error] * (rows * width), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_column, "component", "n", "deviation", "whitened", "explained",
                                                            "identity_error"])

    return vectors.select(id_column, column).mapInArrow(run, schema)
