"""Whitening of embeddings by shifted Cholesky QR.

Centred vectors ``A`` are orthogonalised in passes over the table.  A pass adds
up the Gram matrix of the current rows, takes its Cholesky factor ``R`` and
leaves ``A`` solved against it as the next rows.  The first Gram matrix is
shifted by a small multiple of the identity, so that its factor exists however
badly conditioned the vectors are; later passes remove what the shift left.
The product of the factors has the singular values and right vectors of ``A``,
without ever squaring its condition in one step.

Each task sends the sums of its own rows, which Spark adds up: what reaches the
driver is one square matrix of the vectors' dimension for each pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.common import stored

MOST_PASSES = 6
EPSILON = float(np.finfo(np.float64).eps)


@dataclass(frozen=True)
class Whitening:
    """``components`` holds unit columns by falling ``variances``; ``error`` is
    how far the covariance of the whitened vectors is from the identity."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    error: float


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor non-finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _centre(sums: list, n: int) -> Callable[[np.ndarray], np.ndarray]:
    """Subtracts the mean in two steps, so that whole numbers far from zero
    keep all their digits."""
    whole = all(isinstance(x, int) for x in sums)
    near = np.array([x // n if whole else x / n for x in sums])
    rest = np.array([(x % n) / n if whole else 0.0 for x in sums])
    return lambda rows: (rows - near).astype(np.float64) - rest


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``X`` of ``X @ factor = rows`` for an upper triangular factor."""
    out = np.empty_like(rows)
    for j in range(factor.shape[0]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _gram(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``xᵀx`` over all prepared rows."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = prepare(_matrix(batch.column(0)))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "cells"])

    parts = vectors.mapInArrow(add_up, "i int, cells array<double>").select("i", F.posexplode("cells").alias("j", "cell"))
    cells = parts.groupBy("i", "j").agg(F.sum("cell").alias("cell")).toPandas()
    out = np.zeros((cells["i"].max() + 1, cells["j"].max() + 1))
    out[cells["i"], cells["j"]] = cells["cell"]
    return out


def _root(gram: np.ndarray) -> np.ndarray:
    """Upper triangular ``R`` with ``RᵀR = gram`` for a singular Gram matrix."""
    values, vectors = np.linalg.eigh(gram)
    return np.linalg.qr((vectors * np.sqrt(np.maximum(values, 0))).T, mode="r")


def _triangular_factor(vectors: DataFrame, centre: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The ``R`` of a QR factorisation of the centred vectors."""
    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        rows = centre(rows)
        for factor in factors:
            rows = _solve(rows, factor)
        return rows

    product = None
    for _ in range(MOST_PASSES):
        gram = _gram(vectors, orthogonalised)
        size = len(gram)
        if product is None:
            if not gram.any():
                return gram
            shift = 11 * (n * size + size * (size + 1)) * EPSILON * np.trace(gram)
            factor = np.linalg.cholesky(gram + shift * np.eye(size)).T
        else:
            try:
                factor = np.linalg.cholesky(gram).T
            except np.linalg.LinAlgError:  # some directions hold no variance at all
                return _root(gram) @ product
        product = factor if product is None else factor @ product
        if factors and np.abs(gram - np.eye(size)).max() < 1e-8:
            break
        factors.append(factor)
    return product


def fit_whitening(vectors: DataFrame, column: str = "embedding", most: int | None = None) -> Whitening | None:
    """Mean, principal components and variances of the distinct vectors.

    Each vector counts once, however many copies it has.  At most ``most``
    components are kept, fewer where the vectors vary in fewer directions.
    Whole-number vectors are summed exactly.  Defined cases: vectors that are
    null, empty or hold null or non-finite numbers are left out; without any
    vector there is no model (``None``), with a single one no component; vectors
    of different lengths are an error.
    """
    fitted = stored(vectors.select(F.col(column).alias("x")).filter(usable(F.col("x"))).distinct(), "vectors")
    sums = fitted.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.count("x").alias("n"), F.sum("x").alias("sum")).orderBy("i").collect()
    if not sums:
        return None
    if len({row["n"] for row in sums}) > 1:
        raise ValueError("vectors differ in their number of dimensions")
    n, sums = sums[0]["n"], [row["sum"] for row in sums]
    centre = _centre(sums, n)
    _, sizes, directions = np.linalg.svd(_triangular_factor(fitted, centre, n))
    kept = np.flatnonzero(sizes > sizes[0] * len(sums) * EPSILON * 16)[:most]
    components = directions[kept].T
    components = components * np.where(components.max(axis=0, initial=0) >= -components.min(axis=0, initial=0), 1.0, -1.0)
    variances = sizes**2 / n
    error = 0.0
    if len(kept):
        scaled = components / np.sqrt(variances[kept])
        error = float(np.abs(_gram(fitted, lambda rows: centre(rows) @ scaled) / n - np.eye(len(kept))).max())
    return Whitening(n, sums, components, variances[kept], float(variances.sum()), error)


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", whitened: str = "whitened") -> DataFrame:
    """``vectors`` with an array of the whitened coordinates, one for each
    component; null where the vector is null, empty or holds null or non-finite
    numbers.  All other columns pass through."""
    centre, scaled = _centre(model.sums, model.n), model.components / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(x: pa.Array) -> pa.Array:
        there = x.is_valid()
        rows = x.filter(there)
        out = iter(centre(_matrix(rows)) @ scaled) if len(rows) else iter(())
        return pa.array([next(out) if ok else None for ok in there.to_pylist()], pa.list_(pa.float64()))

    return vectors.withColumn(whitened, project(F.when(usable(F.col(column)), F.col(column))))
