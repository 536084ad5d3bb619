"""Whitening of embeddings from an exact covariance.

Entries are scaled to integers. The covariance needs the sum of products of
every two dimensions, and those sums come from bits: within a block of rows,
each bit of each dimension becomes a plane, 64 rows to a machine word, and
the number of rows in which two planes are both set is a popcount of their
AND. Weighted by the bits' places, these counts add up to the exact sum, so
neither rounding nor the order of the rows or tasks touches the result.
Centring is done on integers too, and only the small finished matrix is
decomposed in floating point.

A table costs two scans and no shuffle of vectors. Each task hands on one sum
for every two dimensions.
"""

from dataclasses import dataclass
from decimal import Decimal
from typing import Iterator, Optional, Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.vectors import finite_vectors
from postpulse.sources.store import stored

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
EXACT = pa.decimal128(38, 0)


def scaled(matrix: np.ndarray) -> np.ndarray:
    """Entries as integers: scaled, rounded down and shifted."""
    return np.floor(SCALE * matrix).astype(np.int64) + SHIFT


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Planes [bit, dimension, word] of a non-negative (rows, dimensions) matrix; missing rows of the last word are 0."""
    packed = [np.packbits(((values >> b) & 1).astype(np.uint8).T, axis=1) for b in range(bits)]
    planes = np.zeros((bits, values.shape[1], -(-len(values) // 64) * 8), dtype=np.uint8)
    planes[:, :, :packed[0].shape[1]] = packed
    return planes.view(np.uint64)


def scatter(x: np.ndarray) -> Tuple[np.ndarray, np.ndarray]:
    """Exact column sums and sums of products of every two columns, as arrays of Python integers."""
    low = x.min(axis=0)
    shifted = x - low
    bits, dims = max(1, int(shifted.max()).bit_length()), x.shape[1]
    planes = bit_planes(shifted, bits).reshape(bits * dims, -1)
    both = np.zeros((len(planes), len(planes)), dtype=np.int64)
    for i, plane in enumerate(planes):
        both[i, i:] = np.bitwise_count(plane & planes[i:]).sum(axis=1, dtype=np.int64)
    both = np.maximum(both, both.T).reshape(bits, dims, bits, dims)
    places = np.array([1 << b for b in range(bits)], dtype=object)
    if 2 * bits + len(x).bit_length() < 63:
        places = places.astype(np.int64)
    else:
        both = both.astype(object)
    products = sum(places[i] * places[j] * both[i, :, j, :] for i in range(bits) for j in range(bits)).astype(object)
    low, sums = low.astype(object), shifted.astype(object if bits > 40 else np.int64).sum(axis=0).astype(object)
    cross = np.outer(low, sums)
    return sums + len(x) * low, products + cross + cross.T + len(x) * np.outer(low, low)


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector length: the rows (a = b = -1), sums (b = -1) and sums of products (a <= b) of a task."""
    totals = {}
    for batch in batches:
        for rows, matrix in finite_vectors(batch.column(0)):
            sums, products = scatter(scaled(matrix))
            n, s, p = totals.get(matrix.shape[1], (0, 0, 0))
            totals[matrix.shape[1]] = (n + len(rows), s + sums, p + products)
    for length, (n, sums, products) in totals.items():
        a, b = np.triu_indices(length)
        places = [np.concatenate(([-1], np.arange(length), a)), np.concatenate(([-1], np.full(length, -1), b))]
        values = [n, *sums, *products[a, b]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(values), length), pa.int32()), *[pa.array(x, pa.int32()) for x in places],
             pa.array([Decimal(int(v)) for v in values], EXACT)],
            ["length", "a", "b", "total"],
        )


@dataclass
class Whitening:
    """What turns scaled vectors into uncorrelated components of variance 1."""

    n: int
    sums: list
    axes: np.ndarray
    """One unit eigenvector a row, by falling variance."""
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float
    """Largest difference between the components' covariance and the identity."""


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Optional[Whitening]:
    """Fit on every usable row of ``vectors`` (embedding); None if there is none.

    Null vectors and those with null or non-finite entries are not usable. If
    lengths differ, those of the commonest length are (of equally common ones,
    the longest). There are fewer than ``components`` where the vectors vary
    in fewer directions.
    """
    partial = vectors.select("embedding").mapInArrow(_partial_sums, "length int, a int, b int, total decimal(38,0)")
    totals = stored(partial.groupBy("length", "a", "b").agg(F.sum("total").alias("total")), "scatter")
    commonest = totals.filter("a = -1").orderBy(F.desc("total"), F.desc("length")).first()
    if commonest is None:
        return None
    length, n = commonest["length"], int(commonest["total"])
    sums, products = [0] * length, {}
    for a, b, total in totals.filter((F.col("length") == length) & (F.col("a") >= 0)).select("a", "b", "total").collect():
        if b < 0:
            sums[a] = int(total)
        else:
            products[a, b] = int(total)
    covariance = np.zeros((length, length))
    for (a, b), total in products.items():
        covariance[a, b] = covariance[b, a] = (n * total - sums[a] * sums[b]) / (n * n)
    variances, axes = np.linalg.eigh(covariance)
    kept = np.argsort(-variances, kind="stable")[:components]
    # Directions without variance have nothing to be scaled by.
    kept = kept[variances[kept] > max(variances.max(), 0) * length * np.finfo(float).eps]
    variances, axes = variances[kept], axes[:, kept].T
    white = axes @ covariance @ axes.T / np.sqrt(np.outer(variances, variances))
    error = float(np.abs(white - np.eye(len(kept))).max()) if len(kept) else 0.0
    return Whitening(n, sums, axes, variances, variances / max(np.trace(covariance), np.finfo(float).tiny), error)


def whiten(vectors: DataFrame, fitted: Optional[Whitening]) -> DataFrame:
    """(vec_id, deviation, whitened) for every usable row of ``vectors`` (vec_id, embedding).

    ``whitened`` holds the row's components. ``deviation`` is the squared
    distance of n times the scaled vector from the sum of all, an exact
    integer (null beyond 38 digits). Null ids and repeated rows are rows like
    others; vectors of another length than the fitted one are left out, and
    without a fit there are no rows. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = fitted.n
        middle = np.array([s // n for s in fitted.sums], dtype=np.int64)
        rest = np.array([s % n for s in fitted.sums], dtype=object if n >> 31 else np.int64)
        rest_squares = sum(int(r) ** 2 for r in rest)
        to_white = (fitted.axes / np.sqrt(fitted.variances)[:, None]).T
        fraction = rest.astype(float) / n
        for batch in batches:
            for rows, matrix in finite_vectors(batch.column(1)):
                if matrix.shape[1] != len(middle):
                    continue
                x = scaled(matrix) - middle
                white = (x - fraction) @ to_white
                whole = x.astype(object) if np.abs(x).max() >> 25 else x
                squares, mixed = (whole * whole).sum(axis=1), (whole * rest).sum(axis=1)
                exact = [n * n * int(q) - 2 * n * int(m) + rest_squares for q, m in zip(squares, mixed)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([Decimal(v) if v < 10**38 else None for v in exact], EXACT),
                     pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1], white.ravel())],
                    ["vec_id", "deviation", "whitened"],
                )

    kind = "vec_id long, deviation decimal(38,0), whitened array<double>"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], kind)
    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, kind)
