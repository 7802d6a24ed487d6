"""Whitening of embeddings from an exact covariance matrix.

Components are counted as whole numbers. For blocks of vectors, each dimension is
shifted to start at zero and taken apart into bit planes, with one bit for each vector
packed into 64-bit words. The number of ones that two planes share, weighted by both
planes' values, adds up to the exact sum of products of two dimensions. These sums are
centred while they are still whole numbers; only then are eigenvectors computed. So
neither a large common offset nor the order of the rows changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.llm.common import saved, unused

#: Vectors whose bit planes are held at once.
BLOCK_ROWS = 4096


class Whitening(NamedTuple):
    """``n`` vectors with the sums ``sums``; ``directions`` has a column for each component, divided by
    its standard deviation; ``explained`` is each component's share of the variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]


def whole_vectors(vectors: DataFrame, embedding: str = "embedding", scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """The rows with a usable vector, with its components as ``floor(scale * x) + offset`` in column ``whole``.

    A vector is not usable if it is missing or empty, has null or non-finite components,
    or has another length than most. Other columns and repeated rows stay.
    """
    (whole,) = unused(vectors, "whole")
    real = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col(embedding).isNotNull() & (F.size(embedding) > 0) & real)
    length = usable.groupBy(F.size(embedding).alias("n")).count().orderBy(F.desc("count"), "n").first()
    counted = F.transform(embedding, lambda v: F.floor(F.lit(scale) * v.cast("double")) + F.lit(offset).cast("long"))
    return usable.where(F.size(embedding) == (length["n"] if length else 0)).withColumn(whole, counted)


def distinct_vectors(vectors: DataFrame, whole: str = "whole") -> DataFrame:
    """Each vector once: what a whitening is fitted on."""
    return saved(vectors.select(F.col(whole).alias("whole")).distinct())


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns of non-negative whole numbers, from shared bits."""
    n, dimensions = rows.shape
    planes = max(1, int(rows.max(initial=0)).bit_length())
    bits = (rows.T[:, None, :] >> np.arange(planes)[:, None]) & 1
    padded = np.pad(bits.astype(np.uint8), ((0, 0), (0, 0), (0, -n % 64)))
    packed = np.ascontiguousarray(np.packbits(padded, axis=2)).view(np.uint64)
    kind = np.int64 if 2 * planes + n.bit_length() < 63 else object
    weights = np.array([1 << p for p in range(planes)], kind)
    products = np.zeros((dimensions, dimensions), kind)
    for i in range(dimensions):
        shared = np.bitwise_count(packed[i][:, None, None] & packed[None, i:]).sum(axis=3, dtype=np.int64)
        products[i, i:] = products[i:, i] = weights @ (shared.astype(kind) @ weights)
    return products


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of all pairs of dimensions, with a last dimension that is 1 throughout."""
    total = 0
    for batch in batches:
        rows = _matrix(batch.column(0))
        for at in range(0, len(rows), BLOCK_ROWS):
            block = np.column_stack([rows[at : at + BLOCK_ROWS], np.ones(len(rows[at : at + BLOCK_ROWS]), np.int64)])
            low = block.min(axis=0)
            low[-1] = 0
            shifted = cross_products(block - low).astype(object)
            low, ones = low.astype(object), shifted[-1]
            total = total + shifted + np.outer(low, ones) + np.outer(ones, low) + ones[-1] * np.outer(low, low)
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(map(str, total[i, j]))], ["i", "j", "total"])


def fit(distinct: DataFrame, components: int = 16) -> Whitening:
    """Principal components of the vectors in column ``whole``, by falling variance.

    Sums must stay below 10 ** 38. There are fewer than ``components`` where the vectors
    vary in fewer directions, and none for fewer than two vectors.
    """
    partial = distinct.select("whole").mapInArrow(_sums, "i long, j long, total string")
    # As many rows as there are pairs of dimensions.
    sums = partial.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    if not sums:
        return Whitening(0, [], np.zeros((0, 0)), [])
    size = max(x["i"] for x in sums)
    total = np.zeros((size + 1, size + 1), object)
    for x in sums:
        total[x["i"], x["j"]] = total[x["j"], x["i"]] = int(x["total"])
    n, first = total[-1, -1], total[-1, :-1]
    centred = n * total[:-1, :-1] - np.outer(first, first)
    covariance = (centred / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    varied = int((values > size * np.finfo(float).eps * values[0]).sum()) if values[0] > 0 else 0
    kept = min(components, varied)
    share = [float(v / np.trace(covariance)) for v in values[:kept]]
    return Whitening(n, [int(x) for x in first], vectors[:, :kept] / np.sqrt(values[:kept]), share)


def _from_mean(rows: np.ndarray, fitted: Whitening) -> np.ndarray:
    """``n`` times each vector less the sums, exactly."""
    largest = max(fitted.n * int(np.abs(rows).max(initial=0)), *map(abs, fitted.sums))
    kind = np.int64 if largest < 2**62 else object
    away = rows.astype(kind) * fitted.n - np.array(fitted.sums, kind)
    return away if away.shape[1] * int(np.abs(away).max(initial=0)) ** 2 < 2**63 else away.astype(object)


def whiten(whole: Column, fitted: Whitening) -> Column:
    """A vector's place on each component, in standard deviations, and its squared distance from the mean.

    ``deviation`` is that distance times ``n`` squared: the sum over dimensions of
    ``(n * x - sum) ** 2``, exact. The job stops if it exceeds a long.
    """

    @F.arrow_udf("struct<deviation: bigint, values: array<double>>")
    def whitened(vectors: pa.Array) -> pa.Array:
        away = _from_mean(_matrix(vectors), fitted)
        values = (away / fitted.n).astype(float) @ fitted.directions
        places = pa.ListArray.from_arrays(
            pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
        return pa.StructArray.from_arrays([pa.array((away**2).sum(axis=1), pa.int64()), places], names=["deviation", "values"])

    return whitened(whole)


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """The largest entry, regardless of sign, of the whitened vectors' covariance less the identity matrix."""
    kept = fitted.directions.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept, kept))
        for batch in batches:
            values = (_from_mean(_matrix(batch.column(0)), fitted) / fitted.n).astype(float) @ fitted.directions
            total += values.T @ values
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "total"])

    if not kept:
        return 0.0
    partial = distinct.select("whole").mapInArrow(products, "i long, j long, total double")
    entry = F.sum("total") / fitted.n - (F.col("i") == F.col("j")).cast("int")
    return partial.groupBy("i", "j").agg(F.abs(entry).alias("off")).agg(F.max("off")).first()[0]
