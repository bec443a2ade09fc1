"""PCA whitening: project embeddings onto their principal axes and scale each to unit variance.

The first pass computes the mean. In the second, each task centres its vectors and sums their outer
products, so a large common offset loses no precision and only one matrix per task is shuffled. The
leading eigenpairs of the covariance are computed by `eigen` and broadcast, so projection needs no
shuffle. The size of collected and broadcast data is independent of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    forall,
    greatest,
    least,
    lit,
    posexplode_outer,
    try_sum,
    zeroifnull,
)

from lanecast.llm.eigen import leading_eigenpairs

MAX_DIMENSIONS = 4096

# Below this fraction of the largest eigenvalue, rounding noise would affect the whitened values.
_MIN_VARIANCE = 1e-11
_MAX_VALUES_PER_BATCH = 2**20


@dataclass(frozen=True)
class Moments:
    """First and second moments of `count` vectors, using the population covariance."""

    count: int
    sums: list[int | float | None]
    """Per-dimension sums. Integer sums are exact, or None on 64-bit overflow."""
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    moments: Moments
    variances: np.ndarray
    """The leading eigenvalues of the covariance, in descending order."""
    components: np.ndarray
    """The corresponding unit eigenvectors, as columns."""

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Fit the leading principal components of the numeric array column `embedding`.

    Null vectors and vectors with null or non-finite entries are skipped. Duplicates are kept.
    Missing entries in short or empty vectors are imputed with the dimension's mean. Components with
    tied eigenvalues form an arbitrary orthonormal basis of their eigenspace. Zero-variance
    components cannot be whitened and are dropped, so empty or constant input gives no components.
    Other columns are ignored. Raises ValueError for more than `MAX_DIMENSIONS` dimensions.
    """
    stats = moments(vectors)
    variances, axes = leading_eigenpairs(stats.covariance, components)
    has_variance = variances > _MIN_VARIANCE * variances.max(initial=0)
    return Whitening(stats, variances[has_variance], axes[:, has_variance])


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """Replace `embedding` with one whitened value per component, dropping invalid vectors.

    Entries beyond the fitted dimensions are ignored. Other columns pass through unchanged, and ids
    may be null or duplicated.
    """
    projection = whitening.components / np.sqrt(whitening.variances)
    model_bc = vectors.sparkSession.sparkContext.broadcast(
        (whitening.moments.mean, projection)
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, axes = model_bc.value
        for batch, centered in _center_batches(batches, mean):
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * axes.shape[1]
            whitened = pa.ListArray.from_arrays(offsets, (centered @ axes).ravel())
            yield batch.set_column(
                batch.column_names.index("embedding"), "embedding", whitened
            )

    schema = vectors.withColumn("embedding", lit(None).cast("array<double>")).schema
    return vectors.filter(is_valid_vector(col("embedding"))).mapInArrow(project, schema)


def max_covariance_error(whitened: DataFrame) -> float:
    """Return the covariance's maximum absolute deviation from the identity, or 0 if it is empty."""
    covariance = moments(whitened).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def is_valid_vector(vector: Column) -> Column:
    return forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def moments(vectors: DataFrame) -> Moments:
    """Compute the moments of the valid `embedding` vectors in two passes."""
    valid_vectors = vectors.select("embedding").filter(
        is_valid_vector(col("embedding"))
    )
    count, sums, mean = _compute_first_moments(valid_vectors)
    n_dims = len(mean)
    if n_dims == 0:
        return Moments(count, sums, mean, np.zeros((0, 0)))

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Append a column of ones to also accumulate the residual mean caused by rounding error.
        products = np.zeros((n_dims + 1, n_dims + 1))
        for _, centered in _center_batches(batches, mean):
            augmented = np.column_stack([centered, np.ones(len(centered))])
            products += augmented.T @ augmented
        cells = np.flatnonzero(np.triu(products))
        yield pa.record_batch({"cell": cells, "product": products.ravel()[cells]})

    partial_sums = valid_vectors.mapInArrow(
        sum_outer_products, "cell long, product double"
    )
    cells, totals = partial_sums.groupBy("cell").agg(F.sum("product")).toArrow().columns
    products = np.zeros((n_dims + 1, n_dims + 1))
    products.flat[cells.to_numpy()] = totals.to_numpy() / count
    products += np.triu(products, 1).T
    residual = products[-1, :-1]
    return Moments(
        count, sums, mean + residual, products[:-1, :-1] - np.outer(residual, residual)
    )


def _compute_first_moments(valid_vectors: DataFrame) -> tuple[int, list, np.ndarray]:
    """Return the vector count and the per-dimension sums and means."""
    entries = valid_vectors.select(posexplode_outer("embedding").alias("at", "x"))
    dimension = least(zeroifnull("at"), lit(MAX_DIMENSIONS)).alias("dimension")
    x = col("x").cast("double")
    # Clamp the mean to [min, max] so that it is exact for a constant dimension.
    mean = least(greatest(avg(x), F.min(x)), F.max(x)).alias("mean")
    aggregates = F.count("*").alias("rows"), try_sum("x").alias("total"), mean
    stats = sorted(entries.groupBy(dimension).agg(*aggregates).collect())
    if len(stats) > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have at most {MAX_DIMENSIONS} dimensions")
    non_null = [row for row in stats if row.mean is not None]
    count = stats[0].rows if stats else 0
    return (
        count,
        [row.total for row in non_null],
        np.array([row.mean for row in non_null]),
    )


def _center_batches(
    batches: Iterator[pa.RecordBatch], mean: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of the batches, each with a matrix of its mean-centred vectors."""
    max_rows = _MAX_VALUES_PER_BATCH // (len(mean) + 1)
    for input_batch in batches:
        for start in range(0, len(input_batch), max_rows):
            batch = input_batch.slice(start, max_rows)
            vectors = batch["embedding"]
            offsets = vectors.offsets.to_numpy()
            indices = offsets[:-1, None] + np.arange(len(mean))
            is_present = indices < offsets[1:, None]
            matrix = np.tile(mean, (len(batch), 1))
            matrix[is_present] = vectors.values.to_numpy()[indices[is_present]]
            yield batch, matrix - mean
