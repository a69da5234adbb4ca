"""Shared dense vector utilities: cosine similarity, exact integer arithmetic and distributed sums."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LONG = (1 << 63) - 1


def is_finite() -> Column:
    """Return whether ``embedding`` is non-null and has no null or non-finite components."""
    return F.coalesce(
        F.forall("embedding", lambda x: F.abs(x) < math.inf), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two to keep its squares in range without losing precision."""
    matrix = as_matrix(vectors).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's indices and rescaled matrix."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, rescale_vectors(vectors.take(indices))


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of ``left`` and ``right``."""
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


def quantise_vectors(vectors: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """Compute floor(scale * x) per component in double precision, clamped to the int64 range."""
    limit = 2.0**63 / scale
    scaled = np.floor(as_matrix(vectors).astype(float).clip(-limit, limit) * scale)
    overflows = scaled >= 2.0**63
    return np.where(
        overflows, MAX_LONG, np.where(overflows, 0, scaled).astype(np.int64)
    )


def upcast_for_distances(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast matrices to the narrowest dtype that holds a sum of two squared distances between rows.

    Beyond 64 bits, fall back to Python integers, which are slow but never overflow.
    """
    max_abs = max(
        max(-int(matrix.min(initial=0)), int(matrix.max(initial=0)))
        for matrix in matrices
    )
    upper_bound = 2 * matrices[0].shape[-1] * (2 * max_abs) ** 2
    dtype = (
        np.int32
        if upper_bound < 1 << 31
        else np.int64 if upper_bound < 1 << 63 else object
    )
    return [matrix.astype(dtype, copy=False) for matrix in matrices]


def clamp_to_long(distances: np.ndarray) -> np.ndarray:
    """Cast exact distances to int64, saturating at ``MAX_LONG``."""
    if distances.dtype == object:
        distances = np.minimum(distances, MAX_LONG)
    return distances.astype(np.int64)


def saturating_sum(distance_col: str) -> Column:
    """Sum a distance column, saturating at ``MAX_LONG`` instead of failing on overflow."""
    total = F.sum(F.col(distance_col).cast("decimal(38, 0)"))
    return F.when(total > MAX_LONG, MAX_LONG).otherwise(total).cast("bigint")


def weighted_group_sums(
    rows: np.ndarray, weights: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return each group's weighted sum of rows, with its total weight in the last column."""
    weighted = np.column_stack([rows * weights[:, None], weights])
    sums = np.zeros((num_groups, weighted.shape[1]), weighted.dtype)
    for column, values in zip(sums.T, weighted.T):
        np.add.at(column, group_ids, values)
    return sums


def update_centroids(
    centroids: np.ndarray,
    df: DataFrame,
    compute_group_sums: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
) -> np.ndarray:
    """Recompute each centroid as the floored mean of its members; empty clusters are unchanged.

    ``compute_group_sums`` maps a partition's batches to ``weighted_group_sums`` results. Each task
    emits one partial sum, and only the total, about the size of the centroids, is collected to the
    driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.ravel(
            sum(group_sums.astype(object) for group_sums in compute_group_sums(batches))
        )
        indices = np.flatnonzero(sums)
        values = pa.array(sums[indices].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch({"place": indices, "value": values})

    partial_sums = df.mapInArrow(sum_partition, "place bigint, value decimal(38, 0)")
    sparse_totals = (
        partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    )
    totals = np.zeros((*centroids.shape[:-1], centroids.shape[-1] + 1), object)
    totals.flat[sparse_totals["place"].to_numpy()] = [
        int(value) for value in sparse_totals["value"].to_pylist()
    ]
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )
