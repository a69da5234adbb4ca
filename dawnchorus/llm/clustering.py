"""K-means clustering in exact integer arithmetic, pruning most distance computations with bounds.

Each vector's distances to a few pivots are computed once and stored as its apex coordinates (see
``simplex``). In every iteration the apexes bound its distance to each centroid. Exact distances are
computed only for centroids whose lower bound is at most the smallest upper bound, so the result
matches a brute-force search. Vectors are never shuffled; tasks exchange only per-centroid sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.llm.corpus import ensure_file_backed, materialise
from dawnchorus.llm.simplex import Simplex
from dawnchorus.llm.vectors import (
    quantise_vectors,
    clamp_to_long,
    as_matrix,
    is_finite,
    saturating_sum,
    update_centroids,
    weighted_group_sums,
    upcast_for_distances,
)
from dawnchorus.llm.words import run_bounds
from dawnchorus.sources.scratch import scratch_folder, scratch_scope

# Limit on the number of component-wise differences a task holds in memory at once.
STEP_VALUES = 4 << 20
_MEMBERS_SCHEMA = "vec_id bigint, cluster int, distance bigint, compared int"


@dataclass(frozen=True)
class ClusteringResult:
    """The result of ``cluster_vectors``.

    ``members`` has each vector's ``vec_id``, ``cluster``, squared ``distance`` and ``compared``,
    the number of centroids left after pruning. ``clusters`` has each ``cluster`` with its
    ``centroid``, its ``size`` and its ``inertia``, the sum of its members' distances.
    ``converged`` is true if an iteration left every centroid unchanged.
    """

    members: DataFrame
    clusters: DataFrame
    converged: bool


class _Centroids:
    """Executor-side nearest-centroid search for one iteration."""

    def __init__(self, points: np.ndarray, simplex: Simplex):
        self._points = points
        self._simplex = simplex
        self._apexes = simplex.apexes(points)

    def _steps(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_rows = max(1, STEP_VALUES // self._points.size)
        for batch in batches:
            yield from (
                batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
            )

    def _contenders(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a vector-by-centroid mask of the candidates for nearest centroid."""
        lower, upper = self._simplex.bounds(as_matrix(batch["apex"]), self._apexes)
        return lower <= upper.min(axis=1, keepdims=True)

    def _nearest(
        self, vectors: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each vector's nearest candidate and exact distance. Ties go to the lowest index."""
        (rows, clusters), (vectors, points) = (
            candidates.nonzero(),
            upcast_for_distances(vectors, self._points),
        )
        distances = ((vectors[rows] - points[clusters]) ** 2).sum(axis=1)
        min_distances = np.minimum.reduceat(distances, run_bounds(rows)[:-1])
        best = np.flatnonzero(distances == min_distances[rows])
        return clusters[best[run_bounds(rows[best])[:-1]]], min_distances

    def tallies(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield vector sums by nearest centroid, skipping distances if only one candidate is left."""
        for batch in self._steps(batches):
            vectors = as_matrix(batch["vector"])
            candidates = self._contenders(batch)
            clusters = candidates.argmax(axis=1)
            ambiguous = candidates.sum(axis=1) > 1
            clusters[ambiguous], _ = self._nearest(
                vectors[ambiguous], candidates[ambiguous]
            )
            weights = np.ones(len(batch), np.int64)
            yield weighted_group_sums(
                *upcast_for_distances(vectors), weights, clusters, len(self._points)
            )

    def members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the cluster assignments for ``ClusteringResult.members``."""
        for batch in self._steps(batches):
            candidates = self._contenders(batch)
            clusters, distances = self._nearest(as_matrix(batch["vector"]), candidates)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": clusters.astype(np.int32),
                    "distance": clamp_to_long(distances),
                    "compared": candidates.sum(axis=1, dtype=np.int32),
                }
            )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _filter_valid_embeddings(df: DataFrame, dimensions: int) -> DataFrame:
    valid = df.filter((F.size("embedding") == dimensions) & is_finite())
    return valid.select(F.col("vec_id").cast("bigint"), "embedding")


def _build_simplex(centroids: np.ndarray, pivots: int) -> Simplex:
    """Build a simplex whose base is near the centroids, to keep the distance bounds tight.

    Averaging pulls centroids towards the origin and flooring shifts them along the diagonal, so
    the base spans the diagonal too.
    """
    diagonal = np.outer(
        [0, np.abs(centroids).max()], np.ones(centroids.shape[1], np.int64)
    )
    return Simplex(np.vstack([diagonal, centroids]), pivots)


def _project_vectors(kept: DataFrame, scale: int, simplex: Simplex) -> DataFrame:
    """Quantise each embedding to an integer ``vector`` and compute its ``apex``."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = quantise_vectors(batch["embedding"], scale)
            columns = (
                batch["vec_id"],
                _to_list_array(vectors),
                _to_list_array(simplex.apexes(vectors)),
            )
            yield pa.record_batch(list(columns), ["vec_id", "vector", "apex"])

    return kept.mapInArrow(
        project, "vec_id bigint, vector array<bigint>, apex array<double>"
    )


def _summarise_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    centroid_table = pa.table(
        {"cluster": cluster_ids, "centroid": _to_list_array(centroids)}
    )
    totals = members.groupBy("cluster").agg(
        F.count("*").alias("size"), saturating_sum("distance").alias("inertia")
    )
    return (
        members.sparkSession.createDataFrame(centroid_table)
        .join(totals, "cluster", "left")
        .fillna(0)
    )


def cluster_vectors(
    embeddings: DataFrame,
    clusters: int,
    dimensions: int,
    scale: int = 64,
    passes: int = 3,
    seed: int = 1,
    pivots: int = 24,
) -> ClusteringResult:
    """Run k-means with ``clusters`` centroids on rows of ``vec_id`` and ``embedding``.

    Components are quantised to floor(scale * x). The initial centroids are the vectors with the
    smallest SHA-256 of ``<seed>:<vec_id>``, and they also supply up to ``pivots`` pivots. Each
    iteration moves every centroid to the floor of its members' mean; empty clusters keep their
    centroid. A final pass assigns the vectors. Ties go to the lowest cluster id.

    Vectors are dropped if they are null, differ in length from ``dimensions``, or contain a null
    or non-finite component. Duplicate rows are each counted and returned, and rows with a null id
    are chosen last as initial centroids. The number of centroids is capped at the number of
    vectors, so empty input gives empty results. Other columns are ignored. All arithmetic is
    exact, but components and reported distances are clamped to the range of a long.
    """
    if min(clusters, dimensions, scale, pivots) < 1:
        raise ValueError("clusters, dimensions, scale and pivots must be positive")
    spark = embeddings.sparkSession
    valid = _filter_valid_embeddings(
        ensure_file_backed(embeddings.select("vec_id", "embedding")), dimensions
    )
    sample_key = F.sha2(F.concat(F.lit(f"{seed}:"), "vec_id"), 256)
    ordered = valid.withColumn("draw", sample_key).orderBy(
        F.asc_nulls_last("draw"), "embedding"
    )
    centroids = quantise_vectors(ordered.limit(clusters).toArrow()["embedding"], scale)
    if not len(centroids):
        members = spark.createDataFrame([], _MEMBERS_SCHEMA)
        return ClusteringResult(
            members, _summarise_clusters(members, centroids), converged=True
        )

    simplex = _build_simplex(centroids, pivots)
    path = scratch_folder(spark)
    converged = False
    with scratch_scope(spark):
        projected = materialise(_project_vectors(valid, scale, simplex))
        for _ in range(passes):
            new_centroids = update_centroids(
                centroids, projected, _Centroids(centroids, simplex).tallies
            )
            if converged := np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        assigned = projected.mapInArrow(
            _Centroids(centroids, simplex).members, _MEMBERS_SCHEMA
        )
        members = materialise(assigned, path)
    return ClusteringResult(members, _summarise_clusters(members, centroids), converged)


def assign_clusters(
    embeddings: DataFrame, clusters: DataFrame, scale: int = 64, pivots: int = 24
) -> DataFrame:
    """Assign new vectors to the ``clusters`` of a ``ClusteringResult``, which may have been saved.

    Given the same ``scale``, the output is consistent with its ``members``. This takes one scan and
    no shuffle, so ``embeddings`` may be a streaming DataFrame. Invalid vectors, ties, duplicate
    rows and other columns are handled as in ``cluster_vectors``. The result is empty if either
    input is empty.
    """
    centroid_table = clusters.select("cluster", "centroid").toArrow().sort_by("cluster")
    if centroid_table["cluster"].to_pylist() != list(range(len(centroid_table))):
        raise ValueError(
            "The clusters must be numbered 0, 1, ... without gaps or repeats"
        )
    if not len(centroid_table):
        return embeddings.sparkSession.createDataFrame([], _MEMBERS_SCHEMA)
    centroids = as_matrix(centroid_table["centroid"])
    simplex = _build_simplex(centroids, pivots)
    projected = _project_vectors(
        _filter_valid_embeddings(embeddings, centroids.shape[1]), scale, simplex
    )
    return projected.mapInArrow(_Centroids(centroids, simplex).members, _MEMBERS_SCHEMA)
