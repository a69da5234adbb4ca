"""Tests for k-means against an integer reference implementation, and for its pruning bounds."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dawnchorus.llm import clustering, queries
from dawnchorus.llm.corpus import read_corpus
from dawnchorus.llm.simplex import Simplex, squared_distances
from dawnchorus.llm.vectors import MAX_LONG
from tests.llm.support import (
    INVALID_VECTORS,
    reference_kmeans,
    read_integer_vectors,
    write_embeddings,
)
from tests.support import assert_same_rows


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def brute_force(data_dir: str) -> list[dict]:
    rows = [
        row for row in read_integer_vectors(data_dir, 64) if len(row["vector"]) == 64
    ]
    rows.sort(
        key=lambda row: (
            row["vec_id"] is None,
            digest(f"1:{row['vec_id']}"),
            row["vector"],
        )
    )
    points = [row["vector"] for row in rows]
    centroids, assignments = reference_kmeans(points, points[:16], passes=3)
    inertia = Counter()
    for distance, cluster in assignments:
        inertia[cluster] += distance
    return [
        {
            "vec_id": row["vec_id"],
            "cluster": cluster,
            "distance": min(distance, MAX_LONG),
            "cluster_inertia": min(inertia[cluster], MAX_LONG),
            "inertia": min(inertia.total(), MAX_LONG),
            "centroid_sha256": digest(",".join(map(str, centroids[cluster]))),
        }
        for row, (distance, cluster) in zip(rows, assignments)
    ]


def test_vector_clusters_matches_brute_force_on_sample(spark, sample):
    report_df = queries.vector_clusters(spark, sample)
    expected = brute_force(sample)
    assert report_df.columns == list(expected[0])
    assert_same_rows(report_df, expected)


def lattice(draw: np.random.Generator) -> list[list]:
    """Generate few distinct points to force duplicate initial centroids, empty clusters and ties."""
    return np.pad(draw.integers(-1, 2, (150, 3)) / 64, ((0, 0), (0, 61))).tolist()


def far_apart(draw: np.random.Generator) -> list[list]:
    """Generate vectors with both tiny distances and ones that overflow 32- and 64-bit integers."""
    return (
        draw.normal(size=(90, 64)) * 10.0 ** draw.integers(-2, 13, (90, 1))
    ).tolist()


def too_few(draw: np.random.Generator) -> list[list]:
    return draw.normal(size=(4, 64)).tolist()


def all_zero(_: np.random.Generator) -> list[list]:
    return [[0.0] * 64] * 20


@pytest.mark.parametrize("make", [lattice, far_apart, too_few, all_zero])
def test_vector_clusters_matches_brute_force_on_edge_cases(
    spark, tmp_path, monkeypatch, make
):
    monkeypatch.setattr(clustering, "STEP_VALUES", 10_000)
    vectors = [
        *make(np.random.default_rng(0)),
        *INVALID_VECTORS,
        [],
        [1.0] * 63,
        [1.0] * 65,
    ]
    rows = [(index - 3, vector, None) for index, vector in enumerate(vectors)]
    data_dir = write_embeddings(tmp_path, [*rows, rows[1], (None, vectors[2], 1)])
    assert_same_rows(queries.vector_clusters(spark, data_dir), brute_force(data_dir))


def test_pivots_prune_comparisons_on_low_rank_data_without_changing_results(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 10)) @ rng.normal(size=(10, 64))
    vectors += rng.normal(0, 0.3, vectors.shape)
    data_dir = write_embeddings(
        tmp_path, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    single_pivot, multi_pivot = (
        clustering.cluster_vectors(embeddings_df, 16, 64, pivots=n) for n in (1, 24)
    )
    assert_same_rows(multi_pivot.members, single_pivot.members.drop("compared"))
    assert_same_rows(multi_pivot.clusters, single_pivot.clusters)
    assert multi_pivot.clusters.agg(F.sum("size")).first()[0] == embeddings_df.count()
    avg_comparisons = [
        result.members.agg(F.avg("compared")).first()[0]
        for result in (single_pivot, multi_pivot)
    ]
    assert avg_comparisons[0] == 16 and avg_comparisons[1] < 1.5


def test_stops_iterating_and_reports_convergence_when_centroids_are_stable(
    spark, tmp_path
):
    vectors = np.random.default_rng(2).normal(size=(30, 2)).tolist()
    data_dir = write_embeddings(
        tmp_path, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    single_pass, full_run = (
        clustering.cluster_vectors(embeddings_df, 3, 2, passes=n) for n in (1, 10**9)
    )
    assert full_run.converged and not single_pass.converged
    rows = sorted(
        read_integer_vectors(data_dir, 64), key=lambda row: digest(f"1:{row['vec_id']}")
    )
    points = [row["vector"] for row in rows]
    centroids, _ = reference_kmeans(points, points[:3], passes=100)
    assert [
        row.centroid for row in full_run.clusters.orderBy("cluster").collect()
    ] == centroids


@pytest.mark.parametrize("make", [lattice, far_apart])
def test_assigns_streaming_vectors_to_nearest_saved_centroid(spark, tmp_path, make):
    vectors = [*make(np.random.default_rng(3)), *INVALID_VECTORS, [1.0] * 63]
    data_dir = write_embeddings(
        tmp_path, [(n % 80 or None, vector, 0) for n, vector in enumerate(vectors)]
    )
    rows = [
        row for row in read_integer_vectors(data_dir, 64) if len(row["vector"]) == 64
    ]
    points = [row["vector"] for row in rows]
    centroids, assignments = reference_kmeans(points, points[:12], passes=0)
    clusters_df = spark.createDataFrame(
        [*enumerate(centroids)][::-1], ["cluster", "centroid"]
    )
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    stream_df = spark.readStream.schema(embeddings_df.schema).parquet(
        f"{data_dir}/embeddings.parquet"
    )
    writer = clustering.assign_clusters(stream_df, clusters_df).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/members", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    expected = [
        {
            "vec_id": row["vec_id"],
            "cluster": cluster,
            "distance": min(distance, MAX_LONG),
        }
        for row, (distance, cluster) in zip(rows, assignments)
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/members"), expected)
    assert clustering.assign_clusters(embeddings_df.limit(0), clusters_df).isEmpty()
    assert clustering.assign_clusters(embeddings_df, clusters_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="gaps"):
        clustering.assign_clusters(embeddings_df, clusters_df.filter("cluster != 3"))


@settings(deadline=None, database=None)
@given(
    st.integers(0, 10_000), st.integers(1, 9), st.sampled_from([2, 100, 10**6, 10**17])
)
def test_simplex_bounds_contain_exact_distances(seed, dimensions, max_magnitude):
    rng = np.random.default_rng(seed)
    points = rng.integers(
        -max_magnitude, max_magnitude, (30, dimensions)
    ) // rng.choice([1, 1, 50], dimensions)
    simplex = Simplex(points[:8], most_pivots=int(rng.integers(1, 9)))
    lower, upper = simplex.bounds(simplex.apexes(points), simplex.apexes(points))
    exact = np.sqrt(squared_distances(points, points).astype(float))
    assert (lower <= exact).all() and (exact <= upper).all()
    if len(simplex.pivots) > dimensions:
        assert (upper - lower <= 1e-3 * exact.max()).all()
