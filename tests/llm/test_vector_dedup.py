"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dawnchorus.llm import queries, vector_crowds, vector_dedup
from dawnchorus.llm.corpus import read_corpus
from dawnchorus.llm.sign_hashing import build_lsh_tables, compute_signatures
from tests.llm.support import INVALID_VECTORS, read_embeddings, write_embeddings
from tests.support import assert_same_rows, table


def brute_force(folder: str) -> list[dict]:
    rows = read_embeddings(folder)
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = ids
    previous = None
    while not np.array_equal(components, previous):
        previous = components
        components = np.where(adjacency, components, ids.max()).min(axis=1)
    columns = (ids, adjacency.sum(axis=1) - 1, components, ids == components)
    return table(
        "vec_id n_links component_id kept",
        *zip(*(column.tolist() for column in columns)),
    )


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the input vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def write_vector_groups(folder, rng: np.random.Generator, *groups: np.ndarray) -> str:
    vectors = np.vstack(groups).tolist()
    ids = rng.permutation(len(vectors)).tolist()
    return write_embeddings(
        folder, [(n - 50, vector, n % 3) for n, vector in zip(ids, vectors)]
    )


def mixed(folder) -> str:
    """Write pairs around the threshold, a chain, exact duplicates, and tight and loose clusters."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 64))
    centroids = rng.normal(size=(2, 64))
    chain = [base_vectors[:1]]
    for _ in range(40):
        chain.append(rotate_vectors(rng, chain[-1], 0.92))
    return write_vector_groups(
        folder,
        rng,
        base_vectors,
        rotate_vectors(rng, base_vectors[:200], rng.uniform(0.88, 0.92, 200)) * 1e6,
        *chain,
        base_vectors[[7] * 60 + [8] * 2],
        rotate_vectors(rng, centroids[[0] * 400], 1 - rng.exponential(0.015, 400)),
        rotate_vectors(rng, centroids[[1] * 100], 0.95),
    )


def test_links_and_components_match_brute_force(spark, tmp_path):
    folder = mixed(tmp_path)
    report = queries.near_vectors(spark, folder)
    expected = brute_force(folder)
    assert report.columns == list(expected[0])
    assert_same_rows(report, expected)


def test_splitting_buckets_does_not_drop_or_duplicate_links(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 16)
    folder = mixed(tmp_path)
    assert_same_rows(queries.near_vectors(spark, folder), brute_force(folder))


def test_large_dense_cluster_does_not_inflate_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(1)
    shuffle_stats = []
    original_fn = vector_dedup._by_lot

    def record_shuffle_stats(assignments, *args):
        block_pair_counts = assignments.groupBy(*vector_dedup._BLOCK_PAIR_KEYS).count()
        shuffle_stats.append(
            block_pair_counts.selectExpr("zeroifnull(sum(count))", "max(count)").first()
        )
        return original_fn(assignments, *args)

    monkeypatch.setattr(vector_dedup, "_by_lot", record_shuffle_stats)
    base_vectors = rng.normal(size=(2_000, 64))
    folder = write_vector_groups(
        tmp_path,
        rng,
        base_vectors,
        rotate_vectors(rng, base_vectors[[0] * 1_000], 0.995),
    )
    assert_same_rows(queries.near_vectors(spark, folder), brute_force(folder))
    *screening_stats, (shuffled_vector_count, _) = shuffle_stats
    assert shuffled_vector_count < 100
    for row_count, max_group_size in screening_stats:
        assert (
            row_count < 1.1 * 3_000 * vector_dedup.TABLES_PER_PASS
            and max_group_size < 3 * 64
        )


def test_handles_edge_case_vectors_and_ids(spark, tmp_path, as_if_huge):
    singletons = [*INVALID_VECTORS, [], [0.0, -0.0, 0.0]] * 2 + [
        [3.0, 1.0],
        [-3.0, -1.0, 0.0],
    ]
    rows = [(100 + n, vector, None) for n, vector in enumerate(singletons)]
    # The first two have a cosine similarity of exactly 0.9. The third is parallel to the first.
    rows += [
        (1, [3.0, 1.0, 0.0], 0),
        (0, [3.0, 0.0, 1.0], 1),
        (None, [3.0, 1.0, -0.0], 0),
    ]
    rows += [(2, [math.ldexp(x, 900) for x in (1, 1, 1, 1)], 0)] * 2
    rows += [
        (3, [math.ldexp(x, -900) for x in (1, 1, 1, 1)], 0),
        (None, [1.0] * 9_000, 0),
    ]
    expected = table(
        "vec_id n_links component_id kept",
        *[(100 + n, 0, 100 + n, True) for n in range(len(singletons))],
        *[(1, 2, 0, False), (0, 2, 0, True), (None, 2, 0, False)],
        *[(2, 2, 2, True), (2, 2, 2, True), (3, 2, 2, False), (None, 0, None, True)],
    )
    folder = write_embeddings(tmp_path, rows, pa.float64())
    assert_same_rows(queries.near_vectors(spark, folder), expected)


def test_dedup_preserves_columns_and_distinguishes_reused_ids(spark, tmp_path):
    retained_rows = [
        (1, [1.0, 0.0], 0),
        (2, [0.0, 1.0], 1),
        (None, [-1.0, 0.0], 2),
        (3, None, 3),
    ]
    duplicate_rows = [(2, [9.0, 1.0], 4), (None, [1.0, 9.0], 5), (4, [1.0, 0.0], 6)]
    folder = write_embeddings(tmp_path, [*retained_rows, *duplicate_rows])
    conflicting_columns = {name: F.lit("own") for name in ("whole", "kept", "digest")}
    embeddings = read_corpus(spark, folder, "embeddings").withColumns(
        conflicting_columns
    )
    deduplicated = vector_dedup.drop_near_duplicate_vectors(embeddings)
    assert deduplicated.columns == embeddings.columns
    assert_same_rows(
        deduplicated, embeddings.filter(F.col("label") < len(retained_rows))
    )
    assert vector_dedup.drop_near_duplicate_vectors(embeddings.limit(0)).isEmpty()


@pytest.mark.parametrize("bits", [8, 20])
def test_false_negative_rate_at_threshold_is_within_tolerance(bits):
    rng = np.random.default_rng(2)
    tables = build_lsh_tables(bits, 0.9, miss_chance=0.02, seed=0)
    vectors = rng.normal(size=(20_000, 64))
    differing_bits = compute_signatures(vectors, 0) ^ compute_signatures(
        rotate_vectors(rng, vectors, 0.9), 0
    )
    shares_bucket = np.any(
        [~(differing_bits & mask).any(axis=1) for mask in tables.masks], axis=0
    )
    within_hamming_limit = (
        np.bitwise_count(differing_bits.view(np.uint64)).sum(axis=1)
        <= tables.most_differing
    )
    assert 0.005 < 1 - (shares_bucket & within_hamming_limit).mean() < 0.025


def test_clusters_with_different_dimensions_are_not_merged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    vectors = [
        vector
        for dim in (8, 9)
        for vector in rotate_vectors(rng, np.ones((50, dim)), 0.999)
    ]
    folder = write_embeddings(
        tmp_path, [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    )
    expected = table(
        "vec_id n_links component_id", *[(n, 49, n - n % 50) for n in range(100)]
    )
    assert_same_rows(queries.near_vectors(spark, folder), expected)


def test_clusters_missed_by_sampling_are_detected_in_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 32)
    monkeypatch.setattr(vector_crowds, "_MOST_SAMPLED", 3)
    rng = np.random.default_rng(4)
    assignment_counts = {}
    original_screen = vector_dedup._screen

    def record_assignment_counts(nodes, count, tables):
        unclustered = nodes.withColumn("core", F.lit(vector_crowds.NO_CORE))
        for name, df in {"found": nodes, "unfound": unclustered}.items():
            assignment_counts[name] = vector_dedup._assign_block_pairs(
                df, tables, range(len(tables.masks))
            ).count()
        return original_screen(nodes, count, tables)

    monkeypatch.setattr(vector_dedup, "_screen", record_assignment_counts)
    base_vectors = rng.normal(size=(100, 64))
    clusters = rotate_vectors(rng, base_vectors[:10].repeat(300, 0), 0.995)
    borderline = rotate_vectors(rng, base_vectors[:10], 0.9)
    folder = write_vector_groups(tmp_path, rng, base_vectors, clusters, borderline)
    assert_same_rows(queries.near_vectors(spark, folder), brute_force(folder))
    assert assignment_counts["found"] < assignment_counts["unfound"] / 3
