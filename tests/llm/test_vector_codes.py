"""Tests for product quantisation: parity with an integer reference and encode/decode round trips."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from dawnchorus.llm import part_trie, queries, vector_codes
from dawnchorus.llm.corpus import read_corpus
from dawnchorus.llm.vectors import MAX_LONG
from tests.llm.support import (
    INVALID_VECTORS,
    assert_conflicting_columns_preserved,
    reference_kmeans,
    read_integer_vectors,
    write_embeddings,
)
from tests.support import assert_same_rows, rows_of


def brute_force(data_dir: str) -> list[dict]:
    rows = read_integer_vectors(data_dir, 256)
    rows.sort(key=lambda row: (row["vec_id"] is None, row["vec_id"], row["vector"]))
    width, codebook_values, subspace_assignments = len(rows[0]["vector"]) // 16, [], []
    for start in range(0, 16 * width, width):
        subvectors = [row["vector"][start : start + width] for row in rows]
        codebook, assignments = reference_kmeans(subvectors, subvectors[:64], passes=2)
        codebook_values += [str(value) for centroid in codebook for value in centroid]
        subspace_assignments.append(assignments)
    error_by_label = Counter()
    for row, row_assignments in zip(rows, zip(*subspace_assignments)):
        row["code"] = "".join(
            f"{centroid_id:02x}" for _, centroid_id in row_assignments
        )
        row["error"] = sum(distance for distance, _ in row_assignments)
        error_by_label[row["label"]] += row["error"]
    return [
        {
            "vec_id": row["vec_id"],
            "code": row["code"],
            "error": min(row["error"], MAX_LONG),
            "label_error": min(error_by_label[row["label"]], MAX_LONG),
            "codebooks_sha256": sha256(",".join(codebook_values).encode()).hexdigest(),
        }
        for row in rows
    ]


def test_report_matches_brute_force_on_sample(spark, sample):
    report_df = queries.compressed_vectors(spark, sample)
    expected = brute_force(sample)
    assert report_df.columns == list(expected[0])
    assert_same_rows(report_df, expected)


RNG = np.random.default_rng(0)
EDGE_CASE_TABLES = {
    "ties and shared prefixes": RNG.integers(-2, 2, (200, 64)) / 256,
    "beyond 64 bits": RNG.normal(size=(90, 32)) * 10.0 ** RNG.integers(-2, 12, (90, 1)),
    "fewer vectors than entries": RNG.normal(size=(5, 16)),
}


@pytest.mark.parametrize("name", EDGE_CASE_TABLES)
def test_report_matches_brute_force_on_edge_case_tables(
    spark, tmp_path, monkeypatch, as_if_huge, name
):
    monkeypatch.setattr(vector_codes, "BLOCK_VALUES", 1)
    vectors = [*INVALID_VECTORS, *EDGE_CASE_TABLES[name].tolist()]
    rows = [(n - 9, vector, [None, 0, 0, 7][n % 4]) for n, vector in enumerate(vectors)]
    data_dir = write_embeddings(tmp_path, [*rows, rows[6], (None, vectors[7], None)])
    assert_same_rows(queries.compressed_vectors(spark, data_dir), brute_force(data_dir))


def test_reconstruction_error_matches_reported_error_and_invalid_vectors_get_null_codes(
    spark, tmp_path
):
    vectors = [
        *np.random.default_rng(1).normal(size=(300, 10)).tolist(),
        None,
        [],
        [1.0] * 11,
    ]
    data_dir = write_embeddings(
        tmp_path, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(
        embeddings_df, parts=4, entries=256, scale=100
    )
    round_trip_df = codebooks.encode(embeddings_df).withColumn(
        "decoded", codebooks.decode("code")
    )
    assert_conflicting_columns_preserved(round_trip_df)
    for row in rows_of(round_trip_df):
        if row["vec_id"] >= 300:
            assert row["code"] is row["error"] is row["decoded"] is None
        else:
            residual = np.floor(np.array(row["embedding"]) * 100) - row["decoded"]
            assert len(row["code"]) == 4 and residual @ residual == row["error"]


def test_codebooks_fitted_on_empty_table_produce_null_codes(spark, sample):
    embeddings_df = read_corpus(spark, sample, "embeddings")
    codebooks = vector_codes.fit_codebooks(embeddings_df.limit(0), parts=16, entries=64)
    assert codebooks.encode(embeddings_df).agg(F.count("code")).first()[0] == 0


@pytest.mark.parametrize("step", [1, 50, 1 << 16])
@pytest.mark.parametrize("width", [1, 5])
def test_trie_finds_nearest_centroids_for_any_batch_size(monkeypatch, step, width):
    monkeypatch.setattr(part_trie, "STEP_DISTANCES", step)
    subvectors, codebook = np.split(
        np.random.default_rng(2).integers(-2, 2, (607, width)), [600]
    )
    trie = part_trie.SubvectorTrie(subvectors)
    distinct, counts = np.unique(subvectors, axis=0, return_counts=True)
    assert np.array_equal(trie.leaves, distinct) and np.array_equal(
        trie.weights, counts
    )
    centroid_ids, errors = trie.nearest(codebook)
    distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
    assert np.array_equal(centroid_ids[trie.leaf_of], distances.argmin(axis=1))
    assert np.array_equal(errors[trie.leaf_of], distances.min(axis=1))


@pytest.mark.parametrize("count", [0, 40])
def test_reloaded_codebooks_produce_same_codes(spark, tmp_path, count):
    vectors = np.random.default_rng(5).normal(size=(60, 10)).tolist()
    data_dir = write_embeddings(
        tmp_path, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    fitted = vector_codes.fit_codebooks(
        embeddings_df.filter(F.col("vec_id") < count), 4, 8, scale=100
    )
    fitted.to_table(spark).write.parquet(f"{tmp_path}/codebooks")
    saved_df = spark.read.parquet(f"{tmp_path}/codebooks")
    loaded = vector_codes.Codebooks.from_table(saved_df)
    assert np.array_equal(loaded.entries, fitted.entries)
    assert_same_rows(loaded.encode(embeddings_df), fitted.encode(embeddings_df))
    with pytest.raises(ValueError, match="gaps"):
        vector_codes.Codebooks.from_table(saved_df.union(saved_df))
