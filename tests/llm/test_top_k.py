"""Tests for exact top-k search against arbitrary-precision integer dot products."""

import math
import random

from dawnchorus.llm import top_k
from tests.support import assert_same_rows, task_totals

SPARSE_VECTOR_SCHEMA = "vec_id bigint, terms array<bigint>, weights array<bigint>"


def test_top_k_is_exact_across_shards_and_blocks_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "SHARD_ENTRIES", 100)
    monkeypatch.setattr(top_k, "BLOCK_ENTRIES", 200)
    rng = random.Random(0)
    values = [0.0, 0.0, 0.5, -0.5, -1e-9, 3.0]
    vectors = [rng.choices(values, k=rng.randrange(7)) for _ in range(120)]
    vectors += [
        [2.0**20 + 0.001, 1.0],
        [2.0**20 + 0.002],
        [2.0**30, -(2.0**30)],
        [2.0**30],
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [1.0, math.inf], [-math.inf]]
    rows = [*enumerate(vectors + invalid_vectors), (3, vectors[3]), (None, [9.0])]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)
    sparse_df = top_k.quantise(embeddings_df.selectExpr("*", "1 AS whole")).selectExpr(
        "*", "1 AS shard"
    )

    quantised = [[math.floor(1024 * x) for x in vector] for vector in vectors]
    expected = []
    for query_id, vector in enumerate(quantised):
        scores = [
            min(sum(a * b for a, b in zip(vector, candidate)), 2**63 - 1)
            for candidate in quantised
        ]
        top_matches = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:10]
        expected += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -neg_score}
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        ]
    assert_same_rows(top_k.top_k(sparse_df, sparse_df, 10), expected)


def test_handles_large_term_ids_and_few_or_no_candidates(spark):
    rows = [
        (1, [2**40, 5], [2, 3]),
        (2, [5], [-1]),
        (3, [], []),
        (4, [5], [None]),
        (5, [5], []),
    ]
    vectors_df = spark.createDataFrame(rows, SPARSE_VECTOR_SCHEMA).coalesce(1)
    result_df = top_k.top_k(
        vectors_df.filter("vec_id = 1"), vectors_df, 10, skip_own=False
    )
    assert sorted(result_df.collect()) == [(1, 1, 1, 13), (1, 2, 3, 0), (1, 3, 2, -3)]
    assert top_k.top_k(vectors_df, vectors_df.limit(0), 10).collect() == []


def test_candidates_are_shuffled_once_regardless_of_block_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(top_k, "BLOCK_ENTRIES", 4)
    vectors_df = spark.range(20_000).selectExpr(
        "id AS vec_id", "array(0) terms", "array(id) weights"
    )
    with task_totals(spark, tmp_path) as metrics:
        actual = top_k.top_k(
            vectors_df.filter("vec_id BETWEEN 1 AND 10"), vectors_df, 1
        ).collect()
    assert sorted(actual) == [(n, 1, 19_999, n * 19_999) for n in range(1, 11)]
    assert metrics["rows shuffled"] < 20_500
