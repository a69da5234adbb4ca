"""Tests for source mixing: water-filling target allocation and document sampling."""

import random
from collections import Counter, defaultdict

import pytest

from dawnchorus.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus,
    words_of,
)
from tests.support import assert_same_rows, rows_of


def compute_targets_by_bisection(
    sizes: dict, weights: dict, epochs: float, max_epochs: float
) -> dict:
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        targets = {
            name: min(level * weights[name], max_epochs * size)
            for name, size in sizes.items()
        }
        is_under_budget = sum(targets.values()) < epochs * sum(sizes.values())
        low, high = (level, high) if is_under_budget else (low, level)
    return targets


@pytest.mark.parametrize(
    ("epochs", "targets"),
    [(1, [20, 200, 900, 0, 0]), (9, [20, 200, 2_000, 0, 0]), (0, [0] * 5)],
)
def test_redistributes_excess_from_capped_sources(spark, epochs, targets):
    rows = [(0, 10, 5.0), (1, 100, 1.0), (2, 1_000, 1.0), (3, 0, 1.0), (4, 10, None)]
    sources_df = spark.createDataFrame(
        rows, "source int, source_size bigint, weight double"
    )
    allocations = sorted(
        mixing.allocate_targets(sources_df.coalesce(1), epochs, max_epochs=2).collect()
    )
    assert [row.target for row in allocations] == pytest.approx(targets)


def test_report_meets_targets_regardless_of_partitioning(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    source_names = ["", "Z", "a", "hot", "é", "￿", "😀", None]
    rows = [
        (n, "w " * rng.randrange(1, 200), rng.choice(source_names + ["hot"] * 8))
        for n in range(900)
    ]
    rows += [(-1 - n, text, "hot") for n, text in enumerate(EDGE_CASE_TEXTS[:-1])] + [
        (-9, None, "bare")
    ]
    docs_df = create_corpus(spark, rows, ", source string")
    docs_df.write.parquet(f"{tmp_path}/a/documents.parquet")
    docs_df.repartition(5, "text").write.parquet(f"{tmp_path}/b/documents.parquet")
    report_rows = rows_of(queries.source_mix(spark, f"{tmp_path}/a"))
    monkeypatch.setattr(mixing, "SLOT_BITS", 2)
    assert_same_rows(queries.source_mix(spark, f"{tmp_path}/b"), report_rows)

    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], [3, 1, 2] * 3))
    targets = compute_targets_by_bisection(sizes, weights, 1.5, 2.0)
    expected = [
        {
            "doc_id": doc_id,
            "size": len(words_of(text)),
            "source_size": sizes[s],
            "target": targets[s],
        }
        for doc_id, text, s in rows
    ]
    assert_same_rows(report_rows, expected)
    for row in report_rows:
        sampled_sizes[row["source"]] += row["taken"]
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    assert sampled_sizes == pytest.approx(targets, abs=20)


def test_mix_upsamples_whole_rows_and_varies_with_seed(spark, as_if_huge):
    rows = [(n, "a b c", "web") for n in range(200)] + [(500, "left out", "spam")]
    rows += [(300, EDGE_CASE_TEXTS[-1], "book"), (301, "x", "book"), (301, "x", "book")]
    docs_df = create_corpus(spark, [*rows, (None, "no id", "book")], ", source string")
    weight_fn = mixing.weights_by_name({"web": 1, "book": 1_000})
    counts_by_seed = defaultdict(Counter)
    for seed in range(2):
        mixed_df = mixing.mix_sources(
            docs_df, weight_fn, (2 * 30_004 + 900) / 30_606, 2, seed
        )
        counts_by_seed[seed].update(row.doc_id for row in mixed_df.collect())
        assert [counts_by_seed[seed][doc_id] for doc_id in (300, 301, None, 500)] == [
            2,
            4,
            2,
            0,
        ]
        assert Counter(counts_by_seed[seed][doc_id] for doc_id in range(200)) == {
            1: 100,
            2: 100,
        }
    assert counts_by_seed[0] != counts_by_seed[1]
    assert mixed_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(mixed_df)
