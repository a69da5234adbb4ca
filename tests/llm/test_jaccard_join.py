"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from dawnchorus.llm import jaccard_join, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus,
    lowercase_ascii,
    generate_words,
    query_duckdb,
    words_of,
)
from tests.support import assert_same_rows


def brute_force(
    rows: list[tuple], shingle_size: int, threshold: str, count_links: bool = False
) -> list[dict]:
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (words_of(lowercase_ascii(text)) for _, text in rows)
    ]
    groups, (numerator, denominator) = (
        list(range(len(rows))),
        Fraction(threshold).as_integer_ratio(),
    )
    link_counts = Counter()
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        overlap = len(x & y)
        if overlap and overlap * denominator >= (len(x) + len(y) - overlap) * numerator:
            groups = [groups[a] if group == groups[b] else group for group in groups]
            link_counts.update((a, b))
    group_sizes, min_doc_ids = Counter(groups), {}
    for (doc_id, _), group in zip(rows, groups):
        if doc_id is not None:
            min_doc_ids[group] = min(doc_id, min_doc_ids.get(group, doc_id))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min_doc_ids.get(group),
            "component_size": group_sizes[group],
            **({"n_links": link_counts[row_index]} if count_links else {}),
        }
        for row_index, ((doc_id, _), shingles, group) in enumerate(
            zip(rows, shingle_sets, groups)
        )
    ]


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = generate_words(
            rng, rng.randrange(3), 20
        )
    return words


def generate_near_duplicates(rng: random.Random) -> list[tuple]:
    """Generate near-threshold clusters (without their originals), edit chains and edge cases."""
    texts, footer = [], generate_words(rng, 25)
    for num_words, num_copies, num_edits in [
        (120, 70, 2),
        (60, 40, 1),
        (300, 30, 4),
        (20, 20, 1),
    ]:
        original = generate_words(rng, num_words)
        texts += [
            edited(rng, original, num_edits) + footer * (n % 4 == 0)
            for n in range(num_copies)
        ]
    for _ in range(60):
        texts.append(
            edited(
                rng, texts[-1] if len(texts[-1]) > 50 else generate_words(rng, 90), 1
            )
        )
    texts += [generate_words(rng, rng.randrange(8)) + footer for _ in range(40)]
    texts = [
        " ".join(words) for words in texts + rng.sample(texts, 20)
    ] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return rows + [
        rows[0],
        (rows[1][0], "same id"),
        (None, texts[5].upper()),
        (None, "no id"),
    ]


@pytest.mark.parametrize(
    ("length", "threshold", "block_sets"),
    [(4, "0.85", 8), (5, "0.8", 1_000), (2, "0.5", 30)],
)
def test_similar_groups_match_brute_force(
    spark, many_chunks, monkeypatch, length, threshold, block_sets
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(jaccard_join, "_FRAGMENT_WIDTH", 64)
    rows = generate_near_duplicates(random.Random(length))
    groups_df = jaccard_join.find_similar_groups(
        create_corpus(spark, rows), length, float(threshold)
    )
    assert_same_rows(groups_df, brute_force(rows, length, threshold))


def test_counts_each_link_once_inside_and_outside_dense_core(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    rng = random.Random(7)
    original = generate_words(rng, 200)
    variants = [" ".join(edited(rng, original, n % 5)) for n in range(100)]
    rows = generate_near_duplicates(rng) + list(enumerate(variants, 1_000))
    groups_df = jaccard_join.find_similar_groups(
        create_corpus(spark, rows), count_links=True
    )
    assert_same_rows(groups_df, brute_force(rows, 5, "0.8", count_links=True))


def test_count_links_handles_empty_input(spark):
    groups_df = jaccard_join.find_similar_groups(
        create_corpus(spark, []), count_links=True
    )
    assert "n_links" in groups_df.columns and groups_df.isEmpty()


def test_near_copies_matches_brute_force_on_sample(spark, sample):
    rows = [
        tuple(row.values())
        for row in query_duckdb(sample, "SELECT doc_id, text FROM documents")
    ]
    assert_same_rows(queries.near_copies(spark, sample), brute_force(rows, 4, "0.85"))


def test_similar_pairs_report_jaccard_for_each_link_in_chain(spark):
    rows = [(n, " ".join(map(str, range(2 * n, 2 * n + 23)))) for n in range(4)]
    pairs = jaccard_join.find_similar_pairs(
        create_corpus(spark, [*rows, (9, rows[1][1])])
    ).collect()
    expected = {(n, n + 1, 17 / 21) for n in range(3)} | {(1, 9, 1.0)}
    assert {(min(a, b), max(a, b), jaccard) for a, b, jaccard in pairs} == expected


def test_drop_near_duplicates_keeps_one_row_per_group_with_inclusive_threshold(spark):
    texts = [" ".join(map(str, range(num_words))) for num_words in (24, 20, 16)]
    docs_df = create_corpus(
        spark, [(7, texts[0]), (3, texts[1]), (3, texts[1]), (1, texts[2]), (9, None)]
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs_df)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 9]
    assert deduped_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduped_df)
