"""Tests for sort-based exact deduplication."""

from collections import defaultdict
from hashlib import sha256

import pytest

from dawnchorus.llm import exact_dedup
from dawnchorus.llm.corpus import select_keyed_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus,
    lowercase_ascii,
)
from tests.support import assert_same_rows

HOT_KEY_ROWS = [(1_000 + n, "Hot text" if n % 2 else "hot TEXT") for n in range(900)]
# These texts share a prefix longer than the bytes stored in a range boundary.
SHARED_PREFIX_ROWS = [
    (3_000 + n, "the same long opening, then " + str(n % 400)) for n in range(900)
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, "É"),
    (11, "é"),
    (12, "la " * 30_000 + "!"),
    (13, "ONE"),
]
EDGE_CASE_ROWS += [
    (20, "twice"),
    (20, "twice"),
    (20, "other"),
    (None, "one"),
    (None, "nameless"),
]


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_in_memory_reference(spark, keep, pick):
    ids_by_text, expected = defaultdict(list), []
    for doc_id, text in HOT_KEY_ROWS + SHARED_PREFIX_ROWS + EDGE_CASE_ROWS:
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = pick((n for n in ids if n is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        group_fields = {
            "keep_id": keep_id,
            "group_size": len(ids),
            "text_sha256": digest,
        }
        expected += [
            {"doc_id": n, "kept": index == ids.index(keep_id), **group_fields}
            for index, n in enumerate(ids)
        ]
    assert_same_rows(
        exact_dedup.find_exact_duplicates(
            create_corpus(spark, HOT_KEY_ROWS + SHARED_PREFIX_ROWS + EDGE_CASE_ROWS),
            keep,
        ),
        expected,
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = create_corpus(spark, EDGE_CASE_ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    expected = set(EDGE_CASE_ROWS) - {(1, ""), (13, "ONE"), (None, "one")}
    assert_same_rows(
        deduped_df, [{"doc_id": doc_id, "text": text} for doc_id, text in expected]
    )
    assert deduped_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduped_df)


def test_hot_key_is_split_across_ranges_and_sorted_in_one_shuffle_without_python_udfs(
    spark,
):
    texts_df = select_keyed_texts(
        create_corpus(spark, HOT_KEY_ROWS + SHARED_PREFIX_ROWS)
    )
    normalise = exact_dedup.fold_ascii_case
    range_bounds = exact_dedup._sample_range_bounds(texts_df, normalise)
    ranged_df = exact_dedup._assign_ranges(
        exact_dedup._with_range_keys(texts_df, normalise), range_bounds
    )
    assert (
        max(size for _, size in ranged_df.groupBy("range").count().collect())
        < len(HOT_KEY_ROWS) / 5
    )
    plan = (
        exact_dedup._label_duplicate_runs(ranged_df, ranged_df.doc_id)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
