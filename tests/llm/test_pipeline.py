"""Pipeline integration tests on a sample with injected duplicates, junk and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from dawnchorus.llm.corpus import read_corpus
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_corpus,
    query_duckdb,
)
from tests.llm.test_packing import split_into_pieces, group_and_validate_sequences
from tests.llm.test_quality import PROSE
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def inputs(monkeypatch) -> dict[str, list[dict]]:
    """Capture the input rows of each pipeline stage, keyed by stage name."""
    rows_by_stage = {}

    def wrap_stage(name, stage):
        def run(spark, docs_df, data_dir):
            rows_by_stage[name] = rows_of(docs_df)
            return stage(spark, docs_df, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return rows_by_stage


def test_pipeline_applies_every_stage(spark, sample, tmp_path, inputs):
    sql = (
        "FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND n_chars > 3000"
    )
    text = " ".join(
        reversed(query_duckdb(sample, f"{sql} ORDER BY doc_id")[0]["text"].split())
    )
    injected_rows = [
        (-1, text),
        (-2, text.replace("T", "t")),
        (-3, f"{text} Ends."),
        (None, text),
    ]
    injected_rows += [
        (-1, text),
        (-4, "buy now " * 200),
        (-5, None),
        (-6, ""),
        (-7, EDGE_CASE_TEXTS[-1]),
    ]
    docs_df = read_corpus(spark, sample).unionByName(
        spark.createDataFrame(injected_rows, "doc_id bigint, text string"),
        allowMissingColumns=True,
    )
    docs_df = docs_df.selectExpr(
        "*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    docs_df.coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    packed_rows = rows_of(corpus_pipeline.run(spark, str(tmp_path)))

    def count_injected_ids(stage: str) -> Counter:
        return Counter(row["doc_id"] for row in inputs[stage] if row["source"] is None)

    assert count_injected_ids("exact_dedup") == {-1: 2, -2: 1, -3: 1, None: 1}
    assert count_injected_ids("jaccard_join") == {-1: 1, -3: 1}
    assert count_injected_ids("mixing") == {-3: 1}
    assert count_injected_ids("packing") == {-3: 2}
    assert all(list(rows[0]) == docs_df.columns for rows in inputs.values())
    words_before, words_after = (
        sum(len(r["text"].split()) for r in inputs[s]) for s in ("mixing", "packing")
    )
    assert words_after / words_before == pytest.approx(1.5, abs=0.01)
    expected = [
        p
        for r in inputs["packing"]
        for p in split_into_pieces(r["doc_id"], r["text"], 4096)
    ]
    assert_same_rows(packed_rows, expected)
    assert (
        len(group_and_validate_sequences(packed_rows, 4096))
        < 1.01 * sum(p["length"] for p in packed_rows) / 4096
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", {3: 2, None: 1}),
        ("exact_dedup", {1: 1, 2: 1, 3: 1}),
        ("jaccard_join", {0: 1, 1: 1, 2: 1, 3: 1}),
        ("mixing", {2: 1, 3: 4, None: 2}),
        ("packing", {0: 1, 1: 1, 2: 8, 3: 2, None: 1}),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, sample, name, expected):
    rows = [(0, None, "bare"), (1, "", "bare"), (2, EDGE_CASE_TEXTS[-1], "long")]
    rows += [(doc_id, PROSE, None) for doc_id in (3, 3, None)]
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, create_corpus(spark, rows, ", source string"), sample)
    assert Counter(row.doc_id for row in result_df.collect()) == expected


def test_empty_corpus_produces_no_sequences(spark, sample, tmp_path):
    read_corpus(spark, sample).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
