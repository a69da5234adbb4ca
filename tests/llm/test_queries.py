"""Tests that reports match their reference SQL and handle empty tables."""

import pytest

from dawnchorus.llm import queries
from dawnchorus.llm.corpus import read_corpus
from tests.llm.support import query_duckdb
from tests.support import assert_same_rows

QUERIES_WITH_SQL = [
    queries.exact_copies,
    queries.repeated_passages,
    queries.nearest_vectors,
]
QUERIES_WITHOUT_SQL = [
    queries.source_mix,
    queries.packed_sequences,
    queries.near_copies,
    queries.quality_scores,
    queries.license_notices,
    queries.vector_clusters,
    queries.compressed_vectors,
    queries.near_vectors,
]


@pytest.mark.parametrize("report", QUERIES_WITH_SQL)
def test_report_matches_reference_sql(spark, sample, report):
    assert_same_rows(
        report(spark, sample), query_duckdb(sample, queries.build_report_sql(report))
    )


@pytest.fixture(scope="module")
def empty(spark, sample, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents", "embeddings"):
        read_corpus(spark, sample, table).limit(0).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("report", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_table_produces_empty_report(spark, empty, report):
    assert report(spark, empty).collect() == []
