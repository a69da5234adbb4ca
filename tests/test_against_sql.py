"""Test job results against their cross-check SQL queries in DuckDB."""

from pathlib import Path

import pytest

from dawnchorus import plans, streaming
from dawnchorus.crosscheck import build_job_sql
from dawnchorus.jobs import get_all_jobs
from dawnchorus.plans.ecology import communities
from tests.support import assert_same_rows, query

JOBS = get_all_jobs()
FOLDERS = [Path(package.__file__).parent for package in (plans, streaming)]
JOBS_WITH_SQL = sorted(
    {path.stem for folder in FOLDERS for path in folder.rglob("*.sql")}
    - {"shared_relations"}
)


@pytest.mark.parametrize(
    "name",
    ["check_constraints", "duplicate_surveys", "full_rebuild", "surveys_in_squares"],
)
def test_salted_joins_match_sql(spark, awkward, as_if_huge, name):
    assert_same_rows(
        JOBS[name](spark, awkward), query(awkward, build_job_sql(JOBS[name]))
    )


def test_cooccurrence_with_split_batches_matches_sql(spark, awkward, monkeypatch):
    monkeypatch.setattr(communities, "_MATRIX_SPECIES", 4)
    job = communities.species_cooccurrence
    assert_same_rows(job(spark, awkward), query(awkward, build_job_sql(job)))
