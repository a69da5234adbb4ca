"""Test invariants shared by all jobs, and the CLI that runs them."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from dawnchorus.__main__ import main
from dawnchorus.jobs import get_all_jobs
from dawnchorus.operators import joins
from dawnchorus.sources.tables import read_table
from tests.support import write_tables

JOBS = get_all_jobs()
ONE_ROW_SUMMARIES = {
    "approx_portal_census",
    "detail_census",
    "survey_id_range",
    "sync_low_watermark",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every table written during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables_and_avoids_cross_joins_and_row_udfs(
    spark, empty, name, written_plans
):
    result_df = JOBS[name](spark, empty)
    assert len(result_df.collect()) == (name in ONE_ROW_SUMMARIES)
    plans = "".join([*written_plans, get_physical_plan(result_df)])
    assert not re.findall("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("changed_since", "GreaterThan(update_ts"),
        ("count_outliers", "GreaterThan(nombre,20)"),
        ("duplicate_form_drilldown", "EqualTo(carre_numnat,11158)"),
        ("duplicate_form_drilldown", "In(id_releve"),
        ("rewind_sync_markers", "GreaterThan(update_ts,1567674300)"),
        ("survey_id_range", "StringStartsWith(source_bdd,vn)"),
    ],
)
def test_filters_are_pushed_down(spark, sample, capsys, name, pushed):
    JOBS[name](spark, sample).explain("formatted")
    assert pushed in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["reconcile_counts", "reconcile_rows", "sync_low_watermark"]
)
def test_unused_payload_column_is_pruned(spark, sample, capsys, name):
    JOBS[name](spark, sample).explain("formatted")
    assert "item:string" not in capsys.readouterr().out


def test_species_counts_by_square_parses_each_payload_once(spark, sample):
    plan = get_physical_plan(JOBS["species_counts_by_square"](spark, sample))
    assert plan.count("from_json(StructField(species") == 1
    assert "from_json(StructField(observers" not in plan


def test_portal_repair_does_not_shuffle_other_portals(
    spark, sample, as_if_huge, written_plans
):
    JOBS["repair_date_place"](spark, sample)
    (plan,) = (plan for plan in written_plans if plan.startswith("Union"))
    other_portals_plan = plan.split("\n+- ")[1]
    assert "EqualTo(source_name,vn07)" in plan and "Join" not in other_portals_plan


def test_hot_key_detection_is_skipped_for_unique_keys(
    spark, sample, as_if_huge, monkeypatch
):
    monkeypatch.delattr(joins, "_salts_of_hot_keys")
    assert not JOBS["merge_landing_changes"](spark, sample).isEmpty()


def test_hot_key_detection_runs_once_per_table_without_joins(
    spark, sample, as_if_huge, monkeypatch
):
    fetched_plans = {}
    monkeypatch.setattr(
        joins, "_fetch_once", lambda plan: fetched_plans.setdefault(plan, {})
    )
    JOBS["apply_changes_surveys"](spark, sample)
    plans = [get_physical_plan(plan.rows) for plan in fetched_plans]
    assert sum(
        "stored_surveys" in plan for plan in plans
    ) == 1 and "Join" not in "".join(plans)


def test_cli_passes_typed_options_and_saves_result(spark, sample, tmp_path, capsys):
    main(
        [
            "oldest_updates",
            "--input",
            sample,
            "--count",
            "3",
            "--result",
            str(tmp_path / "top"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    main(
        [
            "rewind_sync_markers",
            "--input",
            sample,
            "--output",
            str(tmp_path),
            "--to",
            "2020-02-03",
        ],
        spark,
    )
    assert "2020-02-03 00:00:00" in capsys.readouterr().out
    assert (
        read_table(spark, str(tmp_path), "portals").select("last_ts").distinct().count()
        == 1
    )
