"""Tests that observations reference the correct survey, whichever jobs write the two tables."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.plans.loading import curated
from dawnchorus.plans.maintenance import merges
from dawnchorus.sources.releases import InvalidRowsError, current_manifest
from dawnchorus.sources.tables import read_curated
from tests.replay import Replay
from tests.support import assert_same_rows, form, observation, write_tables


def read_rows_with_form_keys(spark, curated_dir: str) -> DataFrame:
    surveys_df, observations_df = read_curated(spark, curated_dir)
    form_keys_df = surveys_df.selectExpr(
        "id AS id_releve", "source_id_universal AS form_key"
    )
    return observations_df.join(form_keys_df, "id_releve", "left")


@pytest.mark.parametrize(
    "jobs",
    [
        (merges.apply_changes_surveys, merges.apply_changes_observations),
        (merges.apply_changes_observations, merges.merge_form_changes),
    ],
)
def test_separate_merges_into_same_directory_assign_consistent_ids(
    spark, sample, tmp_path, jobs
):
    for job in jobs:
        job(spark, sample, str(tmp_path))
    expected = [
        {
            column: row[column]
            for column in ("seq", "detail_pos", "source_id", "form_key")
        }
        for row in Replay(sample).apply_feed().row_listing()
    ]
    assert_same_rows(read_rows_with_form_keys(spark, str(tmp_path)), expected)


def test_reloads_preserve_form_references(spark, tmp_path):
    lookup_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def build_sources(start: int, end: int) -> list:
        ids_df = spark.range(start, end).selectExpr(
            "id", "string(id) AS id_form_universal"
        )
        items = {
            "forms_json": F.format_string(form(0, "%d")["item"], "id"),
            "observations_json": F.lit(observation(0, None)["item"]),
        }
        return [
            {name: ids_df.withColumn("item", item) for name, item in items.items()},
            lookup_dir,
        ]

    def count_by_form_match() -> dict:
        is_match = F.expr("form_key <=> string(source_id)")
        return dict(
            read_rows_with_form_keys(spark, output_dir)
            .groupBy(is_match)
            .count()
            .collect()
        )

    curated.full_rebuild(spark, build_sources(0, 67_000), output_dir)
    curated.load_surveys(spark, build_sources(100, 68_000), output_dir)
    assert count_by_form_match() == {True: 66_900}
    curated.load_observations(spark, build_sources(67_900, 68_100), output_dir)
    curated.load_surveys(spark, build_sources(67_800, 68_200), output_dir)
    assert count_by_form_match() == {True: 200}


@pytest.mark.parametrize(
    "job", [merges.merge_form_changes, merges.merge_observation_changes]
)
def test_rejects_table_inconsistent_with_other_published_table(spark, tmp_path, job):
    def write_stored_tables(form_key: str) -> str:
        return write_tables(
            tmp_path / form_key,
            stored_surveys=[{"id": 1, "source_id_universal": form_key}],
            stored_observations=[{"id": 1, "id_releve": 1}],
        )

    output_dir = str(tmp_path / "out")
    merges.cascade_form_deletes(spark, write_stored_tables("ours"), output_dir)
    with pytest.raises(InvalidRowsError, match="as published"):
        job(spark, write_stored_tables("theirs"), output_dir)
    assert current_manifest(spark, output_dir).number == 1
