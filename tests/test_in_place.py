"""In-place jobs minimize file rewrites and match the reference replay."""

import shutil
from pathlib import Path

import pytest

from dawnchorus.operators import rewrites
from dawnchorus.plans.listings import list_surveys
from dawnchorus.plans.maintenance import backfills, merges
from dawnchorus.plans.maintenance.cleanups import compact_curated_tables
from dawnchorus.plans.publishing import SURVEY_TABLE, CuratedRelease
from dawnchorus.sources import history
from dawnchorus.sources.tables import read_table
from tests.replay import Replay
from tests.support import (
    assert_same_rows,
    feed,
    form,
    list_published_files,
    query,
    settings,
    table,
    write_tables,
)
from tests.test_against_replay import EXPECTED

SURVEY_WRITERS = [
    merges.merge_form_changes,
    merges.apply_changes_surveys,
    backfills.backfill_surveys,
    backfills.backfill_repeatable,
]


def publish_multi_file_tables(spark, input_dir: str, output_dir: Path) -> Path:
    """Publish each curated table in ``input_dir`` as multiple files."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        compact_curated_tables(spark, input_dir, str(output_dir))
    return output_dir


@pytest.fixture(scope="module")
def awkward_published(spark, awkward, tmp_path_factory) -> Path:
    return publish_multi_file_tables(
        spark, awkward, tmp_path_factory.mktemp("published")
    )


@pytest.fixture(scope="module")
def one_outdated_survey(spark, tmp_path_factory) -> tuple[str, Path]:
    """Every survey has a landed form and a change event, but only one needs an update."""
    defaults = {"source_bdd": "vn01", "site": False}
    forms = [
        form(0, "k0", date_start="2021-05-01"),
        *(form(n, f"k{n}") for n in range(1, 200)),
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("source"),
        stored_surveys=[
            {"id": n, "source_id_universal": f"k{n}", **defaults} for n in range(200)
        ],
        forms_json=forms,
        landing_changes=feed(*(("U", record) for record in forms)),
    )
    return input_dir, publish_multi_file_tables(
        spark, input_dir, tmp_path_factory.mktemp("published")
    )


@pytest.mark.parametrize("job", SURVEY_WRITERS)
def test_listing_and_table_match_replay(
    spark, awkward, awkward_published, tmp_path, job
):
    output_dir = str(shutil.copytree(awkward_published, tmp_path / "out"))
    replay = Replay(awkward)
    assert_same_rows(
        job(spark, [output_dir, awkward], output_dir), EXPECTED[job](replay)
    )
    (max_id_row,) = query(awkward, "SELECT max(id) AS last FROM stored_surveys")
    published_df = list_surveys(
        read_table(spark, output_dir, SURVEY_TABLE), max_id_row["last"]
    )
    assert_same_rows(published_df, replay.survey_listing())


@pytest.mark.parametrize("job", SURVEY_WRITERS)
def test_unchanged_forms_do_not_rewrite_files(
    spark, one_outdated_survey, tmp_path, job
):
    input_dir, published_dir = one_outdated_survey
    output_dir = str(shutil.copytree(published_dir, tmp_path / "out"))
    before = list_published_files(spark, output_dir, SURVEY_TABLE)
    job(spark, [output_dir, input_dir], output_dir)
    assert (
        len(before) == 8
        and len(before - list_published_files(spark, output_dir, SURVEY_TABLE)) == 1
    )
    df = read_table(spark, output_dir, SURVEY_TABLE).selectExpr(
        "id", "isnotnull(survey_date) dated"
    )
    assert_same_rows(df, table("id dated", *((n, n == 0) for n in range(200))))


def add_surveys_incrementally(
    spark, output_dir: str, count: int, tidy: bool
) -> list[set[str]]:
    """Add ``count`` surveys, one per release; return the initial and per-release file sets."""
    snapshots = [list_published_files(spark, output_dir, SURVEY_TABLE)]
    for survey_id in range(200, 200 + count):
        with CuratedRelease(spark, output_dir, output_dir, tidy=tidy) as release:
            release.surveys.edit(
                added=spark.range(survey_id, survey_id + 1, numPartitions=1)
            )
        snapshots.append(list_published_files(spark, output_dir, SURVEY_TABLE))
    assert_same_rows(
        read_table(spark, output_dir, SURVEY_TABLE), spark.range(200 + count)
    )
    return snapshots


def test_tiered_compaction_merges_small_files_and_preserves_base_files(
    spark, one_outdated_survey, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "FAN_IN", 2)
    output_dir = str(shutil.copytree(one_outdated_survey[1], tmp_path / "100% é"))
    base_files, *snapshots = add_surveys_incrementally(spark, output_dir, 9, tidy=True)
    assert all(
        base_files < files and len(files - base_files) <= 4 for files in snapshots
    )


@pytest.mark.parametrize(("tidy", "small_bytes"), [(False, 1 << 30), (True, 100)])
def test_compaction_is_skipped_when_disabled_or_files_exceed_threshold(
    spark, one_outdated_survey, tmp_path, monkeypatch, tidy, small_bytes
):
    monkeypatch.setattr(history, "FAN_IN", 2)
    monkeypatch.setattr(rewrites, "SMALL_FILE_BYTES", small_bytes)
    output_dir = str(shutil.copytree(one_outdated_survey[1], tmp_path / "out"))
    *earlier_snapshots, final_files = add_surveys_incrementally(
        spark, output_dir, 4, tidy
    )
    assert all(files < final_files for files in earlier_snapshots)
