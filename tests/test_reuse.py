"""Tests that in-place runs do work proportional to their changes and never reapply an event."""

import json
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from dawnchorus.operators import observers
from dawnchorus.plans.loading.landing import (
    compact_landing_tables,
    land_files,
    merge_landing_changes,
)
from dawnchorus.plans.maintenance.incremental import apply_new_changes
from dawnchorus.plans.maintenance.merges import merge_observation_changes
from dawnchorus.plans.maintenance.repairs import repair_date_place
from dawnchorus.plans.publishing import CuratedRelease, EventConsistencyError
from dawnchorus.sources.releases import Release, current_manifest
from dawnchorus.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    feed,
    form,
    observation,
    list_published_files,
    settings,
    table,
    task_totals,
    write_table,
    write_tables,
)

LANDED_ROWS = [{**observation(n, "k"), "update_ts": 5} for n in range(80)]


def write_landing_rows(input_dir, rows: list[dict]) -> str:
    (input_dir / "observations_json").mkdir(parents=True)
    (input_dir / "observations_json" / "rows.jsonl").write_text(
        "\n".join(map(json.dumps, rows))
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Return a directory whose observations landing table is split across eight files."""
    output_dir = tmp_path_factory.mktemp("landed")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        land_files(
            spark,
            write_landing_rows(tmp_path_factory.mktemp("inbox"), LANDED_ROWS),
            str(output_dir),
        )
    assert len(list_published_files(spark, str(output_dir), "observations_json")) == 8
    return output_dir


def test_ingestion_rewrites_only_files_with_updated_rows(spark, landed, tmp_path):
    output_dir = str(shutil.copytree(landed, tmp_path / "out"))
    updated = {**LANDED_ROWS[0], "item": None}
    inserted = {**observation(99, None), "update_ts": None}
    input_dir = write_landing_rows(
        tmp_path / "in",
        [updated, inserted, *LANDED_ROWS[1:79], {**LANDED_ROWS[79], "update_ts": 4}],
    )
    file_sets = [list_published_files(spark, output_dir, "observations_json")]
    for _ in range(2):
        assert_same_rows(
            land_files(spark, input_dir, output_dir),
            [updated, inserted, *LANDED_ROWS[1:]],
        )
        file_sets.append(list_published_files(spark, output_dir, "observations_json"))
    assert len(file_sets[0] - file_sets[1]) == 1 and file_sets[1] == file_sets[2]


def test_merge_without_broadcast_rewrites_only_affected_files(
    spark, landed, tmp_path, as_if_huge
):
    output_dir = str(shutil.copytree(landed, tmp_path / "out"))
    updated = {**LANDED_ROWS[0], "update_ts": 1}
    input_dir = write_tables(
        tmp_path / "in", landing_changes=feed(("U", updated), ("D", LANDED_ROWS[79]))
    )
    files_before = list_published_files(spark, output_dir, "observations_json")
    result_df = merge_landing_changes(spark, [output_dir, input_dir], output_dir)
    unchanged_rows = [{**row, "last_seq": None} for row in LANDED_ROWS[1:79]]
    assert_same_rows(result_df, [{**updated, "last_seq": 1}, *unchanged_rows])
    assert_same_rows(
        read_table(spark, output_dir, "observations_json"),
        [updated, *LANDED_ROWS[1:79]],
    )
    assert (
        len(files_before - list_published_files(spark, output_dir, "observations_json"))
        == 2
    )


def test_compaction_merges_small_files_into_one_sorted_file(spark, landed, tmp_path):
    output_dir = str(shutil.copytree(landed, tmp_path / "out"))
    expected_counts = table(
        "kind site landed_rows", ("observation", "vn01", len(LANDED_ROWS))
    )
    assert_same_rows(
        compact_landing_tables(spark, output_dir, output_dir), expected_counts
    )
    (file,) = list_published_files(spark, output_dir, "observations_json")
    assert pq.read_table(file).to_pylist() == LANDED_ROWS


def test_place_repair_rewrites_one_file_and_is_idempotent(spark, tmp_path):
    item = json.dumps({"date": {"@timestamp": 0}, "place": {"name": "Moor"}})
    valid_fields = {
        "source_name": "vn07",
        "obs_date": datetime(1970, 1, 1),
        "date_an": 1970,
    }
    expected = [
        {**valid_fields, "source_id_data": n, "place": "Moor"} for n in range(8)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        merged_observations=[{**expected[0], "place": None}, *expected[1:]],
        observations_json=[{"site": "vn07", "id": n, "item": item} for n in range(7)],
    )
    table_name = "merged_observations"
    output_dir = str(tmp_path / "out")
    with Release(spark, output_dir) as release:
        release.write(
            table_name,
            read_table(spark, input_dir, table_name).repartitionByRange(
                4, "source_id_data"
            ),
        )
    file_sets = [list_published_files(spark, output_dir, table_name)]
    for _ in range(2):
        result_df = repair_date_place(spark, [output_dir, input_dir], output_dir)
        assert_same_rows(
            result_df, [{**row, "repaired": row is not expected[7]} for row in expected]
        )
        file_sets.append(list_published_files(spark, output_dir, table_name))
    assert_same_rows(read_table(spark, output_dir, table_name), expected)
    assert len(file_sets[0] & file_sets[1]) == 3 and file_sets[1] == file_sets[2]


def accounts(count: int, name: str) -> list[dict]:
    # Synthetic accounts for these tests.
    items = (
        json.dumps({"id_universal": n, "name": name, "surname": n})
        for n in range(count)
    )
    return [{"item": item} for item in items]


def test_observer_names_are_reparsed_when_accounts_file_is_overwritten(
    spark, tmp_path, as_if_huge
):
    table_paths = []
    for name in ("Old", None, "New"):
        if name:
            write_table(
                tmp_path / "observers_json.parquet", "observers_json", accounts(1, name)
            )
            expected = table("observer_id observateur", (0, f"{name} 0"))
        with CuratedRelease(spark, str(tmp_path), f"{tmp_path}/out") as release:
            assert_same_rows(release.observer_names, expected)
        table_paths.append(
            current_manifest(spark, release.folder).paths["observer_names"]
        )
    assert table_paths[0] == table_paths[1] != table_paths[2]


def test_single_form_batch_skips_account_parsing_and_reads_few_names(
    spark, tmp_path, monkeypatch
):
    events = feed(("I", form(1, "k", **{"@uid": "123456"})))
    output_dir = f"{tmp_path}/out"
    input_dir = write_tables(
        tmp_path / "in",
        landing_changes=events,
        observers_json=accounts(300_000, "Observer"),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        with CuratedRelease(spark, input_dir, output_dir) as release:
            assert release.observer_names.count() == 300_000
        monkeypatch.delattr(observers, "accounts")
        with task_totals(spark, tmp_path) as metrics:
            apply_new_changes(
                spark,
                read_table(spark, input_dir, "landing_changes"),
                input_dir,
                output_dir,
            )
    surveys_df = read_table(spark, output_dir, "stored_surveys")
    assert_same_rows(surveys_df, [{"observateur": "Observer 123456"}])
    assert metrics["rows read"] < 30_000


def test_incremental_runs_accept_only_later_events_after_full_merge(spark, tmp_path):
    events = feed(("I", observation(1, "k")), ("I", observation(2, "k")))
    output_dir = f"{tmp_path}/out"
    surveys = [{"id": 1, "source_id_universal": "k"}]
    input_dir = write_tables(
        tmp_path / "in", stored_surveys=surveys, landing_changes=events
    )
    changes_df = read_table(spark, input_dir, "landing_changes")
    first_batch = {"landing_changes": changes_df.filter("seq = 1")}
    merge_observation_changes(spark, [first_batch, input_dir], output_dir)
    with pytest.raises(EventConsistencyError, match="up to seq 1"):
        apply_new_changes(spark, changes_df, input_dir, output_dir)
    apply_new_changes(spark, changes_df.filter("seq = 2"), input_dir, output_dir)
    observations_df = read_table(spark, output_dir, "stored_observations")
    assert_same_rows(observations_df, table("source_id", (1,), (2,)))
    with pytest.raises(EventConsistencyError, match="up to seq 1"):
        apply_new_changes(spark, changes_df, input_dir, output_dir)


def test_merged_seq_is_cleared_when_tables_are_replaced(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", landing_changes=feed(("D", form(1, "k"))))
    for should_merge, expected_seq in [(True, 1), (False, None)]:
        with CuratedRelease(spark, input_dir, f"{tmp_path}/out") as release:
            if should_merge:
                release.whole_feed()
            release.surveys.replace(release.surveys.rows)
        assert (
            current_manifest(spark, release.folder).progress.get("merged_seq")
            == expected_seq
        )
