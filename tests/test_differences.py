"""Test that a batch rewrites only affected files and stale events never override newer ones."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dawnchorus.operators.change_batch import ChangeBatch
from dawnchorus.plans.listings import list_observations, list_surveys
from dawnchorus.plans.loading.curated import full_rebuild
from dawnchorus.plans.maintenance.incremental import apply_changes_incremental
from dawnchorus.plans.maintenance.row_changes import publish_row_changes
from dawnchorus.sources.releases import InvalidRowsError, current_manifest
from dawnchorus.sources.tables import read_curated, read_table, read_tables
from tests.replay import Replay
from tests.support import (
    assert_same_rows,
    feed,
    form,
    observation,
    rows_of,
    settings,
    write_table,
    write_tables,
)


@pytest.fixture
def offer(spark, tmp_path):
    """Append events to a feed directory and run the incremental job from ``in`` to ``out``."""

    def apply_events(*events: dict):
        path = tmp_path / "feed" / f"{events[0]['seq']}.parquet"
        write_table(path, "landing_changes", list(events))
        dirs = f"{tmp_path}/in", f"{tmp_path}/out"
        return apply_changes_incremental(spark, *dirs, feed_dir=str(path.parent))

    return apply_events


def test_applying_diffs_to_stored_tables_matches_replay(spark, tables, tmp_path):
    change_rows = rows_of(publish_row_changes(spark, tables, str(tmp_path)))
    stored = read_curated(spark, tables)
    final = read_curated(spark, str(tmp_path))
    max_survey_id, max_row_id = (df.agg(F.max("id")).first()[0] for df in stored)
    replay = Replay(tables).apply_feed()
    assert_same_rows(list_surveys(final[0], max_survey_id), replay.survey_listing())
    assert_same_rows(
        list_observations(final[1], final[0], max_row_id), replay.row_listing()
    )

    diffs = read_tables(
        spark, str(tmp_path), "survey_differences", "observation_differences"
    )
    for before, diff_df, after in zip(stored, diffs, final):
        upserts_df = diff_df.filter("change_kind != 'delete'").drop("change_kind")
        assert_same_rows(
            before.join(diff_df, "id", "left_anti").unionByName(upserts_df), after
        )
    assert len(change_rows) == sum(diff_df.count() for diff_df in diffs)
    cols = [
        "seq",
        "detail_pos",
        "form_key",
        "codesp_euring",
        "nombre",
        "update_ts",
        "old_id",
    ]
    inserted = [
        {k: row[k] for k in cols}
        for row in replay.row_listing()
        if row["old_id"] is None
    ]
    assert_same_rows([row for row in change_rows if row["seq"] is not None], inserted)


def test_only_net_changes_are_listed(spark, tmp_path):
    keys = ["same", "edited", "again", "idle"]
    values = {"source_bdd": "vn01", "site": False}
    input_dir = write_tables(
        tmp_path / "in",
        stored_surveys=[
            {"id": n, "source_id_universal": k, **values} for n, k in enumerate(keys)
        ],
        stored_observations=[{"id": 7, "id_releve": 3}],
        landing_changes=feed(
            ("U", form(0, "same")),
            ("U", form(1, "edited", date_start="2021-05-01")),
            *[(op, form(2, "again")) for op in "DI"],
            *[(op, form(4, "passing")) for op in "ID"],
            ("I", {**observation(1, "edited"), "update_ts": 0}),
        ),
    )
    changes_df = publish_row_changes(
        spark, input_dir, f"{tmp_path}/out", zone="Asia/Tokyo"
    )
    expected = [
        ("stored_surveys", "update", 1, "edited", None),
        ("stored_surveys", "delete", 2, "again", None),
        ("stored_surveys", "insert", None, "again", None),
        ("stored_observations", "insert", None, "edited", datetime(1970, 1, 1, 9)),
    ]
    columns = ["table_name", "change_kind", "old_id", "form_key", "update_ts"]
    assert_same_rows(changes_df, [dict(zip(columns, row)) for row in expected])
    before, after = (
        read_curated(spark, d)[1].inputFiles() for d in (input_dir, f"{tmp_path}/out")
    )
    assert set(before) < set(after)


def test_orphan_row_or_strict_validation_failure_blocks_publish(
    spark, tmp_path, monkeypatch
):
    events = feed(
        ("I", form(1, "k")), ("I", observation(1, "k")), ("I", form(2, "l", lat="x"))
    )
    input_dir = write_tables(tmp_path / "in", landing_changes=events)
    output_dir = f"{tmp_path}/out"
    with pytest.raises(InvalidRowsError, match="rejected_changes"):
        publish_row_changes(spark, input_dir, output_dir, strict=True)
    monkeypatch.setattr(
        ChangeBatch, "settle_types", lambda _, surveys: surveys.limit(0)
    )
    with pytest.raises(InvalidRowsError, match="id_releve"):
        publish_row_changes(spark, input_dir, output_dir)
    assert current_manifest(spark, output_dir).number == 0


def test_single_event_rewrites_one_file_and_bulk_import_spans_several(
    spark, tmp_path, offer
):
    surveys = [
        {"id": n, "source_id_universal": f"k{n}", "type_eps": "Point"}
        for n in range(400)
    ]
    rows = [
        {"id": n, "id_releve": n % 400 * (n % 2), "source_bdd": "vn01", "source_id": n}
        for n in range(4_000)
    ]
    write_tables(tmp_path / "in", stored_surveys=surveys, stored_observations=rows)
    files_per_run = []
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for event in feed(("D", observation(1, "k1")), ("D", observation(3, "k3"))):
            offer(event)
            tables = read_curated(spark, f"{tmp_path}/out")
            files_per_run.append([set(df.inputFiles()) for df in tables])
    assert [len(before - after) for before, after in zip(*files_per_run)] == [0, 1]
    assert [df.count() for df in tables] == [400, 3_998]
    assert (
        tables[1].filter("id_releve = 0").select(F.input_file_name()).distinct().count()
        > 2
    )


def test_late_event_does_not_restore_rows_deleted_by_newer_event(
    spark, tmp_path, offer
):
    write_tables(
        tmp_path / "in", stored_surveys=[{"id": 1, "source_id_universal": "stays"}]
    )
    records = form(1, "k"), observation(1, "stays")
    events = feed(*[(op, record) for op in "ID" for record in records])
    offer(*events[2:])
    assert_same_rows(
        offer(*events[:2]), [{"source_id_universal": "stays", "observation_rows": 0}]
    )
    superseded_df = read_table(spark, f"{tmp_path}/out", "superseded_changes")
    assert_same_rows(
        superseded_df, [{"seq": e["seq"], "item": e["item"]} for e in events[:2]]
    )


def test_feed_is_reapplied_after_full_rebuild(spark, tmp_path, offer):
    input_dir, (event,) = write_tables(tmp_path / "in"), feed(("I", form(1, "k")))
    offer(event)
    assert full_rebuild(spark, input_dir, f"{tmp_path}/out").isEmpty()
    assert_same_rows(offer(event), [{"source_id_universal": "k"}])
