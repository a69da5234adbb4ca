"""Tests for event ordering, incremental runs, idempotency and sync markers."""

from datetime import datetime

import pytest

from dawnchorus.plans.maintenance import backfills, merges, repairs, sync
from dawnchorus.plans.maintenance.incremental import (
    apply_changes_incremental,
    apply_new_changes,
)
from dawnchorus.sources import storage
from dawnchorus.sources.releases import current_manifest, read_versions
from dawnchorus.sources.tables import read_curated, read_table
from dawnchorus.streaming.triage import stream_triage_changes
from tests.replay import Replay
from tests.support import (
    assert_same_rows,
    feed,
    form,
    observation,
    query,
    rows_of,
    write_table,
    write_tables,
)

# Event sequences for one form f with observations a and b of the same species, mapped to the
# expected final state: the survey type and its observation counts, or None if no survey exists.
# Each observation event uses its position in the sequence as its count. Variants: x is a with an
# unknown species, y is a with another species, t is a on a transect, o is f with another protocol.
HISTORIES = {
    "If If": (None, []),
    "Uf": (None, []),
    "If Ia Df": None,
    "If Ia Df If": (None, []),
    "If Ia Df Ib If Ib": ("Point", [6]),
    "Ia If": (None, []),
    "If It Ib": ("Transect", [2, 3]),
    "If Ia Uf": (None, [2]),
    "If Ia Da": ("Point", []),
    "If Ia Da Ia": ("Point", [4]),
    "If Ia Ib Ua": ("Point", [4]),
    "If Ia Ub Db": ("Point", []),
    "If Ix Ux": ("Point", [2, 3]),
    "If Ia Uy": ("Point", [2, 3]),
    "If Ia Uo Do": ("Point", [2]),
}


def test_event_order_determines_final_state(spark, tmp_path):
    events = []
    for form_id, key in enumerate(HISTORIES):
        id_a, id_b = 2 * form_id, 2 * form_id + 1
        for position, (op, record_code) in enumerate(key.split(), 1):
            records = {
                "f": form(form_id, key),
                "o": form(form_id, key, protocol={"protocol_name": "OTHER"}),
                "a": observation(id_a, key, 1, position),
                "b": observation(id_b, key, 1, position),
                "x": observation(id_a, key, 99, position),
                "y": observation(id_a, key, 2, position),
                "t": observation(id_a, key, 1, position, precision="transect"),
            }
            events.append((op, records[record_code]))
    species = [
        {"id": n, "vn_id_species": n, "code_euring": f"S{n}", "ref_tax": True}
        for n in (1, 2)
    ]
    input_dir = write_tables(
        tmp_path / "in", landing_changes=feed(*events), species_codes=species
    )
    apply_changes_incremental(spark, input_dir, str(tmp_path / "out"))
    surveys, observations = map(rows_of, read_curated(spark, str(tmp_path / "out")))
    final_state = {
        s["source_id_universal"]: (
            s["type_eps"],
            sorted(r["nombre"] for r in observations if r["id_releve"] == s["id"]),
        )
        for s in surveys
    }
    assert {key: final_state.get(key) for key in HISTORIES} == HISTORIES


def test_overlapping_repeated_and_failed_runs_do_not_change_result(
    spark, awkward, tmp_path, monkeypatch
):
    events = query(awkward, "FROM landing_changes ORDER BY seq")
    output_dir = str(tmp_path / "out")

    def run_batch(name: str, batch: list[dict]):
        write_table(tmp_path / name / "events.parquet", "landing_changes", batch)
        return apply_changes_incremental(
            spark, awkward, output_dir, feed_dir=str(tmp_path / name)
        )

    def get_assigned_ids() -> dict:
        surveys_df, observations_df = read_curated(spark, output_dir)
        appended = observations_df.filter("seq IS NOT NULL").collect()
        assert {row.id_releve for row in appended} <= {
            survey.id for survey in surveys_df.collect()
        }
        return {(row.seq, row.detail_pos): (row.id, row.id_releve) for row in appended}

    def fail_publish(*_):
        raise OSError("stopped before publishing")

    run_batch("first", events[:400])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "create_text", fail_publish)
        run_batch("crashed", events[350:700])
    run_batch("second", events[350:700])
    run_batch("repeated", events[:700])
    assert current_manifest(spark, output_dir).number == 2
    ids_before = get_assigned_ids()
    assert_same_rows(run_batch("third", events), Replay(awkward).apply_feed().tallies())

    ids_after = get_assigned_ids()
    common_keys = ids_before.keys() & ids_after.keys()
    assert common_keys and all(ids_before[key] == ids_after[key] for key in common_keys)
    rejected_df = (
        stream_triage_changes(spark, awkward).filter("route = 'rejected'").select("seq")
    )
    assert_same_rows(read_versions(spark, output_dir, "rejected_changes"), rejected_df)


def test_late_event_is_applied_and_deleted_id_is_not_reused(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    late_event, *on_time = feed(
        ("I", form(1, "late")),
        ("I", form(2, "k")),
        ("D", form(2, "k")),
        ("I", form(2, "k")),
    )
    ids_by_run = []
    for batch_id, batch in enumerate(
        [on_time[:1], on_time[:2], [late_event, *on_time]]
    ):
        write_table(tmp_path / "feed" / f"{batch_id}.parquet", "landing_changes", batch)
        apply_changes_incremental(
            spark, input_dir, output_dir, feed_dir=str(tmp_path / "feed")
        )
        ids_by_run.append(
            dict(
                read_table(spark, output_dir, "stored_surveys")
                .select("source_id_universal", "id")
                .collect()
            )
        )
    assert [sorted(keys) for keys in ids_by_run] == [["k"], [], ["k", "late"]]
    assert min(ids_by_run[2].values()) > ids_by_run[0]["k"]


def test_surveys_only_run_is_rejected_when_output_tracks_both_tables(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", landing_changes=feed(("I", form(1, "k"))))
    changes_df = read_table(spark, input_dir, "landing_changes")
    output_dir = str(tmp_path / "out")
    apply_new_changes(spark, changes_df, input_dir, output_dir)
    with pytest.raises(ValueError, match="surveys_only"):
        apply_new_changes(spark, changes_df, input_dir, output_dir, surveys_only=True)


def test_invalid_replace_by_is_rejected(spark, awkward):
    with pytest.raises(ValueError, match="replace_by"):
        merges.merge_observation_changes(spark, awkward, replace_by="portal")


def test_cascade_delete_removes_only_deleted_surveys_and_observations(
    spark, awkward, tmp_path
):
    deleted_ids = {
        row.id
        for row in merges.cascade_form_deletes(spark, awkward, str(tmp_path)).collect()
    }
    for before_df, after_df, key in zip(
        read_curated(spark, awkward),
        read_curated(spark, str(tmp_path)),
        ["id", "id_releve"],
    ):
        assert_same_rows(
            after_df, [r for r in rows_of(before_df) if r[key] not in deleted_ids]
        )


def test_repeatable_backfill_sets_survey_types_and_is_idempotent(
    spark, awkward, tmp_path
):
    output_dir = str(tmp_path)
    first_df = backfills.backfill_repeatable(spark, awkward, output_dir).drop(
        "id", "old_id", "detail_pos"
    )
    surveys_df = read_table(spark, output_dir, "stored_surveys")
    expected = Replay(awkward).backfill_forms().backfill_observations("source").surveys
    assert_same_rows(
        surveys_df,
        [{c: s[c] for c in ("source_id_universal", "type_eps")} for s in expected],
    )
    assert_same_rows(
        backfills.backfill_repeatable(spark, [output_dir, awkward], output_dir),
        first_df,
    )
    assert_same_rows(read_table(spark, output_dir, "stored_surveys"), surveys_df)


def test_repairs_are_idempotent(spark, awkward, tmp_path):
    output_dir = str(tmp_path)
    assert (
        not repairs.repair_update_ts(spark, awkward, output_dir)
        .filter("changed")
        .isEmpty()
    )
    assert (
        repairs.repair_update_ts(spark, [output_dir, awkward])
        .filter("changed")
        .isEmpty()
    )
    unchanged_df = read_table(spark, awkward, "stored_observations").drop("update_ts")
    assert_same_rows(read_table(spark, output_dir, "stored_observations"), unchanged_df)
    first_df = repairs.repair_date_place(spark, awkward, output_dir)
    assert_same_rows(repairs.repair_date_place(spark, [output_dir, awkward]), first_df)


def test_incremental_extract_resumes_from_sync_markers_until_rewound(spark, tmp_path):
    updates = [{**observation(n, "k"), "update_ts": n * 86_400} for n in (1, 2, 3)]
    portals = [{"name_source": "vn01", "last_ts": datetime(1970, 1, 2)}]
    output_dir = str(tmp_path / "out")

    def extract_ids(input_dir: str) -> list[int]:
        return sorted(
            row.id
            for row in sync.incremental_extract(spark, input_dir, output_dir).collect()
        )

    day1_dir = write_tables(
        tmp_path / "monday", observations_json=updates[:2], portals=portals
    )
    day2_dir = write_tables(
        tmp_path / "tuesday", observations_json=updates, portals=portals
    )
    assert [extract_ids(day1_dir), extract_ids(day1_dir), extract_ids(day2_dir)] == [
        [2],
        [],
        [3],
    ]
    assert read_versions(spark, output_dir, "extracted_observations").count() == 2
    sync.rewind_sync_markers(spark, day2_dir, output_dir, to="1970-01-01 00:00:00")
    assert extract_ids(day2_dir) == [1, 2, 3]
