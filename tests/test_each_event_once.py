"""Test exactly-once event processing when change feed jobs run on one directory in any order."""

import pytest

from dawnchorus.plans.maintenance import merges
from dawnchorus.plans.maintenance.incremental import apply_changes_incremental
from dawnchorus.plans.maintenance.row_changes import publish_row_changes
from dawnchorus.plans.publishing import EventConsistencyError
from dawnchorus.sources.releases import current_manifest
from dawnchorus.sources.tables import read_curated, read_table
from tests.support import (
    assert_same_rows,
    feed,
    form,
    observation,
    rows_of,
    table,
    write_tables,
)

EVENTS = feed(
    ("D", form(1, "k")),
    ("I", form(1, "k")),
    *(("I", observation(n, "k")) for n in (3, 4, 5)),
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def run(spark, tmp_path, output):
    """Run a job on the events selected by ``seq``, starting from the output or input tables."""
    surveys = [{"id": 1, "source_id_universal": "k"}]
    input_dir = write_tables(
        tmp_path / "in", stored_surveys=surveys, landing_changes=EVENTS
    )
    changes_df = read_table(spark, input_dir, "landing_changes")

    def run_job(job, *seqs: int, restart: bool = False):
        batch = {"landing_changes": changes_df.filter(changes_df.seq.isin(*seqs))}
        return job(
            spark, [batch, input_dir] if restart else [batch, output, input_dir], output
        )

    return run_job


def test_interleaved_diff_and_incremental_jobs_apply_late_event_once(
    spark, run, output
):
    assert run(publish_row_changes, 1, 2, 3).count() == 3
    run(apply_changes_incremental, 1, 2, 3, 5)
    late_df = run(publish_row_changes, 1, 2, 3, 4, 5)
    assert_same_rows(late_df, table("change_kind seq form_key", ("insert", 4, "k")))
    assert run(publish_row_changes, 1, 2, 3, 4, 5).isEmpty()
    rows = {
        row.id: (row.id_releve, row.seq)
        for row in read_curated(spark, output)[1].collect()
    }
    assert [rows[row_id] for row_id in sorted(rows)] == [(2, 3), (2, 5), (2, 4)]


def test_restart_reproduces_result_and_requires_all_applied_events(spark, run, output):
    first_result = rows_of(run(publish_row_changes, 2, 3, restart=True))
    assert_same_rows(run(publish_row_changes, 2, 3, restart=True), first_result)
    assert_same_rows(read_table(spark, output, "seen_events"), table("seq", (2,), (3,)))
    with pytest.raises(EventConsistencyError, match="holds event 3"):
        run(publish_row_changes, 2, 4, restart=True)
    assert current_manifest(spark, output).number == 2


def test_form_and_observation_merges_resume_from_separate_watermarks(
    spark, run, output
):
    run(merges.merge_form_changes, 1, 2, 3, 4, 5)
    for job in (merges.merge_form_changes, merges.cascade_form_deletes):
        with pytest.raises(EventConsistencyError, match="form events up to seq 5"):
            run(job, 1, 2)
    run(merges.merge_observation_changes, 1, 2, 3)
    with pytest.raises(EventConsistencyError, match="observation events up to seq 3"):
        run(merges.merge_observation_changes, 3, 4)
    run(merges.merge_observation_changes, 1, 2, 4)
    assert_same_rows(read_curated(spark, output)[1], table("source_id", (3,), (4,)))
    with pytest.raises(EventConsistencyError, match="up to seq 5"):
        run(publish_row_changes, 5)


def test_cascade_delete_is_idempotent_and_allows_merging_remaining_form_events(
    spark, run, output
):
    assert [run(merges.cascade_form_deletes, 1, 2).count() for _ in range(2)] == [1, 0]
    assert_same_rows(
        run(merges.merge_form_changes, 1, 2), table("outcome", ("created",))
    )
