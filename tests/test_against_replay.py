"""Test merges, backfills and maintenance streams against a sequential event replay."""

import pytest

from dawnchorus.plans.maintenance import backfills, incremental, merges
from dawnchorus.streaming import maintenance
from tests.replay import Replay
from tests.support import assert_same_rows, rows_of

EXPECTED = {
    merges.merge_form_changes: lambda m: m.apply_feed(["form"]).survey_listing(
        with_outcome=True
    ),
    merges.merge_observation_changes: lambda m: m.apply_feed(
        ["observation"]
    ).row_listing(),
    merges.apply_changes_surveys: lambda m: m.apply_feed().survey_listing(),
    merges.apply_changes_observations: lambda m: m.apply_feed().row_listing(),
    merges.apply_changes_by_source: lambda m: m.apply_feed(
        replace_by="source"
    ).row_listing(),
    incremental.apply_changes_incremental: lambda m: m.apply_feed().tallies(),
    maintenance.stream_maintain_surveys: lambda m: m.apply_feed().survey_listing(),
    maintenance.stream_maintain_observations: lambda m: m.apply_feed().row_listing(),
    backfills.backfill_surveys: lambda m: m.backfill_forms().survey_listing(
        with_outcome=True
    ),
    backfills.backfill_observations: (
        lambda m: m.backfill_observations("species").row_listing(with_seq=False)
    ),
    backfills.backfill_repeatable: (
        lambda m: m.backfill_forms()
        .backfill_observations("source")
        .row_listing(with_seq=False)
    ),
}


def assert_valid_ids(rows: list[dict]) -> None:
    """Assert IDs are unique and stable, new IDs exceed old ones, and each survey has one key."""
    if "id" not in rows[0]:
        return
    assert len({row["id"] for row in rows}) == len(rows)
    existing_rows = [row for row in rows if row["old_id"] is not None]
    assert all(row["id"] == row["old_id"] for row in existing_rows)
    min_new_id = min(row["id"] for row in rows if row["old_id"] is None)
    assert min_new_id > max(row["id"] for row in existing_rows)
    id_key_pairs = {
        (row["id_releve"], row["form_key"]) for row in rows if "id_releve" in row
    }
    assert len(id_key_pairs) == len(dict(id_key_pairs))


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_replay(spark, tables, job):
    rows = rows_of(job(spark, tables))
    assert_same_rows(rows, EXPECTED[job](Replay(tables)))
    assert_valid_ids(rows)


@pytest.mark.parametrize(
    "job", [merges.apply_changes_observations, backfills.backfill_observations]
)
def test_salted_joins_match_replay(spark, awkward, as_if_huge, job):
    assert_same_rows(job(spark, awkward), EXPECTED[job](Replay(awkward)))
