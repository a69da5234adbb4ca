"""Tests that streaming results are unaffected by batching, duplicate events and restarts."""

import random
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from dawnchorus.crosscheck import build_job_sql
from dawnchorus.sources import storage
from dawnchorus.sources.releases import current_manifest
from dawnchorus.streaming import activity, early, maintenance, totals, triage
from dawnchorus.streaming.feed import stream_changes
from tests import support
from tests.replay import Replay
from tests.support import assert_same_rows, form, observation, query, table, write_table

MONITORS = [
    triage.stream_triage_changes,
    activity.stream_portal_activity,
    totals.stream_species_totals,
    early.stream_early_observations,
]


@pytest.mark.parametrize("job", MONITORS)
def test_monitors_are_unaffected_by_batching_order_or_duplicates(
    spark, awkward, tmp_path, job
):
    events = query(awkward, "FROM landing_changes ORDER BY seq")
    random.Random(2).shuffle(events)
    for batch_id, batch in enumerate([events[:300], events[250:], events[:20]]):
        write_table(tmp_path / "feed" / f"{batch_id}.parquet", "landing_changes", batch)
        result_df = job(
            spark, awkward, str(tmp_path / "out"), feed_dir=str(tmp_path / "feed")
        )
    assert_same_rows(result_df, query(awkward, build_job_sql(job)))


@contextmanager
def crash_after_publishing(monkeypatch) -> Iterator[None]:
    """Simulate a crash after a micro-batch is published but before its checkpoint is committed."""
    original_create_text = storage.create_text

    def publish_then_crash(*args):
        original_create_text(*args)
        raise OSError("stopped after publishing")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after publishing"
    ):
        patch.setattr(storage, "create_text", publish_then_crash)
        yield


@pytest.mark.parametrize("job", MONITORS[1:])
def test_replayed_batch_is_counted_once(spark, awkward, tmp_path, monkeypatch, job):
    events = query(awkward, "FROM landing_changes ORDER BY seq")
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "out")
    write_table(feed_dir / "0.parquet", "landing_changes", events[:400])
    with crash_after_publishing(monkeypatch):
        job(spark, awkward, output_dir, feed_dir=str(feed_dir))
    write_table(feed_dir / "1.parquet", "landing_changes", events[400:])
    assert_same_rows(
        job(spark, awkward, output_dir, feed_dir=str(feed_dir)),
        query(awkward, build_job_sql(job)),
    )


def test_rejected_events_keep_payload_and_reasons_in_separate_partition(
    spark, awkward, tmp_path
):
    triage.stream_triage_changes(spark, awkward, str(tmp_path))
    partition_dirs = {path.name for path in (tmp_path / "triaged").glob("route=*")}
    assert partition_dirs == {"route=accepted", "route=ignored", "route=rejected"}
    events_df = triage.read_triaged(spark, str(tmp_path))
    assert all(
        bool(event.faults) == (event.route == "rejected")
        for event in events_df.collect()
    )
    assert_same_rows(
        events_df, query(awkward, "SELECT DISTINCT * FROM landing_changes")
    )
    assert [path.name for path in (tmp_path / "progress/triage/state").iterdir()] == [
        "0"
    ]


def test_observations_are_no_longer_early_after_form_lands_mid_stream(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "out")
    events = support.feed(
        *[("I", observation(n, key)) for n, key in enumerate("ababc")]
    )
    write_table(
        landing_dir / "forms_json.parquet" / "0.parquet", "forms_json", [form(1, "a")]
    )
    write_table(feed_dir / "0.parquet", "landing_changes", events[:2])
    write_table(tmp_path / "1.parquet", "landing_changes", events[2:])
    changes_df = stream_changes(spark, str(landing_dir), str(feed_dir))
    streaming_query = early.start_early_observations(
        changes_df, str(landing_dir), output_dir, every="1 second"
    )
    try:
        streaming_query.processAllAvailable()
        write_table(
            landing_dir / "forms_json.parquet" / "1.parquet",
            "forms_json",
            [form(2, "b")],
        )
        (tmp_path / "1.parquet").rename(feed_dir / "1.parquet")
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    result_df = early.read_early_observations(spark, output_dir)
    assert_same_rows(result_df, table("id form_key", (1, "b"), (4, "c")))


def test_maintenance_resumes_after_crash_between_publish_and_checkpoint(
    spark, awkward, tmp_path, monkeypatch
):
    events = query(awkward, "FROM landing_changes ORDER BY seq")
    feed_dir = tmp_path / "feed [1]"
    output_dir = str(tmp_path / "out")
    write_table(feed_dir / "0.parquet", "landing_changes", events[:500])
    with crash_after_publishing(monkeypatch):
        maintenance.stream_maintain_observations(
            spark, awkward, output_dir, feed_dir=str(feed_dir)
        )
    write_table(feed_dir / "1.parquet", "landing_changes", events[480:])
    result_df = maintenance.stream_maintain_observations(
        spark, awkward, output_dir, feed_dir=str(feed_dir)
    )
    assert_same_rows(result_df, Replay(awkward).apply_feed().row_listing())
    assert current_manifest(spark, output_dir).number == 2


def test_running_stream_publishes_after_each_batch(spark, awkward, tmp_path):
    events = query(awkward, "FROM landing_changes")
    for index in range(2):
        write_table(
            tmp_path / "feed" / f"{index}.parquet", "landing_changes", events[index::2]
        )
    output_dir = str(tmp_path / "out")
    changes_df = stream_changes(
        spark, awkward, str(tmp_path / "feed"), files_per_batch=1
    )
    streaming_query = activity.start_portal_activity(
        changes_df, output_dir, every="1 second"
    )
    try:
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert current_manifest(spark, output_dir).number == 2
    expected = query(awkward, build_job_sql(activity.stream_portal_activity))
    assert_same_rows(activity.read_portal_activity(spark, output_dir), expected)


def test_backlog_is_split_into_batches_that_write_only_updated_groups(
    spark, awkward, tmp_path
):
    for event in support.feed(
        *[("I", observation(1, "k", site=site)) for site in "ab"]
    ):
        write_table(
            tmp_path / "feed" / f"{event['seq']}.parquet", "landing_changes", [event]
        )
    output_dir = f"{tmp_path}/out"
    options = {"feed_dir": f"{tmp_path}/feed", "files_per_batch": 1}
    assert (
        activity.stream_portal_activity(spark, awkward, output_dir, **options).count()
        == 2
    )
    part_paths = current_manifest(spark, output_dir).locations(
        output_dir, "portal_activity"
    )
    assert [spark.read.parquet(path).count() for path in part_paths] == [1, 1]
    assert (
        "RocksDB" in (tmp_path / "out/progress/portal_activity/offsets/0").read_text()
    )
