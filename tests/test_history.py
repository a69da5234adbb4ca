"""Test that appending batches to history tables keeps the part count low without full rewrites."""

import math

import pytest

from dawnchorus.plans.maintenance.cleanups import compact_curated_tables
from dawnchorus.plans.maintenance.incremental import EVENT_HISTORY
from dawnchorus.sources import history
from dawnchorus.sources.releases import Release, current_manifest
from dawnchorus.sources.tables import read_table
from tests.support import assert_same_rows, table, write_tables


@pytest.mark.parametrize("first_batch", [1, 10**9])
def test_compaction_bounds_part_count_and_write_amplification(first_batch):
    parts, rows_added, rows_rewritten = {"0": first_batch}, 0, 0
    for batch in range(1, 5_000):
        to_merge, batch_size = history.parts_to_merge(parts), batch % 3 + 1
        assert len(to_merge) < len(parts)
        rows_merged = sum(parts.pop(path) for path in to_merge)
        parts = {str(batch): batch_size + rows_merged, **parts}
        rows_added = rows_added + batch_size
        rows_rewritten = rows_rewritten + rows_merged
        assert len(parts) <= (history.FAN_IN + 1) * (
            math.log(rows_added, history.FAN_IN) + 1
        )
    assert rows_rewritten <= rows_added * math.log(rows_added, history.FAN_IN)


def test_compaction_keeps_all_events_and_latest_seq_per_subject(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "FAN_IN", 2)
    output = str(tmp_path / "out")
    for seq in range(9):
        events_df = spark.range(seq, seq + 1, numPartitions=1).toDF("seq")
        subjects_df = events_df.selectExpr("string(seq % 2) AS subject", "seq")
        with Release(spark, output) as release:
            for (name, merge_fn), df in zip(
                EVENT_HISTORY.items(), (events_df, subjects_df)
            ):
                release.start(history.append, release, name, df, merge_fn)
        assert (
            seq == 0
            or 1 < len(current_manifest(spark, output).locations("", "seen_events")) < 7
        )
    assert_same_rows(
        read_table(spark, output, "seen_events"), spark.range(9).toDF("seq")
    )
    assert read_table(spark, output, "applied_subjects").count() < 9

    compact_curated_tables(spark, write_tables(tmp_path / "in"), output)
    expected_latest = table("subject seq", ("0", 8), ("1", 7))
    assert_same_rows(read_table(spark, output, "applied_subjects"), expected_latest)
    assert_same_rows(
        read_table(spark, output, "seen_events"), spark.range(9).toDF("seq")
    )
