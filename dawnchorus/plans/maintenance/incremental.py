"""Incrementally update the curated tables from new events, resuming where the last run stopped.

Each run publishes a single release with the tables, the ``seq`` of every event processed so far
(``seen_events``), the rejected events, and its progress. It reads only the row groups that can
contain its keys and rewrites only files containing a changed row. Small files from earlier runs
are compacted periodically, so the file count stays low regardless of the number of runs.

Redelivered events are detected and skipped. A late event, below the highest applied ``seq``, is
applied on arrival unless a newer event for the same form key or observation was already applied,
in which case it goes to ``superseded_changes``. A full-feed merge keeps no event history, so a
later run fails if it receives an event that the merge may have applied.
"""

import sys
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.operators.change_batch import BY_SPECIES, LastIds
from dawnchorus.operators.changes import FORM
from dawnchorus.operators.joins import lookup_join, unique_key_join
from dawnchorus.operators.observations import DETAIL_ARRAYS
from dawnchorus.operators.skipping import push_down_key_filter
from dawnchorus.operators.surveys import SURVEY_KEY
from dawnchorus.plans.intake import accept_changes
from dawnchorus.plans.listings import summarise_surveys, with_old_id
from dawnchorus.plans.maintenance.differences import BatchRun, MergeRules
from dawnchorus.plans.publishing import (
    OBSERVATION_TABLE,
    CuratedRelease,
    EventConsistencyError,
)
from dawnchorus.sources import history
from dawnchorus.sources.releases import Manifest, Release, current_manifest
from dawnchorus.sources.schemas import CHANGES, to_ddl
from dawnchorus.sources.scratch import scratch_folder, scratch_scope, stage
from dawnchorus.sources.tables import Inputs, prepend_source, read_curated, read_table


def _deduplicate_by_seq(events: DataFrame) -> DataFrame:
    return events.repartitionByRange("seq").distinct().sortWithinPartitions("seq")


def _latest_seq_per_subject(events: DataFrame) -> DataFrame:
    return events.groupBy("subject").agg(F.max("seq").alias("seq")).orderBy("subject")


# The event history tables of an output folder, each with its compaction function.
EVENT_HISTORY = {
    "seen_events": _deduplicate_by_seq,
    "applied_subjects": _latest_seq_per_subject,
}


def _append_history(release: Release, table_name: str, rows: DataFrame) -> None:
    release.start(history.append, release, table_name, rows, EVENT_HISTORY[table_name])


def clear_event_history(release: CuratedRelease) -> None:
    """Clear progress and event history so all events can be replayed, as a rebuild requires."""
    release.forget_progress()
    for table_name in EVENT_HISTORY:
        history.truncate(release, table_name)


def reset_for_replay(release: CuratedRelease, changes: DataFrame) -> None:
    """Clear the event history, raising if ``changes`` is missing a previously seen event."""
    if "last_seq" in release.progress:
        seen = read_table(release.spark, release.folder, "seen_events")
        if missing := seen.join(
            changes.select("seq").distinct(), "seq", "left_anti"
        ).first():
            raise EventConsistencyError(
                f"{release.folder} holds event {missing.seq}, which this feed lacks; "
                "name that folder first among the inputs, or rebuild it"
            )
    clear_event_history(release)


def read_feed(spark: SparkSession, inputs: Inputs, feed_dir: str | None) -> DataFrame:
    """Read events from the Parquet files in ``feed_dir``, or ``landing_changes`` by default."""
    if feed_dir is None:
        return read_table(spark, inputs, "landing_changes")
    return spark.read.schema(to_ddl(CHANGES)).parquet(
        feed_dir, recursiveFileLookup=True
    )


class UnseenEvents(NamedTuple):
    """Events that no release has processed yet, with their lowest and highest ``seq``."""

    events: DataFrame
    oldest: int
    newest: int


def find_unseen(release: Release, changes: DataFrame) -> UnseenEvents | None:
    """Return the unseen events in ``changes``, or ``None`` if there are none."""
    seq_bounds = (F.min("seq"), F.max("seq"))
    last_seq = release.progress.get("last_seq")
    min_seq, max_seq = changes.agg(*seq_bounds).first()
    merged_seq = release.progress.get("merged_seq")
    if min_seq is not None and merged_seq is not None and min_seq <= merged_seq:
        raise EventConsistencyError(
            f"The feed up to seq {merged_seq} was merged into {release.folder} as a whole; "
            "offer only later events, or rebuild it"
        )
    if min_seq is not None and last_seq is not None and min_seq <= last_seq:
        seen = read_table(release.spark, release.folder, "seen_events")
        seen = seen.filter(F.col("seq").between(min_seq, max_seq))
        min_seq, max_seq = (
            changes.select("seq")
            .join(seen, "seq", "left_anti")
            .agg(*seq_bounds)
            .first()
        )
        changes = changes.filter(F.col("seq") >= min_seq)
        if min_seq is not None and min_seq <= last_seq:
            changes = unique_key_join(
                changes, seen.filter(F.col("seq") >= min_seq), "seq", "left_anti"
            )
    return None if min_seq is None else UnseenEvents(changes, min_seq, max_seq)


def _subject_key() -> Column:
    """Build the key of the entity an event targets: a form key, or an observation id and portal."""
    observation_key = F.concat_ws(" ", "id", "site")
    return F.concat(
        "kind",
        F.when(F.col("kind") == FORM, F.col("form_key")).otherwise(observation_key),
    )


def _extract_event_metadata(events: Mapping[str, DataFrame]) -> DataFrame:
    metadata_dfs = (
        df.select("seq", _subject_key().alias("subject")) for df in events.values()
    )
    return reduce(DataFrame.union, metadata_dfs)


def _drop_superseded(
    release: Release,
    events: Mapping[str, DataFrame],
    raw_events: DataFrame,
    min_seq: int,
) -> dict[str, DataFrame]:
    """Drop events superseded by a newer applied one, writing them to ``superseded_changes``."""
    applied = read_table(release.spark, release.folder, "applied_subjects")
    late_events = _extract_event_metadata(events).filter(
        F.col("seq") < release.progress["last_seq"]
    )
    newer = push_down_key_filter(
        applied.filter(F.col("seq") > min_seq), late_events.select("subject")
    )
    newer = newer.groupBy("subject").agg(F.max("seq").alias("newest"))
    stale = lookup_join(late_events, newer, "subject", "inner").filter("seq < newest")
    stale = stage(stale.select("seq"))
    superseded = unique_key_join(raw_events, stale, "seq", "left_semi").dropDuplicates(
        ["seq"]
    )
    release.start_writing("superseded_changes", superseded)
    return {
        kind: unique_key_join(df, stale, "seq", "left_anti")
        for kind, df in events.items()
    }


def require_same_tables(manifest: Manifest, surveys_only: bool) -> None:
    """Raise if ``surveys_only`` does not match the tables maintained in the output folder."""
    has_observations = OBSERVATION_TABLE in manifest.paths
    if (
        manifest.progress.get("surveys_only", surveys_only and not has_observations)
        != surveys_only
    ):
        raise EventConsistencyError(
            f"The tables of this folder need surveys_only={not surveys_only}"
        )


def register_unseen(
    release: CuratedRelease, unseen: UnseenEvents, surveys_only: bool = False
) -> dict[str, DataFrame]:
    """Record the events as seen and return those the release must apply, grouped by kind."""
    require_same_tables(release.previous, surveys_only)
    release.progress["surveys_only"] = surveys_only
    last_seq = release.progress.get("last_seq", unseen.oldest)
    _append_history(release, "seen_events", unseen.events.select("seq"))
    events = accept_changes(
        release, unseen.events, unused=DETAIL_ARRAYS if surveys_only else ()
    )
    if unseen.oldest < last_seq:
        events = _drop_superseded(release, events, unseen.events, unseen.oldest)
    _append_history(release, "applied_subjects", _extract_event_metadata(events))
    release.progress["last_seq"] = max(unseen.newest, last_seq)
    return events


def apply_unseen(
    release: CuratedRelease,
    unseen: UnseenEvents,
    rules: MergeRules,
    surveys_only: bool = False,
) -> None:
    """Apply the events to the tables of a release and update its progress."""
    events = register_unseen(release, unseen, surveys_only)
    run = BatchRun(release, events, release.last_ids(remember=True))
    release.start(run.change_surveys)
    if not surveys_only:
        run.change_observations(rules)


def apply_new_changes(
    spark: SparkSession,
    changes: DataFrame,
    input_dir: Inputs,
    output_dir: str,
    *,
    surveys_only: bool = False,
    replace_by: str = BY_SPECIES,
    zone: str = "UTC",
    strict: bool = False,
    check_lengths: bool = False,
) -> None:
    """Apply the unseen events in ``changes`` to the tables in ``output_dir``.

    The first run bootstraps from the stored tables in ``input_dir``, copying them into a layout
    that minimises I/O for later runs. Nothing is published if there are no unseen events.
    """
    # Open the release first, so this run fails if another run publishes concurrently.
    inputs = prepend_source(output_dir, input_dir)
    layout_options = {"borrow": False, "tidy": True}
    release = CuratedRelease(
        spark, inputs, output_dir, strict, check_lengths, **layout_options
    )
    require_same_tables(release.previous, surveys_only)
    if unseen := find_unseen(release, changes):
        with scratch_scope(spark), release:
            apply_unseen(release, unseen, MergeRules(replace_by, zone), surveys_only)


def starting_ids(spark: SparkSession, output_dir: str) -> LastIds:
    """Return the highest ids that predate the first run, or ``sys.maxsize`` until that run."""
    progress = current_manifest(spark, output_dir).progress
    return LastIds(*progress.get("starting_ids", (sys.maxsize, sys.maxsize)))


def apply_changes_incremental(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    replace_by: str = BY_SPECIES,
    zone: str = "UTC",
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Run the scheduled job: apply new events to both curated tables and summarise each survey.

    Events are read from the Parquet files in ``feed_dir``, or ``landing_changes`` by default.
    """
    output_dir = output_dir or scratch_folder(spark)
    changes = read_feed(spark, input_dir, feed_dir)
    options = {"replace_by": replace_by, "zone": zone, "check_lengths": check_lengths}
    apply_new_changes(spark, changes, input_dir, output_dir, strict=strict, **options)
    surveys, observations = read_curated(spark, prepend_source(output_dir, input_dir))
    surveys_with_old_id = with_old_id(surveys, starting_ids(spark, output_dir).survey)
    return summarise_surveys(
        surveys_with_old_id,
        observations,
        "old_id",
        SURVEY_KEY,
        "source_bdd",
        "survey_date",
        "type_eps",
    )
