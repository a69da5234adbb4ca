"""Publish the feed's net row-level changes (CDC) to the curated tables for downstream replicas.

This job shares its event history with the scheduled runs and streams, so they can alternate on
the same output folder and each event is still applied exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.operators.change_batch import BY_SPECIES
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.skipping import push_down_key_filter
from dawnchorus.operators.surveys import SURVEY_KEY
from dawnchorus.plans.intake import accept_changes
from dawnchorus.plans.maintenance import incremental
from dawnchorus.plans.maintenance.differences import BatchRun, MergeRules
from dawnchorus.plans.publishing import CuratedRelease
from dawnchorus.sources.schemas import OBSERVATIONS, conform
from dawnchorus.sources.tables import Inputs

_LISTING_SCHEMA = {
    "table_name": "string",
    "change_kind": "string",
    "id": "bigint",
    "old_id": "bigint",
    "seq": "bigint",
    "detail_pos": "int",
    "form_key": "string",
    **{
        name: OBSERVATIONS[name]
        for name in ("id_releve", "codesp_euring", "nombre", "update_ts")
    },
}


def _get_pending_batch(release: CuratedRelease, changes: DataFrame) -> BatchRun:
    """Batch the unseen events, or all events if neither table comes from the output folder."""
    is_resuming = release.surveys.is_current or release.observations.is_current
    if not is_resuming:
        incremental.reset_for_replay(release, changes)
    unseen = incremental.find_unseen(release, changes)
    last_ids = release.last_ids(remember=is_resuming)
    if unseen is None:
        return BatchRun(release, accept_changes(release, changes.limit(0)), last_ids)
    return BatchRun(release, incremental.register_unseen(release, unseen), last_ids)


def publish_row_changes(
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
    """Apply the change feed and list its net inserts, updates and deletes in both curated tables.

    The tables are published together with ``survey_differences`` and ``observation_differences``,
    which hold the full rows needed to bring the stored tables to their final state. Unchanged
    files are referenced in place rather than copied, including input files, so do not delete them.
    A survey that is deleted and recreated yields a delete and an insert, as does a replaced row.

    When the tables come from the output folder, only unseen events are applied, so each run
    publishes the diff since the previous release. A run from other tables replays the full feed,
    and fails if the feed is missing an event already applied to the folder. If given, ``feed_dir``
    is read instead of ``landing_changes``.
    """
    with CuratedRelease(spark, input_dir, output_dir, strict, check_lengths) as release:
        run = _get_pending_batch(
            release, incremental.read_feed(spark, input_dir, feed_dir)
        )
        survey_diff_future = release.start(run.change_surveys)
        deleted, inserted = run.change_observations(MergeRules(replace_by, zone))
        survey_diff = release.write("survey_differences", survey_diff_future.result())
        observation_diff = deleted.whole_rows().selectExpr(
            "*", "'delete' AS change_kind"
        )
        observation_diff = observation_diff.unionByName(
            inserted.selectExpr("*", "'insert' AS change_kind")
        )
        observation_diff = release.write("observation_differences", observation_diff)

    stored_surveys = push_down_key_filter(
        release.surveys.rows, observation_diff.selectExpr("id_releve AS id")
    )
    survey_keys = stored_surveys.select("id", SURVEY_KEY).union(
        run.batch.created_keys()
    )
    survey_keys = survey_keys.toDF("id_releve", "form_key")
    is_insert = F.col("change_kind") == "insert"
    lineage = {name: F.when(is_insert, F.col(name)) for name in ("seq", "detail_pos")}
    diffs_by_table = {
        "stored_surveys": survey_diff.withColumnRenamed(SURVEY_KEY, "form_key"),
        "stored_observations": lookup_join(
            observation_diff, survey_keys, "id_releve"
        ).withColumns(lineage),
    }
    old_id = F.when(~is_insert, F.col("id"))
    survey_diff, observation_diff = (
        conform(
            diff.withColumns({"table_name": F.lit(name), "old_id": old_id}),
            _LISTING_SCHEMA,
        )
        for name, diff in diffs_by_table.items()
    )
    return survey_diff.union(observation_diff)
