"""Incrementally update the curated tables from the change stream.

The tables themselves are the state. Each batch is one incremental run that skips already processed
events, so replaying a batch after a crash is idempotent. A batch reads only the row groups that may
contain its keys, rewrites only the files with changed rows, and appends to the event history
without ever rewriting it in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dawnchorus.operators.change_batch import BY_SPECIES
from dawnchorus.plans.listings import list_observations, list_surveys
from dawnchorus.plans.maintenance.incremental import (
    apply_new_changes,
    require_same_tables,
    starting_ids,
)
from dawnchorus.sources.releases import current_manifest
from dawnchorus.sources.scratch import scratch_folder
from dawnchorus.sources.tables import Inputs, prepend_source, read_curated, read_table
from dawnchorus.streaming.feed import start, stream_changes


def start_maintenance(
    changes: DataFrame,
    input_dir: Inputs,
    output_dir: str,
    every: str | None = None,
    **options,
) -> StreamingQuery:
    """Start a query that publishes the curated tables after each batch.

    The initial tables come from ``input_dir``. ``options`` are passed to ``apply_new_changes``.
    """
    manifest = current_manifest(changes.sparkSession, output_dir)
    require_same_tables(manifest, options.get("surveys_only", False))

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        apply_new_changes(
            batch_df.sparkSession, batch_df, input_dir, output_dir, **options
        )

    writer = changes.writeStream.foreachBatch(apply_batch)
    return start(changes.sparkSession, writer, output_dir, "maintenance", every)


def stream_maintain_surveys(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Apply the change stream to the survey table only, and return the survey listing."""
    output_dir = output_dir or scratch_folder(spark)
    changes = stream_changes(spark, input_dir, feed_dir, files_per_batch)
    options = {"surveys_only": True, "strict": strict, "check_lengths": check_lengths}
    start_maintenance(
        changes, input_dir, output_dir, every, **options
    ).awaitTermination()
    surveys = read_table(spark, prepend_source(output_dir, input_dir), "stored_surveys")
    return list_surveys(surveys, starting_ids(spark, output_dir).survey)


def stream_maintain_observations(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
    replace_by: str = BY_SPECIES,
    zone: str = "UTC",
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Apply the change stream to both curated tables, and return the observation listing."""
    output_dir = output_dir or scratch_folder(spark)
    changes = stream_changes(spark, input_dir, feed_dir, files_per_batch)
    validation_options = {"strict": strict, "check_lengths": check_lengths}
    options = {"replace_by": replace_by, "zone": zone, **validation_options}
    start_maintenance(
        changes, input_dir, output_dir, every, **options
    ).awaitTermination()
    surveys, observations = read_curated(spark, prepend_source(output_dir, input_dir))
    return list_observations(
        observations, surveys, starting_ids(spark, output_dir).observation
    )
