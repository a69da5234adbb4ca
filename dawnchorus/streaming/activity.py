"""Track daily observation change counts and ingestion lag per portal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dawnchorus.functions.values import (
    epoch_to_timestamp,
    is_valid_epoch,
    timestamp_to_epoch,
)
from dawnchorus.operators.changes import (
    DELETE,
    INSERT,
    OBSERVATION,
    UPDATE,
    deduplicate_events,
    filter_by_kind,
)
from dawnchorus.operators.ordering import keep_last
from dawnchorus.sources import history
from dawnchorus.sources.releases import Release
from dawnchorus.sources.scratch import scratch_folder
from dawnchorus.sources.tables import Inputs, read_published
from dawnchorus.streaming.feed import start, stream_changes

LATE_AFTER_SECONDS = 86_400

_OPS = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}
_ACTIVITY_SCHEMA = {
    "site": "string",
    "edit_day": "date",
    **dict.fromkeys([*_OPS, "late_events", "max_lag_s"], "bigint"),
}


def _get_latest_activity(days: DataFrame) -> DataFrame:
    return keep_last(days, ["site", "edit_day"], ["batch"])


def start_portal_activity(
    changes: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each batch's updated daily aggregates to ``portal_activity``."""
    update_ts = F.col("update_ts")
    lag = F.when(
        is_valid_epoch(update_ts), timestamp_to_epoch(F.col("landed_ts")) - update_ts
    )
    day = epoch_to_timestamp(update_ts).cast("date").alias("edit_day")
    events = filter_by_kind(changes, OBSERVATION).select(
        "seq", "site", "op", day, lag.alias("lag")
    )
    grouped_events = deduplicate_events(events).groupBy("site", "edit_day")
    activity = grouped_events.agg(
        *(F.count_if(F.col("op") == op).alias(name) for name, op in _OPS.items()),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_events"),
        F.max("lag").alias("max_lag_s"),
    )

    def publish_batch(days: DataFrame, batch_id: int) -> None:
        with Release(days.sparkSession, output_dir) as release:
            batch_df = days.selectExpr("*", f"{batch_id}L AS batch")
            history.append(release, "portal_activity", batch_df, _get_latest_activity)

    writer = activity.writeStream.outputMode("update").foreachBatch(publish_batch)
    return start(changes.sparkSession, writer, output_dir, "portal_activity", every)


def read_portal_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest activity record for each portal and edit day, as of the last batch."""
    df = read_published(
        spark, output_dir, "portal_activity", {**_ACTIVITY_SCHEMA, "batch": "bigint"}
    )
    return _get_latest_activity(df).drop("batch")


def stream_portal_activity(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Count observation inserts, updates, deletes and late events per portal and edit day."""
    output_dir = output_dir or scratch_folder(spark)
    changes = stream_changes(spark, input_dir, feed_dir, files_per_batch)
    start_portal_activity(changes, output_dir, every).awaitTermination()
    return read_portal_activity(spark, output_dir)
