"""Read the change feed as a stream, and start queries on it."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dawnchorus.session import STREAM_SETTINGS
from dawnchorus.sources.schemas import CHANGES, to_ddl
from dawnchorus.sources.tables import Inputs, table_path


def stream_changes(
    spark: SparkSession,
    inputs: Inputs,
    feed_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Stream events from the Parquet files under ``feed_dir``, or ``landing_changes`` by default.

    ``files_per_batch`` limits the files per micro-batch; 0 processes the whole backlog at once.
    """
    path = feed_dir or table_path(spark, inputs, "landing_changes")
    # The file source only accepts a single file as a glob pattern, so wrap the name in braces.
    folder, slash, name = re.sub(
        r"([\\{}\[\]*?,])", r"\\\1", path.rstrip("/")
    ).rpartition("/")
    reader = spark.readStream.schema(to_ddl(CHANGES)).option(
        "recursiveFileLookup", True
    )
    # By default, Spark skips files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}{slash}{{{name}}}")


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with the trigger interval ``every``, or an available-now trigger if unset.

    ``STREAM_SETTINGS``, such as the on-disk state store, apply unless the session overrides them.
    The session configuration is restored afterwards.
    """
    query_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    unset_keys = [key for key in STREAM_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, STREAM_SETTINGS[key])
        return query_writer.option(
            "checkpointLocation", f"{output_dir}/progress/{name}"
        ).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
