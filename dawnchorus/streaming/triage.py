"""Validate and route incoming events so that an invalid payload never blocks the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dawnchorus.operators.changes import REJECTED, triage_all_events
from dawnchorus.operators.payloads import FAULT_TYPE
from dawnchorus.sources.schemas import CHANGES, to_ddl
from dawnchorus.sources.scratch import scratch_folder
from dawnchorus.sources.tables import Inputs
from dawnchorus.streaming.feed import start, stream_changes

_TRIAGED_SCHEMA = {
    **CHANGES,
    "form_key": "string",
    "faults": f"array<{FAULT_TYPE}>",
    "route": "string",
}


def start_triage(
    changes: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each event once to its ``route`` partition, with ``faults`` for rejected events."""
    rejection_reasons = F.when(F.col("route") == REJECTED, F.col("faults"))
    routed_df = (
        triage_all_events(changes)
        .select(*_TRIAGED_SCHEMA)
        .withColumn("faults", rejection_reasons)
    )
    writer = routed_df.writeStream.format("parquet").partitionBy("route")
    writer = writer.option("path", f"{output_dir}/triaged")
    return start(changes.sparkSession, writer, output_dir, "triage", every)


def read_triaged(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the events triaged so far. Filter on ``route`` to scan a single partition."""
    return spark.read.schema(to_ddl(_TRIAGED_SCHEMA)).parquet(f"{output_dir}/triaged")


def stream_triage_changes(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Classify feed events as accepted, ignored or rejected, and return each event's route."""
    output_dir = output_dir or scratch_folder(spark)
    changes = stream_changes(spark, input_dir, feed_dir, files_per_batch)
    start_triage(changes, output_dir, every).awaitTermination()
    return read_triaged(spark, output_dir).select(
        "seq", "kind", "op", "site", "id", "form_key", "route"
    )
