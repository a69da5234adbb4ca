"""Maintain running totals per portal and species, at a per-batch cost independent of history size.

Spark's state store holds the latest valid event for each observation. A newer event retracts the
old contribution and adds its own, and only these deltas are applied to the totals.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dawnchorus.operators.changes import OBSERVATION, is_delete, filter_by_kind
from dawnchorus.operators.dictionaries import with_species_code
from dawnchorus.operators.observations import parse_observations, total_count
from dawnchorus.operators.payloads import is_valid
from dawnchorus.sources.releases import Release
from dawnchorus.sources.schemas import to_ddl
from dawnchorus.sources.scratch import scratch_folder
from dawnchorus.sources.tables import Inputs, read_published, read_table
from dawnchorus.streaming.feed import start, stream_changes

_TOTALS_SCHEMA = {
    "site": "string",
    "codesp_euring": "string",
    "observations": "bigint",
    "birds": "bigint",
}
_MEASURE_COLUMNS = ["observations", "birds"]
_STATE_SCHEMA = {"id": "bigint", "seq": "bigint", **_TOTALS_SCHEMA}
# Portals assign sequential IDs, so adjacent IDs share one state entry of bounded size.
_ID_BITS_PER_STATE = 10


def _get_latest_events(events: pd.DataFrame) -> pd.DataFrame:
    return events.sort_values("seq").drop_duplicates(["site", "id"], keep="last")


def _update_state(
    _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the state for one ID range and yield the retractions and additions to the totals."""
    columns = list(_STATE_SCHEMA)
    previous = latest = (
        pd.DataFrame(dict(zip(columns, state.get))) if state.exists else None
    )
    for events in batches:
        latest = _get_latest_events(pd.concat([latest, events[columns]]))
    state.update(tuple(latest[name].tolist() for name in columns))
    if previous is not None:
        retractions = previous.loc[~previous.seq.isin(latest.seq), list(_TOTALS_SCHEMA)]
        yield retractions.assign(
            **{name: -retractions[name] for name in _MEASURE_COLUMNS}
        )
        latest = latest[~latest.seq.isin(previous.seq)]
    yield latest[list(_TOTALS_SCHEMA)]


def _compute_deltas(changes: DataFrame, species_codes: DataFrame) -> DataFrame:
    valid_df = parse_observations(filter_by_kind(changes, OBSERVATION)).where(
        is_delete() | is_valid()
    )
    active_flag = (~is_delete()).cast("bigint")
    measures = {"observations": active_flag, "birds": active_flag * total_count()}
    events = (
        with_species_code(valid_df, species_codes)
        .withColumns(measures)
        .select(*_STATE_SCHEMA)
    )
    # Deduplicate before the shuffle so that a frequently updated observation is not a hot key.
    deduplicated_df = events.mapInPandas(
        lambda batches: map(_get_latest_events, batches), events.schema
    )
    state_ddl = to_ddl(
        {name: f"array<{data_type}>" for name, data_type in _STATE_SCHEMA.items()}
    )
    return (
        deduplicated_df.withColumn("id_range", F.shiftright("id", _ID_BITS_PER_STATE))
        .groupBy("site", "id_range")
        .applyInPandasWithState(
            _update_state,
            to_ddl(_TOTALS_SCHEMA),
            state_ddl,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def read_species_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the species totals as of the last batch."""
    return read_published(spark, output_dir, "species_totals", _TOTALS_SCHEMA)


def start_species_totals(
    changes: DataFrame,
    species_codes: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes ``species_totals`` after each batch, dropping empty groups."""

    def publish_batch(deltas: DataFrame, batch_id: int) -> None:
        spark = deltas.sparkSession
        with Release(spark, output_dir) as release:
            if release.progress.get("species_totals_batch") == batch_id:
                # Already published before a crash: update the state store but not the totals.
                deltas.write.format("noop").mode("append").save()
                return
            totals = (
                deltas.unionByName(read_species_totals(spark, output_dir))
                .groupBy("site", "codesp_euring")
                .agg(*(F.sum(name).alias(name) for name in _MEASURE_COLUMNS))
            )
            release.write("species_totals", totals.where("observations > 0"))
            release.progress["species_totals_batch"] = batch_id

    writer = _compute_deltas(changes, species_codes).writeStream.foreachBatch(
        publish_batch
    )
    return start(changes.sparkSession, writer, output_dir, "species_totals", every)


def stream_species_totals(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Compute totals per portal and species over the feed's current, non-deleted observations."""
    output_dir = output_dir or scratch_folder(spark)
    changes = stream_changes(spark, input_dir, feed_dir, files_per_batch)
    species_codes = read_table(spark, input_dir, "species_codes")
    start_species_totals(changes, species_codes, output_dir, every).awaitTermination()
    return read_species_totals(spark, output_dir)
