"""Detect observations that arrive before their form and are therefore dropped by merges.

State is stored in two narrow tables. Each batch appends only its own rows: the observations that
appeared early at that point, and the first events of form keys that had not landed. Reads
deduplicate the observations and take the earliest event per form key, so the result is unaffected
by arrival order, duplicate events or replayed batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dawnchorus.functions.values import seconds_between
from dawnchorus.operators.changes import FORM, OBSERVATION, is_delete, filter_by_kind
from dawnchorus.operators.forms import extract_form_values
from dawnchorus.operators.joins import lookup_join, unique_key_join
from dawnchorus.operators.observations import filter_form_observations
from dawnchorus.operators.ordering import keep_first
from dawnchorus.sources import history
from dawnchorus.sources.releases import Release
from dawnchorus.sources.scratch import scratch_folder, scratch_scope, stage
from dawnchorus.sources.tables import Inputs, read_published, read_snapshot
from dawnchorus.streaming.feed import start, stream_changes

_EVENT_SCHEMA = {
    "seq": "bigint",
    "site": "string",
    "id": "bigint",
    "form_key": "string",
    "landed_ts": "timestamp_ntz",
}
_FIRST_FORMS_SCHEMA = {
    "form_key": "string",
    "form_seq": "bigint",
    "form_ts": "timestamp_ntz",
}


class _LandedKeyCache:
    """A cache of the form keys seen in the landing table since the stream started."""

    def __init__(self, spark: SparkSession, inputs: Inputs):
        self._spark, self._inputs = spark, inputs
        self._folder = scratch_folder(spark)
        self._files = None

    def _known(self) -> DataFrame:
        return self._spark.read.schema("form_key string").parquet(self._folder)

    def current(self) -> DataFrame:
        """Refresh and return the cached keys, parsing only forms in newly added files."""
        forms = read_snapshot(self._spark, self._inputs, "forms_json")
        files = forms.files or set(forms.rows.inputFiles())
        if files != self._files:
            new_forms = (
                forms.part(files - self._files)
                if forms.files and self._files
                else forms
            )
            keys = (
                extract_form_values(new_forms.rows, "form_key")
                .select("form_key")
                .dropna()
            )
            if self._files is not None:
                keys = unique_key_join(
                    keys.distinct(), self._known(), "form_key", "left_anti"
                )
            keys.write.mode("append").parquet(self._folder)
            self._files = files
        return self._known()


def _filter_unlanded_changes(changes: DataFrame, landed_keys: DataFrame) -> DataFrame:
    """Return the form and observation upserts whose form key is not in ``landed_keys``."""
    upserts = changes.filter(~is_delete())
    forms = extract_form_values(filter_by_kind(upserts, FORM), "form_key").filter(
        F.isnotnull("form_key")
    )
    observations = filter_form_observations(filter_by_kind(upserts, OBSERVATION))
    events = stage(
        forms.select("kind", *_EVENT_SCHEMA).union(
            observations.select("kind", *_EVENT_SCHEMA)
        )
    )
    # Semi-join against the batch's few keys first to avoid shuffling the large landed key set.
    matched_keys = lookup_join(
        landed_keys, events.select("form_key").distinct(), "form_key", "left_semi"
    )
    return lookup_join(events, matched_keys.distinct(), "form_key", "left_anti")


def _find_early_observations(
    observations: DataFrame, first_forms: DataFrame
) -> DataFrame:
    wait_ms = F.floor(seconds_between(F.col("landed_ts"), F.col("form_ts")) * 1000)
    return (
        lookup_join(observations, first_forms, "form_key")
        .filter("form_seq IS NULL OR form_seq > seq")
        .select(*_EVENT_SCHEMA, "form_seq", wait_ms.cast("bigint").alias("wait_ms"))
        .distinct()
    )


def _get_first_form_events(form_events: DataFrame) -> DataFrame:
    return keep_first(form_events, ["form_key"], ["form_seq"])


def read_early_observations(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the early observations as of the last batch."""
    forms = read_published(spark, output_dir, "first_forms", _FIRST_FORMS_SCHEMA)
    return _find_early_observations(
        read_published(spark, output_dir, "early_events", _EVENT_SCHEMA),
        _get_first_form_events(forms),
    )


def start_early_observations(
    changes: DataFrame, inputs: Inputs, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that atomically appends to ``early_events`` and ``first_forms`` per batch.

    Forms that land in ``inputs`` while the stream is running are picked up by the next batch.
    """
    key_cache = _LandedKeyCache(changes.sparkSession, inputs)

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        with scratch_scope(spark), Release(spark, output_dir) as release:
            events = _filter_unlanded_changes(batch_df, key_cache.current())
            forms = (
                filter_by_kind(events, FORM)
                .select("form_key", "seq", "landed_ts")
                .toDF(*_FIRST_FORMS_SCHEMA)
            )
            release.start(
                history.append, release, "first_forms", forms, _get_first_form_events
            )
            stored_forms = read_published(
                spark, output_dir, "first_forms", _FIRST_FORMS_SCHEMA
            )
            stored_forms = unique_key_join(
                stored_forms, events.select("form_key").distinct(), "form_key", "semi"
            )
            early_events = _find_early_observations(
                filter_by_kind(events, OBSERVATION),
                _get_first_form_events(forms.union(stored_forms)),
            )
            history.append(
                release,
                "early_events",
                early_events.select(*_EVENT_SCHEMA),
                lambda df: df.distinct(),
            )

    writer = changes.writeStream.foreachBatch(publish_batch)
    return start(changes.sparkSession, writer, output_dir, "early_observations", every)


def stream_early_observations(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Return observation events that preceded their form, with the wait time if it has arrived."""
    output_dir = output_dir or scratch_folder(spark)
    changes = stream_changes(spark, input_dir, feed_dir, files_per_batch)
    start_early_observations(changes, input_dir, output_dir, every).awaitTermination()
    return read_early_observations(spark, output_dir).drop("landed_ts")
