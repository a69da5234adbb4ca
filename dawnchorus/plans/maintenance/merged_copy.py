"""Reconcile another system's copy of the observations with the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.functions.values import epoch_to_timestamp, read_epoch
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.observations import extract_observation_values
from dawnchorus.operators.skipping import prefiltered_join
from dawnchorus.sources.releases import InvalidRowsError, Release
from dawnchorus.sources.schemas import TABLES
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_tables

_COLUMNS = list(TABLES["merged_observations"])
_KEY = ["source_name", "source_id_data"]
# Deduplication keeps the row that sorts highest by these columns for each observation.
_PRECEDENCE = ["derniere_maj", "obs_date", "date_an", "place"]


def _find_mismatched_keys(portal_rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Return missing, orphaned and duplicate keys, with a ``landed`` flag and the ``best`` row."""
    ranked = portal_rows.select(*_KEY, F.struct(*_PRECEDENCE, "row").alias("rank"))
    expected_keys = landed.select("site", "id", F.lit(True)).toDF(*_KEY, "landed")
    by_key = ranked.unionByName(expected_keys, allowMissingColumns=True).groupBy(*_KEY)
    key_stats = by_key.agg(
        (F.count("landed") > 0).alias("landed"),
        F.count("rank").alias("copies"),
        F.max("rank")["row"].alias("best"),
    )
    return key_stats.filter("NOT landed OR copies != 1").drop("copies")


def _build_missing_rows(landed: DataFrame, mismatches: DataFrame) -> DataFrame:
    missing_keys = mismatches.filter(F.isnull("best")).select(*_KEY).toDF("site", "id")
    payloads = prefiltered_join(landed, missing_keys, ["site", "id"], "left_semi")
    observed_at = read_epoch("seen_epoch")
    updated_at = epoch_to_timestamp(F.col("update_ts"))
    parsed = extract_observation_values(payloads, "seen_epoch", "place_name")
    return parsed.select(
        "site", "id", observed_at, F.year(observed_at), "place_name", updated_at
    ).toDF(*_COLUMNS)


def _require_equal_counts(table: DataFrame, expected_counts: DataFrame) -> None:
    actual_counts = table.groupBy("source_name").agg(F.count("*").alias("held"))
    if (
        mismatch := expected_counts.join(actual_counts, "source_name", "left")
        .filter("NOT held <=> due")
        .first()
    ):
        raise InvalidRowsError(
            f"{mismatch.source_name} would have {mismatch.held} rows for {mismatch.due}"
        )


def resync_merged_copy(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the merged copy with exactly one row per landed observation.

    Missing rows are backfilled from their payloads, and deduplication keeps the most recently
    updated row. Dropped duplicates, and rows of a landed portal that match no observation, go to
    ``removed_merged_rows`` with a ``reason``. Rows from other sources are left unchanged.

    Only keys are compared, and only the payloads of missing rows are parsed.
    """
    merged, landed = read_tables(
        spark, input_dir, "merged_observations", "observations_json"
    )
    by_source = landed.groupBy(F.col("site").alias("source_name"))
    expected_counts = stage(by_source.agg(F.count("*").alias("due")))
    numbered = lookup_join(merged, expected_counts, "source_name")
    numbered = stage(numbered.withColumn("row", F.monotonically_increasing_id()))
    portal_rows, other_rows = (
        numbered.filter(predicate("due")) for predicate in (F.isnotnull, F.isnull)
    )
    mismatches = stage(_find_mismatched_keys(portal_rows, landed))
    reason = F.when(F.expr("source_id_data IS NULL OR NOT landed"), "stray")
    reason = reason.when(F.expr("row != best"), "repeated").alias("reason")
    classified = lookup_join(portal_rows, mismatches, _KEY, spread_by="row").select(
        *_COLUMNS, reason
    )
    reconciled = (
        classified.filter(F.isnull("reason"))
        .select(*_COLUMNS, F.lit("kept").alias("outcome"))
        .union(_build_missing_rows(landed, mismatches).select("*", F.lit("added")))
        .union(other_rows.select(*_COLUMNS, F.lit("other_source")))
    )
    with Release(spark, output_dir) as release:
        release.start_writing(
            "removed_merged_rows", classified.filter(F.isnotnull("reason"))
        )
        written = release.write("merged_observations", reconciled)
        _require_equal_counts(written, expected_counts)
    return written
