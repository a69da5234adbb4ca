"""Manage the watermarks that record how far each portal has been synchronised."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.functions.values import (
    epoch_to_timestamp,
    is_valid_epoch,
    timestamp_to_epoch,
    timestamp_ntz_literal,
)
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.sizing import collect_if_small
from dawnchorus.sources.releases import Release
from dawnchorus.sources.tables import Inputs, read_table, read_tables

_MAX_PUSHDOWN_WATERMARKS = 100


def _edited_after(epoch: Column) -> Column:
    """Match valid updates after ``epoch``, comparing the raw column to allow predicate pushdown."""
    return (F.col("update_ts") > epoch) & is_valid_epoch(F.col("update_ts"))


def _get_watermarks(portals: DataFrame) -> DataFrame:
    """Return the earliest watermark for each portal."""
    return portals.groupBy("name_source").agg(F.min("last_ts").alias("last_ts"))


def sync_low_watermark(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return the lowest watermark across portals and the count of observations updated since."""
    portals, landed = read_tables(spark, input_dir, "portals", "observations_json")
    low_epoch = portals.agg(timestamp_to_epoch(F.min("last_ts"))).scalar()
    newer_count = landed.filter(_edited_after(low_epoch)).agg(
        F.count("*").alias("newer_observations")
    )
    return newer_count.select(
        portals.agg(F.min("last_ts")).scalar().alias("low_watermark"), "*"
    )


def rewind_sync_markers(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    to: str = "2019-09-05 09:05:00",
) -> DataFrame:
    """Reset all watermarks to one timestamp and count the observations each portal would replay."""
    portals, landed = read_tables(spark, input_dir, "portals", "observations_json")
    watermarks = portals.toDF("name_source", "old_ts")
    upper_bounds = watermarks.distinct().withColumn(
        "old_epoch", timestamp_to_epoch(F.col("old_ts"))
    )
    updates = landed.filter(
        _edited_after(timestamp_to_epoch(timestamp_ntz_literal(to)))
    )
    replay_counts = (
        lookup_join(
            updates.withColumnRenamed("site", "name_source"),
            upper_bounds,
            "name_source",
            "inner",
        )
        .filter("update_ts <= old_epoch")
        .groupBy(*watermarks.columns)
        .count()
    )
    with Release(spark, output_dir) as release:
        release.write(
            "portals", portals.withColumn("last_ts", timestamp_ntz_literal(to))
        )
    return watermarks.join(replay_counts, watermarks.columns, "left").select(
        *watermarks.columns,
        timestamp_ntz_literal(to).alias("last_ts"),
        F.zeroifnull("count").alias("replayed"),
    )


def _override_watermarks(watermarks: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace each portal's watermark with its value in ``overrides``, if there is one."""
    joined = watermarks.join(
        overrides.toDF("name_source", "newer"), "name_source", "left"
    )
    return joined.selectExpr("name_source", "coalesce(newer, last_ts) AS last_ts")


def _filter_after_watermarks(landed: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return observations updated after their portal's watermark, or at any time if it is null."""
    epoch = timestamp_to_epoch(F.col("last_ts"))
    lower_bounds = watermarks.select("name_source", epoch).toDF("site", "since")
    collected_bounds = collect_if_small(lower_bounds, _MAX_PUSHDOWN_WATERMARKS)
    if collected_bounds is not None:
        # Push the watermarks down as a literal predicate so the scan can skip files with no updates.
        predicate = F.lit(False)
        for site, since in collected_bounds:
            predicate |= (F.col("site") == site) & (
                since is None or F.col("update_ts") > since
            )
        landed = landed.filter(predicate)
    valid_rows = landed.filter(is_valid_epoch(F.col("update_ts")))
    return lookup_join(valid_rows, lower_bounds, "site", "inner").filter(
        "since IS NULL OR update_ts > since"
    )


def incremental_extract(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Extract the observations updated since each registered portal's watermark, and advance it.

    Watermarks saved in ``output_dir`` take precedence over those in the input. Rows and watermarks
    are published in a single release, so an interrupted run neither loses nor duplicates data.
    """
    portals, landed = read_tables(spark, input_dir, "portals", "observations_json")
    updated_at = epoch_to_timestamp(F.col("update_ts")).alias("updated_at")
    with Release(spark, output_dir) as release:
        watermarks = _get_watermarks(portals)
        if "portals" in release.previous.paths:
            watermarks = _override_watermarks(
                watermarks,
                _get_watermarks(read_table(spark, release.folder, "portals")),
            )
        updates = _filter_after_watermarks(landed, watermarks)
        rows = updates.select("site", "id", "item", "id_form_universal", updated_at)
        extracted = release.write("extracted_observations", rows)
        high_watermarks = extracted.groupBy("site").agg(F.max("updated_at"))
        next_watermarks = release.write(
            "portals", _override_watermarks(watermarks, high_watermarks)
        )
    return lookup_join(extracted, next_watermarks.toDF("site", "next_marker"), "site")
