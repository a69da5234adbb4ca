"""Repair individual columns of stored tables from their source rows in the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.functions.values import epoch_to_timestamp, read_epoch
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.observations import extract_observation_values
from dawnchorus.plans.publishing import CuratedRelease
from dawnchorus.sources.releases import Release
from dawnchorus.sources.reuse import PartialRewrite
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_snapshot, read_table

_MERGED_KEY = ["source_name", "source_id_data"]


def reset_update_times(release: CuratedRelease, zone: str = "UTC") -> DataFrame:
    """Apply the ``repair_update_ts`` repair within an existing release."""
    table, (landed,) = release.observations, release.read("observations_json")
    join_keys = ["source_bdd", "source_id"]
    source_epochs = landed.select("site", "id", "update_ts", F.lit(True)).toDF(
        *join_keys, "epoch", "found"
    )
    is_matched = F.isnotnull("found")
    old_ts = F.col("update_ts")
    new_ts = F.when(is_matched, epoch_to_timestamp(F.col("epoch"), zone)).otherwise(
        old_ts
    )
    repaired = stage(
        lookup_join(
            table.rows.select(*table.locator, *join_keys, "update_ts"),
            source_epochs,
            join_keys,
        )
        .withColumns(
            {
                "update_ts": new_ts,
                "matched": is_matched,
                "changed": ~new_ts.eqNullSafe(old_ts),
            }
        )
        .drop("epoch", "found")
    )
    table.patch(repaired.filter("changed"), "update_ts")
    return repaired.select("id", *join_keys, "update_ts", "matched", "changed")


def repair_update_ts(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    zone: str = "UTC",
) -> DataFrame:
    """Reset each observation row's update time to that of its landed source, if there is one.

    Timestamps are wall-clock time in ``zone``. Only keys and timestamps are joined, and only files
    containing a changed row are rewritten.
    """
    with CuratedRelease(spark, input_dir, output_dir) as release:
        return reset_update_times(release, zone)


def repair_date_place(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    portal: str = "vn07",
    zone: str = "UTC",
) -> DataFrame:
    """Reset date, year and place of one portal's merged observations from the landed payloads.

    Dates are wall-clock time in ``zone``. A row whose payload has an unparseable timestamp is left
    unchanged and quarantined. Files already in the output folder are rewritten only if they
    contain a changed row.
    """
    merged = read_snapshot(spark, input_dir, "merged_observations")
    landed = read_table(spark, input_dir, "observations_json")
    payloads = stage(
        extract_observation_values(
            landed.filter(F.col("site") == portal), "seen_epoch", "place_name"
        )
        .select(
            "site", "id", "seen_epoch", "place_name", read_epoch("seen_epoch", zone)
        )
        .toDF(*_MERGED_KEY, "raw_value", "place_name", "seen")
        .withColumn("readable", F.isnull("raw_value") | F.isnotnull("seen"))
    )
    is_portal_row = F.col("source_name") == portal
    is_repaired = F.coalesce("readable", F.lit(False))
    values = {
        "obs_date": F.col("seen"),
        "date_an": F.year("seen"),
        "place": F.col("place_name"),
    }
    repaired_columns = {
        name: F.when(is_repaired, value).otherwise(F.col(name))
        for name, value in values.items()
    }

    def join_payloads(df: DataFrame) -> DataFrame:
        return lookup_join(df.filter(is_portal_row), payloads, _MERGED_KEY)

    def find_stale_rows(df: DataFrame) -> DataFrame:
        expected = F.struct(
            *(value.alias(name) for name, value in repaired_columns.items())
        )
        return join_payloads(df).filter(expected != F.struct(*repaired_columns))

    def repair(df: DataFrame) -> DataFrame:
        portal_rows = join_payloads(df).withColumns(
            {**repaired_columns, "repaired": is_repaired}
        )
        other_rows = df.filter(~F.col("source_name").eqNullSafe(portal)).selectExpr(
            "*", "false"
        )
        return portal_rows.select(*df.columns, "repaired").union(other_rows)

    unparseable = payloads.filter("NOT readable").select(*_MERGED_KEY, "raw_value")
    rejected = lookup_join(
        merged.rows.filter(is_portal_row), unparseable, _MERGED_KEY, "inner"
    )
    with Release(spark, output_dir) as release:
        release.quarantine("rejected_timestamps", rejected)
        rewrite = PartialRewrite(
            release, "merged_observations", merged, find_stale_rows
        )
        written = rewrite.write(repair(rewrite.touched.rows))
    return written.union(repair(rewrite.kept.rows)) if rewrite.kept.files else written
