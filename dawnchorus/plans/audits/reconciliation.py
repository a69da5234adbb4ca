"""Reconcile the landing tables with their downstream tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.functions.protocols import SURVEY_PROTOCOLS, matches_like
from dawnchorus.operators.forms import (
    extract_form_values,
    get_valid_survey_forms,
    deduplicate_forms,
)
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.observations import (
    parse_form_observations,
    filter_form_observations,
    total_count,
)
from dawnchorus.operators.payloads import is_valid
from dawnchorus.operators.surveys import SURVEY_KEY, decode_forms
from dawnchorus.sources.schemas import HABITAT_SLOTS, WEATHER_SLOTS
from dawnchorus.sources.tables import Inputs, read_curated, read_tables

_DRIFT_COLUMNS = [
    "survey_date",
    "heure",
    "carre_numnat",
    "point_num",
    "site_name",
    "passage_mnhn",
    "source_bdd",
    *WEATHER_SLOTS,
    *HABITAT_SLOTS,
]


def _count_landed_and_merged(
    spark: SparkSession, input_dir: Inputs, *group_cols: str
) -> DataFrame:
    """Count landed and merged rows per group, using a union and aggregation to avoid join skew."""
    landed, merged = read_tables(
        spark, input_dir, "observations_json", "merged_observations"
    )
    combined = landed.selectExpr("site", "id", "true AS landed").union(
        merged.selectExpr("source_name", "source_id_data", "false")
    )
    return combined.groupBy(*group_cols).agg(
        F.count_if("landed").alias("landed_count"),
        F.count_if(~F.col("landed")).alias("merged_count"),
    )


def reconcile_counts(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Compare landed and merged observation counts for each portal present in both tables."""
    counts = _count_landed_and_merged(spark, input_dir, "site")
    matched_counts = counts.filter("landed_count > 0 AND merged_count > 0")
    return matched_counts.selectExpr("*", "landed_count - merged_count AS diff")


def reconcile_rows(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return observations that do not appear exactly once in both the landing and merged tables."""
    status = (
        F.when(F.col("merged_count") == 0, "landed_only")
        .when(F.col("landed_count") == 0, "merged_only")
        .otherwise("repeated")
    )
    return (
        _count_landed_and_merged(spark, input_dir, "site", "id")
        .filter("landed_count != 1 OR merged_count != 1")
        .select(
            "site",
            "id",
            F.col("merged_count").alias("merged_rows"),
            status.alias("status"),
        )
    )


def unloaded_observations(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return landed observations missing from the stored table, each with a ``reason``.

    ``not_loaded`` requires an observation backfill, ``survey_missing`` also requires a form
    backfill, and ``form_missing`` requires a new download. Non-survey protocols are excluded.
    """
    forms, landed = read_tables(spark, input_dir, "forms_json", "observations_json")
    surveys, observations = read_curated(spark, input_dir)
    landed_form_keys = extract_form_values(forms, "form_key", "protocol_name").select(
        "form_key",
        F.lit(False).alias("stored"),
        matches_like("protocol_name", SURVEY_PROTOCOLS).alias("due"),
    )
    form_status = (
        landed_form_keys.union(surveys.selectExpr(SURVEY_KEY, "true", "true"))
        .groupBy("form_key")
        .agg(F.bool_or("stored").alias("stored"), F.bool_or("due").alias("due"))
    )
    reason = (
        F.when(F.col("stored"), "not_loaded")
        .when(F.col("due"), "survey_missing")
        .when(F.isnull("stored"), "form_missing")
    )
    loaded_keys = observations.selectExpr(
        "source_bdd AS site", "source_id AS id"
    ).distinct()
    return (
        lookup_join(filter_form_observations(landed), form_status, "form_key")
        .select("site", "id", "form_key", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
        .join(loaded_keys, ["site", "id"], "left_anti")
    )


def survey_drift(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return one row per stored survey and column whose value differs from the landed form."""
    stored, forms, code_lists = read_tables(
        spark, input_dir, "stored_surveys", "forms_json", "code_lists"
    )
    values_expr = f"array({', '.join(f'string({name})' for name in _DRIFT_COLUMNS)})"
    decoded = decode_forms(deduplicate_forms(get_valid_survey_forms(forms)), code_lists)
    joined = lookup_join(
        stored.selectExpr("id", SURVEY_KEY, f"{values_expr} AS stored_value"),
        decoded.selectExpr(SURVEY_KEY, f"{values_expr} AS landed_value"),
        SURVEY_KEY,
        "inner",
    )
    return (
        joined.withColumn("column_name", F.lit(_DRIFT_COLUMNS))
        .select(
            "id", F.inline(F.arrays_zip("column_name", "stored_value", "landed_value"))
        )
        .filter("stored_value IS DISTINCT FROM landed_value")
    )


def observation_drift(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return valid landed observations whose stored row count, bird count or species differs.

    This detects missed updates and the stale rows that accumulate when replacing by species.
    """
    landed, stored = read_tables(
        spark, input_dir, "observations_json", "stored_observations"
    )
    valid = parse_form_observations(landed).filter(is_valid())
    expected = valid.select(
        "site",
        "id",
        "vn_is_species",
        F.greatest(F.array_size("counts"), F.lit(1))
        .cast("bigint")
        .alias("landed_rows"),
        total_count().alias("landed_birds"),
    )
    actual = stored.groupBy(
        F.col("source_bdd").alias("site"), F.col("source_id").alias("id")
    ).agg(
        F.count("*").alias("stored_rows"),
        F.zeroifnull(F.sum("nombre")).alias("stored_birds"),
        # Wrap in a struct so that min and max do not skip nulls.
        F.min(F.struct("vn_is_species")).alias("lowest"),
        F.max(F.struct("vn_is_species")).alias("highest"),
    )
    species_mismatch = (
        "lowest != highest OR lowest != struct(vn_is_species) AS other_species"
    )
    return (
        expected.join(actual, ["site", "id"])
        .selectExpr("* EXCEPT (vn_is_species, lowest, highest)", species_mismatch)
        .filter(
            "landed_rows != stored_rows OR landed_birds != stored_birds OR other_species"
        )
    )
