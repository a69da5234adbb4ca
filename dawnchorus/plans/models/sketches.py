"""Approximate aggregates for routine monitoring. Shuffles fixed-size sketches, not raw values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.operators.detections import SPECIES, build_detections
from dawnchorus.operators.observations import extract_observation_values
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_curated, read_table

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_REGISTER_BITS = 15
# Tracking this many values keeps each frequency's error within 0.1% of the row count.
_TRACKED_VALUES = 4096
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_portal_census(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Estimate distinct observations, forms and observers per portal.

    The total across all portals has a null ``site``.
    """
    metric_cols = {
        "observations": "id_universal",
        "forms": "id_form_universal",
        "observers": "uid",
    }
    raw_observations = read_table(spark, input_dir, "observations_json")
    # Hash values first because the sketch ignores empty strings.
    sketches = (
        F.hll_sketch_agg(
            F.when(F.isnotnull(col), F.xxhash64(col)), _REGISTER_BITS
        ).alias(name)
        for name, col in metric_cols.items()
    )
    by_portal = extract_observation_values(
        raw_observations, "id_universal", "uid"
    ).groupBy("site")
    portal_sketches = stage(by_portal.agg(F.count("*").alias("landed_rows"), *sketches))
    totals = portal_sketches.agg(
        F.zeroifnull(F.sum("landed_rows")).alias("landed_rows"),
        *(F.hll_union_agg(name).alias(name) for name in metric_cols),
    )
    estimates = (
        F.zeroifnull(F.hll_sketch_estimate(name)).alias(name) for name in metric_cols
    )
    combined = portal_sketches.unionByName(totals, allowMissingColumns=True)
    return combined.select("site", "landed_rows", *estimates)


def approx_heavy_keys(
    spark: SparkSession, input_dir: Inputs, *, share: float = 0.01
) -> DataFrame:
    """Find the forms, species and observers that account for at least ``share`` of raw observations.

    The threshold is lowered to 75% of ``share`` so that sketch error causes no false negatives.
    """
    key_cols = {"form": "id_form_universal", "species": "species_id", "observer": "uid"}
    k = int(2 / share) + 1
    max_items_tracked = max(_TRACKED_VALUES, 20 * k)
    top_k_sql = ", ".join(
        f"'{kind}', approx_top_k({col}, {k}, {max_items_tracked})"
        for kind, col in key_cols.items()
    )
    raw_observations = read_table(spark, input_dir, "observations_json")
    return (
        extract_observation_values(raw_observations, "species_id", "uid")
        .selectExpr("count(*) AS total", f"map({top_k_sql}) AS tops")
        .selectExpr("total", "explode(tops) AS (key_kind, top)")
        .selectExpr("total", "key_kind", "inline(top) AS (key_value, estimated_rows)")
        .filter(F.isnotnull("key_value"))
        .filter(F.col("estimated_rows") >= F.col("total") * (0.75 * share))
        .drop("total")
    )


def approx_altitude_quantiles(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of survey altitude for each species."""
    surveys, observations = read_curated(spark, input_dir)
    quantiles = F.percentile_approx(
        "altitude", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    detections = build_detections(surveys.filter(F.isnotnull("altitude")), observations)
    return detections.groupBy(SPECIES).agg(
        F.count("*").alias("surveys"), *quantile_cols
    )
