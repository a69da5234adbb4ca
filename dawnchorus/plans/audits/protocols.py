"""Audit protocol data coverage in portal observations and report expected load counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dawnchorus.functions.protocols import (
    POINT_COUNT_PROTOCOL,
    matches_like,
    matches_ilike,
    portal_prefix,
)
from dawnchorus.functions.values import read_date
from dawnchorus.operators.forms import extract_form_values, deduplicate_forms
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.observations import (
    has_invalid_details,
    extract_observation_values,
    filter_form_observations,
    with_protocol_presence,
)
from dawnchorus.operators.skipping import prefiltered_join
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_table, read_tables


def _sample_links(pairs: DataFrame, url_prefix: str, sample_size: int) -> DataFrame:
    """Build links to the first pairs with and without protocol data for each ``sampled_prefix``."""
    # For a top-N window, Spark limits each task to `sample_size` rows per group before the shuffle.
    group_window = Window.partitionBy("id_prefix", "has_protocol")
    rank_window = group_window.orderBy(F.asc_nulls_last("id_universal"))
    top_n = pairs.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= sample_size
    )
    link = F.concat(F.lit(url_prefix), "id_universal")
    form_links = F.array_repeat(
        link, F.least("forms", F.lit(sample_size)).cast("int")
    ).alias("links")

    def collect_links(condition: Column) -> Column:
        ranked = F.sort_array(
            F.collect_list(F.when(condition, F.struct("rank", form_links)))
        )
        return F.when(
            F.size(ranked) > 0, F.slice(F.flatten(ranked["links"]), 1, sample_size)
        )

    return top_n.groupBy(F.col("id_prefix").alias("sampled_prefix")).agg(
        collect_links(F.col("has_protocol")).alias("obs_with_protocol_data"),
        collect_links(~F.col("has_protocol")).alias("obs_without_protocol_data"),
    )


def protocol_coverage(
    spark: SparkSession,
    input_dir: Inputs,
    *,
    after: str = "2021-01-01",
    url_prefix: str = "https://portal.example/obs?uid=",
    sample_size: int = 10,
) -> DataFrame:
    """Count recent point-count observations with and without protocol data per originating portal.

    Counts cover every pair of a registered portal's form and an observation with the same key.
    Forms without observations fall in the null group. Forms are pre-aggregated by key to avoid
    join fan-out.
    """
    forms, raw_observations, portals = read_tables(
        spark, input_dir, "forms_json", "observations_json", "portals"
    )
    registered_forms = lookup_join(
        forms, portals.selectExpr("name_source AS site"), "site", "left_semi"
    )
    form_stats = stage(
        extract_form_values(registered_forms, "form_key", "protocol_name", "date_start")
        .withColumn("day", read_date("date_start"))
        .filter(
            matches_like("protocol_name", POINT_COUNT_PROTOCOL) & (F.col("day") > after)
        )
        .groupBy("form_key")
        .agg(
            F.count("*").alias("forms"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    pairs = stage(
        with_protocol_presence(
            prefiltered_join(
                filter_form_observations(raw_observations), form_stats, "form_key"
            )
        )
        .withColumn("id_prefix", portal_prefix("id_universal"))
        .selectExpr(
            *form_stats.columns,
            "id_prefix",
            "id_universal",
            "has_protocol",
            "true AS observed",
        )
    )
    unmatched_forms = form_stats.join(
        pairs.select("form_key").distinct(), "form_key", "left_anti"
    )
    coverage = (
        pairs.unionByName(unmatched_forms, allowMissingColumns=True)
        .groupBy("id_prefix", *form_stats.columns)
        .agg(
            F.count("observed").alias("observations"),
            F.count_if("has_protocol").alias("having"),
            F.count_if(~F.col("has_protocol")).alias("lacking"),
        )
        .groupBy("id_prefix")
        .agg(
            F.sum("forms").alias("nbform"),
            F.sum(F.col("forms") * F.col("observations")).alias("nbobs"),
            F.min("first").alias("min_date_start"),
            F.max("last").alias("max_date_start"),
            F.sum(F.col("forms") * F.col("having")).alias("has_protocol"),
            F.sum(F.col("forms") * F.col("lacking")).alias("hasno_protocol"),
        )
    )
    samples = _sample_links(pairs, url_prefix, sample_size)
    join_condition = F.expr("id_prefix <=> sampled_prefix")
    return coverage.join(samples, join_condition, "left").drop("sampled_prefix")


def missing_protocol_audit(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """List all observations of point-count forms where any observation is missing protocol data.

    Payloads of other forms are not shuffled, regardless of how many forms are audited.
    """
    forms, raw_observations = read_tables(
        spark, input_dir, "forms_json", "observations_json"
    )
    missing_counts = (
        with_protocol_presence(filter_form_observations(raw_observations))
        .filter("NOT has_protocol")
        .groupBy("form_key")
        .agg(F.count("*").alias("offenders"))
    )
    point_count_forms = (
        extract_form_values(forms, "form_key", "protocol_name")
        .filter(matches_like("protocol_name", POINT_COUNT_PROTOCOL))
        .selectExpr("site AS form_site", "id AS form_id", "form_key")
    )
    flagged_forms = lookup_join(point_count_forms, missing_counts, "form_key", "inner")
    joined = with_protocol_presence(
        prefiltered_join(
            filter_form_observations(raw_observations), flagged_forms, "form_key"
        )
    )
    lacks_protocol = "has_protocol IS FALSE AS lacks_protocol"
    return joined.selectExpr(
        "form_site",
        "form_id",
        "site",
        "id",
        "form_key",
        lacks_protocol,
        "offenders",
        "item",
    )


def detail_census(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Count the detail rows, observations and forms expected from point-count observations."""
    raw_observations = read_table(spark, input_dir, "observations_json")
    return (
        extract_observation_values(
            raw_observations, "protocol_name", "id_universal", "count_texts"
        )
        .filter(
            matches_like("protocol_name", POINT_COUNT_PROTOCOL) & ~has_invalid_details()
        )
        .agg(
            F.zeroifnull(F.sum(F.greatest(F.size("count_texts"), F.lit(1)))).alias(
                "detail_rows"
            ),
            F.count_distinct("id_universal").alias("observations"),
            F.count_distinct("id_form_universal").alias("forms"),
        )
    )


def observation_protocol_flag(
    spark: SparkSession, input_dir: Inputs, *, pattern: str = POINT_COUNT_PROTOCOL
) -> DataFrame:
    """Return each raw observation's form protocol and flag case-insensitive ``pattern`` matches."""
    forms, raw_observations = read_tables(
        spark, input_dir, "forms_json", "observations_json"
    )
    parsed = extract_form_values(forms, "form_key", "protocol_name").drop("item")
    protocols = deduplicate_forms(parsed).selectExpr(
        "form_key AS id_form_universal", "protocol_name"
    )
    return lookup_join(raw_observations, protocols, "id_form_universal").select(
        "site",
        "id",
        "protocol_name",
        matches_ilike("protocol_name", pattern).alias("is_eps"),
    )
