"""Validate visit dates against the protocol schedule."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dawnchorus.functions.protocols import POINT_COUNT_PROTOCOL, SITE_PROTOCOL
from dawnchorus.functions.values import read_int
from dawnchorus.operators.detections import SQUARE, YEAR, filter_dated_surveys
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.ordering import keep_first
from dawnchorus.sources.tables import Inputs, read_tables


def visit_schedule_audit(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Check whether each square or site visit was early, late or too soon after the previous one.

    A visit groups surveys by location, year and visit number. Its rule is the first row of
    ``visit_windows`` for its protocol and number. ``gap_days`` is measured from the end of the
    previous visit. ``flagged`` is set on all visits of a location and year if any violates its rule.
    """
    surveys, visit_windows = read_tables(
        spark, input_dir, "stored_surveys", "visit_windows"
    )
    rule_keys = ["protocol_name", "visit_number"]
    season_keys = [SQUARE, "site_name", YEAR]
    is_site = F.isnull(SQUARE)
    located_surveys = (
        filter_dated_surveys(surveys)
        .filter(~is_site | F.isnotnull("site_name"))
        .withColumns(
            {
                "site_name": F.when(is_site, F.col("site_name")),
                "protocol_name": F.when(is_site, SITE_PROTOCOL).otherwise(
                    POINT_COUNT_PROTOCOL
                ),
                "visit_number": read_int("passage_mnhn"),
            }
        )
    )
    rules = keep_first(visit_windows, rule_keys, ["id"]).withColumnRenamed(
        "id", "rule_id"
    )
    month_day = F.format_string(
        "%02d-%02d", F.month("survey_date"), F.dayofmonth("survey_date")
    )
    visits = (
        lookup_join(located_surveys, rules, rule_keys)
        .groupBy(*season_keys, "visit_number", "rule_id", "min_gap_days")
        .agg(
            F.count("*").alias("surveys"),
            F.min("survey_date").alias("first_date"),
            F.max("survey_date").alias("last_date"),
            F.count_if(month_day < F.col("first_day")).alias("early_surveys"),
            F.count_if(month_day > F.col("last_day")).alias("late_surveys"),
        )
    )
    season_window = Window.partitionBy(*season_keys)
    visit_end = F.when(F.isnotnull("visit_number"), F.col("last_date"))
    previous_end = F.lag(visit_end).over(
        season_window.orderBy(F.asc_nulls_first("visit_number"))
    )
    violates_rule = F.expr("early_surveys > 0 OR late_surveys > 0 OR too_soon")
    return (
        visits.withColumn("gap_days", F.datediff("first_date", previous_end))
        .withColumn("too_soon", F.expr("(gap_days < min_gap_days) IS TRUE"))
        .withColumn("flagged", F.bool_or(violates_rule).over(season_window))
        .drop("min_gap_days")
    )
