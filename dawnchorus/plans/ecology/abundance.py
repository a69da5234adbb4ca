"""Bird abundance aggregated by square, year and weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.operators.detections import (
    POINT_KEYS,
    SPECIES,
    SQUARE,
    YEAR,
    filter_dated_surveys,
    point_counts,
    species_totals,
    square_abundance,
)
from dawnchorus.operators.dictionaries import with_species_code
from dawnchorus.operators.forms import get_valid_survey_forms, deduplicate_forms
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.observations import detail_rows, parse_form_observations
from dawnchorus.operators.payloads import is_valid
from dawnchorus.sources.schemas import WEATHER_SLOTS
from dawnchorus.sources.tables import Inputs, read_curated, read_tables


def species_counts_by_square(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Count birds per square, year, species and distance band directly from the landed JSON.

    Details are pre-aggregated per form before the join, which reduces a bulk import to a few rows.
    """
    forms, landed, code_lists, species_codes = read_tables(
        spark,
        input_dir,
        "forms_json",
        "observations_json",
        "code_lists",
        "species_codes",
    )
    year = F.year("survey_date").alias(YEAR)
    valid_forms = get_valid_survey_forms(forms).select(
        "form_key", "site", "id", SQUARE, year
    )
    surveys = deduplicate_forms(valid_forms)
    observations = with_species_code(
        parse_form_observations(landed).filter(is_valid()), species_codes
    )
    return (
        detail_rows(observations, code_lists)
        .groupBy("form_key", SPECIES, "distance")
        .agg(F.count("*").alias("detail_rows"), F.sum("nombre").alias("birds"))
        .join(surveys, "form_key")
        .groupBy(SQUARE, YEAR, SPECIES, "distance")
        .agg(
            F.sum("detail_rows").alias("detail_rows"),
            F.sum("birds").alias("birds"),
            F.count("*").alias("surveys"),
        )
    )


def annual_abundance(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Compute abundance per square, year and species, zero-filling surveyed years of absence.

    Each point contributes its annual maximum, so repeat visits and duplicates are not double-counted.
    """
    squares = square_abundance(*read_curated(spark, input_dir))
    surveyed = squares.select(
        SQUARE, SPECIES, "found", F.explode("effort").alias(YEAR, "points")
    )
    return surveyed.selectExpr(
        SQUARE,
        YEAR,
        SPECIES,
        f"zeroifnull(found[{YEAR}].abundance) AS abundance",
        "points",
        f"zeroifnull(found[{YEAR}].points_present) AS points_present",
    )


def year_on_year_change(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Compute the year-on-year change per species, using only points surveyed in both years."""
    surveys, observations = read_curated(spark, input_dir)
    join_keys = [*POINT_KEYS, YEAR]
    surveyed = filter_dated_surveys(surveys, *POINT_KEYS).select(*join_keys).distinct()
    paired = surveyed.join(
        surveyed.withColumn(YEAR, F.col(YEAR) + 1), join_keys, "left_semi"
    )
    # Emit each count twice: as "now" for its own year and as "before" for the next year.
    stack_expr = (
        f"stack(2, {YEAR}, 0L, birds, {YEAR} + 1, birds, 0L) AS ({YEAR}, before, now)"
    )
    totals = (
        point_counts(surveys, observations)
        .selectExpr(*POINT_KEYS, SPECIES, stack_expr)
        .join(paired, join_keys, "left_semi")
        .groupBy(SPECIES, YEAR)
        .agg(F.sum("before").alias("birds_before"), F.sum("now").alias("birds_now"))
    )
    ratio = F.try_divide("birds_now", "birds_before").alias("ratio")
    pairs_per_year = paired.groupBy(YEAR).agg(F.count("*").alias("paired_points"))
    return lookup_join(totals, pairs_per_year, YEAR).select(
        SPECIES, YEAR, "paired_points", "birds_before", "birds_now", ratio
    )


def counts_by_weather(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Compute mean birds and species per survey by cloud, rain, wind and visibility grade."""
    surveys, observations = read_curated(spark, input_dir)
    by_survey = species_totals(observations).groupBy("id")
    totals = by_survey.agg(F.sum("birds").alias("birds"), F.count("*").alias("species"))
    return (
        surveys.join(totals, "id", "left")
        .unpivot(["birds", "species"], list(WEATHER_SLOTS), "factor", "grade")
        .groupBy("factor", "grade")
        .agg(
            F.count("*").alias("surveys"),
            F.avg(F.zeroifnull("birds")).alias("mean_birds"),
            F.avg(F.zeroifnull("species")).alias("mean_species"),
        )
    )
