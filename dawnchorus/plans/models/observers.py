"""Estimate observer effects on bird counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.operators.detections import (
    SQUARE,
    YEAR,
    filter_positive_counts,
    filter_dated_surveys,
)
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.linear_systems import solve
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_curated

_OBSERVER = "observateur"
_OBSERVER_TERM = "observer "
_FIRST_YEAR_TERM = "first year"


def _aggregate_cells(surveys: DataFrame, observations: DataFrame) -> DataFrame:
    """Aggregate surveys by observer, square and year, as these share the same model terms."""
    valid_surveys = filter_dated_surveys(surveys, _OBSERVER)
    first_years = valid_surveys.groupBy(_OBSERVER).agg(F.min(YEAR).alias("first_year"))
    by_survey = filter_positive_counts(observations).groupBy(
        F.col("id_releve").alias("id")
    )
    bird_count = F.zeroifnull("birds")
    cells = (
        valid_surveys.dropna(subset=SQUARE)
        .join(by_survey.agg(F.sum("nombre").alias("birds")), "id", "left")
        .groupBy(_OBSERVER, SQUARE, YEAR)
        .agg(
            F.count("*").alias("surveys"),
            F.sum(bird_count).alias("birds"),
            F.sum(F.log1p(bird_count)).alias("logs"),
        )
    )
    return stage(
        lookup_join(
            cells, first_years, _OBSERVER, spread_by=SQUARE, origin=valid_surveys
        )
    )


def _fit_terms(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve the ridge normal equations, returning the coefficient (``solution``) per ``term``."""
    terms = F.array(
        F.concat(F.lit("square "), SQUARE),
        F.concat(F.lit("year "), YEAR),
        F.concat(F.lit(_OBSERVER_TERM), _OBSERVER),
        F.when(F.col(YEAR) == F.col("first_year"), _FIRST_YEAR_TERM),
    )
    cell_terms = cells.withColumn("terms", F.array_compact(terms))
    cell_terms = cell_terms.withColumn("term", F.explode("terms"))
    term = F.col("term")
    is_penalised = term.startswith(_OBSERVER_TERM) | (term == _FIRST_YEAR_TERM)
    ridge = F.when(is_penalised & (term == F.col("other")), float(penalty)).otherwise(
        0.0
    )
    term_pairs = cell_terms.withColumn("other", F.explode("terms")).groupBy(
        "term", "other"
    )
    gram_matrix = term_pairs.agg((F.sum("surveys") + ridge).alias("value"))
    return stage(
        solve(
            gram_matrix, cell_terms.groupBy("term").agg(F.sum("logs").alias("target"))
        )
    )


def observer_effects(
    spark: SparkSession, input_dir: Inputs, *, penalty: float = 10.0
) -> DataFrame:
    """Estimate multiplicative effects on survey counts: one per observer, one for first years.

    Models ln(1 + birds) as the sum of terms for the square, the year, the observer and the
    observer's first year. The last two have a ridge penalty equivalent to ``penalty`` extra surveys
    with no effect. Observers are compared only through ``shared_squares``; with none, the factor
    is 1.
    """
    cells = _aggregate_cells(*read_curated(spark, input_dir))
    factors = _fit_terms(cells, penalty).select(
        "term", F.exp("solution").alias("factor")
    )
    is_shared = (F.min(_OBSERVER) != F.max(_OBSERVER)).alias("is_shared")
    observers = (
        lookup_join(
            cells, cells.groupBy(SQUARE).agg(is_shared), SQUARE, spread_by=_OBSERVER
        )
        .groupBy(_OBSERVER, "first_year")
        .agg(
            F.sum("surveys").alias("surveys"),
            F.sum("birds").alias("birds"),
            F.count_distinct(SQUARE).alias("squares"),
            F.count_distinct(F.when(F.col("is_shared"), F.col(SQUARE))).alias(
                "shared_squares"
            ),
        )
    )
    first_year_factor = (
        factors.filter(F.col("term") == _FIRST_YEAR_TERM).select("factor").scalar()
    )
    join_condition = F.col("term") == F.concat(F.lit(_OBSERVER_TERM), _OBSERVER)
    return observers.join(factors, join_condition).select(
        *observers.columns,
        F.col("factor").alias("observer_factor"),
        F.coalesce(first_year_factor, F.lit(1.0)).alias("first_year_factor"),
    )
