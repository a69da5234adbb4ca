"""Population trends for individual species and habitat guilds."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dawnchorus.functions.values import typed_literal
from dawnchorus.operators.detections import (
    MAX_YEARS,
    POINT_KEYS,
    SPECIES,
    YEAR,
    filter_dated_surveys,
    square_abundance,
)
from dawnchorus.operators.fitting import Arrays, IterativeModel, fit_by_key
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.sizing import distinct_values
from dawnchorus.plans.ecology.communities import species_habitat_frequency
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_curated

GENERALISTS = "generalists"
ALL_SPECIES = "all species"


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(denominator.shape), where=denominator > 0
    )


@dataclass
class YearFactors(IterativeModel):
    """Fit birds = points x square factor x year factor by iterative proportional fitting.

    Each row is a square with yearly ``points`` and ``birds`` arrays. Only the year factors are
    parameters; each square factor is derived from them and the square's own row.
    """

    years: int
    iterations: int

    def start(self) -> np.ndarray:
        return np.ones(self.years)

    def sums(self, rows: Arrays, parameters: np.ndarray) -> np.ndarray:
        square_factors = _safe_divide(
            rows["birds"].sum(axis=1), rows["points"] @ parameters
        )
        return np.concatenate(
            [rows["birds"].sum(axis=0), square_factors @ rows["points"]]
        )

    def update(self, parameters: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return _safe_divide(*sums.reshape(2, -1))


def _build_yearly_arrays(
    squares: DataFrame, years: list[int], measure: str, *extra_exprs: str
) -> DataFrame:
    """Convert ``square_abundance`` rows to yearly ``points``/``birds`` arrays and stage them."""
    arrays = squares.withColumn("years", typed_literal(years, "array<int>")).selectExpr(
        SPECIES,
        "transform(years, year -> zeroifnull(effort[year])) AS points",
        f"transform(years, year -> zeroifnull(found[year].{measure})) AS birds",
        *extra_exprs,
    )
    return stage(arrays)


def population_year_index(
    spark: SparkSession,
    input_dir: Inputs,
    *,
    measure: str = "abundance",
    iterations: int = 30,
) -> DataFrame:
    """Compute a yearly population index per species, adjusted for gaps in square coverage.

    The index is 1 in ``base_year``, the species' first year with a nonzero count.
    ``measure="points_present"`` counts points instead of birds, which is robust to mistyped counts
    and bulk imports.
    """
    surveys, observations = read_curated(spark, input_dir)
    years = distinct_values(filter_dated_surveys(surveys, *POINT_KEYS), YEAR, MAX_YEARS)
    squares = _build_yearly_arrays(
        square_abundance(surveys, observations), years, measure
    )
    factors = fit_by_key(squares, SPECIES, YearFactors(len(years), iterations))
    yearly_totals = (
        squares.select(SPECIES, "birds", F.posexplode("points"))
        .filter("col > 0")
        .groupBy(SPECIES, "pos")
        .agg(F.count("*").alias("squares"), F.sum(F.get("birds", "pos")).alias("birds"))
    )
    base_pos = F.min(F.when(F.col("birds") > 0, F.col("pos"))).over(
        Window.partitionBy(SPECIES)
    )
    return (
        yearly_totals.withColumns(
            {"base": base_pos, "years": typed_literal(years, "array<int>")}
        )
        .join(factors, SPECIES)
        .selectExpr(
            SPECIES,
            f"years[pos] AS {YEAR}",
            "years[base] AS base_year",
            "squares",
            "birds",
            "parameters[pos] / parameters[base] AS year_index",
        )
    )


@dataclass
class LogLinearTrend(IterativeModel):
    """Fit birds = points x square factor x exp(slope x year) by Poisson maximum likelihood.

    Takes the same rows as ``YearFactors``. Conditional on its total, a square's counts are
    multinomial over the years, which leaves a concave problem in the slope alone. It is solved by
    Newton's method with a bisection fallback. The parameters are the slope, the lower and upper
    bounds of its bracket, and its standard error.
    """

    years: list[int]
    tolerance: float = 1e-12

    def start(self) -> np.ndarray:
        return np.array([0.0, -np.inf, np.inf, np.inf])

    def sums(self, rows: Arrays, parameters: np.ndarray) -> np.ndarray:
        """Return the score, the Fisher information and the sum of squared per-square scores."""
        years = np.array(self.years, float) - self.years[0]
        log_rates = np.where(rows["points"] > 0, parameters[0] * years, -np.inf)
        probs = rows["points"] * np.exp(
            log_rates - log_rates.max(axis=1, keepdims=True)
        )
        probs /= probs.sum(axis=1, keepdims=True)
        centred_years = years - (probs @ years)[:, None]
        scores = (rows["birds"] * centred_years).sum(axis=1)
        information = rows["birds"].sum(axis=1) @ (probs * centred_years**2).sum(axis=1)
        return np.array([scores.sum(), information, scores @ scores])

    def update(self, parameters: np.ndarray, sums: np.ndarray) -> np.ndarray:
        (slope, low, high, _), (score, information, score_variance) = parameters, sums
        low, high = (slope, high) if score > 0 else (low, slope)
        candidate = slope + np.clip(score / information, -1, 1)
        slope = (
            candidate
            if low < candidate < high or candidate == slope
            else (low + high) / 2
        )
        return np.array(
            [slope, low, high, np.sqrt(max(score_variance, information)) / information]
        )

    def settled(self, before: np.ndarray, after: np.ndarray) -> bool:
        return super().settled(before[:1], after[:1])


def species_trend_status(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Estimate each species' overall yearly growth factor, 95% interval and trend status.

    Only squares surveyed in at least two years are used. The interval is widened for
    overdispersion between squares. A species is ``stable`` if the whole interval is within 5% of no
    change, and ``unknown`` if its detections are all in their squares' first years, or all in the
    last.
    """
    surveys, observations = read_curated(spark, input_dir)
    years = distinct_values(filter_dated_surveys(surveys, *POINT_KEYS), YEAR, MAX_YEARS)
    revisited = square_abundance(surveys, observations).filter("size(effort) > 1")
    boundary_flags = [
        "array_max(map_keys(found)) > array_min(map_keys(effort)) AS after_first",
        "array_min(map_keys(found)) < array_max(map_keys(effort)) AS before_last",
    ]
    squares = _build_yearly_arrays(revisited, years, "abundance", *boundary_flags)
    totals = squares.groupBy(SPECIES).agg(
        F.count("*").alias("squares"),
        F.expr("sum(aggregate(birds, 0L, (total, more) -> total + more)) AS birds"),
        F.expr("bool_or(after_first) AND bool_or(before_last) AS has_peak"),
    )
    estimable = lookup_join(
        squares, totals.filter("has_peak").select(SPECIES), SPECIES, "left_semi"
    )
    fitted = fit_by_key(stage(estimable), SPECIES, LogLinearTrend(years))
    factors = totals.join(fitted, SPECIES, "left").selectExpr(
        SPECIES,
        "squares",
        "birds",
        "exp(parameters[0]) AS yearly_factor",
        "exp(parameters[0] - 1.96d * parameters[3]) AS factor_low",
        "exp(parameters[0] + 1.96d * parameters[3]) AS factor_high",
    )
    low = F.col("factor_low")
    high = F.col("factor_high")
    status = (
        F.when(low.isNull(), "unknown")
        .when(low > 1, "increase")
        .when(high < 1, "decline")
        .when((low > 0.95) & (high < 1.05), "stable")
    )
    return factors.withColumn("status", status.otherwise("uncertain"))


def _assign_guilds(frequencies: DataFrame, specialist_affinity: float) -> DataFrame:
    """Assign each species to its habitat guild and to the all-species guild.

    A species is a specialist of a habitat class if its frequency there is at least
    ``specialist_affinity`` times its overall frequency, and more than two standard errors above
    the expected value.
    """
    expected = F.try_divide("surveys_present", "affinity")
    is_significant = F.col("surveys_present") > expected + 2 * F.sqrt(expected)
    is_specialist = (F.col("affinity") >= specialist_affinity) & is_significant
    preferred_habitat = F.max(F.when(is_specialist, F.struct("affinity", "p_milieu")))[
        "p_milieu"
    ]
    guild = F.coalesce(
        F.concat(F.lit("specialists of "), preferred_habitat), F.lit(GENERALISTS)
    )
    guilds = frequencies.groupBy(SPECIES).agg(guild.alias("own"))
    return guilds.select(
        SPECIES, F.explode(F.array("own", F.lit(ALL_SPECIES))).alias("guild")
    )


def _compute_growth_rates(indices: DataFrame) -> DataFrame:
    """Compute yearly log growth per species (null in its first year), interpolating over gaps."""
    window = Window.partitionBy(SPECIES).orderBy(YEAR)
    prev_year = F.lag(YEAR).over(window)
    log_index = F.log("year_index")
    intervals = indices.filter("year_index > 0").select(
        SPECIES,
        F.sequence(F.coalesce(prev_year + 1, YEAR), YEAR).alias("years"),
        ((log_index - F.lag(log_index).over(window)) / (F.col(YEAR) - prev_year)).alias(
            "growth"
        ),
    )
    return intervals.select(SPECIES, F.explode("years").alias(YEAR), "growth")


def _smooth_series(series_keys: list[str], value_col: str, span: int) -> Column:
    """Smooth a yearly column by local linear regression over ``span`` years on either side."""
    window = Window.partitionBy(*series_keys).orderBy(YEAR).rangeBetween(-span, span)
    slope = F.zeroifnull(F.regr_slope(value_col, YEAR).over(window))
    return F.avg(value_col).over(window) + slope * (
        F.col(YEAR) - F.avg(YEAR).over(window)
    )


def combine_indices(
    indices: DataFrame, guilds: DataFrame, span: int, replicates: int
) -> DataFrame:
    """Chain the mean growth of each guild's species into an indicator with a 95% interval.

    For complete series this equals the geometric mean of the indices, and a species that enters
    late causes no discontinuity. The interval is a Bayesian bootstrap over species (Rubin 1981):
    replicate 0 uses equal weights, and the others use exponential weights derived from a hash.
    """
    series_keys = ["guild", "replicate"]
    uniform = (F.pmod(F.xxhash64(SPECIES, "replicate"), F.lit(1 << 30)) + 0.5) / (
        1 << 30
    )
    weight = F.when(F.col("replicate") == 0, 1.0).otherwise(-F.log(uniform))
    mean_growth = F.sum(weight * F.col("growth")) / F.sum(
        F.when(F.isnotnull("growth"), weight)
    )
    window = Window.partitionBy(*series_keys).orderBy(YEAR)
    curves = (
        _compute_growth_rates(indices)
        .join(guilds, SPECIES)
        .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
        .groupBy(*series_keys, YEAR)
        .agg(F.count("*").alias("species"), F.zeroifnull(mean_growth).alias("growth"))
        .withColumn("level", F.sum("growth").over(window))
        .withColumn("trend", _smooth_series(series_keys, "level", span))
        .withColumn("smoothed", F.exp(F.col("trend") - F.first("trend").over(window)))
    )
    resampled = F.when(F.col("replicate") > 0, F.col("smoothed"))
    return curves.groupBy("guild", YEAR).agg(
        F.max("species").alias("species"),
        F.exp(F.min_by("level", "replicate")).alias("indicator"),
        F.min_by("smoothed", "replicate").alias("smoothed"),
        F.percentile(resampled, 0.025).alias("lower_95"),
        F.percentile(resampled, 0.975).alias("upper_95"),
    )


def multi_species_indicator(
    spark: SparkSession,
    input_dir: Inputs,
    *,
    measure: str = "abundance",
    specialist_affinity: float = 2.0,
    span: int = 2,
    replicates: int = 400,
) -> DataFrame:
    """Compute raw and smoothed yearly indicators per habitat guild, equal to 1 in its first year.

    The interval shows how sensitive the smoothed value is to the guild's species composition.
    """
    guilds = _assign_guilds(
        species_habitat_frequency(spark, input_dir), specialist_affinity
    )
    indices = population_year_index(spark, input_dir, measure=measure)
    return combine_indices(indices, guilds, span, replicates)
