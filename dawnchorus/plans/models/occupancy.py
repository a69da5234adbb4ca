"""Estimate occupancy of survey points, accounting for imperfect detection."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.functions.values import typed_literal
from dawnchorus.operators.detections import (
    MAX_YEARS,
    POINT_KEYS,
    SPECIES,
    YEAR,
    filter_dated_surveys,
    build_detections,
    cross_join_species,
)
from dawnchorus.operators.fitting import Arrays, IterativeModel, fit_by_key
from dawnchorus.operators.sizing import distinct_values
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_curated

# Standard deviations of the normal priors on the log-odds, for a species' mean rates and for each
# year's deviation from them. The latter shrinks years with sparse data towards the mean.
_MEAN_SPREAD, _YEAR_SPREAD = 4.0, 0.5
# Maximum standard error of the detection log-odds. Above it, non-detection cannot be distinguished
# from absence.
_MAX_DETECTION_ERROR = 0.5


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -25, 25)))


@dataclass
class DynamicOccupancy(IterativeModel):
    """Maximum a posteriori fit of the multi-season occupancy model of MacKenzie et al. (2003).

    A point is occupied or not in each year, and a visit to an occupied point detects the species
    with a constant probability. Rows are detection histories: ``visits`` and ``hits`` per year, and
    the number of ``points`` with that history. The rate vector holds the yearly colonisation
    probabilities (all points are treated as unoccupied before the first year), then the yearly
    extinction probabilities, then the detection probability.

    The optimiser takes quasi-Newton steps with backtracking, and stops when a full step would raise
    the log-posterior by less than ``tolerance``. The parameter vector starts with the rates'
    log-odds and ends with that expected improvement and the standard error of detection.
    """

    years: int
    iterations: int = 1_000
    tolerance: float = 1e-9

    @cached_property
    def _prior(self) -> np.ndarray:
        """The prior precision matrix of the log-odds."""
        rate_groups = np.repeat(range(5), [1, self.years - 1, 1, self.years - 1, 1])
        group_covariance = _MEAN_SPREAD**2 * np.equal.outer(rate_groups, rate_groups)
        return np.linalg.inv(
            group_covariance + _YEAR_SPREAD**2 * np.eye(len(rate_groups))
        )

    def start(self) -> np.ndarray:
        num_rates = len(self._prior)
        return np.append(
            np.zeros((3 + num_rates) * num_rates), [-np.inf, np.inf, np.inf]
        )

    def sums(self, batch: Arrays, parameters: np.ndarray) -> np.ndarray:
        """Return the log-likelihood, gradient and summed score outer products as one vector.

        The forward-backward algorithm gives each rate's expected successes and trials.
        """
        rates = _sigmoid(parameters[: len(self._prior)])
        (colonisation, extinction), detection = rates[:-1].reshape(2, -1), rates[-1]
        visits = batch["visits"].T
        hits = batch["hits"].T
        weights = batch["points"]
        # A detection implies occupancy, so that year's emission log-probability is added separately.
        log_emission = hits * np.log(detection) + (visits - hits) * np.log1p(-detection)
        emission_empty = hits == 0
        emission_occupied = np.exp(np.where(hits == 0, log_emission, 0))
        log_likelihood = np.where(hits > 0, log_emission, 0).sum(axis=0)

        forward_probs = []
        occupied = np.zeros(len(weights))
        for year in range(self.years):
            predicted = (
                occupied * (1 - extinction[year]) + (1 - occupied) * colonisation[year]
            )
            forward_probs.append((occupied, predicted))
            evidence = (
                predicted * emission_occupied[year]
                + (1 - predicted) * emission_empty[year]
            )
            occupied = predicted * emission_occupied[year] / evidence
            log_likelihood += np.log(evidence)

        scores = np.zeros((len(rates), len(weights)))
        for year in reversed(range(self.years)):
            filtered, predicted = forward_probs[year]
            colonised = occupied * (1 - filtered) * colonisation[year] / predicted
            extinct = (1 - occupied) * filtered * extinction[year] / (1 - predicted)
            scores[-1] += hits[year] - detection * occupied * visits[year]
            occupied = occupied - colonised + extinct
            scores[year] = colonised - colonisation[year] * (1 - occupied)
            scores[self.years + year] = extinct - extinction[year] * occupied
        outer_products = (scores * weights) @ scores.T
        return np.concatenate(
            [[weights @ log_likelihood], scores @ weights, outer_products.ravel()]
        )

    def update(self, parameters: np.ndarray, sums: np.ndarray) -> np.ndarray:
        num_rates = len(self._prior)
        state = parameters[:-3].reshape(-1, num_rates)
        best_log_posterior = parameters[-3]
        (candidate, best, best_grad), hessian = state[:3], state[3:]
        log_posterior = sums[0] - candidate @ self._prior @ candidate / 2
        if log_posterior < best_log_posterior - 1e-12 * abs(log_posterior):
            return np.append((candidate + best) / 2, parameters[num_rates:])

        grad = sums[1 : num_rates + 1] - self._prior @ candidate
        information = sums[num_rates + 1 :].reshape(num_rates, num_rates) + self._prior
        delta_x = candidate - best
        delta_grad = best_grad - grad
        if delta_x @ delta_grad > 0:
            hessian_dx = hessian @ delta_x
            hessian = hessian - np.outer(hessian_dx, hessian_dx) / (
                delta_x @ hessian_dx
            )
            hessian += np.outer(delta_grad, delta_grad) / (delta_x @ delta_grad)
        else:
            hessian = information
        step = np.linalg.solve(hessian, grad)
        diagnostics = [
            log_posterior,
            grad @ step / 2,
            np.sqrt(np.linalg.inv(information)[-1, -1]),
        ]
        next_candidate = candidate + step / max(1.0, np.abs(step).max())
        return np.concatenate(
            [next_candidate, candidate, grad, hessian.ravel(), diagnostics]
        )

    def settled(self, previous: np.ndarray, current: np.ndarray) -> bool:
        return bool(current[-2] <= self.tolerance)


def _count_days_per_year(
    df: DataFrame, keys: list[str], years: Column, output_col: str
) -> DataFrame:
    """Return, per key, an array of distinct survey date counts aligned with ``years``."""
    yearly = df.groupBy(*keys, YEAR).agg(F.count_distinct("survey_date").alias("days"))
    days_by_year = F.map_from_entries(F.collect_list(F.struct(YEAR, "days"))).alias(
        "days"
    )
    day_counts = F.transform(
        years, lambda year: F.zeroifnull(F.try_element_at("days", year))
    )
    return (
        yearly.groupBy(*keys)
        .agg(days_by_year)
        .select(*keys, day_counts.alias(output_col))
    )


def _build_detection_histories(
    surveys: DataFrame, observations: DataFrame, years: Column
) -> DataFrame:
    """Return each species' distinct detection histories and the number of points with each.

    Points with no detections are counted by subtraction instead of being enumerated: for each visit
    schedule, the total number of points minus those where the species was detected.
    """
    schedules = stage(_count_days_per_year(surveys, POINT_KEYS, years, "visits"))
    hits = _count_days_per_year(
        build_detections(surveys, observations), [*POINT_KEYS, SPECIES], years, "hits"
    )
    point_count = F.count("*").alias("points")
    detected = stage(
        hits.join(schedules, POINT_KEYS)
        .groupBy(SPECIES, "visits", "hits")
        .agg(point_count)
    )
    undetected = (
        cross_join_species(schedules.groupBy("visits").agg(point_count), detected)
        .unionByName(detected.selectExpr(SPECIES, "visits", "-points AS points"))
        .groupBy(SPECIES, "visits")
        .agg(F.sum("points").alias("points"))
        .filter("points > 0")
        .withColumn("hits", F.expr("array_repeat(0L, size(visits))"))
    )
    return detected.unionByName(undetected)


def occupancy_dynamics_model(
    spark: SparkSession,
    input_dir: Inputs,
    *,
    tolerance: float = DynamicOccupancy.tolerance,
) -> DataFrame:
    """Estimate point occupancy, colonisation and extinction rates per species and year.

    ``colonisation`` and ``extinction`` are transition probabilities from the previous surveyed
    year, and ``detection`` is the probability of detecting a present species on one visit. A visit
    is a distinct survey date at a point, so duplicate surveys count once. ``naive_occupancy`` is
    the fraction of the year's ``points`` with a detection. The four model estimates are null unless
    the fit ``converged`` and ``detection_error``, the standard error of the detection log-odds, is
    low enough, meaning there are enough repeat detections to separate non-detection from absence.
    """
    all_surveys, observations = read_curated(spark, input_dir)
    surveys = filter_dated_surveys(all_surveys, *POINT_KEYS)
    year_list = distinct_values(surveys, YEAR, MAX_YEARS)
    years = typed_literal(year_list, "array<int>")
    histories = stage(_build_detection_histories(surveys, observations, years))
    fitted = fit_by_key(
        histories, SPECIES, DynamicOccupancy(len(year_list), tolerance=tolerance)
    )
    observed_counts = (
        histories.select(SPECIES, "hits", "points", F.posexplode("visits"))
        .filter("col > 0")
        .groupBy(SPECIES, "pos")
        .agg(
            F.sum("points").alias("points"),
            F.expr("sum(if(hits[pos] > 0, points, 0)) AS found"),
        )
    )

    def get_rate(index: Column | int) -> Column:
        return 1 / (1 + F.exp(-F.get("parameters", index)))

    year_index = F.col("pos")
    num_years = len(year_list)
    occupancy = F.aggregate(
        F.sequence(F.lit(0), year_index),
        F.lit(0.0),
        lambda acc, year: acc * (1 - get_rate(num_years + year))
        + (1 - acc) * get_rate(year),
    )
    converged = F.element_at("parameters", -2) <= tolerance
    std_error = F.element_at("parameters", -1)
    is_reliable = converged & (std_error <= _MAX_DETECTION_ERROR)
    return observed_counts.join(fitted, SPECIES).select(
        SPECIES,
        F.get(years, year_index).alias(YEAR),
        "points",
        (F.col("found") / F.col("points")).alias("naive_occupancy"),
        F.when(is_reliable, occupancy).alias("occupancy"),
        F.when(is_reliable & (year_index > 0), get_rate(year_index)).alias(
            "colonisation"
        ),
        F.when(is_reliable & (year_index > 0), get_rate(num_years + year_index)).alias(
            "extinction"
        ),
        F.when(is_reliable, get_rate(2 * num_years)).alias("detection"),
        std_error.alias("detection_error"),
        converged.alias("converged"),
    )
