"""Predict species presence from survey features, and habitat class from detected species."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dawnchorus.functions.values import read_second_of_day
from dawnchorus.operators.detections import (
    SPECIES,
    build_detections,
    cross_join_species,
    build_species_lists,
)
from dawnchorus.operators.fitting import Arrays, IterativeModel, fit_by_key
from dawnchorus.operators.joins import cross_join_labels, lookup_join
from dawnchorus.operators.ordering import index_distinct_values
from dawnchorus.sources.schemas import WEATHER_SLOTS
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_curated

# Keeps probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 20.0
# Pseudo-count of surveys added to each habitat class, with every species at its overall frequency.
_SMOOTHING_SURVEYS = 10.0
_LBFGS_HISTORY_SIZE = 30


def _quasi_newton_step(
    grad: np.ndarray, scales: np.ndarray, history: list[tuple]
) -> np.ndarray:
    """Compute the L-BFGS step from (weight delta, gradient delta) pairs, ordered newest first."""
    history, alphas = [(s, y) for s, y in history if s @ y > 0], []
    if not history:
        return scales * grad / max(1.0, np.abs(scales * grad).sum())
    for s, y in history:
        alphas.append(s @ grad / (s @ y))
        grad = grad - alphas[-1] * y
    s, y = history[0]
    step = scales * grad * (s @ y) / (scales @ y**2)
    for (s, y), alpha in reversed(list(zip(history, alphas))):
        step = step + s * (alpha - y @ step / (s @ y))
    return step


@dataclass
class RidgeLogistic(IterativeModel):
    """Logistic regression with an L2 ``penalty`` on all weights except the first (the intercept).

    Each row is a feature combination: its feature indices (``traits``), its number of ``surveys``
    and the number in which the species was ``present``. L-BFGS (Nocedal 1980) converges in tens of
    passes, with time and memory linear in the number of features. The parameter vector holds the
    candidate weights, the best weights so far, their gradient, the recent weight deltas, the
    corresponding gradient deltas, and the best loss.
    """

    traits: int
    penalty: float
    tolerance: float = 1e-6

    def start(self) -> np.ndarray:
        return np.append(np.zeros((3 + 2 * _LBFGS_HISTORY_SIZE) * self.traits), np.inf)

    def sums(self, batch: Arrays, parameters: np.ndarray) -> np.ndarray:
        """Return the gradient, Hessian diagonal and value of the log loss as one vector."""
        indices = batch["traits"].ravel()
        features_per_row = batch["traits"].shape[1]
        log_odds = parameters[batch["traits"]].sum(axis=1)
        survey_counts = batch["surveys"]
        prob = 0.5 + 0.5 * np.tanh(log_odds / 2)
        terms = survey_counts * prob - batch["present"], survey_counts * prob * (
            1 - prob
        )
        loss = survey_counts @ np.logaddexp(0, log_odds) - batch["present"] @ log_odds
        return np.append(
            [
                np.bincount(indices, t.repeat(features_per_row), self.traits)
                for t in terms
            ],
            loss,
        )

    def update(self, parameters: np.ndarray, sums: np.ndarray) -> np.ndarray:
        state = parameters[:-1].reshape(-1, self.traits)
        (candidate, best, best_grad), (steps, grad_deltas) = state[:3], np.split(
            state[3:], 2
        )
        penalties = np.append(0.01, np.full(self.traits - 1, self.penalty))
        grad, hessian_diag = sums[:-1].reshape(2, -1) + [
            penalties * candidate,
            penalties,
        ]
        loss = sums[-1] + penalties @ candidate**2 / 2
        step = candidate - best
        if loss > parameters[-1] + 1e-4 * best_grad @ step:
            return np.append(best + step / 2, parameters[self.traits :])
        steps = [step, *steps[:-1]]
        grad_deltas = [grad - best_grad, *grad_deltas[:-1]]
        next_candidate = candidate - _quasi_newton_step(
            grad, 1 / hessian_diag, list(zip(steps, grad_deltas))
        )
        return np.concatenate(
            [next_candidate, candidate, grad, *steps, *grad_deltas, [loss]]
        )

    def settled(self, previous: np.ndarray, current: np.ndarray) -> bool:
        return super().settled(previous[: self.traits], current[: self.traits])


def _traits() -> Column:
    """Encode a survey's categorical features as strings such as "rain=2". Null is its own level."""
    features = {
        "habitat": F.col("p_milieu"),
        "altitude/100": F.floor(F.col("altitude") / 100),
        "altitude/300": F.floor(F.col("altitude") / 300),
        **{name: F.col(name) for name in WEATHER_SLOTS},
        "month": F.month("survey_date"),
        "hour/2": F.floor(read_second_of_day("heure") / 7200),
    }
    encoded = (
        F.concat_ws("=", F.lit(name), level.cast("string"))
        for name, level in features.items()
    )
    return F.array(F.lit(""), *encoded)


def _fit_common_species(
    training: DataFrame, observations: DataFrame, least_share: float, penalty: float
) -> DataFrame:
    """Fit a model per common species and return the ``weight`` of each ``trait`` in training."""
    survey_counts = stage(training.groupBy("traits").agg(F.count("*").alias("surveys")))
    by_features = build_detections(training, observations).groupBy("traits", SPECIES)
    detection_counts = stage(by_features.agg(F.count("*").alias("present")))
    prevalence = F.sum("present") / survey_counts.agg(F.sum("surveys")).scalar()
    common_species = (
        detection_counts.groupBy(SPECIES)
        .agg(prevalence.alias("share"))
        .filter(F.col("share") >= least_share)
    )

    exploded = survey_counts.withColumn("trait", F.explode("traits"))
    feature_index, num_features = index_distinct_values(exploded, "trait")
    indexed = lookup_join(exploded, feature_index, "trait").groupBy("traits", "surveys")
    indexed = indexed.agg(F.sort_array(F.collect_list("number")).alias("numbers"))
    examples = (
        cross_join_species(indexed, common_species)
        .join(detection_counts, ["traits", SPECIES], "left")
        .selectExpr(
            SPECIES, "numbers AS traits", "surveys", "zeroifnull(present) AS present"
        )
    )
    fitted = fit_by_key(stage(examples), SPECIES, RidgeLogistic(num_features, penalty))
    weights = F.posexplode(F.slice("parameters", 1, num_features)).alias(
        "number", "weight"
    )
    return stage(
        fitted.select(SPECIES, weights).join(feature_index, "number").drop("number")
    )


def species_presence_model(
    spark: SparkSession,
    input_dir: Inputs,
    *,
    cutoff: str = "2020-01-01",
    least_share: float = 0.05,
    penalty: float = 10.0,
) -> DataFrame:
    """Return predicted and observed presence per common species and survey from ``cutoff`` on.

    One model per species is trained on the earlier surveys' habitat, altitude, weather, month and
    hour. Surveys with identical features are aggregated first, so fitting cost depends on the
    number of feature combinations, not the number of surveys.
    """
    all_surveys, observations = read_curated(spark, input_dir)
    surveys = all_surveys.select("id", "survey_date", _traits().alias("traits"))
    is_training = F.col("survey_date") < cutoff
    weights = _fit_common_species(
        surveys.filter(is_training), observations, least_share, penalty
    )

    holdout = surveys.filter(~is_training).select("id", "traits")
    exploded = (
        holdout.select("traits").distinct().withColumn("trait", F.explode("traits"))
    )
    limit = F.lit(_MAX_LOG_ODDS)
    prob = 1 / (1 + F.exp(-F.greatest(F.least(F.sum("weight"), limit), -limit)))
    by_features = lookup_join(exploded, weights, "trait", "inner").groupBy(
        "traits", SPECIES
    )
    predictions = stage(by_features.agg(prob.alias("probability")))
    scored = lookup_join(
        holdout.join(build_species_lists(observations), "id", "left"),
        predictions,
        "traits",
        "inner",
    )
    present_expr = f"array_contains(species, {SPECIES}) IS TRUE AS present"
    return scored.selectExpr("id", SPECIES, present_expr, "probability")


def _compute_log_likelihoods(training: DataFrame, class_counts: DataFrame) -> DataFrame:
    """Compute the non-detection and detection log-likelihoods per species and habitat class."""
    detections = training.select(
        F.col("p_milieu").alias("class"), F.explode("species").alias(SPECIES)
    )
    detection_counts = stage(detections.groupBy(SPECIES, "class").count())
    prevalence = F.sum("count") / (class_counts.agg(F.sum("size")).scalar() + 1)
    smoothed_count = F.zeroifnull("count") + F.col("overall") * _SMOOTHING_SURVEYS
    prob = smoothed_count / (F.col("size") + _SMOOTHING_SURVEYS)
    return (
        cross_join_labels(
            detection_counts.groupBy(SPECIES).agg(prevalence.alias("overall")),
            class_counts,
        )
        .join(detection_counts, [SPECIES, "class"], "left")
        .select(
            SPECIES, "class", F.log1p(-prob).alias("missed"), F.log(prob).alias("found")
        )
    )


def _classify(
    surveys: DataFrame, log_likelihoods: DataFrame, class_counts: DataFrame
) -> DataFrame:
    """Predict each survey's most likely ``class`` and its posterior probability (``chance``).

    Surveys with no species in ``log_likelihoods`` are omitted.
    """
    # The baseline score assumes no species was detected; each detection then adjusts it.
    non_detection_totals = log_likelihoods.groupBy("class").agg(
        F.sum("missed").alias("missed")
    )
    baselines = non_detection_totals.join(class_counts, "class").selectExpr(
        "class", "ln(size) + missed AS start"
    )
    detections = surveys.select("id", F.explode("species").alias(SPECIES))
    relative_odds = F.exp(
        F.col("score") - F.max("score").over(Window.partitionBy("id"))
    )
    best_class = F.max(F.struct("score", "class"))["class"]
    return (
        lookup_join(
            detections,
            stage(log_likelihoods.join(baselines, "class")),
            SPECIES,
            "inner",
        )
        .groupBy("id", "class")
        .agg(F.expr("max(start) + sum(found - missed) AS score"))
        .withColumn("odds", relative_odds)
        .groupBy("id")
        .agg(best_class.alias("class"), (1 / F.sum("odds")).alias("chance"))
    )


def impute_habitat_class(
    spark: SparkSession, input_dir: Inputs, *, cutoff: str = "2020-01-01"
) -> DataFrame:
    """Predict the habitat class of unlabelled or recent surveys from their detected species.

    A Bernoulli naive Bayes model is trained on the labelled surveys before ``cutoff``. Later
    labelled surveys serve as a holdout set for evaluation.
    """
    all_surveys, observations = read_curated(spark, input_dir)
    is_training = (F.isnotnull("p_milieu") & (F.col("survey_date") < cutoff)).alias(
        "trains"
    )
    surveys = stage(
        all_surveys.select("id", "p_milieu", is_training).join(
            build_species_lists(observations), "id"
        )
    )
    training = surveys.filter("trains")
    to_predict = surveys.filter("trains IS NOT TRUE")
    class_counts = stage(training.groupBy("p_milieu").count().toDF("class", "size"))
    predictions = _classify(
        to_predict,
        stage(_compute_log_likelihoods(training, class_counts)),
        class_counts,
    )

    # Fall back to the majority class when none of a survey's species appear in the training data.
    majority_class = class_counts.selectExpr(
        "min_by(class, struct(-size, class))"
    ).scalar()
    majority_prior = class_counts.selectExpr("max(size) / sum(size)").scalar()
    return to_predict.join(predictions, "id", "left").select(
        "id",
        "p_milieu",
        F.coalesce("class", majority_class).alias("predicted_milieu"),
        F.coalesce("chance", majority_prior).alias("confidence"),
    )
