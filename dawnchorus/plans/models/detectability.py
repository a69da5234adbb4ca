"""Distance sampling: estimate detection scale and density per species from distance bands."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.functions.protocols import TRANSECT
from dawnchorus.operators.detections import (
    POINT_KEYS,
    SPECIES,
    YEAR,
    filter_positive_counts,
    filter_dated_surveys,
)
from dawnchorus.operators.ordering import keep_last
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_curated, read_table

# Maps each band label to its inner and outer radius in metres. The last band is unbounded.
DISTANCE_BANDS = {
    "0 to 25 m": (0, 25),
    "25 to 100 m": (25, 100),
    "100 to 200 m": (100, 200),
    "beyond 200 m": (200, None),
}

# Bisection settings for log(rate), with enough iterations to reach double precision.
_LOG_RATE_START = -16.0
_FIRST_STEP = 32.0
_HALVINGS = 56


def _half_normal_scale(band_counts: list[Column]) -> Column:
    """Return the maximum-likelihood scale s, given the row count of each distance band.

    Under half-normal detection the squared distance is exponential with rate 1 / (2 s^2). The
    log-likelihood is concave in that rate, so bisection on the gradient's sign finds the maximum.
    """

    def compute_gradient(rate: Column) -> Column:
        gradient = F.lit(0.0)
        for count, (inner, outer) in zip(band_counts, DISTANCE_BANDS.values()):
            gradient -= count * float(inner**2)
            if outer is not None:
                width = float(outer**2 - inner**2)
                gradient += count * width / F.expm1(rate * width)
        return gradient

    def update_log_rate(log_rate: Column, step: Column) -> Column:
        return log_rate + step * F.signum(compute_gradient(F.exp(log_rate)))

    steps = F.transform(
        F.sequence(F.lit(0), F.lit(_HALVINGS)), lambda n: _FIRST_STEP / F.pow(2, n)
    )
    return F.sqrt(
        0.5 / F.exp(F.aggregate(steps, F.lit(_LOG_RATE_START), update_log_rate))
    )


def _aggregate_by_band(observations: DataFrame, *keys: str) -> DataFrame:
    """Sum ``birds`` over the distance bands and count the rows in each, per key and species."""
    grouped = (
        filter_positive_counts(observations)
        .filter(F.col("distance").isin(*DISTANCE_BANDS))
        .groupBy(*keys, SPECIES)
    )
    band_counts = (
        F.count_if(F.col("distance") == label).alias(label) for label in DISTANCE_BANDS
    )
    return grouped.agg(F.sum("nombre").alias("birds"), *band_counts)


def _fit_detection_scales(banded: DataFrame) -> DataFrame:
    totals = banded.groupBy(SPECIES).agg(
        *(F.sum(label).alias(label) for label in DISTANCE_BANDS)
    )
    band_counts = [F.col(label) for label in DISTANCE_BANDS]
    has_mle = F.greatest(band_counts[0], band_counts[-1]) < sum(band_counts)
    scale = F.when(has_mle, _half_normal_scale(band_counts))
    return totals.select(
        SPECIES, sum(band_counts).alias("banded_rows"), scale.alias("sigma_m")
    )


def detection_scale_fit(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Estimate each species' half-normal detection scale in metres, ``sigma_m``.

    The scale is null if a species' rows are all in the first band or all in the last, since no
    maximum-likelihood estimate exists in those cases.
    """
    return _fit_detection_scales(
        _aggregate_by_band(read_table(spark, input_dir, "stored_observations"))
    )


def species_density(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Estimate birds per square kilometre for each species and year with distance-band counts.

    A point count covers an effective area of 2 pi s^2 for a species with detection scale s, which
    makes loud and quiet species comparable. Both density and scale use only visits to a point in a
    square, so transects and bulk imports are excluded. Visits are deduplicated per species, keeping
    the survey with the highest bird count.
    """
    all_surveys, observations = read_curated(spark, input_dir)
    visit_keys = [*POINT_KEYS, "survey_date", YEAR]
    surveys = filter_dated_surveys(all_surveys, *POINT_KEYS).filter(
        ~F.col("type_eps").eqNullSafe(TRANSECT)
    )
    surveys = surveys.selectExpr("id AS id_releve", *visit_keys)
    detections = _aggregate_by_band(observations, "id_releve").join(
        surveys, "id_releve"
    )
    detections = stage(
        keep_last(detections, [*visit_keys, SPECIES], ["birds", "id_releve"])
    )
    bird_counts = detections.groupBy(SPECIES, YEAR).agg(F.sum("birds").alias("birds"))
    effort = surveys.groupBy(YEAR).agg(F.count_distinct(*visit_keys).alias("surveys"))
    effective_area_km2 = (
        F.col("surveys") * (2 * math.pi) * F.pow(F.col("sigma_m") / 1000, 2)
    )
    return (
        bird_counts.join(effort, YEAR)
        .join(_fit_detection_scales(detections), SPECIES)
        .select(SPECIES, YEAR, "surveys", "birds", "sigma_m")
        .withColumn("birds_per_km2", F.col("birds") / effective_area_km2)
    )
