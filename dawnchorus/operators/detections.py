"""Aggregate detections: observation rows with a species code and a positive count.

Counts are summed per survey and species before any join. This limits each survey to one row per
species, which avoids skew from bulk imports.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.operators.joins import cross_join_labels

SPECIES = "codesp_euring"
SQUARE = "carre_numnat"
YEAR = "survey_year"
POINT_KEYS = [SQUARE, "point_num"]

# Dates are limited to the years 1 to 9999.
MAX_YEARS = 10_000


def filter_positive_counts(observations: DataFrame) -> DataFrame:
    """Return the observation rows with a species code and a positive count."""
    return observations.filter(f"{SPECIES} IS NOT NULL AND nombre > 0")


def species_totals(observations: DataFrame, *group_columns: str) -> DataFrame:
    """Sum counts as ``birds`` per survey ``id``, species and any additional ``group_columns``."""
    grouped = filter_positive_counts(observations).groupBy(
        F.col("id_releve").alias("id"), SPECIES, *group_columns
    )
    return grouped.agg(F.sum("nombre").alias("birds"))


def build_detections(surveys: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per survey and detected species, with ``birds`` and the survey's columns."""
    return species_totals(observations).join(surveys, "id")


def build_species_lists(observations: DataFrame) -> DataFrame:
    """Collect the distinct codes detected per survey ``id`` into a ``species`` array."""
    by_survey = filter_positive_counts(observations).groupBy(
        F.col("id_releve").alias("id")
    )
    return by_survey.agg(F.collect_set(SPECIES).alias("species"))


def build_presence_matrix(
    species_lists: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return sorted species codes and a 0/1 matrix with one row per list. Runs inside a task."""
    flat_codes = pc.list_flatten(species_lists)
    codes = pc.unique(flat_codes).sort()
    row_indices = np.repeat(
        np.arange(len(species_lists)), pc.list_value_length(species_lists).to_numpy()
    )
    presence = np.zeros((len(species_lists), len(codes)), dtype=np.float32)
    presence[row_indices, pc.index_in(flat_codes, codes).to_numpy()] = 1
    return codes, presence


def cross_join_species(df: DataFrame, species_source: DataFrame) -> DataFrame:
    """Cross join with the distinct species in ``species_source``, for zero-filled results."""
    return cross_join_labels(df, species_source.select(SPECIES).distinct())


def filter_dated_surveys(surveys: DataFrame, *required: str) -> DataFrame:
    """Drop surveys with a null date or null ``required`` column, and add ``survey_year``."""
    return surveys.dropna(subset=["survey_date", *required]).withColumn(
        YEAR, F.year("survey_date")
    )


def point_counts(surveys: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the maximum single-survey count as ``birds`` per point, year and species."""
    detections = build_detections(
        filter_dated_surveys(surveys, *POINT_KEYS), observations
    )
    return detections.groupBy(*POINT_KEYS, YEAR, SPECIES).agg(
        F.max("birds").alias("birds")
    )


def square_abundance(surveys: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per square and species ever detected there, with two maps keyed by year.

    ``effort`` holds the number of points surveyed in each year. ``found`` holds ``abundance`` and
    ``points_present`` for the years in which the species was detected.
    """

    def collect_by_year(value: Column | str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(YEAR, value)))

    effort = (
        filter_dated_surveys(surveys, *POINT_KEYS)
        .groupBy(SQUARE, YEAR)
        .agg(F.count_distinct("point_num").alias("points"))
        .groupBy(SQUARE)
        .agg(collect_by_year("points").alias("effort"))
    )
    abundance = (
        point_counts(surveys, observations)
        .groupBy(SQUARE, SPECIES, YEAR)
        .agg(F.sum("birds").alias("abundance"), F.count("*").alias("points_present"))
        .groupBy(SQUARE, SPECIES)
        .agg(collect_by_year(F.struct("abundance", "points_present")).alias("found"))
    )
    return abundance.join(effort, SQUARE)
