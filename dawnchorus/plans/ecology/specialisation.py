"""Species and community habitat specialisation indices (Julliard et al. 2006)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dawnchorus.operators.detections import (
    SPECIES,
    SQUARE,
    YEAR,
    build_detections,
    point_counts,
)
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.sizing import stage_if_large
from dawnchorus.sources.tables import Inputs, read_curated


def compute_species_specialisation(
    surveys: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute each species' ``specialisation`` index from its density across habitat classes.

    The index is the coefficient of variation (standard deviation / mean). Classes where the species
    was never detected count as implicit zeros. Species not detected in any class are omitted.
    """
    habitat_surveys = surveys.dropna(subset="p_milieu")
    survey_counts = stage_if_large(
        habitat_surveys.groupBy("p_milieu").agg(F.count("*").alias("surveys"))
    )
    by_habitat = build_detections(habitat_surveys, observations).groupBy(
        SPECIES, "p_milieu"
    )
    totals = stage_if_large(by_habitat.agg(F.sum("birds").alias("birds")))
    density = F.col("birds") / F.col("surveys")
    by_species = lookup_join(
        totals, survey_counts, "p_milieu", spread_by=SPECIES
    ).groupBy(SPECIES)
    occupied_stats = by_species.agg(
        F.count("*").alias("found"),
        (F.var_pop(density) / F.avg(density) ** 2).alias("spread"),
    )
    inverse_occupancy = survey_counts.agg(F.count("*")).scalar() / F.col("found")
    specialisation = F.sqrt(
        inverse_occupancy * F.col("spread") + (inverse_occupancy - 1)
    )
    return occupied_stats.select(SPECIES, specialisation.alias("specialisation"))


def community_specialisation(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Compute mean specialisation per square and year, with the square's first year as a baseline.

    Species are weighted by abundance, the sum of each point's annual maximum count. A declining
    index indicates a shift from specialists to generalists.
    """
    surveys, observations = read_curated(spark, input_dir)
    by_species = point_counts(surveys, observations).groupBy(SQUARE, YEAR, SPECIES)
    abundance = stage_if_large(by_species.agg(F.sum("birds").alias("abundance")))
    scored = lookup_join(
        abundance,
        compute_species_specialisation(surveys, observations),
        SPECIES,
        "inner",
        spread_by=SQUARE,
    )
    yearly = scored.groupBy(SQUARE, YEAR).agg(
        F.count("*").alias("species"),
        F.sum("abundance").alias("birds"),
        F.expr("sum(abundance * specialisation) / sum(abundance) AS community_index"),
    )
    square_window = Window.partitionBy(SQUARE).orderBy(YEAR)
    baseline = {"base_year": F.first(YEAR), "base_index": F.first("community_index")}
    return yearly.withColumns(
        {name: value.over(square_window) for name, value in baseline.items()}
    )
