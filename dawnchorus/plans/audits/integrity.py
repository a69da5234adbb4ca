"""Detect constraint violations and anomalies in the stored tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dawnchorus.functions.geometry import distance
from dawnchorus.functions.protocols import POINT, TRANSECT
from dawnchorus.operators import constraints, grid
from dawnchorus.operators.detections import SPECIES, filter_positive_counts
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.ordering import with_group_positions
from dawnchorus.operators.surveys import SURVEY_KEY
from dawnchorus.sources.schemas import OBSERVATION_LENGTHS, SURVEY_LENGTHS
from dawnchorus.sources.tables import Inputs, read_curated, read_table

SURVEY_TYPES = [POINT, TRANSECT]


def check_constraints(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return one row per stored row, column and violated constraint; empty if all checks pass."""
    surveys, observations = read_curated(spark, input_dir)
    squares = read_table(spark, input_dir, "grid_squares")
    checks = {
        "stored_surveys": [
            constraints.check_ids(surveys),
            constraints.check_unique(surveys, SURVEY_KEY),
            constraints.check_allowed_values(surveys, "type_eps", SURVEY_TYPES),
            constraints.check_lengths(surveys, SURVEY_LENGTHS),
        ],
        "stored_observations": [
            constraints.check_ids(observations),
            constraints.check_foreign_key(observations, "id_releve", surveys),
            constraints.check_lengths(observations, OBSERVATION_LENGTHS),
        ],
        "grid_squares": [
            constraints.check_ids(squares),
            constraints.check_unique(squares, "numnat"),
        ],
    }
    return constraints.build_violation_report(checks)


def surveys_in_squares(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Compare each survey's declared grid square with the square that contains its point.

    Where squares overlap or touch, the declared one is preferred, then the lowest number.
    """
    surveys = read_table(spark, input_dir, "stored_surveys").select(
        "id", "carre_numnat", "geom"
    )
    squares = grid.with_status(read_table(spark, input_dir, "grid_squares"))
    valid_squares = squares.filter(
        (F.col("status") == grid.STATUS_OK) & F.isnotnull("numnat")
    )
    has_position = F.expr("geom.x IS NOT NULL AND geom.y IS NOT NULL")
    declared = F.col("carre_numnat")
    best_match = F.min_by(
        "numnat", F.struct(~declared.eqNullSafe(F.col("numnat")), "numnat")
    )
    candidates = grid.find_covering_squares(surveys.filter(has_position), valid_squares)
    matched_squares = candidates.groupBy("id").agg(best_match.alias("found_numnat"))
    status = (
        F.when(~has_position, "no_position")
        .when(F.isnull("found_numnat"), "off_grid")
        .when(F.isnull(declared), "undeclared")
        .when(declared == F.col("found_numnat"), "agrees")
        .otherwise("differs")
    )
    return surveys.join(matched_squares, "id", "left").select(
        "id", declared, "found_numnat", status.alias("status")
    )


def point_changes(
    spark: SparkSession, input_dir: Inputs, *, metres: float = 100
) -> DataFrame:
    """Find surveys whose point moved or changed habitat class since its previous survey."""
    point_key = ["carre_numnat", "point_num"]
    sort_cols = ["survey_date", "id"]
    lag_cols = ["geom", "p_milieu"]
    surveys = read_table(spark, input_dir, "stored_surveys").dropna(
        subset=[*point_key, *sort_cols]
    )
    deltas = with_group_positions(
        surveys.select(*point_key, *sort_cols, *lag_cols),
        point_key,
        sort_cols,
        lag_cols,
    ).select(
        "id",
        F.col("previous.id").alias("previous_id"),
        *point_key,
        "survey_date",
        distance(F.col("geom"), F.col("previous.geom")).alias("moved_m"),
        F.col("previous.p_milieu").alias("previous_milieu"),
        "p_milieu",
    )
    return deltas.filter(
        (F.col("moved_m") > metres) | F.expr("previous_milieu != p_milieu")
    )


def count_outliers(
    spark: SparkSession, input_dir: Inputs, *, factor: float = 20
) -> DataFrame:
    """Find counts above ``factor`` times the species median, which are likely data entry errors.

    The exact median is computed from a histogram of counts to avoid sorting each species' rows.
    """
    observations = filter_positive_counts(
        read_table(spark, input_dir, "stored_observations")
    )
    species_window = Window.partitionBy(SPECIES)
    totals = {
        "species_rows": F.sum("count").over(species_window),
        "so_far": F.sum("count").over(species_window.orderBy("nombre")),
    }
    medians = (
        observations.groupBy(SPECIES, "nombre")
        .count()
        .withColumns(totals)
        .filter("2 * so_far >= species_rows")
        .groupBy(SPECIES, "species_rows")
        .agg(F.min("nombre").alias("median_count"))
    )
    # Every median is at least 1, so small counts can be filtered out at scan time.
    candidates = lookup_join(
        observations.filter(F.col("nombre") > factor), medians, SPECIES, "inner"
    )
    return candidates.filter(
        F.col("nombre") > F.col("median_count") * float(factor)
    ).select("id", "id_releve", SPECIES, "nombre", "median_count", "species_rows")
