"""Maps of abundance over the whole sampling grid."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.operators.detections import (
    POINT_KEYS,
    SPECIES,
    SQUARE,
    YEAR,
    filter_dated_surveys,
    point_counts,
)
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.ordering import keep_first
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_curated, read_table


def _get_square_centres(grid: DataFrame) -> DataFrame:
    """Return the centre (``place``) from the first row per square number, if it is finite."""
    squares = grid.dropna(subset="numnat").selectExpr(
        f"numnat AS {SQUARE}", "id", "struct(x_coord AS x, y_coord AS y) AS place"
    )
    is_finite = "abs(place.x) < double('inf') AND abs(place.y) < double('inf')"
    return keep_first(squares, [SQUARE], ["id"]).filter(is_finite).drop("id")


def _weights(locations: DataFrame, surveyed: DataFrame, metres: float) -> DataFrame:
    """Compute kernel weights between each ``target`` and surveyed locations within ``metres``.

    Candidate pairs are limited to a 3x3 neighbourhood of grid cells.
    """

    def get_cell(location_col: str, offsets: tuple[int, int]) -> Column:
        # Keep cell indices as doubles so that large coordinates cannot overflow.
        indices = (
            F.round(F.col(location_col)[axis] / metres) + offset
            for axis, offset in zip("xy", offsets)
        )
        return F.array(*indices)

    neighbour_cells = F.array_distinct(
        F.array(*(get_cell("place", delta) for delta in product((-1, 0, 1), repeat=2)))
    )
    targets = locations.toDF("target").withColumn("cell", get_cell("target", (0, 0)))
    pairs = surveyed.withColumn("cell", F.explode(neighbour_cells)).join(
        targets, "cell"
    )
    scaled_dist_sq = (
        F.expr("pow(place.x - target.x, 2) + pow(place.y - target.y, 2)") / metres**2
    )
    weight = F.pow(1 - scaled_dist_sq, 2).alias("weight")
    return pairs.filter(scaled_dist_sq < 1).select("target", *surveyed.columns, weight)


def abundance_atlas(
    spark: SparkSession, input_dir: Inputs, *, metres: float = 10_000
) -> DataFrame:
    """Estimate birds per point and year for each square and species detected within ``metres``.

    This kernel estimate also covers unsurveyed squares. It divides nearby bird counts by nearby
    survey effort, both weighted by (1 - (distance / metres)^2)^2. Squares that share a centre are
    pre-aggregated to avoid a join explosion when many have the same placeholder coordinates.
    """
    surveys, observations = read_curated(spark, input_dir)
    centres = stage(_get_square_centres(read_table(spark, input_dir, "grid_squares")))
    effort = (
        filter_dated_surveys(surveys, *POINT_KEYS)
        .groupBy(SQUARE)
        .agg(F.count_distinct(*POINT_KEYS, YEAR).alias("n"))
    )
    bird_counts = (
        point_counts(surveys, observations)
        .groupBy(SQUARE, SPECIES)
        .agg(F.sum("birds").alias("n"))
    )
    aggs = F.count("*").alias("squares"), F.sum("n").alias("n")
    effort = effort.join(centres, SQUARE).groupBy("place").agg(*aggs)
    bird_counts = bird_counts.join(centres, SQUARE).groupBy("place", SPECIES).agg(*aggs)

    weights = stage(_weights(centres.select("place").distinct(), effort, metres))
    weighted_aggs = F.sum("squares"), F.sum(F.col("weight") * F.col("n"))
    nearby_effort = (
        weights.groupBy("target")
        .agg(*weighted_aggs)
        .toDF("place", "neighbours", "effort")
    )
    nearby_birds = (
        bird_counts.join(weights.select("place", "target", "weight"), "place")
        .groupBy("target", SPECIES)
        .agg(*weighted_aggs)
        .toDF("place", SPECIES, "neighbours_present", "birds")
    )
    atlas = lookup_join(
        centres, nearby_birds.join(nearby_effort, "place"), "place", "inner"
    )
    return atlas.selectExpr(
        f"{SQUARE} AS numnat",
        SPECIES,
        "neighbours",
        "neighbours_present",
        "birds / effort AS birds_per_point",
    )
