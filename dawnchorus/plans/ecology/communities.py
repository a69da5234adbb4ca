"""Species diversity, habitat affinity, co-occurrence and range metrics."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dawnchorus.functions.geometry import array_sum
from dawnchorus.operators.detections import (
    SPECIES,
    SQUARE,
    YEAR,
    filter_dated_surveys,
    build_detections,
    cross_join_species,
    build_presence_matrix,
    build_species_lists,
)
from dawnchorus.operators.ordering import keep_first
from dawnchorus.operators.proximity import cluster_nearby
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_curated, read_table

# Batches with more distinct species than this are split in half to limit matrix size.
_MATRIX_SPECIES = 2_000


def square_diversity(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Compute species richness, Shannon diversity and turnover per square and year.

    Turnover is relative to the square's previous year with detections.
    """
    surveys, observations = read_curated(spark, input_dir)
    yearly = (
        build_detections(filter_dated_surveys(surveys, SQUARE), observations)
        .groupBy(SQUARE, YEAR, SPECIES)
        .agg(F.sum("birds").alias("birds"))
        .groupBy(SQUARE, YEAR)
        .agg(
            F.count("*").alias("richness"),
            F.sum("birds").alias("birds"),
            F.collect_list("birds").alias("counts"),
            F.collect_list(SPECIES).alias("species"),
        )
    )
    total = F.col("birds")
    shannon = array_sum(
        F.transform(F.sort_array("counts"), lambda n: n / total * F.log(total / n))
    )
    previous_species = F.lag("species").over(Window.partitionBy(SQUARE).orderBy(YEAR))
    return yearly.withColumn("before", previous_species).select(
        SQUARE,
        YEAR,
        "richness",
        "birds",
        shannon.alias("shannon"),
        F.array_size(F.array_except("species", "before"))
        .cast("bigint")
        .alias("gained"),
        F.array_size(F.array_except("before", "species")).cast("bigint").alias("lost"),
    )


def species_habitat_frequency(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Compute each species' frequency per habitat class and the ratio to its overall frequency."""
    stored_surveys, observations = read_curated(spark, input_dir)
    surveys = stored_surveys.select("id", "p_milieu").dropna()
    detection_counts = stage(
        build_detections(surveys, observations).groupBy(SPECIES, "p_milieu").count()
    )
    survey_counts = surveys.groupBy("p_milieu").agg(F.count("*").alias("surveys"))
    species_window = Window.partitionBy(SPECIES)
    overall_frequency = F.sum("surveys_present").over(species_window) / F.sum(
        "surveys"
    ).over(species_window)
    return (
        cross_join_species(survey_counts, detection_counts)
        .join(detection_counts, [SPECIES, "p_milieu"], "left")
        .select(
            SPECIES,
            "p_milieu",
            "surveys",
            F.zeroifnull("count").alias("surveys_present"),
        )
        .withColumn("frequency", F.col("surveys_present") / F.col("surveys"))
        .withColumn("affinity", F.col("frequency") / overall_frequency)
    )


def _count_cooccurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero upper triangle of the Gram matrix for each batch of species lists."""
    for batch in batches:
        num_species = pc.count_distinct(pc.list_flatten(batch["species"])).as_py()
        if num_species > _MATRIX_SPECIES and len(batch) > 1:
            yield from _count_cooccurrences(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
            continue
        codes, presence = build_presence_matrix(batch["species"])
        pair_counts = np.triu(presence.T @ presence)
        a, b = np.nonzero(pair_counts)
        columns = [
            pc.take(codes, a),
            pc.take(codes, b),
            pair_counts[a, b].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["species_a", "species_b", "together"])


def species_cooccurrence(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Count the surveys in which each species pair co-occurs and compute its ``lift`` over chance.

    Tasks multiply presence matrices instead of enumerating each survey's species pairs. The
    diagonal of the product holds the survey count for each species.
    """
    surveys, observations = read_curated(spark, input_dir)
    species_lists = stage(
        build_species_lists(observations)
        .join(surveys, "id", "left_semi")
        .select("species")
    )
    pair_counts = (
        species_lists.mapInArrow(
            _count_cooccurrences, "species_a string, species_b string, together bigint"
        )
        .groupBy("species_a", "species_b")
        .agg(F.sum("together").alias("together"))
    )
    # A pair count never exceeds either species' diagonal entry, so the max is that entry.
    marginal_counts = {
        "surveys_a": F.max("together").over(Window.partitionBy("species_a")),
        "surveys_b": F.max("together").over(Window.partitionBy("species_b")),
    }
    total_surveys = species_lists.agg(F.count("*")).scalar()
    lift = F.col("together") / F.col("surveys_a") * total_surveys / F.col("surveys_b")
    return (
        pair_counts.withColumns(marginal_counts)
        .filter("species_a != species_b")
        .withColumn("lift", lift)
    )


def species_range_patches(
    spark: SparkSession, input_dir: Inputs, *, metres: float = 2000
) -> DataFrame:
    """Cluster each species' occupied squares into patches connected by edges or corners."""
    surveys, observations = read_curated(spark, input_dir)
    grid = read_table(spark, input_dir, "grid_squares")
    squares = keep_first(
        grid.select("numnat", "id", "x_coord", "y_coord"), ["numnat"], ["id"]
    )
    centres = squares.selectExpr("numnat AS id", "x_coord AS x", "y_coord AS y")
    occupied = (
        build_detections(surveys, observations)
        .selectExpr(SPECIES, f"{SQUARE} AS id")
        .distinct()
    )
    patches = cluster_nearby(
        stage(occupied.join(centres, "id")), [SPECIES], {("x",): metres, ("y",): metres}
    )
    return patches.selectExpr(
        SPECIES,
        f"id AS {SQUARE}",
        "cluster_id AS patch_id",
        "cluster_size AS patch_squares",
    )
