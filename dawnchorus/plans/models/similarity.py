"""Nearest-neighbour search and clustering of squares by species composition."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dawnchorus.functions.geometry import array_sum
from dawnchorus.functions.values import typed_literal
from dawnchorus.operators.detections import (
    SPECIES,
    SQUARE,
    build_detections,
    build_presence_matrix,
)
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.ordering import index_distinct_values, with_group_positions
from dawnchorus.sources.scratch import stage, stage_with_count
from dawnchorus.sources.tables import Inputs, read_curated

# K-means always converges, so no iteration limit is needed.
_NO_LIMIT = 2**31 - 1


def _assign_minhash_blocks(
    squares: DataFrame, num_squares: int, orderings: int, block_size: int
) -> DataFrame:
    """Assign each square to one ``block`` of similar squares per hash ``ordering``.

    Sorting by MinHash signature places overlapping sets close together (Broder 1997). Blocks are
    split by row position, so even thousands of identical squares do not skew block sizes.
    """
    num_blocks = math.ceil(num_squares / block_size)
    hashes = F.transform("species", lambda code: F.hash("ordering", code))
    signature = F.sort_array(hashes).alias("signature")
    replicated = squares.withColumn(
        "ordering", F.explode(F.sequence(F.lit(1), F.lit(orderings)))
    )
    signatures = replicated.select("ordering", signature, SQUARE)
    ranked = with_group_positions(
        stage(signatures), ["ordering"], ["signature", SQUARE]
    )
    block_id = F.expr(
        f"(position - 1) * {num_blocks} DIV {max(num_squares, 1)} AS block"
    )
    return ranked.select(SQUARE, "ordering", block_id).join(squares, SQUARE)


def _top_matches_in_block(block: pa.Table, matches: int) -> pa.Table:
    """Return each square's top matches within a block, breaking ties by lowest square ID."""
    block = block.sort_by(SQUARE)
    square_ids = block[SQUARE].to_numpy()
    _, presence = build_presence_matrix(block["species"])
    overlap = (presence @ presence.T).astype(float)
    jaccard = overlap / (np.add.outer(overlap.diagonal(), overlap.diagonal()) - overlap)
    np.fill_diagonal(jaccard, 0)
    row_idx, results = np.arange(len(block)), []
    for _ in range(matches):
        best_idx = jaccard.argmax(axis=1)
        results.append(
            {
                SQUARE: square_ids,
                "other_numnat": square_ids[best_idx],
                "jaccard": jaccard[row_idx, best_idx],
            }
        )
        jaccard[row_idx, best_idx] = 0
    return pa.concat_tables(map(pa.table, results))


def similar_squares(
    spark: SparkSession,
    input_dir: Inputs,
    *,
    matches: int = 5,
    orderings: int = 16,
    block_size: int = 256,
) -> DataFrame:
    """Find each square's nearest neighbours by Jaccard similarity of their species sets.

    Similarities are exact, but the search is approximate: only squares that share a block are
    compared. Cost is linear in the number of squares; more ``orderings`` improve recall.
    """
    surveys, observations = read_curated(spark, input_dir)
    detections = build_detections(surveys.filter(F.isnotnull(SQUARE)), observations)
    squares, num_squares = stage_with_count(
        detections.groupBy(SQUARE).agg(F.collect_set(SPECIES).alias("species"))
    )
    schema = f"{SQUARE} bigint, other_numnat bigint, jaccard double"
    window = Window.partitionBy(SQUARE).orderBy(F.desc("jaccard"), "other_numnat")
    return (
        _assign_minhash_blocks(squares, num_squares, orderings, block_size)
        .groupBy("ordering", "block")
        .applyInArrow(lambda block: _top_matches_in_block(block, matches), schema)
        .filter("jaccard > 0")
        .select(
            SQUARE,
            F.dense_rank().over(window).alias("match_rank"),
            "other_numnat",
            "jaccard",
        )
        .filter(F.col("match_rank") <= matches)
        .distinct()
    )


def _build_species_profiles(surveys: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each square's number of ``surveys`` and ``profile`` of per-species detection rates."""
    detection_counts = stage(
        build_detections(surveys, observations).groupBy(SQUARE, SPECIES).count()
    )
    species_index, num_species = index_distinct_values(detection_counts, SPECIES)
    detection_counts = lookup_join(detection_counts, species_index, SPECIES)
    count_map = F.map_from_entries(F.collect_list(F.struct("number", "count"))).alias(
        "counts"
    )
    # Vectors cannot be empty, so use a single zero-valued dimension when there are no detections.
    dimensions = F.sequence(F.lit(0), F.lit(max(num_species, 1) - 1))
    profile = F.transform(
        dimensions,
        lambda n: F.zeroifnull(F.try_element_at("counts", n)) / F.col("surveys"),
    )
    return (
        surveys.groupBy(SQUARE)
        .agg(F.count("*").alias("surveys"))
        .join(detection_counts.groupBy(SQUARE).agg(count_map), SQUARE, "left")
        .select(SQUARE, "surveys", profile.alias("profile"))
    )


def _describe_clusters(clustered: DataFrame) -> DataFrame:
    """Add ``community``, the cluster's rank by lowest square ID, and ``centre_distance``."""
    centroids = clustered.groupBy("group").agg(
        F.min(SQUARE).alias("first_square"),
        vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("centre"),
    )
    rank = F.row_number().over(Window.orderBy("first_square"))
    ranked = centroids.withColumn("community", rank - 1)
    squared_diffs = F.zip_with("profile", "centre", lambda x, mean: F.pow(x - mean, 2))
    distance = F.sqrt(array_sum(squared_diffs))
    return lookup_join(clustered, ranked, "group").withColumn(
        "centre_distance", distance
    )


def _fill_empty_clusters(clustered: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each empty k-means cluster with the profile farthest from its current centroid."""
    assigned_ids = {row.group for row in clustered.select("group").distinct().collect()}
    for cluster_id in sorted(set(range(num_clusters)) - assigned_ids):
        candidates = _describe_clusters(clustered).filter("centre_distance > 0")
        farthest = candidates.orderBy(F.desc("centre_distance"), SQUARE).first()
        if farthest is None:
            break
        should_reassign = F.col("profile") == typed_literal(
            farthest.profile, "array<double>"
        )
        clustered = clustered.withColumn(
            "group", F.when(should_reassign, cluster_id).otherwise(F.col("group"))
        )
    return clustered


def square_community_clusters(
    spark: SparkSession, input_dir: Inputs, *, communities: int = 6, starts: int = 3
) -> DataFrame:
    """Cluster squares into bird community types by their per-species detection rates.

    K-means can converge to a local optimum around a few outliers, so it is run with ``starts``
    different seeds and the lowest-cost model is kept.
    """
    all_surveys, observations = read_curated(spark, input_dir)
    surveys = all_surveys.select("id", SQUARE).dropna()
    profiles = stage(
        _build_species_profiles(surveys, observations).sortWithinPartitions(SQUARE)
    )
    if profiles.isEmpty():
        return profiles.selectExpr(
            SQUARE, "surveys", "0 AS community", "0d AS centre_distance"
        )
    # The block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        predictionCol="group", k=communities, maxIter=_NO_LIMIT, solver="row"
    )
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    models = kmeans.fit(vectors, [{kmeans.seed: seed} for seed in range(starts)])
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered = _fill_empty_clusters(best_model.transform(vectors), communities)
    return _describe_clusters(clustered).select(
        SQUARE, "surveys", "community", "centre_distance"
    )
