"""Detect dense clusters of near-duplicate vectors to avoid comparing their members pairwise.

The vectors within half the threshold angle of a cluster's centre form its *core*, and every pair in
a core is guaranteed to match. Centres are estimated from samples, but membership is checked exactly,
so a cluster missed by sampling affects only the run time, not the links found.

There can be only a few *large* clusters, and one small sample of the input finds them all. There may
be millions of *small* clusters. These are detected in oversized LSH buckets, and their centres stay
in a DataFrame that is joined to the vectors by bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dawnchorus.llm.corpus import materialise
from dawnchorus.llm.sign_hashing import (
    SIGNATURE_COLUMNS,
    SIGNATURE_SCHEMA,
    LshTables,
    assign_lsh_buckets,
    compute_signatures,
)
from dawnchorus.llm.vectors import (
    group_by_dimension,
    cosine_similarities,
    rescale_vectors,
)
from dawnchorus.operators.joins import lookup_join, unique_key_join

NO_CORE = -1
# Maximum sample sizes, overall and per bucket. A cluster needs a few sampled members to be detected.
_MOST_SAMPLED = 2_048
_MOST_SAMPLED_PER_BUCKET = 256
_MIN_SAMPLED_CLUSTER_SIZE = 4
_SAMPLES_PER_BLOCK = 32
# Number of LSH tables probed when looking up a vector's cluster centre.
_LOOKUP_TABLES = 12


def sample_nodes(nodes: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Sample enough nodes to detect buckets larger than a block; return the sample and its stride."""
    stride = max(1, block_rows // _SAMPLES_PER_BLOCK)
    return (
        nodes.filter(F.pmod(F.xxhash64(F.lit("sample"), "node"), F.lit(stride)) == 0),
        stride,
    )


def _half_angle_cosine(threshold: float) -> float:
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_dense_clusters(
    sample: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the mean direction and size of each dense cluster in a sample, largest first."""
    adjacency = cosine_similarities(sample, sample) >= threshold
    unit_vectors = _l2_normalise(sample)
    degrees = adjacency.sum(axis=1)
    while degrees.max() >= _MIN_SAMPLED_CLUSTER_SIZE:
        members = np.flatnonzero(adjacency[degrees.argmax()])
        yield unit_vectors[members].mean(axis=0), len(members)
        degrees -= adjacency[:, members].sum(axis=1)
        adjacency[:, members] = False


@dataclass(frozen=True)
class LargeClusters:
    """Cluster centres of any dimension, indexed by core id and few enough to send to every task."""

    centres: list[np.ndarray]
    threshold: float

    def cores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the first core containing each row of ``vectors``, or ``NO_CORE``."""
        dimension = vectors.shape[1]
        core_ids = [
            core_id
            for core_id, centre in enumerate(self.centres)
            if len(centre) == dimension
        ]
        centres = np.reshape(
            [self.centres[core_id] for core_id in core_ids], (-1, dimension)
        )
        in_core = cosine_similarities(vectors, centres) >= _half_angle_cosine(
            self.threshold
        )
        first_match = np.column_stack([~in_core.any(axis=1), in_core]).argmax(axis=1)
        return np.array([NO_CORE, *core_ids], np.int64)[first_match]


def find_large_clusters(
    vectors: DataFrame, num_blocks: float, threshold: float
) -> LargeClusters:
    """Find dense clusters in a bounded sample. ``num_blocks`` is the full input size in blocks."""
    sample_size = min(_MOST_SAMPLED, int(2 * _MIN_SAMPLED_CLUSTER_SIZE * num_blocks))
    hash_ordered = vectors.withColumn(
        "draw", F.xxhash64("vec_id", "embedding")
    ).orderBy("draw")
    sample = hash_ordered.limit(sample_size).toArrow()["embedding"].combine_chunks()
    centres = [
        centre
        for _, matrix in group_by_dimension(sample)
        for centre, _ in _find_dense_clusters(matrix, threshold)
    ]
    return LargeClusters(centres, threshold)


def _find_oversized_bucket_centres(
    nodes: DataFrame, tables: LshTables, block_rows: int, threshold: float, seed: int
) -> DataFrame:
    """Return the id (``crowd``) and ``centre`` of each cluster found in an oversized bucket.

    Only the first LSH table is searched. A bucket is oversized if it exceeds one block.
    """

    def find_bucket_centres(bucket: pa.Table) -> pa.Table:
        sample = rescale_vectors(bucket["embedding"])
        clusters = list(_find_dense_clusters(sample, threshold))
        centres = np.reshape([centre for centre, _ in clusters], (-1, sample.shape[1]))
        columns = {
            "centre": pa.array(list(centres), pa.list_(pa.float64())),
            "size": pa.array([size for _, size in clusters], pa.int64()),
        }
        return pa.table(
            columns | dict(zip(SIGNATURE_COLUMNS, compute_signatures(centres, seed).T))
        )

    sample, stride = sample_nodes(nodes, block_rows)
    bucket_window = Window.partitionBy("bucket")
    candidate_centres = (
        assign_lsh_buckets(sample, tables, [0], "node", "embedding")
        .withColumn(
            "place",
            F.row_number().over(bucket_window.orderBy(F.xxhash64("node"), "node")),
        )
        .filter(F.col("place") <= _MOST_SAMPLED_PER_BUCKET)
        .withColumn(
            "is_overfull", F.count("*").over(bucket_window) * stride > block_rows
        )
        .filter("is_overfull")
        .groupBy("bucket")
        .applyInArrow(
            find_bucket_centres,
            f"centre array<double>, size bigint, {SIGNATURE_SCHEMA}",
        )
    )
    cluster_id = F.monotonically_increasing_id() + _MOST_SAMPLED
    return materialise(
        candidate_centres.withColumns({"crowd": cluster_id, "length": F.size("centre")})
    )


def _find_candidate_clusters(
    nodes: DataFrame, centres: DataFrame, tables: LshTables
) -> DataFrame:
    """For each ``node``, return the top-ranked cluster in its buckets with a similar signature.

    A cluster that spans several oversized buckets gets one centre per bucket. All nodes rank
    centres by size and then id, so they converge on the same one.
    """
    table_ids = range(min(len(tables.masks), _LOOKUP_TABLES))
    bucket_centres = assign_lsh_buckets(
        centres, tables, table_ids, "size", "crowd"
    ).groupBy("bucket")
    bucket_centres = bucket_centres.agg(
        F.max(F.struct("size", "crowd", *SIGNATURE_COLUMNS)).alias("offer")
    )
    node_buckets = assign_lsh_buckets(nodes, tables, table_ids, "node")
    joined = lookup_join(
        node_buckets, bucket_centres, "bucket", "inner", spread_by="node"
    )
    hamming_distance = sum(
        F.expr(f"bit_count({name} ^ offer.{name})") for name in SIGNATURE_COLUMNS
    )
    candidates = joined.filter(hamming_distance <= tables.most_differing // 2)
    return candidates.groupBy("node").agg(F.max("offer")["crowd"].alias("crowd"))


def assign_small_clusters(
    nodes: DataFrame, tables: LshTables, block_rows: int, threshold: float, seed: int
) -> DataFrame:
    """Set ``core`` for unassigned nodes in any remaining cluster that is larger than a block."""
    unassigned = nodes.filter(F.col("core") == NO_CORE)
    centres = _find_oversized_bucket_centres(
        unassigned, tables, block_rows, threshold, seed
    )
    if centres.isEmpty():
        return nodes

    def filter_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors, unit_centres = (
                _l2_normalise(rescale_vectors(batch[name]))
                for name in ("embedding", "centre")
            )
            in_core = (unit_vectors * unit_centres).sum(axis=1) >= _half_angle_cosine(
                threshold
            )
            yield batch.select(["node", "crowd"]).filter(in_core)

    matched_nodes = unique_key_join(
        unassigned,
        materialise(_find_candidate_clusters(unassigned, centres, tables)),
        "node",
        "inner",
    )
    centre_lookup = centres.select("crowd", "length", "centre")
    with_centres = lookup_join(
        matched_nodes, centre_lookup, ["crowd", "length"], "inner", spread_by="node"
    )
    candidates = with_centres.select("node", "crowd", "embedding", "centre")
    members = materialise(
        candidates.mapInArrow(filter_core_members, "node bigint, crowd bigint")
    )
    joined = unique_key_join(nodes, members, "node", "left")
    return materialise(
        joined.withColumn("core", F.coalesce("crowd", "core")).drop("crowd")
    )
