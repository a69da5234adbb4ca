"""Compute connected components by iterative graph contraction.

Each pass partitions the edges evenly, regardless of node degree, and each task merges the nodes
connected within its partition. Representatives are chosen at random, so even a long chain shrinks
by a constant factor per pass (Bögeholz, Brand and Todor 2020, In-database connected
component analysis).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.sizing import stage_if_large
from dawnchorus.sources.scratch import stage, stage_with_count

EDGES_PER_TASK = 500_000


def find_component_roots(count: int, edges: np.ndarray) -> np.ndarray:
    """Map each node in ``range(count)`` to the lowest node in its component.

    Runs inside a task. ``edges`` has shape ``(2, n)``.
    """
    parent = np.arange(count)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the lowest ``draw`` in its partition-local component."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    a, b, a_priority, b_priority = (
        column.to_numpy() for column in pa.Table.from_batches(edge_batches)
    )
    endpoints = np.concatenate([a, b])
    priorities = np.concatenate([a_priority, b_priority])
    nodes, first_index, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    order = np.argsort(priorities[first_index], kind="stable")
    nodes = nodes[order]
    priorities = priorities[first_index][order]
    roots = find_component_roots(len(nodes), np.argsort(order)[inverse].reshape(2, -1))
    yield pa.record_batch(
        [nodes, nodes[roots], priorities[roots]], ["node", "leader", "draw"]
    )


def _replace_with_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined = lookup_join(df, representatives.toDF(column, "_leader"), column)
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a bigint edge list with a ``component``, its representative's id."""
    edges, edge_count = stage_with_count(edges.toDF("a", "b").filter("a != b"))
    passes: list[DataFrame] = []
    while True:
        num_partitions = max(1, math.ceil(edge_count / EDGES_PER_TASK))
        priorities = [
            F.xxhash64(F.lit(len(passes)), endpoint).alias(f"{endpoint}_draw")
            for endpoint in "ab"
        ]
        partitioned = (
            edges.repartition(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        partitioned = partitioned.select("a", "b", *priorities)
        candidates = partitioned.mapInArrow(
            _find_local_representatives, "node bigint, leader bigint, draw bigint"
        )
        representatives = stage(
            candidates.groupBy("node").agg(
                F.min_by("leader", "draw").alias("component")
            )
        )
        passes.append(representatives)
        if num_partitions == 1:
            break
        contracted = _replace_with_representatives(
            _replace_with_representatives(edges, "a", representatives),
            "b",
            representatives,
        ).filter("a != b")
        undirected = contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        edges, edge_count = stage_with_count(undirected.distinct())

    components = passes.pop()
    for representatives in reversed(passes):
        components = stage(
            _replace_with_representatives(representatives, "component", components)
        )
    return components


def label_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the ``cluster_id`` and ``cluster_size`` of its component.

    These columns replace ``first_id`` and ``members``, the minimum id and the count of the records
    that the node represents. An isolated node forms its own cluster.
    """
    initial_labels = nodes.withColumn("component", F.col("node"))
    labelled = stage_if_large(
        _replace_with_representatives(
            initial_labels, "component", connected_components(edges)
        )
    )
    clusters = labelled.groupBy("component").agg(
        F.min("first_id").alias("cluster_id"), F.sum("members").alias("cluster_size")
    )
    return lookup_join(labelled, clusters, "component").drop(
        "component", "first_id", "members"
    )
