"""Exact single-linkage clustering of nearby points, without all-pairs comparison in dense areas.

Space is divided into cells small enough that all points in a cell are linked, so each cell is one
graph node regardless of its size. Two cells are linked if their representative (witness) points
are, and not linked if their bounding boxes are too far apart. Only the remaining pairs are
subdivided and compared again, until all are resolved (after Gan and Tao 2015, DBSCAN revisited).
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.operators.components import label_clusters
from dawnchorus.operators.joins import lookup_join
from dawnchorus.sources.scratch import stage

# Cells per block side. Neighbouring cells are joined by block, whose size the geometry bounds.
_BLOCK_CELLS = 8
# An unresolved cell is split into this many subcells per side, or into its points if it has few.
_CUTS = 4
FEW_POINTS = 32

DistanceThresholds = Mapping[tuple[str, ...], float]


def _interval_index(coordinate: Column, side: float) -> Column:
    """Return the index of the interval containing a coordinate of any magnitude.

    Where consecutive doubles are more than ``side`` apart, each is hashed as its own interval.
    """
    within_precision = F.abs(coordinate) < side * 2.0**53
    return F.when(within_precision, F.floor(coordinate / side)).otherwise(
        F.xxhash64(coordinate)
    )


class _Grid:
    """Grid cells and distance predicates for a set of distance thresholds."""

    def __init__(self, reach: DistanceThresholds):
        self.reach = reach
        self.radius = {axis: radius for axes, radius in reach.items() for axis in axes}
        # Powers of two divide exactly, so finer cells always nest in coarser ones.
        self.side = {
            axis: 2.0 ** math.floor(math.log2(radius / math.sqrt(len(axes))))
            for axes, radius in reach.items()
            for axis in axes
        }

    def cell(self, depth: int) -> Column:
        """Return a point's cell after ``depth`` subdivisions, as one index per axis."""
        sides = ((axis, side / _CUTS**depth) for axis, side in self.side.items())
        return F.array(*(_interval_index(F.col(axis), side) for axis, side in sides))

    def summary(self) -> Column:
        """Aggregate a cell's points into a count, a bounding box and a representative point."""
        fields = ["count(*) AS size"]
        for axis in self.side:
            fields += [f"min({axis}) AS low_{axis}", f"max({axis}) AS high_{axis}"]
            fields += [f"min_by({axis}, id) AS witness_{axis}"]
        return F.expr(f"struct({', '.join(fields)}) AS summary")

    def _in_reach(self, distance_template: str) -> Column:
        """Check per-axis distances, given as a SQL template on ``{axis}``, against every radius."""
        conditions = []
        for axes, radius in self.reach.items():
            squared_distances = [
                f"pow({distance_template.format(axis=axis)}, 2)" for axis in axes
            ]
            conditions.append(f"{' + '.join(squared_distances)} <= {radius * radius}")
        return F.expr(" AND ".join(conditions))

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Filter summary pairs (a, b) to possible links, flagging confirmed ones as ``linked``."""
        bbox_distance = (
            "greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0)"
        )
        result_columns = {
            "a_size": F.col("a.size"),
            "b_size": F.col("b.size"),
            "linked": self._in_reach("a.witness_{axis} - b.witness_{axis}"),
        }
        return (
            pairs.filter(self._in_reach(bbox_distance))
            .withColumns(result_columns)
            .drop("a", "b")
        )

    def neighbours(self, cells: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        """Self-join cells by block, replicating one side to every block within its radius."""
        a = cells.selectExpr(
            *group_keys, "node AS a_node", "cell AS a_cell", "summary AS a"
        )
        b = cells.selectExpr(
            *group_keys, "node AS b_node", "cell AS b_cell", "summary AS b"
        )
        for axis, side in self.side.items():
            block_size, radius = side * _BLOCK_CELLS, self.radius[axis]
            low, high = F.col(f"b.low_{axis}"), F.col(f"b.high_{axis}")
            nearby_blocks = F.array(
                *(
                    _interval_index(bound, block_size)
                    for bound in (low - radius, low, high + radius)
                )
            )
            a = a.withColumn(
                f"block_{axis}", _interval_index(F.col(f"a.low_{axis}"), block_size)
            )
            b = b.withColumn(
                f"block_{axis}", F.explode(F.array_distinct(nearby_blocks))
            )
        join_keys = [*group_keys, *(f"block_{axis}" for axis in self.side)]
        return a.join(b, join_keys).filter("a_node < b_node")

    def cut(
        self, pairs: DataFrame, points: DataFrame, group_keys: Sequence[str], depth: int
    ) -> DataFrame:
        """Subdivide the compared cell pairs at ``depth`` and return the pairs of their subcells."""
        unresolved = pairs.selectExpr(
            *group_keys,
            "stack(2, a_node, a_cell, a_size, b_node, b_cell, b_size) AS (node, cell, size)",
        ).distinct()
        # An earlier split may have put a point in a singleton cell, so match on both cell keys.
        singleton_cell = F.array_append(self.cell(0), F.col("id"))
        binned = points.withColumn(
            "cell", F.explode(F.array(self.cell(depth), singleton_cell))
        )
        subcell = F.when(F.col("size") <= FEW_POINTS, singleton_cell).otherwise(
            self.cell(depth + 1)
        )
        members = lookup_join(binned, unresolved, [*group_keys, "cell"], "inner")
        subcells = stage(
            members.groupBy("node", "cell", subcell.alias("part")).agg(self.summary())
        )
        for prefix in "ab":
            node_col = f"{prefix}_node"
            cell_col = f"{prefix}_cell"
            pairs = lookup_join(
                pairs,
                subcells.toDF(node_col, cell_col, "part", prefix),
                [node_col, cell_col],
                "inner",
            )
            pairs = pairs.drop(cell_col, f"{prefix}_size").withColumnRenamed(
                "part", cell_col
            )
        return pairs


def _find_edges(
    points: DataFrame, cells: DataFrame, group_keys: Sequence[str], grid: _Grid
) -> DataFrame:
    """Return the node pairs that have at least one point each within range of the other."""
    edge_columns = ["a_node", "b_node"]
    edges = []
    candidates = grid.neighbours(cells, group_keys)
    for depth in count():
        compared = stage(grid.compare(candidates))
        edges.append(compared.filter("linked").select(*edge_columns).distinct())
        unresolved = lookup_join(
            compared.filter("NOT linked"), edges[-1], edge_columns, "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edges)
        candidates = grid.cut(unresolved, points, group_keys, depth)


def cluster_nearby(
    points: DataFrame, group_keys: Sequence[str], reach: DistanceThresholds
) -> DataFrame:
    """Cluster points, adding ``cluster_id`` (the cluster's lowest ``id``) and ``cluster_size``.

    Two points are linked if they match on ``group_keys`` and, for every entry of ``reach``, their
    Euclidean distance over those columns is at most that radius. Clusters are the connected
    components of these links. Points with a null key or coordinate are dropped, and a point with
    an infinite or NaN coordinate forms a singleton cluster.
    """
    grid = _Grid(reach)
    cell_keys = [*group_keys, "cell"]
    points = points.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in [*group_keys, *grid.side])
    )
    is_finite = F.expr(
        " AND ".join(f"abs({axis}) < double('inf')" for axis in grid.side)
    )
    binned = points.filter(is_finite).withColumn("cell", grid.cell(0))
    summaries = binned.groupBy(*cell_keys).agg(
        F.min("id").alias("first_id"), grid.summary()
    )
    # Materialise the non-deterministic node ids before anything references them.
    cells = stage(summaries.withColumn("node", F.monotonically_increasing_id()))
    nodes = cells.selectExpr(*cell_keys, "node", "first_id", "summary.size AS members")
    clusters = label_clusters(nodes, _find_edges(binned, cells, group_keys, grid))
    clustered = lookup_join(binned, clusters, cell_keys)
    singletons = points.filter(~is_finite).selectExpr("*", "id", "1")
    return clustered.select(*points.columns, "cluster_id", "cluster_size").union(
        singletons
    )
