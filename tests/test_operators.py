"""Tests comparing the skew-resistant operators with reference implementations."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dawnchorus.operators import dictionaries, proximity
from dawnchorus.operators.components import label_clusters
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.ordering import with_group_positions, with_new_ids
from dawnchorus.operators.sizing import collect_bounded
from dawnchorus.sources.tables import read_table
from tests.support import assert_same_rows, settings


@pytest.fixture
def skewed(spark):
    """Return rows with a hot key (a third of all rows), a smaller hot key and some null keys."""
    cases = "WHEN id % 3 = 0 THEN 7 WHEN id % 20 = 2 THEN 60 WHEN id % 10 != 1 THEN id % 900"
    key_expr = f"CASE {cases} END AS key"
    return spark.range(0, 6000, numPartitions=8).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 100])
def test_salted_join_matches_plain_join(spark, skewed, as_if_huge, how, first_key):
    lookup_df = spark.range(first_key, 1000).selectExpr(
        "int(id / 2) AS key", "id AS value"
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("shape", ["numbered", "unnumbered", "copies"])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, as_if_huge, shape
):
    dfs_by_shape = {
        "numbered": skewed.repartition(1),
        "unnumbered": skewed.repartition(1).withColumnRenamed("id", "value"),
        "copies": skewed.drop("id"),
    }
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            dfs_by_shape[shape], spark.range(900).toDF("key"), "key", "inner"
        )
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 6000 / 6


def test_rows_are_sorted_before_salting_for_deterministic_retries(
    spark, skewed, as_if_huge, capsys
):
    lookup_join(
        skewed.toDF("value", "key"), spark.range(900).toDF("key"), "key"
    ).explain()
    assert "Sort [value#" in capsys.readouterr().out


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, capsys):
    lookup_df = spark.range(20_000).toDF("key")
    for threshold, expect_broadcast in (("10MB", True), ("1KB", False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            lookup_join(skewed, lookup_df, "key").explain()
        assert ("BroadcastExchange" in capsys.readouterr().out) == expect_broadcast


@pytest.mark.parametrize("keys", [["key"], []])
def test_group_positions_match_window_functions(spark, skewed, keys):
    df = skewed.dropna()
    is_even = F.col("id") % 2 == 0
    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = df.withColumns(
        {
            "position": F.count_if(is_even).over(window),
            "before": F.lag("id").over(window),
            "after": F.lead("id").over(window),
        }
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_group_positions(df, keys, ["id"], counted=is_even)
    assert_same_rows(
        result_df.selectExpr("*", "previous.id before", "following.id after").drop(
            "previous", "following"
        ),
        expected_df,
    )


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(200_000).toDF("key")
    result_df = with_new_ids(df, ["key"], after=41)
    min_id, distinct_count = result_df.agg(F.min("id"), F.count_distinct("id")).first()
    assert min_id > 41 and distinct_count == 200_000
    assert result_df.exceptAll(
        with_new_ids(df.repartition(5), ["key"], after=41)
    ).isEmpty()


def test_collect_bounded_raises_above_limit(spark):
    with pytest.raises(ValueError, match="at most 3 years"):
        collect_bounded(spark.range(4), 3, "years")


def test_large_dictionary_join_matches_inline_lookup(spark, awkward, monkeypatch):
    code_lists_df = read_table(spark, awkward, "code_lists")
    df = code_lists_df.selectExpr("id", "code_vn AS a", "upper(code_vn) AS b")
    inlined_df = dictionaries.translate(df, code_lists_df, ["a", "b"], "libelle")
    monkeypatch.setattr(dictionaries, "_MOST_INLINE_ENTRIES", 2)
    assert_same_rows(
        dictionaries.translate(df, code_lists_df, ["a", "b"], "libelle"), inlined_df
    )


def reference_clusters(ids, edges, id_column: str) -> list[dict]:
    cluster_by_id = {node_id: {node_id} for node_id in ids}
    for a, b in edges:
        if cluster_by_id[a] is not cluster_by_id[b]:
            merged = cluster_by_id[a] | cluster_by_id[b]
            cluster_by_id.update(dict.fromkeys(merged, merged))
    return [
        {id_column: node_id, "cluster_id": min(members), "cluster_size": len(members)}
        for node_id, members in cluster_by_id.items()
    ]


def test_distributed_connected_components_of_chains_stars_and_isolated_nodes(
    spark, as_if_huge
):
    chain = [(n, n + 1) for n in range(80)]
    star = [(n, 140) for n in range(100, 140)]
    edges = [*chain, *star, (150, 151), (151, 150), (152, 152)]
    nodes_df = spark.range(160).selectExpr(
        "id AS node", "id AS first_id", "1 AS members"
    )
    labelled_df = label_clusters(
        nodes_df, spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(labelled_df, reference_clusters(range(160), edges, "node"))


def test_cluster_nearby_matches_brute_force_clustering(spark, monkeypatch):
    monkeypatch.setattr(proximity, "FEW_POINTS", 3)
    rng = random.Random(5)
    random_points = [
        (0, rng.uniform(-400, 400), rng.uniform(-400, 400), rng.randrange(4000))
        for _ in range(500)
    ]
    # Two dense diagonal lines: just beyond the distance threshold on day 1, just within on day 2.
    line_points = [
        (day, offset + side * gap / math.sqrt(2), offset - side * gap / math.sqrt(2), 0)
        for day, gap in ((1, 50.5), (2, 49.99))
        for side in (0, 1)
        for offset in (rng.uniform(0, 40) for _ in range(100))
    ]
    # Each day has a centre point and a dense arc. Only the last arc point is within the distance
    # threshold of the centre.
    arc_points = []
    for day in range(4, 8):
        for radius in [0] + [50.2] * 300 + [49.9]:
            angle = rng.uniform(0.5, 1)
            arc_points.append(
                (day, radius * math.cos(angle), radius * math.sin(angle), 0)
            )
    boundary_points = [(3, 0.0, 0.0, 0)] * 50 + [
        (3, 30.0, 40.0, 600),
        (3, 30.0, 40.0, 1201),
    ]
    points = dict(enumerate(random_points + line_points + arc_points + boundary_points))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(points.items(), 2)
        if a[0] == b[0] and abs(a[3] - b[3]) <= 600 and math.dist(a[1:3], b[1:3]) <= 50
    ]
    invalid_rows = [
        (-1, None, 0.0, 0.0, 0),
        (-2, 3, math.nan, 0.0, 0),
        (-3, 3, 0.0, math.inf, 0),
        (-4, 3, 0.0, 0.0, None),
    ]
    rows = [(point_id, *point) for point_id, point in points.items()] + invalid_rows
    points_df = spark.createDataFrame(
        rows, "id bigint, day int, x double, y double, t int"
    )
    clustered_df = proximity.cluster_nearby(
        points_df, ["day"], {("x", "y"): 50, ("t",): 600}
    )
    assert_same_rows(clustered_df, reference_clusters([*points, -2, -3], edges, "id"))
