"""An exact Jaccard similarity join of word n-gram sets using vertical partitioning.

The globally ordered n-grams are split into fragments. A pair's overlap is counted per fragment and
then summed (Rong et al. 2017, Fast and scalable distributed set similarity joins). The join finds
only enough links (pairs that meet the threshold) to connect each component, so a large cluster of
near duplicates costs about one comparison per member:

1. Deduplicate identical sets. Sets that share a rare n-gram form a candidate group (``circle``),
   whose most representative set is the pivot. Every similar pair shares at least one group.
2. Compare each set with its best pivot by joining on fragments.
3. Split groups that still contain unconnected sets into blocks, and compare the blocks exhaustively
   by fragment. This misses no connection and never materialises all pairs of a large cluster.

An optional fourth step counts each document's links, also without materialising them.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.llm.corpus import (
    ensure_file_backed,
    filter_docs_by_keys,
    materialise,
    materialise_job_result,
)
from dawnchorus.llm.shingle_sets import build_shingle_sets
from dawnchorus.operators.components import connected_components, label_clusters
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.sizing import shuffle_partitions

# Target number of sets per block, subject to a cap on the block's total n-grams.
# If full blocks would leave tasks idle, they shrink to no less than the minimum fraction.
BLOCK_SETS = 1_000
_BLOCK_GRAMS = 500_000
_MIN_BLOCK_FRACTION = 1 / 16
_FRAGMENT_WIDTH = 2_048
_PIVOT_PASSES = 4
_ROUNDING_MARGIN = 1e-9


def _meets_threshold(threshold: Fraction, overlap, size_sum):
    """Check whether overlap / union is at least the threshold, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _build_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of every prefix n-gram on which it could match."""
    postings = sets.select("node", "size", "rank", "shared", F.posexplode("prefix"))
    # Positional filter: if this is the first n-gram two sets share, they can only overlap from
    # this position on. That gives ``reach``, an upper bound on the size of a matching set.
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = (
        f"(shared - pos) * {numerator + denominator} DIV {numerator} - size AS reach"
    )
    postings = postings.selectExpr(
        "col AS gram", "node", "size", "rank", max_match_size
    )
    gram_stats = postings.groupBy("gram").agg(
        F.max_by("node", "rank").alias("pivot"),
        F.max("rank").alias("pivot_rank"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.count("*").alias("holders"),
    )
    candidates = lookup_join(
        postings,
        materialise(gram_stats.filter("holders > 1").drop("holders")),
        "gram",
        "inner",
    )
    candidates = candidates.filter("least_size <= reach AND size <= most_reach")
    members = candidates.groupBy("pivot", "pivot_rank", "node", "size", "rank")
    return materialise(members.agg(F.max("reach").alias("reach")))


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``pivot``, ``node``) pairs whose exact Jaccard similarity meets the threshold."""

    def explode_fragments(df: DataFrame, side: str, *keys: str) -> DataFrame:
        segments = F.posexplode("segments").alias("fragment", f"{side}_grams")
        return df.select(*keys, F.col("size").alias(f"{side}_size"), segments)

    candidate_sets = sets.filter("digest IS NOT NULL").select(
        "node", "size", "segments"
    )
    pivots = candidate_sets.join(
        pairs.select("pivot").distinct(), F.col("node") == F.col("pivot")
    )
    pivots = materialise(explode_fragments(pivots, "pivot", "pivot"))
    members = candidate_sets.join(pairs.select("pivot", "node"), "node")
    members = materialise(explode_fragments(members, "node", "pivot", "node"))
    partial_overlap = F.size(F.array_intersect("node_grams", "pivot_grams"))
    overlaps = (
        lookup_join(members, pivots, ["pivot", "fragment"], "inner")
        .groupBy("pivot", "node", F.expr("pivot_size + node_size").alias("both_sizes"))
        .agg(F.sum(partial_overlap).alias("overlap"))
    )
    links = overlaps.filter(
        _meets_threshold(threshold, F.col("overlap"), F.col("both_sizes"))
    )
    return materialise(
        links.selectExpr("pivot", "node", "overlap / (both_sizes - overlap) AS jaccard")
    )


def _link_to_pivots(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each set with its best pivot, retrying large unmatched groups with a new pivot.

    The new pivot is the group's highest-ranked unmatched set.
    """
    non_pivots = candidates.filter("node != pivot").groupBy("node", "rank")
    pairs = materialise(non_pivots.agg(F.max_by("pivot", "pivot_rank").alias("pivot")))
    links_by_pass = []
    for _ in range(_PIVOT_PASSES):
        links_by_pass.append(_verify_pairs(pairs, sets, threshold))
        unmatched = pairs.join(links_by_pass[-1].select("node"), "node", "left_anti")
        large_groups = unmatched.groupBy("pivot").agg(
            F.max_by("node", "rank").alias("next"), F.count("*").alias("sets")
        )
        large_groups = materialise(large_groups.filter(F.col("sets") > BLOCK_SETS))
        if large_groups.isEmpty():
            break
        retry_pairs = lookup_join(unmatched, large_groups, "pivot", "inner").filter(
            "node != next"
        )
        pairs = materialise(
            retry_pairs.select("node", "rank", F.col("next").alias("pivot"))
        )
    return reduce(DataFrame.union, links_by_pass)


def _block_load() -> Column:
    """Sum the n-gram counts of a group, weighting each set at least 1/``BLOCK_SETS`` of a block."""
    return F.sum(F.greatest("size", F.lit(_BLOCK_GRAMS // BLOCK_SETS))).alias("load")


def _assign_unresolved_blocks(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Assign a ``block`` to each member of the candidate groups that are not yet connected.

    Groups with linked pivots are merged. A large component gets dedicated blocks, which need not
    be compared with each other; smaller components share the blocks whose ``crowd`` is null.
    """
    components = connected_components(links.drop("jaccard"))
    for endpoint, label in (("pivot", "circle"), ("node", "component")):
        candidates = lookup_join(candidates, components.toDF(endpoint, label), endpoint)
        candidates = candidates.withColumn(label, F.coalesce(label, endpoint))
    members = candidates.groupBy("circle", "component", "node", "size")
    members = materialise(members.agg(F.max("reach").alias("reach")))

    loads = materialise(members.groupBy("circle", "component").agg(_block_load()))
    load_per_task = (loads.agg(F.sum("load")).first()[0] or 0) / shuffle_partitions(
        loads.sparkSession
    )
    block_load = min(
        max(load_per_task, _MIN_BLOCK_FRACTION * _BLOCK_GRAMS), _BLOCK_GRAMS
    )
    is_large = F.col("load") > block_load
    group_stats = loads.groupBy("circle").agg(
        F.sum(F.when(~is_large, F.col("load"))).alias("pool_load"),
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.count("*").alias("components"),
    )
    members = lookup_join(
        members, group_stats.filter("components > 1"), "circle", "inner"
    )
    members = lookup_join(members, loads.filter(is_large), ["circle", "component"])
    num_blocks = F.ceil(F.coalesce("load", "pool_load") / block_load)
    block = F.struct(
        (is_large & (F.col("component") == F.col("largest")))
        .eqNullSafe(True)
        .alias("is_main"),
        F.when(is_large, F.col("component")).alias("crowd"),
        F.pmod(F.xxhash64("node"), num_blocks).alias("part"),
    ).alias("block")
    return materialise(
        members.select("circle", block, "component", "node", "size", "reach")
    )


def _plan_block_pairs(members: DataFrame) -> DataFrame:
    """List the (``left``, ``right``) block pairs in which each ``block`` is compared.

    A group's main component may have very many blocks, so these only appear on the right side.
    """
    blocks = members.groupBy("circle", "block").agg(F.min("size"), F.max("reach"))
    right = materialise(blocks.toDF("circle", "right", "right_size", "right_reach"))
    left = right.filter("NOT right.is_main").toDF(
        "circle", "left", "left_size", "left_reach"
    )
    block_pairs = lookup_join(right, left, "circle", "inner").filter(
        "left <= right AND (left.crowd IS NULL OR left.crowd != right.crowd) "
        "AND left_size <= right_reach AND right_size <= left_reach"
    )
    block = F.explode(F.array_distinct(F.array("left", "right")))
    return block_pairs.select("circle", "left", "right", block.alias("block"))


def _compute_overlaps(
    grams: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute all left-by-right intersection sizes by summing one matrix product per fragment."""
    rows = pc.list_parent_indices(grams).to_numpy()
    _, codes, counts = np.unique(
        grams.flatten(), return_inverse=True, return_counts=True
    )
    shared = (counts > 1) & (
        np.bincount(codes, left[rows]) * np.bincount(codes, right[rows]) > 0
    )
    rows = rows[shared[codes]]
    columns = (shared.cumsum() - 1)[codes[shared[codes]]]
    fragments, columns = np.divmod(columns, _FRAGMENT_WIDTH)
    overlaps = np.zeros((left.sum(), right.sum()), np.int64)
    for fragment in range(fragments.max(initial=-1) + 1):
        in_fragment = fragments == fragment
        incidence = np.zeros((len(grams), columns[in_fragment].max() + 1), np.float32)
        incidence[rows[in_fragment], columns[in_fragment]] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _compare_block_pair(threshold: Fraction, cell: pa.Table) -> pa.Table:
    """Return a spanning forest of the links between the components in two blocks."""
    nodes = cell["node"].to_numpy()
    sizes = cell["size"].to_numpy()
    left = cell["is_left"].to_numpy()
    right = cell["is_right"].to_numpy()
    overlaps = _compute_overlaps(cell["grams"].combine_chunks(), left, right)
    components = cell["component"].to_numpy().copy()
    links = []
    for row, row_overlaps in zip(np.flatnonzero(left), overlaps):
        unconnected = components[right] != components[row]
        linked = unconnected & _meets_threshold(
            threshold, row_overlaps, sizes[row] + sizes[right]
        )
        for other, overlap in zip(np.flatnonzero(right)[linked], row_overlaps[linked]):
            if components[other] != components[row]:
                components[components == components[other]] = components[row]
                jaccard = overlap / (sizes[row] + sizes[other] - overlap)
                links.append(
                    {"pivot": nodes[row], "node": nodes[other], "jaccard": jaccard}
                )
    schema = pa.schema(
        {"pivot": pa.int64(), "node": pa.int64(), "jaccard": pa.float64()}
    )
    return pa.Table.from_pylist(links, schema)


def _count_block_pair_links(threshold: Fraction, cell: pa.Table) -> pa.Table:
    """For each set in a block pair, count the documents it links to in the other block."""
    nodes, sizes, doc_counts = (
        cell[name].to_numpy() for name in ("node", "size", "members")
    )
    left = cell["is_left"].to_numpy()
    right = cell["is_right"].to_numpy()
    overlaps = _compute_overlaps(cell["grams"].combine_chunks(), left, right)
    linked = _meets_threshold(threshold, overlaps, sizes[left, None] + sizes[right])
    linked &= nodes[left, None] != nodes[right]
    link_counts = np.zeros(len(cell), np.int64)
    link_counts[left], link_counts[right] = (
        linked @ doc_counts[right],
        doc_counts[left] @ linked,
    )
    return pa.table({"node": nodes, "n_links": link_counts}).filter(link_counts > 0)


def _compare_blocks(
    members: DataFrame,
    sets: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``compare`` on the sets of each block pair from ``_plan_block_pairs``."""
    grams = sets.filter("digest IS NOT NULL").select(
        "node", F.flatten("segments").alias("grams")
    )
    assigned = lookup_join(
        members, materialise(_plan_block_pairs(members)), ["circle", "block"], "inner"
    )
    assigned = assigned.withColumns(
        {f"is_{s}": F.col("block") == F.col(s) for s in ("left", "right")}
    )
    block_pairs = assigned.join(grams, "node").groupBy("circle", "left", "right")
    return materialise(block_pairs.applyInArrow(lambda cell: compare(cell), schema))


def _find_block_links(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    schema = "pivot bigint, node bigint, jaccard double"
    return _compare_blocks(
        members, sets, partial(_compare_block_pair, threshold), schema
    )


def _cores(links: DataFrame, threshold: Fraction) -> DataFrame:
    """Label each linked ``node`` with its component (``circle``) and core membership (``is_main``).

    A component's core is one pivot and the sets within half the maximum Jaccard distance of it. By
    the triangle inequality, all sets in the core link to each other.
    """
    endpoints = links.select(
        F.explode(F.array("pivot", "node")).alias("node")
    ).distinct()
    components = connected_components(links.drop("jaccard")).toDF("node", "circle")
    nodes = endpoints.join(components, "node", "left").withColumn(
        "circle", F.coalesce("circle", "node")
    )
    nodes = materialise(nodes)
    close_links = links.filter(
        F.col("jaccard") > float(1 + threshold) / 2 + _ROUNDING_MARGIN
    )
    pivot_degrees = (
        close_links.groupBy(F.col("pivot").alias("node")).count().join(nodes, "node")
    )
    core_pivots = pivot_degrees.groupBy("circle").agg(
        F.max_by("node", "count").alias("pivot")
    )
    core_pivots = materialise(core_pivots.select("pivot"))
    core = (
        lookup_join(close_links, core_pivots, "pivot", "left_semi")
        .select("node")
        .union(core_pivots)
        .distinct()
    )
    return nodes.join(core.withColumn("is_main", F.lit(True)), "node", "left").fillna(
        False
    )


def _count_links(
    sets: DataFrame, distinct_sets: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute ``n_links`` per distinct ``node``: the link count of each document with that set.

    Links never cross components, and those within a core are counted without comparison.
    """
    weighted_nodes = distinct_sets.select("node", "members").join(
        sets.select("node", "size"), "node"
    )
    nodes = materialise(_cores(links, threshold).join(weighted_nodes, "node"))
    totals = nodes.groupBy("circle", "is_main").agg(
        _block_load(), F.sum("members").alias("together")
    )
    block = F.struct(
        "is_main",
        F.when(F.col("is_main"), F.col("circle")).alias("crowd"),
        F.pmod(F.xxhash64("node"), F.ceil(F.col("load") / _BLOCK_GRAMS)).alias("part"),
    )
    max_match_size = F.expr(f"size * {threshold.denominator} DIV {threshold.numerator}")
    assigned = lookup_join(nodes, totals, ["circle", "is_main"])
    assigned = materialise(
        assigned.withColumns({"block": block, "reach": max_match_size})
    )
    count_fn = partial(_count_block_pair_links, threshold)
    block_counts = _compare_blocks(
        assigned, sets, count_fn, "node bigint, n_links bigint"
    )
    core_counts = assigned.filter("is_main").selectExpr("node", "together - members")
    counts = block_counts.union(core_counts).union(
        distinct_sets.selectExpr("node", "members - 1")
    )
    return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _parse_settings(
    shingle_words: int, threshold: float, fragments: int
) -> tuple[int, Fraction, int]:
    if not 0 < threshold <= 1 or min(shingle_words, fragments) < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and the counts must be positive"
        )
    return shingle_words, Fraction(threshold).limit_denominator(1_000_000), fragments


def _run_similarity_join(
    docs: DataFrame, shingle_words: int, threshold: Fraction, fragments: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's shingle set, the distinct candidate sets, and the links between those."""
    sets = build_shingle_sets(docs, shingle_words, threshold, fragments)
    distinct_sets = (
        sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("members"),
            *(
                F.first(column).alias(column)
                for column in ("size", "rank", "shared", "prefix")
            ),
        )
    )
    distinct_sets = materialise(distinct_sets)
    candidates = _build_candidate_groups(distinct_sets, threshold)
    links = _link_to_pivots(candidates, sets, threshold)
    links = links.union(
        _find_block_links(_assign_unresolved_blocks(candidates, links), sets, threshold)
    )
    return sets, distinct_sets.select("digest", "node", "first_id", "members"), links


def _find_links(docs: DataFrame, *settings) -> DataFrame:
    sets, distinct_sets, links = _run_similarity_join(docs, *settings)
    for endpoint, id_col in (("node", "doc_id"), ("pivot", "other_id")):
        links = lookup_join(
            links,
            distinct_sets.select("node", "first_id").toDF(endpoint, id_col),
            endpoint,
        )
    duplicates = lookup_join(
        sets.select("doc_id", "digest"), distinct_sets, "digest", "inner"
    )
    duplicates = duplicates.filter("doc_id != first_id").selectExpr(
        "doc_id", "first_id", "1d"
    )
    return links.select("doc_id", "other_id", "jaccard").union(duplicates)


def _find_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    fragments: int,
    count_links: bool,
) -> DataFrame:
    sets, distinct_sets, links = _run_similarity_join(
        docs, shingle_words, threshold, fragments
    )
    clusters = label_clusters(distinct_sets, links.drop("jaccard"))
    if count_links:
        clusters = clusters.join(
            _count_links(sets, distinct_sets, links, threshold), "node"
        )
    doc_sets = sets.select("doc_id", "text_key", "size", "digest")
    grouped = lookup_join(
        doc_sets.filter("digest IS NOT NULL"), clusters.drop("node"), "digest"
    )
    singletons = doc_sets.filter("digest IS NULL").selectExpr(
        "*", "doc_id cluster_id", "1 cluster_size"
    )
    return grouped.unionByName(singletons, allowMissingColumns=True).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "cluster_id AS component_id",
        "cluster_size AS component_size",
        *(["zeroifnull(n_links) AS n_links"] if count_links else []),
        "text_key",
    )


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    fragments: int = 8,
    count_links: bool = False,
) -> DataFrame:
    """Label each row with its connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``text_key``.

    Each document's full text, of any length, is ASCII lower-cased and split into distinct shingles
    of ``shingle_words`` words; a shorter text is one shingle. Two documents link if their Jaccard
    similarity is at least ``threshold``, and ``component_id`` is the smallest id in the component.
    Null and blank texts never link. Rows with null or duplicate ids are matched on their own
    texts; a component with only null ids has a null ``component_id``. Other columns are ignored,
    and empty input gives an empty result.

    ``count_links`` adds ``n_links``, the exact number of other rows that a row links to. Identical
    sets and close duplicates of one pivot are counted without comparison; every other set is
    compared with its whole component, block by block.
    """
    settings = _parse_settings(shingle_words, threshold, fragments)
    return materialise_job_result(
        docs.sparkSession, _find_groups, docs, *settings, count_links
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, fragments: int = 8
) -> DataFrame:
    """Return enough links to connect each group from ``find_similar_groups``.

    Each link has ``doc_id``, ``other_id`` and the exact ``jaccard`` similarity; together they show
    why two documents share a group. Identical sets link to the smallest id among them, which
    represents them in all other links.
    """
    settings = _parse_settings(shingle_words, threshold, fragments)
    return materialise_job_result(docs.sparkSession, _find_links, docs, *settings)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``find_similar_groups``.

    A repeated row is kept once. Distinct texts that share that id, or that belong to a group with
    only null ids, are all kept.
    """
    docs = ensure_file_backed(docs)
    groups = find_similar_groups(docs, shingle_words, threshold)
    return filter_docs_by_keys(docs, groups.filter("doc_id <=> component_id"))
