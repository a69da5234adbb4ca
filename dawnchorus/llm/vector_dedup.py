"""Find near-duplicate embeddings by cosine similarity and group them into connected components.

Identical vectors are deduplicated into one node. Nodes are bucketed in several LSH tables (see
``sign_hashing``), shuffling only their signatures. Vectors are then joined back for the nodes that
have a candidate, and each candidate pair is verified by exact cosine similarity. Tasks emit link
counts and a spanning forest instead of pairs, and a connected components step merges the forests.

A dense cluster of near-duplicates would need quadratically many comparisons in its buckets. All
vectors in its core (see ``vector_crowds``) are known to match, so their links are counted without
comparing them. Large buckets are split into blocks and processed as *block pairs*, skipping pairs
whose blocks belong to the same core.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dawnchorus.llm.corpus import (
    ensure_file_backed,
    materialise,
    materialise_job_result,
)
from dawnchorus.llm.sign_hashing import (
    SIGNATURE_COLUMNS,
    SIGNATURE_SCHEMA,
    LshTables,
    build_lsh_tables,
    assign_lsh_buckets,
    compute_signatures,
)
from dawnchorus.llm.vector_crowds import (
    NO_CORE,
    find_large_clusters,
    sample_nodes,
    assign_small_clusters,
)
from dawnchorus.llm.vectors import (
    group_by_dimension,
    cosine_similarities,
    is_finite,
    rescale_vectors,
)
from dawnchorus.operators.components import label_clusters, find_component_roots
from dawnchorus.operators.joins import lookup_join, unique_key_join
from dawnchorus.operators.sizing import shuffle_partitions

# Target bucket size. LSH tables use enough hash bits to reach it, and at least _MIN_BITS.
BUCKET_ROWS = 512
_MIN_BITS = 8
# Larger buckets are split into blocks of this size.
BLOCK_ROWS = 1_024
# Number of LSH tables with shuffle files on disk at once, and a task's approximate batch size.
TABLES_PER_PASS = 12
_BATCH_BYTES = 16 << 20

_BLOCK_PAIR_KEYS = ["table", "bucket", "low", "high"]
_ASSIGNMENT_COLUMNS = [*_BLOCK_PAIR_KEYS, "is_high", "node"]
_ASSIGNMENT_BYTES = 100


def _vector_digest() -> Column:
    """Return a 128-bit hash of the ``embedding`` column."""
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "embedding")), 16, "0")
        for salt in range(2)
    )
    return F.unhex(F.concat(*hashes)).alias("digest")


def _build_nodes(
    valid_vectors: DataFrame, rows: int, threshold: float, seed: int
) -> DataFrame:
    """Build one ``node`` per distinct vector, with its ``copies`` count, ``core`` and signature."""
    large_clusters = find_large_clusters(valid_vectors, rows / BLOCK_ROWS, threshold)

    def add_core_and_signature(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, vectors in group_by_dimension(batch["embedding"]):
                extra_columns = [
                    large_clusters.cores(vectors),
                    *compute_signatures(vectors, seed).T,
                ]
                names = [*batch.column_names, "core", *SIGNATURE_COLUMNS]
                yield pa.record_batch(
                    [*batch.take(indices).columns, *extra_columns], names
                )

    distinct = valid_vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    extra_fields = StructType.fromDDL(f"core bigint, {SIGNATURE_SCHEMA}")
    with_signatures = distinct.mapInArrow(
        add_core_and_signature, StructType([*distinct.schema, *extra_fields])
    )
    nodes = with_signatures.withColumn("node", F.monotonically_increasing_id())
    return materialise(
        nodes.select("*", _vector_digest(), F.size("embedding").alias("length"))
    )


def _assign_block_pairs(
    nodes: DataFrame, tables: LshTables, table_ids: tuple[int, ...]
) -> DataFrame:
    """Assign each node to every block pair that includes its block. Small buckets have one pair."""
    sample, stride = sample_nodes(nodes, BLOCK_ROWS)
    by_core = assign_lsh_buckets(sample, tables, table_ids, "core").groupBy(
        "bucket", "core"
    )
    by_core = by_core.agg((F.count("*") * stride / BLOCK_ROWS).alias("blocks"))
    main_core = F.max(F.when(F.col("core") != NO_CORE, F.struct("blocks", "core")))
    remaining_blocks = F.sum("blocks") - F.zeroifnull(main_core["blocks"])
    bucket_stats = by_core.groupBy("bucket").agg(
        main_core["core"].alias("main_core"),
        F.ceil(F.zeroifnull(main_core["blocks"])).alias("core_blocks"),
        F.greatest(F.ceil(remaining_blocks), F.lit(1)).alias("other_blocks"),
        (F.sum("blocks") > 1).alias("is_large"),
    )
    node_buckets = assign_lsh_buckets(nodes, tables, table_ids, "node", "core")
    with_stats = lookup_join(
        node_buckets, bucket_stats.filter("is_large"), "bucket", spread_by="node"
    )
    other_blocks = F.coalesce("other_blocks", F.lit(1))
    core_blocks = F.zeroifnull("core_blocks")
    in_main_core = F.col("core") == F.col("main_core")
    node_hash = F.xxhash64("node")
    block = F.when(
        in_main_core, other_blocks + F.pmod(node_hash, core_blocks)
    ).otherwise(F.pmod(node_hash, other_blocks))
    partner_blocks = F.sequence(
        F.lit(0), other_blocks - 1 + F.when(in_main_core, 0).otherwise(core_blocks)
    )
    return with_stats.select(
        "*", block.alias("block"), F.explode(partner_blocks).alias("partner")
    ).selectExpr(
        "table",
        "bucket",
        "int(least(block, partner)) AS low",
        "int(greatest(block, partner)) AS high",
        "block > partner AS is_high",
        "node",
        "core",
        *SIGNATURE_COLUMNS,
    )


def _iter_candidate_pairs(
    batch: pa.Table, tables: LshTables
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(left, right, pairs)`` for each block pair that has candidates.

    ``left`` and ``right`` are the row indices of the two blocks, and ``pairs`` indexes into them.
    """
    keys = np.stack([batch[name].to_numpy() for name in (*_BLOCK_PAIR_KEYS, "is_high")])
    order = np.lexsort(keys[::-1])
    boundaries = (
        np.flatnonzero((keys[:-1, order[1:]] != keys[:-1, order[:-1]]).any(axis=0)) + 1
    )
    signatures = np.stack([batch[name] for name in SIGNATURE_COLUMNS], axis=1)
    cores = batch["core"].to_numpy()
    for start, stop in pairwise([0, *boundaries, len(batch)]):
        rows = order[start:stop]
        (table_id, _, low, high, _), is_high = keys[:, rows[0]], keys[-1, rows] > 0
        left, right = (rows, rows) if low == high else (rows[~is_high], rows[is_high])
        pair_mask = (cores[left, None] != cores[right]) | (cores[right] == NO_CORE)
        if low == high:
            pair_mask &= left[:, None] < right
        if (
            pairs := tables.candidates(
                table_id, signatures[left], signatures[right], pair_mask
            )
        ).size:
            yield left, right, pairs


def _by_lot(
    seats: DataFrame, size: int, work: Callable, schema: StructType | str
) -> DataFrame:
    """Hash-partition assignments into batches by block pair and apply ``work`` to each batch.

    ``seats`` holds the block pair assignments, and ``size`` is their estimated total size in bytes.
    """
    num_batches = max(
        4 * shuffle_partitions(seats.sparkSession), math.ceil(size / _BATCH_BYTES)
    )
    with_batch_id = seats.withColumn(
        "lot", F.pmod(F.xxhash64(*_BLOCK_PAIR_KEYS), F.lit(num_batches))
    )
    return materialise(with_batch_id.groupBy("lot").applyInArrow(work, schema))


def _screen(nodes: DataFrame, count: int, tables: LshTables) -> DataFrame:
    """Return the block pair assignments in which the node has at least one candidate match."""

    def filter_candidates(batch: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(batch), bool)
        for left, right, pairs in _iter_candidate_pairs(batch, tables):
            has_candidate[left[pairs[0]]] = has_candidate[right[pairs[1]]] = True
        return batch.select(_ASSIGNMENT_COLUMNS).filter(has_candidate)

    results = []
    for table_ids in batched(range(len(tables.masks)), TABLES_PER_PASS):
        assignments = _assign_block_pairs(nodes, tables, table_ids)
        total_bytes = count * len(table_ids) * _ASSIGNMENT_BYTES
        results.append(
            _by_lot(
                assignments,
                total_bytes,
                filter_candidates,
                assignments.select(*_ASSIGNMENT_COLUMNS).schema,
            )
        )
    return reduce(DataFrame.union, results)


def _verify(
    nodes: DataFrame, seats: DataFrame, tables: LshTables, threshold: float
) -> DataFrame:
    """Verify the candidates in the block pair assignments ``seats`` by exact cosine similarity.

    Return one row per linked ``node`` and block pair, with its link count (``links``) and the root
    of its component within that block pair (``leader``).
    """

    def verify_batch(batch: pa.Table) -> pa.Table:
        vectors = batch["embedding"].combine_chunks()
        results = [np.empty((3, 0), np.int64)]
        node_ids = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        for left, right, pairs in _iter_candidate_pairs(batch, tables):
            similarities = cosine_similarities(
                rescale_vectors(vectors.take(left)),
                rescale_vectors(vectors.take(right)),
            )
            pairs = pairs[:, similarities[*pairs] >= threshold]
            rows = np.union1d(left, right)
            edges = np.stack(
                [rows.searchsorted(left)[pairs[0]], rows.searchsorted(right)[pairs[1]]]
            )
            link_counts = np.zeros(len(rows), np.int64)
            np.add.at(link_counts, edges.ravel(), copies[rows][edges[::-1]].ravel())
            roots = rows[find_component_roots(len(rows), edges)]
            results.append(
                np.stack([node_ids[rows], node_ids[roots], link_counts])[
                    :, link_counts > 0
                ]
            )
        return pa.table(list(np.hstack(results)), ["node", "leader", "links"])

    with_lengths = unique_key_join(
        nodes.select("node", "length"), seats, "node", "inner"
    )
    total_bytes = (
        with_lengths.agg(
            F.sum(8 * F.col("length").cast("bigint") + _ASSIGNMENT_BYTES)
        ).first()[0]
        or 0
    )
    vectors = nodes.select("node", "embedding", "copies", "core", *SIGNATURE_COLUMNS)
    with_vectors = unique_key_join(vectors, seats, "node", "inner")
    return _by_lot(
        with_vectors,
        total_bytes,
        verify_batch,
        "node bigint, leader bigint, links bigint",
    )


def _group_linked_vectors(nodes: DataFrame, verified: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``cluster_id`` for each ``digest`` with at least one link."""
    cores = nodes.filter(F.col("core") != NO_CORE).groupBy("core")
    cores = cores.agg(F.min("node").alias("leader"), F.sum("copies").alias("core_size"))
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    with_cores = lookup_join(nodes, cores, "core", spread_by="node")
    with_counts = unique_key_join(with_cores, link_counts, "node", "left")
    n_links = "coalesce(core_size, copies) - 1 + zeroifnull(links) AS n_links"
    linked = with_counts.selectExpr(
        "node", "digest", "leader", "first_id", "copies AS members", n_links
    )
    linked = materialise(linked.filter("n_links > 0"))
    edges = verified.select("node", "leader").union(linked.select("node", "leader"))
    return label_clusters(linked, edges).select("digest", "n_links", "cluster_id")


def _label_near_duplicates(
    rows: DataFrame, threshold: float, miss_chance: float, seed: int
) -> DataFrame:
    """Return the ``find_near_duplicate_vectors`` columns, followed by any extra input columns."""
    if not (0 < threshold <= 1 and 0 < miss_chance < 1):
        raise ValueError("Give a threshold in (0, 1] and a miss_chance in (0, 1)")
    is_valid = is_finite() & F.exists("embedding", lambda x: x != 0)
    nodes = _build_nodes(rows.filter(is_valid), rows.count(), threshold, seed)
    num_nodes = nodes.count()
    num_bits = max(_MIN_BITS, (num_nodes // BUCKET_ROWS).bit_length())
    tables = build_lsh_tables(num_bits, threshold, miss_chance, seed)
    nodes = assign_small_clusters(nodes, tables, BLOCK_ROWS, threshold, seed)
    components = _group_linked_vectors(
        nodes, _verify(nodes, _screen(nodes, num_nodes, tables), tables, threshold)
    )
    extra_columns = rows.drop("vec_id", "embedding").columns
    with_digest = rows.select(
        "vec_id", *extra_columns, F.when(is_valid, _vector_digest()).alias("digest")
    )
    return lookup_join(
        with_digest, components, "digest", spread_by="vec_id"
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(cluster_id, vec_id) AS component_id",
        "vec_id <=> coalesce(cluster_id, vec_id) AS kept",
        *extra_columns,
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_chance: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` values is
    at least ``threshold``. There are no false positives. A pair exactly at the threshold is missed
    with probability at most ``miss_chance`` regardless of input size, and more similar pairs far
    less often. ``n_links`` counts a row's direct links. The smallest id in each connected component
    is its ``component_id``, and is marked as ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never
    linked. Other vectors link only to those of the same dimension. Duplicate rows link to each
    other and get the same result. A row with a null id links normally, but is kept only if every
    id in its component is null. Other columns are ignored, and empty input gives empty output.
    """
    rows = ensure_file_backed(embeddings.select("vec_id", "embedding"))
    return materialise_job_result(
        rows.sparkSession, _label_near_duplicates, rows, threshold, miss_chance, seed
    )


def drop_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_chance: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_vectors`` keeps, with all columns unchanged.

    Rows are identified by both id and vector, so null or reused ids do not drop unrelated rows.
    Unlinked rows are retained, as are all exact duplicates of a kept row.
    """
    rows = ensure_file_backed(embeddings).select(
        "vec_id", "embedding", F.struct("*").alias("whole")
    )

    def deduplicate() -> DataFrame:
        return (
            _label_near_duplicates(rows, threshold, miss_chance, seed)
            .filter("kept")
            .select("whole.*")
        )

    return materialise_job_result(rows.sparkSession, deduplicate)
