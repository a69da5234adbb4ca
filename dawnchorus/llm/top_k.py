"""Exact top-k inner product search with term-at-a-time scoring.

Candidates are scanned from their files while queries are broadcast in blocks of bounded size.
Each task builds an inverted index over its candidates, one shard at a time. The weighted postings
of each query term are accumulated into a dense score array, and partition selection picks the top
k. Each task keeps a running top-k list per query, and a final step merges the lists across tasks.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dawnchorus.llm.corpus import materialise
from dawnchorus.llm.words import indices_within_groups, run_bounds
from dawnchorus.sources.scratch import scratch_folder

# Total number of vector entries per candidate shard and per query block.
SHARD_ENTRIES = 200_000
BLOCK_ENTRIES = 2_000_000
_INT64_INFO = np.iinfo(np.int64)


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each ``embedding`` to a sparse vector of the ``terms`` where floor(scale * x) != 0.

    Null vectors and vectors with a null or non-finite component are dropped. ``weights`` are
    clamped to the int64 range.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    dense_vectors = embeddings.filter(is_finite).select(
        "vec_id", quantised.alias("whole")
    )
    terms = F.array_compact(F.transform("whole", lambda x, term: F.when(x != 0, term)))
    weights = F.filter("whole", lambda x: x != 0)
    return dense_vectors.select(
        "vec_id", terms.alias("terms"), weights.alias("weights")
    )


class _InvertedIndex:
    """Maps each term in a shard to the rows that contain it and their weights."""

    def __init__(self, shard: pa.Table):
        terms = pc.list_flatten(shard["terms"]).to_numpy()
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        rows = pc.list_parent_indices(shard["terms"]).to_numpy()[order]
        weights = pc.list_flatten(shard["weights"]).to_numpy()[order]
        self._size = len(shard)
        self._bounds = run_bounds(terms)
        self._terms = terms[self._bounds[:-1]]
        self._rows = rows
        self._weights = weights
        self._heaviest_row = np.bincount(rows, np.abs(weights.astype(float))).max(
            initial=0
        )

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the inner product of one query with every row."""
        may_overflow = (
            np.abs(weights.astype(float)).sum() * self._heaviest_row >= 2.0**62
        )
        scores = np.zeros(self._size, object if may_overflow else np.int64)
        starts = self._bounds[self._terms.searchsorted(terms, "left")]
        stops = self._bounds[self._terms.searchsorted(terms, "right")]
        for start, stop, weight in zip(
            starts.tolist(), stops.tolist(), weights.tolist()
        ):
            postings = self._weights[start:stop].astype(scores.dtype, copy=False)
            np.add.at(scores, self._rows[start:stop], postings * weight)
        return scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    above_cutoff = np.flatnonzero(scores > cutoff)
    return np.append(
        above_cutoff, np.flatnonzero(scores == cutoff)[: k - len(above_cutoff)]
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own: bool
) -> np.ndarray:
    """Return each query's top k in a shard as three rows: query ids, candidate ids and scores."""
    shard = shard.sort_by("vec_id")
    results = [np.empty((3, 0), np.int64)]
    candidate_ids = shard["vec_id"].to_numpy()
    index = _InvertedIndex(shard)
    query_ids = queries["vec_id"].to_pylist()
    for query_id, terms, weights in zip(
        query_ids, queries["terms"], queries["weights"]
    ):
        scores = index.scores(terms.values.to_numpy(), weights.values.to_numpy())
        eligible_rows = np.flatnonzero((candidate_ids != query_id) | (not skip_own))
        top_rows = eligible_rows[_top_k_indices(scores[eligible_rows], k)]
        results.append(
            np.stack(
                [
                    np.full(len(top_rows), query_id),
                    candidate_ids[top_rows],
                    scores[top_rows],
                ]
            )
        )
    return np.hstack(results)


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        cumulative_entries = np.cumsum(
            pc.list_value_length(batch["terms"]).to_numpy() + 1
        )
        for start, stop in pairwise(run_bounds(cumulative_entries // SHARD_ENTRIES)):
            yield pa.Table.from_batches([batch.slice(start, stop - start)])


def _search_block(
    queries: Broadcast, candidates: DataFrame, k: int, skip_own: bool
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_matches = np.empty((3, 0), np.int64)
        for shard in _iter_shards(batches):
            top_matches = np.hstack(
                [top_matches, _search_shard(queries.value, shard, k, skip_own)]
            )
            top_matches = top_matches[
                :, np.lexsort((top_matches[1], ~top_matches[2], top_matches[0]))
            ]
            top_matches = top_matches[
                :, indices_within_groups(np.diff(run_bounds(top_matches[0]))) < k
            ]
        yield pa.record_batch(list(top_matches), ["query_id", "vec_id", "score"])

    matches = candidates.mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _deduplicate_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors, deduplicate by id and materialise the result to files."""
    terms, weights = (
        F.col(name).cast("array<bigint>") for name in ("terms", "weights")
    )
    has_no_nulls = F.forall(F.concat(terms, weights), lambda x: x.isNotNull())
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & has_no_nulls & (F.size(terms) == F.size(weights))
    )
    min_vector = F.min(F.struct(terms.alias("terms"), weights.alias("weights"))).alias(
        "vector"
    )
    deduplicated = valid_vectors.groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    ).agg(min_vector)
    return materialise(deduplicated.select("vec_id", "vector.*"))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own: bool = True
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to k best matches per query.

    Both inputs need a ``vec_id`` and equal-length integer arrays ``terms`` and ``weights``. Missing
    terms have weight 0, so vectors may be empty or differ in length. Scores are exact, clamped to
    the int64 range, and ties are broken by smallest id. ``skip_own`` excludes the query's own id.
    Rows with any null in these columns are dropped, and duplicate ids keep only the first row
    ordered by terms and weights. Other columns are ignored. If either input is empty, so is the
    result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    queries = _deduplicate_valid_vectors(queries)
    candidates = _deduplicate_valid_vectors(candidates)
    num_blocks = math.ceil(
        (queries.agg(F.sum(F.size("terms") + 1)).first()[0] or 1) / BLOCK_ENTRIES
    )
    folder = scratch_folder(spark)
    block_col = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    for block_id in range(num_blocks):
        broadcast_queries = spark.sparkContext.broadcast(
            queries.filter(block_col == block_id).toArrow()
        )
        matches = materialise(
            _search_block(broadcast_queries, candidates, k, skip_own),
            f"{folder}/{block_id}",
        )
        broadcast_queries.destroy()
    return spark.read.schema(matches.schema).parquet(folder, recursiveFileLookup=True)
