"""Sort-based exact deduplication of texts, using only DataFrame functions.

The normalised texts are range-partitioned on sampled boundaries. Spark's external sort makes
duplicates adjacent, and each text is compared in full with the previous one. A large duplicate
group may span several ranges, so runs at range boundaries are compared in full again and merged.
"""

import string
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dawnchorus.functions.values import typed_literal
from dawnchorus.llm.corpus import (
    ensure_file_backed,
    filter_docs_by_keys,
    select_keyed_texts,
    materialise,
)
from dawnchorus.operators.sizing import shuffle_partitions

Normaliser = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 16
_MAX_SAMPLES = 1_000_000
# A range key is a hex string: the text's prefix, its SHA-256, then a salt to spread duplicates.
_PREFIX_BYTES = 16
_CONTENT_DIGITS = 2 * _PREFIX_BYTES + 64


def fold_ascii_case(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _with_range_keys(texts: DataFrame, normalise: Normaliser) -> DataFrame:
    """Normalise texts and add a short ``range_key``, so samples of long documents stay small."""
    content = normalise(F.coalesce("text", F.lit(""))).cast("binary")
    prefix = F.rpad(
        F.hex(F.substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"
    )
    salt = F.hex(F.xxhash64("doc_id", F.spark_partition_id()))
    return (
        texts.select("doc_id", "text_key", content.alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("range_key", F.concat(prefix, "text_sha256", salt))
    )


def _sample_range_bounds(texts: DataFrame, normalise: Normaliser) -> list[str]:
    """Sample boundary keys for evenly sized ranges. They affect partitioning, not the result."""
    num_ranges = _RANGES_PER_TASK * shuffle_partitions(texts.sparkSession)
    sample_size = min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sample = texts.sample(
        fraction=min(1.0, sample_size / max(texts.count(), 1)), seed=0
    )
    sampled_rows = _with_range_keys(sample, normalise).select("range_key").collect()
    keys = sorted(row.range_key for row in sampled_rows)
    step = max(1, len(keys) // num_ranges)
    return keys[step::step]


def _assign_ranges(keyed: DataFrame, range_bounds: list[str]) -> DataFrame:
    """Add each row's ``range``, and set ``at_seam`` if its duplicates may span other ranges."""
    bounds = typed_literal(range_bounds, "array<string>")
    key = F.col("range_key")
    step_sizes = [1 << bit for bit in range(len(range_bounds).bit_length(), -1, -1)]

    def bisect_step(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= key, index + step).otherwise(
            index
        )

    ranged = keyed.withColumn(
        "range", F.aggregate(F.lit(step_sizes), F.lit(0), bisect_step)
    )
    content_key = F.substring(key, 1, _CONTENT_DIGITS)
    at_lower, at_upper = (
        F.get(bounds, F.col("range") - offset).startswith(content_key)
        for offset in (1, 0)
    )
    return ranged.withColumn("at_seam", at_lower | at_upper).drop("range_key")


def _label_duplicate_runs(ranged: DataFrame, keep_order: Column) -> DataFrame:
    """Sort each range and number its runs of identical texts.

    ``content`` is retained only for the first row of each run at a range boundary.
    """
    range_window = Window.partitionBy("range").orderBy("content", keep_order)
    is_head = ~F.col("content").eqNullSafe(F.lag("content").over(range_window))
    ranked = ranged.withColumns(
        {"is_head": is_head, "place": F.row_number().over(range_window)}
    )
    boundary_content = F.when(F.col("is_head") & F.col("at_seam"), F.col("content"))
    pruned = ranked.withColumn("content", boundary_content).drop("at_seam")
    cumulative_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    return pruned.withColumn(
        "run", F.count_if("is_head").over(cumulative_window)
    ).withColumns(
        {
            "run_id": F.min_by("doc_id", "place").over(run_window),
            "run_size": F.count("*").over(run_window),
        }
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser = fold_ascii_case,
) -> DataFrame:
    """Label each row with its group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_key``.

    Rows are duplicates if their full texts, of any length, are equal after ``normalise``; null is
    treated as empty. Exactly one row per group is marked ``kept``: the one with the smallest or
    largest id, even if that row is repeated. Null ids sort last under either policy. Other columns
    are ignored, and empty input gives an empty result.
    """
    keep_order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep](
        "doc_id"
    )
    texts = select_keyed_texts(ensure_file_backed(docs.select("doc_id", "text")))
    ranged = _assign_ranges(
        _with_range_keys(texts, normalise), _sample_range_bounds(texts, normalise)
    )
    runs = materialise(_label_duplicate_runs(ranged, keep_order))

    group_window = Window.partitionBy("content")
    ordered_window = group_window.orderBy(keep_order, "range")
    boundary_runs = runs.filter("content IS NOT NULL").select(
        "range",
        "run",
        F.first("doc_id").over(ordered_window).alias("group_id"),
        F.sum("run_size").over(group_window).alias("group_size"),
        (F.row_number().over(ordered_window) == 1).alias("leads"),
    )
    # Safe to broadcast: each range has at most two boundary runs.
    return runs.join(F.broadcast(boundary_runs), ["range", "run"], "left").select(
        "doc_id",
        F.coalesce("group_id", "run_id").alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("is_head") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
        "text_key",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser = fold_ascii_case,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks ``kept``, with all columns unchanged."""
    docs = ensure_file_backed(docs)
    return filter_docs_by_keys(
        docs, find_exact_duplicates(docs, keep, normalise).filter("kept")
    )
