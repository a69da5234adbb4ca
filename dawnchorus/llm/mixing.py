"""Mix sources to target weights using capped water-filling and seeded document resampling."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dawnchorus.functions.values import typed_literal
from dawnchorus.llm.corpus import (
    ensure_file_backed,
    materialise,
    unused_column_name,
    word_count,
)
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.ordering import with_group_positions

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` to a table with one row per ``source`` and its ``source_size``."""

# Hash prefix bits used to bucket each source's draws, so that only one bucket needs sorting.
SLOT_BITS = 16


def _source_key() -> Column:
    """Encode the source as a non-null string key that sorts by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("~"))


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    weight_map = typed_literal(dict(weights), "map<string, double>")
    weight = F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default_weight))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_group_positions(
            sources.withColumn("in_order", _source_key()), [], ["in_order"]
        )
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        weight = F.get(typed_literal(list(weights), "array<double>"), weight_index)
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def allocate_targets(sources: DataFrame, epochs: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` size to each source, based on its ``source_size`` and ``weight``.

    A budget of ``epochs`` times the total size is allocated by weight. A source that would exceed
    ``max_epochs`` is clamped and its excess is redistributed, until none exceeds the cap. If all
    are clamped, the mix is smaller than requested. Null and negative weights count as 0. Each pass
    is one aggregation, so this scales to any number of sources.
    """
    size = F.col("source_size")
    weight = F.greatest("weight", F.lit(0.0))
    size_per_weight, prev_num_clamped = 0.0, -1
    while True:
        is_clamped = (weight > 0) & (weight * size_per_weight >= size * max_epochs)
        total_size, num_clamped, clamped_size, unclamped_weight = sources.agg(
            F.sum(size),
            F.count_if(is_clamped),
            F.sum(F.when(is_clamped, size).otherwise(0)),
            F.sum(F.when(~is_clamped, weight.cast("decimal(38, 18)"))),
        ).first()
        if not unclamped_weight or num_clamped <= prev_num_clamped:
            return sources.withColumn(
                "target", F.least(weight * size_per_weight, size * float(max_epochs))
            )
        size_per_weight = (epochs * total_size - max_epochs * clamped_size) / float(
            unclamped_weight
        )
        prev_num_clamped = num_clamped


def _find_first_overflow(
    sizes: DataFrame, wanted: DataFrame, order_col: str
) -> DataFrame:
    """Find each source's first ``order_col`` value whose cumulative size exceeds ``wanted``.

    The returned ``wanted`` column holds the budget remaining before that value.
    """
    join_keys = [column for column in wanted.columns if column != "wanted"]
    grouped = lookup_join(sizes, wanted, join_keys, "inner").groupBy(
        "key", "wanted", order_col
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy(order_col)
    ) - F.col("size")
    grouped = grouped.agg(F.sum("size").alias("size")).withColumn(
        "wanted", F.col("wanted") - preceding_size
    )
    return materialise(
        grouped.filter("0 <= wanted AND wanted < size").select(
            "key", order_col, "wanted"
        )
    )


def _plan_partial_epoch(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Select the draws (sampling hashes) that make up each source's partial epoch.

    The sample is every draw below ``cut``, all of which fit the budget, plus ``filler``, the
    remaining draw that best fills the gap.
    """
    bucketed = sizes.withColumn("slot", F.shiftright("draw", 64 - SLOT_BITS))
    cutoffs = _find_first_overflow(
        bucketed, _find_first_overflow(bucketed, wanted, "slot"), "draw"
    )
    candidates = lookup_join(
        sizes, cutoffs.toDF("key", "cut", "gap"), "key", "inner"
    ).filter("draw >= cut")
    size_error = F.abs(F.col("size") - F.col("gap"))
    filler = F.min(F.when(size_error < F.col("gap"), F.struct(size_error, "draw")))[
        "draw"
    ]
    return candidates.groupBy("key", "cut").agg(filler.alias("filler"))


def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    epochs: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add ``copies`` (the row's repeat count in the mix), ``source_size`` and ``target``.

    ``size`` defaults to the word count of the full ``text``; null counts as 0. Each source's
    target (see ``allocate_targets``) is met with full epochs of its documents plus a seeded sample
    for the remainder, accurate to within half a document. The sample depends only on ``seed`` and
    the ids, so it is deterministic regardless of partitioning.

    Null is treated as a regular source, and sources with no words get no copies. Duplicate rows
    each count; within a source, rows with equal or null ids are sampled together. Existing columns
    with the three output names are overwritten and all others are preserved. Empty input gives
    empty output.
    """
    size = word_count(F.col("text")) if size is None else F.greatest(size, F.lit(0))
    return _plan_materialised_mix(
        ensure_file_backed(docs), weigh, epochs, max_epochs, seed, size
    )


def _plan_materialised_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    epochs: float,
    max_epochs: float,
    seed: int,
    size: Column,
) -> DataFrame:
    """Implement ``plan_mix`` for input that is cheap to rescan."""
    if min(epochs, max_epochs) < 0:
        raise ValueError("Epochs cannot be negative")
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    sizes = docs.groupBy(
        "source", _source_key().alias("key"), sample_hash.alias("draw")
    )
    sizes = materialise(sizes.agg(F.sum(size).alias("size")))
    sources = materialise(
        sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    )
    targets = allocate_targets(
        materialise(weigh(sources)), epochs, max_epochs
    ).selectExpr(
        "key",
        "source_size",
        "target",
        "nvl(floor(try_divide(target, source_size)), 0) AS whole",
    )
    remainders = targets.selectExpr(
        "key", "target - whole * source_size AS wanted"
    ).filter("wanted > 0")
    plans = targets.join(
        _plan_partial_epoch(sizes.drop("source"), remainders), "key", "left"
    )

    key_col = unused_column_name(docs, "source_key")
    plan_col = unused_column_name(docs, "source_plan")
    plans = materialise(plans.select("key", F.struct("*")).toDF(key_col, plan_col))
    plan = F.col(plan_col)
    is_sampled = F.coalesce(
        (sample_hash < plan.cut) | (sample_hash == plan.filler), F.lit(False)
    )
    copies = plan.whole + is_sampled.cast("int")
    new_columns = {
        "copies": copies,
        "source_size": plan.source_size,
        "target": plan.target,
    }
    planned = lookup_join(
        docs.withColumn(key_col, _source_key()), plans, key_col, spread_by="doc_id"
    )
    return planned.withColumns(new_columns).drop(key_col, plan_col)


def mix_sources(
    docs: DataFrame,
    weigh: WeightFunction,
    epochs: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Emit each row, unchanged, the number of times given by ``plan_mix``."""
    wrapped = ensure_file_backed(docs).select(
        "doc_id", "source", F.struct("*").alias("row")
    )
    planned = _plan_materialised_mix(
        wrapped, weigh, epochs, max_epochs, seed, word_count(F.col("row.text"))
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return planned.select("row", repeats).select("row.*")
