"""Skew-aware joins for large tables where one key, such as a bulk import, may dominate."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.functions.values import typed_literal
from dawnchorus.operators.sizing import (
    fits_broadcast,
    shuffle_partitions,
    stage_if_large,
)

HOT_KEY_ROWS = 20_000
# A key that is not among the 1,000 largest holds under 0.1% of the rows and joins unsalted.
_MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_SALTS_PER_TASK = 4


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to the smaller table ``lookup``.

    The result equals ``df.join(lookup, on, how)`` for left, inner, semi and anti joins.
    ``lookup`` is broadcast only if its files are within the session's broadcast threshold; if it
    is derived from larger files, it is staged first to measure its size. Above the threshold both
    sides are shuffled, and hot keys are salted across all tasks, using the hash of ``spread_by``
    if given. Pass ``origin`` to detect hot keys in the source of ``df`` when that is cheaper to
    read than ``df`` itself.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup = stage_if_large(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_keys, how)
    return salted_join(df, lookup, join_keys, how, spread_by, origin)


def unique_key_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Join like ``lookup_join`` without salting, for a ``df`` whose join keys are nearly unique."""
    lookup = stage_if_large(lookup)
    return df.join(F.broadcast(lookup) if fits_broadcast(lookup) else lookup, on, how)


def cross_join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Cross join rows with labels, such as species, for tables that must include zero counts.

    Rows are hashed into buckets and labels are replicated to each, so neither side need be small.
    """
    num_buckets = shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn("_share", F.pmod(F.hash(*df.columns), F.lit(num_buckets)))
    replicated = labels.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return bucketed.join(replicated, "_share").drop("_share")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    how: str,
    spread_by: str | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``df`` and replicating only their lookup rows."""
    hot_keys = (
        {}
        if df.isStreaming
        else _salts_of_hot_keys(df if origin is None else origin, join_keys)
    )
    if not hot_keys:
        return df.join(lookup, join_keys, how)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in join_keys)
    )
    salt_counts = F.map_from_arrays(
        typed_literal(list(hot_keys), "array<bigint>"),
        typed_literal(list(hot_keys.values()), "array<int>"),
    )
    num_salts = F.when(
        key_hash.isin(list(hot_keys)), F.element_at(salt_counts, key_hash)
    ).otherwise(1)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        _with_salt(df, num_salts, spread_by)
        .join(replicated, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _with_salt(df: DataFrame, num_salts: Column, spread_by: str | None) -> DataFrame:
    """Add ``_salt``, uniformly distributed below ``num_salts`` and stable across task retries."""
    hash_columns = [name for name in (spread_by, "seq", "id") if name in df.columns]
    if hash_columns:
        salt_source = F.xxhash64(F.spark_partition_id(), *hash_columns)
    else:
        # Rows without an id may be duplicates, which hash alike. Sort and number them instead.
        df, salt_source = (
            df.sortWithinPartitions(*df.columns),
            F.monotonically_increasing_id(),
        )
    return df.withColumn("_salt", F.pmod(salt_source, num_salts).cast("int"))


@dataclass(frozen=True)
class _PlanKey:
    """Cache key that compares DataFrames by the hash of their query plan."""

    digest: int
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _fetch_once(plan: _PlanKey) -> dict:
    return dict(plan.rows.collect())


def _salts_of_hot_keys(df: DataFrame, join_keys: list[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salts.

    Hot keys are sampled once per table and join key; this affects the shuffle, not the result.
    A fixed salt budget is split in proportion to key size, which bounds lookup row replication.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    sample = df.select(F.xxhash64(*join_keys).alias("key")).sample(
        fraction=fraction, seed=0
    )
    hot_keys = (
        sample.groupBy("key").count().filter(F.col("count") >= HOT_KEY_ROWS * fraction)
    )
    top_keys = hot_keys.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS)
    key_counts = _fetch_once(_PlanKey(top_keys.semanticHash(), top_keys))
    salt_budget = _SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    total = sum(key_counts.values())
    return {
        key: math.ceil(salt_budget * count / total) for key, count in key_counts.items()
    }
