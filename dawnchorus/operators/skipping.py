"""Look up rows of a large table by key, using data skipping to minimize reads and shuffles.

Two prefilters run before the exact join, and both allow false positives. The keys, or key ranges
if there are many, are pushed down to the Parquet scan, which skips row groups using statistics
and Bloom filters. When the keys are too large to broadcast, a Bloom filter built from them also
drops non-matching rows before the shuffle.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.sizing import collect_if_small, fits_broadcast, stage_if_large
from dawnchorus.sources.storage import input_bytes, is_plain_scan

# Above this many keys, false positives would cause many row groups to be read anyway.
MOST_PUSHED_KEYS = 1_000
# Larger key sets are pushed down as _RANGES ranges, split at the widest gaps among _CELLS buckets.
_RANGES, _CELLS = 32, 1_024
# Scanning a single file below this size is faster than collecting the keys to filter it.
_MIN_SKIPPING_BYTES = 1 << 20
# The Bloom filter sets a few bits of one word per key. It is capped at 32 MB, or 16 million
# keys; beyond that, only the false positive rate grows.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
_MOST_WORDS = 1 << 22


def _to_sql_literal(value: Column | str, kind: str) -> Column:
    """Format a string or integer as a SQL literal. Strings are hex-encoded to avoid escaping."""
    if kind == "string":
        return F.format_string("string(X'%s')", F.hex(value))
    return F.format_string("%dL", value)


def _build_range_predicate(keys: DataFrame, name: str, kind: str) -> str:
    """Build a predicate that covers all values of a key column with a small number of ranges."""
    if kind == "string":
        low, high = keys.agg(
            _to_sql_literal(F.min(name), kind), _to_sql_literal(F.max(name), kind)
        ).first()
        return f"{name} BETWEEN {low} AND {high}"
    bounds = keys.agg(
        F.struct(F.min(name).alias("low"), F.max(name).alias("high"))
    ).scalar()
    bucket = F.width_bucket(name, bounds["low"], bounds["high"], F.lit(_CELLS)).alias(
        "cell"
    )
    buckets = (
        keys.select(name, bucket)
        .groupBy("cell")
        .agg(F.min(name), F.max(name))
        .drop("cell")
    )
    lows, highs = zip(*sorted(buckets.collect()))
    splits_by_gap = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    ranges = pairwise([0, *sorted(splits_by_gap[: _RANGES - 1]), len(lows)])
    return " OR ".join(
        f"{name} BETWEEN {lows[start]}L AND {highs[end - 1]}L" for start, end in ranges
    )


def _collect_key_literals(keys: DataFrame) -> list[Row] | None:
    """Collect distinct keys as SQL literals, or return None if there are too many to push down.

    For a large key table, the first rows usually exceed the limit already, which avoids a shuffle.
    """
    literals = [_to_sql_literal(name, dtype) for name, dtype in keys.dtypes]
    if not fits_broadcast(keys) and is_plain_scan(keys, filtered=True):
        if (
            len(set(keys.select(*literals).take(2 * MOST_PUSHED_KEYS)))
            > MOST_PUSHED_KEYS
        ):
            return None
    return collect_if_small(keys.distinct().select(*literals), MOST_PUSHED_KEYS)


def push_down_key_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a pushdown predicate to ``df`` that retains at least all rows matching ``keys``.

    The columns of ``keys`` must be strings or integers, with the same names as in ``df``.
    """
    if input_bytes(df) < _MIN_SKIPPING_BYTES and len(df.inputFiles()) <= 1:
        return df
    keys = keys.dropna()
    literals = _collect_key_literals(keys)
    if literals is None:
        predicates = [
            _build_range_predicate(keys, name, dtype) for name, dtype in keys.dtypes
        ]
    else:
        by_column = zip(keys.columns, zip(*literals))
        predicates = [
            f"{name} IN ({', '.join(sorted(set(values)))})"
            for name, values in by_column
        ]
    return df.filter(
        " AND ".join(f"({predicate})" for predicate in predicates) or "false"
    )


def might_contain_key(df: DataFrame, keys: DataFrame) -> Column:
    """Build a Bloom filter predicate for rows matching ``keys``, with about 0.5% false positives."""
    dtypes = dict(df.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({name} AS {dtypes[name]})' for name in keys.columns)})"
    words = np.zeros(min(keys.count() // _KEYS_PER_WORD + 1, _MOST_WORDS), np.int64)
    word_index = F.expr(f"int(({key_hash} >>> {6 * _BITS_PER_KEY}) % {len(words)})")
    bits = (f"(1L << int(({key_hash} >>> {6 * i}) & 63))" for i in range(_BITS_PER_KEY))
    mask = F.expr(" | ".join(bits))
    indices, masks = keys.groupBy(word_index).agg(F.bit_or(mask)).toArrow()
    words[indices.to_numpy()] = masks.to_numpy()
    arrow_table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    bloom_filter = df.sparkSession.createDataFrame(arrow_table).scalar()
    return F.get(bloom_filter, word_index).bitwiseAND(mask) == mask


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with ``might_contain_key``. The result may include false positives."""
    return df.filter(might_contain_key(df, keys))


def prefiltered_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or semi ``lookup_join``, dropping most unmatched rows before any shuffle."""
    join_keys = [on] if isinstance(on, str) else on
    lookup = stage_if_large(lookup)
    candidates = (
        df
        if fits_broadcast(lookup)
        else prefilter_by_keys(df, lookup.select(*join_keys))
    )
    return lookup_join(candidates, lookup, join_keys, how, origin=df)


def pruned_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``prefiltered_join`` with the join keys also pushed down to prune the scan of ``df``."""
    join_keys = [on] if isinstance(on, str) else on
    lookup = stage_if_large(lookup)
    return prefiltered_join(
        push_down_key_filter(df, lookup.select(*join_keys)), lookup, join_keys, how
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys`` on all columns of ``keys``."""
    return pruned_join(df, keys, keys.columns, "left_semi")
