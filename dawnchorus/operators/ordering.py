"""Deduplicate, rank and number rows without sending an entire group to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dawnchorus.sources.scratch import stage, stage_with_count

_ID_BUCKETS = 1 << 16


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the smallest ``order_by`` per key, using map-side partial aggregation."""
    return _deduplicate(df, keys, order_by, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the row with the largest ``order_by`` per key, using map-side partial aggregation."""
    return _deduplicate(df, keys, order_by, F.max_by)


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order, numbered from 1 in ``row_rank``."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("row_rank"), "*")


def with_group_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_columns: Sequence[str] = (),
    counted: Column | None = None,
) -> DataFrame:
    """Compute ``row_number``, ``lag`` and ``lead`` for groups of any size.

    Adds ``position``, the running count of the group's rows (or of those matching ``counted``), and
    ``previous`` and ``following``, the ``order_by`` and ``extra_columns`` values of adjacent rows.
    Keys must be non-null and ``order_by`` unique within a group. Empty ``keys`` means one group.

    Rows are range-partitioned evenly and windows run within each partition. Only groups that span
    a partition boundary need a correction, at most two per partition, and these are broadcast.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned = stage(partitioned)
    partition_keys = [*keys, "_slice"]
    increment = F.lit(1) if counted is None else counted.cast("int")
    values = F.struct(*order_by, *extra_columns)

    partition_stats = partitioned.groupBy(*partition_keys).agg(
        F.sum(increment).alias("size"),
        F.min(values).alias("head"),
        F.max(values).alias("tail"),
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    corrections = partition_stats.select(
        *partition_keys,
        (F.sum("size").over(group_window) - F.col("size")).alias("_before"),
        F.lag("tail").over(group_window).alias("_previous"),
        F.lead("head").over(group_window).alias("_following"),
    ).filter("_previous IS NOT NULL OR _following IS NOT NULL")

    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned.join(F.broadcast(corrections), partition_keys, "left").select(
        *df.columns,
        (F.sum(increment).over(running_window) + F.coalesce("_before", F.lit(0))).alias(
            "position"
        ),
        F.coalesce(F.lag(values).over(local_window), "_previous").alias("previous"),
        F.coalesce(F.lead(values).over(local_window), "_following").alias("following"),
    )


def index_distinct_values(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Return a column's distinct values with a 0-based sort index ``number``, and their count."""
    ranked = with_group_positions(df.select(column).distinct(), [], [column])
    return stage_with_count(ranked.selectExpr(column, "int(position - 1) AS number"))


def with_new_ids(
    df: DataFrame, unique_key: Sequence[str], after: int, condition: str = "true"
) -> DataFrame:
    """Assign rows matching ``condition`` a unique ``id`` above ``after``, based only on their keys.

    Rows are hashed into buckets, and ids within a bucket increase by the number of buckets. This
    leaves small gaps, but avoids a global sort and is deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64(*unique_key), F.lit(_ID_BUCKETS))
    bucket_window = Window.partitionBy(bucket).orderBy(
        F.expr(condition).desc(), *unique_key
    )
    row_index = F.row_number().over(bucket_window).cast("bigint") - 1
    return df.withColumn(
        "id", F.when(F.expr(condition), row_index * _ID_BUCKETS + bucket + (after + 1))
    )


def get_max_id(df: DataFrame) -> int:
    """Return the maximum ``id`` of a table, or 0 if it is empty."""
    return df.agg(F.max("id")).first()[0] or 0
