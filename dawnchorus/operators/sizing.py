"""Size-based helpers for broadcasting, staging, repartitioning and collecting."""

from pyspark.sql import DataFrame, Row, SparkSession

from dawnchorus.sources.scratch import stage
from dawnchorus.sources.storage import broadcast_limit, input_bytes, is_plain_scan

# Spark does not create input splits smaller than this (spark.sql.files.openCostInBytes).
_MIN_SPLIT_BYTES = 4 << 20
# Compressed payloads of this size take longer to parse than to shuffle.
_MIN_TASK_BYTES = 128 << 10


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of the input files is within the broadcast threshold."""
    return input_bytes(df) <= broadcast_limit(df.sparkSession)


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage a derived DataFrame, unless its input is small enough that recomputing is cheaper."""
    return df if is_plain_scan(df) or fits_broadcast(df) else stage(df)


def spread(df: DataFrame) -> DataFrame:
    """Repartition payloads across cores when the input files are too small for a parallel scan."""
    if df.isStreaming or not fits_broadcast(df):
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    partition_key = "seq" if "seq" in df.columns else "id"
    return (
        df.repartition(num_tasks, partition_key) if num_tasks > 2 * num_splits else df
    )


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect the rows, or return None if they exceed ``limit``. Fetches at most ``limit + 1``."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as years or species; raise if it exceeds ``limit`` rows."""
    rows = collect_if_small(df, limit)
    if rows is None:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def distinct_values(df: DataFrame, column: str, limit: int) -> list:
    """Return the sorted, distinct, non-null values of a low-cardinality column."""
    values = df.select(column).dropna().distinct()
    return sorted(
        row[0] for row in collect_bounded(values, limit, f"values of {column}")
    )
