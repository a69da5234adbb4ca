"""DataFrame helpers shared by the corpus operators.

Operators read ``doc_id`` and ``text`` and ignore other columns. Rows are keyed by id and
``text_key``, a hash of the text, so different texts stay distinct under null or duplicate ids.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.llm.words import CHUNK_BYTES
from dawnchorus.sources.scratch import scratch_folder, scratch_scope, write_parquet
from dawnchorus.sources.storage import is_plain_scan

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_key`` (a hash of the text) and ``text``."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text"
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_docs_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each (``doc_id``, ``text_key``) pair in ``keys``."""
    join_key = unused_column_name(docs, "row_key")
    doc_id = F.col("doc_id").cast("bigint")
    keyed = docs.withColumn(join_key, F.concat_ws(" ", F.xxhash64("text"), doc_id))
    row_keys = keys.select(F.concat_ws(" ", "text_key", doc_id).alias(join_key))
    return (
        keyed.dropDuplicates([join_key])
        .join(row_keys.distinct(), join_key)
        .drop(join_key)
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about one text chunk, unless the session already sets a limit.

    Several copies of each batch are held off-heap and in the Python worker. The setting is not
    restored, because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, CHUNK_BYTES)


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` or shared scratch storage and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_parquet(df, path or scratch_folder(df.sparkSession))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def materialise_job_result(
    spark: SparkSession, job: Callable[..., DataFrame], *args
) -> DataFrame:
    """Run a job, ``materialise`` its result, and clean up its intermediate tables."""
    path = scratch_folder(spark)
    with scratch_scope(spark):
        return materialise(job(*args), path)


def ensure_file_backed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` unless it is already a plain file scan.

    This makes it cheap to re-read and gives retried tasks the same row order.
    """
    return df if is_plain_scan(df) else materialise(df)
