"""Read JSON Lines downloads, and read and write CSV exports."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.sources.schemas import Schema, to_ddl

# RFC 4180 quoting with no whitespace trimming. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# CSV files with quoted line breaks are not splittable, so keep them small.
_CSV_ROWS_PER_FILE = 1_000_000


def read_json_lines(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read the JSON Lines files under ``folder``, returning one row per non-blank line.

    In addition to the ``schema`` columns, each row has the raw ``line``, a ``parsed`` flag, the
    source ``file`` and its modification time as ``delivered``.
    """
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("delivered"),
    )
    options = {"columnNameOfCorruptRecord": "_unparsed"}
    record = F.from_json("line", f"{to_ddl(schema)}, _unparsed string", options)
    records = lines.filter(F.col("line").rlike(r"\S")).select(
        "*", F.inline(F.array(record))
    )
    return records.withColumn("parsed", F.isnull("_unparsed")).drop("_unparsed")


def write_csv(df: DataFrame, path: str, folder_per: str) -> None:
    """Write CSV partitioned by the ``folder_per`` column. Large partitions span multiple files."""
    writer = df.hint("rebalance", folder_per).write.partitionBy(folder_per)
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV in the ``write_csv`` format, preserving strings. Headers must match the schema."""
    # Strings equal to nullValue (empty by default) are read as null; a random value prevents that.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid4().hex)
    return reader.csv(
        path, schema=schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
