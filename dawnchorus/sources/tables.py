"""Resolve a job's input tables and read them with their declared schemas.

A *source* is a folder of ``<table>.parquet`` or ``<table>.csv`` files or directories, the output
folder of another job, or a mapping of table names to DataFrames. Jobs take one source or a list
of them; each table is read from the first source that contains it.
"""

from collections.abc import Mapping, Sequence, Set
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.sources import storage
from dawnchorus.sources.releases import current_manifest
from dawnchorus.sources.schemas import TABLES, Schema, conform, to_ddl
from dawnchorus.sources.text_files import read_csv

Source = str | Mapping[str, DataFrame]
Inputs = Source | Sequence[Source]


class Snapshot(NamedTuple):
    """A point-in-time view of a table, with its Parquet files if they store complete rows."""

    rows: DataFrame
    files: frozenset[str] | None

    @classmethod
    def of(cls, scan: DataFrame) -> Self:
        """Create a snapshot from a Parquet scan."""
        return cls(scan, frozenset(map(storage.file_name, scan.inputFiles())))

    def located(self) -> DataFrame:
        """Return the rows with their source file path in a ``file`` column."""
        file = (
            F.lit(None).cast("string")
            if self.files is None
            else F.col("_metadata.file_path")
        )
        return self.rows.withColumn("file", file)

    def files_of(self, df: DataFrame) -> set[str]:
        """Return the files that contain the rows of ``df``, a subset of ``located()``."""
        files = {
            storage.file_name(file) for file in df.agg(F.collect_set("file")).first()[0]
        }
        if unexpected_files := files - self.files:
            raise FileNotFoundError(
                f"{min(unexpected_files)} joined its table during the run"
            )
        return files

    def part(self, files: Set[str]) -> "Snapshot":
        """Return a snapshot of only the given files, with the same schema."""
        if files == self.files:
            return self
        reader = self.rows.sparkSession.read.schema(self.rows.schema)
        df = reader.parquet(*sorted(files)) if files else self.rows.limit(0)
        return Snapshot(df, frozenset(files))

    def beyond(self, other: "Snapshot") -> DataFrame:
        """Return the rows, excluding those in files shared with ``other``."""
        return (
            self.part(self.files - other.files).rows
            if self.files and other.files
            else self.rows
        )


def _to_sources(inputs: Inputs) -> Sequence[Source]:
    return inputs if isinstance(inputs, list | tuple) else [inputs]


def prepend_source(source: Source, inputs: Inputs) -> Inputs:
    """Return ``inputs`` with ``source`` prepended, so that its tables take precedence."""
    return [source, *_to_sources(inputs)]


def _resolve_table(
    spark: SparkSession, inputs: Inputs, name: str
) -> DataFrame | tuple[list[str], str]:
    """Return the table if it was passed as a DataFrame, otherwise its paths and DDL schema."""
    for source in _to_sources(inputs):
        if isinstance(source, Mapping):
            if name in source:
                return conform(source[name], TABLES[name])
            continue
        manifest = current_manifest(spark, source)
        if name in manifest.paths:
            schema = to_ddl(TABLES[name]) if name in TABLES else manifest.schemas[name]
            return manifest.locations(source, name), schema
        for path in (f"{source}/{name}.parquet", f"{source}/{name}.csv"):
            if storage.exists(spark, path):
                return [path], to_ddl(TABLES[name])
    raise FileNotFoundError(f"No table {name} in {inputs}")


def table_path(spark: SparkSession, inputs: Inputs, name: str) -> str:
    """Return the path of a table stored as a single file or folder."""
    resolved = _resolve_table(spark, inputs, name)
    if isinstance(resolved, DataFrame) or len(resolved[0]) > 1:
        raise TypeError(f"{name} must be given as one file or folder here")
    return resolved[0][0]


def has_table(spark: SparkSession, inputs: Inputs, name: str) -> bool:
    """Return whether any source contains the table."""
    try:
        _resolve_table(spark, inputs, name)
    except FileNotFoundError:
        return False
    return True


def read_snapshot(spark: SparkSession, inputs: Inputs, name: str) -> Snapshot:
    """Read the current snapshot of a table, including its Parquet files where available."""
    resolved = _resolve_table(spark, inputs, name)
    if isinstance(resolved, DataFrame) or resolved[0][0].endswith(".csv"):
        return Snapshot(read_table(spark, inputs, name), None)
    df, files = Snapshot.of(spark.read.schema(resolved[1]).parquet(*resolved[0]))
    # Partition values are stored in column=value folder names, so such files lack complete rows.
    return Snapshot(
        df, None if any("=" in file.split("/")[-2] for file in files) else files
    )


def read_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read the current version of a table."""
    resolved = _resolve_table(spark, inputs, name)
    if isinstance(resolved, DataFrame):
        return resolved
    paths, schema = resolved
    if paths[0].endswith(".csv"):
        return read_csv(spark, paths[0], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_published(
    spark: SparkSession, output_dir: str, name: str, schema: Schema
) -> DataFrame:
    """Read a table from an output folder, or return an empty DataFrame if not yet published."""
    if name in current_manifest(spark, output_dir).paths:
        return read_table(spark, output_dir, name)
    return conform(spark.range(0), schema)


def read_tables(spark: SparkSession, inputs: Inputs, *names: str) -> list[DataFrame]:
    """Read the current version of several tables, in the given order."""
    return [read_table(spark, inputs, name) for name in names]


def read_curated(spark: SparkSession, inputs: Inputs) -> list[DataFrame]:
    """Read the curated survey and observation tables."""
    return read_tables(spark, inputs, "stored_surveys", "stored_observations")
