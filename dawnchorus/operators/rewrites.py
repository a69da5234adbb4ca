"""Write a curated table in its standard layout, or update it by rewriting only the affected files.

Tables are range-partitioned evenly by ``ROW_ORDER``, one range per file, in small row groups with
Bloom filters on ``BLOOM_FILTER_COLUMNS``. Every file written by this module uses that layout.

Inserted rows go to new files, which are small if runs are frequent. A run may compact small files
from earlier runs into its output, using the ``history`` tiers, so later runs open fewer files.
"""

from collections import Counter
from collections.abc import Callable, Sequence, Set
from functools import cached_property, reduce
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dawnchorus.operators.joins import unique_key_join
from dawnchorus.operators.sizing import fits_broadcast, stage_if_large
from dawnchorus.operators.skipping import prefiltered_join, filter_by_keys
from dawnchorus.sources import history
from dawnchorus.sources.schemas import BLOOM_FILTER_COLUMNS, ROW_ORDER, TABLES, conform
from dawnchorus.sources.scratch import stage, write_parquet
from dawnchorus.sources.storage import file_name, is_plain_scan
from dawnchorus.sources.tables import Snapshot

ROWS_PER_GROUP = 100_000
_BLOOM_FILTER_FPP = "0.0001"
_MAX_BLOOM_FILTER_BYTES = 256 << 10
# Spark estimates that opening a file costs as much as reading this many bytes.
SMALL_FILE_BYTES = 4 << 20


def _layout_options(name: str) -> dict[str, object]:
    options = {
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": _MAX_BLOOM_FILTER_BYTES,
    }
    for column in BLOOM_FILTER_COLUMNS[name]:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.fpp#{column}"] = _BLOOM_FILTER_FPP
        options[f"parquet.bloom.filter.candidates.number#{column}"] = 8
        # Parquet omits the filter for fully dictionary-encoded columns; dictionaries are far larger.
        options[f"parquet.enable.dictionary#{column}"] = False
    return options


def _find_files_to_compact(spark: SparkSession, files: Set[str]) -> set[str]:
    """Return the small files of runs in over-capacity tiers. Each run has its own directory."""
    if len(set(map(dirname, files))) <= history.FAN_IN:
        return set()
    files_df = spark.read.format("binaryFile").load(sorted(files))
    sizes = files_df.select("_metadata.file_path", "length")
    small_file_sizes = dict(sizes.filter(F.col("length") < SMALL_FILE_BYTES).collect())
    bytes_by_run = Counter()
    for file in sorted(small_file_sizes, reverse=True):
        bytes_by_run[dirname(file)] += small_file_sizes[file]
    dirs_to_compact = history.parts_to_merge(bytes_by_run)
    return {
        file_name(file) for file in small_file_sizes if dirname(file) in dirs_to_compact
    }


class RowSelection(NamedTuple):
    """Selected rows: their staged locators (``marks``) and the files containing them (``part``)."""

    marks: DataFrame
    part: Snapshot

    def whole_rows(self, *extra_cols: str) -> DataFrame:
        """Return the selected rows with all table columns, plus ``extra_cols`` from ``marks``."""
        return prefiltered_join(
            self.part.rows, self.marks.select("id", *extra_cols), "id"
        )


class StoredTable:
    """A curated table's snapshots before (``found``) and after (``result``) a run's changes.

    ``register_write`` takes the rows to write and the files to retain, and returns a new directory.
    Files outside ``base_dir`` are retained only if ``borrow`` is set, and accumulated small files
    are compacted if ``tidy`` is set. ``published`` is the current snapshot in the output directory,
    if any. ``only_removed`` indicates that the result has no inserted or updated rows.
    """

    def __init__(
        self,
        name: str,
        found: Snapshot,
        published: Snapshot | None,
        register_write: Callable[[DataFrame, Sequence[str]], str],
        base_dir: str,
        borrow: bool,
        tidy: bool,
    ):
        self.found = found
        self.result = None
        self.only_removed = False
        self.is_current = published is not None and found.files == published.files
        self._name = name
        self._order = ROW_ORDER[name]
        self._enter = register_write
        self._foreign = {
            file for file in found.files or () if not file.startswith(f"{base_dir}/")
        }
        self._unkeepable = set() if borrow else self._foreign
        self._tidy = tidy

    @cached_property
    def rows(self) -> DataFrame:
        """The rows of the initial snapshot, each with its source ``file``."""
        return self.found.located()

    @property
    def locator(self) -> list[str]:
        """The columns of ``rows`` that identify a row's location."""
        return ["file", *self._order]

    def select(self, locators: DataFrame, *extra_cols: str) -> RowSelection:
        """Select rows by their ``locator`` columns. ``locators`` must list each row only once."""
        locators = locators.select(*self.locator, *extra_cols)
        locators = (
            stage_if_large(locators)
            if is_plain_scan(locators, filtered=True)
            else stage(locators)
        )
        if self.found.files is None:
            return RowSelection(locators, self.found)
        return RowSelection(
            locators, self.found.part(self.found.files_of(locators) | self._unkeepable)
        )

    def select_keys(self, key_tables: Sequence[DataFrame]) -> RowSelection:
        """Select rows that match any of ``key_tables``, using each table's columns as join keys."""
        matches = (
            filter_by_keys(self.rows, keys).select(*self.locator) for keys in key_tables
        )
        return self.select(reduce(DataFrame.union, matches).distinct())

    def replace(
        self,
        df: DataFrame,
        extra_cols: Sequence[str] = (),
        number_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, including ``extra_cols``.

        If given, ``number_by`` replaces the id in the sort order and ids are generated on write.
        """
        dtypes = dict(df.dtypes)
        df = conform(
            df, {**TABLES[self._name], **{name: dtypes[name] for name in extra_cols}}
        )
        sort_cols = [*self._order[:-1], *number_by] if number_by else self._order
        df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        if number_by:
            df = df.withColumn("id", F.monotonically_increasing_id() + 1)
        return self._write(df, frozenset())

    def edit(
        self, removed: RowSelection | None = None, added: DataFrame | None = None
    ) -> DataFrame:
        """Delete ``removed``, insert the staged ``added`` rows, and return the full table."""
        removed = removed or self._nothing()
        has_inserts = added is not None and (not self.is_current or not added.isEmpty())
        remaining = self._marked(removed, F.lit(True)).filter(F.isnull("mark"))
        table = self._rewrite(removed.part, remaining, added if has_inserts else None)
        self.only_removed = not has_inserts
        return table

    def patch(self, changes: DataFrame, *columns: str) -> DataFrame:
        """Update non-sort ``columns`` of the rows located by ``changes``; return the full table."""
        selection = self.select(changes, *columns)
        update_exprs = {
            name: F.expr(f"nvl2(mark, mark.{name}, {name})") for name in columns
        }
        patched = self._marked(selection, F.struct(*columns)).withColumns(update_exprs)
        return self._rewrite(selection.part, patched, None)

    def _nothing(self) -> RowSelection:
        affected = (
            self.found
            if self.found.files is None
            else self.found.part(self._unkeepable)
        )
        return RowSelection(self.rows.limit(0), affected)

    def _marked(self, selection: RowSelection, mark: Column) -> DataFrame:
        """Return all rows of the affected files, range-partitioned, with ``mark`` on selected rows.

        Files in the base directory are already range-partitioned and need no shuffle if the markers
        can be broadcast. Larger marker sets are unioned with the rows, so that a single shuffle
        both joins and orders them.
        """
        df, files = selection.part
        markers = selection.marks.select(*self._order, mark.alias("mark"))
        if fits_broadcast(markers):
            marked = unique_key_join(df, markers.select("id", "mark"), "id", "left")
            is_range_partitioned = files is not None and files.isdisjoint(self._foreign)
            return (
                marked
                if is_range_partitioned
                else marked.repartitionByRange(*self._order)
            )
        unioned = df.unionByName(markers, allowMissingColumns=True).repartitionByRange(
            *self._order
        )
        row_marker = F.max("mark").over(Window.partitionBy(*self._order))
        return unioned.withColumns(
            {"is_row": F.isnull("mark"), "mark": row_marker}
        ).filter("is_row")

    def _rewrite(
        self, affected: Snapshot, df: DataFrame, added: DataFrame | None
    ) -> DataFrame:
        if self.is_current and not affected.files and added is None:
            self.result = self.found
            return self.found.rows
        partitioned_dfs = [conform(df, TABLES[self._name])]
        retained = (
            frozenset() if affected.files is None else self.found.files - affected.files
        )
        if added is not None:
            added = conform(added, TABLES[self._name])
            if self._tidy and (
                to_compact := _find_files_to_compact(df.sparkSession, retained)
            ):
                added = added.unionByName(self.found.part(to_compact).rows)
                retained = retained - to_compact
            partitioned_dfs.append(added.repartitionByRange(*self._order))
        sorted_dfs = (
            part_df.sortWithinPartitions(*self._order) for part_df in partitioned_dfs
        )
        self._write(reduce(DataFrame.union, sorted_dfs), retained)
        return self.result.rows

    def _write(self, df: DataFrame, kept: frozenset[str]) -> DataFrame:
        written = write_parquet(
            df, self._enter(df, sorted(kept)), _layout_options(self._name)
        )
        new_snapshot = Snapshot.of(written.select(*TABLES[self._name]))
        self.result = (
            new_snapshot.part(new_snapshot.files | kept) if kept else new_snapshot
        )
        self.only_removed = False
        return written
