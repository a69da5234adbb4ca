"""Size-tiered compaction for tables that a stream appends to in every micro-batch.

Each batch writes its rows as a new part. Parts with similar row counts form a tier, and once a
tier has more than ``FAN_IN`` parts, the oldest are merged into the batch's part. As a result, each
row is rewritten only once per tier, the part count grows logarithmically with table size, and no
batch rewrites the whole table.
"""

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame

from dawnchorus.sources.releases import Release

FAN_IN = 8

# Reduces the rows of several parts to those still needed, such as the latest record per key.
MergeFunction = Callable[[DataFrame], DataFrame]


def parts_to_merge(parts: dict[str, int]) -> list[str]:
    """Return the oldest parts of the lowest tier over ``FAN_IN``, given row counts newest first."""
    tiers = defaultdict(list)
    for path, row_count in parts.items():
        tiers[int(math.log(row_count + 0.5, FAN_IN))].append(path)
    return next(
        (tier[-FAN_IN:] for _, tier in sorted(tiers.items()) if len(tier) > FAN_IN), []
    )


def _get_part_row_counts(release: Release, name: str) -> dict[str, int]:
    """Return the row count of each non-empty part, newest first."""
    manifest = release.previous
    paths = (
        [manifest.paths[name], *manifest.kept.get(name, [])]
        if name in manifest.paths
        else []
    )
    row_counts = release.progress.get(f"{name}_rows", [1] * len(paths))
    return {path: row_count for path, row_count in zip(paths, row_counts) if row_count}


def _read(release: Release, name: str, paths: list[str]) -> DataFrame:
    reader = release.spark.read.schema(release.previous.schemas[name])
    return reader.parquet(*(f"{release.folder}/{path}" for path in paths))


def _write(release: Release, name: str, rows: DataFrame, kept: dict[str, int]) -> None:
    written = release.write(name, rows, list(kept))
    release.progress[f"{name}_rows"] = [written.count(), *kept.values()]


def append(release: Release, name: str, rows: DataFrame, merge: MergeFunction) -> None:
    """Append rows to a table, compacting one tier of its parts if needed."""
    parts = _get_part_row_counts(release, name)
    if to_merge := parts_to_merge(parts):
        rows = rows.unionByName(_read(release, name, to_merge))
    _write(
        release,
        name,
        merge(rows),
        {path: n for path, n in parts.items() if path not in to_merge},
    )


def merge_all(release: Release, name: str, merge: MergeFunction) -> None:
    """Compact a table into a single part, if it exists and has more than one."""
    if len(parts := _get_part_row_counts(release, name)) > 1:
        _write(release, name, merge(_read(release, name, list(parts))), {})


def truncate(release: Release, name: str) -> None:
    """Drop all existing parts of a table, even if the same release later appends new rows."""
    release.drop(name)
    release.progress[f"{name}_rows"] = []
