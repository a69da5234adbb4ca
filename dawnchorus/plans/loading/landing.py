"""Maintain the raw landing tables. Payloads are stored as is, without parsing.

Files are sorted by portal and id. Runs that update a folder's own tables use this order for data
skipping, and rewrite only the files that contain updated or deleted rows.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.operators.changes import FORM, OBSERVATION, is_delete, filter_by_kind
from dawnchorus.operators.joins import unique_key_join
from dawnchorus.operators.ordering import keep_last
from dawnchorus.operators.skipping import filter_by_keys
from dawnchorus.sources import storage
from dawnchorus.sources.releases import Release
from dawnchorus.sources.reuse import PartialRewrite
from dawnchorus.sources.schemas import LANDED_OBSERVATIONS, TABLES, conform
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, Snapshot, read_snapshot, read_table
from dawnchorus.sources.text_files import read_json_lines

LANDING_TABLES = {FORM: "forms_json", OBSERVATION: "observations_json"}

_ROW_KEY = ["site", "id"]
_LISTING_SCHEMA = {"kind": "string", "site": "string", **LANDED_OBSERVATIONS}


def _list_landed(tables: dict[str, DataFrame], **extra_fields: str) -> DataFrame:
    dfs = [
        conform(df.withColumn("kind", F.lit(kind)), {**_LISTING_SCHEMA, **extra_fields})
        for kind, df in tables.items()
    ]
    return reduce(DataFrame.union, dfs)


def _read_downloads(release: Release, folder: str, table: str) -> DataFrame:
    """Read the latest record per key, by update time and then delivery order.

    Unparsable lines and lines with a null key are quarantined. The result is range-partitioned by
    key. Deduplication reuses that partitioning, so payloads are shuffled only once.
    """
    if not storage.exists(release.spark, folder):
        return conform(release.spark.range(0), TABLES[table])
    has_null_key = F.isnull("site") | F.isnull("id")
    reason = F.when(~F.col("parsed"), "unparsable").when(has_null_key, "no_key")
    lines = read_json_lines(release.spark, folder, TABLES[table]).withColumn(
        "reason", reason
    )
    lines = stage(
        lines.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
    )
    rejected = lines.filter(F.isnotnull("reason")).select("file", "line", "reason")
    release.quarantine(f"rejected_{table}_lines", rejected)
    valid = lines.filter(F.isnull("reason")).select(*TABLES[table], "delivered")
    order_by = [
        name for name in ("update_ts", "delivered", "item") if name in valid.columns
    ]
    return keep_last(valid.repartitionByRange(*_ROW_KEY), _ROW_KEY, order_by).select(
        *TABLES[table]
    )


def _range_partition(df: DataFrame) -> DataFrame:
    return df.repartitionByRange(*_ROW_KEY).sortWithinPartitions(*_ROW_KEY)


def _replace_rows(
    release: Release,
    table: str,
    snapshot: Snapshot,
    keys: DataFrame,
    new_rows: DataFrame,
) -> DataFrame:
    """Delete the rows matching ``keys``, insert ``new_rows`` and return the full table."""
    rewrite = PartialRewrite(
        release, table, snapshot, lambda df: filter_by_keys(df, keys)
    )
    remaining = unique_key_join(rewrite.touched.rows, keys, _ROW_KEY, "left_anti")
    remaining = remaining.sortWithinPartitions(*_ROW_KEY)
    written = rewrite.write(
        _range_partition(new_rows).unionByName(remaining, allowMissingColumns=True)
    )
    return written.unionByName(rewrite.kept.rows, allowMissingColumns=True)


def _filter_new_or_updated(landed: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new or changed incoming rows, excluding any older than the landed version."""
    values = F.struct(*(name for name in landed.columns if name not in _ROW_KEY))
    existing = filter_by_keys(landed, incoming.select(*_ROW_KEY)).select(
        *_ROW_KEY, values.alias("held")
    )
    upserts = unique_key_join(incoming, existing, _ROW_KEY, "left").filter(
        ~values.eqNullSafe(F.col("held"))
    )
    if "update_ts" in landed.columns:
        upserts = upserts.filter(
            "held.update_ts IS NULL OR update_ts >= held.update_ts"
        )
    return upserts.select(*landed.columns)


def _ingest_downloads(release: Release, folder: str, table: str) -> DataFrame:
    incoming = _read_downloads(release, folder, table)
    if table not in release.previous.paths:
        return release.write(table, incoming.sortWithinPartitions(*_ROW_KEY))
    snapshot = read_snapshot(release.spark, release.folder, table)
    upserts = stage(_filter_new_or_updated(snapshot.rows, stage(incoming)))
    return _replace_rows(release, table, snapshot, upserts.select(*_ROW_KEY), upserts)


def land_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded JSON Lines files into the landing tables and list both tables.

    Files are read recursively from ``forms_json`` and ``observations_json`` in ``input_dir``, with
    one object per row, plain or gzipped. Rows are upserted by (site, id), so a redelivered file or
    a rerun writes no rows. An observation never overwrites a newer version.
    """
    if not storage.exists(spark, input_dir):
        raise FileNotFoundError(f"No download folder {input_dir}")
    with Release(spark, output_dir) as release:
        futures = {
            kind: release.start(
                _ingest_downloads, release, f"{input_dir}/{table}", table
            )
            for kind, table in LANDING_TABLES.items()
        }
    return _list_landed({kind: future.result() for kind, future in futures.items()})


def _merge_events(
    release: Release, inputs: Inputs, events: DataFrame, table: str
) -> DataFrame:
    events = events.selectExpr(*TABLES[table], "op", "seq AS last_seq")
    latest_events = stage(keep_last(events, _ROW_KEY, ["last_seq"]))
    upserts = latest_events.filter(~is_delete()).select(*TABLES[table], "last_seq")
    snapshot = read_snapshot(release.spark, inputs, table)
    return _replace_rows(
        release, table, snapshot, latest_events.select(*_ROW_KEY), upserts
    )


def merge_landing_changes(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the landing tables and list both tables.

    The latest event per key is applied and recorded in ``last_seq``. No validation is performed.
    """
    changes = read_table(spark, input_dir, "landing_changes")
    with Release(spark, output_dir) as release:
        futures = {
            kind: release.start(
                _merge_events, release, input_dir, filter_by_kind(changes, kind), table
            )
            for kind, table in LANDING_TABLES.items()
        }
    return _list_landed(
        {kind: future.result() for kind, future in futures.items()}, last_seq="bigint"
    )


def compact_landing_tables(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Compact both landing tables and return row counts per portal.

    Every ingestion and merge adds small files with overlapping key ranges. Compaction rewrites
    them into evenly sized, disjoint ranges without changing any rows.
    """
    with Release(spark, output_dir) as release:
        futures = {
            kind: release.start_writing(
                table, _range_partition(read_table(spark, input_dir, table))
            )
            for kind, table in LANDING_TABLES.items()
        }
    listing = _list_landed({kind: future.result() for kind, future in futures.items()})
    return listing.groupBy("kind", "site").agg(F.count("*").alias("landed_rows"))
