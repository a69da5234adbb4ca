"""Helpers for building input tables and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dawnchorus.sources.schemas import POINT_TYPE, TABLES
from dawnchorus.sources.tables import read_table

_POINT = pa.struct({"x": pa.float64(), "y": pa.float64()})
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    POINT_TYPE: _POINT,
    f"array<array<{POINT_TYPE}>>": pa.list_(pa.list_(_POINT)),
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file with the schema an external system would produce."""
    columns = dict(TABLES[name])
    if name == "stored_observations":
        del columns["seq"], columns["detail_pos"]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a folder. Omitted tables are empty and missing values are null."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dictionaries from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def form(
    id: int, key: str | None, site: str = "vn01", protocol: dict | None = None, **item
) -> dict:
    """Build a landing table row for a point-count form."""
    protocol = {"protocol_name": "STOC_EPS", **(protocol or {})}
    payload = {"id_form_universal": key, "protocol": protocol, **item}
    return {"id": id, "site": site, "item": json.dumps(payload)}


def observation(
    id: int,
    key: str | None,
    species: object = 1,
    count: object = 1,
    site: str = "vn01",
    **observer,
) -> dict:
    """Build a landing table row for an observation with one detail entry."""
    payload = {
        "species": {"@id": species},
        "observers": [{"details": [{"count": count}], **observer}],
    }
    return {
        "id": id,
        "site": site,
        "item": json.dumps(payload),
        "id_form_universal": key,
    }


def feed(*events: tuple[str, dict], first_seq: int = 1) -> list[dict]:
    """Convert (op, landing row) pairs to change events spaced one second apart."""
    return [
        {
            **row,
            "seq": seq,
            "op": op,
            "kind": "observation" if "id_form_universal" in row else "form",
            "landed_ts": datetime(2025, 5, 1) + timedelta(seconds=seq),
        }
        for seq, (op, row) in enumerate(events, first_seq)
    ]


def query(folder: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB against the tables in a folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def rows_of(frame: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return frame.toArrow().to_pylist()


def _normalize_value(column: str, value: object) -> object:
    """Normalize whitespace and key order in ``details`` JSON; return other values unchanged."""
    return (
        json.dumps(json.loads(value), sort_keys=True)
        if column == "details" and value
        else value
    )


def _sort_key(values: list) -> tuple:
    floats = [value for value in values if isinstance(value, float)]
    return repr([isinstance(value, float) or value for value in values]), floats


def _sorted_values(rows: list[dict], columns: list[str]) -> list[list]:
    values = [[_normalize_value(name, row[name]) for name in columns] for row in rows]
    return sorted(values, key=_sort_key)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match on the columns of ``expected``, in any order, including duplicates."""
    actual, expected = (
        rows_of(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    columns = list(expected[0]) if expected else []
    actual_rows = _sorted_values(actual, columns)
    expected_rows = _sorted_values(expected, columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{columns}\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def list_published_files(spark: SparkSession, folder: str, name: str) -> set[str]:
    """Return the paths of a table's data files."""
    return {
        unquote(urlsplit(file).path)
        for file in read_table(spark, folder, name).inputFiles()
    }


@contextmanager
def task_totals(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Log Spark events to a folder and, on exit, sum task metrics into the yielded counter."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    log_conf = context.conf().clone().set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf.set("spark.eventLog.compress", "false"),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text("utf-8").split("\n"):
        if line and (metrics := json.loads(line).get("Task Metrics")):
            totals["rows read"] += metrics["Input Metrics"]["Records Read"]
            totals["rows shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["rows written"] += metrics["Output Metrics"]["Records Written"]
            totals["bytes written"] += metrics["Output Metrics"]["Bytes Written"]
