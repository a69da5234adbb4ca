"""Helpers for building and checking small test corpora. All texts are synthetic."""

import math
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dawnchorus.llm.corpus import materialise

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "É é \x0bİ\x0c\x1c ß\r\n😀\0",
    "la " * 30_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "text_key",
    "row_key",
    "size",
    "key",
    "content",
    "found",
    "cut",
    "node",
    "batch",
    "row",
]
INVALID_VECTORS = [
    None,
    *([invalid] + [0.5] * 63 for invalid in (None, math.nan, math.inf, -math.inf)),
]


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    """Generate random words from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def create_corpus(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Materialise rows of id, text and ``extra_schema`` fields, adding ``CONFLICTING_COLUMNS``."""
    docs_df = spark.createDataFrame(
        list(rows), f"doc_id bigint, text string{extra_schema}"
    ).coalesce(3)
    return materialise(
        docs_df.selectExpr("*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS))
    )


def write_embeddings(
    data_dir: Path, rows: list[tuple], element_type: pa.DataType = pa.float32()
) -> str:
    """Write (id, vector, label) rows to three Parquet files and return the data directory.

    Adds columns whose names conflict with those the operators use internally.
    """
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(element_type),
        "label": pa.int32(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    for name in [
        *CONFLICTING_COLUMNS,
        "cluster",
        "distance",
        "code",
        "coded",
        "error",
        "core",
        "kept",
    ]:
        table = table.append_column(name, pa.array(["own"] * len(rows), pa.string()))
    (data_dir / "embeddings.parquet").mkdir(parents=True)
    for part in range(3):
        row_indices = pa.array(range(part, len(rows), 3), pa.int64())
        pq.write_table(
            table.take(row_indices), data_dir / "embeddings.parquet" / f"{part}.parquet"
        )
    return str(data_dir)


def read_embeddings(data_dir: str) -> list[dict]:
    """Read the embeddings table in ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()


def read_integer_vectors(data_dir: str, scale: int) -> list[dict]:
    """Read the rows with all-finite embeddings, adding a quantised integer ``vector`` to each."""
    return [
        {**row, "vector": [math.floor(scale * x) for x in row["embedding"]]}
        for row in read_embeddings(data_dir)
        if row["embedding"] is not None
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]


def reference_kmeans(
    points: list[list], centroids: list[list], passes: int
) -> tuple[list, list[tuple]]:
    """Run Lloyd's algorithm in exact integer arithmetic.

    Returns the centroids and a (squared distance, cluster index) pair for each point.
    """

    def find_nearest_centroid(point: list) -> tuple[int, int]:
        distances = (
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
        )
        return min((distance, index) for index, distance in enumerate(distances))

    for _ in range(passes):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[find_nearest_centroid(point)[1]].append(point)
        means = [
            [sum(coords) // len(cluster) for coords in zip(*cluster)]
            for cluster in clusters
        ]
        centroids = [mean or centroid for mean, centroid in zip(means, centroids)]
    return centroids, [find_nearest_centroid(point) for point in points]


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that all ``CONFLICTING_COLUMNS`` still hold their original values."""
    assert {tuple(row) for row in df.select(*CONFLICTING_COLUMNS).collect()} == {
        ("own",) * len(CONFLICTING_COLUMNS)
    }


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "labels", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
