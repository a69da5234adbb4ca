"""Flattened reports on the curated tables written by a job.

New rows always get higher ids than existing rows, so the last stored id distinguishes them:
``old_id`` is the row's id if it existed before the job ran, otherwise null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.surveys import SURVEY_KEY
from dawnchorus.sources.schemas import OBSERVATION_VALUES, SURVEYS

_SURVEY_VALUES = [
    name for name in SURVEYS if name not in ("id", "source_id", SURVEY_KEY, "geom")
]


def with_old_id(df: DataFrame, last_stored_id: int) -> DataFrame:
    """Add ``old_id``, which equals ``id`` for existing rows and is null for new rows."""
    return df.withColumn("old_id", F.when(F.col("id") <= last_stored_id, F.col("id")))


def list_surveys(
    surveys: DataFrame, last_stored_id: int = 0, *extra_cols: str
) -> DataFrame:
    """Return surveys with ``old_id`` added and ``geom`` flattened into ``x`` and ``y``."""
    return with_old_id(surveys, last_stored_id).selectExpr(
        "id",
        "old_id",
        SURVEY_KEY,
        *_SURVEY_VALUES,
        "geom.x",
        "geom.y",
        "source_id",
        *extra_cols,
    )


def list_observations(
    observations: DataFrame, surveys: DataFrame, last_stored_id: int = 0
) -> DataFrame:
    """Return observation rows with their survey's ``form_key`` and, for new rows, their lineage."""
    form_keys = surveys.selectExpr("id AS id_releve", f"{SURVEY_KEY} AS form_key")
    lineage_exprs = [
        f"nvl2(old_id, NULL, {name}) AS {name}" for name in ("seq", "detail_pos")
    ]
    return lookup_join(
        with_old_id(observations, last_stored_id), form_keys, "id_releve"
    ).selectExpr(
        "id", "id_releve", "old_id", *lineage_exprs, "form_key", *OBSERVATION_VALUES
    )


def summarise_surveys(
    surveys: DataFrame, observations: DataFrame, *columns: str
) -> DataFrame:
    """Return the given survey columns with ``observation_rows``, ``species`` and ``birds`` totals."""
    totals = observations.groupBy(F.col("id_releve").alias("id")).agg(
        F.count("*").alias("observation_rows"),
        F.count_distinct("codesp_euring").alias("species"),
        F.sum("nombre").alias("birds"),
    )
    summary = surveys.join(totals, "id", "left").select(*columns, *totals.columns[1:])
    return summary.fillna(0, ["observation_rows", "species"])
