"""Extracts of the stored tables for ad hoc inspection or downstream export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.functions.protocols import PORTAL_SOURCES, matches_like
from dawnchorus.functions.values import timestamp_ntz_literal
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.ordering import top_rows
from dawnchorus.operators.surveys import SURVEY_KEY
from dawnchorus.sources.schemas import OBSERVATION_VALUES
from dawnchorus.sources.tables import Inputs, read_curated, read_table

_OBSERVATION_COLUMNS = ["id", "id_releve", *OBSERVATION_VALUES]


def changed_since(
    spark: SparkSession, input_dir: Inputs, *, since: str = "2019-09-05 00:00:00"
) -> DataFrame:
    """Return the observations updated after ``since``, joined with their survey columns."""
    surveys, observations = read_curated(spark, input_dir)
    changed = observations.select(*_OBSERVATION_COLUMNS).filter(
        F.col("update_ts") > timestamp_ntz_literal(since)
    )
    renames = {
        "id": "id_releve",
        "source_bdd": "survey_source_bdd",
        "source_id": "survey_source_id",
        SURVEY_KEY: "form_key",
    }
    flattened = surveys.selectExpr(
        "* EXCEPT (geom)", "geom.x", "geom.y"
    ).withColumnsRenamed(renames)
    joined = lookup_join(changed, flattened, "id_releve", "inner")
    return joined.selectExpr(*changed.columns, *flattened.drop("id_releve").columns)


def survey_id_range(
    spark: SparkSession, input_dir: Inputs, *, sources: str = PORTAL_SOURCES
) -> DataFrame:
    """Return the minimum and maximum id of portal surveys, excluding archive sources."""
    surveys = read_table(spark, input_dir, "stored_surveys").filter(
        matches_like("source_bdd", sources)
    )
    return surveys.agg(F.min("id").alias("min_id"), F.max("id").alias("max_id"))


def oldest_updates(
    spark: SparkSession, input_dir: Inputs, *, count: int = 20
) -> DataFrame:
    """Return the least recently updated observations, with null timestamps last."""
    observations = read_table(spark, input_dir, "stored_observations").select(
        *_OBSERVATION_COLUMNS
    )
    return top_rows(observations, [F.asc_nulls_last("update_ts"), F.asc("id")], count)


def latest_updates(
    spark: SparkSession, input_dir: Inputs, *, count: int = 10
) -> DataFrame:
    """Return the most recently updated merged observations, with null timestamps first."""
    merged = read_table(spark, input_dir, "merged_observations")
    tiebreakers = [
        F.asc_nulls_last(name) for name in merged.columns if name != "derniere_maj"
    ]
    return top_rows(merged, [F.desc_nulls_first("derniere_maj"), *tiebreakers], count)


def preview_table(
    spark: SparkSession,
    input_dir: Inputs,
    *,
    table: str = "observers_json",
    count: int = 100
) -> DataFrame:
    """Return a deterministic, hash-based sample drawn from the whole table."""
    df = read_table(spark, input_dir, table)
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(count)
