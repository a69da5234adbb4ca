"""Transform parsed forms into surveys and upsert them into the survey table by form key.

``origin`` is the source table a DataFrame was derived from, which joins use to detect hot keys.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.functions.geometry import to_lambert93
from dawnchorus.functions.protocols import (
    POINT,
    SITE_PROTOCOL,
    TRANSECT,
    matches_like,
    survey_type,
)
from dawnchorus.functions.values import read_int
from dawnchorus.operators.dictionaries import translate
from dawnchorus.operators.elevation import with_altitude
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.ordering import with_new_ids
from dawnchorus.operators.sizing import stage_if_large
from dawnchorus.sources.schemas import HABITAT_SLOTS, WEATHER_SLOTS

# Name of the form key column in the survey table.
SURVEY_KEY = "source_id_universal"


class SurveyLookups(NamedTuple):
    """Lookup tables used to enrich forms."""

    code_lists: DataFrame
    observer_names: DataFrame
    dem_tiles: DataFrame


def rename_to_survey_key(df: DataFrame) -> DataFrame:
    """Rename ``form_key`` to the survey table's join key."""
    return df.withColumnRenamed("form_key", SURVEY_KEY)


def decode_forms(
    forms: DataFrame, code_lists: DataFrame, *extra_cols: str
) -> DataFrame:
    """Derive the survey columns that depend only on parsed forms and the code lists."""
    is_site = matches_like("protocol_name", SITE_PROTOCOL)
    slots = {**WEATHER_SLOTS, **HABITAT_SLOTS}
    renamed = forms.select(
        "form_key",
        "survey_date",
        "heure",
        "carre_numnat",
        "point_num",
        F.when(is_site, F.col("site_code")).alias("site_name"),
        is_site.alias("site"),
        F.col("visit").cast("string").alias("passage_mnhn"),
        F.col("site").alias("source_bdd"),
        F.when(F.col("has_transport"), TRANSECT).alias("type_eps"),
        *slots.values(),
        *extra_cols,
    ).withColumnsRenamed({slot: column for column, slot in slots.items()})
    decoded = translate(rename_to_survey_key(renamed), code_lists, list(slots), "code")
    return decoded.withColumns({column: read_int(column) for column in WEATHER_SLOTS})


def build_survey_values(
    forms: DataFrame, lookups: SurveyLookups, *extra_cols: str
) -> DataFrame:
    """Derive all survey columns except ``id`` and ``source_id`` from parsed forms."""
    position = to_lambert93(F.col("longitude"), F.col("latitude"))
    geom_df = stage_if_large(forms).withColumn("geom", position)
    altitude_df = with_altitude(geom_df, lookups.dem_tiles)
    enriched = lookup_join(
        altitude_df, lookups.observer_names, "observer_id", origin=geom_df
    )
    return decode_forms(
        enriched, lookups.code_lists, "observateur", "altitude", "geom", *extra_cols
    )


def with_new_survey_ids(
    forms: DataFrame, surveys: DataFrame, last_id: int
) -> DataFrame:
    """Add each distinct form's existing ``id_releve``, or assign a ``new_id`` above ``last_id``."""
    joined = forms.drop("id").join(get_survey_ids(surveys), "form_key", "left")
    numbered = with_new_ids(joined, ["form_key"], last_id, "id_releve IS NULL")
    return numbered.withColumnRenamed("id", "new_id")


def upsert_surveys(
    surveys: DataFrame, updates: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Upsert surveys from ``updates``, which holds staged survey values with one row per form key.

    Rows with a ``new_id`` are inserted. The others overwrite every survey with a matching key,
    even with null values. ``outcome`` records whether a survey was kept, updated or created.
    """
    source = updates.selectExpr(
        SURVEY_KEY, *(f"{name} AS _fresh_{name}" for name in updates.columns)
    )
    is_updated = f"_fresh_{SURVEY_KEY} IS NOT NULL AND _fresh_new_id IS NULL"
    merge_exprs = (
        (
            f"if({is_updated}, _fresh_{name}, {name}) AS {name}"
            if name in updates.columns
            else name
        )
        for name in surveys.drop(SURVEY_KEY).columns
    )
    merged = lookup_join(surveys, source, SURVEY_KEY, origin=origin).selectExpr(
        SURVEY_KEY, *merge_exprs, f"if({is_updated}, 'updated', 'kept') AS outcome"
    )
    inserts = updates.filter(F.isnotnull("new_id")).withColumn(
        "outcome", F.lit("created")
    )
    return merged.unionByName(
        inserts.withColumnRenamed("new_id", "id"), allowMissingColumns=True
    )


def fill_survey_types(
    surveys: DataFrame, observations: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Infer missing survey types from each survey's first observation, ordered by ``turn``.

    ``decided_by`` is that observation's ``turn``, or null if no inference was made.
    """
    # Aggregate a boolean: a string would make Spark sort all rows before and after the shuffle.
    is_transect = F.min_by(survey_type("precision") == TRANSECT, "turn")
    inferred_types = observations.groupBy("form_key").agg(
        F.min("turn").alias("decided_by"),
        F.when(is_transect, TRANSECT).when(~is_transect, POINT).alias("_implied"),
    )
    fill_exprs = {
        "type_eps": F.coalesce("type_eps", "_implied"),
        "decided_by": F.when(F.isnull("type_eps"), F.col("decided_by")),
    }
    joined = lookup_join(
        surveys, rename_to_survey_key(inferred_types), SURVEY_KEY, origin=origin
    )
    return joined.withColumns(fill_exprs).drop("_implied")


def get_survey_ids(surveys: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the lowest survey id per ``form_key``, as the ``id_releve`` its observations use."""
    by_key = surveys.filter(F.isnotnull(SURVEY_KEY)).groupBy(
        F.col(SURVEY_KEY).alias("form_key")
    )
    return by_key.agg(F.min("id").alias("id_releve"), *aggregates)
