"""Reprocess landed data into the stored tables without modifying the landing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.functions.protocols import (
    POINT_COUNT_PROTOCOL,
    PORTAL_SOURCES,
    matches_like,
)
from dawnchorus.operators import observation_rows
from dawnchorus.operators.dictionaries import with_species_code
from dawnchorus.operators.forms import deduplicate_forms
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.rewrites import StoredTable
from dawnchorus.operators.sizing import fits_broadcast, stage_if_large
from dawnchorus.operators.skipping import prefilter_by_keys
from dawnchorus.operators.surveys import (
    SURVEY_KEY,
    fill_survey_types,
    get_survey_ids,
    build_survey_values,
    upsert_surveys,
    with_new_survey_ids,
)
from dawnchorus.plans.intake import accept_forms, accept_observations
from dawnchorus.plans.listings import list_observations, list_surveys
from dawnchorus.plans.maintenance.differences import (
    SurveyEdit,
    replace_observation_rows,
)
from dawnchorus.plans.publishing import CuratedRelease
from dawnchorus.sources.schemas import SURVEYS
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs


def _refresh_surveys(edit: SurveyEdit, forms: DataFrame, max_id: int) -> DataFrame:
    numbered = stage(with_new_survey_ids(deduplicate_forms(forms), edit.rows, max_id))
    incoming = build_survey_values(numbered, edit.lookups, "new_id")
    return upsert_surveys(edit.rows, stage(incoming)).selectExpr(*SURVEYS, "outcome")


def _accept_observations(
    release: CuratedRelease, needed: DataFrame | None = None
) -> DataFrame:
    raw_observations, crosswalk = release.read("observations_json", "species_codes")
    return with_species_code(
        accept_observations(release, raw_observations, needed), crosswalk
    )


def _get_target_surveys(surveys: DataFrame, sources: str) -> DataFrame:
    """Return ``form_key`` and ``id_releve`` for each key with a survey matching ``sources``."""
    matches_source = F.bool_or(matches_like("source_bdd", sources)).alias("wanted")
    return stage_if_large(
        get_survey_ids(surveys, matches_source).filter("wanted").drop("wanted")
    )


def _to_updates(observations: DataFrame, target_surveys: DataFrame) -> DataFrame:
    """Return the observations that match a target survey as ordered updates."""
    matched = stage_if_large(
        lookup_join(observations, target_surveys, "form_key", "inner")
    )
    return observation_rows.to_ordered_updates(matched)


def _fill_missing_types(surveys: StoredTable, updates: DataFrame) -> None:
    """Fill and write null survey types, shuffling only the affected surveys' observations."""
    untyped = surveys.rows.filter(F.isnull("type_eps"))
    if not fits_broadcast(updates):
        updates = prefilter_by_keys(
            updates, untyped.select(F.col(SURVEY_KEY).alias("form_key"))
        )
    surveys.patch(
        fill_survey_types(untyped, updates).filter(F.isnotnull("decided_by")),
        "type_eps",
    )


def backfill_surveys(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    protocols: str = POINT_COUNT_PROTOCOL,
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Upsert a survey for every landed point-count form and list the survey table."""
    with CuratedRelease(spark, input_dir, output_dir, strict, check_lengths) as release:
        max_ids_future = release.start(release.last_ids)
        forms = accept_forms(release, *release.read("forms_json"), protocols)
        edit = SurveyEdit(release, forms)
        max_id = max_ids_future.result().survey
        surveys = edit.save(_refresh_surveys(edit, forms, max_id), outcome="kept")
    return list_surveys(surveys, max_id, "outcome")


def backfill_observations(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    sources: str = PORTAL_SOURCES,
    zone: str = "UTC",
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Reprocess the landed observations of portal surveys and list the observation table.

    This picks up observations that arrived before their form. Rows are replaced by survey and
    species, so rows without a species code are duplicated on every run; ``backfill_repeatable``
    avoids this.
    """
    with CuratedRelease(spark, input_dir, output_dir, strict, check_lengths) as release:
        surveys = release.surveys
        max_ids_future = release.start(release.last_ids)
        target_surveys = _get_target_surveys(surveys.rows, sources)
        updates = _to_updates(
            _accept_observations(release, target_surveys), target_surveys
        )
        release.start(_fill_missing_types, surveys, updates)
        deletes, inserts = observation_rows.replace_by_species(updates)
        max_id = max_ids_future.result().observation
        replace_observation_rows(release, [deletes], inserts, max_id, zone)
    return list_observations(
        release.observations.result.rows, surveys.rows, max_id
    ).drop("seq")


def backfill_repeatable(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    protocols: str = POINT_COUNT_PROTOCOL,
    sources: str = PORTAL_SOURCES,
    zone: str = "UTC",
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Backfill forms, then observations, publish both tables, and list the observation table.

    Each observation replaces only its own rows, so the job is idempotent apart from generated ids.
    """
    with CuratedRelease(spark, input_dir, output_dir, strict, check_lengths) as release:
        observations_future = release.start(_accept_observations, release)
        max_ids = release.last_ids()
        forms = accept_forms(release, *release.read("forms_json"), protocols)
        edit = SurveyEdit(release, forms, observations_future.result())
        refreshed = stage(_refresh_surveys(edit, forms, max_ids.survey))
        updates = _to_updates(
            observations_future.result(), _get_target_surveys(refreshed, sources)
        )
        surveys_future = release.start(edit.save, fill_survey_types(refreshed, updates))
        deletes = observation_rows.build_source_deletes(updates)
        replace_observation_rows(release, [deletes], updates, max_ids.observation, zone)
    rows = release.observations.result.rows
    return list_observations(rows, surveys_future.result(), max_ids.observation).drop(
        "seq"
    )
