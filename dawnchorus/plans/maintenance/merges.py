"""Merge the change feed into the stored tables.

The result is equivalent to applying events one by one in ``seq`` order. Redelivered events are
deduplicated, invalid events are quarantined (or fail a ``strict`` run), and the input tables are
not modified. With ``check_lengths``, an event is also invalid if one of its values is too long
for its column. New ``update_ts`` values are wall-clock time in ``zone``. For a table already in
the output folder, only files containing a changed row are rewritten.

These jobs apply the full feed, so they reject an output folder maintained by scheduled runs and a
feed whose events were already merged into the same table. Pass only newer events to later runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.functions.protocols import SURVEY_PROTOCOLS, matches_like
from dawnchorus.operators.change_batch import BY_SOURCE, BY_SPECIES, ChangeBatch
from dawnchorus.operators.changes import (
    ACCEPTED,
    FORM,
    EVENT_KINDS,
    OBSERVATION,
    is_delete,
    filter_by_kind,
    triage,
)
from dawnchorus.operators.forms import FORM_COLUMNS, extract_form_values
from dawnchorus.operators.observations import DETAIL_ARRAYS
from dawnchorus.operators.ordering import with_group_positions
from dawnchorus.operators.skipping import pruned_join, filter_by_keys
from dawnchorus.operators.surveys import (
    SURVEY_KEY,
    rename_to_survey_key,
    fill_survey_types,
)
from dawnchorus.plans.intake import accept_changes
from dawnchorus.plans.listings import list_observations, list_surveys
from dawnchorus.plans.maintenance.differences import (
    SurveyEdit,
    replace_observation_rows,
)
from dawnchorus.plans.publishing import OBSERVATION_TABLE, SURVEY_TABLE, CuratedRelease
from dawnchorus.sources.releases import Release
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_table


def merge_form_changes(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Merge form events into the survey table and list each survey with its ``outcome``."""
    with CuratedRelease(spark, input_dir, output_dir, strict, check_lengths) as release:
        last_ids_future = release.start(release.last_ids)
        events = accept_changes(
            release, release.whole_feed([SURVEY_TABLE], [FORM]), [FORM]
        )
        edit = SurveyEdit(release, events[FORM])
        batch = ChangeBatch(events, edit.rows, last_ids_future.result().survey)
        surveys = edit.save(batch.merge_forms(edit.rows, edit.lookups), outcome="kept")
        release.cascade()
    return list_surveys(surveys, last_ids_future.result().survey, "outcome")


def cascade_form_deletes(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Cascade form deletes to their surveys and observation rows, and report what was deleted.

    Only files containing a deleted row are rewritten.
    """
    report_columns = ["id", SURVEY_KEY, "source_bdd", "delete_seq"]
    with CuratedRelease(spark, input_dir, output_dir) as release:
        surveys = release.surveys
        observations = release.observations
        changes = release.whole_feed(kinds=[FORM], repeatable=True)
        deletes = filter_by_kind(changes, FORM).filter(is_delete())
        deleted_keys = (
            extract_form_values(deletes, "form_key", "protocol_name")
            .filter(matches_like("protocol_name", SURVEY_PROTOCOLS))
            .groupBy("form_key")
            .agg(F.min("seq").alias("delete_seq"))
        )
        matched_surveys = pruned_join(
            surveys.rows, rename_to_survey_key(deleted_keys), SURVEY_KEY
        )
        deleted_surveys = surveys.select(
            matched_surveys.hint("rebalance"), *report_columns[1:]
        )
        release.start(surveys.edit, deleted_surveys)
        orphaned = filter_by_keys(
            observations.rows, deleted_surveys.marks.selectExpr("id AS id_releve")
        )
        deleted_observations = observations.select(orphaned, "nombre")
        observations.edit(deleted_observations)
    delete_counts = deleted_observations.marks.groupBy(
        F.col("id_releve").alias("id")
    ).agg(F.count("*").alias("removed_rows"), F.sum("nombre").alias("removed_birds"))
    return (
        deleted_surveys.marks.select(*report_columns)
        .join(delete_counts, "id", "left")
        .fillna(0, "removed_rows")
    )


def infer_survey_type(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Classify untyped surveys as point counts or transects from their first observation event."""
    with CuratedRelease(spark, input_dir, output_dir) as release:
        changes = release.whole_feed([SURVEY_TABLE], [OBSERVATION], repeatable=True)
        events = triage(changes.filter(~is_delete()), OBSERVATION)
        accepted = events.filter(F.col("route") == ACCEPTED).withColumnRenamed(
            "seq", "turn"
        )
        table = release.surveys
        typed = fill_survey_types(table.rows, accepted)
        surveys = stage(
            typed.selectExpr(*table.locator, "type_eps", "decided_by AS decided_seq")
        )
        table.patch(surveys.filter(F.isnotnull("decided_seq")), "type_eps")
    return surveys.select("id", "type_eps", "decided_seq")


def apply_changes_surveys(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Apply form and observation events to the survey table and list the result.

    Form events insert, update and delete surveys; observation events determine their type.
    """
    with CuratedRelease(spark, input_dir, output_dir, strict, check_lengths) as release:
        changes = release.whole_feed([SURVEY_TABLE])
        last_ids_future = release.start(release.last_ids)
        events = accept_changes(release, changes, unused=DETAIL_ARRAYS)
        edit = SurveyEdit(release, events[FORM], events[OBSERVATION])
        batch = ChangeBatch(events, edit.rows, last_ids_future.result().survey)
        surveys = edit.save(
            batch.settle_types(batch.merge_forms(edit.rows, edit.lookups))
        )
        release.cascade()
    return list_surveys(surveys, last_ids_future.result().survey)


def _merge_into_observations(
    release: CuratedRelease, kinds: Sequence[str], replace_by: str, zone: str
) -> DataFrame:
    changes = release.whole_feed([OBSERVATION_TABLE], kinds)
    surveys = release.surveys.found.rows
    last_ids_future = release.start(release.last_ids)
    events = accept_changes(release, changes, kinds, unused=FORM_COLUMNS)
    last_ids = last_ids_future.result()
    batch = ChangeBatch(events, surveys, last_ids.survey)
    if FORM in kinds:
        release.promise(batch.created_keys())
    delete_keys, inserts = batch.observation_changes(
        *release.read("species_codes"), replace_by
    )
    replace_observation_rows(release, delete_keys, inserts, last_ids.observation, zone)
    survey_keys = surveys.select("id", SURVEY_KEY).union(batch.created_keys())
    return list_observations(
        release.observations.result.rows, survey_keys, last_ids.observation
    )


def merge_observation_changes(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    replace_by: str = BY_SPECIES,
    zone: str = "UTC",
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Merge observation events into the observation table, leaving surveys unchanged."""
    with CuratedRelease(spark, input_dir, output_dir, strict, check_lengths) as release:
        return _merge_into_observations(release, [OBSERVATION], replace_by, zone)


def apply_changes_observations(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    zone: str = "UTC",
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Apply form and observation events to the observation table and list the result.

    An update replaces all rows with the same survey and species. The survey table is not written
    here; ``created_survey_keys`` maps each new survey id to its form.
    """
    with CuratedRelease(spark, input_dir, output_dir, strict, check_lengths) as release:
        return _merge_into_observations(release, EVENT_KINDS, BY_SPECIES, zone)


def apply_changes_by_source(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    zone: str = "UTC",
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Apply the feed so that each observation replaces only its own rows, and list the result.

    Unlike replacing by species, this neither deletes other observations of the same survey and
    species nor accumulates duplicates.
    """
    with CuratedRelease(spark, input_dir, output_dir, strict, check_lengths) as release:
        return _merge_into_observations(release, EVENT_KINDS, BY_SOURCE, zone)


def survey_version_history(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Publish every version of each survey in the feed with its validity interval (SCD Type 2)."""
    changes = read_table(spark, input_dir, "landing_changes")
    accepted = triage(changes, FORM).filter(F.col("route") == ACCEPTED)
    events = accepted.filter(F.isnotnull("form_key")).select(
        "form_key",
        "seq",
        "op",
        "landed_ts",
        "site",
        "survey_date",
        "point_num",
        "visit",
    )
    sequenced = with_group_positions(
        stage(events), ["form_key"], ["seq"], ["landed_ts", "op"], ~is_delete()
    )
    history = sequenced.filter(~is_delete()).selectExpr(
        "form_key",
        "seq AS from_seq",
        "following.seq AS to_seq",
        "CAST(position AS INT) AS version_no",
        "landed_ts AS valid_from",
        "following.landed_ts AS valid_to",
        "following.op AS ended_by",
        "site AS source_bdd",
        "survey_date",
        "point_num",
        "visit AS visit_number",
    )
    with Release(spark, output_dir) as release:
        return release.write("survey_history", history)
