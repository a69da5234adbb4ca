"""Build the survey and observation tables from the landed JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.operators.change_batch import last_ids
from dawnchorus.operators.changes import FORM
from dawnchorus.operators.dictionaries import with_species_code
from dawnchorus.operators.forms import (
    parse_survey_forms,
    get_valid_survey_forms,
    deduplicate_forms,
)
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.observation_rows import to_ordered_updates
from dawnchorus.operators.observations import detail_rows, parse_form_observations
from dawnchorus.operators.ordering import (
    get_max_id,
    keep_first,
    with_group_positions,
    with_new_ids,
)
from dawnchorus.operators.payloads import is_valid
from dawnchorus.operators.surveys import (
    SURVEY_KEY,
    rename_to_survey_key,
    fill_survey_types,
    build_survey_values,
    with_new_survey_ids,
)
from dawnchorus.plans import intake
from dawnchorus.plans.listings import list_observations, list_surveys, summarise_surveys
from dawnchorus.plans.maintenance.incremental import clear_event_history
from dawnchorus.plans.publishing import (
    OBSERVATION_TABLE,
    SURVEY_TABLE,
    CuratedRelease,
    create_empty_tables,
)
from dawnchorus.sources.releases import Release
from dawnchorus.sources.schemas import OBSERVATIONS
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import (
    Inputs,
    prepend_source,
    read_published,
    read_table,
    read_tables,
)


def _publish_faults(output_dir: str | None, table: str, parsed: DataFrame) -> DataFrame:
    rejected = parsed.filter(~is_valid()).select(*intake.QUARANTINE_COLUMNS[table])
    with Release(parsed.sparkSession, output_dir) as release:
        return release.write(table, rejected).select("site", "id", F.inline("faults"))


def quarantine_forms(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid survey forms and return one row per invalid field."""
    parsed = parse_survey_forms(read_table(spark, input_dir, "forms_json"))
    return _publish_faults(output_dir, "rejected_forms", parsed).drop("detail_pos")


def quarantine_observations(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Quarantine observations with unparsable species or details and return one row per error."""
    parsed = parse_form_observations(read_table(spark, input_dir, "observations_json"))
    return _publish_faults(output_dir, "rejected_observations", parsed)


def _create_empty_release(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None, *options: bool
) -> CuratedRelease:
    """Create a release that starts from empty tables, ignoring any stored tables in the input."""
    return CuratedRelease(
        spark,
        prepend_source(create_empty_tables(spark), input_dir),
        output_dir,
        *options,
    )


def _with_survey_ids(release: CuratedRelease, forms: DataFrame) -> DataFrame:
    """Add a survey ``id`` to deduplicated forms, reusing ids already assigned in the output folder.

    New ids are deterministic for a given set of new form keys, so they match when the two tables
    are loaded separately.
    """
    if not release.knows_keys():
        return stage(with_new_ids(forms, ["form_key"], after=0))
    known_keys = release.known_keys()
    rows = read_published(
        release.spark, release.folder, OBSERVATION_TABLE, OBSERVATIONS
    )
    max_id = max(last_ids(known_keys, rows).survey, release.last_ids().survey)
    numbered = with_new_survey_ids(forms, known_keys, max_id)
    id_cols = ("id_releve", "new_id")
    return stage(numbered.withColumn("id", F.coalesce(*id_cols)).drop(*id_cols))


def _accept_forms_with_ids(release: CuratedRelease) -> DataFrame:
    accepted = intake.accept_forms(release, *release.read("forms_json"))
    return _with_survey_ids(release, deduplicate_forms(accepted))


def _build_surveys(release: CuratedRelease, forms: DataFrame) -> DataFrame:
    return build_survey_values(forms, intake.read_survey_lookups(release), "id")


def _write_observations(
    release: CuratedRelease, observations: DataFrame, forms: DataFrame, zone: str
) -> DataFrame:
    code_lists, species_codes = release.read("code_lists", "species_codes")
    ids = forms.selectExpr("form_key", "id AS id_releve")
    enriched = with_species_code(
        lookup_join(observations, ids, "form_key", "inner"), species_codes
    )
    rows = detail_rows(enriched, code_lists, zone)
    return release.observations.replace(
        rows, number_by=["source_bdd", "source_id", "detail_pos"]
    )


def load_surveys(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Publish the survey table from valid forms, with one typed and decoded row per form key.

    Invalid forms are quarantined, or fail the load in ``strict`` mode. On reload, existing form
    keys keep their ids, and survey deletions cascade to the published observation rows.
    """
    with _create_empty_release(
        spark, input_dir, output_dir, strict, check_lengths
    ) as release:
        written = release.surveys.replace(
            _build_surveys(release, _accept_forms_with_ids(release))
        )
        release.cascade()
    return list_surveys(written).drop("old_id", "source_id")


def load_observations(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    zone: str = "UTC",
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Publish the observation table, with one row per count detail referencing its survey.

    Invalid observations are quarantined, or fail the load in ``strict`` mode. Update timestamps
    are local time in ``zone``. If the output folder has a survey table, surveys for new forms are
    appended to it.
    """
    with _create_empty_release(
        spark, input_dir, output_dir, strict, check_lengths
    ) as release:
        forms, raw_observations = release.read("forms_json", "observations_json")
        observations_future = release.start(
            intake.accept_observations, release, raw_observations
        )
        forms = intake.apply_length_checks(
            release, FORM, parse_survey_forms(forms)
        ).filter(is_valid())
        keys = _with_survey_ids(release, forms.select("form_key").distinct())
        if surveys := release.published_table(SURVEY_TABLE):
            new_keys = keys.join(surveys.rows, "id", "left_anti")
            new_forms = (
                deduplicate_forms(forms.drop("item"))
                .drop("id")
                .join(new_keys, "form_key")
            )
            surveys.edit(added=stage(_build_surveys(release, stage(new_forms))))
        else:
            release.promise(rename_to_survey_key(keys))
        rows = _write_observations(release, observations_future.result(), keys, zone)
    return list_observations(rows, rename_to_survey_key(keys)).drop("old_id", "seq")


def full_rebuild(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    zone: str = "UTC",
    strict: bool = False,
    check_lengths: bool = False,
) -> DataFrame:
    """Rebuild both curated tables from the landing tables and return a summary per survey.

    If a form has no survey type, the type comes from its first observation. The tables are
    published together, and only if their keys are unique and every observation row references an
    existing survey. The change event history is cleared, so the next scheduled run applies every
    event it receives.
    """
    with _create_empty_release(
        spark, input_dir, output_dir, strict, check_lengths
    ) as release:
        clear_event_history(release)
        release.require_sound_keys()
        raw_observations = read_table(spark, input_dir, "observations_json")
        observations_future = release.start(
            intake.accept_observations, release, raw_observations
        )
        forms = _accept_forms_with_ids(release)
        observations = observations_future.result()
        write_future = release.start(
            _write_observations, release, observations, forms, zone
        )
        typed = fill_survey_types(
            _build_surveys(release, forms), to_ordered_updates(observations)
        )
        surveys = release.surveys.replace(typed)
    summary_cols = [
        SURVEY_KEY,
        "source_bdd",
        "survey_date",
        "carre_numnat",
        "altitude",
        "type_eps",
    ]
    return summarise_surveys(surveys, write_future.result(), *summary_cols)


def assign_survey_ids(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Assign consecutive ids to form keys that have no survey yet.

    Ids start after the maximum stored id and are ordered by each key's first (site, id).
    """
    forms, stored = read_tables(spark, input_dir, "forms_json", "stored_surveys")
    order_by = ["first_site", "first_id"]
    landed = (
        get_valid_survey_forms(forms)
        .select("form_key", "site", "id")
        .toDF(SURVEY_KEY, *order_by)
    )
    stored_keys = stored.select(SURVEY_KEY).distinct()
    new_keys = keep_first(landed, [SURVEY_KEY], order_by).join(
        stored_keys, SURVEY_KEY, "left_anti"
    )
    new_id = F.col("position") + get_max_id(stored)
    return with_group_positions(new_keys, [], order_by).select(
        SURVEY_KEY, *order_by, new_id.alias("id")
    )
