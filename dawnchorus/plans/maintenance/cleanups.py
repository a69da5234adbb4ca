"""Clean up invalid, redundant, duplicate and stale curated rows, and compact small files.

Each job is idempotent, publishes the remaining rows and saves removed rows to separate tables.
It scans a few narrow columns to find the affected rows and rewrites only the files containing them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.functions.protocols import PORTAL_SOURCES
from dawnchorus.operators import constraints
from dawnchorus.operators.dictionaries import with_species_code
from dawnchorus.operators.joins import lookup_join, unique_key_join
from dawnchorus.operators.observations import parse_form_observations
from dawnchorus.operators.ordering import with_group_positions
from dawnchorus.operators.payloads import is_valid
from dawnchorus.operators.rewrites import StoredTable
from dawnchorus.operators.skipping import pruned_join, prefiltered_join
from dawnchorus.operators.surveys import SURVEY_KEY
from dawnchorus.plans.audits.duplicates import find_duplicate_visits
from dawnchorus.plans.audits.integrity import SURVEY_TYPES
from dawnchorus.plans.maintenance.incremental import EVENT_HISTORY
from dawnchorus.plans.publishing import CuratedRelease
from dawnchorus.sources import history
from dawnchorus.sources.schemas import (
    OBSERVATION_LENGTHS,
    OBSERVATION_VALUES,
    SURVEY_LENGTHS,
)
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs

_OUTCOME_COLUMNS = ["outcome", "rule_name", "survey_id"]


def _validate_surveys(table: StoredTable) -> DataFrame:
    """Return each survey's ``outcome``, rejecting ``rule_name`` and resolved ``survey_id``."""
    surveys = table.rows
    violation = F.when(constraints.exceeds_max_length(SURVEY_LENGTHS), "length")
    violation = violation.when(~F.col("type_eps").isin(*SURVEY_TYPES), "allowed")
    valid_surveys = surveys.filter(violation.isNull() & F.isnotnull(SURVEY_KEY))
    survivors = valid_surveys.groupBy(SURVEY_KEY).agg(F.min("id").alias("holder"))
    survey_id = F.coalesce("holder", F.when(violation.isNull(), F.col("id")))
    outcome = F.when(survey_id == F.col("id"), "kept").when(
        survey_id.isNotNull(), "merged"
    )
    return lookup_join(surveys, survivors, SURVEY_KEY).select(
        *table.locator,
        outcome.otherwise("rejected").alias("outcome"),
        F.when(survey_id.isNull(), violation).alias("rule_name"),
        survey_id.alias("survey_id"),
    )


def _validate_observations(table: StoredTable, survey_outcomes: DataFrame) -> DataFrame:
    """Return ``outcome``, ``rule_name`` and ``survey_id`` for each observation row."""
    rows = table.rows.withColumn(
        "is_long", constraints.exceeds_max_length(OBSERVATION_LENGTHS)
    )
    targets = survey_outcomes.selectExpr("id AS id_releve", "survey_id AS target")
    violation = F.when(F.col("is_long"), "length")
    violation = violation.when(
        F.expr("id_releve IS NOT NULL AND target IS NULL"), "reference"
    )
    outcome = F.when(violation.isNotNull(), "rejected").when(
        F.expr("target != id_releve"), "moved"
    )
    return lookup_join(rows, targets, "id_releve").select(
        *table.locator,
        outcome.otherwise("kept").alias("outcome"),
        violation.alias("rule_name"),
        F.when(violation.isNull(), F.col("target")).alias("survey_id"),
    )


def mend_constraints(release: CuratedRelease) -> DataFrame:
    """Run the ``enforce_constraints`` logic within an existing release."""
    release.require_sound_keys()
    surveys = stage(_validate_surveys(release.surveys))
    dropped = release.surveys.select(
        surveys.filter("outcome != 'kept'"), *_OUTCOME_COLUMNS
    )
    quarantined = dropped.whole_rows(*_OUTCOME_COLUMNS).fillna({"rule_name": "unique"})
    release.quarantine("rejected_stored_surveys", quarantined)
    release.start(release.surveys.edit, dropped)

    rows = stage(_validate_observations(release.observations, surveys))
    affected = release.observations.select(
        rows.filter("outcome != 'kept'"), *_OUTCOME_COLUMNS
    )
    full_rows = stage(affected.whole_rows(*_OUTCOME_COLUMNS))
    release.quarantine(
        "rejected_stored_observations", full_rows.filter("outcome = 'rejected'")
    )
    reassigned = full_rows.filter("outcome = 'moved'").withColumn(
        "id_releve", F.col("survey_id")
    )
    release.observations.edit(affected, reassigned)
    survey_report = surveys.selectExpr(
        "'stored_surveys' AS table_name", "id", *_OUTCOME_COLUMNS
    )
    return survey_report.union(
        rows.selectExpr("'stored_observations'", "id", *_OUTCOME_COLUMNS)
    )


def enforce_constraints(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Enforce all constraints, publish both curated tables and return each row's outcome.

    For each form key, the lowest-id survey that passes the length and type checks is kept; the
    others are merged into it and their observation rows reassigned. Any remaining invalid rows are
    rejected. Merged and rejected rows are quarantined in full, or fail the run in ``strict`` mode.
    """
    with CuratedRelease(spark, input_dir, output_dir, strict) as release:
        return mend_constraints(release)


def drop_piled_up_rows(release: CuratedRelease) -> DataFrame:
    """Run the ``remove_piled_up_rows`` logic within an existing release."""
    table = release.observations
    source_key = ["source_bdd", "source_id"]
    rows = table.rows.select(*table.locator, *source_key)
    row_counts = stage(
        rows.dropna(subset=source_key).groupBy(*source_key).count().filter("count > 1")
    )
    (raw_observations,) = release.read("observations_json")
    candidates = prefiltered_join(
        raw_observations, row_counts.toDF("site", "id", "held"), ["site", "id"]
    )
    excess_count = F.col("held") - F.greatest(F.array_size("counts"), F.lit(1))
    excess = (
        parse_form_observations(candidates)
        .filter(is_valid())
        .select("site", "id", excess_count)
    )
    excess = stage(excess.toDF(*source_key, "surplus").filter("surplus > 0"))
    ranked = with_group_positions(
        prefiltered_join(rows, excess, source_key), source_key, ["id"]
    )
    removed = table.select(ranked.filter("position <= surplus"))
    release.start_writing("piled_up_rows", removed.whole_rows())
    return table.edit(removed).select("id", "id_releve", *OBSERVATION_VALUES)


def remove_piled_up_rows(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Remove duplicates left by updates and backfills, then publish and list the observation table.

    A valid landed observation should have one row per detail, and at least one. If it has more,
    the rows with the highest ids are kept and the rest are moved to ``piled_up_rows``.
    """
    with CuratedRelease(spark, input_dir, output_dir) as release:
        return drop_piled_up_rows(release)


def _resolve_duplicate_visit_rows(
    table: StoredTable, survivors: DataFrame
) -> DataFrame:
    """Return the rows of duplicate visits with ``survivor_id``; ``stays`` flags those to keep."""
    portal_id = F.when(F.isnull("codesp_euring"), F.col("vn_is_species"))
    species_key = F.struct("codesp_euring", portal_id).alias("species")
    rows = table.rows.select(*table.locator, species_key, "nombre")
    duplicate_rows = stage(pruned_join(rows, survivors, "id_releve"))
    counts = duplicate_rows.groupBy("survivor_id", "species", "id_releve")
    counts = counts.agg(F.sum(F.greatest("nombre", F.lit(0))).alias("birds"))
    top_survey_id = F.min_by("id_releve", F.struct(-F.col("birds"), "id_releve")).alias(
        "winner"
    )
    top_surveys = counts.groupBy("survivor_id", "species").agg(top_survey_id)
    joined = lookup_join(duplicate_rows, top_surveys, ["survivor_id", "species"])
    return joined.withColumn("stays", F.expr("id_releve = winner"))


def fold_doubled_visits(
    release: CuratedRelease, sources: str = PORTAL_SOURCES
) -> DataFrame:
    """Run the ``retire_duplicate_surveys`` logic within an existing release."""
    surveys = release.surveys
    observations = release.observations
    duplicates = find_duplicate_visits(surveys.rows, sources).selectExpr(
        "id", "first_id AS survivor_id"
    )
    duplicates = stage(duplicates)
    redundant_surveys = pruned_join(
        surveys.rows, duplicates.filter("id != survivor_id"), "id"
    )
    retired = surveys.select(redundant_surveys, "survivor_id")
    release.start_writing("retired_surveys", retired.whole_rows("survivor_id"))
    release.start(surveys.edit, retired)

    resolved = _resolve_duplicate_visit_rows(
        observations, duplicates.withColumnRenamed("id", "id_releve")
    )
    outcome_cols = ["survivor_id", "stays"]
    affected = observations.select(
        resolved.filter("NOT stays OR id_releve != survivor_id"), *outcome_cols
    )
    full_rows = stage(affected.whole_rows(*outcome_cols))
    release.start_writing(
        "retired_observations", full_rows.filter("NOT stays").drop("stays")
    )
    reassigned = full_rows.filter("stays")
    remaining = observations.edit(
        affected, reassigned.withColumn("id_releve", F.col("survivor_id"))
    )
    joined = unique_key_join(
        remaining, reassigned.selectExpr("id", "id_releve AS left"), "id", "left"
    )
    old_survey_id = F.coalesce("left", "id_releve").alias("old_releve")
    return joined.select("id", "id_releve", old_survey_id, *OBSERVATION_VALUES)


def retire_duplicate_surveys(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    sources: str = PORTAL_SOURCES,
) -> DataFrame:
    """Merge duplicate surveys of each visit into its first survey and list the observation rows.

    For each species, rows from the survey with the highest bird count are kept and reassigned to
    the surviving survey, which avoids double counting without losing any species. Removed records
    are written to ``retired_surveys`` and ``retired_observations``.
    """
    with CuratedRelease(spark, input_dir, output_dir) as release:
        return fold_doubled_visits(release, sources)


def compact_curated_tables(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Compact both curated tables into evenly sized, sorted files and return row counts per source.

    Every change adds small files and keeps referencing older ones, including input files.
    Compaction restores scan performance and removes all dependencies on earlier files. The folder's
    event history is also compacted to one row per event and one per subject.
    """
    with CuratedRelease(spark, input_dir, output_dir) as release:
        tables = {
            "stored_surveys": release.surveys,
            "stored_observations": release.observations,
        }
        futures = {
            name: release.start(table.replace, table.rows)
            for name, table in tables.items()
        }
        for name, merge in EVENT_HISTORY.items():
            release.start(history.merge_all, release, name, merge)
    survey_counts, observation_counts = (
        future.result().groupBy(F.lit(name).alias("table_name"), "source_bdd").count()
        for name, future in futures.items()
    )
    return survey_counts.union(observation_counts).withColumnRenamed(
        "count", "stored_rows"
    )


def refresh_species_codes(release: CuratedRelease) -> DataFrame:
    """Run the ``recode_species`` logic within an existing release."""
    table, (species_codes,) = release.observations, release.read("species_codes")
    outcome = (
        F.when(F.isnull("vn_is_species"), "no_portal_id")
        .when(F.isnull("codesp_euring"), "unmapped")
        .when(F.isnull("old_code"), "filled")
        .when(F.expr("old_code != codesp_euring"), "changed")
        .otherwise("same")
    )
    rows = table.rows.withColumnRenamed("codesp_euring", "old_code")
    recoded = with_species_code(rows, species_codes).withColumns(
        {"outcome": outcome, "codesp_euring": F.coalesce("codesp_euring", "old_code")}
    )
    table.patch(recoded.filter("outcome IN ('filled', 'changed')"), "codesp_euring")
    return recoded.select("id", "vn_is_species", "old_code", "codesp_euring", "outcome")


def recode_species(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Update stored species codes from the current crosswalk and list the observation rows.

    Only the portal species id is needed, not the landed payload. Rows with no code in the
    crosswalk keep their existing code.
    """
    with CuratedRelease(spark, input_dir, output_dir) as release:
        return refresh_species_codes(release)
