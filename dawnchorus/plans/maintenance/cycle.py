"""Run repairs, change feed updates and cleanups in sequence on the two published curated tables.

Each stage commits both tables, the feed progress and its stage number in a single release. Every
stage therefore passes the ``publishing`` checks, readers never see partial results, and an
interrupted cycle resumes where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.ordering import with_group_positions
from dawnchorus.operators.surveys import SURVEY_KEY
from dawnchorus.plans.listings import with_old_id
from dawnchorus.plans.maintenance import cleanups, incremental, repairs
from dawnchorus.plans.maintenance.differences import MergeRules
from dawnchorus.plans.publishing import CuratedRelease
from dawnchorus.sources.releases import current_manifest
from dawnchorus.sources.scratch import scratch_folder, scratch_scope, stage_with_count
from dawnchorus.sources.tables import Inputs, prepend_source, read_curated, read_table


def _apply_changes(release: CuratedRelease, changes: DataFrame) -> None:
    if unprocessed := incremental.find_unseen(release, changes):
        incremental.apply_unseen(release, unprocessed, MergeRules())


def _apply_older_half(release: CuratedRelease) -> None:
    (changes,) = release.read("landing_changes")
    seq_numbers, count = stage_with_count(changes.select("seq").distinct())
    if (
        midpoint := with_group_positions(seq_numbers, [], ["seq"])
        .filter(F.col("position") == count // 2)
        .first()
    ):
        _apply_changes(release, changes.filter(F.col("seq") <= midpoint.seq))


def _apply_full_feed(release: CuratedRelease) -> None:
    _apply_changes(release, *release.read("landing_changes"))


STAGES = (
    cleanups.drop_piled_up_rows,
    repairs.reset_update_times,
    _apply_older_half,
    cleanups.refresh_species_codes,
    cleanups.mend_constraints,
    cleanups.fold_doubled_visits,
    _apply_full_feed,
)


def _build_listing(spark: SparkSession, folder: str) -> DataFrame:
    (surveys, rows), starting_ids = read_curated(
        spark, folder
    ), incremental.starting_ids(spark, folder)
    surveys = with_old_id(surveys, starting_ids.survey).selectExpr(
        "id AS id_releve",
        "old_id AS survey_old_id",
        f"{SURVEY_KEY} AS form_key",
        "observateur",
        "type_eps",
    )
    lineage_exprs = [
        f"nvl2(old_id, NULL, {name}) AS {name}" for name in ("seq", "detail_pos")
    ]
    rows = with_old_id(rows, starting_ids.observation).selectExpr(
        "id",
        "id_releve",
        "old_id",
        *lineage_exprs,
        "codesp_euring",
        "nombre",
        "update_ts",
    )
    empty_surveys = surveys.join(
        rows.select("id_releve").distinct(), "id_releve", "left_anti"
    )
    listing = lookup_join(rows, surveys, "id_releve").unionByName(
        empty_surveys, allowMissingColumns=True
    )
    return listing.select(*surveys.columns[1:], *rows.columns[2:])


def maintenance_cycle(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    label: str = "first",
) -> DataFrame:
    """Clean, repair and update both curated tables in one folder, and list rows with their surveys.

    The stages are: remove duplicate observation rows, repair update timestamps, apply the older
    half of the feed, recode species, enforce constraints, retire duplicate surveys, and apply the
    rest of the feed. Events that exceed length limits are quarantined, so the final tables satisfy
    all constraints. Tables are read from the output folder if present, otherwise from the input.

    A rerun with the same ``label`` resumes at the first incomplete stage, or only applies new
    events if all stages are complete. A different label, such as the month, starts a new cycle.
    """
    output_dir = output_dir or scratch_folder(spark)
    inputs = prepend_source(output_dir, input_dir)
    completed_stages = (
        current_manifest(spark, output_dir).progress.get("cycle", {}).get(label, 0)
    )
    for stage_number, run_stage in enumerate(
        STAGES[completed_stages:], completed_stages + 1
    ):
        release = CuratedRelease(
            spark, inputs, output_dir, check_lengths=True, borrow=False
        )
        with scratch_scope(spark), release:
            release.last_ids(remember=True)
            run_stage(release)
            release.hold_both_tables()
            release.progress["cycle"] = {label: stage_number}
    if completed_stages == len(STAGES):
        changes = read_table(spark, input_dir, "landing_changes")
        incremental.apply_new_changes(
            spark, changes, input_dir, output_dir, check_lengths=True
        )
    return _build_listing(spark, output_dir)
