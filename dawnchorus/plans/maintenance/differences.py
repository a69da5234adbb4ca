"""Compute the diff a batch of events makes to the curated tables and write only that diff."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.functions.geometry import to_lambert93
from dawnchorus.operators.change_batch import BY_SPECIES, ChangeBatch, LastIds
from dawnchorus.operators.changes import DELETE, FORM
from dawnchorus.operators.elevation import prune_tiles
from dawnchorus.operators.joins import unique_key_join
from dawnchorus.operators.observation_rows import build_detail_rows
from dawnchorus.operators.rewrites import RowSelection, StoredTable
from dawnchorus.operators.skipping import push_down_key_filter, filter_by_keys
from dawnchorus.operators.surveys import SurveyLookups, rename_to_survey_key
from dawnchorus.plans.intake import read_survey_lookups
from dawnchorus.plans.publishing import CuratedRelease
from dawnchorus.sources.schemas import SURVEYS, conform
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.storage import is_plain_scan

_POSITION_TOLERANCE_METRES = 0.001


class MergeRules(NamedTuple):
    """How updated observations replace rows, and the time zone of new ``update_ts`` values."""

    replace_by: str = BY_SPECIES
    zone: str = "UTC"


def _compare_surveys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each survey's latest values, ``change_kind`` if any, and previous row (``was``)."""
    equality_checks = [
        f"old.{name} <=> new.{name}" for name in SURVEYS if name != "geom"
    ] + [
        f"(old.{axis} <=> new.{axis} OR abs(old.{axis} - new.{axis}) <= {_POSITION_TOLERANCE_METRES})"
        for axis in ("geom.x", "geom.y")
    ]
    change_kind = (
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' "
        f"WHEN {' AND '.join(equality_checks)} THEN NULL ELSE 'update' END AS change_kind"
    )
    old = before.select(
        "id", F.struct(*SURVEYS).alias("old"), F.struct("*").alias("was")
    )
    joined = old.join(after.select("id", F.struct(*SURVEYS).alias("new")), "id", "full")
    compared = joined.selectExpr("coalesce(new, old) AS survey", change_kind, "was")
    return compared.select("survey.*", "change_kind", "was")


def _find_surveys_by_form_key(
    table: StoredTable, key_sources: Iterable[DataFrame]
) -> DataFrame:
    """Return the surveys matching any ``form_key`` in ``key_sources``, with their file location."""
    keys = reduce(
        DataFrame.union, (df.select("form_key") for df in key_sources)
    ).distinct()
    return stage(filter_by_keys(table.rows, rename_to_survey_key(keys)))


def _read_pruned_lookups(release: CuratedRelease, forms: DataFrame) -> SurveyLookups:
    """Read the lookup tables, pruning the scans by the forms' observers and positions."""
    code_lists, names, tiles = read_survey_lookups(release)
    position = to_lambert93(F.col("longitude"), F.col("latitude"))
    tiles = prune_tiles(forms.select(position.alias("geom")), tiles)
    if is_plain_scan(names):
        names = push_down_key_filter(names, forms.select("observer_id"))
    return SurveyLookups(code_lists, names, tiles)


def _apply_survey_diff(
    table: StoredTable, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Apply the diff and return it with its ``change_kind``. ``before`` needs file locations."""
    diff = stage(_compare_surveys(before, after).dropna(subset="change_kind"))
    stale_rows = table.select(diff.filter("change_kind != 'insert'").select("was.*"))
    table.edit(stale_rows, diff.filter("change_kind != 'delete'"))
    return diff.drop("was")


class SurveyEdit:
    """The survey ``rows`` that staged forms and observations can affect, and the forms' lookups.

    If the table is already in the output folder, ``rows`` contains only the surveys with matching
    form keys, and only files that actually change are rewritten. Otherwise the table has to be
    copied there anyway, so ``rows`` is the full table and no diff is computed.
    """

    def __init__(
        self, release: CuratedRelease, forms: DataFrame, *observations: DataFrame
    ):
        self._table = release.surveys
        if self._table.is_current:
            self._located = _find_surveys_by_form_key(
                self._table, [forms, *observations]
            )
            self.rows = self._located.drop("file")
            self.lookups = _read_pruned_lookups(release, forms)
        else:
            self.rows = self._table.found.rows
            self.lookups = read_survey_lookups(release)

    def save(self, updated: DataFrame, **extra_columns: str) -> DataFrame:
        """Replace ``rows`` with ``updated`` and return the full table.

        ``extra_columns`` maps additional output columns to their default for all other surveys.
        """
        if not self._table.is_current:
            return self._table.replace(updated, list(extra_columns))
        updated = stage(
            conform(updated, SURVEYS | dict.fromkeys(extra_columns, "string"))
        )
        _apply_survey_diff(self._table, self._located, updated)
        unaffected = unique_key_join(
            self._table.found.rows, self.rows.select("id"), "id", "left_anti"
        )
        defaults = (F.lit(value).alias(name) for name, value in extra_columns.items())
        return updated.unionByName(unaffected.select("*", *defaults))


def replace_observation_rows(
    release: CuratedRelease,
    delete_keys: Sequence[DataFrame],
    inserts: DataFrame,
    last_id: int,
    zone: str,
) -> tuple[RowSelection, DataFrame]:
    """Apply deletes and inserts to the observation table; return the deleted and inserted rows."""
    new_rows = build_detail_rows(inserts, *release.read("code_lists"), last_id, zone)
    staged_future = release.start(stage, new_rows)
    deleted = release.observations.select_keys(delete_keys)
    release.observations.edit(deleted, staged_future.result())
    return deleted, staged_future.result()


class BatchRun:
    """Applies a batch of accepted form and observation events to the tables of a release.

    Scans are pruned by the events' keys, and only files containing a changed row are rewritten.
    New rows get ids above ``last``.
    """

    def __init__(
        self, release: CuratedRelease, events: Mapping[str, DataFrame], last: LastIds
    ):
        self._release = release
        self._forms = events[FORM]
        self._last = last
        self._lookups = release.start(self._lookups_if_needed)
        self._concerned = _find_surveys_by_form_key(release.surveys, events.values())
        self.batch = ChangeBatch(
            events, self._concerned, last.survey, serial=True, only_holders=True
        )

    def _lookups_if_needed(self) -> SurveyLookups | None:
        """Read the lookups if the batch has form upserts.

        They depend only on the forms, so they can load concurrently with the stored surveys.
        """
        upserts = self._forms.filter(~F.col("op").eqNullSafe(DELETE))
        return (
            None if upserts.isEmpty() else _read_pruned_lookups(self._release, upserts)
        )

    def _merged_surveys(self) -> DataFrame:
        before = self._concerned.drop("file")
        if not self.batch.upserts_forms():
            return self.batch.spared(before)
        return self.batch.merge_forms(before, self._lookups.result())

    def change_surveys(self) -> DataFrame:
        """Update the survey table and return the changed rows with their ``change_kind``."""
        typed_surveys = self.batch.settle_types(self._merged_surveys())
        return _apply_survey_diff(self._release.surveys, self._concerned, typed_surveys)

    def change_observations(self, rules: MergeRules) -> tuple[RowSelection, DataFrame]:
        """Update the observation table and return the deleted and inserted rows."""
        (species_codes,) = self._release.read("species_codes")
        delete_keys, inserts = self.batch.observation_changes(
            species_codes, rules.replace_by
        )
        return replace_observation_rows(
            self._release, delete_keys, inserts, self._last.observation, rules.zone
        )
