"""Single entry point for publishing the curated tables, so every job runs the same checks.

A release is rejected, leaving the published tables unchanged, if

* it would add an orphaned observation or a survey with a duplicate form key;
* it writes one table from an external source whose ids map to different forms in the output
  folder's other table;
* the new tables would miss or duplicate events that the folder's progress records as applied.

A violation is new if it is absent from the baseline: the output folder's tables, or the input
tables until the folder has both.
"""

from collections.abc import Sequence
from concurrent.futures import Future
from functools import cache, cached_property, partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dawnchorus.operators import constraints, observers
from dawnchorus.operators.change_batch import LastIds, last_ids
from dawnchorus.operators.changes import EVENT_KINDS, filter_by_kind
from dawnchorus.operators.rewrites import StoredTable
from dawnchorus.operators.sizing import fits_broadcast
from dawnchorus.operators.surveys import SURVEY_KEY
from dawnchorus.plans import references
from dawnchorus.sources.releases import InvalidRowsError, Release
from dawnchorus.sources.reuse import get_or_derive_table
from dawnchorus.sources.schemas import ROW_ORDER, TABLES, conform
from dawnchorus.sources.storage import qualify_path
from dawnchorus.sources.tables import (
    Inputs,
    Snapshot,
    has_table,
    read_published,
    read_snapshot,
    read_table,
)

SURVEY_TABLE, OBSERVATION_TABLE = ROW_ORDER
# Ids that an observations-only run reserved for surveys that have not been written yet.
_CREATED_KEYS_TABLE = "created_survey_keys"
_KEYS_SCHEMA = {"id": "bigint", SURVEY_KEY: "string"}
# Progress keys that track which events have been applied to the tables.
_EVENT_PROGRESS_KEYS = (
    "last_seq",
    "merged_seq",
    "merged_ends",
    "starting_ids",
    "surveys_only",
    "cycle",
)


class EventConsistencyError(InvalidRowsError):
    """The tables would not match the events that the output folder records as applied."""


class _MergeScope(NamedTuple):
    """The event ``kinds`` a run applies, its target ``tables`` and the feed's max seq (``end``)."""

    tables: Sequence[str]
    kinds: Sequence[str]
    end: Future[Row]


def create_empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Create empty curated tables as the starting point for a load."""
    return {name: conform(spark.range(0).limit(0), TABLES[name]) for name in ROW_ORDER}


def _sorted_observer_names(accounts: DataFrame) -> DataFrame:
    return observers.observer_names(accounts).orderBy("observer_id")


class CuratedRelease(Release):
    """A release that reads ``surveys`` and ``observations`` from ``inputs`` and may modify them.

    ``borrow`` references unchanged files in place, even outside the output folder.
    ``tidy`` compacts small files left by earlier runs, whether or not this run modifies them.
    ``check_lengths`` treats input as invalid if its values would exceed column length limits.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        output_dir: str | None,
        strict: bool = False,
        check_lengths: bool = False,
        borrow: bool = True,
        tidy: bool = False,
    ):
        super().__init__(spark, output_dir, strict)
        self.inputs = inputs
        self.check_lengths = check_lengths
        self._borrow = borrow
        self._tidy = tidy
        self._wholly_sound = False
        self._tables: dict[str, StoredTable] = {}
        self._given = cache(partial(read_snapshot, spark, inputs))
        self._opening = Lock()
        self._promised: DataFrame | None = None
        self._merge: _MergeScope | None = None
        self._inherits_events = "last_seq" in self.progress

    @property
    def surveys(self) -> StoredTable:
        """The survey table."""
        return self._table(SURVEY_TABLE)

    @property
    def observations(self) -> StoredTable:
        """The observation table."""
        return self._table(OBSERVATION_TABLE)

    def read(self, *names: str) -> list[DataFrame]:
        """Read additional tables from the inputs."""
        return [read_table(self.spark, self.inputs, name) for name in names]

    @cached_property
    def observer_names(self) -> DataFrame:
        """Observer name lookup, cached across runs for large account tables until they change."""
        accounts = self._given("observers_json")
        if fits_broadcast(accounts.rows):
            return observers.observer_names(accounts.rows)
        return get_or_derive_table(
            self, "observer_names", accounts, _sorted_observer_names
        )

    def published_table(self, name: str) -> StoredTable | None:
        """Open the published table in place of the input table, or return None if there is none."""
        if name in self._published:
            self._tables[name] = self._open(name, self._published[name])
            return self._tables[name]
        return None

    def whole_feed(
        self,
        tables: Sequence[str] = (SURVEY_TABLE, OBSERVATION_TABLE),
        kinds: Sequence[str] = EVENT_KINDS,
        repeatable: bool = False,
    ) -> DataFrame:
        """Read the full change feed for a job that applies ``kinds`` without tracking each event.

        A ``seq`` high-water mark is recorded per table and kind. Scheduled runs must resume above
        it, as must later merges into that table, unless this merge is idempotent (``repeatable``).
        """
        if "last_seq" in self.progress:
            raise EventConsistencyError(
                f"Scheduled runs keep {self.folder}; offer them the events instead"
            )
        changes = read_table(self.spark, self.inputs, "landing_changes")
        for name in tables:
            self._require_unmerged(name, changes, kinds)
        max_seq_future = self.start(changes.agg(F.max("seq")).first)
        self._merge = _MergeScope(
            tables, ["repeatable"] if repeatable else kinds, max_seq_future
        )
        return changes

    def forget_progress(self) -> None:
        """Reset event progress so that tables from an external source can be published."""
        self._inherits_events = False
        for key in _EVENT_PROGRESS_KEYS:
            self.progress.pop(key, None)

    def last_ids(self, remember: bool = False) -> LastIds:
        """Return the id high-water marks, so that all jobs assign new ids consistently.

        ``remember`` persists them, so later runs never reuse an id or need to scan for the maximum.
        """
        max_ids = LastIds(*self.progress.get("highest_ids", ()))
        is_current = all(
            self._found(n).files == snap.files for n, snap in self._published.items()
        )
        if "highest_ids" not in self.progress or not is_current:
            scanned_ids = last_ids(*(self._found(name).rows for name in ROW_ORDER))
            max_ids = LastIds(*map(max, max_ids, scanned_ids))
        if remember:
            self.progress.setdefault("starting_ids", max_ids)
            self.progress["highest_ids"] = max_ids
        return max_ids

    def known_keys(self) -> DataFrame:
        """Return the ids and form keys of published surveys, falling back to reserved keys."""
        name = (
            SURVEY_TABLE if SURVEY_TABLE in self.previous.paths else _CREATED_KEYS_TABLE
        )
        return read_published(self.spark, self.folder, name, _KEYS_SCHEMA).select(
            *_KEYS_SCHEMA
        )

    def knows_keys(self) -> bool:
        """Return whether an earlier run assigned survey ids in the output folder."""
        return not self.previous.paths.keys().isdisjoint(
            [SURVEY_TABLE, _CREATED_KEYS_TABLE]
        )

    def promise(self, keys: DataFrame) -> None:
        """Reserve the ``id`` and form key of surveys that new rows refer to but the input lacks."""
        self._promised = keys.select(*_KEYS_SCHEMA)
        if SURVEY_TABLE not in self.previous.paths:
            self.start_writing(_CREATED_KEYS_TABLE, self._promised)

    def cascade(self) -> None:
        """Cascade survey deletes to the published observations after a surveys-only change."""
        if OBSERVATION_TABLE in self._published:
            surveys = self._change(SURVEY_TABLE)
            deleted_ids = surveys.reversed().gains("id").select("value")
            if SURVEY_TABLE not in self._published:
                unmatched_keys = self.known_keys().join(
                    surveys.after.rows, "id", "left_anti"
                )
                deleted_ids = deleted_ids.union(unmatched_keys.select("id"))
            table = self.published_table(OBSERVATION_TABLE)
            table.edit(table.select_keys([deleted_ids.toDF("id_releve")]))

    def hold_both_tables(self) -> None:
        """Wait for all steps, then publish unchanged any curated table the output would lack."""
        self._await_steps()
        for name in ROW_ORDER.keys() - self._published.keys() - self._results().keys():
            self.start(self._table(name).edit)

    def require_sound_keys(self) -> None:
        """Publish only if all ids and form keys are unique and no observation is orphaned."""
        self._wholly_sound = True

    @cached_property
    def _published(self) -> dict[str, Snapshot]:
        published_names = (name for name in ROW_ORDER if name in self.previous.paths)
        return {
            name: read_snapshot(self.spark, self.folder, name)
            for name in published_names
        }

    def _table(self, name: str) -> StoredTable:
        with self._opening:
            if name not in self._tables:
                self._tables[name] = self._open(name, self._given(name))
            return self._tables[name]

    def _open(self, name: str, source: Snapshot) -> StoredTable:
        register = partial(self._enter_curated, name)
        root = qualify_path(self.spark, self.folder)
        published = self._published.get(name)
        return StoredTable(
            name, source, published, register, root, self._borrow, self._tidy
        )

    def _require_unmerged(
        self, name: str, changes: DataFrame, kinds: Sequence[str]
    ) -> None:
        for kind, max_seq in self.progress.get("merged_ends", {}).get(name, {}).items():
            replayed = filter_by_kind(changes, kind).filter(F.col("seq") <= max_seq)
            if (
                kind in kinds
                and self._table(name).is_current
                and not replayed.isEmpty()
            ):
                raise EventConsistencyError(
                    f"{name} in {self.folder} holds the {kind} events up to seq {max_seq}; "
                    "offer only later ones"
                )

    def _enter_curated(
        self, name: str, df: DataFrame, kept_files: Sequence[str]
    ) -> str:
        if (
            self._inherits_events
            and name in self._published
            and not self._table(name).is_current
        ):
            raise EventConsistencyError(
                f"{name} in {self.folder} holds applied events that this input lacks; "
                "name that folder first among the inputs, or rebuild it"
            )
        return self._enter(name, df, kept_files)

    def _empty(self, name: str) -> Snapshot:
        return Snapshot(create_empty_tables(self.spark)[name], None)

    def _found(self, name: str) -> Snapshot:
        """Return a snapshot of an input table, or an empty snapshot if the table is missing."""
        try:
            return self._given(name)
        except FileNotFoundError:
            return self._empty(name)

    def _results(self) -> dict[str, Snapshot]:
        return {
            name: table.result for name, table in self._tables.items() if table.result
        }

    def _change(self, name: str) -> references.Change:
        """Pair a table's baseline, whose violations are tolerated, with the version to publish."""
        if len(self._published) == len(ROW_ORDER):
            before = self._published[name]
        elif has_table(self.spark, self.inputs, SURVEY_TABLE):
            before = self._found(name)
        else:
            before = self._empty(name)
        table = self._tables.get(name)
        is_source = table is not None and (
            before is table.found
            or (table.is_current and before is self._published[name])
        )
        after = (self._published | self._results())[name]
        return references.Change(
            before, after, only_removes=is_source and table.only_removed
        )

    def _faults(
        self, changes: dict[str, references.Change]
    ) -> dict[str, list[DataFrame]]:
        written_tables = list(self._results())
        surveys = changes.get(SURVEY_TABLE)
        violations = {SURVEY_TABLE: [], OBSERVATION_TABLE: []}
        if SURVEY_TABLE in written_tables and surveys.can_gain():
            violations[SURVEY_TABLE].append(references.find_new_duplicate_keys(surveys))
        if len(changes) == len(ROW_ORDER):
            observations = changes[OBSERVATION_TABLE]
            if observations.can_gain():
                violations[OBSERVATION_TABLE].append(
                    references.find_dangling_references(surveys, observations)
                )
            if surveys.reversed().can_gain():
                violations[OBSERVATION_TABLE].append(
                    references.find_orphaned_rows(surveys, observations)
                )
            external_tables = [
                name for name in written_tables if not self._tables[name].is_current
            ]
            if len(external_tables) == 1:
                expected = self._meant_by_rows(
                    rows_are_new=external_tables == [OBSERVATION_TABLE]
                )
                violations[SURVEY_TABLE].append(
                    references.find_mismatched_surveys(
                        observations.after.rows, surveys.after.rows, expected
                    )
                )
        return violations

    def _meant_by_rows(self, rows_are_new: bool) -> DataFrame:
        """Return the survey ids and form keys that the observations were built against."""
        if rows_are_new:
            surveys = self._results().get(SURVEY_TABLE) or self._found(SURVEY_TABLE)
            keys = surveys.rows.select(*_KEYS_SCHEMA)
            return keys if self._promised is None else keys.union(self._promised)
        return (
            self._change(SURVEY_TABLE)
            .before.rows.select(*_KEYS_SCHEMA)
            .union(self.known_keys())
        )

    def _note_merged_events(self) -> None:
        """Update ``merged_ends``, resetting replaced tables. ``merged_seq`` is the overall max."""
        replaced = {
            name for name in self._results() if not self._tables[name].is_current
        }
        previous = self.progress.pop("merged_ends", {})
        seqs_by_table = {
            name: dict(seqs) for name, seqs in previous.items() if name not in replaced
        }
        if self._merge and (max_seq := self._merge.end.result()[0]) is not None:
            for name in self._results().keys() & self._merge.tables:
                seqs = seqs_by_table.setdefault(name, {})
                seqs |= {
                    kind: max(seqs.get(kind, max_seq), max_seq)
                    for kind in self._merge.kinds
                }
        self.progress.pop("merged_seq", None)
        if seqs_by_table:
            merged_seq = max(max(seqs.values()) for seqs in seqs_by_table.values())
            self.progress |= {"merged_ends": seqs_by_table, "merged_seq": merged_seq}

    def _verify(self) -> None:
        super()._verify()
        if not (results := self._results()):
            return
        changes = {name: self._change(name) for name in self._published | results}
        if self.progress.get("surveys_only") and OBSERVATION_TABLE in changes:
            raise EventConsistencyError(
                f"The observation rows in {self.folder} would miss every event"
            )
        if self._wholly_sound:
            constraints.require_sound_keys(
                *(changes[name].after.rows for name in ROW_ORDER)
            )
        elif SURVEY_TABLE in changes:
            constraints.enforce_constraints(self._faults(changes))
        if SURVEY_TABLE in changes:
            self.drop(_CREATED_KEYS_TABLE)
        self._note_merged_events()
        if "highest_ids" in self.progress:
            added = {
                name: change.after.beyond(change.before)
                for name, change in changes.items()
            }
            max_ids = last_ids(*(create_empty_tables(self.spark) | added).values())
            self.progress["highest_ids"] = LastIds(
                *map(max, self.progress["highest_ids"], max_ids)
            )
