"""Compute the net effect of a batch of change events, as if applied in ``seq`` order.

Events are not replayed. The final state depends on only a few events per key. Simple
aggregations find them, so the cost stays low even for hot keys:

* A form's last delete removes every survey with its key, along with their observation rows.
* The first upsert after that creates the final survey; the last upsert supplies its values.
* The first observation after that last upsert determines the type, if the form left it unset.
* An observation's rows are retained if it arrived while that survey existed and no later event
  deleted or replaced them.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.operators import observation_rows
from dawnchorus.operators.changes import FORM, OBSERVATION, is_delete, filter_by_kind
from dawnchorus.operators.dictionaries import with_species_code
from dawnchorus.operators.forms import FORM_COLUMNS
from dawnchorus.operators.joins import lookup_join, unique_key_join
from dawnchorus.operators.ordering import with_group_positions, with_new_ids
from dawnchorus.operators.sizing import stage_if_large
from dawnchorus.operators.surveys import (
    SURVEY_KEY,
    SurveyLookups,
    rename_to_survey_key,
    fill_survey_types,
    get_survey_ids,
    build_survey_values,
    upsert_surveys,
)
from dawnchorus.sources.scratch import stage

BY_SPECIES, BY_SOURCE = "species", "source"
# Generated ids never get this large, and continuing from such a sentinel value would overflow.
_SENTINEL_ID = 1 << 62


class LastIds(NamedTuple):
    """The highest survey id and observation row id assigned so far."""

    survey: int = 0
    observation: int = 0


def last_ids(surveys: DataFrame, observations: DataFrame) -> LastIds:
    """Return the highest ids in use, including orphaned ``id_releve`` values to prevent reuse."""
    referenced_id = F.when(F.col("id_releve") < _SENTINEL_ID, F.col("id_releve"))
    ids = observations.select(referenced_id.alias("id_releve"), "id").union(
        surveys.select("id", F.lit(None))
    )
    return LastIds(
        *(value or 0 for value in ids.agg(F.max("id_releve"), F.max("id")).first())
    )


def _assign_ids_in_creation_order(
    keys: DataFrame, last_id: int, is_created: str
) -> DataFrame:
    keys = stage(keys)
    ranks = with_group_positions(
        keys.filter(is_created).select("first_upsert"), [], ["first_upsert"]
    )
    ids = ranks.select("first_upsert", (F.col("position") + last_id).alias("id"))
    return lookup_join(keys, ids, "first_upsert", spread_by="form_key")


def _summarise_form_changes(
    forms: DataFrame, matched_surveys: DataFrame, last_id: int, serial: bool
) -> DataFrame:
    """Return one summary row per ``form_key`` in the form events or ``matched_surveys``.

    ``deleted`` flags keys whose stored surveys are removed, and ``last_upsert`` is the ``seq`` of
    the event that supplies the final values. ``id_releve`` is the final parent survey for the key's
    observations. ``born`` is the ``seq`` that created that survey, or null if it already existed.
    """
    deletes = forms.filter(is_delete())
    last_deletes = deletes.groupBy("form_key").agg(F.max("seq").alias("last_delete"))
    upsert_seq = F.when(
        F.expr("last_delete IS NULL OR seq > last_delete"), F.col("seq")
    )
    keys = (
        lookup_join(forms, last_deletes, "form_key")
        .groupBy("form_key")
        .agg(
            F.max("last_delete").alias("last_delete"),
            F.min(upsert_seq).alias("first_upsert"),
            F.max(upsert_seq).alias("last_upsert"),
        )
        .join(get_survey_ids(matched_surveys), "form_key", "full")
        .withColumn("deleted", F.isnotnull("last_delete"))
        .withColumn("stored_id", F.expr("if(deleted, NULL, id_releve)"))
        .drop("last_delete", "id_releve")
    )
    is_created = "stored_id IS NULL AND first_upsert IS NOT NULL"
    if serial:
        keys_with_ids = _assign_ids_in_creation_order(keys, last_id, is_created)
    else:
        keys_with_ids = with_new_ids(keys, ["form_key"], last_id, is_created)
    return keys_with_ids.selectExpr(
        "form_key",
        "deleted",
        "last_upsert",
        "coalesce(stored_id, id) AS id_releve",
        "nvl2(stored_id, NULL, first_upsert) AS born",
    )


class ChangeBatch:
    """A batch of accepted, staged events, grouped by kind, to apply to the stored surveys.

    New surveys get ids above ``last_survey_id``. With ``serial``, ids follow creation order, which
    makes them independent of batch boundaries but requires a sort. Set ``only_holders`` if
    ``surveys`` is already filtered to the form keys in the events.
    """

    def __init__(
        self,
        events: Mapping[str, DataFrame],
        surveys: DataFrame,
        last_survey_id: int,
        serial: bool = False,
        only_holders: bool = False,
    ):
        event_metadata = [
            df.select("seq", "kind", "op", "form_key") for df in events.values()
        ]
        keyed_events = reduce(DataFrame.union, event_metadata).filter(
            F.isnotnull("form_key")
        )
        matched_surveys = surveys
        if not only_holders:
            affected_keys = rename_to_survey_key(
                keyed_events.select("form_key").distinct()
            )
            matched_surveys = lookup_join(
                surveys, affected_keys, SURVEY_KEY, "left_semi"
            )
        forms = filter_by_kind(events.get(FORM, keyed_events), FORM).filter(
            F.isnotnull("form_key")
        )
        self._events = events
        self._surveys = surveys
        self._keys = stage(
            _summarise_form_changes(forms, matched_surveys, last_survey_id, serial)
        )
        self._deleted_keys = rename_to_survey_key(
            self._keys.filter("deleted").select("form_key")
        )
        self._upserted_keys = self._keys.filter(F.isnotnull("last_upsert"))

    def _observations(self) -> DataFrame:
        events = self._events[OBSERVATION].drop(
            "kind", "route", "landed_ts", "id_form_universal"
        )
        return events.withColumn("turn", F.col("seq"))

    def created_keys(self) -> DataFrame:
        """Return the id and form key of each survey that the batch creates."""
        created = self._keys.filter(F.isnotnull("born"))
        return created.selectExpr("id_releve AS id", f"form_key AS {SURVEY_KEY}")

    def upserts_forms(self) -> bool:
        """Return whether the batch inserts or updates any survey."""
        return not self._upserted_keys.isEmpty()

    def spared(self, surveys: DataFrame) -> DataFrame:
        """Return the surveys that the batch does not delete."""
        return lookup_join(
            surveys, self._deleted_keys, SURVEY_KEY, "anti", origin=self._surveys
        )

    def merge_forms(self, surveys: DataFrame, lookups: SurveyLookups) -> DataFrame:
        """Apply the form events and return the resulting surveys with their ``outcome``."""
        new_id = "nvl2(born, id_releve, NULL) AS new_id"
        latest_upserts = self._upserted_keys.selectExpr("last_upsert AS seq", new_id)
        forms = self._events[FORM].selectExpr("seq", "site", "form_key", *FORM_COLUMNS)
        updates = build_survey_values(
            unique_key_join(forms, latest_upserts, "seq", "inner"), lookups, "new_id"
        )
        return upsert_surveys(
            self.spared(surveys), stage(updates), origin=self._surveys
        )

    def settle_types(self, merged_surveys: DataFrame) -> DataFrame:
        """Fill missing survey types after ``merge_forms``. Each form upsert resets the type."""
        resets = self._upserted_keys.select("form_key", "last_upsert")
        upserts = lookup_join(
            self._observations().filter(~is_delete()), resets, "form_key"
        )
        candidates = upserts.filter("last_upsert IS NULL OR seq > last_upsert")
        return fill_survey_types(merged_surveys, candidates, origin=self._surveys)

    def _arrivals(self, observations: DataFrame, species_codes: DataFrame) -> DataFrame:
        """Return the observation upserts that arrived while their final parent survey existed."""
        active_keys = self._keys.filter(F.isnotnull("id_releve")).drop(
            "deleted", "last_upsert"
        )
        upserts = observations.filter(~is_delete())
        with_species = with_species_code(upserts, species_codes)
        matched = lookup_join(
            with_species, active_keys, "form_key", "inner", origin=upserts
        )
        return matched.filter("born IS NULL OR seq > born")

    def observation_changes(
        self, species_codes: DataFrame, replace_by: str = BY_SPECIES
    ) -> tuple[list[DataFrame], DataFrame]:
        """Return the deletes and net inserts to apply to the observation table.

        With ``replace_by="species"``, an update replaces its survey's rows for that species. With
        ``"source"``, each event deletes only its own observation's rows, which is idempotent.
        """
        deleted_surveys = lookup_join(
            self._surveys, self._deleted_keys, SURVEY_KEY, "left_semi"
        )
        deletes = [observation_rows.build_survey_deletes(deleted_surveys)]
        events = self._observations()
        source_key = ["site", "id"]
        if replace_by == BY_SOURCE:
            retractions = events
            keep_condition = "seq = withdrawn_at"
            upserts = self._arrivals(events, species_codes)
        elif replace_by == BY_SPECIES:
            retractions = events.filter(is_delete())
            keep_condition = "withdrawn_at IS NULL OR seq > withdrawn_at"
            upserts = stage_if_large(self._arrivals(events, species_codes))
            species_deletes, upserts = observation_rows.replace_by_species(upserts)
            deletes.append(species_deletes)
        else:
            raise ValueError(
                f"replace_by must be {BY_SPECIES!r} or {BY_SOURCE!r}: {replace_by!r}"
            )
        latest_retractions = stage_if_large(
            retractions.groupBy(*source_key).agg(F.max("seq").alias("withdrawn_at"))
        )
        inserts = lookup_join(
            upserts, latest_retractions, source_key, origin=events
        ).filter(keep_condition)
        return [
            *deletes,
            observation_rows.build_source_deletes(latest_retractions),
        ], inserts
