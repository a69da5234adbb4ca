"""Parse input once and quarantine invalid rows, as the first step of every load and merge."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.functions.protocols import SURVEY_PROTOCOLS
from dawnchorus.operators.changes import (
    FORM,
    IGNORED,
    EVENT_KINDS,
    OBSERVATION,
    is_delete,
    triage,
)
from dawnchorus.operators.forms import parse_survey_forms
from dawnchorus.operators.lengths import check_form_lengths, check_observation_lengths
from dawnchorus.operators.observations import parse_form_observations
from dawnchorus.operators.payloads import is_valid
from dawnchorus.operators.sizing import fits_broadcast
from dawnchorus.operators.skipping import might_contain_key
from dawnchorus.operators.surveys import SurveyLookups
from dawnchorus.plans.publishing import CuratedRelease
from dawnchorus.sources.schemas import CHANGES
from dawnchorus.sources.scratch import stage

# Each quarantine table keeps the columns needed to replay a row, plus its validation errors.
QUARANTINE_COLUMNS = {
    "rejected_forms": ["site", "id", "item", "faults"],
    "rejected_observations": ["site", "id", "item", "form_key", "update_ts", "faults"],
    "rejected_changes": [*CHANGES, "faults"],
}


def _split_rejected(
    parsed: DataFrame, is_rejected: Column, table: str
) -> tuple[DataFrame, DataFrame]:
    """Stage parsed rows and return (accepted, rejected). Only rejected rows keep their payload."""
    columns = {"rejected": is_rejected, "item": F.when(is_rejected, F.col("item"))}
    staged = stage(parsed.withColumns(columns))
    accepted = staged.filter("NOT rejected").drop("rejected", "item", "faults")
    return accepted, staged.filter("rejected").select(*QUARANTINE_COLUMNS[table])


def apply_length_checks(
    release: CuratedRelease, kind: str, parsed: DataFrame
) -> DataFrame:
    """Add length violations to ``faults`` if the release has length checks enabled."""
    if not release.check_lengths:
        return parsed
    if kind == FORM:
        return check_form_lengths(
            parsed, *release.read("code_lists"), release.observer_names
        )
    return check_observation_lengths(
        parsed, *release.read("code_lists", "species_codes")
    )


def accept_forms(
    release: CuratedRelease, forms: DataFrame, protocols: str = SURVEY_PROTOCOLS
) -> DataFrame:
    """Parse landed forms of the given protocols, quarantine invalid ones and return the rest."""
    parsed = apply_length_checks(release, FORM, parse_survey_forms(forms, protocols))
    valid, rejected = _split_rejected(parsed, ~is_valid(), "rejected_forms")
    release.quarantine("rejected_forms", rejected)
    return valid


def accept_observations(
    release: CuratedRelease, observations: DataFrame, needed: DataFrame | None = None
) -> DataFrame:
    """Parse landed observations that belong to a form and return the valid ones.

    Jobs that use only a subset can save time by passing its ``form_key`` values as ``needed``.
    All observations are still validated and invalid ones quarantined, but valid observations of
    other forms may be filtered out before their details are read and before staging.
    """
    parsed = apply_length_checks(
        release, OBSERVATION, parse_form_observations(observations)
    )
    if needed is not None and not fits_broadcast(observations):
        parsed = parsed.filter(
            ~is_valid() | might_contain_key(parsed, needed.select("form_key"))
        )
    valid, rejected = _split_rejected(parsed, ~is_valid(), "rejected_observations")
    release.quarantine("rejected_observations", rejected)
    return valid


def accept_changes(
    release: CuratedRelease,
    changes: DataFrame,
    kinds: Sequence[str] = EVENT_KINDS,
    unused: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return parsed, deduplicated change events by kind, quarantining invalid ones.

    Jobs that write only one of the tables can save time by listing ``unused`` columns, which are
    dropped before staging.
    """

    def validate_events(kind: str) -> tuple[DataFrame, DataFrame]:
        events = apply_length_checks(
            release, kind, triage(changes, kind).filter(F.col("route") != IGNORED)
        )
        return _split_rejected(
            events.drop(*unused), ~is_delete() & ~is_valid(), "rejected_changes"
        )

    futures = [release.start(validate_events, kind) for kind in kinds]
    accepted, rejected = zip(*(future.result() for future in futures))
    release.quarantine("rejected_changes", reduce(DataFrame.union, rejected))
    return dict(zip(kinds, accepted))


def read_survey_lookups(release: CuratedRelease) -> SurveyLookups:
    """Read the survey lookup tables: code lists, observer names and elevation tiles."""
    code_lists, dem_tiles = release.read("code_lists", "dem_tiles")
    return SurveyLookups(code_lists, release.observer_names, dem_tiles)
