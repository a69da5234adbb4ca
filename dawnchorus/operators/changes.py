"""Parse the change feed and route each event as accepted, ignored or rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.functions.protocols import SURVEY_PROTOCOLS, matches_like
from dawnchorus.operators.forms import parse_forms
from dawnchorus.operators.observations import parse_observations
from dawnchorus.operators.payloads import is_valid
from dawnchorus.operators.sizing import spread

FORM, OBSERVATION = "form", "observation"
EVENT_KINDS = (FORM, OBSERVATION)
INSERT, UPDATE, DELETE = "I", "U", "D"
ACCEPTED = "accepted"
IGNORED = "ignored"
REJECTED = "rejected"


def is_delete() -> Column:
    """Return a predicate that matches delete events."""
    return F.col("op") == DELETE


def filter_by_kind(changes: DataFrame, kind: str) -> DataFrame:
    """Return the events of the given kind (form or observation)."""
    return changes.filter(F.col("kind") == kind)


def deduplicate_events(changes: DataFrame) -> DataFrame:
    """Deduplicate redelivered events by ``seq``. Also supports streaming DataFrames."""
    return spread(changes).dropDuplicates(["seq"])


def _route_events(events: DataFrame, kind: str) -> DataFrame:
    if kind == FORM:
        parsed = parse_forms(events)
        is_relevant = matches_like("protocol_name", SURVEY_PROTOCOLS)
    else:
        keyed_events = events.withColumn("form_key", F.col("id_form_universal"))
        parsed = parse_observations(keyed_events)
        is_relevant = F.isnotnull("form_key")
    route = F.when(is_delete() | is_valid(), ACCEPTED).otherwise(REJECTED)
    return parsed.withColumn("route", F.when(is_relevant, route).otherwise(IGNORED))


def triage(changes: DataFrame, kind: str) -> DataFrame:
    """Deduplicate and parse the events of one kind, and assign each a ``route``.

    Forms outside the survey protocols and observations without a form are ignored. Of the rest,
    inserts and updates with ``faults`` are rejected. Deletes are never rejected.
    """
    return _route_events(deduplicate_events(filter_by_kind(changes, kind)), kind)


def triage_all_events(changes: DataFrame) -> DataFrame:
    """Return events of both kinds with ``form_key``, ``faults`` and ``route``, as in ``triage``.

    The feed is read once, so a streaming query needs only one state store. Each parser receives
    null for payloads of the other kind.
    """
    events = deduplicate_events(changes.filter(F.col("kind").isin(*EVENT_KINDS)))
    events = events.withColumnRenamed("item", "payload")
    for kind in EVENT_KINDS:
        masked = events.withColumn(
            "item", F.when(F.col("kind") == kind, F.col("payload"))
        )
        routing_result = F.when(
            F.col("kind") == kind, F.struct("form_key", "faults", "route")
        )
        events = _route_events(masked, kind).select(
            *events.columns, routing_result.alias(kind)
        )
    routed = events.withColumns(
        {"item": F.col("payload"), "verdict": F.coalesce(*EVENT_KINDS)}
    )
    return routed.select(*changes.columns, "verdict.*")
