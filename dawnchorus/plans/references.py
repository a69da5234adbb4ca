"""Integrity checks for new curated table versions: orphans, duplicate keys and key mismatches.

The checks compare added files with removed files, so they validate what a job actually wrote and
cost no more than the job itself. Pre-existing violations are left to the cleanup jobs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.operators import constraints
from dawnchorus.operators.skipping import push_down_key_filter
from dawnchorus.operators.surveys import SURVEY_KEY
from dawnchorus.sources.tables import Snapshot


class Change(NamedTuple):
    """Before and after snapshots of a table. ``only_removes`` marks a known delete-only change."""

    before: Snapshot
    after: Snapshot
    only_removes: bool = False

    def reversed(self) -> "Change":
        """Return the inverse change."""
        return Change(self.after, self.before)

    def can_gain(self) -> bool:
        """Return whether the change may have added rows, based on metadata only."""
        if self.before.files is None or self.after.files is None:
            return not self.only_removes
        return not (self.only_removes or self.after.files <= self.before.files)

    def gains(self, column: str) -> DataFrame:
        """Return each ``value`` of a column whose row count increased, with one row's ``id``."""
        added = self.after.beyond(self.before)
        removed = self.before.beyond(self.after)
        deltas = added.selectExpr(f"{column} AS value", "id", "1 AS step")
        deltas = deltas.union(removed.selectExpr(column, "NULL", "-1")).filter(
            F.isnotnull("value")
        )
        net = deltas.groupBy("value").agg(
            F.sum("step").alias("net"), F.max("id").alias("id")
        )
        return net.filter("net > 0").drop("net")

    def holders(self, column: str, values: DataFrame) -> DataFrame:
        """Add the row count (``holders``) and min id (``holder``) per ``value`` in ``after``."""
        df = self.after.rows
        if self.after.files & (self.before.files or set()):
            df = push_down_key_filter(df, values.select(F.col("value").alias(column)))
        counts = df.groupBy(F.col(column).alias("value"))
        counts = counts.agg(F.count("*").alias("holders"), F.min("id").alias("holder"))
        return values.join(counts, "value", "left").fillna(0, "holders")


def find_dangling_references(surveys: Change, observations: Change) -> DataFrame:
    """Report observations with a new reference to a survey that does not exist."""
    unmatched = surveys.holders("id", observations.gains("id_releve")).filter(
        "holders = 0"
    )
    return constraints.report(unmatched, "id_releve", "reference")


def find_orphaned_rows(surveys: Change, observations: Change) -> DataFrame:
    """Report observations whose survey was deleted."""
    orphans = observations.holders("id_releve", surveys.reversed().gains("id")).filter(
        "holders > 0"
    )
    return constraints.report(
        orphans.selectExpr("holder AS id"), "id_releve", "reference"
    )


def find_new_duplicate_keys(surveys: Change) -> DataFrame:
    """Report surveys that introduce a duplicate form key."""
    duplicates = surveys.holders(SURVEY_KEY, surveys.gains(SURVEY_KEY)).filter(
        "holders > 1"
    )
    return constraints.report(duplicates, SURVEY_KEY, "unique")


def find_mismatched_surveys(
    observations: DataFrame, surveys: DataFrame, expected: DataFrame
) -> DataFrame:
    """Report referenced ``surveys`` whose (id, form key) pair is not in ``expected``."""
    referenced = surveys.join(
        observations.selectExpr("id_releve AS id").distinct(), "id", "left_semi"
    )
    mismatched = referenced.select("id", SURVEY_KEY).subtract(
        expected.select("id", SURVEY_KEY)
    )
    return constraints.report(mismatched, SURVEY_KEY, "as published")
