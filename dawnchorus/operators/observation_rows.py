"""Build inserts and deletes for the observation table.

``incoming`` holds parsed observations with their survey (``id_releve``) and species code; where
order matters they also have an ``op`` and the sort key ``turn``. *Delete keys* hold values for a
subset of the table's columns and select all matching rows for deletion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.operators.changes import UPDATE
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.observations import detail_rows
from dawnchorus.operators.ordering import with_new_ids
from dawnchorus.operators.sizing import stage_if_large
from dawnchorus.sources.schemas import OBSERVATIONS, conform


def to_ordered_updates(observations: DataFrame) -> DataFrame:
    """Mark landed observations as updates, with portal and id as the sort key ``turn``."""
    return observations.withColumns(
        {"op": F.lit(UPDATE), "turn": F.struct("site", "id")}
    )


def build_survey_deletes(surveys: DataFrame) -> DataFrame:
    """Return delete keys for all rows that belong to the given surveys."""
    # The shuffle compacts the few ids found by many scan tasks, so their measured size is accurate.
    return surveys.selectExpr("id AS id_releve").distinct()


def build_source_deletes(observations: DataFrame) -> DataFrame:
    """Return delete keys for all rows derived from the given distinct observations."""
    return observations.selectExpr("site AS source_bdd", "id AS source_id")


def replace_by_species(incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return delete keys and remaining incoming rows when updates overwrite by survey and species.

    The latest update for a survey and species supersedes all earlier rows, including those of
    other observations. An update without a species code deletes nothing.
    """
    keys = ["id_releve", "codesp_euring"]
    updates = incoming.filter((F.col("op") == UPDATE) & F.isnotnull("codesp_euring"))
    latest_updates = stage_if_large(
        updates.groupBy(*keys).agg(F.max("turn").alias("cleared_at"))
    )
    remaining = lookup_join(incoming, latest_updates, keys).filter(
        "cleared_at IS NULL OR turn >= cleared_at"
    )
    return latest_updates.select(*keys), remaining.drop("cleared_at")


def build_detail_rows(
    incoming: DataFrame, code_lists: DataFrame, last_id: int, time_zone: str
) -> DataFrame:
    """Build one table row per incoming observation detail, with new ids above ``last_id``."""
    details = conform(detail_rows(incoming, code_lists, time_zone), OBSERVATIONS)
    return with_new_ids(
        details, ["seq", "source_bdd", "source_id", "detail_pos"], last_id
    )
