"""Parse landed observer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.functions.values import read_long
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.payloads import extract_values

# Maps each directory column to its source key in the payload.
_PATHS = {
    "id_universal": "id_universal",
    "nom": "name",
    "prenom": "surname",
    "email": "email",
    "code_postal": "postcode",
    "commune": "municipality",
}


def accounts(observers: DataFrame) -> DataFrame:
    """Extract the six directory columns of each landed account as raw strings."""
    return extract_values(observers, _PATHS).select(*_PATHS)


def observer_names(observers: DataFrame) -> DataFrame:
    """Return the lexicographically smallest full name per ``observer_id``, as ``observateur``."""
    return (
        accounts(observers)
        .filter("nom IS NOT NULL OR prenom IS NOT NULL")
        .groupBy(read_long("id_universal").alias("observer_id"))
        .agg(F.min(F.concat_ws(" ", "nom", "prenom")).alias("observateur"))
    )


def with_observer_name(df: DataFrame, observers: DataFrame) -> DataFrame:
    """Add ``observateur``, the full name looked up by ``observer_id``."""
    return lookup_join(df, observer_names(observers), "observer_id")
