"""Rules of the monitoring scheme: protocols, survey types and portal identifiers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# LIKE patterns for protocol names and source names. "_" matches any single character.
SURVEY_PROTOCOLS = "STOC_%"
POINT_COUNT_PROTOCOL = "STOC_EPS"
SITE_PROTOCOL = "STOC_SITES"
PORTAL_SOURCES = "vn%"

POINT, TRANSECT = "Point", "Transect"


def matches_like(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a case-sensitive LIKE pattern."""
    return F.like(text, F.lit(pattern))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def matches_ilike(text: Column | str, pattern: str) -> Column:
    """Same as ``matches_like``, but ignoring ASCII case."""
    return F.like(ascii_lower(text), ascii_lower(F.lit(pattern)))


def survey_type(precision: Column | str) -> Column:
    """Derive the survey type from an observation's location precision."""
    return F.when(matches_like(precision, "transect%"), TRANSECT).otherwise(POINT)


def portal_prefix(universal_id: Column | str) -> Column:
    """Extract the issuing portal's number from an id: the text before the first underscore."""
    return F.substring_index(universal_id, "_", 1)
