"""Parse typed values from payload strings. Invalid input returns null and never raises.

Spark's built-in casts are too lenient for field data: they accept "2021" as a date and "1d" as a
number. Each parser therefore validates the format first. Leading and trailing spaces are allowed.
"""

import json
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"

# Epoch seconds at the start of the years 1 and 10000.
_FIRST_EPOCH = -62_135_596_800
_END_EPOCH = 253_402_300_800
_UNIX_EPOCH = datetime(1970, 1, 1)


def _extract_matching(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise an empty string."""
    return F.regexp_extract(text, rf"\A *({pattern}) *\z", 1)


def read_int(text: Column | str) -> Column:
    """Parse a 32-bit integer: an optional sign followed by ASCII digits."""
    return _extract_matching(text, _INTEGER).try_cast("int")


def read_long(text: Column | str) -> Column:
    """Parse a 64-bit integer: an optional sign followed by ASCII digits."""
    return _extract_matching(text, _INTEGER).try_cast("bigint")


def read_number(text: Column | str) -> Column:
    """Parse a number with an optional decimal point and exponent as a double."""
    return _extract_matching(text, _NUMBER).try_cast("double")


def read_longitude(text: Column | str) -> Column:
    """Parse a longitude in degrees east, from -180 to 180."""
    degrees = read_number(text)
    return F.when(F.abs(degrees) <= 180, degrees)


def read_latitude(text: Column | str) -> Column:
    """Parse a latitude in degrees north. The poles are excluded as they cannot be projected."""
    degrees = read_number(text)
    return F.when(F.abs(degrees) < 90, degrees)


def read_date(text: Column | str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _extract_matching(text, _DATE).try_cast("date")


def read_time(text: Column | str) -> Column:
    """Parse a time in H:mm or H:mm:ss format and normalise it to an HH:mm:ss string."""
    time = _extract_matching(text, _TIME)
    return F.when(
        time != "", F.rpad(F.regexp_replace(time, r"\A(?=\d:)", "0"), 8, ":00")
    )


def read_second_of_day(text: Column | str) -> Column:
    """Parse a time in H:mm or H:mm:ss format into seconds since midnight."""
    return read_time(text).cast("interval hour to second").cast("int")


def read_epoch(text: Column | str, zone: str = "UTC") -> Column:
    """Parse epoch seconds into a ``timestamp_ntz`` in ``zone``, with microsecond precision."""
    # A decimal keeps digits that a double would lose, but cannot parse an exponent like e-999999.
    seconds = _extract_matching(text, _NUMBER).try_cast("decimal(18, 6)")
    return epoch_to_timestamp(
        F.when(read_number(text) == 0, 0).otherwise(seconds), zone
    )


def epoch_to_timestamp(seconds: Column, zone: str = "UTC") -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in ``zone``, ignoring the session time zone.

    Returns null outside the years 1 to 9999.
    """
    micros = (seconds * 1_000_000).cast("bigint")
    timestamp = F.timestamp_add(
        "MICROSECOND", micros, timestamp_ntz_literal(_UNIX_EPOCH)
    )
    if zone != "UTC":
        timestamp = F.convert_timezone(F.lit("UTC"), F.lit(zone), timestamp)
    return F.when(is_valid_epoch(seconds), timestamp)


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether epoch seconds fall within the years 1 to 9999."""
    return (seconds >= _FIRST_EPOCH) & (seconds < _END_EPOCH)


def timestamp_to_epoch(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch seconds, floored to a whole second."""
    return F.floor(seconds_between(timestamp_ntz_literal(_UNIX_EPOCH), timestamp)).cast(
        "bigint"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed decimal seconds from one ``timestamp_ntz`` to another."""
    return (end - start).cast("decimal(20, 6)")


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Build a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal of the Spark type ``data_type`` from a small list or dict."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
