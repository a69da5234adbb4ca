"""Column expressions that query one path of a JSON payload, such as ``observers[0].details``.

They distinguish a missing key from a null value, at the cost of parsing the payload on every call.
To read many values use ``operators.payloads.extract_values``, which parses once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_value(payload: Column | str, path: str, data_type: str = "string") -> Column:
    """Extract the value at ``path`` as ``data_type``; null if it is missing or cannot be cast."""
    return F.try_variant_get(
        F.try_parse_json(payload), f"$.{path}" if path else "$", data_type
    )


def has_key(payload: Column | str, path: str) -> Column:
    """Check whether ``path`` exists, even with a null value."""
    return F.isnotnull(json_value(payload, path, "variant"))


def is_json_null(payload: Column | str, path: str) -> Column:
    """Check whether ``path`` holds an explicit null. Payloads without any null are not parsed."""
    is_null = F.is_variant_null(json_value(payload, path, "variant"))
    return F.contains(payload, F.lit("null")) & is_null
