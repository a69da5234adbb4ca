"""Extract values from JSON payloads with one parse per row."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.functions.json_paths import json_value

FAULT_TYPE = "struct<field: string, detail_pos: int, raw_value: string>"
_UNQUOTED_FLOAT_PATTERN = r":\s*+-?\d++[.eE]"
# From the end of the previous match, skip strings, integers and punctuation to the next float.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)(-?\d[-+.\deE]*+)'
)


def pushdown_barrier(column: Column) -> Column:
    """Prevent predicate pushdown from inlining an expensive column into every downstream filter.

    The optimiser pushes filters through projections but not through generators.
    """
    return F.explode(F.array(column))


def _build_struct_fields(paths: Iterable[list[str]]) -> str:
    """Build the DDL struct fields for the given paths, typing every leaf as a string."""
    children = defaultdict(list)
    for segment, *subpath in paths:
        children[segment].append(subpath)
    fields = []
    for segment, subpaths in children.items():
        key, is_array, _ = segment.partition("[")
        data_type = (
            f"struct<{_build_struct_fields(subpaths)}>" if any(subpaths) else "string"
        )
        fields.append(
            f"`{key}`: array<{data_type}>" if is_array else f"`{key}`: {data_type}"
        )
    return ", ".join(fields)


def _build_accessor(root: str, path: str) -> str:
    for segment in path.split("."):
        key, _, index = segment.partition("[")
        root = f"get({root}.`{key}`, 0)" if index == "0]" else f"{root}.`{key}`"
    return root


def extract_values(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add a string column for each named path in the JSON payload ``item``.

    Paths are dot-separated. ``key[0]`` selects an array's first element, and ``key[*]`` selects all
    elements as an array. A value is null if missing, JSON null, or its parent has the wrong type.

    ``from_json`` is fast, but one type mismatch makes it drop valid sibling values, and it
    reformats unquoted numbers such as 2.50 or 1e2. Payloads that may be affected by either are
    reparsed as variants with those numbers quoted, which is exact but slower.
    """
    schema = f"struct<{_build_struct_fields(path.split('.') for path in paths.values())}, _misfit: string>"
    fast_parse = F.from_json("item", schema, {"columnNameOfCorruptRecord": "_misfit"})
    exact_parse = json_value(
        F.regexp_replace("item", _NEXT_FLOAT_PATTERN, '$1"$2"'), "", schema
    )
    may_be_double = F.expr("string(_quick) LIKE ANY ('%.%', '%Infinity%')")
    needs_reparse = F.isnotnull("_quick._misfit") | (
        may_be_double & F.col("item").rlike(_UNQUOTED_FLOAT_PATTERN)
    )
    parsed = df.withColumn("_quick", fast_parse).withColumn(
        "_values",
        pushdown_barrier(F.when(needs_reparse, exact_parse).otherwise(F.col("_quick"))),
    )
    select_exprs = [
        f"{_build_accessor('_values', path)} AS {name}" for name, path in paths.items()
    ]
    return parsed.selectExpr("* EXCEPT (_quick, _values)", *select_exprs)


def make_fault(
    field: str, raw_value: Column | str | None = None, detail_pos: Column | int = 0
) -> Column:
    """Build a validation fault struct holding the field name, detail position and raw value."""
    raw_text = F.lit(None).cast("string") if raw_value is None else raw_value
    return F.struct(F.lit(field), F.lit(detail_pos), raw_text).cast(FAULT_TYPE)


def is_valid() -> Column:
    """Check whether a parsed row has no ``faults``."""
    return F.size("faults") == 0
