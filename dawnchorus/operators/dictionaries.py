"""Translate portal codes using lookup tables.

Lookup tables contain duplicate keys. The row with the lowest id is used, so a lookup never adds
rows. Unknown codes map to null, so it never drops rows either.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.functions.values import typed_literal
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.ordering import keep_first
from dawnchorus.operators.sizing import collect_if_small, stage_if_large

_MOST_INLINE_ENTRIES = 2_000
# Spark map lookups are linear scans, so an inlined lookup table is split into this many buckets.
_MAX_INLINE_MAPS = 64


def get_code_entries(code_lists: DataFrame, *fields: str) -> DataFrame:
    """Return ``fields`` of the lowest-id entry per portal code (``code_vn``), across all lists."""
    entries = code_lists.filter(F.isnotnull("code_vn"))
    return entries.groupBy("code_vn").agg(
        *(F.min_by(field, "id").alias(field) for field in fields)
    )


def _build_inline_lookup(entries: DataFrame) -> Callable[[Column], Column] | None:
    """Return a lookup function backed by map literals, or None if there are too many entries."""

    def hash_bucket(code: Column | str) -> Column:
        return F.pmod(F.hash(code), F.lit(_MAX_INLINE_MAPS))

    collected = collect_if_small(
        entries.select(hash_bucket("code_vn"), "*"), _MOST_INLINE_ENTRIES
    )
    if collected is None:
        return None
    buckets = [{} for _ in range(_MAX_INLINE_MAPS)]
    for bucket_index, code, value in collected:
        buckets[bucket_index][code] = value
    maps = typed_literal(buckets, "array<map<string, string>>")
    return lambda code: F.try_element_at(F.get(maps, hash_bucket(code)), code)


def translate(
    df: DataFrame, code_lists: DataFrame, columns: Sequence[str], field: str
) -> DataFrame:
    """Replace the portal code in each of ``columns`` with a string field of its lookup entry.

    For multiple columns, a small lookup table is inlined in the plan to avoid a join per column.
    """
    entries = stage_if_large(get_code_entries(code_lists, field))
    inline_lookup = _build_inline_lookup(entries) if len(columns) > 1 else None
    if inline_lookup is not None:
        translated = df.withColumn(
            "_found", F.transform(F.array(*columns), inline_lookup)
        )
        replacements = {
            column: F.expr(f"_found[{index}]") for index, column in enumerate(columns)
        }
        return translated.withColumns(replacements).drop("_found")
    for column in columns:
        joined = lookup_join(df, entries.toDF(column, "_translated"), column)
        df = joined.drop(column).withColumnRenamed("_translated", column)
    return df


def get_preferred_species(species_codes: DataFrame, key: str) -> DataFrame:
    """Return the preferred crosswalk row with the lowest id for each value of ``key``."""
    return keep_first(
        species_codes.filter(F.col("ref_tax") & F.isnotnull(key)), [key], ["id"]
    )


def with_species_code(df: DataFrame, species_codes: DataFrame) -> DataFrame:
    """Add ``codesp_euring``, the species code for the portal species id ``vn_is_species``."""
    codes = get_preferred_species(species_codes, "vn_id_species").selectExpr(
        "vn_id_species AS vn_is_species", "code_euring AS codesp_euring"
    )
    return lookup_join(df, codes, "vn_is_species")
