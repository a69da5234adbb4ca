"""Validate integrity constraints that file-based tables cannot enforce.

Each check returns its violations as ``id``, ``column_name`` and ``rule_name``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.surveys import SURVEY_KEY
from dawnchorus.sources.releases import InvalidRowsError


def report(violations: DataFrame, column: str, rule: str) -> DataFrame:
    """Project violating rows to the check result schema."""
    return violations.select(
        "id", F.lit(column).alias("column_name"), F.lit(rule).alias("rule_name")
    )


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    counts = df.filter(F.isnotnull(column)).groupBy(column).count()
    return counts.filter("count > 1").select(column)


def check_ids(df: DataFrame) -> DataFrame:
    """Report each null or duplicate id once."""
    violations = df.groupBy("id").count().filter("id IS NULL OR count > 1")
    return violations.selectExpr(
        "id", "'id' AS column_name", "nvl2(id, 'unique', 'filled') AS rule_name"
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Report rows with a duplicate value in ``column``."""
    duplicates = lookup_join(
        df, _find_duplicate_values(df, column), column, "left_semi"
    )
    return report(duplicates, column, "unique")


def check_foreign_key(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Report rows whose non-null foreign key matches no id in ``parents``."""
    foreign_keys = df.select(column).dropna().distinct()
    orphaned_keys = foreign_keys.join(
        parents.selectExpr(f"id AS {column}"), column, "left_anti"
    )
    return report(
        lookup_join(df, orphaned_keys, column, "left_semi"), column, "reference"
    )


def check_allowed_values(
    df: DataFrame, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Report rows whose value is not in ``allowed``."""
    return report(df.filter(~F.col(column).isin(*allowed)), column, "allowed")


def exceeds_max_length(limits: Mapping[str, int]) -> Column:
    """Return a predicate that matches rows where any column exceeds its character limit."""
    return F.expr(
        " OR ".join(f"length({column}) > {limit}" for column, limit in limits.items())
    )


def check_lengths(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Report values that exceed their column's character limit, in a single scan."""
    length_checks = (
        f"if(length({column}) > {limit}, '{column}', NULL)"
        for column, limit in limits.items()
    )
    flagged = df.selectExpr(
        "id", f"explode(array({', '.join(length_checks)})) AS column_name"
    )
    return flagged.filter(F.isnotnull("column_name")).withColumn(
        "rule_name", F.lit("length")
    )


def build_violation_report(checks: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """Union the check results of several tables into one report with a ``table_name`` column."""
    reports = [
        check.select(F.lit(table).alias("table_name"), "*")
        for table, table_checks in checks.items()
        for check in table_checks
    ]
    return reduce(DataFrame.unionByName, reports)


def enforce_constraints(checks: Mapping[str, Sequence[DataFrame]]) -> None:
    """Raise ``InvalidRowsError`` if any check reports a violation."""
    if not any(checks.values()):
        return
    rule = F.format_string("%s.%s: %s", "table_name", "column_name", "rule_name").alias(
        "rule"
    )
    violations = (
        build_violation_report(checks)
        .groupBy(rule)
        .agg(F.min("id").alias("id"))
        .collect()
    )
    if violations:
        raise InvalidRowsError(
            "; ".join(sorted(f"{row.rule} fails for id {row.id}" for row in violations))
        )


def require_sound_keys(surveys: DataFrame, observations: DataFrame) -> None:
    """Raise ``InvalidRowsError`` on null ids, duplicate ids or form keys, or orphaned rows."""
    survey_checks = [check_ids(surveys), check_unique(surveys, SURVEY_KEY)]
    observation_checks = [
        check_ids(observations),
        check_foreign_key(observations, "id_releve", surveys),
    ]
    enforce_constraints(
        {"stored_surveys": survey_checks, "stored_observations": observation_checks}
    )
