"""Declarative data quality checks, all evaluated in a single pass over a table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame


class Check(NamedTuple):
    """A named column constraint; ``violations`` is the SQL aggregate that counts failing rows."""

    column: str
    name: str
    violations: str


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def not_null(*columns: str) -> list[Check]:
    """Require each column to have no nulls."""
    return [
        Check(column, "not_null", f"count_if({column} IS NULL)") for column in columns
    ]


def unique(*columns: str) -> list[Check]:
    """Require unique non-null values in each column; each duplicate is one violation."""
    return [
        Check(column, "unique", f"count({column}) - count(DISTINCT {column})")
        for column in columns
    ]


def unique_together(*columns: str) -> list[Check]:
    """Require a unique composite key, ignoring keys that contain a null."""
    column_list = ", ".join(columns)
    return [
        Check(
            column_list,
            "unique",
            f"count({column_list}) - count(DISTINCT {column_list})",
        )
    ]


def positive(*columns: str) -> list[Check]:
    """Require non-null values to be greater than 0."""
    return [Check(column, "positive", f"count_if({column} <= 0)") for column in columns]


def non_negative(*columns: str) -> list[Check]:
    """Require non-null values to be at least 0."""
    return [
        Check(column, "non_negative", f"count_if({column} < 0)") for column in columns
    ]


def accepted_values(column: str, values: Iterable[str]) -> list[Check]:
    """Require non-null values to be in ``values``."""
    accepted = ", ".join(map(_sql_literal, values))
    return [Check(column, "accepted_values", f"count_if({column} NOT IN ({accepted}))")]


def run_checks(df: DataFrame, suites: Mapping[str, Sequence[Check]]) -> DataFrame:
    """Return one report row per check: table_name, column_name, check_name, failing_rows, passed.

    ``suites`` maps table names to their checks. Tables with the same rows, such as a table and a
    view of it, can be listed together to share a single scan.
    """
    check_structs = ", ".join(
        f"struct({_sql_literal(table)} AS table_name, {_sql_literal(check.column)} AS column_name, "
        f"{_sql_literal(check.name)} AS check_name, coalesce({check.violations}, 0) AS failing_rows)"
        for table, checks in suites.items()
        for check in checks
    )
    return (
        df.selectExpr(f"array({check_structs}) AS report")
        .selectExpr("inline(report)")
        .selectExpr("*", "failing_rows = 0 AS passed")
    )
