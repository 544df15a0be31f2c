"""Numeric expressions that round in integer arithmetic, so results do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BILLION = 10**9


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Return the exact quotient of two integer SQL expressions, rounded half up, as a double.

    The denominator must not be negative; a zero denominator returns null.
    """
    dividend = f"CAST({numerator} AS decimal(32, 0)) * {2 * 10**decimals}"
    divisor = f"CAST({denominator} AS decimal(32, 0))"
    offset = f"if({numerator} < 0, -{divisor}, {divisor})"
    return F.expr(
        f"CASE WHEN {divisor} > 0 THEN (({dividend} + {offset}) div (2 * {divisor})) / {10**decimals} END"
    )


def rounded_mean(column: str, decimals: int) -> Column:
    """Aggregate values with up to nine decimal places into their exact mean, rounded half up."""
    scaled_sql = (
        f"CAST(try_cast(rint({column} * {_BILLION}) AS bigint) AS decimal(20, 0))"
    )
    count_sql = f"CAST(count({column}) AS decimal(20, 0))"
    return rounded_ratio(f"sum({scaled_sql})", f"{count_sql} * {_BILLION}", decimals)


def percentage(part: str, total: str) -> Column:
    """Return ``100 * part / total`` for two SQL expressions; null unless ``total`` is positive."""
    return F.expr(f"CASE WHEN {total} > 0 THEN 100D * ({part}) / ({total}) END")
