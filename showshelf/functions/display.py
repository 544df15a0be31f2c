"""Column expressions that format values for dashboard pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from showshelf.functions.text import null_if_empty, padded, strip

# Shown on a card or badge when the value is missing.
MISSING_PLACEHOLDER = "—"

# The editorial credit at the end of many synopses.
_CREDIT_PATTERN = r"\[Written by [A-Za-z]+ Rewrite\]"


def dash_if_empty(text: Column | str) -> Column:
    """Return ``text``, or a dash if it is null or empty."""
    return F.coalesce(null_if_empty(text), F.lit(MISSING_PLACEHOLDER))


def display_name() -> Column:
    """Return the English title, falling back to the romanised title if it is null or blank."""
    return F.nvl2(null_if_empty(strip("title_english")), "title_english", "title")


def format_compact_count(column: str) -> Column:
    """Format a count as ``1.9M``, ``45K`` or ``999``, rounding half to even."""
    tenths_sql = f"(bround({column}, -5) div 100000)"
    return F.expr(f"""
        CASE WHEN {column} >= 1000000 THEN concat({tenths_sql} div 10, '.', {tenths_sql} % 10, 'M')
             WHEN {column} >= 1000 THEN concat(bround({column}, -3) div 1000, 'K')
             ELSE string({column}) END""")


def format_two_decimals(number: Column) -> Column:
    """Format a number to two decimal places, rounding half up."""
    return number.try_cast("decimal(38, 2)").cast("string")


def format_one_decimal(number_sql: str) -> Column:
    """Format a SQL expression to one decimal place, rounding its binary value half to even."""
    return F.expr(f"format_number(double({number_sql}), '0.0')")


def format_month_year(date: Column | str) -> Column:
    """Format a date as ``Apr 2013``."""
    return F.date_format(date, "MMM yyyy")


def format_person_name(name: Column | str) -> Column:
    """Convert ``Last, First`` to ``First Last``, splitting only on the first comma and space."""
    return F.regexp_replace(name, r"(?s)\A(.*?), (.*)\z", "$2 $1")


def synopsis_html(synopsis: Column | str) -> Column:
    """Remove credits from a synopsis and replace newlines with ``<br>``. HTML is not escaped."""
    body = F.regexp_replace(null_if_empty(synopsis), padded(_CREDIT_PATTERN), "")
    return F.replace(strip(body), F.lit("\n"), F.lit("<br>"))
