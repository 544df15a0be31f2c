"""Unicode-aware text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def padded(pattern: str) -> str:
    """Return a regex that matches ``pattern`` and any surrounding whitespace.

    The lookbehind matches a whitespace run only from its start, which keeps matching linear.
    """
    return rf"(?U)(?:(?<!\s)\s++)?{pattern}\s*+"


def terms(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase alphanumeric terms, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def null_if_empty(text: Column | str) -> Column:
    """Return ``text``, or null if it is the empty string."""
    return F.nullif(text, F.lit(""))


def named(values: Column | str) -> Column:
    """Return the distinct non-empty strings of an array."""
    return F.array_distinct(F.array_remove(values, ""))
