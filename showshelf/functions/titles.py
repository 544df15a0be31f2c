"""Column expressions for the staged descriptions table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from showshelf.functions.text import named, padded, strip

MAX_LEADING_GENRES = 3
MAX_LEADING_THEMES = 2

# Media types whose pages have episode charts.
EPISODIC_TYPES = ("TV", "ONA")

# Completion rate is meaningful only for titles with this status.
FINISHED_STATUS = "Finished Airing"

# Group label for titles with no genre or no demographic.
UNTAGGED = "(none)"

# Number of times genres and themes are repeated so that a long synopsis does not outweigh them.
TAG_WEIGHT = 3

# Patterns for the parts of a title that distinguish instalments of the same series.
_ORDINAL_PATTERN = r"\d+(st|nd|rd|th)"
_INSTALMENT_PATTERN = "season|part|chapter|the|movie"
_SUBTITLE_PATTERN = r"[:\-–].*"
_TRAILING_SYMBOL_PATTERN = r"[^a-z0-9\s]"
_TRAILING_NUMBER_PATTERN = r"\s\d+"


def _split_or_empty(text: Column | str, separator: str) -> Column:
    return F.coalesce(F.split(text, separator), F.array())


def listed(column: str) -> Column:
    """Split a column on ``', '``; null yields an empty array and ``''`` yields one element."""
    return _split_or_empty(column, ", ")


def leading_genres() -> Column:
    """Return the first three entries of ``genres``, without trimming or deduplication."""
    return F.slice(listed("genres"), 1, MAX_LEADING_GENRES)


def leading_themes() -> Column:
    """Return the first two entries of ``themes``, without trimming or deduplication."""
    return F.slice(listed("themes"), 1, MAX_LEADING_THEMES)


def split_studios() -> Column:
    """Split ``studios`` on commas and trim each entry, keeping empty strings and duplicates."""
    return _split_or_empty(strip("studios"), padded(","))


def studio_names() -> Column:
    """Return a title's distinct non-empty studio names."""
    return named(split_studios())


def is_episodic() -> Column:
    """Return whether the title is a series; never null."""
    return F.coalesce(F.col("anime_type").isin(*EPISODIC_TYPES), F.lit(False))


def by_popularity() -> list[Column]:
    """Return sort keys: most popular first, unranked last, ties broken by lowest id."""
    return [F.asc_nulls_last("popularity_rank"), F.asc("anime_id")]


def most_popular_id() -> Column:
    """Return an aggregate that selects the first ``anime_id`` in ``by_popularity`` order."""
    return F.expr(
        "min(struct(popularity_rank IS NULL, popularity_rank, anime_id)).anime_id"
    )


def by_audience() -> list[Column]:
    """Return sort keys: ``total_users`` descending, nulls last, ties broken by lowest id."""
    return [F.desc_nulls_last("total_users"), F.asc("anime_id")]


def series_key(title: Column | str = "title") -> Column:
    """The base name of a title's series: ``The Foo 2nd Season`` and ``FOO 2!`` give ``foo``.

    A missing title, or one word outside the Latin alphabet, gives the empty key. A run of closing
    marks is entered only at its start, which keeps matching linear.
    """
    marker_pattern = (
        rf"(?Us)\b({_ORDINAL_PATTERN}|{_INSTALMENT_PATTERN})\b|{_SUBTITLE_PATTERN}"
    )
    base_name = strip(F.regexp_replace(F.lower(title), marker_pattern, ""))
    for suffix in (
        f"(?<!{_TRAILING_SYMBOL_PATTERN}){_TRAILING_SYMBOL_PATTERN}++",
        _TRAILING_NUMBER_PATTERN,
    ):
        base_name = F.regexp_replace(base_name, rf"(?U){suffix}\z", "")
    return F.coalesce(strip(base_name), F.lit(""))


def feature_text() -> Column:
    """Concatenate a title's synopsis, weighted tags and studios as its recommendation features."""
    tags = [
        F.array_join(values, " ") for values in (leading_genres(), leading_themes())
    ]
    synopsis, studios = (
        F.coalesce(column, F.lit("")) for column in ("synopsis", "studios")
    )
    weighted_tags = [tag for tag in tags for _ in range(TAG_WEIGHT)]
    return strip(F.concat_ws(" ", synopsis, *weighted_tags, studios))
