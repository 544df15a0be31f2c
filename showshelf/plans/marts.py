"""Build the intermediate tables and the three marts from staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.functions.numbers import rounded_mean, rounded_ratio
from showshelf.functions.times import utc_year
from showshelf.functions.titles import (
    MAX_LEADING_GENRES,
    MAX_LEADING_THEMES,
    by_audience,
)
from showshelf.operators.joins import join_lookup
from showshelf.operators.ranking import number_rows
from showshelf.schemas import STATUS_COUNT_COLUMNS

# The minimum key identifies the best episode: score descending, then id and title, nulls last.
_EPISODE_SORT_KEY = """struct(
    score IS NULL AS unscored, -score AS negated_score,
    episode_id IS NULL AS unnumbered, episode_id,
    title IS NULL AS untitled, title)"""


def episode_summary(episodes: DataFrame) -> DataFrame:
    """Aggregate episode counts, mean score, filler share and best episode per title.

    Duplicate rows are counted. This is a single mergeable aggregation, so it supports streaming,
    and partial aggregation reduces a long series to one row per input partition before the shuffle.
    """
    summary = episodes.groupBy("anime_id").agg(
        F.expr("count(*) AS total_episodes"),
        F.expr("count(score) AS scored_episodes"),
        rounded_mean("score", 2).alias("avg_episode_score"),
        F.expr("count_if(is_filler) AS filler_count"),
        rounded_ratio("100 * count_if(is_filler)", "count(*)", 1).alias("filler_pct"),
        F.expr(f"min({_EPISODE_SORT_KEY}) AS best"),
    )
    return summary.selectExpr(
        "* EXCEPT (best)",
        "-best.negated_score AS best_episode_score",
        "best.episode_id AS best_episode_id",
        "best.title AS best_episode_title",
    )


def count_episodes(episodes: DataFrame) -> DataFrame:
    """Return ``total_episodes`` and ``filler_count`` per title."""
    return episodes.groupBy("anime_id").agg(
        F.expr("count(*) AS total_episodes"),
        F.expr("count_if(is_filler) AS filler_count"),
    )


def with_audience(titles: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add the status counts, ``total_users`` and ``perfect_score_pct`` to title-level rows."""
    audience = statistics.selectExpr(
        "anime_id",
        *STATUS_COUNT_COLUMNS,
        "total AS total_users",
        "score_10_pct AS perfect_score_pct",
    )
    return titles.join(audience, "anime_id", "left")


def with_title_name(df: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Add ``anime_title``, which is null for rows with no matching description."""
    return join_lookup(
        df, descriptions.selectExpr("anime_id", "title AS anime_title"), ["anime_id"]
    )


def build_anime_base(
    descriptions: DataFrame,
    statistics: DataFrame,
    summary: DataFrame,
    empty_as_null: bool = False,
) -> DataFrame:
    """Build one wide row per described title, with its leading tags, audience and episode summary.

    For a title without genres or themes, the first tag is ``''``, or null with ``empty_as_null``.
    """
    if empty_as_null:
        descriptions = descriptions.replace("", None, ["genres", "themes"])
    tag_exprs = [
        f"get(split({tag}s, ', '), {index}) AS {tag}_{index + 1}"
        for tag, count in (("genre", MAX_LEADING_GENRES), ("theme", MAX_LEADING_THEMES))
        for index in range(count)
    ]
    titles = descriptions.selectExpr(
        "* EXCEPT (studios, genres, themes)", "studios", *tag_exprs
    )
    episode_stats = summary.selectExpr(
        "* EXCEPT (best_episode_score)", "best_episode_score"
    )
    return with_audience(titles, statistics).join(episode_stats, "anime_id", "left")


def build_anime_mart(base: DataFrame) -> DataFrame:
    """Build the title mart by adding its partition column, the UTC ``airing_year``."""
    return base.withColumn("airing_year", utc_year("airing_start"))


def build_episode_mart(episodes: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Build the episode mart by enriching every episode row with ``anime_title``."""
    return with_title_name(episodes, descriptions).selectExpr(
        "anime_id",
        "anime_title",
        "episode_id",
        "title AS episode_title",
        "score",
        "is_filler",
    )


def build_character_mart(characters: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Build the character mart by enriching every character row with ``anime_title``."""
    return with_title_name(characters, descriptions).select(
        "anime_id", "anime_title", "character_id", "name", "image_url"
    )


def build_title_index(descriptions: DataFrame, statistics: DataFrame) -> DataFrame:
    """Build only the title mart columns that ``filter_by_year_and_genre`` reads."""
    titles = with_audience(descriptions, statistics).selectExpr(
        "anime_id",
        "title",
        "airing_start",
        "split_part(genres, ', ', 1) AS genre_1",
        "total_users",
    )
    return build_anime_mart(titles)


def filter_by_year_and_genre(
    mart: DataFrame, first_year: int, last_year: int, genre: str
) -> DataFrame:
    """Filter titles by airing year range and primary genre, and rank them by audience.

    On a stored mart, the year range prunes partitions and the genre predicate is pushed down.
    """
    predicate = F.col("airing_year").between(first_year, last_year) & (
        F.col("genre_1") == genre
    )
    titles = mart.filter(predicate).select(
        "anime_id", "title", "airing_start", "airing_year", "total_users"
    )
    return number_rows(titles, [], by_audience())
