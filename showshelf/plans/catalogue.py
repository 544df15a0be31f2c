"""Catalogue browsing queries: popularity rankings, series groups and bulk lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showshelf.functions.display import display_name
from showshelf.functions.text import named
from showshelf.functions.titles import (
    by_audience,
    by_popularity,
    leading_genres,
    most_popular_id,
    series_key,
)
from showshelf.operators.joins import join_lookup
from showshelf.operators.ranking import number_rows, top_k
from showshelf.plans.marts import with_audience


def get_most_popular_titles(descriptions: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most popular titles; each partition emits at most ``count`` rows."""
    return descriptions.orderBy(*by_popularity()).limit(count)


def rank_catalogue_by_popularity(
    descriptions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Return all titles with their display name and positions by popularity and audience size."""
    titles = with_audience(descriptions, statistics).select(
        "anime_id",
        "popularity_rank",
        display_name().alias("display_name"),
        "total_users",
    )
    numbered = number_rows(titles, [], by_popularity())
    return number_rows(numbered, [], by_audience(), "audience_position").select(
        "anime_id", "position", "audience_position", "display_name", "total_users"
    )


def top_posters(descriptions: DataFrame, count: int = 20) -> DataFrame:
    """Return the most popular titles' posters; a missing poster leaves a gap in ``position``."""
    position = F.row_number().over(Window.orderBy(*by_popularity())).alias("position")
    posters = get_most_popular_titles(descriptions, count).select(
        position, "anime_id", "image_url"
    )
    return posters.filter("image_url IS NOT NULL")


def top_titles_by_genre_and_type(descriptions: DataFrame, count: int = 10) -> DataFrame:
    """Return the most popular titles for each leading genre and media type."""
    titles = descriptions.filter("anime_type != ''").withColumn(
        "genre", F.explode(named(leading_genres()))
    )
    return top_k(titles, ["genre", "anime_type"], by_popularity(), count).select(
        "genre", "anime_type", "position", "anime_id", "title", "popularity_rank"
    )


def assign_series_groups(descriptions: DataFrame) -> DataFrame:
    """Return each title's series key, with the size and most popular title of that series."""
    titles = descriptions.select(
        "anime_id", series_key().alias("series_key"), "popularity_rank"
    )
    series = titles.groupBy("series_key").agg(
        F.expr("count(*) AS series_size"), most_popular_id().alias("lead_id")
    )
    return join_lookup(titles.drop("popularity_rank"), series, ["series_key"])


def _build_lookup_section(df: DataFrame, section: str, **source_cols: str) -> DataFrame:
    """Project one section onto the lookup schema, filling unmapped columns with null."""
    types = {
        "item_id": "bigint",
        "label": "string",
        "score": "double",
        "image_url": "string",
    }
    select_exprs = (
        f"{types[column]}({source_cols.get(column, 'NULL')}) AS {column}"
        for column in types
    )
    return df.selectExpr("anime_id", f"'{section}' AS section", *select_exprs)


def lookup_titles(
    requested_ids: DataFrame,
    descriptions: DataFrame,
    characters: DataFrame,
    episodes: DataFrame,
) -> DataFrame:
    """Return the detail row, characters and episodes of each requested title with a description."""
    titles = descriptions.join(
        requested_ids.select("anime_id").distinct(), "anime_id", "left_semi"
    )
    details = _build_lookup_section(
        titles, "title", label="title", score="score", image_url="image_url"
    )
    child_rows = _build_lookup_section(
        characters,
        "character",
        item_id="character_id",
        label="name",
        image_url="image_url",
    ).union(
        _build_lookup_section(
            episodes, "episode", item_id="episode_id", label="title", score="score"
        )
    )
    return details.union(
        join_lookup(child_rows, titles.select("anime_id"), ["anime_id"], "left_semi")
    )
