"""Relationships between titles, derived from shared main characters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.operators.components import connected_components
from showshelf.operators.joins import join_lookup
from showshelf.operators.overlap import find_top_overlaps
from showshelf.plans.marts import with_audience
from showshelf.plans.recommendations import NUM_RECOMMENDATIONS
from showshelf.runtime import materialize


def _select_title_characters(characters: DataFrame) -> DataFrame:
    return characters.filter("character_id IS NOT NULL").select(
        "anime_id", "character_id"
    )


def find_titles_sharing_characters(
    characters: DataFrame, count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each title's top matches by shared main characters, breaking ties by smaller cast."""
    return find_top_overlaps(
        _select_title_characters(characters).toDF("owner", "item"), count
    ).selectExpr(
        "owner AS anime_id",
        "position",
        "other AS related_id",
        "shared AS shared_characters",
        "shared / (size + other_size - shared) AS overlap",
    )


def assign_franchises(characters: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Assign each title to a franchise: its connected component in the shared-character graph.

    Each title is linked only to the lowest ``anime_id`` of each of its characters, which yields
    the same components as adding an edge for every pair.
    """
    title_characters = _select_title_characters(characters)
    min_title_ids = title_characters.groupBy("character_id").agg(
        F.expr("min(anime_id) AS b")
    )
    edges = join_lookup(title_characters, min_title_ids, ["character_id"]).selectExpr(
        "anime_id AS a", "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "anime_id")
    titles = materialize(
        characters.select("anime_id")
        .union(descriptions.select("anime_id"))
        .distinct()
        .join(components, "anime_id", "left")
        .selectExpr("anime_id", "coalesce(component, anime_id) AS component")
    )
    franchises = titles.groupBy("component").agg(
        F.expr("min(anime_id) AS franchise_id"), F.expr("count(*) AS franchise_size")
    )
    return join_lookup(titles, franchises, ["component"]).drop("component")


def find_recurring_characters(
    characters: DataFrame, descriptions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Return main characters in two or more described titles, with their debut and total audience.

    The debut is the title with the earliest ``airing_start``, with nulls sorted last.
    """
    titles = with_audience(descriptions, statistics).select(
        "anime_id", "airing_start", "score", "total_users"
    )
    debut_expr = "min(struct(airing_start IS NULL, airing_start, anime_id)).anime_id"
    return (
        join_lookup(
            _select_title_characters(characters).distinct(),
            titles,
            ["anime_id"],
            "inner",
        )
        .groupBy("character_id")
        .agg(
            F.expr("count(*) AS titles"),
            F.expr(f"{debut_expr} AS debut_id"),
            F.expr("avg(score) AS mean_score"),
            F.expr("coalesce(sum(total_users), 0) AS total_users"),
        )
        .filter("titles > 1")
    )
