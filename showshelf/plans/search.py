"""Case-insensitive substring search for saved search queries. Wildcards are not supported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.functions.text import strip
from showshelf.functions.titles import by_popularity
from showshelf.operators.joins import join_lookup
from showshelf.operators.ranking import number_rows
from showshelf.operators.substrings import find_terms
from showshelf.plans.marts import with_title_name

_TITLE_FIELDS = ("title", "title_english", "title_japanese")


def _get_search_terms(filter_states: DataFrame) -> DataFrame:
    terms = filter_states.select(
        "state_id", F.lower(strip("search_text")).alias("term")
    )
    return terms.filter("term != ''")


def search_titles(descriptions: DataFrame, filter_states: DataFrame) -> DataFrame:
    """Return each filter state's matches in the three title fields, ranked by popularity."""
    terms = _get_search_terms(filter_states)
    titles = descriptions.selectExpr(
        "anime_id",
        "popularity_rank",
        *(f"lower({field}) AS {field}" for field in _TITLE_FIELDS),
    )
    when_clauses = " ".join(
        f"WHEN contains({name}, term) THEN '{name}'" for name in _TITLE_FIELDS
    )
    matches = find_terms(titles, _TITLE_FIELDS, terms).selectExpr(
        "term",
        "anime_id",
        "popularity_rank",
        f"CASE {when_clauses} END AS matched_field",
    )
    state_matches = join_lookup(matches, terms, ["term"], "inner").drop("term")
    return number_rows(state_matches, ["state_id"], by_popularity()).select(
        "state_id", "anime_id", "matched_field", "position"
    )


def search_episodes_and_characters(
    episodes: DataFrame,
    characters: DataFrame,
    descriptions: DataFrame,
    filter_states: DataFrame,
) -> DataFrame:
    """Return each filter state's distinct matches in episode titles and character names."""
    terms = _get_search_terms(filter_states)
    items = episodes.selectExpr(
        "'episode' AS kind",
        "anime_id",
        "episode_id AS item_id",
        "title AS matched_text",
    ).union(characters.selectExpr("'character'", "anime_id", "character_id", "name"))
    matches = find_terms(
        items.selectExpr("*", "lower(matched_text) AS text"), ["text"], terms
    )
    matches_with_title = with_title_name(matches.drop("text").distinct(), descriptions)
    return join_lookup(matches_with_title, terms, ["term"], "inner").select(
        "state_id", "kind", "anime_id", "item_id", "matched_text", "anime_title"
    )
