"""Title recommendations based on embedding similarity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showshelf.functions.display import format_one_decimal
from showshelf.functions.text import null_if_empty
from showshelf.functions.titles import series_key
from showshelf.operators.joins import join_lookup
from showshelf.operators.neighbours import exact_neighbours
from showshelf.operators.ranking import top_k
from showshelf.runtime import materialize

NUM_RECOMMENDATIONS = 6

# Age ratings allowed in family-safe recommendations.
FAMILY_RATINGS = ("G", "PG")

VECTOR_CHANGE_TYPES = ("new", "changed", "withdrawn")

SearchFn = Callable[[DataFrame, DataFrame, int], DataFrame]


def similar_titles(
    descriptions: DataFrame,
    vectors: DataFrame,
    count: int = NUM_RECOMMENDATIONS,
    eligible: Column | None = None,
    requested: DataFrame | None = None,
    search: SearchFn = exact_neighbours,
    keyless_apart: bool = False,
) -> DataFrame:
    """Return the nearest neighbours of each title that has an ``embedding``.

    Neighbours have the same media type and belong to a different series. A title without a media
    type can match any type. ``eligible`` filters the candidates before top-k selection.
    ``requested`` limits the query titles to the given ``anime_id`` values, which takes linear time
    for a small set. Titles with an empty series key, such as kana-only titles, are treated as a
    single series, or as separate series if ``keyless_apart`` is set.
    """
    series_col = series_key()
    if keyless_apart:
        series_col = F.coalesce(null_if_empty(series_col), F.expr("':' || anime_id"))
    titles = materialize(
        descriptions.join(vectors, "anime_id").select(
            F.expr("anime_id AS id"),
            F.expr("coalesce(anime_type, '') AS pool"),
            series_col.alias("family"),
            F.expr("embedding AS vector"),
            (F.lit(True) if eligible is None else eligible).alias("eligible"),
        )
    )
    # Titles without a media type search the '' pool, so add every candidate to that pool too.
    candidates = titles.filter("eligible").selectExpr(
        "id", "explode(array_distinct(array(pool, ''))) AS pool", "family", "vector"
    )
    queries = titles.drop("eligible")
    if requested is not None:
        queries = queries.join(requested.selectExpr("anime_id AS id").distinct(), "id")
    return search(queries, candidates, count).selectExpr(
        "id AS anime_id", "position", "neighbour AS similar_id", "similarity"
    )


def find_family_safe_titles(
    descriptions: DataFrame, vectors: DataFrame, search: SearchFn = exact_neighbours
) -> DataFrame:
    """Return ``similar_titles`` for titles of any rating, using only family-safe candidates."""
    is_family_safe = F.col("rating").isin(*FAMILY_RATINGS)
    ratings = descriptions.filter(is_family_safe).selectExpr(
        "anime_id AS similar_id", "rating"
    )
    recommendations = similar_titles(
        descriptions, vectors, eligible=is_family_safe, search=search
    )
    return join_lookup(recommendations, ratings, ["similar_id"]).selectExpr(
        "anime_id", "position", "similar_id", "rating AS similar_rating", "similarity"
    )


def get_requested_recommendations(
    requested: DataFrame, descriptions: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Return exact recommendations for each requested ``anime_id``.

    A title with no recommendations gets a single row with the reason in ``outcome``.
    """
    anime_ids = requested.select("anime_id").distinct()
    outcome_expr = """CASE WHEN described IS NULL THEN 'unknown' WHEN encoded IS NULL THEN 'no_vector'
                      WHEN position IS NULL THEN 'no_candidates' ELSE 'found' END AS outcome"""
    return (
        anime_ids.join(
            descriptions.selectExpr("anime_id", "true AS described"), "anime_id", "left"
        )
        .join(vectors.selectExpr("anime_id", "true AS encoded"), "anime_id", "left")
        .join(
            similar_titles(descriptions, vectors, requested=anime_ids),
            "anime_id",
            "left",
        )
        .selectExpr("anime_id", outcome_expr, "position", "similar_id", "similarity")
    )


def build_recommendation_cards(
    recommendations: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Add the card fields ``label``, ``image_url`` and ``score_text`` to each recommendation.

    The label is the English title, falling back to ``title`` if that is null or empty. Both text
    fields default to an empty string.
    """
    cards = descriptions.select(
        F.expr("anime_id AS similar_id"),
        F.expr("coalesce(nullif(title_english, ''), title, '') AS label"),
        "image_url",
        F.coalesce(
            F.concat(F.lit("⭐ "), format_one_decimal("score")), F.lit("")
        ).alias("score_text"),
    )
    return join_lookup(recommendations, cards, ["similar_id"])


def detect_vector_changes(vectors: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the titles whose latest update differs from their stored vector.

    The result has ``anime_id``, the new ``embedding`` and the ``change`` type.
    """
    latest = updates.groupBy("anime_id").agg(
        F.expr("max_by(embedding, update_id) AS embedding")
    )
    change_expr = "CASE WHEN held IS NULL THEN 'new' ELSE nvl2(embedding, 'changed', 'withdrawn') END"
    return (
        latest.join(
            vectors.selectExpr("anime_id", "embedding AS held"), "anime_id", "left"
        )
        .filter("NOT embedding <=> held")
        .selectExpr("anime_id", "embedding", f"{change_expr} AS change")
    )


def apply_vector_changes(vectors: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``detect_vector_changes``.

    New and changed vectors are flagged with ``is_fresh``.
    """
    unchanged = vectors.join(changes, "anime_id", "left_anti")
    upserts = changes.filter("embedding IS NOT NULL")
    return unchanged.selectExpr("anime_id", "embedding", "false AS is_fresh").union(
        upserts.selectExpr("anime_id", "embedding", "true")
    )


def find_stale_titles(recommendations: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the titles whose recommendations must be fully recomputed.

    A title is stale if its own vector is new or changed, or if the vector of one of its
    recommendations was changed or withdrawn.
    """
    changed_ids = changes.selectExpr("anime_id AS similar_id")
    affected = join_lookup(
        recommendations, changed_ids, ["similar_id"], "left_semi"
    ).select("anime_id")
    titles = affected.union(changes.select("anime_id")).distinct()
    return titles.join(changes.filter("embedding IS NULL"), "anime_id", "left_anti")


def refresh_similar_titles(
    descriptions: DataFrame,
    vectors: DataFrame,
    previous: DataFrame,
    stale_ids: DataFrame,
) -> DataFrame:
    """Incrementally refresh the ``previous`` result of ``similar_titles`` for updated ``vectors``.

    Titles not in ``stale_ids`` already have their best matches among the unchanged vectors, so
    they are compared only with new and changed vectors.
    """
    unaffected_ids = vectors.select("anime_id").join(stale_ids, "anime_id", "left_anti")
    candidates = (
        previous.join(unaffected_ids, "anime_id", "left_semi")
        .union(
            similar_titles(
                descriptions,
                vectors,
                eligible=F.col("is_fresh"),
                requested=unaffected_ids,
            )
        )
        .union(similar_titles(descriptions, vectors, requested=stale_ids))
    )
    order_by = [F.desc("similarity"), "similar_id"]
    return top_k(candidates, ["anime_id"], order_by, NUM_RECOMMENDATIONS)
