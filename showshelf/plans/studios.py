"""Studio analytics. A co-production counts in full for each of its studios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showshelf.functions.numbers import percentage
from showshelf.functions.titles import FINISHED_STATUS, studio_names
from showshelf.operators.joins import join_lookup
from showshelf.operators.pagerank import undirected_pagerank
from showshelf.plans.catalogue import get_most_popular_titles
from showshelf.plans.marts import with_audience
from showshelf.runtime import materialize

# Theta sketches keep 2^14 hashes. Counts are exact up to that size, with 0.8% standard error above.
_SKETCH_BITS = 14


def _explode_studios(titles: DataFrame) -> DataFrame:
    return titles.withColumn("studio", F.explode(studio_names()))


def rank_studios_by_popular_titles(
    descriptions: DataFrame, top_n: int = 50
) -> DataFrame:
    """Rank studios by their number of productions among the ``top_n`` most popular titles."""
    production_counts = (
        _explode_studios(get_most_popular_titles(descriptions, top_n))
        .groupBy("studio")
        .agg(F.expr("count(*) AS productions"))
    )
    rank_window = Window.orderBy(F.desc("productions"))
    return production_counts.withColumn("studio_rank", F.rank().over(rank_window))


def compute_studio_performance(
    descriptions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Compute title count, mean score, audience, completion rate and top-rated title per studio."""

    def sum_if_finished(column: str) -> str:
        return f"sum(if(status = '{FINISHED_STATUS}', coalesce({column}, 0), 0))"

    completed = sum_if_finished("completed")
    dropped = sum_if_finished("dropped")
    return (
        _explode_studios(with_audience(descriptions, statistics))
        .groupBy("studio")
        .agg(
            F.expr("count(*) AS titles"),
            F.expr("avg(score) AS mean_score"),
            F.expr("coalesce(sum(total_users), 0) AS total_users"),
            percentage(completed, f"{completed} + {dropped}").alias("completion_pct"),
            F.expr(
                "min(struct(score IS NULL, -score, anime_id)).anime_id AS best_anime_id"
            ),
        )
    )


def find_co_productions(descriptions: DataFrame) -> DataFrame:
    """Return each pair of co-producing studios with its ``shared_titles`` and ``mean_score``.

    Pairs are generated from each title's studio list, which avoids a self-join that would be
    expensive for studios with many titles.
    """
    co_productions = descriptions.filter("contains(studios, ',')").select(
        "score", F.sort_array(studio_names()).alias("names")
    )
    return (
        co_productions.selectExpr("*", "posexplode(names) AS (place, studio_a)")
        .selectExpr("*", "explode(slice(names, place + 2, size(names))) AS studio_b")
        .groupBy("studio_a", "studio_b")
        .agg(F.expr("count(*) AS shared_titles"), F.expr("avg(score) AS mean_score"))
    )


def studio_collaborations(descriptions: DataFrame) -> DataFrame:
    """Return co-producing studio pairs with ``overlap``, the Jaccard similarity of their titles."""
    title_counts = _explode_studios(descriptions).groupBy("studio").count()
    pairs = find_co_productions(descriptions)
    for side in "ab":
        side_counts = title_counts.selectExpr(
            f"studio AS studio_{side}", f"count AS titles_{side}"
        )
        pairs = join_lookup(pairs, side_counts, [f"studio_{side}"])
    return pairs.selectExpr(
        "studio_a",
        "studio_b",
        "shared_titles",
        "shared_titles / (titles_a + titles_b - shared_titles) AS overlap",
        "mean_score",
    )


def compute_studio_pagerank(descriptions: DataFrame) -> DataFrame:
    """Compute each co-producing studio's partner count and PageRank, weighted by shared titles."""
    edges = materialize(
        find_co_productions(descriptions).selectExpr(
            "studio_a AS a", "studio_b AS b", "shared_titles AS weight"
        )
    )
    degrees = edges.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    return degrees.join(undirected_pagerank(edges), "node").selectExpr(
        "node AS studio", "count AS partners", "rank AS influence"
    )


def distinct_characters(characters: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Count appearances and approximate distinct characters per studio.

    The row with a null studio holds the overall totals. A theta sketch depends only on the set of
    values, so duplicates and row order do not affect the estimate.
    """
    title_studios = descriptions.select("anime_id", studio_names().alias("studios"))
    appearances = join_lookup(
        characters.filter("character_id IS NOT NULL"),
        title_studios,
        ["anime_id"],
        "inner",
    ).selectExpr("character_id", "explode(array_append(studios, NULL)) AS studio")
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("character_id", _SKETCH_BITS))
    return appearances.groupBy("studio").agg(
        F.expr("count(*) AS appearances"), estimate.alias("distinct_characters")
    )
