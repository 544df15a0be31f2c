"""Episode analytics. The data can be heavily skewed towards one series, so these transformations
avoid shuffling all of a title's episodes to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.functions.times import utc_date
from showshelf.operators.joins import join_lookup
from showshelf.operators.ranking import (
    first_row_per_group,
    number_rows,
    rank_from_counts,
    top_k,
)
from showshelf.plans.marts import with_title_name

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def get_top_episodes(
    episodes: DataFrame, descriptions: DataFrame, count: int = 3
) -> DataFrame:
    """Return each title's top-rated episodes, deduplicated to the highest score per episode."""
    deduplicated = first_row_per_group(
        episodes.filter("score IS NOT NULL"),
        ["anime_id", "episode_id"],
        [F.desc("score"), F.asc_nulls_last("title")],
    )
    order_by = [F.desc("score"), F.asc_nulls_last("episode_id")]
    top_episodes = top_k(deduplicated, ["anime_id"], order_by, count)
    return with_title_name(top_episodes, descriptions).selectExpr(
        "anime_id",
        "anime_title",
        "position",
        "episode_id",
        "title AS episode_title",
        "score",
    )


def compare_filler_to_canon(episodes: DataFrame) -> DataFrame:
    """Compare mean filler and canon scores for titles with scored episodes of both kinds."""
    return (
        episodes.filter("score > 0 AND is_filler IS NOT NULL")
        .groupBy("anime_id")
        .agg(
            F.expr("count_if(NOT is_filler) AS canon_episodes"),
            F.expr("count_if(is_filler) AS filler_episodes"),
            F.expr("avg(score) FILTER (WHERE NOT is_filler) AS canon_mean"),
            F.expr("avg(score) FILTER (WHERE is_filler) AS filler_mean"),
        )
        .filter("canon_episodes > 0 AND filler_episodes > 0")
        .selectExpr("*", "filler_mean / canon_mean AS score_ratio")
    )


def compute_score_trend(episodes: DataFrame) -> DataFrame:
    """Fit a least-squares regression of score on episode ID for each title.

    Titles need at least two distinct scored episodes. ``fitted_change`` is the change in fitted
    score from the first scored episode to the last.
    """
    return (
        episodes.filter("score > 0 AND episode_id >= 1")
        .groupBy("anime_id")
        .agg(
            F.expr("count(*) AS scored_episodes"),
            F.expr("min(episode_id) AS first_episode"),
            F.expr("max(episode_id) AS last_episode"),
            F.expr("regr_slope(score, episode_id) AS slope"),
        )
        .filter("first_episode < last_episode")
        .selectExpr("*", "slope * (last_episode - first_episode) AS fitted_change")
    )


def find_filler_runs(episodes: DataFrame) -> DataFrame:
    """Find runs of consecutive episodes flagged as filler and never as canon (gaps and islands).

    Episode ``n`` emits the boundaries ``n - 1`` and ``n``. Boundaries inside a run occur twice,
    so those that occur once, in sorted order, alternately mark the start and end of a run.
    """
    filler_episodes = (
        episodes.filter("episode_id >= 1 AND is_filler IS NOT NULL")
        .groupBy("anime_id", "episode_id")
        .agg(F.expr("bool_and(is_filler) AS skippable"))
        .filter("skippable")
    )
    run_boundaries = (
        filler_episodes.selectExpr(
            "anime_id", "explode(array(episode_id - 1, episode_id)) AS border"
        )
        .groupBy("anime_id", "border")
        .count()
        .filter("count = 1")
        .drop("count")
    )
    return (
        number_rows(run_boundaries, ["anime_id"], ["border"])
        .groupBy("anime_id", F.expr("(position + 1) div 2 AS run_number"))
        .agg(
            F.expr("min(border) + 1 AS first_episode"),
            F.expr("max(border) AS last_episode"),
            F.expr("max(border) - min(border) AS episodes"),
        )
    )


def episode_standing(episodes: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Compute the exact rank of each scored episode within its media type and within its title.

    Ranks are computed once per distinct score and then joined back to the episodes.
    """
    scored = episodes.filter("score > 0").select("anime_id", "episode_id", "score")
    media_types = descriptions.filter("anime_type IS NOT NULL").select(
        "anime_id", "anime_type"
    )
    score_counts = scored.groupBy("anime_id", "score").agg(F.expr("count(*) AS rows"))
    title_score_counts = score_counts.join(media_types, "anime_id")
    type_score_counts = title_score_counts.groupBy("anime_type", "score").agg(
        F.expr("sum(rows) AS rows")
    )
    type_ranks = rank_from_counts(
        type_score_counts, ["anime_type"], "score"
    ).selectExpr(
        "anime_type",
        "score",
        "higher + 1 AS type_rank",
        "100D * (group_rows - higher) / group_rows AS type_percentile",
    )
    title_ranks = rank_from_counts(
        title_score_counts, ["anime_id"], "score"
    ).selectExpr("anime_id", "anime_type", "score", "higher + 1 AS title_rank")
    ranks = join_lookup(title_ranks, type_ranks, ["anime_type", "score"], "inner")
    rank_cols = ("type_rank", "type_percentile", "title_rank")
    return join_lookup(scored, ranks, ["anime_id", "score"], "inner").select(
        "anime_id", "episode_id", "anime_type", "score", *rank_cols
    )


def compute_airing_duration(descriptions: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compute days on air and mean days between episodes for titles with start and end times."""
    durations = descriptions.select(
        "anime_id",
        F.datediff(utc_date("airing_end"), utc_date("airing_start"))
        .cast("bigint")
        .alias("duration_days"),
    ).filter("duration_days IS NOT NULL")
    episode_counts = (
        episodes.filter("episode_id > 0")
        .groupBy("anime_id")
        .agg(F.expr("count(DISTINCT episode_id) AS episodes"))
    )
    interval_expr = "CASE WHEN episodes > 1 AND duration_days >= 0 THEN duration_days / (episodes - 1) END"
    return durations.join(episode_counts, "anime_id", "left").selectExpr(
        "anime_id",
        "duration_days",
        "coalesce(episodes, 0) AS episodes",
        f"{interval_expr} AS days_per_episode",
    )


def compute_score_quantiles(
    episodes: DataFrame, descriptions: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate score quantiles per media type and filler flag, with rank error 1/accuracy."""
    media_types = descriptions.select("anime_id", "anime_type")
    approx_quantiles = F.percentile_approx("score", list(_QUANTILES.values()), accuracy)
    return (
        join_lookup(episodes.filter("score > 0"), media_types, ["anime_id"], "inner")
        .groupBy("anime_type", "is_filler")
        .agg(F.expr("count(*) AS episodes"), approx_quantiles.alias("estimates"))
        .selectExpr(
            "* EXCEPT (estimates)",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
    )
