"""Datasets for the title dashboard page, each computed for all titles at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.functions import display
from showshelf.functions.numbers import percentage, rounded_mean
from showshelf.functions.times import utc_date
from showshelf.functions.titles import (
    FINISHED_STATUS,
    is_episodic,
    leading_genres,
    leading_themes,
)
from showshelf.operators.joins import join_lookup
from showshelf.operators.ranking import number_rows_in_blocks, top_k
from showshelf.plans.marts import count_episodes
from showshelf.schemas import STATUS_COUNT_COLUMNS

GRID_SIZE = 12
HISTOGRAM_BINS = 15

# Row numbers for a long series are computed in blocks of 1,024 episode ids, with null ids last.
_EPISODE_BLOCK = f"coalesce(shiftright(episode_id, 10), {1 << 62})"

# Engagement bar labels, in the same order as STATUS_COUNT_COLUMNS.
_STATUS_LABELS = ("Watching", "Completed", "On Hold", "Dropped", "Plan to Watch")


def _select_series_ids(descriptions: DataFrame) -> DataFrame:
    return descriptions.filter(is_episodic()).select("anime_id")


def _filter_to_series(df: DataFrame, descriptions: DataFrame) -> DataFrame:
    return join_lookup(df, _select_series_ids(descriptions), ["anime_id"], "left_semi")


def build_page_headers(descriptions: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build the name, badges, tag chips and cleaned synopsis, passing ``carry`` columns through."""
    return descriptions.select(
        "anime_id",
        display.display_name().alias("display_name"),
        display.dash_if_empty(
            display.format_month_year(utc_date("airing_start"))
        ).alias("start_badge"),
        display.dash_if_empty("anime_type").alias("type_badge"),
        display.dash_if_empty("studios").alias("studio_badge"),
        display.dash_if_empty("rating").alias("rating_badge"),
        F.expr("coalesce(is_airing, false) AS on_air"),
        F.array_remove(F.concat(leading_genres(), leading_themes()), "").alias("chips"),
        display.synopsis_html("synopsis").alias("synopsis_html"),
        *carry,
    )


def scorecards(anime_mart: DataFrame) -> DataFrame:
    """Build the headline metrics from title mart rows.

    The score is the average episode score, falling back to the title's own score.
    """
    completed_sql = "coalesce(completed, 0)"
    completion_pct = percentage(
        completed_sql, f"{completed_sql} + coalesce(dropped, 0)"
    )
    score_text = display.format_two_decimals(F.coalesce("avg_episode_score", "score"))
    return anime_mart.select(
        "anime_id",
        display.dash_if_empty(score_text).alias("score_text"),
        display.dash_if_empty(F.expr("'#' || nullif(popularity_rank, 0)")).alias(
            "popularity_text"
        ),
        display.dash_if_empty(display.format_compact_count("watching")).alias(
            "watching_text"
        ),
        display.dash_if_empty(F.expr("string(total_episodes)")).alias("episodes_text"),
        F.when(F.col("status") == FINISHED_STATUS, completion_pct).alias(
            "completion_pct"
        ),
        display.dash_if_empty("best_episode_title").alias("best_episode_text"),
    )


def labels(anime_mart: DataFrame, episodes: DataFrame) -> DataFrame:
    """Format labels for the completion card and histogram average line; null if not applicable."""
    mean_scores = (
        episodes.filter("score > 0")
        .groupBy("anime_id")
        .agg(display.format_two_decimals(rounded_mean("score", 2)).alias("mean"))
    )
    denominator_sql = "coalesce(completed, 0) + coalesce(dropped, 0)"
    pct_text = display.format_one_decimal(
        f"if({denominator_sql} > 0, coalesce(completed, 0) / ({denominator_sql}) * 100, NULL)"
    )
    return anime_mart.join(mean_scores, "anime_id", "left").select(
        "anime_id",
        F.when(
            F.col("status") == FINISHED_STATUS, F.concat(pct_text, F.lit("%"))
        ).alias("completion_text"),
        F.when(is_episodic(), F.expr("'Avg: ' || mean")).alias("average_text"),
    )


def character_grid(characters: DataFrame, size: int = GRID_SIZE) -> DataFrame:
    """Return each title's first ``size`` characters by id, with names formatted for display."""
    order_by = [
        F.asc_nulls_last(column) for column in ("character_id", "name", "image_url")
    ]
    return top_k(characters, ["anime_id"], order_by, size).select(
        "anime_id",
        "position",
        "character_id",
        display.format_person_name("name").alias("display_name"),
        "image_url",
    )


def engagement_bars(descriptions: DataFrame, statistics: DataFrame) -> DataFrame:
    """Unpivot the status counts into five labelled bars per title.

    Only titles with a description and at least one positive count are included.
    """
    stack_args = ", ".join(
        f"{position}, '{label}', coalesce({column}, 0)"
        for position, (label, column) in enumerate(
            zip(_STATUS_LABELS, STATUS_COUNT_COLUMNS), start=1
        )
    )
    return (
        statistics.filter(
            " OR ".join(f"{column} > 0" for column in STATUS_COUNT_COLUMNS)
        )
        .join(descriptions, "anime_id", "left_semi")
        .selectExpr(
            "anime_id",
            f"stack({len(STATUS_COUNT_COLUMNS)}, {stack_args}) AS (position, label, users)",
        )
    )


def build_episode_timeline(descriptions: DataFrame, episodes: DataFrame) -> DataFrame:
    """Split each series' scored episodes into canon and filler traces.

    Episodes with a null ``is_filler`` are excluded.
    """
    scored_episodes = episodes.filter("score > 0 AND is_filler IS NOT NULL").selectExpr(
        "anime_id", "is_filler", "episode_id", "title AS episode_title", "score"
    )
    order_by = [
        F.asc_nulls_last(column) for column in ("episode_id", "score", "episode_title")
    ]
    partition_keys = ["anime_id", "is_filler"]
    block = F.expr(_EPISODE_BLOCK)
    return number_rows_in_blocks(
        scored_episodes,
        partition_keys,
        block,
        order_by,
        only=_select_series_ids(descriptions),
    ).selectExpr(
        "anime_id",
        "if(is_filler, 'Filler', 'Canon') AS trace",
        "position",
        "episode_id",
        "episode_title",
        "score",
    )


def build_filler_breakdown(descriptions: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compute canon and filler counts and shares per series; null ``is_filler`` counts as canon."""
    breakdown = _filter_to_series(count_episodes(episodes), descriptions).selectExpr(
        "anime_id",
        "stack(2, 'Canon', total_episodes - filler_count, 'Filler', filler_count) "
        "AS (label, episodes)",
        "total_episodes",
    )
    return breakdown.withColumn("share_pct", percentage("episodes", "total_episodes"))


def build_score_histogram(
    descriptions: DataFrame, episodes: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count episodes in ``bins`` equal-width bins over each series' score range.

    Empty bins are omitted. Episodes are pre-aggregated by score in hundredths, which makes bin
    edges exact and limits a series to about a thousand rows regardless of its length.
    """
    score_counts = (
        episodes.filter("score > 0")
        .groupBy("anime_id", F.expr("floor(score * 100 + 0.5) AS step"))
        .agg(F.expr("count(*) AS episodes"), F.expr("sum(score) AS score_sum"))
    )
    title_window = "OVER (PARTITION BY anime_id)"
    with_bounds = score_counts.join(
        descriptions.filter(is_episodic()), "anime_id", "left_semi"
    ).selectExpr(
        "*", f"min(step) {title_window} AS low", f"max(step) {title_window} AS high"
    )
    bin_index_sql = (
        f"if(high = low, 0, least({bins} * (step - low) div (high - low), {bins - 1}))"
    )
    binned = with_bounds.groupBy(
        "anime_id", "low", "high", F.expr(f"int({bin_index_sql}) AS bin")
    ).agg(F.expr("sum(episodes) AS episodes"), F.expr("sum(score_sum) AS score_sum"))
    return binned.selectExpr(
        "anime_id",
        "bin",
        f"(low + bin * (high - low) / {bins}) / 100 AS bin_low",
        f"(low + (bin + 1) * (high - low) / {bins}) / 100 AS bin_high",
        "episodes",
        f"sum(score_sum) {title_window} / sum(episodes) {title_window} AS mean_score",
    )
