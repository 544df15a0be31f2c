"""Audience trends computed from repeated polls of each title.

Polls are ordered by ``polled_at``, then ``poll_id``, so late or duplicate delivery does not
affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.functions.numbers import percentage
from showshelf.functions.times import utc_date
from showshelf.functions.titles import UNTAGGED
from showshelf.operators.joins import union_by_name
from showshelf.operators.ranking import top_k
from showshelf.schemas import AUDIENCE_COUNT_COLUMNS


def _poll_order_struct(*columns: str) -> str:
    """Return SQL for a struct of ``columns``; its ``min`` is the first poll, ``max`` the last."""
    return f"struct(polled_at, poll_id, {', '.join(columns)})"


def get_latest_polls(polls: DataFrame) -> DataFrame:
    """Return each title's latest poll, with its first poll time and peak viewer count."""
    latest = polls.groupBy("anime_id").agg(
        F.expr(f"max({_poll_order_struct(*AUDIENCE_COUNT_COLUMNS)}) AS poll"),
        F.expr("min(polled_at) AS first_polled_at"),
        F.expr("max(watching) AS peak_watching"),
    )
    poll_fields = (
        f"poll.{column}" for column in ("poll_id", "polled_at", *AUDIENCE_COUNT_COLUMNS)
    )
    return latest.selectExpr(
        "anime_id", *poll_fields, "first_polled_at", "peak_watching"
    )


def closing_polls(distinct_polls: DataFrame) -> DataFrame:
    """Return the poll count and the latest ``watching`` and ``total`` per title and UTC day."""
    daily_latest = distinct_polls.groupBy(
        "anime_id", utc_date("polled_at").alias("poll_date")
    ).agg(
        F.expr("count(*) AS polls"),
        F.expr(f"max({_poll_order_struct('watching', 'total')}) AS poll"),
    )
    return daily_latest.select(
        "anime_id", "poll_date", "polls", "poll.watching", "poll.total"
    )


def with_first_genre(df: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Add each title's first listed genre as ``genre``, defaulting to ``UNTAGGED``."""
    genres = descriptions.selectExpr(
        "anime_id", "nullif(split_part(genres, ', ', 1), '') AS genre"
    )
    return df.join(genres, "anime_id", "left").fillna({"genre": UNTAGGED})


def update_genre_totals(totals: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Update daily genre totals by retracting the ``old`` closing polls and adding the ``new``."""
    contributions = union_by_name(
        [totals, compute_genre_contributions(old, -1), compute_genre_contributions(new)]
    )
    sum_exprs = (F.sum(column).alias(column) for column in contributions.columns[2:])
    return (
        contributions.groupBy("poll_date", "genre").agg(*sum_exprs).filter("titles > 0")
    )


def compute_genre_contributions(daily_latest: DataFrame, sign: int = 1) -> DataFrame:
    """Return each closing poll's signed contribution to the totals for its day and genre."""
    return daily_latest.selectExpr(
        "poll_date",
        "genre",
        f"{sign} * polls AS polls",
        f"bigint({sign}) AS titles",
        f"{sign} * coalesce(watching, 0) AS watching",
        f"{sign} * coalesce(total, 0) AS total_users",
    )


def compute_daily_trends(polls: DataFrame) -> DataFrame:
    """Return each title's closing poll per UTC day, with its change and 7-day viewer average.

    Polls are aggregated by day first, so a title's window partition has at most one row per day.
    """
    daily_latest = (
        polls.filter("total IS NOT NULL")
        .groupBy("anime_id", utc_date("polled_at").alias("poll_date"))
        .agg(F.expr(f"max({_poll_order_struct('total', 'watching')}) AS poll"))
        .selectExpr("anime_id", "poll_date", "unix_date(poll_date) AS day", "poll.*")
    )
    title_window = "PARTITION BY anime_id ORDER BY day"
    return daily_latest.selectExpr(
        "anime_id",
        "poll_date",
        "total AS total_users",
        "watching",
        f"total - lag(total) OVER ({title_window}) AS total_change",
        f"day - lag(day) OVER ({title_window}) AS days_since_previous",
        f"avg(watching) OVER ({title_window} RANGE 6 PRECEDING) AS watching_avg_7d",
    )


def find_trending_titles(
    polls: DataFrame, descriptions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top titles per week and media type by users gained from first to last poll."""
    poll_struct_sql = _poll_order_struct("total")
    weekly_gains = (
        polls.filter("total IS NOT NULL")
        .groupBy("anime_id", F.trunc(utc_date("polled_at"), "week").alias("week_start"))
        .agg(
            F.expr(f"min({poll_struct_sql}).total AS opening"),
            F.expr(
                f"max({poll_struct_sql}).total - min({poll_struct_sql}).total AS users_gained"
            ),
        )
        .filter("users_gained > 0")
    )
    media_types = descriptions.filter("anime_type IS NOT NULL").select(
        "anime_id", "anime_type"
    )
    partition_keys = ["week_start", "anime_type"]
    order_by = [F.desc("users_gained"), "anime_id"]
    top_titles = top_k(
        weekly_gains.join(media_types, "anime_id"), partition_keys, order_by, top_n
    )
    growth_pct = percentage("users_gained", "opening").alias("growth_pct")
    return top_titles.select(
        *partition_keys, "position", "anime_id", "users_gained", growth_pct
    )
