"""Rating distributions per title, and comparisons of score with audience size."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.operators.joins import join_lookup
from showshelf.operators.ranking import rank_descending, rank_from_counts
from showshelf.plans.marts import with_audience
from showshelf.schemas import RATINGS, VOTE_COLUMNS


def _total(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def unpivot_votes(statistics: DataFrame) -> DataFrame:
    """Unpivot to one row per title and rating, with votes, reported percentage and vote share."""
    total_votes_sql = _total(f"coalesce({column}, 0)" for column in VOTE_COLUMNS)
    stack_args = ", ".join(f"{n}, score_{n}_votes, score_{n}_pct" for n in RATINGS)
    vote_share_sql = "if(all_votes > 0, votes / all_votes, NULL) AS vote_share"
    return (
        statistics.selectExpr("*", f"{total_votes_sql} AS all_votes")
        .selectExpr("*", f"stack({len(RATINGS)}, {stack_args}) AS (score, votes, pct)")
        .selectExpr("anime_id", "score", "votes", "pct", vote_share_sql)
    )


def compute_rating_distribution_stats(statistics: DataFrame) -> DataFrame:
    """Compute summary statistics for each title's ratings without a shuffle.

    Returns the mean, median, mode, standard deviation, skewness and share of 1 and 10 ratings.
    """
    count_columns = {n: f"votes_{n}" for n in RATINGS}

    def weighted_mean_sql(value_fn: Callable[[int], str]) -> str:
        return (
            _total(f"{column} * {value_fn(n)}" for n, column in count_columns.items())
            + " / votes"
        )

    def central_moment_sql(power: int) -> str:
        return weighted_mean_sql(lambda n: f"pow({n} - mean_rating, {power})")

    def cumulative_votes_sql(rating: int) -> str:
        return _total(column for n, column in count_columns.items() if n <= rating)

    median_cases = " ".join(
        f"WHEN 2 * {cumulative_votes_sql(n)} >= votes THEN {n}" for n in RATINGS
    )
    mode_cases = " ".join(
        f"WHEN {count_columns[n]} THEN {n}" for n in reversed(RATINGS)
    )
    clamped_counts = (
        f"greatest(score_{n}_votes, 0) AS {column}"
        for n, column in count_columns.items()
    )
    return (
        statistics.selectExpr("anime_id", *clamped_counts)
        .withColumn("votes", F.expr(_total(count_columns.values())))
        .filter("votes > 0")
        .withColumn("most", F.greatest(*count_columns.values()))
        .withColumn("mean_rating", F.expr(weighted_mean_sql(lambda n: f"double({n})")))
        .withColumn("stddev_rating", F.expr(f"sqrt({central_moment_sql(2)})"))
        .selectExpr(
            "anime_id",
            "votes",
            "mean_rating",
            "stddev_rating",
            f"if(most < votes, round({central_moment_sql(3)} / pow(stddev_rating, 3), 6), NULL) AS skewness",
            f"CASE {median_cases} END AS median_rating",
            f"CASE most {mode_cases} END AS modal_rating",
            "100D * (votes_1 + votes_10) / votes AS extreme_pct",
        )
    )


def compare_score_and_audience_ranks(
    descriptions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Rank titles by score and by audience within each media type, and compute the rank gap."""
    titles = (
        with_audience(descriptions, statistics)
        .filter("score IS NOT NULL AND total_users IS NOT NULL")
        .select("anime_id", "anime_type", "score", "total_users")
    )
    audience_ranks = rank_descending(
        titles, ["anime_type"], "total_users", "audience_rank"
    )
    score_counts = titles.groupBy("anime_type", "score").agg(F.expr("count(*) AS rows"))
    score_ranks = rank_from_counts(score_counts, ["anime_type"], "score")
    return join_lookup(audience_ranks, score_ranks, ["anime_type", "score"]).selectExpr(
        "anime_id",
        "anime_type",
        "higher + 1 AS score_rank",
        "audience_rank",
        "audience_rank - (higher + 1) AS rank_gap",
        "group_rows AS type_titles",
    )
