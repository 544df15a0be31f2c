"""Profiles of the catalogue by genre, demographic, decade, season and source material."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showshelf.functions.numbers import percentage
from showshelf.functions.text import named
from showshelf.functions.times import utc_date, utc_year
from showshelf.functions.titles import UNTAGGED, leading_genres, listed, most_popular_id
from showshelf.plans.marts import count_episodes, with_audience

# The broadcast seasons, one per quarter of the year.
SEASONS = ("winter", "spring", "summer", "fall")


def build_genre_demographic_profile(
    descriptions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Aggregate title count, mean score and audience by genre and demographic.

    Includes subtotals and a grand total. A cube would count a title once per genre in the
    subtotals, so each title instead gets an extra null value in both dimensions, which counts it
    exactly once in each subtotal.
    """

    def explode_with_subtotal(tags: Column) -> Column:
        names = named(tags)
        values = F.when(F.size(names) > 0, names).otherwise(F.lit([UNTAGGED]))
        return F.explode(F.array_append(values, F.lit(None)))

    level_sql = """CASE WHEN genre IS NULL THEN nvl2(demographic, 'demographic', 'all')
                    ELSE nvl2(demographic, 'both', 'genre') END"""
    return (
        with_audience(descriptions, statistics)
        .withColumn("genre", explode_with_subtotal(leading_genres()))
        .withColumn("demographic", explode_with_subtotal(listed("demographics")))
        .groupBy("genre", "demographic")
        .agg(
            F.expr("count(*) AS titles"),
            F.expr("avg(score) AS mean_score"),
            F.expr("coalesce(sum(total_users), 0) AS total_users"),
        )
        .selectExpr(f"{level_sql} AS level", "*")
    )


def compute_decade_trends(descriptions: DataFrame, statistics: DataFrame) -> DataFrame:
    """Aggregate title count, mean score and mean audience by decade and media type.

    Includes the share of the decade's titles and the change in count from the previous decade.
    """
    decade_stats = (
        with_audience(descriptions, statistics)
        .withColumn("released", F.coalesce("year", utc_year("airing_start")))
        .groupBy(F.expr("released - pmod(released, 10) AS decade"), "anime_type")
        .agg(
            F.expr("count(*) AS titles"),
            F.expr("avg(score) AS mean_score"),
            F.expr("avg(total_users) AS mean_users"),
        )
        .filter("decade IS NOT NULL")
    )
    previous_decade_window = "PARTITION BY anime_type ORDER BY decade RANGE BETWEEN 10 PRECEDING AND 10 PRECEDING"
    return decade_stats.selectExpr(
        "decade",
        "anime_type",
        "titles",
        "100D * titles / sum(titles) OVER (PARTITION BY decade) AS share_pct",
        "mean_score",
        "mean_users",
        f"titles - coalesce(sum(titles) OVER ({previous_decade_window}), 0) AS titles_change",
    )


def compute_seasonal_lineup(
    descriptions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Aggregate title count, mean score, audience and most popular title by year and season.

    The year and season come from the UTC date of first airing.
    """
    start_date = utc_date("airing_start")
    return (
        with_audience(descriptions, statistics)
        .groupBy(
            F.year(start_date).alias("airing_year"),
            F.element_at(F.lit(list(SEASONS)), F.quarter(start_date)).alias("season"),
        )
        .agg(
            F.expr("count(*) AS titles"),
            F.expr("avg(score) AS mean_score"),
            F.expr("coalesce(sum(total_users), 0) AS total_users"),
            most_popular_id().alias("lead_id"),
        )
        .filter("airing_year IS NOT NULL")
    )


def compare_source_materials(
    descriptions: DataFrame, statistics: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Aggregate scores, perfect rating share and filler share by source material.

    The median is exact; Spark keeps one counter per distinct score rather than buffering rows.
    """
    return (
        with_audience(descriptions, statistics)
        .join(count_episodes(episodes), "anime_id", "left")
        .groupBy("source")
        .agg(
            F.expr("count(*) AS titles"),
            F.expr("avg(score) AS mean_score"),
            F.expr("median(score) AS median_score"),
            F.expr("avg(perfect_score_pct) AS mean_perfect_pct"),
            F.expr("coalesce(sum(total_episodes), 0) AS episodes"),
            percentage("sum(filler_count)", "sum(total_episodes)").alias("filler_pct"),
        )
    )
