"""Analytical queries over the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showshelf.plans import (
    casts,
    catalogue,
    episodes,
    polls,
    profiles,
    ratings,
    studios,
)
from showshelf.queries.common import read, get_staging


def top_titles_by_genre_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most popular titles per genre and media type."""
    return catalogue.top_titles_by_genre_and_type(
        get_staging(spark, data_dir).descriptions
    )


def genre_demographic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate title count, mean score and users by genre and demographic.

    A title with several genres counts once in each subtotal and in the grand total.
    """
    staging = get_staging(spark, data_dir)
    return profiles.build_genre_demographic_profile(
        staging.descriptions, staging.statistics
    )


def decade_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate title counts, scores and audience sizes by media type and decade."""
    staging = get_staging(spark, data_dir)
    return profiles.compute_decade_trends(staging.descriptions, staging.statistics)


def seasonal_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the titles that premiered in each broadcast season and identify its top title."""
    staging = get_staging(spark, data_dir)
    return profiles.compute_seasonal_lineup(staging.descriptions, staging.statistics)


def source_material_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores, perfect ratings and filler share by source material."""
    staging = get_staging(spark, data_dir)
    return profiles.compare_source_materials(
        staging.descriptions, staging.statistics, staging.episodes
    )


def top_episodes_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three highest-rated episodes per title."""
    staging = get_staging(spark, data_dir)
    return episodes.get_top_episodes(staging.episodes, staging.descriptions)


def filler_vs_canon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare filler and canon episode scores for each title."""
    return episodes.compare_filler_to_canon(get_staging(spark, data_dir).episodes)


def episode_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' episode score trend to show whether it improves or declines."""
    return episodes.compute_score_trend(get_staging(spark, data_dir).episodes)


def filler_skip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each title's ranges of consecutive filler episodes, which viewers can skip.

    An episode marked as canon in any row is excluded.
    """
    return episodes.find_filler_runs(get_staging(spark, data_dir).episodes)


def episode_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored episode's exact rank within its media type and within its title."""
    staging = get_staging(spark, data_dir)
    return episodes.episode_standing(staging.episodes, staging.descriptions)


def episode_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate episode score quantiles per media type, separately for canon and filler.

    Each of the four quantiles is an observed score within 0.1% of the target rank.
    """
    staging = get_staging(spark, data_dir)
    return episodes.compute_score_quantiles(staging.episodes, staging.descriptions)


def airing_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's airing duration and release cadence."""
    staging = get_staging(spark, data_dir)
    return episodes.compute_airing_duration(staging.descriptions, staging.episodes)


def studios_in_top_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each studio's productions among the 50 most popular titles."""
    return studios.rank_studios_by_popular_titles(
        get_staging(spark, data_dir).descriptions
    )


def studio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare studios by title count, score, audience and completion rate."""
    staging = get_staging(spark, data_dir)
    return studios.compute_studio_performance(staging.descriptions, staging.statistics)


def studio_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List co-producing studio pairs with the Jaccard similarity of their titles."""
    return studios.studio_collaborations(get_staging(spark, data_dir).descriptions)


def studio_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank studios by their influence in the co-production graph.

    Influence is PageRank weighted by shared titles. It sums to 1 over all co-producing studios.
    """
    return studios.compute_studio_pagerank(get_staging(spark, data_dir).descriptions)


def distinct_characters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct main characters per studio.

    A character in several seasons counts once. The null-studio row covers the whole catalogue.
    """
    staging = get_staging(spark, data_dir)
    return studios.distinct_characters(staging.characters, staging.descriptions)


def recurring_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List main characters who appear in several titles, with their debut and combined audience."""
    staging = get_staging(spark, data_dir)
    return casts.find_recurring_characters(
        staging.characters, staging.descriptions, staging.statistics
    )


def score_votes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each title's twenty rating columns into ten rows for use in charts and joins."""
    return ratings.unpivot_votes(get_staging(spark, data_dir).statistics)


def rating_distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centre, spread and skewness of each title's ratings to find divisive titles."""
    return ratings.compute_rating_distribution_stats(
        get_staging(spark, data_dir).statistics
    )


def acclaim_vs_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's score rank with its audience rank within its media type.

    A large positive ``rank_gap`` means a title ranks much better by score than by audience size.
    A negative gap means the reverse.
    """
    staging = get_staging(spark, data_dir)
    return ratings.compare_score_and_audience_ranks(
        staging.descriptions, staging.statistics
    )


def engagement_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate audience polls by title and day, with the change and seven-day moving average."""
    return polls.compute_daily_trends(read(spark, data_dir, "statistics_feed"))


def trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten titles that gained the most users per week and media type."""
    feed = read(spark, data_dir, "statistics_feed")
    return polls.find_trending_titles(feed, get_staging(spark, data_dir).descriptions)
