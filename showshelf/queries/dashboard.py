"""Queries for the dashboard's lists, filters, search and title pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showshelf.jobs.dashboard import (
    PageSources,
    publish_dashboard,
    publish_from_snapshot,
)
from showshelf.jobs.marts import derive_table
from showshelf.jobs.synopses import index_synopses, search_synopses
from showshelf.plans import catalogue, facets, pages, search
from showshelf.queries.common import exported, read, get_staging
from showshelf.sources.warehouse import Warehouse


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the title page datasets in a layout optimised for single-title reads.

    Returns one row per title with counts read back from the published data.
    """
    sources = PageSources.of_staging(get_staging(spark, data_dir))
    return publish_dashboard(Warehouse.scratch(spark), sources).summary()


def dashboard_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a snapshot, then publish title pages and cards using only the snapshot and vectors.

    Returns one row per title with its text fields, counts and cards, read back after publishing.
    """
    snapshot = exported(spark, data_dir)
    vectors = read(spark, data_dir, "title_vectors")
    return publish_from_snapshot(
        Warehouse.scratch(spark), snapshot, vectors
    ).whole_pages()


def catalogue_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by popularity and by audience size, with their title selector labels."""
    staging = get_staging(spark, data_dir)
    return catalogue.rank_catalogue_by_popularity(
        staging.descriptions, staging.statistics
    )


def top_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posters of the 20 most popular titles for the banner."""
    return catalogue.top_posters(get_staging(spark, data_dir).descriptions)


def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the details, characters and episodes of all tracked titles in one batch."""
    staging = get_staging(spark, data_dir)
    requested = read(spark, data_dir, "tracked_titles")
    return catalogue.lookup_titles(
        requested, staging.descriptions, staging.characters, staging.episodes
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles for each genre, theme, studio and media type available as a filter."""
    return facets.count_facet_values(get_staging(spark, data_dir).descriptions)


def facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles that match each saved filter state, ranked by popularity.

    Selections are combined with OR within a facet and AND across facets. Facets with no
    selections are ignored.
    """
    filter_states = read(spark, data_dir, "filter_states")
    return facets.filter_titles(
        get_staging(spark, data_dir).descriptions, filter_states
    )


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each facet's options per filter state, given the selections in the other three facets.

    This prevents users from choosing a combination with no results. A facet's own selected values
    always remain available.
    """
    filter_states = read(spark, data_dir, "filter_states")
    return facets.compute_facet_options(
        get_staging(spark, data_dir).descriptions, filter_states
    )


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the romanised, English and Japanese titles for each saved search query.

    Returns one row per filter state and match, ranked by popularity, with the first matching field.
    """
    filter_states = read(spark, data_dir, "filter_states")
    return search.search_titles(
        get_staging(spark, data_dir).descriptions, filter_states
    )


def episode_and_character_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all episode titles and character names for each saved search query."""
    staging = get_staging(spark, data_dir)
    filter_states = read(spark, data_dir, "filter_states")
    return search.search_episodes_and_characters(
        staging.episodes, staging.characters, staging.descriptions, filter_states
    )


def synopsis_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all synopses, then rank titles by BM25 for each saved search query.

    This lets users find a title by its plot, regardless of word order and case.
    """
    warehouse = Warehouse.scratch(spark)
    index_synopses(warehouse, get_staging(spark, data_dir).descriptions)
    return search_synopses(warehouse, read(spark, data_dir, "filter_states"))


def title_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each title's page header: name, badges, tag chips and a cleaned synopsis."""
    return pages.build_page_headers(get_staging(spark, data_dir).descriptions)


def title_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each title's score, popularity, viewers, length, completion and best episode."""
    return pages.scorecards(
        derive_table("int_anime_base", get_staging(spark, data_dir))
    )


def character_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's first twelve characters, with names in reading order."""
    return pages.character_grid(get_staging(spark, data_dir).characters)


def engagement_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each title's five viewer counts into labelled bars for its engagement chart."""
    staging = get_staging(spark, data_dir)
    return pages.engagement_bars(staging.descriptions, staging.statistics)


def episode_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each series' episode score timeline, with separate chart lines for canon and filler."""
    staging = get_staging(spark, data_dir)
    return pages.build_episode_timeline(staging.descriptions, staging.episodes)


def filler_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series' episodes into canon and filler slices for its donut chart."""
    staging = get_staging(spark, data_dir)
    return pages.build_filler_breakdown(staging.descriptions, staging.episodes)


def episode_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each series' episode score histogram, with 15 equal-width bins and the mean score."""
    staging = get_staging(spark, data_dir)
    return pages.build_score_histogram(staging.descriptions, staging.episodes)
