"""Ingest the title list and API responses into the landing zone and raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showshelf.jobs import housekeeping, title_list
from showshelf.jobs.checks import report_checks
from showshelf.jobs.evolve import load_evolving
from showshelf.jobs.ingest import Ingestor
from showshelf.jobs.load import load_entity
from showshelf.plans import listing
from showshelf.plans.landed import compute_monthly_volumes
from showshelf.plans.quality import check_table
from showshelf.queries.common import read
from showshelf.sources.inputs import Inputs
from showshelf.sources.title_csv import read_title_csv
from showshelf.sources.warehouse import Warehouse


def title_list_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a CSV list of titles to fetch from each crawl of the popularity listing.

    Returns one row per crawl and title, in listing order. Pages overlap as the ranking shifts, so
    titles are deduplicated by first occurrence. A crawl ends at page 20 or its first unusable page.
    """
    pages = read(spark, data_dir, "listing_pages")
    return title_list.build_title_lists(Warehouse.scratch(spark), pages)


def listing_crawl_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stop page and stop reason for each listing crawl.

    This distinguishes a crawl truncated by rate limiting from a short catalogue.
    """
    pages = read(spark, data_dir, "listing_pages")
    return listing.crawl_stops(pages, listing.get_listing_outcomes(pages))


def title_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the crawled listings against the manually maintained title list.

    The result shows maintainers which popular titles to add and which formerly popular titles to
    review.
    """
    crawled = listing.title_list(
        listing.get_listing_outcomes(read(spark, data_dir, "listing_pages"))
    )
    return listing.diff_title_lists(crawled, read(spark, data_dir, "tracked_titles"))


def title_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tracked titles to CSV, load it into ``dim_anime`` and run data quality checks.

    All rows are preserved, including duplicates. Text is unchanged, except that empty names
    become null.
    """
    warehouse = Warehouse.scratch(spark)
    csv_path = title_list.export_title_list(
        warehouse, read(spark, data_dir, "tracked_titles")
    )
    title_list.load_title_list(warehouse, read_title_csv(spark, csv_path))
    dim_anime = warehouse.read("dim_anime")
    report_checks(warehouse, "title_list", check_table(dim_anime, "dim_anime"))
    return dim_anime


def _ingest_entity(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    ingestor = Ingestor(Warehouse.scratch(spark), inputs.read("landed_files"))
    landing = ingestor.land(
        entity, inputs.read("tracked_titles"), inputs.read("api_responses")
    )
    return ingestor.details(landing)


def ingest_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a flattened description for each tracked title that has none in the landing zone.

    Returns one row per tracked title with its outcome and, if uploaded, the landed fields. Name
    lists are comma-separated. A payload missing its poster or airing keys fails only that title.
    """
    return _ingest_entity(spark, data_dir, "descriptions")


def ingest_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest audience statistics for each tracked title that has none in the landing zone.

    Returns one row per tracked title with its outcome and, if uploaded, its status counts and its
    rating tiers pivoted into twenty columns.
    """
    return _ingest_entity(spark, data_dir, "statistics")


def ingest_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the main characters for each tracked title that has no cast in the landing zone.

    Returns one row per landed character in cast order, excluding supporting roles. A title that
    was skipped, failed or has no main characters gets a single row with only its outcome.
    """
    return _ingest_entity(spark, data_dir, "characters")


def ingest_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the paginated episode list for each tracked title that has none in the landing zone.

    Returns one row per landed episode, numbered across pages up to the first unusable page. A
    skipped or failed title gets a single row with only its outcome.
    """
    return _ingest_entity(spark, data_dir, "episodes")


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four entities and count the uploaded, skipped and failed titles for each.

    ``unanswered`` distinguishes API failures from invalid payloads.
    """
    inputs = Inputs(spark, data_dir)
    ingestor = Ingestor(Warehouse.scratch(spark), inputs.read("landed_files"))
    return ingestor.land_all(
        inputs.read("tracked_titles"), inputs.read("api_responses")
    )


def _load_entity(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_entity(warehouse, entity, read(spark, data_dir, "landed_files"))
    return warehouse.read(f"raw_{entity}")


def load_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw descriptions from all landed documents, one row per title.

    As in every load, malformed files are quarantined and the existing table is replaced only once
    the new one is complete.
    """
    return _load_entity(spark, data_dir, "descriptions")


def load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw audience statistics from all landed documents, one row per title.

    The schema is explicit, so a rating tier missing from every document still appears as null.
    """
    return _load_entity(spark, data_dir, "statistics")


def load_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw characters from all landed casts, one row per title and list entry."""
    return _load_entity(spark, data_dir, "characters")


def load_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw episodes from all landed lists, one row per title and list entry."""
    return _load_entity(spark, data_dir, "episodes")


def load_with_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all raw tables with schema evolution to pick up new API fields in the documents.

    Returns one row per column of the reloaded tables: its type, whether it is declared, widened or
    added, and its number of populated rows.
    """
    return load_evolving(
        Warehouse.scratch(spark), read(spark, data_dir, "landed_files")
    )


def refetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backlog for the next fetch: tracked titles' files that are missing or 90 days old.

    Age is measured from the latest landing time, so the result is deterministic for a given input.
    """
    inputs = Inputs(spark, data_dir)
    tracked = inputs.read("tracked_titles")
    files = inputs.read("landed_files")
    return housekeeping.write_backlog(Warehouse.scratch(spark), tracked, files)


def compact_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing zone's per-title files into a few large archive files for faster reads.

    Compaction is lossless. Returns the data volume per entity and month, read back from the
    archive.
    """
    files = read(spark, data_dir, "landed_files")
    return compute_monthly_volumes(
        housekeeping.compact_landing_zone(Warehouse.scratch(spark), files)
    )
