"""Build the list of titles to fetch from a crawl, and load it into the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from showshelf.functions.text import null_if_empty
from showshelf.plans import listing
from showshelf.runtime import materialize
from showshelf.sources.commits import Commit
from showshelf.sources.folders import Folder
from showshelf.sources.title_csv import write_title_csv
from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def build_title_lists(
    warehouse: Warehouse, responses: DataFrame, max_pages: int = listing.MAX_PAGES
) -> DataFrame:
    """Replace ``title_lists`` with one CSV file per crawl in listing order, and return the rows.

    Table ``crawl_stops`` records the page at which each crawl stopped and the reason.
    """
    outcomes = materialize(listing.get_listing_outcomes(responses, max_pages))
    titles = listing.title_list(outcomes)
    parallelism = warehouse.spark.sparkContext.defaultParallelism
    sorted_titles = titles.repartition(parallelism, "crawl_id").sortWithinPartitions(
        "crawl_id", "position"
    )
    Folder(warehouse.spark, warehouse.root).swap_in(
        "title_lists",
        lambda folder: write_title_csv(sorted_titles, folder, ["crawl_id"]),
    )
    commit = warehouse.table("crawl_stops").replace(
        listing.crawl_stops(responses, outcomes, max_pages),
        measures={"cut_short": "count_if(stop_reason NOT IN ('end', 'page_limit'))"},
    )
    _log.info("title lists written to %s", warehouse.path("title_lists"))
    _log.info("%d of %d crawls were cut short", commit["cut_short"], commit["rows"])
    return titles


def export_title_list(warehouse: Warehouse, titles: DataFrame) -> str:
    """Write a title list as CSV and return its folder."""
    exports = warehouse.commits("tracked_titles")
    return exports.add(lambda folder: write_title_csv(titles, folder)).folder


def build_title_dimension(titles: DataFrame) -> DataFrame:
    """Build the ``dim_anime`` rows from a title list, converting empty names to null."""
    name_columns = (
        null_if_empty(name).alias(name) for name in ("title", "title_english")
    )
    return titles.select("anime_id", *name_columns)


def load_title_list(
    warehouse: Warehouse, titles: DataFrame, run: str | None = None
) -> Commit:
    """Replace table ``dim_anime`` with a title list, without deduplicating it."""
    commit = warehouse.table("dim_anime").replace(
        build_title_dimension(titles), tag=run
    )
    _log.info("dim_anime: %d rows", commit["rows"])
    return commit
