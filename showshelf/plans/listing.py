"""Build each crawl's title list from crawled pages of the popularity listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showshelf.plans.responses import get_page_outcomes

# 20 pages of 25 titles cover the 500 most popular titles.
MAX_PAGES = 20


def get_listing_outcomes(responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return one row per crawl and requested page up to ``max_pages``, with its ``stop_page``.

    A crawl stops at its first page that is not full. The window partitions here and in
    ``title_list`` hold at most one crawl, so ``max_pages`` bounds their size.
    """
    pages = get_page_outcomes(
        responses.filter(f"page BETWEEN 1 AND {max_pages}"),
        "crawl_id",
        "struct<id bigint, title string, title_english string>",
        keep="document.data",
    )
    crawl_window = Window.partitionBy("crawl_id")
    cumulative_full_pages = F.expr("count_if(state = 'full')").over(
        crawl_window.orderBy("page")
    )
    return (
        pages.withColumn("full_so_far", cumulative_full_pages)
        .withColumn(
            "stop_page", F.expr("count_if(full_so_far = page)").over(crawl_window) + 1
        )
        .drop("full_so_far")
    )


def title_list(outcomes: DataFrame) -> DataFrame:
    """Return each crawl's titles in listing order.

    Drops entries with a null or zero id and deduplicates by id, keeping the first occurrence.
    """
    entries = (
        outcomes.filter("page < stop_page")
        .selectExpr("crawl_id", "page", "posexplode(entries) AS (place, entry)")
        .filter("entry.id != 0")
    )
    dedup_window = Window.partitionBy("crawl_id", "entry.id").orderBy("page", "place")
    deduplicated = entries.withColumn(
        "sighting", F.row_number().over(dedup_window)
    ).filter("sighting = 1")
    return deduplicated.selectExpr(
        "crawl_id",
        "entry.id AS anime_id",
        "bigint(row_number() OVER (PARTITION BY crawl_id ORDER BY page, place)) AS position",
        "coalesce(entry.title, '') AS title",
        "coalesce(entry.title_english, '') AS title_english",
    )


def crawl_stops(
    responses: DataFrame, outcomes: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the first unused page and the stop reason for each crawl."""
    stop_pages = outcomes.groupBy("crawl_id").agg(
        F.expr("max(stop_page) AS stop_page"),
        F.expr("max(if(page = stop_page, state, NULL)) AS state"),
    )
    crawl_ids = responses.select("crawl_id").distinct()
    return crawl_ids.join(stop_pages, "crawl_id", "left").selectExpr(
        "crawl_id",
        "int(coalesce(stop_page, 1)) AS stop_page",
        f"if(stop_page > {max_pages}, 'page_limit', nvl(state, 'not_requested')) AS stop_reason",
    )


def diff_title_lists(titles: DataFrame, tracked: DataFrame) -> DataFrame:
    """Reconcile the crawled ``titles`` with the manually maintained ``tracked`` list.

    An ``untracked`` title is listed but not fetched, and is reported with its crawl count and best
    position across crawls. An ``unlisted`` title is fetched but appears in no crawl.
    """
    listing_stats = titles.groupBy("anime_id").agg(
        F.expr("count(*) AS crawls"), F.expr("min(position) AS best_position")
    )
    tracked_ids = tracked.selectExpr("anime_id", "true AS is_tracked").distinct()
    return (
        listing_stats.join(tracked_ids, "anime_id", "full")
        .filter("crawls IS NULL OR is_tracked IS NULL")
        .selectExpr(
            "anime_id",
            "if(is_tracked, 'unlisted', 'untracked') AS difference",
            "coalesce(crawls, 0) AS crawls",
            "best_position",
        )
    )
