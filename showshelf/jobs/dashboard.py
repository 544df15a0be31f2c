"""Publish dashboard pages for all titles and look up individual pages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.functions.titles import (
    EPISODIC_TYPES,
    MAX_LEADING_GENRES,
    MAX_LEADING_THEMES,
)
from showshelf.jobs.marts import derive_table
from showshelf.jobs.snapshot import Snapshot, open_marts_with_fallback
from showshelf.operators.joins import union_by_name
from showshelf.plans import pages
from showshelf.plans.recommendations import build_recommendation_cards, similar_titles
from showshelf.plans.staging import Staging
from showshelf.runtime import run_concurrently
from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

# Columns passed through to the page header without formatting.
_PASSTHROUGH_COLUMNS = ("title_japanese", "status", "image_url")


@dataclass(frozen=True)
class PageSources:
    """Inputs for dashboard pages: staging-compatible tables and the ``wide`` title mart."""

    descriptions: DataFrame
    statistics: DataFrame
    characters: DataFrame
    episodes: DataFrame
    wide: DataFrame

    @classmethod
    def of_staging(cls, staging: Staging) -> PageSources:
        """Build page sources directly from the staged raw tables."""
        wide_df = derive_table("int_anime_base", staging)
        return cls(
            staging.descriptions,
            staging.statistics,
            staging.characters,
            staging.episodes,
            wide_df,
        )

    @classmethod
    def of_marts(cls, marts: Mapping[str, DataFrame]) -> PageSources:
        """Build page sources from only the three marts, which contain every tag a page shows."""
        wide_df = marts["mart_anime"]
        tag_columns = {
            f"{tag}s": F.concat_ws(", ", *(f"{tag}_{i + 1}" for i in range(count)))
            for tag, count in (
                ("genre", MAX_LEADING_GENRES),
                ("theme", MAX_LEADING_THEMES),
            )
        }
        episodes_df = marts["mart_episodes"].withColumnRenamed("episode_title", "title")
        return cls(
            wide_df.withColumns(tag_columns),
            wide_df,
            marts["mart_characters"],
            episodes_df,
            wide_df,
        )


def _filter_described_titles(df: DataFrame, sources: PageSources) -> DataFrame:
    return df.join(sources.descriptions.select("anime_id"), "anime_id")


DATASETS: dict[str, Callable[[PageSources], DataFrame]] = {
    "header": lambda src: pages.build_page_headers(
        src.descriptions, carry=_PASSTHROUGH_COLUMNS
    ),
    "scorecards": lambda src: pages.scorecards(src.wide),
    "labels": lambda src: pages.labels(src.wide, src.episodes),
    "characters": lambda src: _filter_described_titles(
        pages.character_grid(src.characters), src
    ),
    "engagement": lambda src: pages.engagement_bars(src.descriptions, src.statistics),
    "timeline": lambda src: pages.build_episode_timeline(
        src.descriptions, src.episodes
    ),
    "filler": lambda src: pages.build_filler_breakdown(src.descriptions, src.episodes),
    "histogram": lambda src: pages.build_score_histogram(
        src.descriptions, src.episodes
    ),
}

# Maps each summary metric to its source dataset and the SQL expression to sum.
_DATASET_COUNTS = {
    "character_cards": ("characters", "1L"),
    "engagement_bars": ("engagement", "1L"),
    "histogram_episodes": ("histogram", "episodes"),
    "timeline_points": ("timeline", "1L"),
    "filler_slices": ("filler", "1L"),
}


class Publication:
    """Reader for a warehouse's latest committed dashboard datasets."""

    def __init__(self, warehouse: Warehouse):
        commit = warehouse.commits("dashboard").latest()
        self._names = list(commit.facts)
        self._datasets = Warehouse(warehouse.spark, commit.folder)

    def dataset(self, name: str) -> DataFrame:
        """Read one dataset for all titles."""
        return self._datasets.title_table(name).read()

    def page(self, anime_id: int) -> dict[str, DataFrame]:
        """Read all datasets for one title, scanning a single partition of each table."""
        return {
            name: self._datasets.title_table(name).lookup(anime_id)
            for name in self._names
        }

    def summary(self) -> DataFrame:
        """Return per-title counts of published items, computed from the stored datasets."""
        metrics_df = union_by_name(
            self.dataset(dataset).selectExpr("anime_id", f"{value_sql} AS {metric}")
            for metric, (dataset, value_sql) in _DATASET_COUNTS.items()
        )
        counts_df = metrics_df.groupBy("anime_id").agg(
            *(F.sum(metric).alias(metric) for metric in _DATASET_COUNTS)
        )
        is_episodic = F.col("type_badge").isin(*EPISODIC_TYPES).alias("is_episodic")
        titles_df = self.dataset("header").select(
            "anime_id", "display_name", is_episodic
        )
        return titles_df.join(counts_df, "anime_id", "left").fillna(
            0, list(_DATASET_COUNTS)
        )

    def whole_pages(self) -> DataFrame:
        """Return each title's main text fields, counts and lists. Requires the cards dataset."""
        array_sources = {
            "character_names": "cast_list.display_name",
            "card_ids": "card_list.similar_id",
            "card_labels": "card_list.label",
            "card_scores": "card_list.score_text",
        }
        section_dfs = (
            self.dataset("header").drop("display_name"),
            self.dataset("scorecards"),
            self.dataset("labels"),
            self._in_order("characters", "cast_list", "display_name"),
            self._in_order("cards", "card_list", "similar_id", "label", "score_text"),
        )
        pages_df = self.summary()
        for section_df in section_dfs:
            pages_df = pages_df.join(section_df, "anime_id", "left")
        array_columns = {
            name: F.coalesce(source, F.array())
            for name, source in array_sources.items()
        }
        return pages_df.withColumns(array_columns).select(
            *(
                "anime_id",
                "display_name",
                "start_badge",
                "chips",
                "score_text",
                "completion_text",
            ),
            *(
                "best_episode_text",
                "character_names",
                "engagement_bars",
                "timeline_points",
            ),
            *(
                "filler_slices",
                "average_text",
                "card_ids",
                "card_labels",
                "card_scores",
            ),
        )

    def _in_order(self, dataset: str, output_col: str, *columns: str) -> DataFrame:
        """Collect each title's rows into an array sorted by position. Assumes small groups."""
        entries = F.sort_array(F.collect_list(F.struct("position", *columns)))
        return self.dataset(dataset).groupBy("anime_id").agg(entries.alias(output_col))


def publish_dashboard(
    target: Warehouse,
    sources: PageSources,
    similar_df: DataFrame | None = None,
    num_buckets: int | None = None,
) -> Publication:
    """Write all dashboard datasets, including ``cards`` if recommendations are provided.

    Readers switch to the new version atomically, once every dataset is written.
    """
    builders = dict(DATASETS)
    if similar_df is not None:
        builders["cards"] = lambda src: build_recommendation_cards(
            similar_df, src.descriptions
        )

    def write_datasets(output_dir: str) -> dict[str, int]:
        datasets = Warehouse(target.spark, output_dir)

        def write_dataset(name: str) -> int:
            return datasets.title_table(name).replace(
                builders[name](sources), num_buckets
            )["rows"]

        return run_concurrently(target.spark, builders, write_dataset)

    _log.info(
        "dashboard rows published: %s",
        target.commits("dashboard").add(write_datasets).facts,
    )
    return Publication(target)


def publish_from_snapshot(
    target: Warehouse, snapshot: Snapshot, vectors_df: DataFrame
) -> Publication:
    """Publish pages with exact recommendation cards, reading only a snapshot and the vectors."""
    _, marts = open_marts_with_fallback(None, snapshot)
    sources = PageSources.of_marts(marts)
    return publish_dashboard(
        target, sources, similar_titles(sources.descriptions, vectors_df)
    )
