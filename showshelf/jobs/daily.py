"""The daily job: title list, landing, raw tables, staging, intermediate tables, marts, checks."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.jobs.checks import report_checks
from showshelf.jobs.ingest import Ingestor
from showshelf.jobs.load import load_parsed, cache_parsed_files
from showshelf.jobs.marts import INTERMEDIATE_TABLES, MARTS, build_table, check_tables
from showshelf.jobs.staging import publish_staging
from showshelf.jobs.title_list import load_title_list
from showshelf.operators.joins import union_by_name
from showshelf.plans.quality import check_parsed, check_raw_and_staged
from showshelf.plans.staging import Staging
from showshelf.runtime import run_concurrently
from showshelf.schemas import ENTITIES
from showshelf.sources.commits import generate_run_tag
from showshelf.sources.warehouse import Warehouse

# Layers in execution order. Each lists groups of assets; assets in a group are built concurrently.
LAYERS = {
    "title_list": [["dim_anime"]],
    "landing": [[f"landed_{entity}" for entity in ENTITIES]],
    "raw": [[f"raw_{entity}" for entity in ENTITIES]],
    "intermediate": [[table] for table in INTERMEDIATE_TABLES],
    "marts": [list(MARTS)],
}

ASSET_DEPENDENCIES = {
    "dim_anime": [],
    **{f"landed_{entity}": ["dim_anime"] for entity in ENTITIES},
    **{f"raw_{entity}": [f"landed_{entity}"] for entity in ENTITIES},
    "int_episode_agg": ["raw_episodes"],
    "int_anime_base": ["raw_descriptions", "raw_statistics", "int_episode_agg"],
    "mart_anime": ["int_anime_base"],
    "mart_episodes": ["raw_episodes", "raw_descriptions"],
    "mart_characters": ["raw_characters", "raw_descriptions"],
}


class UnfinishedInputError(RuntimeError):
    """Raised when an asset is requested before the run has built its upstream dependencies."""


@dataclass
class DailyRun:
    """A resumable run of the daily job, which may span several attempts.

    Every write is tagged with the run's ``name``, and an asset is finished once it has a commit
    with that tag. To resume an interrupted run, create a ``DailyRun`` with the same name; a new
    name (the default) rebuilds everything. A run reads only its own writes and is isolated from
    later runs.

    With ``strict``, a data quality failure aborts the run before the next layer starts; see
    ``check_table`` for ``keys_per_title``. Files at least ``retention_days`` old as of ``now``
    (default: the current time) are expired: they are not loaded and do not cause their title to be
    skipped during ingestion.
    """

    warehouse: Warehouse
    tracked: DataFrame
    responses: DataFrame
    earlier_files: DataFrame | None = None
    name: str | None = None
    strict: bool = False
    keys_per_title: bool = False
    retention_days: int | None = None
    now: datetime | None = None

    def __post_init__(self) -> None:
        self.name = self.name or generate_run_tag()
        valid_from = None
        if self.retention_days is not None:
            cutoff = (self.now or datetime.now(UTC)) - timedelta(
                days=self.retention_days
            )
            valid_from = cutoff + timedelta.resolution
        self.ingest = Ingestor(self.warehouse, self.earlier_files, valid_from, self.now)
        self._parsed: dict[str, DataFrame] = {}
        self._attempt = ExitStack()

    def execute(self, layers: Collection[str] = tuple(LAYERS)) -> list[str]:
        """Build pending assets and run checks for the selected layers; return the assets built."""
        if unknown := set(layers) - set(LAYERS):
            raise ValueError(
                f"unknown layers {sorted(unknown)}; choose from {list(LAYERS)}"
            )
        selected_layers = [layer for layer in LAYERS if layer in layers]
        built_assets = []
        with self._attempt:
            for layer in selected_layers:
                for group in LAYERS[layer]:
                    pending_assets = [
                        asset for asset in group if not self.is_finished(asset)
                    ]
                    run_concurrently(self.warehouse.spark, pending_assets, self._build)
                    built_assets += pending_assets
                if self.strict:
                    self._report(layer)
            if not self.strict:
                run_concurrently(self.warehouse.spark, selected_layers, self._report)
        return built_assets

    def read(self, table: str) -> DataFrame:
        """Read the version of a table written by this run."""
        return self.warehouse.read(table, self.name)

    def _documents(self, entity: str) -> DataFrame:
        """Return the entity's parsed landed files, cached per attempt for checks and loading."""
        if entity not in self._parsed:
            files_df = self.ingest.zone.files(entity, up_to_tag=self.name)
            self._parsed[entity] = self._attempt.enter_context(
                cache_parsed_files(files_df, entity)
            )
            self._attempt.callback(self._parsed.pop, entity)
        return self._parsed[entity]

    def is_finished(self, asset: str) -> bool:
        """Return whether this run has committed the asset."""
        prefix, _, entity = asset.partition("_")
        table = (
            self.ingest.outcomes(entity)
            if prefix == "landed"
            else self.warehouse.table(asset)
        )
        return table.commits.find(self.name) is not None

    def _build(self, asset: str) -> None:
        if missing := [
            dep for dep in ASSET_DEPENDENCIES[asset] if not self.is_finished(dep)
        ]:
            raise UnfinishedInputError(
                f"{asset} needs {', '.join(missing)} from run {self.name}"
            )
        prefix, _, entity = asset.partition("_")
        if prefix == "dim":
            load_title_list(self.warehouse, self.tracked, self.name)
        elif prefix == "landed":
            self.ingest.land(entity, self.read("dim_anime"), self.responses, self.name)
        elif prefix == "raw":
            load_parsed(
                self.warehouse, entity, self._documents(entity), self.strict, self.name
            )
        else:
            build_table(self.warehouse, asset, Staging(self.read), self.name)

    def _report(self, layer: str) -> None:
        """Write a finished layer's counters and data quality report.

        In strict mode, checks are rerun on every attempt so that data fixes are picked up.
        """
        run_tag = None if self.strict else self.name
        if layer == "landing":
            self.ingest.store_counters(ENTITIES, self.name)
            reports = [
                check_parsed(self._documents(entity), entity) for entity in ENTITIES
            ]
        elif layer == "raw":
            staging = Staging(self.read)
            publish_staging(self.warehouse, staging, self.strict, run_tag)
            reports = [
                check_raw_and_staged(staging, entity, self.keys_per_title)
                for entity in ENTITIES
            ]
        else:
            tables = [table for group in LAYERS[layer] for table in group]
            reports = [check_tables(self.read, tables, self.keys_per_title)]
        report_checks(
            self.warehouse, layer, union_by_name(reports), self.strict, run_tag
        )

    def asset_sizes(self) -> DataFrame:
        """Return the stored ``row_count`` per ``asset``; landed assets count distinct titles."""

        def read_asset(asset: str) -> DataFrame:
            prefix, _, entity = asset.partition("_")
            if prefix == "landed":
                return self.ingest.zone.ids(entity).filter("NOT expired").distinct()
            return self.read(asset)

        assets_df = self.warehouse.spark.range(1).select(
            F.explode(F.lit(list(ASSET_DEPENDENCIES))).alias("asset")
        )
        dfs = (
            read_asset(asset).selectExpr(f"'{asset}' AS asset", "1 AS one")
            for asset in ASSET_DEPENDENCIES
        )
        return (
            union_by_name([assets_df, *dfs])
            .groupBy("asset")
            .agg(F.expr("count(one) AS row_count"))
        )

    def titles(self) -> DataFrame:
        """Return the stored title mart with a ``character_rows`` count per title."""
        character_counts_df = self.read("mart_characters").groupBy("anime_id").count()
        titles_df = self.read("mart_anime").join(
            character_counts_df, "anime_id", "left"
        )
        return titles_df.selectExpr(
            "* EXCEPT (count)", "coalesce(count, 0) AS character_rows"
        )

    def expiries(self) -> DataFrame:
        """Count ``expired_files`` and the ``renewed_files`` among them for each affected title."""
        get_ids = self.ingest.zone.ids
        landed_df = union_by_name(
            get_ids(entity).withColumn("entity", F.lit(entity)) for entity in ENTITIES
        )
        return (
            landed_df.groupBy("anime_id", "entity")
            .agg(
                F.expr("bool_or(expired) AS expired"),
                F.expr("bool_or(NOT expired) AS renewed"),
            )
            .filter("expired")
            .groupBy("anime_id")
            .agg(
                F.expr("count(*) AS expired_files"),
                F.expr("count_if(renewed) AS renewed_files"),
            )
        )
