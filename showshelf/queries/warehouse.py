"""Queries for staging, marts, the daily job, incremental refreshes and snapshot exports."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showshelf.jobs import incremental
from showshelf.jobs.daily import DailyRun
from showshelf.jobs.load import load_entity
from showshelf.jobs.marts import (
    MARTS,
    build_and_check,
    build_table,
    write_partitioned_by_year,
)
from showshelf.jobs.snapshot import (
    Snapshot,
    describe_snapshot,
    read_titles,
    report_drift,
)
from showshelf.jobs.staging import publish_staging
from showshelf.operators.joins import union_by_name
from showshelf.plans import marts
from showshelf.plans.landed import RETENTION_DAYS
from showshelf.plans.mart_reads import Request
from showshelf.plans.staging import Staging, invalid_airing_times
from showshelf.queries.common import exported, read, get_staging
from showshelf.runtime import run_concurrently
from showshelf.schemas import ENTITIES
from showshelf.sources.warehouse import Warehouse

_TYPICAL_REQUESTS = (
    Request(1),
    Request(2, first_year=2000, last_year=2014),
    Request(3, genre="Comedy"),
    Request(4, first_year=2015, genre="Action"),
)


def stage_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four typed staging views and return the descriptions view.

    Airing times are parsed as timestamps; invalid values are set to null and reported.
    """
    staging = get_staging(spark, data_dir)
    publish_staging(Warehouse.scratch(spark), staging)
    return staging.descriptions


def airing_time_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List airing times that fail to parse in staging, leaving titles without an airing year."""
    return invalid_airing_times(read(spark, data_dir, "raw_descriptions"))


def _build(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    return build_and_check(
        Warehouse.scratch(spark), get_staging(spark, data_dir), *tables
    )


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``int_episode_agg``: counts, mean score, filler share and best episode per title.

    Ties for the best episode are broken by lowest id, so the result is independent of row order.
    """
    return _build(spark, data_dir, "int_episode_agg")


def mart_anime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide title mart: description, audience and episode summary in one row per title.

    It is partitioned by airing year and sorted by primary genre, the columns readers filter on.
    """
    return _build(spark, data_dir, "int_anime_base", "mart_anime")


def mart_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the episode mart, denormalized with title names to avoid a join at read time."""
    return _build(spark, data_dir, "mart_episodes")


def mart_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of all main characters, denormalized with title names."""
    return _build(spark, data_dir, "mart_characters")


def year_genre_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store titles by year and genre, then list action titles from 2010-2019 by audience size.

    This is the title mart's typical query; partition pruning limits the scan to those ten years.
    """
    staging = get_staging(spark, data_dir)
    table = Warehouse.scratch(spark).table("titles_by_year")
    titles = marts.build_title_index(staging.descriptions, staging.statistics)
    write_partitioned_by_year(table, titles, staging.descriptions.count())
    return marts.filter_by_year_and_genre(table.read(), 2010, 2019, "Action")


def _create_daily_run(
    warehouse: Warehouse, data_dir: str, name: str | None = None
) -> DailyRun:
    tables = ("tracked_titles", "api_responses", "landed_files")
    inputs = (read(warehouse.spark, data_dir, table) for table in tables)
    return DailyRun(warehouse, *inputs, name=name)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job: title list, landing, raw tables, marts and data quality checks.

    Returns the rebuilt title mart with the character row count for each title.
    """
    run = _create_daily_run(Warehouse.scratch(spark), data_dir)
    run.execute()
    return run.titles()


def daily_run_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, treating files at least 90 days old as expired and re-ingesting them.

    Age is relative to the latest ``landed_at``. Returns the title mart with expired and renewed
    file counts for each title.
    """
    tracked_titles, responses, refetch_responses, landed_files = (
        read(spark, data_dir, table)
        for table in (
            "tracked_titles",
            "api_responses",
            "refetch_responses",
            "landed_files",
        )
    )
    (latest_micros,) = landed_files.selectExpr(
        "coalesce(max(unix_micros(landed_at)), 0)"
    ).first()
    run = DailyRun(
        Warehouse.scratch(spark),
        tracked_titles,
        responses.union(refetch_responses),
        landed_files,
        retention_days=RETENTION_DAYS,
        now=datetime.fromtimestamp(0, UTC) + timedelta(microseconds=latest_micros),
    )
    run.execute()
    expiry_counts = run.expiries()
    return (
        run.titles()
        .join(expiry_counts, "anime_id", "left")
        .fillna(0, expiry_counts.columns)
    )


def daily_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job through the raw tables, then resume it to simulate a restart.

    Returns one row per asset with its stored size and the attempt that built it.
    """
    warehouse = Warehouse.scratch(spark)
    initial_run = _create_daily_run(warehouse, data_dir)
    initial_assets = initial_run.execute(["title_list", "landing", "raw"])
    resumed_run = _create_daily_run(warehouse, data_dir, initial_run.name)
    resumed_assets = resumed_run.execute()
    asset = F.col("asset")
    attempt = F.when(asset.isin(resumed_assets), 2).when(asset.isin(initial_assets), 1)
    return resumed_run.asset_sizes().withColumn("finished_in", attempt)


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three marts to a fallback snapshot for use when the warehouse is unavailable.

    Returns one row per table with its size, measured by reading the snapshot back.
    """
    return describe_snapshot(exported(spark, data_dir))


def _load_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    landed_files = read(spark, data_dir, "landed_files")
    run_concurrently(
        spark, ENTITIES, lambda entity: load_entity(warehouse, entity, landed_files)
    )
    run_concurrently(
        spark, MARTS, lambda mart: build_table(warehouse, mart, Staging(warehouse.read))
    )
    return warehouse


def _build_warehouse_and_snapshot(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, Snapshot]:
    """Build a warehouse from the landed files and an older snapshot from the raw tables."""
    stores = run_concurrently(
        spark, (_load_marts, exported), lambda build: build(spark, data_dir)
    )
    return stores[_load_marts], stores[exported]


def mart_reads_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query titles by year range and genre from the warehouse, then from the fallback snapshot.

    The reader detects which store is available and reports it in the ``backend`` column.
    """
    warehouse, snapshot = _build_warehouse_and_snapshot(spark, data_dir)
    missing_warehouse = Warehouse(spark, warehouse.path("gone"))
    results = (
        read_titles(primary, snapshot, _TYPICAL_REQUESTS)
        for primary in (warehouse, missing_warehouse)
    )
    return union_by_name(results)


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the snapshot and freshly loaded marts, per mart and title."""
    warehouse, snapshot = _build_warehouse_and_snapshot(spark, data_dir)
    return report_drift(snapshot, warehouse, Warehouse.scratch(spark))


def upsert_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed descriptions into the stored raw table, writing only the changes.

    Returns the merged table with each title marked as inserted, updated, unchanged or kept.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.table("raw_descriptions").replace(
        read(spark, data_dir, "raw_descriptions")
    )
    return incremental.merge_descriptions(
        warehouse, read(spark, data_dir, "landed_files")
    )


def refresh_episode_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the episode mart, then replace the episodes of titles that have a landed file.

    Returns the full mart with replaced rows flagged. Other titles are not rewritten.
    """
    staging = get_staging(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_table(warehouse, "mart_episodes", staging)
    landed_files = read(spark, data_dir, "landed_files")
    return incremental.refresh_episode_mart(
        warehouse, landed_files, staging.descriptions
    )
