"""Build and write the intermediate tables and marts."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame

from showshelf.jobs.checks import report_checks
from showshelf.operators.joins import union_by_name
from showshelf.plans import marts
from showshelf.plans.quality import check_table
from showshelf.plans.staging import Staging
from showshelf.sources.commits import Commit, generate_run_tag
from showshelf.sources.tables import Table
from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

INTERMEDIATE_TABLES = ("int_episode_agg", "int_anime_base")
MARTS = ("mart_anime", "mart_episodes", "mart_characters")
_TITLES_PER_FILE = 500_000


def derive_table(
    name: str, staging: Staging, materialized: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return the DataFrame for an intermediate table or mart.

    Upstream tables are taken from ``materialized`` if present, and derived recursively otherwise.
    """

    def resolve_upstream(upstream: str) -> DataFrame:
        return (
            materialized[upstream]
            if materialized and upstream in materialized
            else derive_table(upstream, staging, materialized)
        )

    match name:
        case "int_episode_agg":
            return marts.episode_summary(staging.episodes)
        case "int_anime_base":
            summary = resolve_upstream("int_episode_agg")
            return marts.build_anime_base(
                staging.descriptions, staging.statistics, summary
            )
        case "mart_anime":
            return marts.build_anime_mart(resolve_upstream("int_anime_base"))
        case "mart_episodes":
            return marts.build_episode_mart(staging.episodes, staging.descriptions)
        case "mart_characters":
            return marts.build_character_mart(staging.characters, staging.descriptions)
    raise ValueError(f"unknown table: {name}")


def write_partitioned_by_year(
    table: Table, titles: DataFrame, estimated_rows: int, run: str | None = None
) -> Commit:
    """Replace ``table`` with ``titles``, partitioned by airing year and sorted by genre.

    Range partitioning, sized from ``estimated_rows``, splits large years into files that each
    cover few genres and lets small years share a task.
    """
    sort_keys = ["airing_year", "genre_1", "anime_id"]
    parallelism = titles.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(estimated_rows / _TITLES_PER_FILE), min(parallelism, 16)
    )
    sorted_titles = titles.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return table.replace(sorted_titles, partition_by=["airing_year"], tag=run)


def build_table(
    warehouse: Warehouse, name: str, staging: Staging, run: str | None = None
) -> Commit:
    """Fully refresh an intermediate table or mart, reusing only tables from the same ``run``."""
    run_commits = {
        upstream: warehouse.commits(upstream).find(run)
        for upstream in INTERMEDIATE_TABLES
        if run
    }
    materialized = {
        upstream: warehouse.read(upstream, run)
        for upstream, commit in run_commits.items()
        if commit
    }
    rows = derive_table(name, staging, materialized)
    table = warehouse.table(name)
    if name == "mart_anime":
        base_commit = run_commits.get("int_anime_base")
        estimated_rows = (
            base_commit["rows"] if base_commit else staging.descriptions.count()
        )
        commit = write_partitioned_by_year(table, rows, estimated_rows, run)
    else:
        commit = table.replace(rows, tag=run)
    _log.info("%s: %d rows", name, commit["rows"])
    return commit


def build_and_check(
    warehouse: Warehouse, staging: Staging, *names: str, strict: bool = False
) -> DataFrame:
    """Build the tables in order, report their data quality checks, and read back the last one."""
    run = generate_run_tag()
    for name in names:
        build_table(warehouse, name, staging, run)
    reports = check_tables(lambda name: warehouse.read(name, run), names)
    report_checks(warehouse, names[-1], reports, strict)
    return warehouse.read(names[-1], run)


def check_tables(
    read_table: Callable[[str], DataFrame],
    names: Collection[str],
    keys_per_title: bool = False,
) -> DataFrame:
    """Return the data quality report for the given tables.

    ``mart_anime`` has the same rows as ``int_anime_base``, so their checks share a scan.
    """
    tables_by_source: dict[str, list[str]] = {}
    for name in names:
        shares_scan = name == "int_anime_base" and "mart_anime" in names
        tables_by_source.setdefault("mart_anime" if shares_scan else name, []).append(
            name
        )
    return union_by_name(
        check_table(read_table(source), *table_names, keys_per_title=keys_per_title)
        for source, table_names in tables_by_source.items()
    )
