"""Snapshot the marts as a fallback for the warehouse, and report drift between the two."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showshelf.jobs.marts import MARTS
from showshelf.operators.joins import union_by_name
from showshelf.plans.mart_reads import (
    CHANGE_TYPES,
    Request,
    find_changed_titles,
    get_requested_titles,
)
from showshelf.runtime import run_concurrently
from showshelf.sources.commits import observe_metrics
from showshelf.sources.folders import Folder
from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


class Snapshot:
    """A portable export with one subfolder of plain, unpartitioned Parquet per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def exists(self) -> bool:
        """Return whether the root folder contains a snapshot."""
        return any(Folder(self.spark, self.root).names(f"{MARTS[0]}/*.parquet"))

    def read(self, name: str) -> DataFrame:
        """Read one table from the snapshot."""
        if not Folder(self.spark, self.root).has(name):
            raise FileNotFoundError(f"the snapshot {self.root} has no {name}")
        return self.spark.read.parquet(f"{self.root}/{name}")

    def replace(self, name: str, rows: DataFrame) -> int:
        """Overwrite the table's subfolder with ``rows`` and return the row count."""
        observed_rows, observation = observe_metrics(rows)
        Folder(self.spark, self.root).swap_in(name, observed_rows.write.parquet)
        return observation.get["rows"]


Store = Warehouse | Snapshot


def export_snapshot(
    read_mart: Callable[[str], DataFrame], snapshot: Snapshot
) -> dict[str, int]:
    """Replace each of the three marts in ``snapshot`` independently and return their row counts."""
    row_counts = run_concurrently(
        snapshot.spark, MARTS, lambda name: snapshot.replace(name, read_mart(name))
    )
    _log.info("rows copied to %s: %s", snapshot.root, row_counts)
    return row_counts


def describe_snapshot(snapshot: Snapshot) -> DataFrame:
    """Read back each table and count its rows, distinct titles, and rows with a null title name."""

    def summarize_table(name: str) -> DataFrame:
        title_column = "title" if name == "mart_anime" else "anime_title"
        return snapshot.read(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "count(DISTINCT anime_id) AS title_count",
            f"count(*) - count({title_column}) AS unnamed_rows",
        )

    return union_by_name(
        run_concurrently(snapshot.spark, MARTS, summarize_table).values()
    )


def open_marts_with_fallback(
    warehouse: Warehouse | None, snapshot: Snapshot | None
) -> tuple[str, dict[str, DataFrame]]:
    """Return the name and marts of the first backend from which all three marts can be opened."""
    for backend, store in (("warehouse", warehouse), ("snapshot", snapshot)):
        try:
            if store is not None:
                return backend, {name: store.read(name) for name in MARTS}
        except (OSError, Py4JJavaError, PySparkException) as error:
            _log.warning(
                "the %s cannot be read: %s", backend, str(error).partition("\n")[0]
            )
    raise FileNotFoundError("neither the warehouse nor the snapshot has the marts")


def read_titles(
    warehouse: Warehouse | None, snapshot: Snapshot | None, requests: Sequence[Request]
) -> DataFrame:
    """Serve requests from the warehouse or fallback snapshot; ``backend`` names the source."""
    backend, marts = open_marts_with_fallback(warehouse, snapshot)
    return get_requested_titles(marts, requests).select(
        F.lit(backend).alias("backend"), "*"
    )


def report_drift(old: Store, new: Store, report_warehouse: Warehouse) -> DataFrame:
    """Replace and return table ``mart_drift``, which lists the titles that differ in each mart.

    Its commit counts the added, removed and changed titles of each mart.
    """
    drift = union_by_name(
        find_changed_titles(
            old.read(name), new.read(name), by_column=name == "mart_anime"
        ).select(F.lit(name).alias("table_name"), "*")
        for name in MARTS
    )
    count_exprs = {
        f"{name}_{change}": f"count_if(table_name = '{name}' AND change_type = '{change}')"
        for name in MARTS
        for change in CHANGE_TYPES
    }
    table = report_warehouse.table("mart_drift")
    commit = table.replace(drift, measures=count_exprs)
    _log.info("titles that differ: %s", {name: commit[name] for name in count_exprs})
    return table.rows_of(commit)
