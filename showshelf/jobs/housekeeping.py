"""Landing zone maintenance: the refetch backlog and small-file compaction."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from showshelf.plans.landed import RETENTION_DAYS, refetch_backlog, with_landed_month
from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

_ARCHIVE_PARTITIONS = ("entity", "landed_month")


def write_backlog(
    warehouse: Warehouse,
    tracked: DataFrame,
    files: DataFrame,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Replace and return table ``refetch_backlog``, which lists the files to fetch next."""
    table = warehouse.table("refetch_backlog")
    commit = table.replace(refetch_backlog(tracked, files, retention_days))
    _log.info("%d files to fetch", commit["rows"])
    return table.rows_of(commit)


def compact_landing_zone(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Compact landed files into a few large files in table ``landed_archive`` and return it.

    Only new or updated files are upserted, so each path appears exactly once. Only updated paths
    are marked as replaced, which keeps the archive cheap to read. Source files are not modified.
    """
    archive = warehouse.table("landed_archive")
    replaced_paths = None
    if archive.exists():
        archived = archive.read().select("path", "landed_at")
        files = files.join(archived, ["path", "landed_at"], "left_anti").select(
            files.columns
        )
        replaced_paths = files.select("path").join(archived, "path", "left_semi")
    rebalanced = with_landed_month(files).hint("rebalance", *_ARCHIVE_PARTITIONS)
    commit = archive.upsert(
        rebalanced, ["path"], replaced_paths, partition_by=_ARCHIVE_PARTITIONS
    )
    _log.info("%d files added to the archive", commit["rows"])
    return archive.read()


def read_archived_files(warehouse: Warehouse) -> DataFrame:
    """Read the archive as landed files. Filtering by entity prunes the other partitions."""
    return warehouse.read("landed_archive").drop("landed_month")
