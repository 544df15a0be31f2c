"""The storage root for all job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showshelf.runtime import create_scratch_folder
from showshelf.sources.commits import CommitLog
from showshelf.sources.serving import BucketedTitleTable
from showshelf.sources.tables import Table


class Warehouse:
    """Named tables, models and exports under one root on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared storage that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, name: str) -> str:
        """Return the storage path for ``name``."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return the Parquet table ``name``, which need not exist yet."""
        return Table(self.spark, self.path(name))

    def read(self, name: str, tag: str | None = None) -> DataFrame:
        """Read the latest snapshot of table ``name``, or its snapshot as of the run ``tag``."""
        return self.table(name).read(tag)

    def title_table(self, name: str) -> BucketedTitleTable:
        """Return the bucketed table ``name``, which serves lookups by title."""
        return BucketedTitleTable(self.spark, self.path(name))

    def commits(self, name: str) -> CommitLog:
        """Return the commit log of a non-table artifact, such as a model or an export."""
        return CommitLog(self.spark, self.path(name))
