"""Serving tables optimized for point lookups by title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showshelf.sources.commits import Commit
from showshelf.sources.tables import Table


class BucketedTitleTable:
    """A table hash-partitioned by ``anime_id`` and sorted by that key within each file.

    A lookup scans one partition and uses Parquet statistics to skip pages without the title.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    def replace(self, df: DataFrame, buckets: int | None = None) -> Commit:
        """Overwrite the table with ``df``, split into ``buckets`` partitions.

        ``buckets`` defaults to the cluster's default parallelism. A bucket skewed by a very large
        title is written by multiple tasks.
        """
        buckets = buckets or df.sparkSession.sparkContext.defaultParallelism
        bucketed = (
            df.withColumn("bucket", F.expr(_bucket_expr("anime_id", buckets)))
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", "anime_id")
        )
        return self._table.replace(
            bucketed, partition_by=["bucket"], measures={"buckets": str(buckets)}
        )

    def read(self) -> DataFrame:
        """Read the full table without the ``bucket`` column."""
        return self._table.read().drop("bucket")

    def lookup(self, anime_id: int) -> DataFrame:
        """Return the rows for one title, scanning only its bucket."""
        commit = self._table.commits.latest()
        id_literal = f"{anime_id:d}L"
        return (
            self._table.rows_of(commit)
            .filter(
                f"bucket = {_bucket_expr(id_literal, commit['buckets'])} AND anime_id = {id_literal}"
            )
            .drop("bucket")
        )


def _bucket_expr(id_expr: str, buckets: int) -> str:
    return f"int(pmod(xxhash64({id_expr}), {buckets}))"
