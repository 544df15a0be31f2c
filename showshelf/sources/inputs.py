"""Batch and streaming readers for the input tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showshelf.schemas import INPUT_SCHEMAS
from showshelf.sources.folders import Folder


class Inputs:
    """An input directory in which each table is a file or directory named ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the table exists in the input directory."""
        return any(Folder(self.spark, self.folder).names(f"{name}.parquet"))

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        # The braces make the path a glob, the only way a file stream accepts a single file.
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )
