"""Shared helpers for accessing the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showshelf.jobs.marts import derive_table
from showshelf.jobs.snapshot import Snapshot, export_snapshot
from showshelf.plans.staging import Staging
from showshelf.runtime import create_scratch_folder
from showshelf.sources.inputs import Inputs


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return Inputs(spark, data_dir).read(name)


def get_staging(spark: SparkSession, data_dir: str) -> Staging:
    """Return the staging layer for the raw tables in ``data_dir``."""
    return Staging(Inputs(spark, data_dir).read)


def exported(spark: SparkSession, data_dir: str) -> Snapshot:
    """Build the marts from the raw tables and export them as a snapshot in a scratch directory."""
    staging = get_staging(spark, data_dir)
    snapshot = Snapshot(spark, create_scratch_folder(spark))
    export_snapshot(lambda mart: derive_table(mart, staging), snapshot)
    return snapshot
