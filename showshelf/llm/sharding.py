"""Hilbert curve sharding, which enables file pruning on multiple columns.

Each dimension is quantised by rank to spread skewed values evenly. Rows are sorted by the Hilbert
index of their cell and split into shards of equal weight. Cells that are close on the curve are
close in every dimension, so each file covers a narrow min/max range per dimension.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from showshelf.llm.frames import unique_column_name, with_exclusive_prefix_sum
from showshelf.runtime import run_concurrently, materialize

# Sort order within a shard. The doc_id tie-breaker lets a dense cell span multiple files.
_SORT_COLUMNS = ("curve_index", "doc_id")


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute Hilbert indices from one array of coordinates below ``2 ** bits`` per dimension.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = [np.array(axis, np.int64) for axis in coordinates]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = axis >> level & 1 == 1
            swap_bits = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_bits)
            axis ^= swap_bits
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: Column,
    bits: int = 8,
) -> DataFrame:
    """Add a ``curve_index`` column and a ``shard`` column from 0 to ``num_shards - 1``.

    A dimension can be any sortable column; nulls sort first. Each shard's total integer ``weight``
    (null counts as 0) differs from the mean by at most the largest row weight. Ties on the curve
    are broken by ``doc_id``, and duplicate rows go to the same shard. Only the id, dimension and
    weight data is shuffled, and at most ``2 ** bits`` values per dimension and one per shard are
    collected to the driver.
    """
    if not 0 < bits * len(dimensions) < 64:
        raise ValueError("the curve index must have from 1 to 63 bits")
    weight_col = unique_column_name(docs, "weight")
    weight_expr = F.zeroifnull(weight).cast("bigint").alias(weight_col)
    projected_df = materialize(
        docs.select(*dict.fromkeys(["doc_id", *dimensions]), weight_expr)
    )
    row_count, total_weight = projected_df.agg(F.count("*"), F.sum(weight_col)).first()
    coordinates = run_concurrently(
        docs.sparkSession,
        dimensions,
        lambda name: _rank_coordinate(projected_df, name, row_count, bits),
    )

    @F.arrow_udf("bigint")
    def hilbert_index_udf(*axes: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(axes, bits))

    def with_curve_index(df: DataFrame) -> DataFrame:
        return df.withColumn("curve_index", hilbert_index_udf(*coordinates.values()))

    cumulative_df = with_exclusive_prefix_sum(
        with_curve_index(projected_df).select(*_SORT_COLUMNS, weight_col),
        _SORT_COLUMNS,
        F.col(weight_col),
        "before",
    )
    midpoint = (F.col("before") + F.col(weight_col) / 2) / max(total_weight or 0, 1)
    shard = _step_function(
        cumulative_df,
        F.struct(*_SORT_COLUMNS),
        F.least(midpoint * num_shards, F.lit(num_shards - 1)),
    )
    return with_curve_index(docs).withColumn("shard", shard)


def write_shards(
    sharded_df: DataFrame,
    dimensions: Sequence[str],
    folder: str,
    max_rows_per_file: int = 100_000,
) -> None:
    """Write the result of ``assign_shards`` to a new folder, in curve order.

    ``data/shard=N`` holds each shard's Parquet files of at most ``max_rows_per_file`` rows, written
    in parallel. ``manifest`` is written last and has one row per file: its ``shard``, ``file``
    name, ``rows``, ``first_slot``, and the ``lowest`` and ``highest`` value of each dimension.
    """
    spark = sharded_df.sparkSession
    sharded_df.limit(0).write.parquet(f"{folder}/schema")
    (
        sharded_df.repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions("shard", *_SORT_COLUMNS)
        .write.option("maxRecordsPerFile", max_rows_per_file)
        .parquet(f"{folder}/data", partitionBy="shard", compression="zstd")
    )
    written_df = _files(spark, folder).select(
        "shard",
        F.struct(*_SORT_COLUMNS).alias("key"),
        F.struct(*dimensions).alias("point"),
        F.substring_index(F.input_file_name(), "/", -1).alias("file"),
    )
    min_values, max_values = (
        F.struct(*(agg_func(F.col("point")[name]).alias(name) for name in dimensions))
        for agg_func in (F.min, F.max)
    )
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("first_key", "file")
    )
    (
        written_df.groupBy("shard", "file")
        .agg(
            F.count("*").alias("rows"),
            F.min("key").alias("first_key"),
            min_values.alias("lowest"),
            max_values.alias("highest"),
        )
        .withColumn("first_slot", cumulative_rows - F.col("rows"))
        .write.parquet(f"{folder}/manifest")
    )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_shards`` and add ``slot``, a gapless 0-based index per shard."""
    df = _files(spark, folder)
    file_col = unique_column_name(df, "file")
    offset_col = unique_column_name(df, "first")
    metadata = df.metadataColumn("_metadata")
    offsets_df = spark.read.parquet(f"{folder}/manifest").select(
        "shard", F.col("file").alias(file_col), F.col("first_slot").alias(offset_col)
    )
    return (
        df.withColumns({file_col: metadata["file_name"], "slot": metadata["row_index"]})
        .join(offsets_df, ["shard", file_col])
        .withColumn("slot", F.col("slot") + F.col(offset_col))
        .drop(file_col, offset_col)
    )


def prune_files_by_range(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Return manifest rows for files whose min/max values overlap all the inclusive ``ranges``."""
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    for name, (low, high) in ranges.items():
        manifest_df = manifest_df.filter(
            (F.col("highest")[name] >= low) & (F.col("lowest")[name] <= high)
        )
    return manifest_df


def _files(spark: SparkSession, folder: str) -> DataFrame:
    schema = spark.read.parquet(f"{folder}/schema").schema
    return spark.read.schema(schema).parquet(f"{folder}/data")


def _rank_coordinate(
    docs: DataFrame, dimension: str, row_count: int, bits: int
) -> Column:
    """Build an expression mapping a dimension's value to its midrank, quantised to ``bits`` bits."""
    value = F.struct(F.col(dimension).alias("value"))
    counts_df = docs.groupBy(value.alias("key")).count()
    ranked_df = with_exclusive_prefix_sum(counts_df, ["key"], F.col("count"), "before")
    midpoint = F.expr("before + count / 2") / max(row_count, 1)
    return _step_function(ranked_df, F.col("key"), midpoint * (1 << bits), value)


def _step_function(
    df: DataFrame, key: Column, level: Column, lookup_key: Column | None = None
) -> Column:
    """Build an expression that maps a struct ``key`` to the floor of a non-decreasing ``level``.

    The minimum key of each level is embedded as a literal. A binary search over these boundaries
    finds the level of ``lookup_key``, which defaults to ``key``.
    """
    boundaries_df = df.groupBy(F.floor(level).cast("int").alias("level")).agg(
        F.min(key).alias("key")
    )
    fields = boundaries_df.schema["key"].dataType.fields
    steps = sorted(boundaries_df.collect())
    if not steps:
        return F.lit(0)
    boundary_arrays = {
        field.name: F.lit([step["key"][field.name] for step in steps]).cast(
            ArrayType(field.dataType)
        )
        for field in fields
    }
    lookup_key = key if lookup_key is None else lookup_key

    def advance(index: Column, stride: Column) -> Column:
        # Use one array per field: Spark constant-folds literal arrays but would zip them per row.
        probe = F.least(index + stride, F.lit(len(steps) - 1))
        boundary = F.struct(
            *(values[probe].alias(name) for name, values in boundary_arrays.items())
        )
        return F.when(boundary <= lookup_key, probe).otherwise(index)

    strides = F.lit([1 << power for power in reversed(range(len(steps).bit_length()))])
    return F.lit([step["level"] for step in steps])[
        F.aggregate(strides, F.lit(0), advance)
    ]
