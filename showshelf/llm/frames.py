"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showshelf.llm.arrays import find_sorted
from showshelf.runtime import materialize

# Size of the ``might_contain`` bitmap in bits; with its index it takes at most 16 MB.
_FILTER_BITS = 1 << 26


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def deterministic_uniform(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys and seed to a pseudorandom value in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def might_contain(keys: DataFrame, column: str) -> Column:
    """Build a predicate matching every value of ``column`` in ``keys``, with few false positives.

    Use it to prefilter the large side of a join before the shuffle. The filter is a fixed-size
    bitmap; too many keys saturate it, in which case it simply passes every row.
    """
    bit_index = F.pmod(F.xxhash64(column), _FILTER_BITS)
    bitmap = (
        keys.select(bit_index.alias("bit"))
        .groupBy(F.expr("bit div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS mask"))
        .toArrow()
        .sort_by("word")
    )
    word_indices = bitmap["word"].to_numpy()
    masks = np.append(bitmap["mask"].to_numpy(), 0)

    @F.arrow_udf("boolean")
    def is_set(bits: pa.Array) -> pa.Array:
        word, bit_offset = np.divmod(bits.to_numpy(), 64)
        return pa.array(masks[find_sorted(word_indices, word)] >> bit_offset & 1 == 1)

    # Mark as nondeterministic so the optimiser does not copy the predicate to the other join side.
    return is_set.asNondeterministic()(bit_index)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add a running total of the integer ``amount`` over all preceding rows in sort order.

    Each range partition is summed locally, and only one subtotal per partition is collected.
    Ties are ordered arbitrarily.
    """
    source_col = unique_column_name(df, "origin")
    partition_col = unique_column_name(df, "part")
    partitioned = materialize(
        df.withColumn(source_col, F.spark_partition_id())
        .repartitionByRange(*order_by, source_col)
        .drop(source_col)
        .withColumn(partition_col, F.spark_partition_id())
    )
    subtotals = dict(partitioned.groupBy(partition_col).agg(F.sum(amount)).collect())
    partitions = range(max(subtotals, default=0))
    offsets = ",".join(
        map(str, accumulate((subtotals.get(p, 0) for p in partitions), initial=0))
    )
    offset = F.split(F.lit(offsets), ",").cast("array<bigint>")[F.col(partition_col)]
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partitioned.withColumn(
        name, offset + F.zeroifnull(F.sum(amount).over(window))
    ).drop(partition_col)
