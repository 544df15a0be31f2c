"""Exact row numbers and ranks within groups of any size.

A window function sends a whole group to one task. These operators produce the same results while
splitting large groups across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showshelf.operators.joins import join_lookup
from showshelf.runtime import materialize

SortOrder = Sequence[Column | str]

# Up to this threshold, Spark's window group limit optimization trims groups before the shuffle.
_WINDOW_GROUP_LIMIT = 1000

# An unsalted join could hash several whole range partitions to one task, so runs of consecutive
# rows are assigned to salt buckets round-robin.
_RUN_ROWS = 1024
_SALT_BUCKETS = 64


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Up to the window group limit, each input partition emits at most ``k`` rows per group, so hot
    keys do not cause skew. A larger ``k`` falls back to ``number_rows``.
    """
    if k > _WINDOW_GROUP_LIMIT:
        top_rows = number_rows(df, group_cols, order_by, output_col).filter(
            f"{output_col} <= {k}"
        )
        return top_rows.withColumn(output_col, F.expr(f"int({output_col})"))
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, position).filter(f"{output_col} <= {k}")


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, group_cols, order_by, 1, "_position").drop("_position")


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, or globally if ``group_cols`` is empty.

    Rows are sorted into range partitions of roughly equal size, so a large group spans many of
    them. Each row's position in its partition is then offset by its group's row count in earlier
    partitions. Tied rows are distributed by source partition ID. The sorted rows are
    checkpointed because counting and numbering must see the same sampled range bounds.
    """
    if not group_cols:
        single_group = df.withColumn("_whole", F.lit(True))
        return number_rows(single_group, ["_whole"], order_by, output_col).drop(
            "_whole"
        )
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*group_cols, *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*group_cols, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    salted = sorted_df.withColumn(
        "_salt", F.expr(f"_row div {_RUN_ROWS} % {_SALT_BUCKETS}")
    )
    return (
        join_lookup(
            salted,
            _compute_row_offsets(sorted_df, group_cols),
            [*group_cols, "_slice", "_salt"],
        )
        .withColumn(output_col, F.expr("_row + _shift"))
        .drop("_slice", "_salt", "_row", "_shift")
    )


def _compute_row_offsets(sorted_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the offset from ``_row`` to the row number per group, partition and salt in use."""
    partition_bounds = sorted_df.groupBy(*group_cols, "_slice").agg(
        F.expr("min(_row) AS _first"), F.expr("max(_row) AS _last")
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    last_position = F.expr("sum(_last - _first + 1)").over(group_window)
    first_run = f"_first div {_RUN_ROWS}"
    last_run = f"_last div {_RUN_ROWS}"
    runs = (
        f"sequence({first_run}, least({last_run}, {first_run} + {_SALT_BUCKETS - 1}))"
    )
    return (
        partition_bounds.withColumn("_shift", last_position - F.col("_last"))
        .withColumn("_run", F.expr(f"explode({runs})"))
        .selectExpr(*group_cols, "_slice", f"_run % {_SALT_BUCKETS} AS _salt", "_shift")
    )


def number_rows_in_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_by: SortOrder,
    output_col: str = "position",
    only: DataFrame | None = None,
) -> DataFrame:
    """Number rows in groups of small blocks, avoiding the sort and checkpoint of ``number_rows``.

    ``block`` must be non-decreasing in ``order_by``, and neither it nor a group column may be null.
    Each window covers the rows of one block or the block sizes of one group. ``only`` lists the
    groups to keep, using a subset of the group columns. It is semi-joined to the block sizes, so
    the rows are shuffled only once.
    """
    with_block = df.withColumn("_block", block)
    block_key = [*group_cols, "_block"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    block_sizes = with_block.groupBy(block_key).count()
    if only is not None:
        block_sizes = join_lookup(block_sizes, only, only.columns, "left_semi")
    offsets = block_sizes.select(
        *block_key, (cumulative_count - F.col("count")).alias("_offset")
    )
    position_in_block = F.row_number().over(
        Window.partitionBy(*block_key).orderBy(*order_by)
    )
    numbered = with_block.join(offsets, block_key).withColumn(
        output_col, F.col("_offset") + position_in_block
    )
    return numbered.drop("_block", "_offset")


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by descending ``value_col``; ties share a rank and leave gaps."""
    numbered = number_rows(df, group_cols, [F.desc(value_col)], output_col)
    ranks = numbered.groupBy(*group_cols, value_col).agg(
        F.min(output_col).alias(output_col)
    )
    return join_lookup(numbered.drop(output_col), ranks, [*group_cols, value_col])


def rank_from_counts(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Rank low-cardinality values, such as scores, from pre-aggregated row counts.

    ``counts`` has one row per group and value, with the count in ``rows``. Adds ``higher``, the
    number of rows in the group with a higher value, and ``group_rows``, the group total. Each
    window holds one row per distinct value, regardless of the underlying group size.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("rows").over(group_window.orderBy(F.desc(value_col)))
    return counts.withColumns(
        {
            "higher": cumulative_count - F.col("rows"),
            "group_rows": F.sum("rows").over(group_window),
        }
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    index_col: str,
    value_expr: str,
    output_col: str,
    block: int = 4096,
) -> DataFrame:
    """Add the sum of SQL expression ``value_expr`` over the group's rows with a lower index.

    ``index_col`` must be an integer that is unique within a group, such as a page number, so each
    window covers either a range of ``block`` indexes or one subtotal per block.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    total = F.expr(f"sum({value_expr})")
    with_block = df.withColumn("_block", F.expr(f"{index_col} div {block}"))
    preceding_blocks = (
        Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(*preceding_frame)
    )
    offsets = (
        with_block.groupBy(*group_cols, "_block")
        .agg(total.alias("_total"))
        .select(
            *group_cols,
            "_block",
            F.sum("_total").over(preceding_blocks).alias("_offset"),
        )
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(index_col)
        .rowsBetween(*preceding_frame)
    )
    return (
        join_lookup(with_block, offsets, [*group_cols, "_block"])
        .withColumn(
            output_col,
            F.zeroifnull("_offset") + F.zeroifnull(total.over(preceding_rows)),
        )
        .drop("_block", "_offset")
    )
