"""Top-k search within groups of any size, split into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from showshelf.operators.joins import join_lookup

MAX_TILE_ROWS = 65_536
_MIN_TILE_ROWS = 2048


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int = MAX_TILE_ROWS,
) -> DataFrame:
    """Apply ``search_fn`` per tile, covering each query-candidate pair in a group exactly once.

    Each side of a group is hash-partitioned into shards of up to roughly ``tile_rows`` distinct
    rows. A tile pairs one query shard with one candidate shard. ``search_fn`` returns only the top
    candidates per query, so the cross product is never materialized as rows; the caller merges
    the per-tile results. Either table passed to ``search_fn`` may be empty.

    Shard size scales with the square root of the row count, so small groups still spread across
    many tasks and large groups do not replicate each row to too many tiles.
    """

    def build_shard_count_expr(count_expr: str) -> str:
        shard_size = (
            f"least({tile_rows}, greatest({_MIN_TILE_ROWS}, 32 * sqrt({count_expr})))"
        )
        return f"int(ceil({count_expr} / {shard_size}))"

    shard_counts = (
        queries.selectExpr(*group_cols, "true AS _seeks")
        .union(candidates.selectExpr(*group_cols, "false AS _seeks"))
        .groupBy(*group_cols)
        .agg(
            F.expr(f"{build_shard_count_expr('count_if(_seeks)')} AS _row_count"),
            F.expr(
                f"{build_shard_count_expr('count_if(NOT _seeks)')} AS _column_count"
            ),
        )
        .filter("_row_count > 0 AND _column_count > 0")
    )

    def group_by_tile(
        df: DataFrame, shard_axis: str, replication_axis: str
    ) -> GroupedData:
        return (
            join_lookup(df, shard_counts, group_cols, "inner")
            .selectExpr(
                *(f"{column} AS {column}" for column in df.columns),
                f"int(pmod(xxhash64({', '.join(df.columns)}), {shard_axis}_count)) AS {shard_axis}",
                f"explode(sequence(0, {replication_axis}_count - 1)) AS {replication_axis}",
            )
            .groupBy(*group_cols, "_row", "_column")
        )

    tiles = group_by_tile(queries, "_row", "_column").cogroup(
        group_by_tile(candidates, "_column", "_row")
    )
    return tiles.applyInArrow(search_fn, schema)
