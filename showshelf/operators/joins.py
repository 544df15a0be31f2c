"""Join and union helpers for DataFrames that may have skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` with few rows per key.

    The join is null-safe. Spark broadcasts the lookup if it is small enough; otherwise adaptive
    query execution (AQE) splits the skewed partitions. AQE only does so if both sides come
    directly from a shuffle and nothing downstream relies on the join's partitioning, which rules
    out a plain join next to an aggregate on the same key. A null-safe join hashes its keys
    differently from any aggregate or window, so it qualifies unless it directly follows another
    ``join_lookup`` on the same keys.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
