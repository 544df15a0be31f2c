"""Connected components by iterative graph contraction.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): each node merges into the neighbour with the lowest random priority, which
shrinks any graph by a constant factor, including long chains. This version contracts whole local
components within each task rather than just direct neighbours, so the final iterations become one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.operators.joins import join_lookup
from showshelf.runtime import materialize, materialize_as_parquet

# A task can only contract its own partition, so partitions with fewer edges are coalesced.
_EDGES_PER_TASK = 50_000


def connected_components(edges: DataFrame, batch_size: int = 2_000_000) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge ``(a, b)`` to another node.

    A component's id is one of its node ids, not necessarily the lowest. Each task holds at most
    about ``batch_size`` edges in memory, and iteration continues until no edges remain.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_find_local_roots, _rebatch(batches, batch_size))

    root_mappings: list[DataFrame] = []
    edges = _simplify_edges(edges)
    while num_edges := edges.count():
        priorities = (
            f"xxhash64({endpoint}, {len(root_mappings)}) AS {endpoint}_priority"
            for endpoint in "ab"
        )
        roots = materialize(
            edges.coalesce(math.ceil(num_edges / _EDGES_PER_TASK))
            .selectExpr("a", "b", *priorities)
            .mapInArrow(
                contract_partition, "node bigint, leader bigint, priority bigint"
            )
            .groupBy("node")
            .agg(F.expr("min_by(leader, priority) AS component"))
        )
        root_mappings.append(roots)
        edges = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", roots), "b", roots)
        )

    labels = (
        root_mappings.pop()
        if root_mappings
        else edges.selectExpr("a AS node", "b AS component")
    )
    for roots in reversed(root_mappings):
        labels = materialize(_relabel_nodes(roots, "component", labels))
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate the edges, ignoring direction."""
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_as_parquet(canonical_edges.distinct())


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component in ``roots``, if it has one."""
    joined = join_lookup(
        df, roots.selectExpr(f"node AS {column}", "component AS _into"), [column]
    )
    return joined.withColumn(column, F.coalesce("_into", column)).drop("_into")


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    num_rows = 0
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            buffered.append(batch.slice(start, batch_size))
            num_rows += buffered[-1].num_rows
            if num_rows >= batch_size:
                yield pa.Table.from_batches(buffered)
                buffered, num_rows = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-priority node of its connected component within ``edges``."""
    endpoints = np.concatenate([edges[endpoint].to_numpy() for endpoint in "ab"])
    priorities = np.concatenate(
        [edges[f"{endpoint}_priority"].to_numpy() for endpoint in "ab"]
    )
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    priority_order = np.argsort(priorities[first_indices])
    nodes = nodes[priority_order]
    priorities = priorities[first_indices][priority_order]
    a, b = np.split(np.argsort(priority_order)[inverse], 2)

    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return pa.record_batch(
        {"node": nodes, "leader": nodes[parent], "priority": priorities[parent]}
    )
