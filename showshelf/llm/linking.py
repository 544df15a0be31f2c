"""Connected components within groups from a pairwise predicate, without materializing all pairs.

Each task evaluates one bounded block of members and returns only a spanning forest of its matches.
A group that fits in one chunk needs a single task. Larger groups take two passes:

1. Each chunk is evaluated together with the same small sample of the group. Members that connect to
   the sample's largest component are marked ``settled``: they are known to share a component.
2. Each unsettled member is compared against every chunk.

Connectivity is fully preserved. A group of near-duplicates is resolved in the first pass in linear
time; only its unsettled members add further cost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showshelf.llm.frames import might_contain
from showshelf.operators.joins import join_lookup
from showshelf.runtime import materialize

# Takes a block of members and two arrays of row indices; returns a boolean matrix of linked pairs.
PairPredicate = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]

# Ratio of chunk size to sample size.
_SAMPLE_DIVISOR = 16


def link_within_groups(
    members: DataFrame, payloads: DataFrame, predicate: PairPredicate
) -> DataFrame:
    """Return edges ``(a, b)`` with the same components as all in-group pairs passing ``predicate``.

    ``members`` has ``group``, ``node`` and ``load``, the fraction of a chunk the node occupies.
    ``payloads`` has ``node`` and any columns that ``predicate`` reads.
    """
    members = materialize(members)
    chunked = materialize(
        join_lookup(members, _parts(members, "chunks"), ["group"])
        .withColumn("chunk", _node_bucket("chunks"))
        .join(payloads.filter(might_contain(members, "node")), "node")
    )
    is_sampled = (F.col("chunks") > 1) & (
        _node_bucket(F.col("chunks") * _SAMPLE_DIVISOR) == 0
    )
    target_chunks = F.when(is_sampled, _all_buckets("chunks")).otherwise(
        F.array("chunk")
    )
    first_pass = materialize(
        chunked.withColumns({"sampled": is_sampled, "to": target_chunks})
        .withColumn("to", F.explode("to"))
        .groupBy("group", "to")
        .applyInArrow(
            lambda block: _link_chunk(block, predicate),
            "group bigint, node bigint, leader bigint, settled boolean",
        )
    )
    edges = first_pass.selectExpr("node AS a", "leader AS b")
    unsettled = first_pass.filter("NOT settled")
    if unsettled.isEmpty():
        return edges
    multi_chunk = chunked.filter("chunks > 1")
    return edges.union(
        _build_tiles(
            materialize(multi_chunk.join(unsettled, ["group", "node"], "left_semi")),
            multi_chunk,
        )
        .groupBy("group", "row", "column")
        .applyInArrow(lambda block: _link_tile(block, predicate), "a bigint, b bigint")
    )


def _parts(members: DataFrame, output_col: str) -> DataFrame:
    """Compute the number of chunks needed for each group."""
    return members.groupBy("group").agg(F.ceil(F.sum("load")).alias(output_col))


def _node_bucket(num_buckets: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), num_buckets)


def _all_buckets(num_buckets_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(num_buckets_col) - 1)


def _build_tiles(unsettled: DataFrame, chunked: DataFrame) -> DataFrame:
    """Build a grid per group: chunks of unsettled members as rows, all chunks as columns."""
    row_counts = _parts(unsettled, "rows")
    probes = join_lookup(unsettled, row_counts, ["group"], "inner").withColumns(
        {
            "seeks": F.lit(True),
            "row": _node_bucket("rows"),
            "column": F.explode(_all_buckets("chunks")),
        }
    )
    candidates = join_lookup(chunked, row_counts, ["group"], "inner").withColumns(
        {
            "seeks": F.lit(False),
            "row": F.explode(_all_buckets("rows")),
            "column": F.col("chunk"),
        }
    )
    return probes.unionByName(candidates)


def _link_chunk(block: pa.Table, predicate: PairPredicate) -> pa.Table:
    block = block.sort_by("node")
    rows = np.arange(block.num_rows)
    adjacency = predicate(block, rows, rows)
    roots = _component_roots(len(rows), *np.nonzero(adjacency))
    is_settled = block["chunks"].to_numpy() == 1
    if len(sample := np.flatnonzero(block["sampled"].to_numpy())):
        # Use only edges within the sample so that every chunk picks the same component.
        sample_roots = _component_roots(
            len(sample), *np.nonzero(adjacency[np.ix_(sample, sample)])
        )
        is_settled = roots == roots[sample[np.bincount(sample_roots).argmax()]]
    key_columns = {name: block[name] for name in ("group", "node")}
    return pa.table(
        {**key_columns, "leader": block["node"].take(roots), "settled": is_settled}
    )


def _link_tile(block: pa.Table, predicate: PairPredicate) -> pa.Table:
    is_probe = block["seeks"].to_numpy()
    probes = np.flatnonzero(is_probe)
    candidates = np.flatnonzero(~is_probe)
    probe_idx, candidate_idx = np.nonzero(predicate(block, probes, candidates))
    nodes = block["node"].to_numpy()
    roots = nodes[
        _component_roots(len(nodes), probes[probe_idx], candidates[candidate_idx])
    ]
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
