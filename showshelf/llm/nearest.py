"""Approximate nearest neighbour search by Euclidean distance, with one proximity graph per shard.

Vectors are hash-partitioned by id, so each shard is a random sample of bounded size even if a third
of all vectors are identical. Every query block searches every shard's graph, and the per-shard
top-k results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.llm import arrays
from showshelf.llm.proximity_graph import NO_EDGE, ProximityGraph
from showshelf.operators.ranking import top_k
from showshelf.runtime import materialize_as_parquet

_NODE_SCHEMA = (
    "dimensions int, shard bigint, node int, vec_ids array<bigint>, vector array<double>,"
    " edges array<int>, entry boolean"
)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"

_MIN_SHARDS = 12
_QUERY_BATCH_SIZE = 256

# Takes a shard's points, its graph and query vectors; returns candidates per query, nearest first.
_SearchFunction = Callable[[np.ndarray, ProximityGraph, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame,
    shard_size: int = 20_000,
    degree: int = 32,
    beam: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Index all valid ``vec_id`` and ``embedding`` rows; the result can be stored as a table.

    The index has one row per node. Duplicate vectors in a shard share a node with several
    ``vec_ids``. Rows are skipped if the id is null, or the vector is null, all zeros or contains a
    null or non-finite value. Vectors of different dimensionality get separate graphs.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = max(math.ceil(valid_vectors.count() / shard_size), _MIN_SHARDS)
    return materialize_as_parquet(
        valid_vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), num_shards))
        .groupBy("dimensions", "shard")
        .applyInArrow(
            lambda shard: _index_shard(shard, degree, beam, alpha), _NODE_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 96,
    query_block: int = 50_000,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours, excluding its own id.

    ``queries`` has the same schema as the input of ``build_index``; invalid queries return no rows.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact distance in double
    precision. Ties are broken by lowest id, and duplicate rows count once. A wider ``beam``
    improves recall.
    """
    beam_width = max(beam, k + 1)
    return _search(
        index,
        queries,
        k,
        query_block,
        lambda _, graph, batch: graph.search(batch, beam_width)[0],
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, results: DataFrame, k: int = 10
) -> float:
    """Compute recall@k of ``results`` against a brute-force search of every shard."""

    def brute_force_search(
        points: np.ndarray, _: ProximityGraph, batch: np.ndarray
    ) -> np.ndarray:
        return np.argsort(np.square(points).sum(axis=1) - 2 * batch @ points.T, axis=1)

    join_keys = ["query_id", "vec_id"]
    hits = _search(index, queries, k, 50_000, brute_force_search).join(
        results.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "cast(embedding AS array<double>) AS vector",
        "size(embedding) AS dimensions",
    ).filter(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    )


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    query_block: int,
    search_fn: _SearchFunction,
) -> DataFrame:
    valid_queries = _filter_valid_vectors(queries).distinct()
    num_blocks = max(math.ceil(valid_queries.count() / query_block), 1)
    last_shard = index.agg(F.zeroifnull(F.max("shard"))).first()[0]
    replicated_queries = valid_queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), num_blocks)
    ).selectExpr("*", f"explode(sequence(0L, {last_shard})) AS shard")
    replicated_index = index.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
    )
    cogroup_keys = ("dimensions", "shard", "block")
    shard_results = (
        replicated_index.groupBy(*cogroup_keys)
        .cogroup(replicated_queries.groupBy(*cogroup_keys))
        .applyInArrow(
            lambda nodes, block: _search_shard(nodes, block, k, search_fn),
            _RESULT_SCHEMA,
        )
    )
    ranked = top_k(shard_results, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.ravel())


def _index_shard(shard: pa.Table, degree: int, beam: int, alpha: float) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["vector"]) + 0.0
    row_offsets = np.arange(len(ids) + 1) * vectors.shape[1]
    # Numbering nodes by vector hash deduplicates the vectors and randomizes their order.
    hashes = arrays.hash_strings(arrays.binary_array(vectors.ravel(), row_offsets))
    _, unique_rows, nodes = np.unique(hashes, return_index=True, return_inverse=True)
    nodes, ids = np.unique(np.column_stack([nodes, ids]), axis=0).T
    graph = ProximityGraph.build(vectors[unique_rows], degree, beam, alpha)
    node_idx = np.arange(len(unique_rows) + 1, dtype=np.int32)
    return pa.table(
        {
            "dimensions": shard["dimensions"][: len(unique_rows)],
            "shard": shard["shard"][: len(unique_rows)],
            "node": node_idx[:-1],
            "vec_ids": _to_list_array(ids, arrays.sizes_to_offsets(np.bincount(nodes))),
            "vector": _to_list_array(
                vectors[unique_rows], row_offsets[: len(node_idx)]
            ),
            "edges": _to_list_array(graph.edges, node_idx * graph.edges.shape[1]),
            "entry": np.isin(node_idx[:-1], graph.entries),
        }
    )


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, search_fn: _SearchFunction
) -> pa.Table:
    """Return up to ``k`` neighbours from one shard for each query in the block."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if nodes.num_rows and block.num_rows:
        nodes = nodes.sort_by("node")
        points = _to_matrix(nodes["vector"])
        ids_by_node = nodes["vec_ids"].combine_chunks()
        graph = ProximityGraph(
            points, _to_matrix(nodes["edges"]), np.flatnonzero(nodes["entry"])
        )
        for start in range(0, block.num_rows, _QUERY_BATCH_SIZE):
            batch = block.slice(start, _QUERY_BATCH_SIZE)
            queries = _to_matrix(batch["vector"])
            candidates = search_fn(points, graph, queries)[:, : 4 * (k + 1)]
            results.append(
                _rerank_top_k(
                    batch["vec_id"].to_numpy(),
                    queries,
                    candidates,
                    points,
                    ids_by_node,
                    k,
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _rerank_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    points: np.ndarray,
    ids_by_node: pa.ListArray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rerank candidate nodes by exact distance and return the top ``k`` rows per query."""
    query_idx, candidate_idx = np.nonzero(candidates != NO_EDGE)
    node_idx = candidates[query_idx, candidate_idx]
    scores = np.sqrt(np.square(points[node_idx] - queries[query_idx]).sum(axis=1))
    offsets = ids_by_node.offsets.to_numpy()
    id_counts = np.minimum(np.diff(offsets)[node_idx], k + 1)
    ids = ids_by_node.values.to_numpy()[
        arrays.concat_ranges(offsets[node_idx], id_counts)
    ]
    query_idx = np.repeat(query_idx, id_counts)
    scores = np.repeat(scores, id_counts)
    order = np.lexsort((ids, scores, query_idx))
    order = order[ids[order] != query_ids[query_idx[order]]]
    order = order[arrays.concat_ranges(0, np.bincount(query_idx[order])) < k]
    return query_ids[query_idx[order]], ids[order], scores[order]
