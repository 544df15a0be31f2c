"""Approximate nearest neighbours using a self-tuning inverted file (IVF) index of k-means cells.

Each candidate is assigned to its nearest centroid, and each query (a row of ``seekers``) probes
only its nearest few cells. The probe count is tuned by running an exact search on a sample of
queries and choosing the smallest count that reaches the target recall.

The number of cells and their size both grow with the square root of the candidate count. So do the
per-row costs of cell assignment and search, and the centroids sent to every executor: a trillion
64-dimensional vectors need 64 MB of centroids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.operators.joins import union_by_name
from showshelf.operators.neighbours import (
    best_in_tile,
    search_pools,
    prune_duplicate_vectors,
)
from showshelf.operators.ranking import top_k
from showshelf.operators.vectors import (
    scatter_add_rows,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from showshelf.runtime import materialize

_MIN_CELLS = 16
_CELLS_PER_SQRT_ROWS = 0.25

# Number of candidates sampled per cell to fit the centroids.
_SAMPLE_PER_CELL = 64
_MAX_SAMPLE_SIZE = 1 << 18
_KMEANS_ITERATIONS = 6

_NUM_TUNING_QUERIES = 512
_MAX_SCORES_PER_BATCH = 1 << 21


def approximate_neighbours(
    seekers: DataFrame, candidates: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Approximate ``exact_neighbours``, achieving roughly the target ``recall``.

    The index is used regardless of input size. Similarities are exact, and a query whose cells
    contain fewer than ``k`` candidates is retried with more probes to fill its results.
    """
    pruned_candidates = materialize(prune_duplicate_vectors(candidates, k))
    num_queries = seekers.count()
    num_candidates = pruned_candidates.count()
    if not num_queries or not num_candidates:
        return search_pools(seekers, pruned_candidates, k)
    centroids = _fit_centroids(pruned_candidates, num_candidates)
    candidate_cells = _assign_nearest_cells(pruned_candidates, centroids, 1)
    sample = _sample_by_hash(seekers, _NUM_TUNING_QUERIES, num_queries, "tuning")
    num_probes = _probes_needed(sample, pruned_candidates, centroids, k, recall)

    results = []
    probe_budget = num_queries * num_probes
    while True:
        query_cells = _assign_nearest_cells(seekers, centroids, num_probes)
        hits = search_pools(query_cells, candidate_cells, k, pool=("pool", "cell"))
        if num_probes == len(centroids):
            return union_by_name([*results, hits])
        hits = materialize(hits)
        seekers = seekers.join(hits.filter(f"position = {k}"), "id", "left_anti")
        if not (num_remaining := seekers.count()):
            return union_by_name([*results, hits])
        results.append(hits.join(seekers, "id", "left_anti"))
        # With fewer queries remaining, each can probe more cells within the same budget.
        num_probes = min(
            len(centroids), max(4 * num_probes, probe_budget // num_remaining)
        )


def _sample_by_hash(rows: DataFrame, size: int, count: int, salt: str) -> pa.Table:
    """Sample up to ``size`` of the ``count`` rows by hash, independently of file layout.

    Different salts give independent samples. Tuning on queries that were also the initial
    centroids would overestimate recall.
    """
    uniform_hash = F.hash("id", "pool", F.lit(salt)) / 2**32 + 0.5
    return (
        rows.filter(uniform_hash < 2 * size / count)
        .orderBy(uniform_hash, "id", "pool")
        .limit(size)
        .toArrow()
    )


def _quantize(matrix: np.ndarray) -> np.ndarray:
    """Quantise normalised rows to small integers, so dot products are exact in any order."""
    return np.rint(normalize_rows(matrix) * 1024).astype(np.float32)


def _fit_centroids(candidates: DataFrame, count: int) -> np.ndarray:
    """Fit k-means centroids on a sample of the candidates."""
    num_cells = max(_MIN_CELLS, round(_CELLS_PER_SQRT_ROWS * math.sqrt(count)))
    sample_size = max(min(_SAMPLE_PER_CELL * num_cells, _MAX_SAMPLE_SIZE), num_cells)
    points = _quantize(
        to_matrix(_sample_by_hash(candidates, sample_size, count, "centres")["vector"])
    )
    centroids = np.unique(points[:num_cells], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids.astype(np.float64)
        scatter_add_rows(
            sums, _find_nearest_cells(points, centroids, 1).ravel(), points
        )
        centroids = _quantize(sums)
    return centroids


def _probes_needed(
    sample: pa.Table,
    candidates: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Return the number of cells to probe to reach the target ``recall`` on the sample."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pool in sample["pool"].unique():
                pool_queries, pool_candidates = (
                    table.filter(pc.field("pool") == pool)
                    for table in (sample, pa.table(batch))
                )
                hits = best_in_tile(pool_queries, pool_candidates, k)
                vectors = pool_candidates["vector"].take(
                    pc.index_in(hits["neighbour"], pool_candidates["id"])
                )
                yield from hits.append_column("vector", vectors).to_batches()

    vector_type = candidates.schema["vector"].dataType.simpleString()
    schema = f"id bigint, neighbour bigint, similarity double, vector {vector_type}"
    hits = candidates.mapInArrow(search_partition, schema)
    ground_truth = top_k(hits, ["id"], [F.desc("similarity"), "neighbour"], k).toArrow()
    if not ground_truth.num_rows:
        return 1
    query_vectors = sample["vector"].take(pc.index_in(ground_truth["id"], sample["id"]))
    neighbour_cells = _find_nearest_cells(
        _quantize(to_matrix(ground_truth["vector"])), centroids, 1
    ).ravel()
    cell_ranks = [
        np.count_nonzero(centroids @ point > centroids[cell] @ point)
        for point, cell in zip(_quantize(to_matrix(query_vectors)), neighbour_cells)
    ]
    return int(np.quantile(cell_ranks, recall, method="higher")) + 1


def _find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(centroids))
    nearest = np.empty((len(points), count), dtype=np.int32)
    for start in range(0, len(points), batch_size):
        distances = -points[start : start + batch_size] @ centroids.T
        nearest[start : start + batch_size] = np.argpartition(
            distances, count - 1, axis=1
        )[:, :count]
    return nearest


def _assign_nearest_cells(
    rows: DataFrame, centroids: np.ndarray, count: int
) -> DataFrame:
    """Explode each row into one row per ``cell`` for its ``count`` nearest cells."""

    @F.arrow_udf("array<int>")
    def nearest_cells_udf(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            _find_nearest_cells(_quantize(to_matrix(vectors)), centroids, count)
        )

    # Materialise because the search reads each input twice: to size its tiles and to fill them.
    assigned = materialize(rows.withColumn("cell", nearest_cells_udf("vector")))
    return assigned.withColumn("cell", F.explode("cell"))
