"""Exact nearest neighbours by cosine similarity.

Queries (``seekers``) and candidates both have the columns ``id``, ``pool``, ``family`` and
``vector``. A query can match any candidate in the same pool and a different family. Results have
``id``, ``neighbour``, ``similarity`` (six decimals, 0 for a zero vector) and ``position``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.operators.blocks import search_blocks
from showshelf.operators.joins import join_lookup
from showshelf.operators.ranking import top_k
from showshelf.operators.screening import QUERY_BATCH_SIZE, CandidatePrefilter
from showshelf.operators.tiles import MAX_TILE_ROWS, search_tiles
from showshelf.operators.vectors import to_matrix, normalize_rows
from showshelf.runtime import materialize_as_parquet

_ROUNDING_SCALE = 1e6
_MAX_SCORES_PER_BATCH = 1 << 20
_SEGMENT_SIZE = 64
_HITS_SCHEMA = pa.schema(
    {"id": pa.int64(), "neighbour": pa.int64(), "similarity": pa.float64()}
)


def best_in_tile(seekers: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` hits per query, sorting candidates so that ties go to the lowest id."""
    if not seekers.num_rows or not candidates.num_rows:
        return _HITS_SCHEMA.empty_table()
    candidates = candidates.sort_by("id")
    families = pc.unique(candidates["family"])
    query_family, candidate_family = (
        pc.index_in(side["family"], families).fill_null(-1).to_numpy()
        for side in (seekers, candidates)
    )
    query_vectors = normalize_rows(to_matrix(seekers["vector"])) * _ROUNDING_SCALE
    candidate_vectors = normalize_rows(to_matrix(candidates["vector"])).T

    top_indices = np.empty((len(query_vectors), k), dtype=np.int64)
    scaled_scores = np.empty((len(query_vectors), k))
    batch_size = max(1, _MAX_SCORES_PER_BATCH // candidates.num_rows)
    for start in range(0, len(query_vectors), batch_size):
        batch_slice = slice(start, start + batch_size)
        scores = query_vectors[batch_slice] @ candidate_vectors
        scores[query_family[batch_slice, None] == candidate_family] = -np.inf
        top_indices[batch_slice], scaled_scores[batch_slice] = _largest(scores, k)

    is_valid = np.isfinite(scaled_scores)
    query_ids = seekers["id"].take(is_valid.nonzero()[0])
    similarity = scaled_scores[is_valid].astype(np.int64) / _ROUNDING_SCALE
    return pa.table(
        [query_ids, candidates["id"].take(top_indices[is_valid]), similarity],
        schema=_HITS_SCHEMA,
    )


def _largest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` largest rounded scores.

    Ties go to the lowest index. The top scores lie in the ``k`` segments with the largest maxima,
    so a single pass over the scores is enough.
    """
    num_columns = scores.shape[1]
    maxima = np.rint(
        np.maximum.reduceat(scores, np.arange(0, num_columns, _SEGMENT_SIZE), axis=1)
    )
    top_segments = np.sort(np.argsort(-maxima, axis=1, kind="stable")[:, :k])
    column_indices = (
        top_segments[:, :, None] * _SEGMENT_SIZE + np.arange(_SEGMENT_SIZE)
    ).reshape(len(scores), -1)
    segment_scores = np.take_along_axis(
        scores, np.minimum(column_indices, num_columns - 1), axis=1
    )
    segment_scores = np.where(
        column_indices < num_columns, np.rint(segment_scores), -np.inf
    )
    row_indices = np.arange(len(scores))
    top_indices = []
    top_scores = []
    for _ in range(k):
        max_indices = segment_scores.argmax(axis=1)
        top_indices.append(column_indices[row_indices, max_indices])
        top_scores.append(segment_scores[row_indices, max_indices])
        segment_scores[row_indices, max_indices] = -np.inf
    return np.column_stack(top_indices), np.column_stack(top_scores)


def contenders_in_tile(seekers: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return a small superset of the ``best_in_tile`` hits for each query.

    All pairs are scored in single precision; only those that could reach the top ``k`` are
    rescored in double precision.
    """
    if not seekers.num_rows or not CandidatePrefilter.pays_off(candidates.num_rows, k):
        return best_in_tile(seekers, candidates, k)
    families = pc.unique(candidates["family"])
    query_rows, query_family, query_vectors = _sort_by_family(seekers, families)
    candidate_rows, candidate_family, candidate_vectors = _sort_by_family(
        candidates, families
    )
    if not candidate_vectors.size or not CandidatePrefilter.pays_off(
        len(candidate_vectors), k
    ):
        return best_in_tile(seekers, candidates.take(candidate_rows), k)
    query_ids = seekers["id"].to_numpy()[query_rows]
    candidate_ids = candidates["id"].to_numpy()[candidate_rows]

    prefilter = CandidatePrefilter(candidate_vectors, candidate_family)
    hits = []
    needs_fallback = np.zeros(seekers.num_rows, bool)
    for start in range(0, len(query_vectors), QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + QUERY_BATCH_SIZE)
        query_indices, candidate_indices, unresolved = prefilter.shortlist(
            query_vectors[batch_slice],
            query_family[batch_slice],
            k,
            1 / _ROUNDING_SCALE,
        )
        scaled_scores = np.rint(
            np.einsum(
                "ij,ij->i",
                query_vectors[batch_slice][query_indices] * _ROUNDING_SCALE,
                candidate_vectors[candidate_indices],
            )
        )
        similarity = scaled_scores.astype(np.int64) / _ROUNDING_SCALE
        columns = [
            query_ids[batch_slice][query_indices],
            candidate_ids[candidate_indices],
            similarity,
        ]
        hits.append(pa.table(columns, schema=_HITS_SCHEMA))
        needs_fallback[query_rows[batch_slice][unresolved]] = True
    return pa.concat_tables(
        [*hits, best_in_tile(seekers.filter(needs_fallback), candidates, k)]
    )


def _sort_by_family(
    side: pa.Table, families: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, family codes and unit vectors by family, skipping non-finite vectors."""
    family_codes = pc.index_in(side["family"], families).fill_null(-1).to_numpy()
    vectors = normalize_rows(to_matrix(side["vector"]))
    finite_indices = np.flatnonzero(np.isfinite(vectors).all(axis=1))
    row_indices = finite_indices[
        np.argsort(family_codes[finite_indices], kind="stable")
    ]
    return row_indices, family_codes[row_indices], vectors[row_indices]


def _top_k_hits(hits: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` hits by similarity, breaking ties by neighbour id."""
    sort_keys = [
        ("id", "ascending"),
        ("similarity", "descending"),
        ("neighbour", "ascending"),
    ]
    hits = hits.sort_by(sort_keys)
    query_ids = hits["id"].to_numpy()
    in_top_k = np.ones(hits.num_rows, dtype=bool)
    in_top_k[k:] = query_ids[k:] != query_ids[:-k]
    return hits.filter(in_top_k)


def prune_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Duplicates tie on similarity and are ranked by id. With at most ``k`` kept per family, the first
    ``2k`` leave ``k`` for any query, whichever family is excluded. Hashes are counted first, so only
    vectors that may occur more than ``k`` times are sorted and compared.
    """
    hashed = candidates.withColumn("_hash", F.xxhash64("pool", "vector"))
    frequent_hashes = materialize_as_parquet(
        hashed.groupBy("_hash").count().filter(f"count > {k}").select("_hash")
    )
    infrequent, duplicates = (
        join_lookup(hashed, frequent_hashes, ["_hash"], how)
        for how in ("left_anti", "left_semi")
    )
    dedup_keys = ["_hash", "pool", "vector"]
    top_per_family = top_k(duplicates, [*dedup_keys, "family"], ["id"], k).drop(
        "position"
    )
    top_duplicates = top_k(top_per_family, dedup_keys, ["id"], 2 * k).drop("position")
    return infrequent.unionByName(top_duplicates).drop("_hash")


def exact_neighbours(
    seekers: DataFrame, candidates: DataFrame, k: int, tile_rows: int = MAX_TILE_ROWS
) -> DataFrame:
    """Return the ``k`` most similar candidates for each query, breaking ties by lowest id.

    Memory per task is bounded, vectors are not replicated per tile and each task emits only ``k``
    rows per query, but the compute cost is O(queries * distinct candidates). Use
    ``approximate_neighbours`` for pools where that is too expensive.
    """
    hits = search_blocks(
        seekers,
        prune_duplicate_vectors(candidates, k),
        lambda tile_queries, tile_candidates: contenders_in_tile(
            tile_queries, tile_candidates, k
        ),
        lambda partial_hits: _top_k_hits(partial_hits, k),
        "id bigint, neighbour bigint, similarity double",
        tile_rows,
    )
    return top_k(hits, ["id"], [F.desc("similarity"), "neighbour"], k)


def search_pools(
    seekers: DataFrame,
    candidates: DataFrame,
    k: int,
    pool: Sequence[str] = ("pool",),
    tile_rows: int = MAX_TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` among the candidates that match on the ``pool`` columns."""
    hits = search_tiles(
        seekers,
        candidates,
        pool,
        lambda tile_queries, tile_candidates: best_in_tile(
            tile_queries, tile_candidates, k
        ),
        "id bigint, neighbour bigint, similarity double",
        tile_rows,
    )
    return top_k(hits, ["id"], [F.desc("similarity"), "neighbour"], k)
