"""Tests for proximity graphs and sharded nearest-neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from showshelf.llm import queries
from showshelf.llm.corpus import SCHEMAS, read_table
from showshelf.llm.nearest import build_index, measure_recall, search_index
from showshelf.llm.proximity_graph import NO_EDGE, ProximityGraph
from showshelf.runtime import create_small_dataframe
from tests.comparison import values
from tests.llm.corpora import with_conflicting_columns


def embeddings(spark, rows):
    return create_small_dataframe(spark, rows, SCHEMAS["embeddings"])


def brute_force_knn(rows, query_ids, k=10):
    vectors, expected = dict(rows), []
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(vectors[query_id], vectors[n]), n)
            for n in vectors
            if n != query_id
        )
        expected += [
            (query_id, rank, neighbour_id, pytest.approx(distance, abs=1e-12))
            for rank, (distance, neighbour_id) in enumerate(candidates[:k], 1)
        ]
    return expected


def compute_recall(actual, expected):
    pairs = {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in actual}
    return np.mean(
        [(query_id, neighbour_id) in pairs for query_id, _, neighbour_id, _ in expected]
    )


def test_narrow_beam_search_has_high_recall_on_large_graph():
    points, query_points = np.split(
        np.random.default_rng(1).normal(size=(3100, 16)) + 1e6, [3000]
    )
    actual, _ = ProximityGraph.build(points, degree=16, beam=32, alpha=1.2).search(
        query_points, 32
    )
    expected = np.linalg.norm(points - query_points[:, None], axis=2).argsort(axis=1)
    assert np.mean([np.isin(a[:10], b[:10]) for a, b in zip(expected, actual)]) >= 0.9


def test_pruning_drops_edges_occluded_by_closer_neighbour():
    collinear_points = np.array([[1.0], [2.0], [3.0], [-1.5], [0.0]])
    edges = ProximityGraph.build(collinear_points, degree=4, beam=8, alpha=1.2).edges[
        -1
    ]
    assert edges[edges != NO_EDGE].tolist() == [0, 3]


def test_search_maintains_recall_with_duplicates_and_tight_cluster(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 12)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 0.001 * vectors[1::6]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = embeddings(spark, rows)
    index = build_index(embeddings_df, degree=12, beam=24)
    queries_df = embeddings_df.filter("vec_id % 100 = 1")
    actual = search_index(index, queries_df, beam=24, query_block=25)

    expected = brute_force_knn(rows, range(1, 6000, 100))
    assert compute_recall(values(actual), expected) >= 0.95
    assert measure_recall(index, queries_df, actual) == pytest.approx(
        compute_recall(values(actual), expected)
    )
    assert values(actual.filter("query_id = 201")) == brute_force_knn(rows, [201])


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (3, [2.0**100, -0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        *enumerate(invalid_vectors, 4),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, rows), "shard", "vector", "score"
    )
    assert values(
        search_index(build_index(embeddings_df), embeddings_df)
    ) == brute_force_knn(valid_rows, range(4))


def test_empty_table_has_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    assert search_index(build_index(empty_df), empty_df).isEmpty()


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = values(read_table(spark, sample_dir, "embeddings"))
    expected = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    )
    actual = values(queries.nearest_neighbours(spark, sample_dir))
    assert len(actual) == len(expected)
    assert compute_recall(actual, expected) >= 0.9
