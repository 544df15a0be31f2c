"""Tests comparing exact and approximate nearest-neighbour search with brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from showshelf.jobs.recommend import RecommendationStore
from showshelf.operators import cell_index, neighbours
from showshelf.operators.cell_index import approximate_neighbours
from showshelf.operators.neighbours import exact_neighbours
from showshelf.plans.recommendations import similar_titles
from showshelf.queries import recommendations
from showshelf.queries.statements import statement
from showshelf.runtime import create_small_dataframe
from tests.builders import build_staging, table
from tests.comparison import assert_same_rows, run_sql, sorted_rows, values
from tests.faults import stopped_while_writing
from tests.traffic import measure_shuffle_bytes

K = 4
RESULT_COLUMNS = ("id", "position", "neighbour", "similarity")


@pytest.fixture(scope="module")
def points():
    """Generate clustered vectors, including duplicates and zero vectors, in three pools of different sizes."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 12))[rng.integers(30, size=900)] + rng.normal(
        size=(900, 12)
    )
    vectors[::3] = vectors[0]
    vectors[1::100] = 0
    pools = ["tiny"] * 3 + ["small"] * 40 + ["large"] * 857
    families = ["" if i % 2 else f"series {i // 6}" for i in range(900)]
    return list(zip(range(900), pools, families, vectors.astype(np.float32).tolist()))


def build_points_df(spark, points):
    return create_small_dataframe(
        spark, points, "id bigint, pool string, family string, vector array<float>"
    )


def brute_force_similarities(points):
    """Map each query ID to its candidates' cosine similarities, in descending order."""
    matrix = np.array([point[3] for point in points])
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)
    similarities = (matrix @ matrix.T).round(6).tolist()
    rankings = {}
    for query_id, pool, family, _ in points:
        candidate_ids = [
            point[0] for point in points if point[1] == pool and point[2] != family
        ]
        candidate_ids.sort(
            key=lambda candidate_id: (
                -similarities[query_id][candidate_id],
                candidate_id,
            )
        )
        rankings[query_id] = {
            candidate_id: similarities[query_id][candidate_id]
            for candidate_id in candidate_ids
        }
    return rankings


def best(rankings):
    return [
        (query_id, position, candidate_id, similarity)
        for query_id, candidates in rankings.items()
        for position, (candidate_id, similarity) in zip(
            range(1, K + 1), candidates.items()
        )
    ]


def compute_recall(approx_rows, exact_rows):
    """Compute recall, counting a result as a hit if it is at least as similar as its query's last exact neighbour."""
    thresholds = {
        query_id: similarity for query_id, _, _, similarity in sorted(exact_rows)
    }
    return sum(
        similarity >= thresholds[query_id] for query_id, _, _, similarity in approx_rows
    ) / len(exact_rows)


@pytest.mark.parametrize("tile_rows", [65_536, 100])
def test_exact_search_matches_brute_force(spark, points, tile_rows):
    df = build_points_df(spark, points)
    result_df = exact_neighbours(df, df, K, tile_rows=tile_rows)
    assert values(result_df, *RESULT_COLUMNS) == best(brute_force_similarities(points))


def generate_distinct_vectors(count):
    """Generate distinct vectors of 1 KiB each in a single pool."""
    vectors = np.random.default_rng(2).normal(size=(count, 256)).tolist()
    return [(i, "one", f"series {i}", vector) for i, vector in enumerate(vectors)]


def test_exact_search_shuffle_size_scales_linearly(spark):
    def measure_search_shuffle(count):
        df = build_points_df(spark, generate_distinct_vectors(count))
        return measure_shuffle_bytes(
            spark, lambda: exact_neighbours(df, df, K, tile_rows=100)
        )

    assert measure_search_shuffle(800) < 4.4 * measure_search_shuffle(200)


def test_duplicate_pruning_does_not_shuffle_unique_vectors(spark):
    distinct_points = generate_distinct_vectors(800)
    duplicates = [
        (800 + i, "one", f"copy {i}", distinct_points[0][3]) for i in range(30)
    ]
    df = build_points_df(spark, distinct_points + duplicates)
    assert neighbours.prune_duplicate_vectors(df, K).count() == 800 + 2 * K - 1
    assert (
        measure_shuffle_bytes(spark, lambda: neighbours.prune_duplicate_vectors(df, K))
        < 800 * 1024 / 4
    )


def test_exact_search_merges_multiple_candidate_batches(spark, points):
    df = build_points_df(spark, points)
    result_df = exact_neighbours(df.filter("id < 60"), df, K, tile_rows=30)
    assert values(result_df, *RESULT_COLUMNS) == [
        row for row in best(brute_force_similarities(points)) if row[0] < 60
    ]


def build_tile(vectors, families):
    ids = np.random.default_rng(3).permutation(len(vectors))
    return pa.table(
        {"id": ids, "family": families, "vector": list(vectors.astype(np.float32))}
    )


@pytest.mark.parametrize("spread", [1, 1e-2, 1e-3, 0])
@pytest.mark.parametrize("family_size", [1, 7, 1500, 2001])
def test_prefilter_preserves_top_k_with_near_ties(spread, family_size):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=2003)]
    vectors += spread * rng.normal(size=vectors.shape)
    vectors[::100] = 0
    tile = build_tile(vectors, [f"series {i // family_size}" for i in range(2003)])
    prefiltered_hits, expected_hits = (
        neighbours._top_k_hits(search(tile, tile, K), K)
        for search in (neighbours.contenders_in_tile, neighbours.best_in_tile)
    )
    assert prefiltered_hits.equals(expected_hits)


def test_only_tied_queries_fall_back_to_full_double_precision_scan(monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(2000, 24))
    vectors[:3] = 0
    tile = build_tile(vectors, list(map(str, range(2000))))
    original_largest = neighbours._largest
    query_counts = []

    def spy_largest(scores, k):
        query_counts.append(len(scores))
        return original_largest(scores, k)

    monkeypatch.setattr(neighbours, "_largest", spy_largest)
    assert neighbours.contenders_in_tile(tile, tile, K).num_rows < 2 * K * len(vectors)
    assert sum(query_counts) == 3


def test_approximate_search_is_accurate_complete_and_deterministic(spark, points):
    def search(df):
        return values(approximate_neighbours(df, df, K), *RESULT_COLUMNS)

    approx_rows = search(build_points_df(spark, points))
    rankings = brute_force_similarities(points)
    assert [row[:2] for row in approx_rows] == [row[:2] for row in best(rankings)]
    assert len(
        {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in approx_rows}
    ) == len(approx_rows)
    assert all(
        rankings[query_id][neighbour_id] == similarity
        for query_id, _, neighbour_id, similarity in approx_rows
    )
    assert compute_recall(approx_rows, best(rankings)) >= 0.9
    assert search(build_points_df(spark, points[::-1]).repartition(7)) == approx_rows


def test_queries_with_too_few_candidates_probe_more_cells(spark, points):
    clustered_points = [
        (n, "one", f"series {n % 2 or n}", points[n % 2][3]) for n in range(60)
    ]
    df = build_points_df(spark, clustered_points)
    result_df = approximate_neighbours(df, df, K, recall=0.1)
    assert values(result_df, *RESULT_COLUMNS) == best(
        brute_force_similarities(clustered_points)
    )


@pytest.mark.parametrize("broken", [False, True])
def test_sample_recall_depends_on_probe_count(spark, sample_dir, monkeypatch, broken):
    if broken:
        monkeypatch.setattr(cell_index, "_probes_needed", lambda *_: 1)
    approx_rows = values(recommendations.similar_titles_approx(spark, sample_dir))
    exact_rows = sorted_rows(run_sql(sample_dir, statement("similar_titles")))
    assert len(approx_rows) == len(exact_rows)
    assert (compute_recall(approx_rows, exact_rows) < 0.9) == broken


def test_incremental_refresh_matches_full_search_and_skips_most_titles(
    spark, warehouse, points
):
    titles = [
        {"anime_id": n, "title": f"t{n}", "embedding": points[n][3]} for n in range(200)
    ]
    descriptions_df = build_staging(spark, descriptions=titles).descriptions
    changes = [
        (199, points[500][3]),
        (5, None),
        (5, points[8][3]),
        (11, None),
        (14, points[14][3]),
    ]
    change_log = [
        {"update_id": n, "anime_id": anime_id, "embedding": v}
        for n, (anime_id, v) in enumerate(changes)
    ]
    updates_df = table(spark, "vector_updates", change_log * 2)
    vectors_df = table(spark, "title_vectors", titles[:199])
    initial_store = RecommendationStore.build(warehouse, descriptions_df, vectors_df)
    with stopped_while_writing("vectors"):
        initial_store.refresh(descriptions_df, updates_df)
    assert RecommendationStore(warehouse).commit == initial_store.commit

    refreshed_store = initial_store.refresh(descriptions_df, updates_df)
    expected_vectors = {
        title["anime_id"]: title["embedding"] for title in titles[:199]
    } | dict(changes)
    assert values(refreshed_store.vectors) == sorted(
        item for item in expected_vectors.items() if item[1]
    )
    assert_same_rows(
        refreshed_store.similar.read(),
        similar_titles(descriptions_df, refreshed_store.vectors),
    )
    assert [
        refreshed_store.commit[metric] for metric in ("new", "changed", "withdrawn")
    ] == [1, 1, 1]
    assert 2 < refreshed_store.commit["searched"] < 30
    assert (
        refreshed_store.refresh(descriptions_df, updates_df).commit
        == refreshed_store.commit
    )


@pytest.mark.parametrize(("apart", "offered"), [(False, [3]), (True, [2, 3])])
def test_similar_titles_handles_requested_title_without_series_key(
    spark, apart, offered
):
    names = {1: "ぜんぶ", 2: "ねこ", 3: "Lantern"}
    titles = [
        {"anime_id": anime_id, "title": name, "embedding": [1.0]}
        for anime_id, name in names.items()
    ]
    similar_df = similar_titles(
        build_staging(spark, descriptions=titles).descriptions,
        table(spark, "title_vectors", titles),
        requested=table(spark, "tracked_titles", titles[:1] * 2),
        keyless_apart=apart,
    )
    assert values(similar_df, "anime_id", "similar_id") == [
        (1, similar_id) for similar_id in offered
    ]
