"""Tests for connected components, PageRank and set overlaps against brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from showshelf.operators.components import connected_components
from showshelf.operators.overlap import find_top_overlaps
from showshelf.operators.pagerank import undirected_pagerank
from showshelf.runtime import create_small_dataframe
from tests.comparison import size_estimate_bit_length, values


@pytest.mark.parametrize("edges_at_once", [2_000_000, 40])
def test_connected_components_handles_long_chain_star_and_edge_cases(
    spark, edges_at_once
):
    chain = random.Random(1).sample(range(400), 400)
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edge_cases = [(-5, 2**62), (2**62, -5), (-5, 2**62), (7000, 7000), (None, 8000)]
    edges = create_small_dataframe(
        spark, [*zip(chain, chain[1:]), *star, *edge_cases], "a bigint, b bigint"
    )

    labels = connected_components(edges, edges_at_once)
    members = defaultdict(list)
    assert size_estimate_bit_length(labels) < 200
    for node, component in values(labels, "node", "component"):
        members[component].append(node)
    assert sorted(members.values()) == [
        [-5, 2**62],
        [*range(400)],
        [*range(1000, 1200)],
    ]


def test_pagerank_matches_exact_solution(spark):
    rng = random.Random(1)
    random_edges = {tuple(sorted(rng.sample(range(20), 2))) for _ in range(40)}
    hub_edges = [(20, leaf) for leaf in range(20)]
    path_edges = [(node, node + 1) for node in range(21, 40)]
    edges = [
        (a, b, rng.randint(1, 50))
        for a, b in (*random_edges, *hub_edges, *path_edges, (41, 42))
    ]

    weights = np.zeros((43, 43))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    transition_matrix = weights / weights.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(43) - 0.85 * transition_matrix, np.full(43, 0.15 / 43)
    )

    ranks = values(
        undirected_pagerank(
            create_small_dataframe(spark, edges, "a int, b int, weight bigint")
        )
    )
    assert np.abs(np.array(ranks)[:, 1] - expected).sum() < 1e-8


@pytest.mark.parametrize(
    "thresholds",
    [{}, {"hub_above": 1}, {"hub_above": 6}, {"hub_above": 6, "max_listed_hubs": 2}],
    ids=["default", "only hubs", "mixed", "long hub lists"],
)
def test_top_overlaps_match_brute_force(spark, thresholds):
    rng = random.Random(1)
    memberships = [(owner, 0) for owner in range(0, 150, 2)]
    memberships += [
        (rng.randrange(150), int(rng.paretovariate(0.4))) for _ in range(450)
    ]
    item_sets = defaultdict(set)
    for owner, item in memberships:
        item_sets[owner].add(item)

    expected = []
    for owner, items in sorted(item_sets.items()):
        candidates = [
            other for other in item_sets if other != owner and item_sets[other] & items
        ]
        candidates.sort(
            key=lambda other: (
                -len(item_sets[other] & items),
                len(item_sets[other]),
                other,
            )
        )
        for position, other in enumerate(candidates[:3], start=1):
            expected.append((owner, position, other, len(item_sets[other] & items)))

    overlaps = find_top_overlaps(
        create_small_dataframe(spark, memberships, "owner bigint, item bigint"),
        3,
        **thresholds,
    )
    assert values(overlaps, "owner", "position", "other", "shared") == expected


def test_top_overlaps_support_non_nullable_int_ids(spark):
    memberships = spark.range(100).selectExpr("int(id) AS owner", "7 AS item")
    pairs = values(find_top_overlaps(memberships, 1), "owner", "other")
    assert pairs == [(0, 1), *((owner, 0) for owner in range(1, 100))]
