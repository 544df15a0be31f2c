"""Weighted PageRank for undirected graphs, with a guaranteed error bound."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.operators.joins import join_lookup
from showshelf.runtime import materialize, create_scratch_folder
from showshelf.sources.tables import Table

_CHECKPOINT_INTERVAL = 8


def undirected_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return ``node`` and ``rank`` for ``edges`` (``a``, ``b``, ``weight``), each listed once.

    The L1 error of the ranks is less than ``tolerance``. Because the graph is undirected, its
    transition matrix has real eigenvalues, and Chebyshev extrapolation needs less than a third as
    many iterations as plain power iteration.
    """
    spark = edges.sparkSession
    # A written table has accurate size statistics, so Spark broadcasts it exactly when it is small.
    scratch_table = Table(spark, create_scratch_folder(spark))
    num_nodes = scratch_table.replace(
        _build_transition_edges(edges), measures={"nodes": "count_if(share IS NULL)"}
    )["nodes"]
    transitions = scratch_table.read()
    uniform_rank = 1 / max(num_nodes, 1)
    state = transitions.filter("share IS NULL").selectExpr(
        "node", f"{uniform_rank}D AS rank", "0D AS previous"
    )

    factors = _extrapolation_factors(damping)
    for _ in range(0, max_iterations, _CHECKPOINT_INTERVAL):
        for factor in islice(factors, _CHECKPOINT_INTERVAL):
            state = _run_iteration(
                transitions,
                state,
                f"{(1 - damping) * uniform_rank}D + {damping}D * inflow",
                factor,
            )
        state = materialize(state)
        residual = state.selectExpr("coalesce(sum(abs(walked - previous)), 0)").first()[
            0
        ]
        if residual * damping / (1 - damping) < tolerance:
            return state.selectExpr("node", "walked AS rank")
    raise ArithmeticError(
        f"ranks are not within {tolerance} after {max_iterations} sweeps"
    )


def _build_transition_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions with its transition probability, ``share``.

    Every node also gets a self-loop with a null ``share``. This carries its last two ranks through
    an iteration, so the state only has to be read once.
    """
    directed_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, target)", "weight"
    )
    total_weights = directed_edges.groupBy("node").agg(F.expr("sum(weight) AS total"))
    transitions = join_lookup(directed_edges, total_weights, ["node"]).selectExpr(
        "node", "target", "weight / total AS share"
    )
    return transitions.union(
        total_weights.selectExpr("node", "node AS target", "NULL AS share")
    )


def _run_iteration(
    transitions: DataFrame, state: DataFrame, rank_expr: str, factor: float
) -> DataFrame:
    """Run one power iteration step, then extrapolate from the ranks of two iterations ago."""
    aggregated = (
        join_lookup(transitions, state, ["node"], "inner")
        .groupBy("target")
        .agg(
            F.expr("sum(share * rank) AS inflow"),
            F.expr("max(if(share IS NULL, rank, NULL)) AS latest"),
            F.expr("max(if(share IS NULL, previous, NULL)) AS older"),
        )
    )
    return aggregated.selectExpr(
        "target AS node",
        f"{rank_expr} AS walked",
        f"older + {factor}D * ({rank_expr} - older) AS rank",
        "latest AS previous",
    )


def _extrapolation_factors(damping: float) -> Iterator[float]:
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        yield factor
