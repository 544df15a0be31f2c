"""Resample a corpus to target token proportions along several dimensions at once.

Documents are grouped into cells, one per combination of levels such as source, language and topic.
Iterative proportional fitting, or raking (Deming and Stephan, 1940), scales the cells one dimension
at a time until every level's expected token count meets its target. A cell's scale factor is the
sampling probability of its documents. It is treated as at most 1 during the fit, so no document
needs to be upsampled.

This module uses only built-in DataFrame functions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showshelf.llm.frames import unique_column_name, deterministic_uniform, words
from showshelf.operators.joins import join_lookup
from showshelf.runtime import materialize, materialize_as_parquet

log = logging.getLogger(__name__)

Targets = Mapping[str, Mapping[str, float]]

# Prevents a cell's scale factor from diverging when a target is infeasible.
_MAX_SCALE = 1e9
_SWEEPS_PER_CHECK = 4
_EXPECTED_TOKENS_SQL = "tokens * least(scale, 1)"


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture.

    ``cells`` has ``levels`` (one string per dimension), ``tokens`` and ``probability``. ``gap`` is
    the maximum relative error between any level's expected tokens and its target. ``few_cells`` is
    true if the cell count is known to be small enough for a single task.
    """

    dimensions: tuple[str, ...]
    cells: DataFrame
    gap: float
    few_cells: bool


def word_count(text: Column) -> Column:
    """Count words, as a proxy for tokens when no tokenizer is available."""
    return F.size(words(text)).cast("bigint")


def keyword_topic(
    text: Column, num_topics: int = 8, min_word_length: int = 5
) -> Column:
    """Derive a topic id for corpora without topic labels; null if the text has no long word.

    The id is based on the MinHash of the text's long words. Two texts share that hash with a
    probability equal to the Jaccard similarity of their long-word vocabularies.
    """
    long_words = F.regexp_extract_all(text, F.lit(rf"\p{{L}}{{{min_word_length},}}"), 0)
    min_hash = F.array_min(F.transform(long_words, lambda word: F.xxhash64(word)))
    return F.pmod(min_hash, F.lit(num_topics)).cast("int")


def fit_mixture(
    docs: DataFrame,
    dimensions: Sequence[str],
    tokens: str,
    token_fraction: float = 0.5,
    targets: Targets | None = None,
    exponent: float = 0.7,
    tolerance: float = 1e-3,
    max_sweeps: int = 40,
    cells_per_task: int = 100_000,
) -> Mixture:
    """Fit probabilities that sample ``token_fraction`` of the ``tokens`` in the target proportions.

    ``targets`` gives relative weights per dimension and level (as a string); omitted levels get
    weight 0. A dimension without targets weights each level by its token count raised to
    ``exponent``, which upweights small levels. Null is treated as a regular level, and null or
    negative token counts as 0. A level with fewer tokens than its target is kept in full, and the
    shortfall is redistributed to the others. If targets conflict across dimensions, the fit stops
    after ``max_sweeps`` with a warning and a ``gap`` above ``tolerance``.

    The documents are scanned once. Up to ``cells_per_task`` cells are raked without shuffles and
    broadcast; larger tables are raked and applied with joins. Both paths give the same result.
    """
    token_sum = (
        F.sum(F.greatest(F.col(tokens), F.lit(0))).cast("double").alias("tokens")
    )
    cells = materialize(
        docs.groupBy(_levels(dimensions).alias("levels")).agg(token_sum)
    )
    num_cells, total_tokens = cells.agg(
        F.count("*"), F.zeroifnull(F.sum("tokens"))
    ).first()
    single_task = num_cells <= cells_per_task

    def checkpoint(df: DataFrame) -> DataFrame:
        return (
            materialize(df).coalesce(1) if single_task else materialize_as_parquet(df)
        )

    cells = cells.coalesce(1) if single_task else cells
    marginals = checkpoint(
        _compute_marginals(cells, dimensions, targets or {}, exponent)
    )
    marginals = _with_targets(marginals, len(dimensions), token_fraction * total_tokens)
    axes = range(len(dimensions))
    for axis in axes:
        lookup = marginals.filter(F.col("axis") == axis).selectExpr(
            f"level AS level_{axis}",
            f"target AS target_{axis}",
            f"whole AS whole_{axis}",
        )
        cells = cells.withColumn(f"level_{axis}", F.col("levels")[axis])
        cells = join_lookup(
            cells, F.broadcast(lookup) if single_task else lookup, [f"level_{axis}"]
        )
    keep_all = F.array_contains(F.array(*(f"whole_{axis}" for axis in axes)), True)
    cells = checkpoint(
        cells.withColumn(
            "scale", F.when(keep_all, _MAX_SCALE).otherwise(token_fraction)
        )
    )

    error = float("inf")
    for sweep in range(1, max_sweeps + 1):
        for axis in axes:
            cells = _rake(cells, axis, single_task)
        check_convergence = sweep % _SWEEPS_PER_CHECK == 0 or sweep == max_sweeps
        if check_convergence or not single_task:
            cells = checkpoint(cells)
        if (
            check_convergence
            and (error := _max_relative_error(cells, axes)) <= tolerance
        ):
            break
    else:
        log.warning(
            "after %d sweeps a level is still %.1f%% off its target",
            max_sweeps,
            100 * error,
        )
    fitted = cells.selectExpr("levels", "tokens", "least(scale, 1) AS probability")
    return Mixture(tuple(dimensions), fitted, error, single_task)


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 1) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``selected`` flag.

    The random value depends only on ``doc_id`` and ``seed``, so retries and duplicate rows get the
    same result. Documents in cells not seen during fitting get probability 0.
    """
    join_key = unique_column_name(docs, "levels")
    cells = mixture.cells.selectExpr(f"levels AS {join_key}", "probability")
    return (
        docs.withColumn(join_key, _levels(mixture.dimensions))
        .drop("probability")
        .join(F.broadcast(cells) if mixture.few_cells else cells, join_key, "left")
        .withColumn("probability", F.zeroifnull("probability"))
        .withColumn(
            "selected",
            deterministic_uniform("doc_id", seed=seed) < F.col("probability"),
        )
        .drop(join_key)
    )


def _levels(dimensions: Sequence[str]) -> Column:
    return F.array(*(F.col(name).cast("string") for name in dimensions))


def _compute_marginals(
    cells: DataFrame, dimensions: Sequence[str], targets: Targets, exponent: float
) -> DataFrame:
    """Compute the total ``tokens`` and target ``weight`` for each ``axis`` and ``level``."""
    weight = F.pow("tokens", exponent)
    for axis, name in enumerate(dimensions):
        if name in targets:
            pairs = (
                (str(level), float(share)) for level, share in targets[name].items()
            )
            target_weight = F.create_map(*map(F.lit, chain.from_iterable(pairs)))[
                F.col("level")
            ]
            weight = F.when(
                F.col("axis") == axis, F.zeroifnull(target_weight)
            ).otherwise(weight)
    return (
        cells.select(F.posexplode("levels").alias("axis", "level"), "tokens")
        .groupBy("axis", "level")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("weight", weight)
    )


def _with_targets(
    marginals: DataFrame, num_axes: int, token_budget: float
) -> DataFrame:
    """Allocate the budget by weight, capped at each level's tokens; flag capped levels ``whole``.

    Uses water-filling: the tokens per unit of weight increase until no new level hits its cap.
    """
    rates, num_capped = [0.0] * num_axes, -1
    while True:
        quota = F.col("weight") * F.lit(rates)[F.col("axis")]
        is_capped = quota >= F.col("tokens")
        axis_totals = marginals.groupBy("axis").agg(
            F.count_if(is_capped).alias("exhausted"),
            F.sum(F.when(is_capped, F.col("tokens")).otherwise(0)).alias("given"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        )
        axis_totals = axis_totals.collect()
        if num_capped == (num_capped := sum(row["exhausted"] for row in axis_totals)):
            keep_all = is_capped & (F.col("tokens") > 0)
            return marginals.withColumns(
                {"target": F.least(quota, "tokens"), "whole": keep_all}
            )
        for axis, _, capped_tokens, uncapped_weight in axis_totals:
            if uncapped_weight:
                rates[axis] = max(
                    rates[axis], (token_budget - capped_tokens) / uncapped_weight
                )


def _rake(cells: DataFrame, axis: int, single_task: bool) -> DataFrame:
    """Rescale cells along one dimension by each level's ratio of target to expected tokens."""
    level = f"level_{axis}"
    expected = F.expr(f"sum({_EXPECTED_TOKENS_SQL})")
    if single_task:
        cells = cells.withColumn("expected", expected.over(Window.partitionBy(level)))
    else:
        cells = join_lookup(
            cells, cells.groupBy(level).agg(expected.alias("expected")), [level]
        )
    scale_sql = f"least(scale * coalesce(try_divide(target_{axis}, expected), 1), {_MAX_SCALE}D)"
    return cells.withColumn("scale", F.expr(scale_sql)).drop("expected")


def _max_relative_error(cells: DataFrame, axes: range) -> float:
    """Return the maximum relative error between any level's expected tokens and its target."""
    structs_sql = ", ".join(
        f"struct({axis} AS axis, level_{axis} AS level, target_{axis} AS target)"
        for axis in axes
    )
    return (
        cells.selectExpr(
            f"inline(array({structs_sql}))", f"{_EXPECTED_TOKENS_SQL} AS expected"
        )
        .groupBy("axis", "level", "target")
        .agg(F.expr("abs(try_divide(sum(expected), target) - 1) AS gap"))
        .agg(F.zeroifnull(F.max("gap")))
        .first()[0]
    )
