"""Tests for raking against a NumPy reference, and for sampling from the fitted mixture."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from showshelf.llm import curation, queries
from showshelf.llm.mixing import sample_mixture, fit_mixture
from showshelf.runtime import create_small_dataframe
from tests.comparison import size_estimate_bit_length, get_physical_plan, values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

DIMENSIONS = ["source", "lang"]
TOKEN_COUNTS = np.array([[900, 100], [200, 300], [50, 150]])
TARGETS = {"source": {"0": 2, "1": 2, "2": 1}, "lang": {"0": 1, "1": 1}}


def table(spark, token_counts):
    rows = [
        (10 * source + lang, source, lang, int(count))
        for (source, lang), count in np.ndenumerate(token_counts)
    ]
    return create_small_dataframe(
        spark, rows, "doc_id bigint, source int, lang int, size bigint"
    )


def probabilities(mixture):
    return np.array([row[2] for row in values(mixture.cells)]).reshape(-1, 2)


@pytest.mark.parametrize("cells_per_task", [100, 2])
def test_probabilities_match_reference_raking(spark, cells_per_task):
    raked = TOKEN_COUNTS.astype(float)
    for _ in range(100):
        raked *= np.array([[136], [136], [68]]) / raked.sum(axis=1, keepdims=True)
        raked *= 170 / raked.sum(axis=0)
    docs = table(spark, TOKEN_COUNTS)
    mixture = fit_mixture(
        docs, DIMENSIONS, "size", 0.2, TARGETS, cells_per_task=cells_per_task
    )
    assert mixture.gap <= 1e-3
    assert size_estimate_bit_length(mixture.cells) < 64
    actual = [
        probability
        for _, probability in values(
            sample_mixture(docs, mixture), "doc_id", "probability"
        )
    ]
    assert actual == pytest.approx((raked / TOKEN_COUNTS).ravel(), rel=5e-3)


@pytest.mark.parametrize("stop", [{"tolerance": 0.5}, {"max_sweeps": 1}])
def test_single_task_and_distributed_fits_stop_at_same_iteration(spark, stop):
    docs = table(spark, TOKEN_COUNTS)
    single_task, distributed = (
        probabilities(
            fit_mixture(
                docs, DIMENSIONS, "size", 0.2, TARGETS, cells_per_task=cells, **stop
            )
        )
        for cells in (100, 2)
    )
    assert single_task == pytest.approx(distributed, rel=1e-12)


def test_exhausted_level_is_fully_sampled_and_shortfall_is_redistributed(spark):
    targets = {"source": {"0": 1, "2": 1}, "lang": {"0": 2, "1": 1}}
    mixture = fit_mixture(
        table(spark, TOKEN_COUNTS), DIMENSIONS, "size", 600 / 1700, targets
    )
    expected_tokens = probabilities(mixture) * TOKEN_COUNTS
    assert expected_tokens.sum(axis=1) == pytest.approx([400, 0, 200], rel=2e-3)
    assert expected_tokens.sum(axis=0) == pytest.approx([400, 200], rel=2e-3)


def test_infeasible_targets_are_logged(spark, caplog):
    targets = {"source": {"0": 3, "1": 1}, "lang": {"0": 1, "1": 3}}
    mixture = fit_mixture(
        table(spark, 100 * np.eye(2)), DIMENSIONS, "size", 0.2, targets, max_sweeps=4
    )
    assert mixture.gap > 0.5
    assert "off its target" in caplog.text


def test_sampling_meets_targets_regardless_of_partitioning(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "least(id % 10, 2) AS source",
        "int(id % 3 = 0) AS lang",
        "id % 7 AS size",
    )
    mixture = fit_mixture(docs, DIMENSIONS, "size", 0.1, TARGETS)
    sampled = sample_mixture(docs, mixture).where("selected")
    shares = [
        tokens / 12_000 for _, tokens in values(sampled.groupBy("source").sum("size"))
    ]
    assert shares == pytest.approx([0.4, 0.4, 0.2], abs=0.03)
    assert values(
        sample_mixture(docs.repartition(7), mixture).where("selected")
    ) == values(sampled)
    unseen = sample_mixture(docs.limit(1).withColumn("lang", F.lit(9)), mixture)
    assert values(unseen, "probability", "selected") == [(0.0, False)]


def test_edge_case_rows_get_probabilities_without_python_udfs(spark):
    rows = [(n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "abcde", "en")
    ] * 2
    docs = with_conflicting_columns(
        documents(spark, rows), "probability", "selected", "_levels", "tokens"
    )
    mixed = curation.with_mixture(docs)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(mixed)
    )
    result = values(mixed, "doc_id", "n_tokens", "probability", "_levels", "tokens")
    assert [row[1] for row in result] == [0, 0, 0, 1, 3, 2, 1, 1, 1]
    assert all(0 <= row[2] <= 1 and row[3:] == ("mine", "mine") for row in result)
    assert curation.with_mixture(docs.limit(0)).isEmpty()


def test_sample_corpus_mixture_matches_all_target_marginals(spark, sample_dir):
    mixed = queries.raked_mixture(spark, sample_dir).toPandas()
    mixed["expected"] = mixed.n_tokens * mixed.probability
    for dimension in curation.MIX_DIMENSIONS:
        marginals = mixed.groupby(dimension)[["n_tokens", "expected"]].sum()
        shares = marginals.n_tokens**0.7 / (marginals.n_tokens**0.7).sum()
        target_tokens = shares * mixed.n_tokens.sum() / 2
        assert marginals.expected.tolist() == pytest.approx(
            target_tokens.tolist(), rel=0.01
        )
