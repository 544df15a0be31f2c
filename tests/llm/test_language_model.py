"""Tests for the backoff automaton against a recursive reference n-gram model."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from showshelf.llm import queries, statements
from showshelf.llm.automaton import BackoffAutomaton, TokenStream
from showshelf.llm.language_model import score_documents
from tests.comparison import assert_same_rows, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    build_documents,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
    words_of,
)

END = " "


def extract_ngrams(text, order):
    """Return the n-gram ending at each token, truncated at the start of the text."""
    tokens = [END, *words_of(text), END]
    return [tuple(tokens[max(i - order + 1, 0) : i + 1]) for i in range(1, len(tokens))]


def build_reference_scorer(train_texts, order, prior):
    """Return a function that computes the log10 probability of a text."""
    ngrams = [ngram for text in train_texts for ngram in extract_ngrams(text, order)]
    counts = Counter(
        ngram[start:] for ngram in ngrams for start in range(len(ngram) + 1)
    )

    def probability(ngram):
        context_count = counts[ngram[:-1]]
        pseudocount = prior * math.sqrt(max(context_count, 1))
        if len(ngram) == 1:
            return (counts[ngram] or 0.5) / (context_count + pseudocount)
        return (counts[ngram] + pseudocount * probability(ngram[1:])) / (
            context_count + pseudocount
        )

    return lambda text: sum(
        math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_traversal_matches_recursive_reference(order):
    texts = [
        generate_text(n, n * 7 % 300, 3 + n % 9) for n in range(40)
    ] + EDGE_CASE_TEXTS
    train_mask = np.arange(len(texts)) % 3 != 1
    stream = TokenStream(pa.array(texts), order, 64)
    token_mask = np.repeat(train_mask, np.diff(stream.bounds))
    counts = [ngrams.counts(token_mask) for ngrams in stream.orders]
    weights = BackoffAutomaton(stream, counts, token_mask.sum(), 2.0).traverse(
        stream.labels
    )
    scorer = build_reference_scorer(
        [text for text, is_train in zip(texts, train_mask) if is_train], order, 2.0
    )
    assert np.add.reduceat(weights, stream.bounds[:-1]) == pytest.approx(
        list(map(scorer, texts))
    )


def test_outgoing_probabilities_sum_to_just_under_one():
    stream = TokenStream(pa.array([generate_text(n, 200, 6) for n in range(20)]), 3, 64)
    counts = [
        ngrams.counts(np.ones(len(stream.labels), bool)) for ngrams in stream.orders
    ]
    automaton = BackoffAutomaton(stream, counts, len(stream.labels), 1.0)
    labels = np.arange(len(counts[0]))
    reachable_states = [0]
    for state in reachable_states:
        next_states, weights = automaton.step(np.full(len(labels), state), labels)
        assert 0.98 < (10**weights).sum() < 1
        reachable_states += set(next_states) - set(reachable_states)
    assert len(reachable_states) == 1 + 7 + 7 * 6


def test_sharded_scoring_matches_reference_model(spark):
    rows = list(
        enumerate(
            [generate_text(n, 90, 12) for n in range(60)]
            + EDGE_CASE_TEXTS
            + [generate_text(0, 20_000)]
        )
    )
    rows += [rows[3], rows[3], (None, "w1 unseen")]
    docs = with_conflicting_columns(documents(spark, rows), "block", "trained", "score")
    scores = score_documents(docs, F.col("doc_id") % 4 != 0, block_tokens=1500)

    scorer = build_reference_scorer(
        [text for doc_id, text in rows if doc_id and doc_id % 4], 3, 20.0
    )
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    assert values(scores, "doc_id", "n_tokens", "score") == [
        (doc_id, len(words_of(text)) + 1, pytest.approx(scorer(text)))
        for doc_id, text in rows
    ]


def test_scoring_handles_empty_corpus_and_empty_training_set(spark):
    assert score_documents(build_documents(spark, [])).isEmpty()
    (row,) = score_documents(build_documents(spark, ["a b"]), F.lit(False)).collect()
    assert (row.n_known, row.train_tokens, row.vocabulary, row.unigram_score) == (
        0,
        0,
        0,
        0,
    )
    assert row.score < 0


def test_sample_scores_match_sql_and_beat_unigram_baseline_on_held_out_data(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir)
    expected = run_corpus_sql(sample_dir, statements.UNIGRAM_SCORES_SQL)
    assert_same_rows(scores.select(expected.column_names), expected)
    model_score, baseline_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert baseline_score < model_score < 0
