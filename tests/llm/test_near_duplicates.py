"""Tests for HyperMinHash sketches, and for near-duplicate grouping against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from showshelf.llm import arrays, hyperminhash, queries, statements
from showshelf.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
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


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def brute_force_duplicate_groups(texts, threshold_percent):
    shingles = [
        {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }
        for words in map(words_of, texts)
    ]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingles[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


def build_sketches(hash_sets):
    sizes = np.array([len(hashes) for hashes in hash_sets])
    hashes = np.concatenate([np.sort(hashes) for hashes in hash_sets])
    return hyperminhash.compute_sketches(hashes, arrays.sizes_to_offsets(sizes)), sizes


@pytest.mark.parametrize("union", [10, 100, 300, 5000])
def test_jaccard_estimates_are_unbiased_and_above_lower_bound(union):
    hashes = np.random.default_rng(1).integers(0, 2**64, (200, union), np.uint64)
    first = build_sketches(hashes[:, union // 10 :])
    second = build_sketches(hashes[:, : -union // 10])
    estimates = hyperminhash.estimate_jaccard(*first, *second).diagonal()
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < (0.8 * 0.2 / 128) ** 0.5
    assert estimates.min() > hyperminhash.min_jaccard_estimate(0.8, 1e-5)


def test_jaccard_estimate_corrects_for_random_collisions():
    hashes = np.random.default_rng(2).integers(0, 2**64, (200, 6000), np.uint64)
    first = build_sketches(hashes[:100])
    second = build_sketches(hashes[100:, :3000])
    collision_rate = (first[0][:, None] == second[0]).mean()
    assert collision_rate > 1e-4
    assert (
        abs(hyperminhash.estimate_jaccard(*first, *second).mean()) < collision_rate / 5
    )


@pytest.mark.parametrize("chunk", [256, 16])
def test_groups_match_brute_force(spark, chunk):
    edit_chain = [generate_text(1, 200)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    tight_cluster = [apply_random_edits(generate_text(2, 200), 1, n) for n in range(90)]
    borderline_cluster = [
        apply_random_edits(generate_text(3, 150), 2, n) for n in range(70)
    ]
    shared_prefix = [
        f"{generate_text(4, 100)} {generate_text(100 + n, 15)}" for n in range(40)
    ]
    at_threshold = [
        generate_text(5, 14),
        generate_text(5, 12),
        generate_text(6, 13),
        generate_text(6, 11),
    ]
    short_texts = ["a b", "A  b", "a b c", "b a", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    long_texts = [
        generate_text(7, 30_000),
        apply_random_edits(generate_text(7, 30_000), 100, 0),
    ]
    texts = (
        edit_chain
        + tight_cluster
        + borderline_cluster
        + shared_prefix
        + at_threshold
        + short_texts
        + long_texts
    )
    texts += [generate_text(8)] * 50
    random.Random(0).shuffle(texts)
    groups = near_duplicate_groups(build_documents(spark, texts), chunk=chunk)
    assert values(groups) == brute_force_duplicate_groups(texts, 80)


def test_many_exact_duplicates_form_one_group_without_broadcasts(spark, as_if_large):
    texts = [generate_text(n % 3 and n, 8) for n in range(6000)]
    groups = near_duplicate_groups(build_documents(spark, texts))
    assert values(groups, "doc_id", "component_id") == [
        (n, n % 3 and n) for n in range(6000)
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1)),
        (5, generate_text(1)),
        (6, generate_text(1).upper()),
        (7, None),
        (8, None),
        (None, "a"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "node", "group")
    assert values(drop_near_duplicates(docs), "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (5, 7, 8, None)
    ]


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(build_documents(spark, [])).isEmpty()


def test_sample_groups_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, statements.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
