"""Tests for SimHash fingerprints and Hamming distance search against a Python reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from showshelf.llm.simhash import (
    count_near_duplicates,
    compute_fingerprints,
    hamming_neighbours,
)
from showshelf.runtime import create_small_dataframe
from tests.comparison import get_physical_plan, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    build_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)

SPARK_SEED = 42


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    bit_weights = np.zeros(64)
    for word, count in Counter(words_of((text or "").lower())).items():
        length = min(len(word), 15)
        term = xxhash.xxh64_intdigest(word.encode(), SPARK_SEED) & ~15 | length
        term_hash = xxhash.xxh64_intdigest(term.to_bytes(8, "little"), SPARK_SEED)
        signs = np.array([2 * (term_hash >> bit & 1) - 1 for bit in range(64)])
        bit_weights += length * count.bit_length() * signs
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab cd",
        generate_text(1, 50_000, 40),
        *(generate_text(n, 9 * n, 30) for n in range(20)),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    docs = with_conflicting_columns(
        documents(spark, rows + rows[-3:]), "key", "terms", "weight", "fingerprint"
    )
    assert values(compute_fingerprints(docs)) == [
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    ]


def test_similar_texts_have_small_hamming_distance(spark):
    texts = [generate_text(1, 400), generate_text(1, 396), generate_text(2, 400)]
    (_, original), (_, truncated), (_, unrelated) = values(
        compute_fingerprints(build_documents(spark, texts))
    )
    assert (
        hamming_distance(original, truncated)
        < 6
        < 20
        < hamming_distance(original, unrelated)
    )


@pytest.fixture(scope="module")
def cloud():
    """Fingerprints clustered around three centres, with many duplicates."""
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(450)
    )
    return [to_signed_int64(centres[n % 3] ^ mask) for n, mask in enumerate(flip_masks)]


@pytest.mark.parametrize(
    ("radius", "blocks", "chunk"), [(3, 6, 1024), (4, 5, 8), (0, 1, 8)]
)
def test_hamming_search_finds_each_neighbour_once(spark, cloud, radius, blocks, chunk):
    fingerprints = create_small_dataframe(spark, zip(cloud), "fingerprint bigint")
    neighbours = hamming_neighbours(fingerprints, radius, blocks, chunk)
    assert values(
        neighbours.selectExpr("fingerprint", "explode(neighbours.fingerprint)")
    ) == sorted(
        (a, b)
        for a in set(cloud)
        for b in set(cloud)
        if 0 < hamming_distance(a, b) <= radius
    )


def test_near_duplicate_counts_include_exact_duplicates(spark, cloud):
    fingerprints = create_small_dataframe(
        spark, enumerate([*cloud, None]), "doc_id bigint, fingerprint bigint"
    )
    counts = count_near_duplicates(
        with_conflicting_columns(fingerprints, "n_near", "copies")
    )
    expected = [sum(hamming_distance(a, b) <= 3 for b in cloud) - 1 for a in cloud]
    assert values(counts, "doc_id", "n_near") == list(enumerate([*expected, 0]))


def test_plans_avoid_python_udfs_and_cross_joins_and_handle_empty_input(spark):
    for df in (
        fingerprints := compute_fingerprints(build_documents(spark, ["a"])),
        count_near_duplicates(fingerprints),
    ):
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(df)
        )
    assert count_near_duplicates(
        compute_fingerprints(build_documents(spark, []))
    ).isEmpty()
