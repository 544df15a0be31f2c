"""Tests for the array, text, prefix-sum and sampling helpers."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from showshelf.llm import arrays
from showshelf.llm.frames import might_contain, with_exclusive_prefix_sum
from showshelf.llm.sampling import sample_labelled_documents
from showshelf.llm.texts import lowercase_words, iter_batch_slices
from tests.comparison import values
from tests.llm.corpora import documents, generate_text, words_of

fast_settings = settings(deadline=None, database=None, max_examples=60)


@fast_settings
@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
def test_varint_encoding_round_trips(segments):
    numbers = np.array(
        [number for segment in segments for number in segment], np.uint64
    )
    offsets = arrays.sizes_to_offsets([len(segment) for segment in segments])
    unpacked, unpacked_offsets = arrays.unpack_varints(
        arrays.pack_varints(numbers, offsets)
    )
    assert unpacked.tolist() == numbers.tolist()
    assert unpacked_offsets.tolist() == offsets.tolist()


@fast_settings
@given(st.lists(st.none() | st.text("aAbé😀\0 \t\r\x0e\x08", max_size=40)))
def test_words_and_hashes_match_reference_split(texts):
    words = lowercase_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings(np.arange(len(expected))) == expected
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_batch_slices_cover_each_text_exactly_once():
    texts = pa.array(["aaaa", None, "b" * 25, "", "cc", "dddd"])
    assert [(batch.start, batch.stop) for batch in iter_batch_slices(texts, 10)] == [
        (0, 3),
        (3, 5),
        (5, 6),
    ]


def test_prefix_sum_accumulates_across_partitions(spark, as_if_large):
    df = spark.range(200, numPartitions=3).selectExpr("id", "id % 7 AS amount")
    prefix_sums = with_exclusive_prefix_sum(df, ["id"], F.col("amount"), "before")
    assert values(prefix_sums, "id", "before") == [
        (n, sum(m % 7 for m in range(n))) for n in range(200)
    ]


def test_might_contain_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    filtered = df.filter(might_contain(df.filter("id % 10 = 0"), "id"))
    assert filtered.filter("id % 10 = 0").count() == 2000
    assert filtered.count() < 2010


def test_sampling_is_bounded_stratified_and_deterministic(spark):
    rows = [(n, generate_text(n, 10), "common") for n in range(900)]
    rows += [(900 + n, generate_text(n, 50), "wordy") for n in range(40)]
    rows += [
        (950, generate_text(1, 3000), "huge"),
        (951, "x", None),
        (952, "", "blank"),
        (None, "x", "a"),
    ]
    docs = documents(spark, rows)
    labels = docs.selectExpr("doc_id", "lang AS label")
    sample = values(sample_labelled_documents(docs, labels, rows=80, text_bytes=8000))
    assert Counter(label for label, _ in sample) == {
        "common": 20,
        "wordy": 6,
        "huge": 1,
    }
    assert (
        values(sample_labelled_documents(docs.repartition(5), labels, 80, 8000))
        == sample
    )
