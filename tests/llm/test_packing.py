"""Tests for token pieces against the tokenizer, and for bin packing against exhaustive search."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from showshelf.llm import curation, queries
from showshelf.llm.bin_plan import (
    BinPattern,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from showshelf.llm.corpus import read_table
from showshelf.llm.packing import assemble_sequences, pack_pieces
from showshelf.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.comparison import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    build_documents,
    generate_text,
    with_conflicting_columns,
)

TRICKY_TEXTS = ["It's 'LL 'll", "a<|endoftext|>b <|ENDOFTEXT|>", "é ́ΟΔΟΣ İ", " "]


@cache
def encoder(name=curation.TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def generate_packing_instances():
    rng = random.Random(1)
    return [[rng.randint(n % 8 + 1, 30) for _ in range(n % 11)] for n in range(400)]


def min_bin_count(items, capacity):
    @cache
    def search(num_placed, residuals):
        if num_placed == len(items):
            return len(residuals)
        item = items[num_placed]
        next_states = [(*residuals, capacity - item)]
        next_states += [
            (*residuals[:i], residual - item, *residuals[i + 1 :])
            for i, residual in enumerate(residuals)
        ]
        return min(
            search(num_placed + 1, tuple(sorted(state)))
            for state in next_states
            if min(state) >= 0
        )

    return search(0, ())


def get_bin_loads(plan):
    return sorted(sum(lengths) for lengths, num_bins in plan for _ in range(num_bins))


def test_dominance_reduction_preserves_optimal_bin_count():
    for items in generate_packing_instances():
        fixed, remaining = reduce_by_dominance(Counter(items), 30)
        remaining_items = list(Counter(remaining).elements())
        assert len(get_bin_loads(fixed)) + min_bin_count(
            remaining_items, 30
        ) == min_bin_count(items, 30)
        packed_items = [
            length for lengths, num_bins in fixed for length in lengths * num_bins
        ]
        assert sorted(packed_items + remaining_items) == sorted(items)
        assert max(get_bin_loads(fixed), default=0) <= 30


def test_best_fit_on_counts_matches_per_item_best_fit():
    for items in generate_packing_instances():
        bin_loads = []
        for item in sorted(items * 7, reverse=True):
            best_load = max(
                (load for load in bin_loads if load + item <= 40), default=0
            )
            if best_load:
                bin_loads.remove(best_load)
            bin_loads.append(best_load + item)
        assert get_bin_loads(best_fit_decreasing(Counter(items * 7), 40)) == sorted(
            bin_loads
        )


def test_dominance_reduction_packs_singles_pairs_and_triples_in_bulk():
    large_count = 10**12
    fixed, remaining = reduce_by_dominance(
        {100: 3, 70: large_count, 30: large_count, 50: 1, 26: 1, 20: 1}, 100
    )
    assert fixed == [
        BinPattern((100,), 3),
        BinPattern((70, 30), large_count),
        BinPattern((50, 26, 20), 1),
    ]
    assert remaining == {}
    assert plan_bins({7: 14 * large_count}, 100) == [BinPattern((7,) * 14, large_count)]


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(curation.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_document_tokens_round_trip_through_packed_sequences(spark, name, word_by_word):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "z" * 3000,
        *TRICKY_TEXTS,
        *(generate_text(n, n) for n in range(60)),
    ]
    pieces = tokenize_into_pieces(
        build_documents(spark, texts), resolve_tokenizer_path(name), 64, 0, word_by_word
    )
    sequences = assemble_sequences(pack_pieces(pieces, 64)).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))

    pieces_by_doc = defaultdict(dict)
    for row in sequences:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == row.length <= 64
        for offset, doc_id, piece, length in row.pieces:
            pieces_by_doc[doc_id][piece] = ids[offset : offset + length]
    for doc_id, ids in enumerate(map(encoder(name), texts)):
        assert pieces_by_doc[doc_id] == {
            start // 64: ids[start : start + 64] for start in range(0, len(ids), 64)
        }


def test_packing_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a"), (None, None)]), "piece", "length"
    )
    pieces = with_conflicting_columns(
        curation.tokenize_documents(docs), "offset", "_row", "_turn"
    )
    assert values(
        pack_pieces(pieces, 5), "doc_id", "length", "sequence_id", "offset", "_turn"
    ) == [
        (1, 2, 0, 0, "mine"),
        (1, 2, 0, 2, "mine"),
        (None, 1, 0, 4, "mine"),
    ]
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, 1)
    assert pack_pieces(curation.tokenize_documents(docs.limit(0)), 5).isEmpty()


def test_packing_efficiency_on_sample_corpus(spark, sample_dir):
    packed = queries.packed_sequences(spark, sample_dir)
    expected = []
    for doc_id, text in values(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(encoder()(text), "<u4")
        expected += [
            (doc_id, start, zlib.crc32(ids[start:][:2048]))
            for start in range(0, len(ids), 2048)
        ]
    assert values(packed, "doc_id", "start", "ids_crc32") == expected
    sequence_lengths = packed.toPandas().groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() <= 2048
    assert sequence_lengths.mean() > 0.99 * 2048
