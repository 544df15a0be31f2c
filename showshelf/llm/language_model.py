"""Document scoring with an n-gram model trained on the whole corpus.

The model grows with the corpus, so no task ever holds all of it:

1. Documents are hash-partitioned into blocks of bounded size.
2. Each block sends its distinct n-grams, with their local training counts, to the shards that own
   their keys. A frequent n-gram thus costs one entry per block rather than one per occurrence.
3. Each shard sums the counts and returns the totals to each block in request order.
4. Each block builds the reachable subset of the backoff automaton and traverses it.

Keys are sorted and delta-encoded for the shuffle. The low bytes of a delta are random and stored
uncompressed; the small high part shares a varint with the count, which is nearly always 0 or 1.
Responses contain no keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from showshelf.llm import arrays
from showshelf.llm.automaton import BackoffAutomaton, TokenStream
from showshelf.llm.texts import Words, iter_batch_slices
from showshelf.runtime import materialize

_REQUEST_SCHEMA = (
    "size int, shard int, block bigint, low binary, high binary, counts binary"
)
_RESPONSE_SCHEMA = "block bigint, size int, shard int, counts binary"
_SCORE_SCHEMA = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, score double,"
    " log_counts double, word_shares double"
)

# Extra key bits for higher-order n-grams, beyond those needed to index every corpus token. They
# keep the collision rate below one in a million at any corpus size. Unigrams keep all 64 bits.
_SPARE_KEY_BITS = 20
_MIN_KEY_BITS = 46

_LOW_BYTES = 3

# Escape value: counts at or above it are stored separately, in the ``counts`` column.
_MIN_EXPLICIT_COUNT = 2


@dataclass(frozen=True)
class _ShardLayout:
    """Model and sharding parameters shared by all tasks of a run."""

    order: int
    prior: float
    key_bits: int
    shards: int
    train_tokens: int

    def tape(self, block: pa.Table) -> TokenStream:
        return TokenStream(block["text"].combine_chunks(), self.order, self.key_bits)


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    order: int = 3,
    prior: float = 20.0,
    block_tokens: int = 750_000,
) -> DataFrame:
    """Score each full text with a model trained on the rows matching ``training`` (default: all).

    Tokens are the ASCII-lowercased words plus one end token; a null or empty text has only the end
    token. Nothing is sampled or pruned. ``prior`` controls smoothing (see ``BackoffAutomaton``).
    ``block_tokens`` controls memory per task and does not affect the result.

    Duplicate rows each count in training. Every input row yields one row with only these columns:

    - ``doc_id``, ``trained``, ``n_tokens``, and ``n_known``, the number of in-vocabulary tokens;
    - ``score``, the log10 probability of the text, and per-token ``perplexity``;
    - ``unigram_score``, the log10 probability under a unigram model with add-0.5 smoothing;
    - ``train_tokens`` and ``vocabulary``, the total and distinct training token counts.

    Without training rows every token is out of vocabulary. Empty input yields no rows.
    """
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "text", is_training.alias("trained")
    )
    total_tokens, train_tokens = _count_tokens(texts)
    n_blocks = max(math.ceil(total_tokens / block_tokens), 8)
    key_bits = min(max(total_tokens.bit_length() + _SPARE_KEY_BITS, _MIN_KEY_BITS), 64)
    layout = _ShardLayout(order, prior, key_bits, n_blocks, train_tokens)

    def group_by_block() -> GroupedData:
        block_id = F.pmod(F.xxhash64("doc_id", "text"), n_blocks)
        return texts.withColumn("block", block_id).groupBy("block")

    responses = (
        group_by_block()
        .applyInArrow(
            lambda block: _build_count_requests(block, layout), _REQUEST_SCHEMA
        )
        .groupBy("size", "shard")
        .applyInArrow(
            lambda requests: _build_count_responses(requests), _RESPONSE_SCHEMA
        )
    )
    scores = materialize(
        group_by_block()
        .cogroup(responses.groupBy("block"))
        .applyInArrow(
            lambda block, counts: _scores(block, counts, layout), _SCORE_SCHEMA
        )
    )
    vocab_size = round(
        scores.filter("trained").agg(F.sum("word_shares")).first()[0] or 0
    )
    log_unigram_total = math.log10(train_tokens + 0.5 * (vocab_size + 1))
    return scores.select(
        "doc_id",
        "trained",
        "n_tokens",
        "n_known",
        "score",
        F.expr("pow(10, -score / n_tokens) AS perplexity"),
        (F.col("log_counts") - F.col("n_tokens") * log_unigram_total).alias(
            "unigram_score"
        ),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        F.lit(vocab_size).cast("bigint").alias("vocabulary"),
    )


def _count_tokens(texts: DataFrame) -> tuple[int, int]:
    """Return the total token count and the training token count."""

    def count_per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"]):
                n_tokens = np.diff(Words(batch["text"][chunk]).bounds) + 1
                yield pa.record_batch(
                    {"trained": batch["trained"][chunk], "tokens": n_tokens}
                )

    counts = texts.select("text", "trained").mapInArrow(
        count_per_text, "trained boolean, tokens bigint"
    )
    totals = dict(counts.groupBy("trained").sum("tokens").collect())
    return sum(totals.values()), totals.get(True, 0)


def _build_count_requests(block: pa.Table, layout: _ShardLayout) -> pa.Table:
    """Encode a block's n-gram keys and training counts as one row per order and shard."""
    stream = layout.tape(block)
    train_mask = np.repeat(block["trained"].to_numpy(), np.diff(stream.bounds))
    tables = []
    for size, ngrams in enumerate(stream.orders, 1):
        key_prefixes = ngrams.keys >> ((layout.key_bits if size > 1 else 64) - 32)
        shard_sizes = np.bincount((key_prefixes * layout.shards >> 32).astype(np.int64))
        shards = np.flatnonzero(shard_sizes)
        offsets = arrays.sizes_to_offsets(shard_sizes[shards])
        deltas = np.diff(ngrams.keys, prepend=np.uint64(0))
        deltas[offsets[:-1]] = ngrams.keys[offsets[:-1]]
        columns = {
            "size": np.full(len(shards), size, np.int32),
            "shard": shards.astype(np.int32),
            "block": pa.repeat(block["block"][0], len(shards)),
            **_pack(deltas, ngrams.counts(train_mask).view(np.uint64), offsets),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _pack(
    deltas: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    low = deltas.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_LOW_BYTES]
    high = (deltas >> 8 * _LOW_BYTES) * (_MIN_EXPLICIT_COUNT + 1) + np.minimum(
        counts, _MIN_EXPLICIT_COUNT
    )
    is_explicit = counts >= _MIN_EXPLICIT_COUNT
    return {
        "low": arrays.binary_array(low.ravel(), offsets * _LOW_BYTES),
        "high": arrays.pack_varints(high, offsets),
        "counts": arrays.pack_varints(
            counts[is_explicit], arrays.sizes_to_offsets(is_explicit)[offsets]
        ),
    }


def _unpack(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode rows produced by ``_pack`` into key deltas, counts and offsets."""
    combined, offsets = arrays.unpack_varints(requests["high"].combine_chunks())
    high, counts = np.divmod(combined, _MIN_EXPLICIT_COUNT + 1)
    counts[counts == _MIN_EXPLICIT_COUNT], _ = arrays.unpack_varints(
        requests["counts"].combine_chunks()
    )
    low, _ = arrays.bytes_and_offsets(requests["low"].combine_chunks())
    deltas = (high << 8 * _LOW_BYTES).astype("<u8")
    deltas.view(np.uint8).reshape(-1, 8)[:, :_LOW_BYTES] = low.reshape(-1, _LOW_BYTES)
    return deltas, counts, offsets


def _build_count_responses(requests: pa.Table) -> pa.Table:
    """Sum one shard's counts by key and return the corpus totals for each request."""
    deltas, counts, offsets = _unpack(requests)
    prefix_sums = np.cumsum(deltas)
    keys = prefix_sums - np.repeat(
        (prefix_sums - deltas)[offsets[:-1]], np.diff(offsets)
    )
    _, inverse = np.unique(keys, return_inverse=True)
    totals = arrays.pack_varints(np.bincount(inverse, counts)[inverse], offsets)
    return requests.select(["block", "size", "shard"]).append_column("counts", totals)


def _scores(block: pa.Table, responses: pa.Table, layout: _ShardLayout) -> pa.Table:
    stream = layout.tape(block)
    sorted_responses = responses.sort_by(
        [("size", "ascending"), ("shard", "ascending")]
    )
    flat_counts, _ = arrays.unpack_varints(sorted_responses["counts"].combine_chunks())
    end_offsets = np.cumsum([len(ngrams.keys) for ngrams in stream.orders])
    counts = np.split(flat_counts.view(np.int64), end_offsets[:-1])
    automaton = BackoffAutomaton(stream, counts, layout.train_tokens, layout.prior)
    unigram_counts = counts[0][stream.labels]
    per_token = {
        "n_known": unigram_counts > 0,
        "score": automaton.traverse(stream.labels),
        "log_counts": np.log10(unigram_counts + 0.5),
        # 1 / count sums to one over a word's training occurrences, giving the vocabulary size.
        "word_shares": 1 / np.maximum(unigram_counts, 1),
    }
    sums = {
        name: arrays.segment_sums(values, stream.bounds)
        for name, values in per_token.items()
    }
    passthrough = {name: block[name] for name in ("doc_id", "trained")}
    return pa.table({**passthrough, "n_tokens": np.diff(stream.bounds), **sums})
