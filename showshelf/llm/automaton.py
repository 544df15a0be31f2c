"""N-gram extraction for a block of texts, and a weighted backoff automaton for scoring them.

A state is a history seen in training; the root is the empty history. An arc consumes a token and
carries its smoothed log probability. A state without an arc for the next token follows its
failure arc, which carries the backoff weight and leads to the history shortened by one token
(Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language
models", 2003). A failure at the root consumes the token as an out-of-vocabulary word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from showshelf.llm import arrays
from showshelf.llm.texts import lowercase_words

_ROOT_STATE = 0

# The end-of-text token has the lowest key, so it always comes first in the vocabulary.
_END_TOKEN = 0

# Tokens per lane. The stream is split into lanes that are traversed in lockstep.
_LANE_SIZE = 128


@dataclass(frozen=True)
class NGrams:
    """N-grams of one order: sorted keys, and the index of the one ending at each token (or -1)."""

    keys: np.ndarray
    at: np.ndarray

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each n-gram that end at a token selected by ``mask``."""
        return np.bincount(self.at[mask & (self.at >= 0)], minlength=len(self.keys))

    def positions(self) -> np.ndarray:
        """Return the end position of one occurrence of each n-gram."""
        positions = np.empty(len(self.keys) + 1, np.int32)
        positions[self.at] = np.arange(len(self.at), dtype=np.int32)
        return positions[:-1]


class TokenStream:
    """The concatenated tokens of a batch of texts, with an end token after each text.

    The end token also serves as the history of the next text's first word; no n-gram extends
    further back. Unigrams have 64-bit keys, and higher-order n-grams have ``key_bits``-bit keys.
    """

    def __init__(self, texts: pa.Array, order: int, key_bits: int):
        words = lowercase_words(texts)
        tokens = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.orders: list[NGrams] = []
        hashes = tokens
        is_valid = np.ones(len(tokens), bool)
        for size in range(1, order + 1):
            if size > 1:
                hashes = arrays.combine_hashes(
                    np.roll(hashes, 1) + np.uint64(size), tokens
                )
            if size > 2:
                is_valid = np.roll(is_valid & (tokens != _END_TOKEN), 1)
            shift = 64 - key_bits if size > 1 else 0
            ngram_ids = np.full(len(tokens), -1, np.int32)
            keys, ngram_ids[is_valid] = np.unique(
                hashes[is_valid] >> shift, return_inverse=True
            )
            self.orders.append(NGrams(keys, ngram_ids))

    @property
    def labels(self) -> np.ndarray:
        """The index of each token in the stream's local vocabulary."""
        return self.orders[0].at


class BackoffAutomaton:
    """The subset of the corpus automaton that is reachable from a token stream.

    ``counts`` holds the corpus counts of the stream's n-grams, one array per order. A history seen
    ``c`` times weights the lower-order distribution by a pseudocount of ``prior * sqrt(c)``. This
    is Witten-Bell smoothing with the number of distinct continuations estimated by Heaps' law, so
    it needs only the counts, and each state's probabilities sum to one. The root's reserved mass
    goes to out-of-vocabulary words, each with a pseudocount of 0.5, so that gibberish never scores
    better than a rare word.
    """

    def __init__(
        self,
        stream: TokenStream,
        counts: Sequence[np.ndarray],
        train_tokens: int,
        prior: float,
    ):
        self._order = len(counts)
        self._vocabulary = len(counts[0])
        state_offsets = 1 + arrays.sizes_to_offsets(
            [len(order_counts) for order_counts in counts]
        )
        history_counts = np.concatenate([[train_tokens], *counts[:-1]]).astype(
            np.float64
        )
        pseudocounts = prior * np.sqrt(np.maximum(history_counts, 1))
        self._failure_weight = np.log10(pseudocounts / (history_counts + pseudocounts))
        self._failure_weight[_ROOT_STATE] -= np.log10(
            max(2 * pseudocounts[_ROOT_STATE], 1)
        )
        self._failure = np.full(len(history_counts), _ROOT_STATE, np.int32)
        self._start = state_offsets[0] + _END_TOKEN if self._order > 1 else _ROOT_STATE

        arcs, backoff_probs = [], np.zeros(1)
        states = np.full(len(stream.labels), _ROOT_STATE, np.int32)
        backoff_ids = np.zeros(len(stream.labels), np.int32)
        for level, (ngrams, count) in enumerate(zip(stream.orders, counts)):
            seen = np.flatnonzero(count)
            end = ngrams.positions()[seen]
            source = states[end - 1]
            label = stream.labels[end]
            target = states[end]
            probs = np.zeros(len(count))
            probs[seen] = (
                count[seen] + pseudocounts[source] * backoff_probs[backoff_ids[end]]
            )
            probs[seen] /= history_counts[source] + pseudocounts[source]
            if level + 1 < self._order:
                self._failure[state_offsets[level] + seen] = target
                states = np.where(
                    ngrams.at >= 0, state_offsets[level] + ngrams.at, states
                )
                target = states[end]
            target = np.where(label == _END_TOKEN, self._start, target).astype(np.int32)
            arcs.append((self._arc_key(source, label), target, np.log10(probs[seen])))
            backoff_probs, backoff_ids = probs, ngrams.at
        keys, self._target, self._weight = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(keys)

    def _arc_key(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._vocabulary + labels

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and accumulated log10 weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                self._arc_key(states[pending], labels[pending])
            )
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            failed = pending[arcs < 0]
            weights[matched] += self._weight[matched_arcs]
            states[matched] = self._target[matched_arcs]
            weights[failed] += self._failure_weight[states[failed]]
            pending = failed[states[failed] != _ROOT_STATE]
            states[pending] = self._failure[states[pending]]
        return states, weights

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a stream, read from left to right.

        A state depends only on the last ``order - 1`` tokens, so each lane warms up on that many
        preceding tokens to start in the state in which the previous lane ends.
        """
        lane_starts = np.arange(0, len(labels), _LANE_SIZE)
        states = np.full(len(lane_starts), _ROOT_STATE, np.int32)
        weights = np.empty((len(lane_starts), _LANE_SIZE))
        for offset in range(1 - self._order, _LANE_SIZE):
            states, weight = self.step(
                states, labels.take(lane_starts + offset, mode="wrap")
            )
            weights[:, max(offset, 0)] = weight
        return weights.ravel()[: len(labels)]
