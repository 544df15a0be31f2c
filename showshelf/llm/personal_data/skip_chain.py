"""A skip-chain conditional random field (CRF) over the mentions in a text.

Edges link adjacent tokens as well as distant tokens that are identical or similar, so evidence
about one occurrence of a name propagates to the others (Sutton and McCallum, "Collective
segmentation and labeling of distant entities in information extraction", 2004). Skip edges create
cycles, so both training and inference compute marginals with loopy belief propagation.

Edges are seeded only from anchors: mentions whose local context suggests an entity. Otherwise, a
frequently repeated word could reinforce its own entity score without any other evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from showshelf.llm import arrays
from showshelf.llm.personal_data.mentions import (
    EDGE_TYPES,
    NUM_LABELS,
    OUTSIDE_LABEL,
    Edges,
    Mentions,
    Tokens,
)

# Message updates smaller than this in log space are not propagated further.
_CONVERGENCE_TOLERANCE = 0.02

# Minimum entity probability, from unary scores alone, for a mention to be an anchor.
_ANCHOR_THRESHOLD = 0.4

# Log-odds bias towards the non-entity label, making it the default when all features are unseen.
_OUTSIDE_PRIOR = 4.0


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with sorted ``features``, label ``weights`` for each, and ``couplings`` per edge type.

    ``common_words`` holds the hashes of lowercase words that occur in multiple training texts.
    """

    features: np.ndarray
    weights: np.ndarray
    couplings: np.ndarray
    common_words: np.ndarray

    @classmethod
    def fit(
        cls,
        tokens: Tokens,
        labels: np.ndarray,
        num_steps: int = 60,
        l2_penalty: float = 0.3,
    ) -> SkipChainCRF:
        """Fit the model by maximizing the L2-regularized log-likelihood with AdaGrad.

        Features that occur in only one text are dropped to avoid memorizing repeated names.
        """
        common_words = tokens.common_words(labels == OUTSIDE_LABEL)
        is_candidate = tokens.hinted | tokens.around(np.flatnonzero(labels))
        mentions = Mentions(tokens, is_candidate, common_words)
        features = mentions.common_features()
        crf = cls(
            features,
            np.zeros((len(features), NUM_LABELS), np.float32),
            np.zeros((len(EDGE_TYPES), NUM_LABELS, NUM_LABELS), np.float32),
            common_words,
        )
        feature_ids = arrays.find_sorted(features, mentions.features)
        mention_ids = np.nonzero(feature_ids >= 0)[0]
        known_feature_ids = feature_ids[feature_ids >= 0]
        targets = np.eye(NUM_LABELS, dtype=np.float32)[:, labels[mentions.at]]
        parameters = (crf.weights, crf.couplings)
        grad_sq_sums = [np.ones_like(param) for param in parameters]
        for _ in range(num_steps):
            propagation = crf._propagate(mentions, feature_ids)
            errors = targets - propagation.marginals()
            observed_pairs = np.array(
                [targets[:, src] @ targets[:, dst].T for src, dst in propagation.edges]
            )
            gradients = (
                np.column_stack(
                    [
                        np.bincount(known_feature_ids, row[mention_ids], len(features))
                        for row in errors
                    ]
                ),
                observed_pairs - propagation.pair_counts(),
            )
            for param, grad_sq_sum, gradient in zip(
                parameters, grad_sq_sums, gradients
            ):
                gradient = gradient - l2_penalty * param
                grad_sq_sum += gradient**2
                param += gradient / np.sqrt(grad_sq_sum)
        return crf

    def mentions(self, tokens: Tokens) -> Mentions:
        """Select the hinted anchor tokens and all tokens their edges can reach, ignoring case."""
        hinted = Mentions(tokens, tokens.hinted, self.common_words)
        is_anchor = _anchor_mask(
            self._scores(arrays.find_sorted(self.features, hinted.features))
        )
        return Mentions(tokens, tokens.around(hinted.at[is_anchor]), self.common_words)

    def marginals(self, mentions: Mentions) -> np.ndarray:
        """Return the marginal probability of each label (rows) for each mention (columns)."""
        feature_ids = arrays.find_sorted(self.features, mentions.features)
        return self._propagate(mentions, feature_ids).marginals()

    def _scores(self, feature_ids: np.ndarray) -> np.ndarray:
        padded_weights = np.vstack([self.weights, np.zeros(NUM_LABELS, np.float32)])
        scores = np.ascontiguousarray(
            sum(padded_weights[ids] for ids in feature_ids.T).T
        )
        scores[OUTSIDE_LABEL] += _OUTSIDE_PRIOR
        return scores

    def _propagate(
        self, mentions: Mentions, feature_ids: np.ndarray
    ) -> BeliefPropagation:
        scores = self._scores(feature_ids)
        return BeliefPropagation(
            scores, mentions.edges(_anchor_mask(scores)), self.couplings
        )


class BeliefPropagation:
    """Sum-product message passing that resends a message only if its sender's belief changed."""

    def __init__(
        self,
        scores: np.ndarray,
        edges: Edges,
        couplings: np.ndarray,
        max_iter: int = 100,
    ):
        self._beliefs = scores.copy()
        self.edges = edges
        self._potentials = np.exp(couplings)
        self._messages = [
            np.zeros((2, NUM_LABELS, len(src)), np.float32) for src, _ in self.edges
        ]
        updated = np.ones(scores.shape[1], bool)
        for _ in range(max_iter):
            sender_mask = updated
            updated = np.zeros_like(updated)
            for edge_type in EDGE_TYPES:
                for endpoint in (0, 1):
                    updated[self._send(edge_type, endpoint, sender_mask)] = True
            if not updated.any():
                break

    def _send(
        self, edge_type: int, endpoint: int, sender_mask: np.ndarray
    ) -> np.ndarray:
        """Send messages from one endpoint and return the receivers that changed beyond tolerance."""
        active_edges = np.flatnonzero(sender_mask[self.edges[edge_type][endpoint]])
        potential = self._potentials[edge_type]
        messages = np.log(
            (potential if endpoint else potential.T)
            @ self._cavity(edge_type, endpoint, active_edges)
        )
        messages -= messages[0]
        delta = messages - self._messages[edge_type][endpoint].take(
            active_edges, axis=1
        )
        self._messages[edge_type][endpoint][:, active_edges] = messages
        receivers = self.edges[edge_type][1 - endpoint][active_edges]
        self._beliefs[:, receivers] += delta
        return receivers[np.abs(delta).max(axis=0) > _CONVERGENCE_TOLERANCE]

    def _cavity(self, edge_type: int, endpoint: int, edges: np.ndarray) -> np.ndarray:
        """Return the beliefs at one endpoint, excluding the message from the opposite endpoint."""
        beliefs = self._beliefs.take(self.edges[edge_type][endpoint][edges], axis=1)
        return _softmax(
            beliefs - self._messages[edge_type][1 - endpoint].take(edges, axis=1)
        )

    def marginals(self) -> np.ndarray:
        return _softmax(self._beliefs)

    def pair_counts(self) -> np.ndarray:
        """Return the expected count of each label pair, per edge type."""
        counts = []
        for edge_type, potential in enumerate(self._potentials):
            edges = np.arange(len(self.edges[edge_type][0]))
            src_cavity, dst_cavity = (
                self._cavity(edge_type, endpoint, edges) for endpoint in (0, 1)
            )
            normalizers = (src_cavity * (potential @ dst_cavity)).sum(axis=0)
            counts.append(potential * (src_cavity / normalizers @ dst_cavity.T))
        return np.array(counts)


def _anchor_mask(scores: np.ndarray) -> np.ndarray:
    return _softmax(scores)[OUTSIDE_LABEL] <= 1 - _ANCHOR_THRESHOLD


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -30))
    return exp_scores / exp_scores.sum(axis=0)
