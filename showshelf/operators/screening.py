"""Single-precision candidate pruning for nearest-neighbour search over unit vectors."""

from __future__ import annotations

import numpy as np

# Sized so one batch of scores fits in a core's cache. Only each segment's maximum is kept.
QUERY_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 256
_SEGMENTS_PER_BATCH = 64
_SEGMENT_SIZE = 32


class CandidatePrefilter:
    """Top-k prefilter over candidate unit vectors, which must be sorted by family ID."""

    def __init__(self, vectors: np.ndarray, families: np.ndarray):
        self._families = families
        self._vectors = np.pad(
            vectors.astype(np.float32), ((0, -len(vectors) % _SEGMENT_SIZE), (0, 0))
        )
        self._stretches = self._vectors.reshape(-1, _SEGMENT_SIZE, vectors.shape[1])

    @staticmethod
    def pays_off(num_candidates: int, k: int) -> bool:
        """Return whether there are enough candidates for a top-k search to prune most segments."""
        return num_candidates >= 4 * k * _SEGMENT_SIZE

    def shortlist(
        self,
        queries: np.ndarray,
        query_families: np.ndarray,
        k: int,
        tie_tolerance: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query and candidate indices of retained pairs, and unresolved query indices.

        Retains every candidate from another family whose exact cosine similarity is within
        ``tie_tolerance`` of the query's ``k``-th best, or higher. The threshold is the ``k``-th
        largest segment maximum, minus ``tie_tolerance`` and the worst-case rounding error of two
        dot products. A query with many tied segments, such as a zero vector, is reported as
        unresolved and produces no pairs.
        """
        queries = queries.astype(np.float32)
        maxima = self._maxima(queries, query_families)
        margin = tie_tolerance + (queries.shape[1] + 8) * np.finfo(np.float32).eps
        threshold = np.maximum(np.partition(maxima, -k, axis=1)[:, -k], -1) - margin
        segment_mask = maxima >= threshold[:, None]
        unresolved_idx = np.flatnonzero(np.count_nonzero(segment_mask, axis=1) > 4 * k)
        segment_mask[unresolved_idx] = False
        query_idx, segment_idx = np.divmod(
            np.flatnonzero(segment_mask), segment_mask.shape[1]
        )

        scores = np.empty((len(query_idx), _SEGMENT_SIZE, 1), np.float32)
        for start in range(0, len(query_idx), _SEGMENTS_PER_BATCH):
            batch = slice(start, start + _SEGMENTS_PER_BATCH)
            np.matmul(
                self._stretches[segment_idx[batch]],
                queries[query_idx[batch], :, None],
                out=scores[batch],
            )
        pair_idx, offset = np.nonzero(scores[:, :, 0] >= threshold[query_idx, None])
        query_idx = query_idx[pair_idx]
        candidate_idx = segment_idx[pair_idx] * _SEGMENT_SIZE + offset
        is_other_family = (
            self._families.take(candidate_idx, mode="clip") != query_families[query_idx]
        )
        is_valid = is_other_family & (candidate_idx < len(self._families))
        return query_idx[is_valid], candidate_idx[is_valid], unresolved_idx

    def _maxima(self, queries: np.ndarray, query_families: np.ndarray) -> np.ndarray:
        """Return the maximum score per query and segment, excluding the query's own family."""
        queries_transposed = np.ascontiguousarray(queries.T)
        family_start, family_end = self._families.searchsorted(
            [query_families.min(), query_families.max() + 1]
        )
        buffer = np.empty((_CANDIDATE_BATCH_SIZE, len(queries)), np.float32)
        maxima = np.empty((len(self._stretches), len(queries)), np.float32)
        for start in range(0, len(self._vectors), _CANDIDATE_BATCH_SIZE):
            end = min(start + _CANDIDATE_BATCH_SIZE, len(self._vectors))
            scores = np.matmul(
                self._vectors[start:end], queries_transposed, out=buffer[: end - start]
            )
            batch_families = self._families[start:end]
            scores[len(batch_families) :] = -np.inf
            if start < family_end and family_start < end:
                scores[: len(batch_families)][
                    batch_families[:, None] == query_families
                ] = -np.inf
            segment_scores = scores.reshape(-1, _SEGMENT_SIZE, len(queries))
            segment_scores.max(
                axis=1, out=maxima[start // _SEGMENT_SIZE : end // _SEGMENT_SIZE]
            )
        return np.ascontiguousarray(maxima.T)
