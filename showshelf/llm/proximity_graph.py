"""A directed nearest-neighbour graph over one shard's vectors, built and searched within a task.

Implements the Vamana graph of Subramanya et al., "DiskANN" (2019), built in batches of doubling size
as in Manohar et al., "ParlayANN" (2024). A greedy search finds candidate neighbours for each new
point. Robust pruning then keeps the nearest candidate, drops all candidates that are ``alpha`` times
closer to it than to the point, and repeats, which leaves edges in diverse directions.
"""

from __future__ import annotations

import numpy as np

NO_EDGE = -1

_BATCH_SIZE = 256
_MIN_ENTRY_POINTS = 16


class ProximityGraph:
    """A graph over distinct ``points``, with ``NO_EDGE``-padded adjacency lists and entry points."""

    def __init__(self, points: np.ndarray, edges: np.ndarray, entry_points: np.ndarray):
        self.edges, self.entries = edges, entry_points
        # Centre the points: distances use dot products, which are most precise near the origin.
        self._centre = np.median(points, axis=0)
        self._points = points - self._centre
        self._norms = np.square(self._points).sum(axis=1)

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, alpha: float
    ) -> ProximityGraph:
        """Build a graph from randomly ordered points; every node is reachable from an entry point."""
        # Allow nodes to exceed their degree by 50%, so reverse edges rarely trigger pruning.
        edges = np.full((len(points), degree + degree // 2), NO_EDGE, np.int32)
        graph = cls(points, edges, np.arange(1))
        num_inserted = 1
        while num_inserted < len(points):
            new_nodes = np.arange(
                num_inserted,
                min(num_inserted + min(num_inserted, _BATCH_SIZE), len(points)),
            )
            candidates, _ = graph.search(points[new_nodes], beam)
            graph._prune(new_nodes, candidates, degree, alpha)
            graph._link_back(new_nodes, degree, alpha)
            num_inserted += len(new_nodes)
            graph.entries = np.arange(min(num_inserted, _MIN_ENTRY_POINTS))
        graph.entries = np.append(graph.entries, graph._unreachable())
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found for each query, and their squared distances.

        Beam search expands the nearest unexpanded node in the beam until none remain. Unfilled
        slots are padded with ``NO_EDGE`` and an infinite distance.
        """
        batches = (
            queries[start : start + _BATCH_SIZE]
            for start in range(0, len(queries), _BATCH_SIZE)
        )
        results = [self._search(batch - self._centre, beam) for batch in batches]
        return tuple(map(np.concatenate, zip(*results)))

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.full((len(queries), beam), NO_EDGE, np.int32)
        distances = np.full(nodes.shape, np.inf)
        unexpanded = np.zeros(nodes.shape, bool)
        seen = np.zeros((len(queries), len(self._points) + 1), bool)
        seen[:, NO_EDGE] = True
        active = np.arange(len(queries))
        candidates = np.tile(self.entries, (len(queries), 1))
        while len(active):
            unseen = ~seen[active[:, None], candidates]
            seen[active[:, None], candidates] = True
            candidates = np.where(unseen, candidates, NO_EDGE)
            merged = np.hstack(
                [distances[active], self._distances(queries[active], candidates)]
            )
            top_k = np.argsort(merged, axis=1, kind="stable")[:, :beam]
            top_k += merged.shape[1] * np.arange(len(active))[:, None]
            distances[active] = merged.take(top_k)
            nodes[active] = np.hstack([nodes[active], candidates]).take(top_k)
            unexpanded[active] = np.hstack([unexpanded[active], unseen]).take(top_k)

            active = active[unexpanded[active].any(axis=1)]
            nearest = unexpanded[active].argmax(axis=1)
            unexpanded[active, nearest] = False
            candidates = self.edges[nodes[active, nearest]]
        return nodes, distances

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query to each node in its row of ``nodes``."""
        dots = (self._points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        sq_distances = (
            self._norms[nodes]
            - 2 * dots
            + np.square(queries).sum(axis=1, keepdims=True)
        )
        return np.where(nodes == NO_EDGE, np.inf, sq_distances)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Replace each node's edges with those of its candidates that survive robust pruning."""
        distances = self._distances(self._points[nodes], candidates)
        points = self._points[candidates]
        norms = self._norms[candidates]
        dots = points @ points.transpose(0, 2, 1)
        rows = np.arange(len(nodes))
        self.edges[nodes] = NO_EDGE
        for slot in range(degree):
            nearest = distances.argmin(axis=1)
            has_candidate = np.isfinite(distances[rows, nearest])
            self.edges[nodes[has_candidate], slot] = candidates[rows, nearest][
                has_candidate
            ]
            distances_to_nearest = (
                norms - 2 * dots[rows, nearest] + norms[rows, nearest, None]
            )
            distances[alpha**2 * distances_to_nearest <= distances] = np.inf
            distances[rows, nearest] = np.inf

    def _link_back(self, new_nodes: np.ndarray, degree: int, alpha: float) -> None:
        """Add reverse edges to the new nodes, pruning any adjacency list that overflows."""
        rows, slots = np.nonzero(self.edges[new_nodes] != NO_EDGE)
        sources = new_nodes[rows]
        targets = self.edges[new_nodes[rows], slots]
        while len(targets):
            nodes, edge_indices = np.unique(targets, return_index=True)
            out_degrees = (self.edges[nodes] != NO_EDGE).sum(axis=1)
            has_capacity = out_degrees < self.edges.shape[1]
            self.edges[nodes[has_capacity], out_degrees[has_capacity]] = sources[
                edge_indices[has_capacity]
            ]
            if not has_capacity.all():
                candidates = np.column_stack(
                    [
                        self.edges[nodes[~has_capacity]],
                        sources[edge_indices[~has_capacity]],
                    ]
                )
                self._prune(nodes[~has_capacity], candidates, degree, alpha)
            sources = np.delete(sources, edge_indices)
            targets = np.delete(targets, edge_indices)

    def _unreachable(self) -> np.ndarray:
        """Return the nodes that are unreachable from the entry points."""
        visited = np.zeros(len(self._points) + 1, bool)
        visited[NO_EDGE] = True
        frontier = self.entries
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[~visited[frontier]]
        return np.flatnonzero(~visited)
