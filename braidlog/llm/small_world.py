"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin) over one shard's vectors.

Each layer is a fixed-width adjacency array padded with -1. Nodes arrive in random order and each
layer holds a prefix of them, so a node has the same id in every layer and node 0 is the entry
point. Searches run in batches so that they can be vectorized with NumPy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from braidlog.llm.arrays import run_start_indices, iter_slices

# Batch size for both node insertion and search. Queries in a batch share one visited table.
_INSERT_BATCH_SIZE = 256


class HnswGraph(NamedTuple):
    """An HNSW index whose base layer, ``layers[0]``, contains all ``vectors``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build the graph, linking each vector to ``degree`` of its ``beam`` nearest neighbours."""
        shapes = layer_shapes(len(vectors), degree)
        graph = cls(vectors, [np.full(shape, -1, np.int32) for shape in shapes])
        num_inserted = 1
        for top_level in reversed(range(len(shapes))):
            while num_inserted < shapes[top_level][0]:
                end = min(
                    num_inserted + min(num_inserted, _INSERT_BATCH_SIZE),
                    shapes[top_level][0],
                )
                graph._insert(np.arange(num_inserted, end), top_level, degree, beam)
                num_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` approximate nearest neighbours of each query, padded with -1."""
        results = np.empty((len(queries), beam), np.int32)
        for batch in iter_slices(len(queries), _INSERT_BATCH_SIZE):
            results[batch] = self._walk(
                0, queries[batch], self._descend(queries[batch], 0), beam
            )
        return results

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point into ``level`` by greedy search of the layers above it."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points = self._walk(upper_level, queries, entry_points, 1)
        return entry_points

    def _walk(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run a best-first search on one layer until every node in the beam has been expanded."""
        adjacency = self.layers[level]
        query_ids = np.arange(len(queries))
        # The extra last column represents the -1 padding value.
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, -1] = visited[query_ids[:, None], entry_points] = True
        results = np.full((len(queries), beam), -1, np.int32)
        results[:, : entry_points.shape[1]] = entry_points
        nodes = results
        distances = self._distances(queries, results)
        unexpanded = results >= 0
        while len(query_ids):
            rows = np.arange(len(query_ids))
            nearest = unexpanded.argmax(axis=1)
            unexpanded[rows, nearest] = False
            neighbours = adjacency[nodes[rows, nearest]]
            neighbours[visited[query_ids[:, None], neighbours]] = -1
            visited[query_ids[:, None], neighbours] = True

            distances = np.hstack(
                [distances, self._distances(queries[query_ids], neighbours)]
            )
            top_indices = np.argsort(distances, axis=1, kind="stable")[:, :beam]
            top_indices += rows[:, None] * distances.shape[1]
            nodes = np.hstack([nodes, neighbours]).take(top_indices)
            distances = distances.take(top_indices)
            unexpanded = np.hstack([unexpanded, neighbours >= 0]).take(top_indices)

            is_active = unexpanded.any(axis=1)
            results[query_ids[~is_active]] = nodes[~is_active]
            query_ids = query_ids[is_active]
            nodes = nodes[is_active]
            distances = distances[is_active]
            unexpanded = unexpanded[is_active]
        return results

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared L2 distances from each query to its row of nodes, or infinity for -1."""
        rows, columns = np.nonzero(nodes >= 0)
        diffs = self.vectors[nodes[rows, columns]] - queries[rows]
        distances = np.full(nodes.shape, np.inf, self.vectors.dtype)
        distances[rows, columns] = np.einsum("ij,ij->i", diffs, diffs)
        return distances

    def _insert(
        self, nodes: np.ndarray, top_level: int, degree: int, beam: int
    ) -> None:
        """Link a batch of nodes to the graph and to each other in all layers up to ``top_level``."""
        queries = self.vectors[nodes]
        batch_neighbours = np.where(nodes == nodes[:, None], -1, nodes)
        batch_neighbours = self._nearest_first(nodes, batch_neighbours)[0][:, :degree]
        candidates = self._descend(queries, top_level)
        for level in range(top_level, -1, -1):
            candidates = self._walk(level, queries, candidates, beam)
            neighbours = self._diverse(
                nodes, np.hstack([candidates, batch_neighbours]), degree
            )
            self._link(level, np.repeat(nodes, neighbours.shape[1]), neighbours.ravel())

    def _link(self, level: int, sources: np.ndarray, targets: np.ndarray) -> None:
        """Add bidirectional edges, pruning overflowing neighbour lists with :meth:`_diverse`."""
        adjacency = self.layers[level]
        is_valid = targets >= 0
        max_degree = adjacency.shape[1]
        edges = np.stack([sources[is_valid], targets[is_valid]])
        sources, targets = np.divmod(
            np.unique(edges * len(adjacency) + edges[::-1]), len(adjacency)
        )
        nodes, rows = np.unique(sources, return_inverse=True)
        columns = np.arange(len(sources)) - run_start_indices(sources)
        candidates = np.full((len(nodes), columns.max() + 1), -1)
        candidates[rows, columns] = targets

        candidates = -np.sort(-np.hstack([adjacency[nodes], candidates]), axis=1)
        degrees = np.count_nonzero(candidates >= 0, axis=1)
        adjacency[nodes] = candidates[:, :max_degree]
        overflow_rows = np.argsort(degrees, kind="stable")[
            np.count_nonzero(degrees <= max_degree) :
        ]
        for batch in iter_slices(len(overflow_rows), _INSERT_BATCH_SIZE // 4):
            batch_rows = overflow_rows[batch]
            adjacency[nodes[batch_rows]] = self._diverse(
                nodes[batch_rows],
                candidates[batch_rows, : degrees[batch_rows].max()],
                max_degree,
            )

    def _nearest_first(
        self, nodes: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        distances = self._distances(self.vectors[nodes], candidates)
        order = np.argsort(distances, axis=1, kind="stable")
        return np.take_along_axis(candidates, order, 1), np.take_along_axis(
            distances, order, 1
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, num_neighbours: int
    ) -> np.ndarray:
        """Select neighbours, preferring candidates closer to the node than to any already selected.

        Candidates are considered nearest first. This heuristic spreads edges in different
        directions and out of dense clusters. Pruned candidates fill any remaining slots.
        """
        candidates, distances = self._nearest_first(nodes, candidates)
        diffs = self.vectors[candidates] - self.vectors[nodes, None]
        # Candidate j is closer to i than to the node if 2 * (diff i . diff j) > |diff i|^2.
        occludes = 2 * (diffs @ diffs.transpose(0, 2, 1)) > distances[:, :, None]
        is_pruned = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        order = np.argsort(is_pruned, axis=1, kind="stable")[:, :num_neighbours]
        return np.take_along_axis(candidates, order, 1)


def layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return (node count, max degree) per layer. Each layer shrinks by a factor of ``degree``."""
    shapes = [(num_nodes, 2 * degree)]
    while shapes[-1][0] >= 2 * degree:
        shapes.append((shapes[-1][0] // degree, degree))
    return shapes
