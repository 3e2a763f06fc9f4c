"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Search is vectorised over batches of queries, so each hop takes only a few array operations.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from titlemill.functions.matrices import row_batch_slices

# Sentinel for a missing neighbour. It also indexes a trailing padding row, so gathers need no mask.
_NO_NODE = -1
_INSERT_BATCH_SIZE = 256
# Limit on the total number of elements in the vectors found by one search.
_MAX_ELEMENTS = 1 << 20


def _top_neighbours(
    nodes: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest nodes in each row and their cosine similarities, nearest first."""
    order = np.argsort(-cosines, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(cosines, order, 1)


class HnswGraph:
    """Layers of adjacency lists, densest first. Each holds a prefix of the layer below's nodes.

    The vectors must be in random order, which replaces sampling a top layer for each node.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors = np.vstack(
            [vectors, np.zeros(vectors.shape[1])], dtype=np.float32
        )
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph, linking each vector to up to ``degree`` of its ``beam`` nearest so far."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        max_degrees = [2 * degree] + [degree] * (len(sizes) - 1)
        graph = cls(
            vectors,
            [np.full(shape, _NO_NODE, np.int32) for shape in zip(sizes, max_degrees)],
        )
        for start, stop in pairwise(
            sorted({*range(0, sizes[0], _INSERT_BATCH_SIZE), *sizes})
        ):
            graph._insert(np.arange(start, stop), degree, beam)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to ``beam`` neighbours per unit query vector, nearest first, padded with -1."""
        queries = queries.astype(np.float32)
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nearest, _ = self._search_layer(
                level, queries, nearest, 1 if level else beam
            )
        return nearest

    def queries_at_once(self, beam: int) -> int:
        """Return the query batch size that keeps the memory use of one search bounded."""
        return max(_MAX_ELEMENTS // (self.vectors.shape[1] * beam), 1)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = np.empty(nodes.shape, np.float32)
        for rows in row_batch_slices(len(nodes), nodes.shape[1] * queries.shape[1]):
            gathered = self.vectors.take(nodes[rows], axis=0)
            cosines[rows] = (gathered @ queries[rows, :, None])[:, :, 0]
        cosines[nodes == _NO_NODE] = -np.inf
        return cosines

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search of one layer, keeping the ``beam`` nearest nodes per query.

        The beam only improves, so an evicted node cannot re-enter it and no visited set is needed.
        """
        neighbours = self.layers[level]
        nodes = np.pad(entry_points, ((0, 0), (0, beam)), constant_values=_NO_NODE)[
            :, :beam
        ]
        cosines = self._cosines(queries, nodes)
        is_open = nodes != _NO_NODE
        active = np.arange(len(queries))
        while len(active := active[is_open[active].any(axis=1)]):
            best_idx = np.where(is_open[active], cosines[active], -np.inf).argmax(
                axis=1
            )
            is_open[active, best_idx] = False
            candidates = neighbours[nodes[active, best_idx]]
            candidate_cosines = self._cosines(queries[active], candidates)
            is_better = candidate_cosines > cosines[active].min(axis=1, keepdims=True)
            query_idx, candidate_idx = np.nonzero(is_better)
            in_beam = (
                nodes[active[query_idx]] == candidates[query_idx, candidate_idx, None]
            )
            is_better[query_idx, candidate_idx] = ~in_beam.any(axis=1)
            improved_idx = np.flatnonzero(is_better.any(axis=1))
            rows = active[improved_idx]
            is_better = is_better[improved_idx]
            candidates = np.where(is_better, candidates[improved_idx], _NO_NODE)
            candidate_cosines = np.where(
                is_better, candidate_cosines[improved_idx], -np.inf
            )
            all_cosines = np.hstack([cosines[rows], candidate_cosines])
            top_idx = np.argpartition(all_cosines, -beam, axis=1)[:, -beam:]
            top_idx += np.arange(0, all_cosines.size, all_cosines.shape[1])[:, None]
            cosines[rows] = all_cosines.take(top_idx)
            nodes[rows] = np.hstack([nodes[rows], candidates]).take(top_idx)
            is_open[rows] = np.hstack([is_open[rows], is_better]).take(top_idx)
        return _top_neighbours(nodes, cosines, beam)

    def _diverse(self, nodes: np.ndarray, cosines: np.ndarray, k: int) -> np.ndarray:
        """Select up to ``k`` of each row's sorted candidates using the HNSW neighbour heuristic.

        A candidate is skipped if it is closer to a selected neighbour than to the query. This keeps
        links diverse in direction, so a cluster of near-duplicates cannot use them all.
        """
        vectors = self.vectors.take(nodes, axis=0)
        is_diverse = vectors @ vectors.transpose(0, 2, 1) <= cosines[:, None, :]
        is_eligible = nodes != _NO_NODE
        rows = np.arange(len(nodes))
        selected = np.full((len(nodes), k), _NO_NODE, np.int32)
        for slot in range(k):
            best_idx = is_eligible.argmax(axis=1)
            selected[:, slot] = np.where(
                is_eligible[rows, best_idx], nodes[rows, best_idx], _NO_NODE
            )
            is_eligible &= is_diverse[rows, best_idx]
            is_eligible[rows, best_idx] = False
        return selected

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        """Insert a batch of consecutive nodes that share the same top layer."""
        queries = self.vectors[new_nodes]
        batch_peers = np.where(new_nodes[:, None] == new_nodes, _NO_NODE, new_nodes)
        peer_cosines = np.where(batch_peers == _NO_NODE, -np.inf, queries @ queries.T)
        nearest = np.full(
            (len(new_nodes), 1), 0 if new_nodes[0] else _NO_NODE, np.int32
        )
        for level, neighbours in reversed(list(enumerate(self.layers))):
            in_layer = new_nodes[0] < len(neighbours)
            nearest, cosines = self._search_layer(
                level, queries, nearest, beam if in_layer else 1
            )
            if in_layer:
                nodes = np.hstack([nearest, batch_peers])
                cosines = np.hstack([cosines, peer_cosines])
                neighbours[new_nodes, :degree] = self._diverse(
                    *_top_neighbours(nodes, cosines, beam), degree
                )
                self._link_back(neighbours, new_nodes, degree)

    def _link_back(
        self, neighbours: np.ndarray, new_nodes: np.ndarray, degree: int
    ) -> None:
        """Add the reverse of each new link and prune adjacency lists that overflow."""
        sources = np.repeat(new_nodes, degree)
        targets = neighbours[new_nodes, :degree].ravel()
        is_missing = (targets != _NO_NODE) & (
            neighbours[targets] != sources[:, None]
        ).all(axis=1)
        sources = sources[is_missing]
        targets = targets[is_missing]
        order = np.lexsort(
            [-(self.vectors[sources] * self.vectors[targets]).sum(axis=1), targets]
        )
        affected, starts, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        slots = np.arange(len(rows)) - starts[rows]
        reverse_links = np.full((len(affected), degree), _NO_NODE, np.int32)
        in_bounds = slots < degree
        reverse_links[rows[in_bounds], slots[in_bounds]] = sources[order][in_bounds]
        max_degree = neighbours.shape[1]
        merged = -np.sort(-np.hstack([neighbours[affected], reverse_links]), axis=1)
        neighbours[affected] = merged[:, :max_degree]
        overflowing = np.flatnonzero(merged[:, max_degree] != _NO_NODE)
        for start in range(0, len(overflowing), _INSERT_BATCH_SIZE):
            batch = overflowing[start : start + _INSERT_BATCH_SIZE]
            nodes = merged[batch, : (merged[batch] != _NO_NODE).sum(axis=1).max()]
            cosines = self._cosines(self.vectors[affected[batch]], nodes)
            neighbours[affected[batch]] = self._diverse(
                *_top_neighbours(nodes, cosines, nodes.shape[1]), max_degree
            )
