"""Find similar vector pairs within or between shards using recall-checked HNSW search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from titlemill.functions.matrices import row_batch_slices, normalise_rows
from titlemill.llm.hnsw import HnswGraph

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchSettings:
    """Settings for HNSW graph construction, search recall and shard size.

    Each node is connected to ``degree`` of its ``build_beam`` nearest neighbours. The search beam
    width starts at ``first_beam`` and doubles until recall against brute force reaches
    ``min_recall`` on both a real and a synthetic sample of ``audit_queries`` queries. Each shard
    holds about ``shard_cells`` vector elements, and there are at least ``min_shards`` shards.
    """

    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    min_recall: float = 0.97
    audit_queries: int = 200
    shard_cells: int = 1 << 22
    min_shards: int = 4


@dataclass(frozen=True)
class Shard:
    """Double-precision unit vectors and their HNSW graph."""

    vectors: np.ndarray
    graph: HnswGraph

    def search(
        self, queries: np.ndarray, beam_width: int, min_cosine: float
    ) -> tuple[Pairs, np.ndarray]:
        """Return verified (query, neighbour) pairs and a mask of queries that need a full scan.

        If many results are near-duplicates of each other, the beam may have missed further matches
        or got stuck in their cluster. Such queries must be compared with the whole shard instead.
        """
        pairs = []
        needs_scan = np.zeros(len(queries), bool)
        batch_size = self.graph.queries_at_once(beam_width)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            nodes = self.graph.search(batch, beam_width)
            candidates = self.vectors.take(nodes, axis=0)
            probes = np.stack([batch, candidates[:, -1]], axis=2)
            is_similar = (candidates @ probes >= min_cosine) & (nodes >= 0)[:, :, None]
            needs_scan[start : start + batch_size] = (
                is_similar.sum(axis=1) > beam_width // 4
            ).any(axis=1)
            rows, cols = np.nonzero(is_similar[:, :, 0])
            pairs.append((start + rows, nodes[rows, cols]))
        return tuple(map(np.concatenate, zip(*pairs))), needs_scan

    def scan(self, queries: np.ndarray, min_cosine: float) -> Iterator[Pairs]:
        """Yield all matching (query, neighbour) pairs by brute force, in bounded batches."""
        for rows in row_batch_slices(len(queries), len(self.vectors)):
            query_ids, neighbour_ids = np.nonzero(
                queries[rows] @ self.vectors.T >= min_cosine
            )
            yield rows.start + query_ids, neighbour_ids

    def _recall(self, queries: np.ndarray, beam_width: int, min_cosine: float) -> float:
        """Compute recall, macro-averaged over queries so that dense clusters do not dominate."""
        exact_pairs = self.scan(queries, min_cosine)
        n_true = sum(
            np.bincount(query_ids, minlength=len(queries))
            for query_ids, _ in exact_pairs
        )
        (query_ids, _), needs_scan = self.search(queries, beam_width, min_cosine)
        n_found = np.where(
            needs_scan, n_true, np.bincount(query_ids, minlength=len(queries))
        )
        return (
            float(np.mean(n_found[n_true > 0] / n_true[n_true > 0]))
            if n_true.any()
            else 1.0
        )

    def audit(
        self, queries: np.ndarray, min_cosine: float, settings: SearchSettings
    ) -> int | None:
        """Return the smallest beam width with enough recall, or ``None`` if a full scan is needed.

        Most real queries have no match and say nothing about recall, so synthetic queries are also
        tested: shard vectors rotated to the similarity threshold, the hardest matches to find.
        """
        rng = np.random.default_rng(0)
        real_queries = rng.choice(queries, settings.audit_queries)
        targets = rng.choice(self.vectors, settings.audit_queries)
        noise = rng.standard_normal(targets.shape)
        noise = normalise_rows(
            noise - (noise * targets).sum(axis=1, keepdims=True) * targets
        )
        cosine = min(min_cosine + 1e-6, 1)
        synthetic_queries = cosine * targets + np.sqrt(1 - cosine**2) * noise
        beam_width = settings.first_beam
        while True:
            recall = min(
                self._recall(sample, beam_width, min_cosine)
                for sample in (real_queries, synthetic_queries)
            )
            if recall >= settings.min_recall:
                return beam_width
            if (beam_width := 2 * beam_width) > len(self.vectors):
                return None


def find_shard_links(
    shards: list[Shard], min_cosine: float, settings: SearchSettings
) -> Iterator[Pairs]:
    """Yield each similar pair within one shard, or between two shards, exactly once.

    Nodes are numbered consecutively across shards. Two shards are searched in both directions, and
    a pair is included if either search finds it.
    """
    offsets = [0, len(shards[0].vectors)][: len(shards)]
    directions = list(zip(shards, offsets, reversed(shards), reversed(offsets)))
    pairs = [np.zeros((0, 2), np.int64)]
    scan_masks = []
    for source, source_offset, target, target_offset in directions:
        needs_scan = np.ones(len(source.vectors), bool)
        if beam_width := target.audit(source.vectors, min_cosine, settings):
            (query_ids, neighbour_ids), needs_scan = target.search(
                source.vectors, beam_width, min_cosine
            )
            pairs.append(
                np.column_stack(
                    [source_offset + query_ids, target_offset + neighbour_ids]
                )
            )
        scan_masks.append(needs_scan)

    is_scanned = np.concatenate(scan_masks)
    left_ids, right_ids = np.unique(np.sort(np.vstack(pairs), axis=1), axis=0).T
    is_new = (left_ids != right_ids) & ~is_scanned[left_ids] & ~is_scanned[right_ids]
    yield left_ids[is_new], right_ids[is_new]
    for (source, source_offset, target, target_offset), needs_scan in zip(
        directions, scan_masks
    ):
        scan_ids = np.flatnonzero(needs_scan)
        for query_ids, neighbour_ids in target.scan(
            source.vectors[scan_ids], min_cosine
        ):
            left_ids = source_offset + scan_ids[query_ids]
            right_ids = target_offset + neighbour_ids
            is_new = ~is_scanned[right_ids] | (left_ids < right_ids)
            yield left_ids[is_new], right_ids[is_new]
