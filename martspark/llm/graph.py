"""Build and search a Vamana graph (Subramanya et al., 2019), a robust-pruned directed graph over one shard's vectors.

Searches run in batches so that all operations are vectorized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_EDGE = -1
_SEARCH_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 8


@dataclass(frozen=True)
class GraphConfig:
    """Graph build parameters: maximum out-degree, beam width of the candidate search, and pruning relaxation factor."""

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top ``beam_width`` nodes that greedy search finds for each query, by descending inner product.

    The first ``beam_width`` nodes are the entry points. A search ends once every node in its beam has been expanded.
    """
    batch_starts = range(0, len(queries), _SEARCH_BATCH_SIZE)
    beam_width = min(beam_width, len(vectors))
    return np.concatenate(
        [
            _search_batch(
                vectors, edges, queries[i : i + _SEARCH_BATCH_SIZE], beam_width
            )
            for i in batch_starts
        ]
    )


def build_graph(vectors: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build the adjacency list of each vector, padded with ``NO_EDGE``. The vectors must be in random order.

    Nodes are inserted in batches of increasing size. Each batch searches the current graph for candidate neighbours,
    prunes them to a diverse subset, and adds reverse edges.
    """
    edges = np.full((len(vectors), config.degree), NO_EDGE, np.int32)
    n_inserted = 1
    while n_inserted < len(vectors):
        new_nodes = np.arange(
            n_inserted,
            min(
                n_inserted + min(n_inserted // 4 + 1, 2 * _SEARCH_BATCH_SIZE),
                len(vectors),
            ),
        )
        candidates = beam_search(
            vectors[:n_inserted], edges, vectors[new_nodes], config.build_beam
        )
        edges[new_nodes] = robust_prune(vectors, new_nodes, candidates, config)
        _add_reverse_edges(vectors, edges, new_nodes, config)
        n_inserted += len(new_nodes)
    return edges


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's out-edges from its candidates, in descending order of inner product.

    A candidate is skipped if a selected neighbour is ``alpha`` times closer to it than the node is. Distances are
    measured between normalized vectors because the inner product is not a metric. A strict pass (``alpha = 1``) runs
    first so that a dense cluster cannot fill the slots needed for edges to other clusters.
    """
    all_rows = np.arange(len(nodes))
    scores = (vectors[candidates] @ vectors[nodes, :, None])[:, :, 0]
    order = np.argsort(
        np.where(candidates == NO_EDGE, np.inf, -scores), axis=1, kind="stable"
    )
    candidates = np.take_along_axis(candidates, order, axis=1)
    normalized = vectors[np.column_stack((nodes, candidates))]
    normalized /= np.sqrt(
        np.einsum("ncd,ncd->nc", normalized, normalized) + np.finfo(np.float32).tiny
    )[:, :, None]
    squared_distances = 1 - normalized @ normalized.transpose(0, 2, 1)
    node_distances = squared_distances[:, 0, 1:]
    pairwise_distances = squared_distances[:, 1:, 1:]

    edges = np.full((len(nodes), config.degree), NO_EDGE, np.int32)
    degrees = np.zeros(len(nodes), np.int64)
    is_available = candidates != NO_EDGE
    distance_to_selected = np.full(candidates.shape, np.inf, np.float32)
    for alpha in (1.0, config.alpha):
        while True:
            is_eligible = is_available & (
                alpha * alpha * distance_to_selected > node_distances
            )
            best = is_eligible.argmax(axis=1)
            rows = np.flatnonzero(
                is_eligible[all_rows, best] & (degrees < config.degree)
            )
            if not len(rows):
                break
            best = best[rows]
            edges[rows, degrees[rows]] = candidates[rows, best]
            degrees[rows] += 1
            is_available[rows, best] = False
            distance_to_selected[rows] = np.minimum(
                distance_to_selected[rows], pairwise_distances[rows, best]
            )
    return edges


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, config: GraphConfig
) -> None:
    """Add the new nodes' reverse edges in place, up to ``degree`` per target per round, pruning targets that overflow."""
    sources, slots = np.nonzero(edges[new_nodes] != NO_EDGE)
    targets = edges[new_nodes[sources], slots]
    order = np.argsort(targets, kind="stable")
    sources = new_nodes[sources[order]]
    targets = targets[order]
    rounds, column = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), config.degree
    )
    for current_round in range(rounds.max() + 1):
        nodes, row = np.unique(targets[rounds == current_round], return_inverse=True)
        reverse_edges = np.full(
            (len(nodes), column[rounds == current_round].max() + 1), NO_EDGE, np.int32
        )
        reverse_edges[row, column[rounds == current_round]] = sources[
            rounds == current_round
        ]
        merged = -np.sort(-np.hstack((edges[nodes], reverse_edges)), axis=1)
        edges[nodes] = merged[:, : config.degree]

        overflow_rows = np.flatnonzero(merged[:, config.degree] != NO_EDGE)
        for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
            rows = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
            edges[nodes[rows]] = robust_prune(
                vectors, nodes[rows], merged[rows], config
            )


def _search_batch(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    scores = queries @ vectors[:beam_width].T
    nodes = np.argsort(-scores, axis=1, kind="stable")
    scores = np.take_along_axis(scores, nodes, axis=1)
    is_pending = np.ones(nodes.shape, bool)
    # The extra last column is a sentinel indexed by NO_EDGE (-1).
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, :beam_width] = visited[:, NO_EDGE] = True

    while len(rows := np.flatnonzero(is_pending.any(axis=1))):
        row_index = rows[:, None]
        to_expand = np.argsort(~is_pending[rows], axis=1, kind="stable")[
            :, :_EXPANDED_PER_STEP
        ]
        is_pending[row_index, to_expand] = False
        neighbours = np.sort(
            edges[nodes[row_index, to_expand]].reshape(len(rows), -1), axis=1
        )
        is_new = ~visited[row_index, neighbours]
        is_new[:, 1:] &= neighbours[:, 1:] != neighbours[:, :-1]
        visited[row_index, neighbours] = True

        neighbour_scores = np.where(
            is_new,
            (vectors.take(neighbours, axis=0) @ queries[rows, :, None])[:, :, 0],
            -np.inf,
        )
        merged_scores = np.hstack((scores[rows], neighbour_scores))
        top_indices = np.argsort(-merged_scores, axis=1)[:, :beam_width]
        scores[rows] = np.take_along_axis(merged_scores, top_indices, axis=1)
        nodes[rows] = np.take_along_axis(
            np.hstack((nodes[rows], neighbours)), top_indices, axis=1
        )
        is_pending[rows] = np.take_along_axis(
            np.hstack((is_pending[rows], is_new)), top_indices, axis=1
        )
    return nodes
