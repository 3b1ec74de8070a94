"""Flat proximity graph construction and range search over one shard's unit vectors.

Robust pruning and search follow Subramanya et al., "DiskANN" (2019). Both are vectorised.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

KMEANS_STEPS = 6
QUERY_BATCH_SIZE = 128
PAIR_BATCH_SIZE = 4096


def normalise_vectors(vectors: Sequence[np.ndarray]) -> np.ndarray:
    """L2-normalise non-zero vectors into a float64 matrix, rescaling first to avoid overflow."""
    matrix = np.array(list(vectors), np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def centres(
    unit_vectors: np.ndarray, n_clusters: int, dedup_threshold: float
) -> np.ndarray:
    """Compute up to ``n_clusters`` spherical k-means centroids.

    Vectors with cosine similarity of at least ``dedup_threshold`` to an earlier vector are ignored,
    so a cluster of near-duplicates gets one centroid instead of being split across several.
    """
    points = unit_vectors[
        ~np.tril(unit_vectors @ unit_vectors.T >= dedup_threshold, -1).any(axis=1)
    ]
    centroids = points[np.random.default_rng(0).permutation(len(points))[:n_clusters]]
    for _ in range(KMEANS_STEPS):
        assignments = (points @ centroids.T).argmax(axis=1)
        sums = (assignments == np.arange(len(centroids))[:, None]).astype(
            points.dtype
        ) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def build_neighbour_graph(
    unit_vectors: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Return up to ``degree`` neighbour indices for each vector, padded with -1.

    Candidates are the vector's nearest neighbours plus a random sample. Each step selects the nearest
    remaining candidate and prunes those at least ``alpha`` times closer to it than to the vector.
    """
    n_vectors = len(unit_vectors)
    row_idx = np.arange(n_vectors)[:, None]
    sq_distances = np.maximum(2 - 2 * unit_vectors @ unit_vectors.T, 0)
    nearest = np.argpartition(sq_distances, min(3 * degree, n_vectors - 1), axis=1)[
        :, : 3 * degree + 1
    ]
    candidates = np.hstack(
        [
            nearest,
            np.random.default_rng(0).integers(n_vectors, size=(n_vectors, degree)),
        ]
    )
    distances = np.where(
        candidates == row_idx, np.inf, sq_distances[row_idx, candidates]
    )
    neighbours = np.full((n_vectors, degree), -1)
    for slot in range(degree):
        best_idx = distances.argmin(axis=1, keepdims=True)
        selected = candidates[row_idx, best_idx]
        neighbours[:, slot : slot + 1] = np.where(
            distances[row_idx, best_idx] < np.inf, selected, -1
        )
        is_pruned = alpha**2 * sq_distances[selected, candidates] <= distances
        distances[is_pruned | (candidates == selected)] = np.inf
    return neighbours


def range_search(
    queries: np.ndarray,
    unit_vectors: np.ndarray,
    adjacency: np.ndarray,
    entry_points: np.ndarray,
    min_similarity: float,
    beam: int,
) -> np.ndarray:
    """Return a mask of the vectors each query finds with cosine similarity >= ``min_similarity``.

    Query ``i`` runs a beam search from ``entry_points[i]``. The beam width grows by two for each
    match, so the search stops only after exploring well beyond the similarity threshold.
    """
    packed_adjacency = np.packbits(
        np.pad(adjacency, ((0, 0), (0, -len(unit_vectors) % 64))), axis=1
    ).view(np.uint64)
    matches = np.zeros((len(queries), len(unit_vectors)), bool)
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        active = np.arange(start, min(start + QUERY_BATCH_SIZE, len(queries)))
        cosines = np.full((len(active), len(unit_vectors)), -np.inf, np.float32)
        expanded, reached = np.zeros((2, *cosines.shape), bool)
        np.put_along_axis(reached, entry_points[active], True, axis=1)
        while len(active):
            row, node = np.nonzero(reached & (cosines == -np.inf))
            cosines[row, node] = _pairwise_dot_products(
                queries, active[row], unit_vectors, node
            )
            matches[active] = in_range = cosines >= min_similarity
            beam_width = np.minimum(beam + 2 * in_range.sum(axis=1), len(unit_vectors))
            beam_cutoff = np.sort(cosines, axis=1)[np.arange(len(active)), -beam_width]
            frontier = (cosines >= np.maximum(beam_cutoff, -2)[:, None]) & ~expanded
            row, node = np.nonzero(frontier)
            remaining, offsets = np.unique(row, return_index=True)
            neighbour_bits = np.bitwise_or.reduceat(
                packed_adjacency[node], offsets, axis=0
            )
            reached = np.unpackbits(
                neighbour_bits.view(np.uint8), axis=1, count=len(unit_vectors)
            ).view(bool)
            active = active[remaining]
            cosines = cosines[remaining]
            expanded = (expanded | frontier)[remaining]
    return matches


def _pairwise_dot_products(
    a: np.ndarray, a_idx: np.ndarray, b: np.ndarray, b_idx: np.ndarray
) -> np.ndarray:
    products = np.empty(len(a_idx), np.float32)
    for start in range(0, len(a_idx), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "ij,ij->i", a.take(a_idx[batch], 0), b.take(b_idx[batch], 0)
        )
    return products
