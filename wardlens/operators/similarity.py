"""Similarity metrics within a task: cosine for dense vectors and feature sets, or negated distance.

Each vector type defines how its space is partitioned into cells, along with an upper bound on the
similarity between a vector and any member of a cell. The nearest-neighbour search uses these
bounds to prune cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.overlaps import BitmapIndex
from wardlens.functions.sparse import SparseRows, from_list_array, spans

SimilarityFn = Callable[[pa.ListArray], np.ndarray]
# Maps (queries, minimum similarities) to the (query index, base index, similarity) of each match.
MatchFinder = Callable[
    [pa.ListArray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]
# Maps points to a cheap proxy for their distance to each base row, plus a function that converts a
# per-point maximum distance into the corresponding upper bound on that proxy.
CandidateFilter = Callable[
    [np.ndarray], tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]
]

KMEANS_MAX_ITER = 8
# Features in at least this fraction of a tile's sets are cheaper to match by dense matrix product.
COMMON_FEATURE_SHARE = 0.03
# Maximum size of a tile's bitmap index, which uses one bit per (set, feature) pair.
MAX_SET_BITS = 1 << 30
# Above this fraction of candidate pairs, brute force is cheaper than extracting the candidates.
MAX_CANDIDATE_SHARE = 0.125
# Number of quantised coordinates compared per chunk, sized to fit in the CPU cache.
GRID_BUFFER_SIZE = 200_000
_TOLERANCE = 1e-12


class _PairwiseSpace:
    """Base class for brute-force search over the all-pairs similarities from ``comparer``."""

    @classmethod
    def finder(cls, base: pa.ListArray, k: int, tolerance: float) -> MatchFinder:
        """Build a brute-force top-k search over ``base``.

        Matches include at least the pairs that reach both the query's minimum similarity and its
        k-th highest similarity, within ``tolerance``.
        """
        similarity_fn = cls.comparer(base)

        def find_matches(
            queries: pa.ListArray, min_sims: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            similarities = similarity_fn(queries)
            mask = similarities >= min_sims[:, None] - tolerance
            if np.count_nonzero(mask) > 4 * k * len(min_sims):
                mask &= (
                    similarities
                    >= np.partition(similarities, -k, axis=1)[:, [-k]] - tolerance
                )
            rows, columns = np.divmod(np.flatnonzero(mask), len(base))
            return rows, columns, similarities[rows, columns]

        return find_matches

    @staticmethod
    def comparer(base: pa.ListArray) -> SimilarityFn:
        raise NotImplementedError


@dataclass(frozen=True)
class _CentroidSpace:
    """Base class that assigns each dense vector to the cell of its highest-affinity centroid."""

    centroids: np.ndarray

    @property
    def n_cells(self) -> int:
        return len(self.centroids)

    def cells_by_nearness(self) -> list[int]:
        """Order cells by locality, recursively bisecting along the first principal component."""

        def order_cells(cells: np.ndarray) -> list[int]:
            if len(cells) <= 2:
                return cells.tolist()
            centred = self.centroids[cells] - self.centroids[cells].mean(axis=0)
            principal_axis = np.linalg.svd(centred, full_matrices=False).Vh[0]
            lower, upper = np.array_split(
                cells[np.argsort(centred @ principal_axis)], 2
            )
            return order_cells(lower) + order_cells(upper)

        return order_cells(np.arange(self.n_cells))

    def home(self, vectors: pa.ListArray) -> np.ndarray:
        return self.affinity(vectors).argmax(axis=1)

    def affinity(self, vectors: pa.ListArray) -> np.ndarray:
        raise NotImplementedError


class CosineSpace(_CentroidSpace, _PairwiseSpace):
    """Cosine similarity over dense vectors. Cell radii are angles in radians."""

    @classmethod
    def fit(cls, sample_df: DataFrame, n_cells: int) -> Self:
        vectors_df = sample_df.select(array_to_vector(F.col("vector")).alias("raw"))
        normalised_df = Normalizer(inputCol="raw", outputCol="features").transform(
            vectors_df
        )
        return cls(_normalise_rows(_fit_centroids(normalised_df, n_cells)))

    def radius(self, vectors: pa.ListArray) -> np.ndarray:
        return np.arccos(np.clip(self.affinity(vectors).max(axis=1), -1, 1))

    def affinity(self, vectors: pa.ListArray) -> np.ndarray:
        return _normalise_rows(from_list_array(vectors)) @ self.centroids.T

    def bounds(self, vectors: pa.ListArray, radii: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's similarity to the members of each cell.

        Members lie within the cell's radius, and beyond the hyperplane bisecting its centroid and
        the vector's assigned centroid. The tighter of these two bounds is used.
        """
        affinity = self.affinity(vectors)
        cells = affinity.argmax(axis=1)
        sq_norms = (self.centroids**2).sum(axis=1)
        sq_dists = (
            sq_norms[cells, None]
            + sq_norms
            - 2 * self.centroids[cells] @ self.centroids.T
        )
        sine_squared = (affinity.max(axis=1, keepdims=True) - affinity) ** 2 / (
            sq_dists + 1e-12
        )
        min_angles = np.maximum(np.arccos(np.clip(affinity, -1, 1)) - radii, 0)
        return np.minimum(np.sqrt(1 - np.minimum(sine_squared, 1)), np.cos(min_angles))

    @staticmethod
    def comparer(base: pa.ListArray) -> SimilarityFn:
        normalised_base = _normalise_rows(from_list_array(base)).T
        return (
            lambda queries: _normalise_rows(from_list_array(queries)) @ normalised_base
        )


class EuclideanSpace(_CentroidSpace):
    """Similarity defined as the negated Minkowski distance of order ``ORDER``."""

    ORDER, DUAL_ORDER = 2, 2

    @classmethod
    def fit(cls, sample_df: DataFrame, n_cells: int) -> Self:
        vectors_df = sample_df.select(
            array_to_vector(F.col("vector")).alias("features")
        )
        return cls(_fit_centroids(vectors_df, n_cells))

    def affinity(self, vectors: pa.ListArray) -> np.ndarray:
        return (
            from_list_array(vectors) @ self.centroids.T
            - (self.centroids**2).sum(axis=1) / 2
        )

    def radius(self, vectors: pa.ListArray) -> np.ndarray:
        offsets = from_list_array(vectors) - self.centroids[self.home(vectors)]
        return np.linalg.norm(offsets, self.ORDER, axis=1)

    def bounds(self, vectors: pa.ListArray, radii: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's similarity to the members of each cell.

        Members lie within the cell's radius, and beyond the hyperplane bisecting its centroid and
        the vector's assigned centroid. The tighter of these two bounds is used.
        """
        affinity = self.affinity(vectors)
        cells, inverse = np.unique(affinity.argmax(axis=1), return_inverse=True)
        normals = (self.centroids - self.centroids[cell] for cell in cells)
        norms = np.array(
            [np.linalg.norm(normal, self.DUAL_ORDER, axis=1) for normal in normals]
        )
        margin = (
            affinity.max(axis=1, keepdims=True)
            - affinity
            - _TOLERANCE * np.abs(affinity)
        )
        diffs = map(np.subtract.outer, from_list_array(vectors).T, self.centroids.T)
        radius_bound = (1 - _TOLERANCE) * self._norms(diffs, affinity.shape) - radii
        return -np.maximum(margin / (norms[inverse] + _TOLERANCE), radius_bound)

    @classmethod
    def finder(cls, base: pa.ListArray, k: int, tolerance: float) -> MatchFinder:
        """Build a top-k search over ``base`` that prunes pairs by a lower bound on their distance.

        Matches include at least the pairs that reach both the query's minimum similarity and its
        k-th highest similarity, within ``tolerance``. Exact distances are computed only for pairs
        that the bound cannot rule out.
        """
        base_coords = from_list_array(base).T.copy()
        prefilter = cls._screen(base_coords)

        def find_matches(
            queries: pa.ListArray, min_sims: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            def compute_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
                diffs = (x[rows] - y[columns] for x, y in zip(points.T, base_coords))
                return cls._norms(diffs, columns.shape)

            points = from_list_array(queries)
            proxy_dists, get_cutoff = prefilter(points)
            pruned = proxy_dists > get_cutoff(tolerance - min_sims)[:, None]
            if pruned.size - np.count_nonzero(pruned) > 4 * k * len(points):
                top_k = np.argpartition(proxy_dists, k - 1, axis=1)[:, :k].copy()
                max_dist = compute_distances(
                    np.arange(len(points))[:, None], top_k
                ).max(axis=1)
                pruned |= proxy_dists > get_cutoff(max_dist + tolerance)[:, None]
            rows, columns = np.divmod(np.flatnonzero(~pruned), len(base))
            return rows, columns, -compute_distances(rows, columns)

        return find_matches

    @staticmethod
    def _screen(base_coords: np.ndarray) -> CandidateFilter:
        """Build a prefilter from matrix-product squared distances, less the max rounding error."""
        safety_factor = 1 - 8 * (len(base_coords) + 2) * np.finfo(float).eps
        weights = np.vstack(
            [-2 * base_coords, safety_factor * np.square(base_coords).sum(axis=0)]
        )

        def prefilter(points: np.ndarray) -> tuple[np.ndarray, Callable]:
            sq_norms = safety_factor * np.square(points).sum(axis=1)
            proxy_dists = np.column_stack([points, np.ones(len(points))]) @ weights
            return (
                proxy_dists,
                lambda max_dist: np.square(max_dist) / safety_factor - sq_norms,
            )

        return prefilter

    @classmethod
    def _norms(cls, diffs: Iterable[np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        """Compute norms from per-dimension differences.

        A matrix product would lose precision for nearby points.
        """
        totals = np.zeros(shape)
        for diff in diffs:
            totals += (
                np.abs(diff, out=diff) if cls.ORDER == 1 else np.square(diff, out=diff)
            )
        return totals ** (1 / cls.ORDER)


class ManhattanSpace(EuclideanSpace):
    ORDER, DUAL_ORDER = 1, np.inf

    @staticmethod
    def _screen(base_coords: np.ndarray) -> CandidateFilter:
        """Build a prefilter from distances on a 16-bit integer grid covering most base rows.

        Clipping points to the grid never increases their distance, and rounding adds at most one
        step per dimension.
        """
        n_dims = len(base_coords)
        max_uint = np.iinfo(np.uint16).max
        centre = np.median(base_coords, axis=1)
        max_level = max(max_uint // (2 * n_dims + 4), 1)
        step = (
            1.5 * np.quantile(np.abs(base_coords.T - centre), 0.999) / max_level or 1.0
        )

        def quantise(points: np.ndarray) -> np.ndarray:
            return np.int16(
                np.rint(np.clip((points - centre) / step, -max_level, max_level))
            )

        size = max(1, GRID_BUFFER_SIZE // n_dims)
        base = quantise(base_coords.T)
        chunks = {
            start: base[start : start + size].T.copy()
            for start in range(0, len(base), size)
        }

        def prefilter(points: np.ndarray) -> tuple[np.ndarray, Callable]:
            quantised = quantise(points)
            dists = np.empty((len(points), len(base)), np.uint16)
            for start, chunk in chunks.items():
                diffs = np.empty_like(chunk)
                for point, totals in zip(
                    quantised[:, :, None], dists[:, start : start + size]
                ):
                    np.abs(np.subtract(chunk, point, out=diffs), out=diffs)
                    np.add.reduce(diffs.view(np.uint16), axis=0, out=totals)
            return dists, lambda max_dist: np.uint16(
                np.clip(max_dist / step + n_dims + 1, 0, max_uint)
            )

        return prefilter


@dataclass(frozen=True)
class SetSizeSpace(_PairwiseSpace):
    """Non-empty feature id sets, bucketed by size; cell ``i`` starts at size ``smallest[i]``."""

    smallest: np.ndarray

    @classmethod
    def fit(cls, sample_df: DataFrame, n_cells: int) -> Self:
        probs = [cell / n_cells for cell in range(1, n_cells)]
        sizes = sample_df.select(F.size("vector").alias("size")).approxQuantile(
            "size", probs, 1e-3
        )
        return cls(np.union1d([1], sizes))

    @property
    def n_cells(self) -> int:
        return len(self.smallest)

    def cells_by_nearness(self) -> list[int]:
        return list(range(self.n_cells))

    def home(self, vectors: pa.ListArray) -> np.ndarray:
        return (
            np.searchsorted(self.smallest, vectors.value_lengths().to_numpy(), "right")
            - 1
        )

    def radius(self, vectors: pa.ListArray) -> np.ndarray:
        """Return each set's size minus the minimum size of its cell."""
        return vectors.value_lengths().to_numpy() - self.smallest[self.home(vectors)]

    def affinity(self, vectors: pa.ListArray) -> np.ndarray:
        return self.bounds(vectors, np.zeros(self.n_cells))

    def bounds(self, vectors: pa.ListArray, radii: np.ndarray) -> np.ndarray:
        """Return per-cell similarity upper bounds, as overlap is at most the smaller set's size."""
        size = vectors.value_lengths().to_numpy()[:, None]
        closest_size = np.clip(size, self.smallest, self.smallest + radii)
        return np.sqrt(np.minimum(size, closest_size) / np.maximum(size, closest_size))

    @classmethod
    def finder(cls, base: pa.ListArray, k: int, tolerance: float) -> MatchFinder:
        """Build a top-k search over ``base`` backed by a bitmap index.

        Matches include at least the pairs that reach both the query's minimum similarity and its
        k-th highest similarity, within ``tolerance``.

        Overlaps are counted 64 pairs at a time. Similarities are computed only for pairs with
        enough overlap, which are few because the sets in a cell have similar sizes.
        """
        get_fallback = cache(partial(super().finder, base, k, tolerance))
        sizes = _get_set_sizes(base)
        if len(base.flatten().unique()) * len(base) > MAX_SET_BITS:
            return get_fallback()
        index = BitmapIndex.of(base)
        scale = 1 / np.sqrt(sizes)
        min_scale, max_scale = scale.min(), scale.max()

        def find_matches(
            queries: pa.ListArray, min_sims: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            def get_candidates(cutoffs: np.ndarray) -> np.ndarray:
                return overlaps.at_least(
                    np.ceil((cutoffs - tolerance - _TOLERANCE) * norms / max_scale)
                )

            overlaps = index.overlaps(queries)
            norms = np.sqrt(_get_set_sizes(queries))
            candidates = get_candidates(min_sims)
            if np.bitwise_count(candidates).sum() > 4 * k * len(queries):
                candidates &= get_candidates(
                    overlaps.kth_largest(k) * min_scale / norms
                )
            if np.bitwise_count(candidates).sum() > MAX_CANDIDATE_SHARE * len(
                queries
            ) * len(base):
                return get_fallback()(queries, min_sims)
            rows, columns, counts = overlaps.pick(candidates)
            similarities = counts * scale[columns] / norms[rows]
            mask = similarities >= min_sims[rows] - tolerance
            return rows[mask], columns[mask], similarities[mask]

        return find_matches

    @staticmethod
    def comparer(base: pa.ListArray) -> SimilarityFn:
        """Build a function that computes the cosine similarity of queries to every base set.

        Common features are matched with a matrix product, rare ones with an inverted index.
        """
        sets = SparseRows.from_arrow(base)
        features, counts = np.unique(sets.columns, return_counts=True)
        common_ids = features[counts >= COMMON_FEATURE_SHARE * len(sets)]
        indicators, postings, rare_ids = _split_by_frequency(sets, common_ids)
        sort_order = np.argsort(rare_ids)
        postings, rare_ids = postings[sort_order], rare_ids[sort_order]
        scale = 1 / np.sqrt(sets.sizes)

        def compute_similarity(queries: pa.ListArray) -> np.ndarray:
            query_sets = SparseRows.from_arrow(queries)
            query_indicators, query_rows, lookup_ids = _split_by_frequency(
                query_sets, common_ids
            )
            overlaps = query_indicators @ indicators.T
            starts = np.searchsorted(rare_ids, lookup_ids)
            stops = np.searchsorted(rare_ids, lookup_ids, "right")
            matches = (
                np.repeat(query_rows * len(sets), stops - starts)
                + postings[spans(starts, stops)]
            )
            np.add.at(overlaps.reshape(-1), matches, np.float32(1))
            similarity = overlaps * scale
            similarity /= np.sqrt(query_sets.sizes)[:, None]
            return similarity

        return compute_similarity


Space = CosineSpace | EuclideanSpace | SetSizeSpace
METRICS = {
    "cosine": CosineSpace,
    "euclidean": EuclideanSpace,
    "manhattan": ManhattanSpace,
}


def get_dense_space(metric: str) -> type[Space]:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric}; choose from {list(METRICS)}")
    return METRICS[metric]


def _fit_centroids(vectors_df: DataFrame, count: int) -> np.ndarray:
    model = KMeans(k=count, initMode="random", maxIter=KMEANS_MAX_ITER, seed=0).fit(
        vectors_df
    )
    return np.array(model.clusterCenters())


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length. An all-zero row stays zero, so its similarities are 0."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _get_set_sizes(sets: pa.ListArray) -> np.ndarray:
    return sets.value_lengths().to_numpy()


def _split_by_frequency(
    sets: SparseRows, common_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a 0/1 matrix for ``common_ids``, and the rows and feature ids of all other entries."""
    rows = sets.entry_rows
    is_common = np.isin(sets.columns, common_ids)
    indicators = np.zeros((len(sets), len(common_ids)), np.float32)
    indicators[
        rows[is_common], np.searchsorted(common_ids, sets.columns[is_common])
    ] = 1
    return indicators, rows[~is_common], sets.columns[~is_common]
