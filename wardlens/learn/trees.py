"""Decision trees and tree ensembles, independent of the training algorithm."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

import numpy as np

from wardlens.functions.sparse import SparseRows, spans
from wardlens.learn.base import Learner, Model, group_by_key, per_row, sigmoid
from wardlens.learn.passes import Fit, run_passes
from wardlens.learn.splits import BUFFER_ENTRIES, TIE_TOLERANCE, Postings, Splits, Tests
from wardlens.operators.labels import count_classes
from wardlens.operators.matrix import Matrix

# Trees with more splits than this are scored by per-row traversal instead of applying every split.
TRAVERSAL_SPLIT_THRESHOLD = 500
MAX_TEST_BITMAP_BITS = 1 << 29
# Number of traversal steps to take before filtering out rows that have reached a leaf.
TRAVERSAL_STRIDE = 8

# Cached per-row sums of leaf values, keyed by a model's bias and the object IDs of its trees.
Totals = dict[tuple, np.ndarray]


@dataclass
class Tree:
    """A decision tree stored as a sequence of splits.

    All rows start in leaf 0, and split ``k`` moves the rows of leaf ``sources[k]`` that pass
    ``tests[k]`` into the new leaf ``k + 1``. ``pulls`` holds each leaf's sum of negative gradients
    or signed weights.

    A forest's finished trees hold arrays instead of lists, which cuts memory use to a fifth.
    """

    sources: list[int] = field(default_factory=list)
    tests: list[int] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    pulls: list[float] = field(default_factory=lambda: [0.0])
    weights: list[float] = field(default_factory=lambda: [0.0])
    values: list[float] = field(default_factory=list)
    levels: int = 0

    @property
    def route(self) -> LeafRouter:
        return LeafRouter(self.sources[:], self.tests[:])

    def grow(self, splits: Splits, leaves: Sequence[int] | None = None) -> LeafRouter:
        """Add a level from the splits for ``leaves`` (default: all) and return that level's router."""
        leaves = range(len(self.pulls)) if leaves is None else leaves
        level = LeafRouter(
            [leaves[index] for index in splits.leaves], splits.tests, len(self.pulls)
        )
        for leaf, total in zip(leaves, splits.totals):
            self.pulls[leaf], self.weights[leaf] = total.real, total.imag
        for source, passing in zip(level.sources, splits.passing):
            self.pulls[source] -= passing.real
            self.weights[source] -= passing.imag
            self.pulls.append(passing.real)
            self.weights.append(passing.imag)
        self.sources += level.sources
        self.tests += level.tests
        self.gains += [gain if gain >= TIE_TOLERANCE else 0.0 for gain in splits.gains]
        self.levels += 1
        return level


@dataclass(frozen=True)
class LeafRouter:
    """The split data a task needs to route rows. The first split creates leaf ``first_leaf``."""

    sources: list[int]
    tests: list[int]
    first_leaf: int = 1

    @property
    def n_leaves(self) -> int:
        return self.first_leaf + len(self.tests)

    def leaves(self, postings: Postings, start: np.ndarray | int = 0) -> np.ndarray:
        """Return each row's final leaf, given the initial leaf assignments in ``start``."""
        leaves = np.zeros(postings.n_rows, np.intp) + start
        for new_leaf, (source, test) in enumerate(
            zip(self.sources, self.tests), self.first_leaf
        ):
            rows = postings.passing(test)
            leaves[rows[leaves[rows] == source]] = new_leaf
        return leaves


def _build_test_bitmaps(postings: Postings) -> np.ndarray:
    """Build one bitmap per test, with a bit set for each row that passes it."""
    bitmaps = np.zeros((len(postings.stops), postings.n_rows // 8 + 1), np.uint8)
    sizes = postings.stops - postings.starts[:-1]
    chunk_starts = np.flatnonzero(np.diff(np.cumsum(sizes) // BUFFER_ENTRIES)) + 1
    for tests in np.split(np.arange(len(bitmaps)), chunk_starts):
        rows = postings.rows[spans(postings.starts[tests], postings.stops[tests])]
        np.add.at(
            bitmaps, (tests.repeat(sizes[tests]), rows >> 3), np.uint8(1 << (rows & 7))
        )
    return bitmaps


def _traverse_tree(tree: Tree, bitmaps: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each row's leaf, using a number of steps proportional to the tree depth.

    Nodes are the ``n_splits`` splits followed by the leaves, which transition to themselves. In the
    transition table, node ``i`` uses index ``2 * i`` if its test fails and ``2 * i + 1`` if it passes.
    """
    sources = np.array(tree.sources, np.intp)
    n_splits = len(tree.tests)
    leaf_nodes = n_splits + np.arange(n_splits + 1)
    first_nodes = leaf_nodes.copy()
    fail_children = n_splits + sources
    np.minimum.at(first_nodes, sources, np.arange(n_splits))
    order = np.argsort(sources, kind="stable")
    same_source = np.flatnonzero(np.diff(sources[order]) == 0)
    fail_children[order[same_source]] = order[same_source + 1]
    transitions = 2 * np.column_stack(
        [np.append(fail_children, leaf_nodes), np.append(first_nodes[1:], leaf_nodes)]
    )
    offsets = np.pad(
        np.array(tree.tests, np.intp) * bitmaps.shape[1], (0, n_splits + 1)
    ).repeat(2)
    active_rows = np.arange(n_rows)
    states = np.zeros(n_rows, np.intp)
    while len(active_rows):
        current = states[active_rows]
        byte = active_rows >> 3
        bit = np.uint8(active_rows & 7)
        for _ in range(TRAVERSAL_STRIDE):
            current = transitions.take(
                current + (bitmaps.take(offsets.take(current) + byte) >> bit & 1)
            )
        states[active_rows] = current
        active_rows = active_rows[current < 2 * n_splits]
    return states // 2 - n_splits


@dataclass(frozen=True, eq=False)
class TreeEnsemble(Model):
    """Scores a row as ``bias`` plus its leaf values, interpreted as log odds or a probability."""

    tests: Tests
    trees: list[Tree]
    bias: float = 0.0
    sums_log_odds: bool = True

    @staticmethod
    def score_together(
        models: Sequence[TreeEnsemble], matrix: Matrix, column: str
    ) -> Matrix:
        models = _strip_training_stats(models)

        def predict(rows: SparseRows) -> np.ndarray:
            postings = {
                tests: tests.index(rows) for tests in {model.tests for model in models}
            }
            cache: Totals = {}
            return np.column_stack(
                [model._predict(postings[model.tests], cache) for model in models]
            )

        return matrix.with_column(column, per_row(matrix, predict))

    def importances(self) -> dict[int, float]:
        """Return each matrix column's fraction of the total split gain, omitting zeros."""
        columns = self.tests.columns[
            [test for tree in self.trees for test in tree.tests]
        ]
        gains = np.bincount(
            columns, [gain for tree in self.trees for gain in tree.gains]
        )
        used_columns = np.flatnonzero(gains)
        return dict(
            zip(used_columns.tolist(), (gains[used_columns] / gains.sum()).tolist())
        )

    def _predict(self, postings: Postings, cache: Totals | None = None) -> np.ndarray:
        """Score the rows, resuming from the longest cached prefix of trees and caching the totals."""
        cache, key = {} if cache is None else cache, (self.bias, *map(id, self.trees))
        cache.setdefault(key[:1], np.full(postings.n_rows, self.bias))
        prefix = max(
            (
                cached_key
                for cached_key in cache
                if cached_key == key[: len(cached_key)]
            ),
            key=len,
        )
        total = cache[key] = cache[prefix].copy()
        remaining_trees = self.trees[len(prefix) - 1 :]
        bitmaps_fit = postings.n_rows * len(self.tests) <= MAX_TEST_BITMAP_BITS
        use_traversal = [
            bitmaps_fit and len(tree.tests) > TRAVERSAL_SPLIT_THRESHOLD
            for tree in remaining_trees
        ]
        bitmaps = _build_test_bitmaps(postings) if any(use_traversal) else None
        for tree, traverse in zip(remaining_trees, use_traversal):
            leaves = (
                _traverse_tree(tree, bitmaps, len(total))
                if traverse
                else tree.route.leaves(postings)
            )
            total += np.asarray(tree.values)[leaves]
        return sigmoid(total) if self.sums_log_odds else np.clip(total, 0, 1)


def _strip_training_stats(models: Sequence[TreeEnsemble]) -> list[TreeEnsemble]:
    """Copy the models without training statistics, which would dominate each task's payload."""
    trees = {id(tree): tree for model in models for tree in model.trees}
    stripped = {
        key: Tree(tree.sources, tree.tests, values=tree.values)
        for key, tree in trees.items()
    }
    return [
        replace(model, trees=[stripped[id(tree)] for tree in model.trees])
        for model in models
    ]


@dataclass
class SharedFits:
    """Tree fits on one matrix, deduplicated across learners that would train identical trees."""

    matrix: Matrix
    tests: Tests
    negatives: int
    positives: int
    fits: dict[Hashable, Fit] = field(default_factory=dict)
    results: dict[Hashable, Any] = field(default_factory=dict)


class TreeLearner(Learner):
    """Base class for tree learners. Learners in the same family share their passes over a matrix.

    Split thresholds for a numeric column are up to ``max_bins`` approximate quantiles per sign.
    """

    max_bins: int

    def add_fits(self, shared: SharedFits) -> Callable[[], TreeEnsemble]:
        """Register this learner's fits and return a function that builds its model once they finish."""
        raise NotImplementedError

    @staticmethod
    def fit_together(
        learners: Sequence[TreeLearner], matrix: Matrix, fitted: Mapping[Learner, Model]
    ) -> list[Model]:
        class_counts, models = count_classes(matrix.rows), {}
        for group in group_by_key(learners, lambda learner: learner.max_bins):
            shared = SharedFits(
                matrix, Tests.of(matrix, group[0].max_bins), *class_counts
            )
            builders = [learner.add_fits(shared) for learner in group]
            if shared.fits:
                results = run_passes(
                    matrix, list(shared.fits.values()), shared.tests.index
                )
                shared.results.update(zip(shared.fits, results))
            models |= {learner: build() for learner, build in zip(group, builders)}
        return [models[learner] for learner in learners]
