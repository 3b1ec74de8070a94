"""Adaptive boosting (Freund and Schapire 1997) and gradient boosting (Friedman 2001).

Trees are grown sequentially, one level per pass over the data. Below the root, a pass scans only
the lower-weight child of each split and derives its sibling's sums by histogram subtraction.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import lru_cache, partial

import numpy as np

from wardlens.learn.base import sigmoid
from wardlens.learn.passes import Block, State, Step, Update
from wardlens.learn.splits import (
    DEFAULT_BINS,
    SUM_BYTES,
    TIE_TOLERANCE,
    SplitCandidates,
    SplitRule,
    Splits,
    Tests,
    add_leaf_histograms,
    build_histogram,
    build_root_histogram,
    quantize_for_exact_sum,
)
from wardlens.learn.trees import LeafRouter, SharedFits, Tree, TreeEnsemble, TreeLearner

Loss = Callable[[np.ndarray, State], np.ndarray]

# Maximum number of histogram bins cached for subtraction, across all fits on a matrix. Levels that
# exceed this budget fall back to a full scan.
KEPT_SUMS = 16_000_000


@dataclass(frozen=True)
class GradientBoosting(TreeLearner):
    """Gradient-boosted trees on log loss, with L2-regularized Newton leaf values.

    Each split considers a random fraction ``feature_share`` of the features. With ``balanced``, each
    row is weighted by the size of the majority class divided by the size of its own class.
    """

    n_trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    l2: float = 1.0
    feature_share: float = 1.0
    balanced: bool = False
    min_leaf_hessian: float = 1.0
    max_bins: int = DEFAULT_BINS

    def add_fits(self, shared: SharedFits) -> Callable[[], TreeEnsemble]:
        key = _GradientBoostingFit.share(self, shared)

        def build_model() -> TreeEnsemble:
            trees, bias = shared.results[key]
            return TreeEnsemble(shared.tests, trees[: self.n_trees], bias)

        return build_model


@dataclass(frozen=True)
class AdaBoost(TreeLearner):
    """A weighted vote of Gini trees, each fitted with previously misclassified rows upweighted.

    Boosting stops early once a tree has zero error or does no better than chance.
    """

    n_trees: int = 100
    depth: int = 2
    learning_rate: float = 0.1
    max_bins: int = DEFAULT_BINS

    def add_fits(self, shared: SharedFits) -> Callable[[], TreeEnsemble]:
        key = _AdaBoostFit.share(self, shared)

        def build_model() -> AdaBoostModel:
            trees, errors = shared.results[key]
            return AdaBoostModel(
                shared.tests, trees[: self.n_trees], errors=errors[: self.n_trees]
            )

        return build_model


@dataclass(frozen=True, eq=False)
class AdaBoostModel(TreeEnsemble):
    """Leaf values are plus or minus the tree's weight. A final zero-error tree has no ``errors`` entry."""

    errors: list[float] = field(default_factory=list)


@dataclass(frozen=True)
class _BoostingStep(Step):
    loss: Loss
    rule: SplitRule
    choice: SplitCandidates
    growing: LeafRouter

    @property
    def n_bytes(self) -> int:
        return SUM_BYTES * self.growing.n_leaves * (len(self.choice.tests) + 1)

    def measure(self, block: Block, margins: State) -> np.ndarray:
        contributions = self.loss(block.labels, margins)
        leaves = self.growing.leaves(block.inputs)
        return build_histogram(
            block.inputs, self.choice, contributions, leaves, self.growing.n_leaves
        )

    def conclude(self, histograms: np.ndarray) -> Splits:
        return self.rule.best(histograms, self.choice)


@dataclass(frozen=True)
class _LeafHistogramStep(Step):
    """Computes histograms over all split tests for the given ``leaves``."""

    loss: Loss
    growing: LeafRouter
    leaves: list[int]
    n_bytes: int

    def measure(self, block: Block, margins: State) -> np.ndarray:
        histograms = np.zeros((len(self.leaves), len(block.inputs.starts)), complex)
        self.add_to(histograms, block, margins)
        return histograms

    def add_to(self, histograms: np.ndarray, block: Block, margins: State) -> None:
        """Accumulate a block in place. Cost scales with its entries in ``leaves``, not histogram size."""
        if not self.growing.tests:
            histograms += build_root_histogram(
                block.inputs, self.loss(block.labels, margins)
            )
            return
        slots = np.full(self.growing.n_leaves, -1)
        slots[self.leaves] = range(len(self.leaves))
        slots = slots.take(self.growing.leaves(block.inputs))
        rows = np.flatnonzero(slots >= 0)
        contributions = self.loss(
            block.labels[rows], np.broadcast_to(margins, slots.shape)[rows]
        )
        add_leaf_histograms(block.inputs, rows, contributions, slots[rows], histograms)

    def conclude(self, histograms: np.ndarray) -> np.ndarray:
        return histograms


class _BoostingFit:
    """Fits one sequence of boosted trees. Per-row state is the margin, summed over completed trees."""

    def __init__(self, learner: AdaBoost | GradientBoosting, shared: SharedFits):
        self.learner = learner
        self.tests = shared.tests
        self.n_trees = 0
        self.trees: list[Tree] = []
        self.growing = Tree()
        self.room = KEPT_SUMS
        self.total_weight = 1.0
        self.sums: dict[int, np.ndarray] = {}
        self.refused: SplitCandidates | None = None
        self.lighter, self.heavier = [0], []

    @classmethod
    def share(
        cls, learner: AdaBoost | GradientBoosting, shared: SharedFits
    ) -> TreeLearner:
        """Register a fit and return its key. Learners differing only in ``n_trees`` use prefixes of one fit."""
        key = replace(learner, n_trees=0)
        fit = shared.fits.setdefault(key, cls(learner, shared))
        fit.n_trees = max(fit.n_trees, learner.n_trees)
        boosting_fits = [
            other for other in shared.fits.values() if isinstance(other, _BoostingFit)
        ]
        for other in boosting_fits:
            other.room = KEPT_SUMS // len(boosting_fits)
        return key

    def step(self, step_index: int) -> _BoostingStep | _LeafHistogramStep | None:
        if len(self.trees) >= self.n_trees:
            return None
        loss, self.rule, self.choice = self.objective(step_index)
        loss = partial(_quantized_loss, loss, self.total_weight)
        router = self.growing.route
        n_bins = len(self.tests) + 1
        if router.n_leaves * n_bins > self.room:
            return _BoostingStep(loss, self.rule, self.choice, router)
        return _LeafHistogramStep(
            loss, router, self.lighter, SUM_BYTES * len(self.lighter) * n_bins
        )

    def apply(self, step_result: Splits | np.ndarray) -> Update | None:
        grow_args = (
            (step_result,)
            if isinstance(step_result, Splits)
            else self.splits_from(step_result)
        )
        level = self.growing.grow(*grow_args)
        weights = self.growing.weights
        if level.tests and self.growing.levels < self.learner.depth:
            siblings = enumerate(level.sources, level.first_leaf)
            sorted_siblings = (
                sorted(pair, key=lambda leaf: weights[leaf]) for pair in siblings
            )
            self.lighter, self.heavier = map(list, zip(*sorted_siblings))
            return None
        tree, self.growing = self.growing, Tree()
        self.sums, self.lighter, self.heavier = {}, [0], []
        self.finish(tree)
        return partial(_add_tree, tree.route, tree.values)

    def splits_from(self, lighter_histograms: np.ndarray) -> tuple[Splits, list[int]]:
        """Derive sibling histograms by subtraction; return the best splits and the leaves searched.

        The lower-indexed leaf of each split still holds its parent's histogram. A leaf that had no
        valid split is not searched again with the same split candidates.
        """
        self.sums.setdefault(0, lighter_histograms[0])
        for lighter, heavier, histogram in zip(
            self.lighter, self.heavier, lighter_histograms
        ):
            parent = self.sums[min(lighter, heavier)]
            self.sums[lighter], self.sums[heavier] = histogram, np.subtract(
                parent, histogram, out=parent
            )
        leaves = sorted(
            self.lighter + self.heavier if self.choice is self.refused else self.sums
        )
        self.refused, bin_indices = self.choice, np.append(
            self.choice.tests, len(self.tests)
        )
        candidate_histograms = np.empty((len(leaves), len(bin_indices)), complex)
        for leaf, histogram in zip(leaves, candidate_histograms):
            self.sums[leaf].take(bin_indices, out=histogram, mode="clip")
        return self.rule.best(candidate_histograms, self.choice), leaves

    def objective(self, step_index: int) -> tuple[Loss, SplitRule, SplitCandidates]:
        raise NotImplementedError

    def finish(self, tree: Tree) -> None:
        """Set the leaf values of a fully grown tree and add it to the ensemble."""
        raise NotImplementedError


class _GradientBoostingFit(_BoostingFit):
    def __init__(self, learner: GradientBoosting, shared: SharedFits):
        super().__init__(learner, shared)
        class_sizes = (max(shared.negatives, 0.5), max(shared.positives, 0.5))
        self.class_weights = tuple(
            max(class_sizes) / size if learner.balanced else 1.0 for size in class_sizes
        )
        self.bias = (
            0.0 if learner.balanced else math.log(class_sizes[1] / class_sizes[0])
        )
        self.total_weight = math.sumprod(class_sizes, self.class_weights)

    def objective(self, step_index: int) -> tuple[Loss, SplitRule, SplitCandidates]:
        learner = self.learner
        # A row's Hessian is at most a quarter of its weight, so rarer features can't reach min_leaf_hessian.
        min_rows = 4 * learner.min_leaf_hessian / max(self.class_weights)
        seed = step_index if learner.feature_share < 1 else 0
        return (
            partial(_log_loss, self.bias, self.class_weights),
            SplitRule(max(learner.min_leaf_hessian, TIE_TOLERANCE), learner.l2),
            _sample_split_candidates(self.tests, min_rows, learner.feature_share, seed),
        )

    def finish(self, tree: Tree) -> None:
        newton_steps = np.array(tree.pulls) / (
            np.array(tree.weights) + max(self.learner.l2, TIE_TOLERANCE)
        )
        tree.values = (self.learner.learning_rate * newton_steps).tolist()
        self.trees.append(tree)

    def result(self) -> tuple[list[Tree], float]:
        return self.trees, self.bias


class _AdaBoostFit(_BoostingFit):
    """Derives sample weights from the margins, normalized to sum to 1, instead of storing them."""

    def __init__(self, learner: AdaBoost, shared: SharedFits):
        super().__init__(learner, shared)
        self.log_total = math.log(max(shared.negatives + shared.positives, 1))
        self.errors: list[float] = []

    def objective(self, step_index: int) -> tuple[Loss, SplitRule, SplitCandidates]:
        rule = SplitRule(min_weight=TIE_TOLERANCE, needs_gain=False)
        return (
            partial(_exponential_loss, self.log_total),
            rule,
            _sample_split_candidates(self.tests, 1, 1.0, 0),
        )

    def finish(self, tree: Tree) -> None:
        votes = np.where(np.array(tree.pulls) > TIE_TOLERANCE, 1.0, -1.0)
        total_weight = math.fsum(tree.weights)
        error = math.fsum(tree.weights - votes * tree.pulls) / 2 / total_weight
        if TIE_TOLERANCE < error < 0.5 - TIE_TOLERANCE:
            tree_weight = self.learner.learning_rate * math.log((1 - error) / error)
            normalizer = error * math.exp(tree_weight / 2) + (1 - error) * math.exp(
                -tree_weight / 2
            )
            self.log_total += math.log(total_weight * normalizer)
            self.errors.append(error)
        else:
            dominant_weight = 1 + sum(
                abs(previous_tree.values[0]) for previous_tree in self.trees
            )
            tree_weight = dominant_weight if error <= TIE_TOLERANCE else 0.0
            self.n_trees = 0
        tree.values = (tree_weight * votes).tolist()
        if tree_weight:
            self.trees.append(tree)

    def result(self) -> tuple[list[Tree], list[float]]:
        return self.trees, self.errors


@lru_cache(maxsize=32)
def _sample_split_candidates(
    tests: Tests, min_rows: float, share: float, seed: int
) -> SplitCandidates:
    """Return the split tests for a random fraction of the features. Cached so that fits with the
    same arguments share one object, letting a task gather its entries once for all of them.
    """
    columns = tests.supported_columns(min_rows)
    sampled_columns = np.random.default_rng(seed).permutation(columns)[
        : math.ceil(share * len(columns))
    ]
    return tests.on_columns(np.sort(sampled_columns))


def _quantized_loss(
    loss: Loss, total: float, labels: np.ndarray, margins: State
) -> np.ndarray:
    return quantize_for_exact_sum(loss(labels, margins), total)


def _log_loss(
    bias: float, class_weights: tuple[float, float], labels: np.ndarray, margins: State
) -> np.ndarray:
    predicted = sigmoid(bias + margins)
    weights = np.take(class_weights, labels)
    return weights * (labels - predicted) + 1j * (weights * predicted * (1 - predicted))


def _exponential_loss(
    log_total: float, labels: np.ndarray, margins: State
) -> np.ndarray:
    signs = 2.0 * labels - 1
    return np.exp(-signs * margins / 2 - log_total) * (signs + 1j)


def _add_tree(
    route: LeafRouter, values: list[float], block: Block, margins: State
) -> np.ndarray:
    return margins + np.array(values)[route.leaves(block.inputs)]
