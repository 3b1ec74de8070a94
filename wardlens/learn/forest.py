"""Random forests (Breiman 2001).

Fitting a tree takes hundreds of passes, but only over its own bounded-size bootstrap sample. Rows
are therefore shuffled to the tree groups that sampled them, and each group is fit in one task. If
the samples are too large, trees are fit together in distributed passes, with the same result.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa

from wardlens.functions.sampling import random_key
from wardlens.functions.sparse import SparseRows, spans
from wardlens.learn.base import Learner, Model
from wardlens.learn.passes import ROW_HASH_SEED, Block, State, Step, Update
from wardlens.learn.splits import (
    DEFAULT_BINS,
    SUM_BYTES,
    SplitCandidates,
    Postings,
    SplitRule,
    Splits,
    Tests,
    build_histogram,
)
from wardlens.learn.trees import LeafRouter, SharedFits, Tree, TreeEnsemble, TreeLearner
from wardlens.operators.matrix import Matrix
from wardlens.session import ship_package

# Limits on the expected number of matrix entries in a task, per tree sample and per tree group.
SAMPLE_ENTRIES = 20_000_000
MAX_TREE_GROUP_ENTRIES = 160_000_000


@dataclass(frozen=True)
class RandomForest(TreeLearner):
    """Gini trees fit on bootstrap samples, with class probabilities averaged across trees.

    Each split considers sqrt(n_columns) columns, and tries more until it finds a useful split.
    A leaf holds at least ``min_leaf_rows`` rows. Each tree draws its own sample, the size of the
    training set but capped at ``max_tree_rows``, which bounds the forest's size.
    """

    n_trees: int = 200
    depth: int = 100
    min_leaf_rows: int = 5
    max_tree_rows: int = 200_000
    max_bins: int = DEFAULT_BINS

    @staticmethod
    def fit_together(
        learners: Sequence[TreeLearner], matrix: Matrix, fitted: Mapping[Learner, Model]
    ) -> list[Model]:
        """Fit forests as a separate learner family, so they train concurrently with boosting."""
        return TreeLearner.fit_together(learners, matrix, fitted)

    def add_fits(self, shared: SharedFits) -> Callable[[], TreeEnsemble]:
        rate = min(1, self.max_tree_rows / max(shared.negatives + shared.positives, 1))
        poisson_cdf = np.cumsum(
            [math.exp(-rate) * rate**n / math.factorial(n) for n in range(12)]
        )
        keys = [(self, seed) for seed in range(self.n_trees)]
        fits = [_TreeFit(*key, shared.tests, poisson_cdf) for key in keys]
        n_entries = (
            shared.matrix.rows.selectExpr("sum(size(feature_ids) + 1)").first()[0] or 0
        )
        use_tree_groups = 0 < rate * n_entries <= SAMPLE_ENTRIES
        if not use_tree_groups:
            shared.fits.update(zip(keys, fits))

        def build_ensemble() -> TreeEnsemble:
            if fits and use_tree_groups:
                fitted_trees = _fit_tree_groups(shared.matrix, fits, rate * n_entries)
                shared.results.update(zip(keys, fitted_trees))
            trees = [
                tree for tree in map(shared.results.get, keys) if tree.weights[0] > 0
            ]
            for tree in trees:
                positive_rates = (1 + np.divide(tree.pulls, tree.weights)) / 2
                tree.values = positive_rates / len(trees)
            return TreeEnsemble(shared.tests, trees, sums_log_odds=False)

        return build_ensemble


@dataclass(frozen=True)
class _BootstrapSampler:
    """Poisson bootstrap for one tree. ``chances`` is the CDF of how often a row is sampled."""

    scrambler: int
    chances: np.ndarray

    def copies(self, block: Block) -> np.ndarray:
        return np.searchsorted(self.chances, self._uniform(block))

    def holds(self, block: Block) -> np.ndarray:
        return self._uniform(block) > self.chances[0]

    def contributions(self, block: Block) -> np.ndarray:
        return self.copies(block) * np.take([-1 + 1j, 1 + 1j], block.labels)

    def sample(self, blocks: Sequence[Block]) -> tuple[SparseRows, np.ndarray]:
        """Return the sampled rows of ``blocks``, each once, and their histogram contributions."""
        parts = [_filter_block(block, self.holds(block)) for block in blocks]
        offsets = np.cumsum(
            np.concatenate([[0], *(part.inputs.sizes for part in parts)])
        )
        rows = SparseRows(
            offsets, np.concatenate([part.inputs.columns for part in parts])
        )
        return rows, np.concatenate([self.contributions(part) for part in parts])

    def _uniform(self, block: Block) -> np.ndarray:
        return block.draws * np.uint64(self.scrambler) / 2.0**64


@dataclass(frozen=True)
class _LevelStep(Step):
    bootstrap: _BootstrapSampler
    rule: SplitRule
    choice: SplitCandidates
    is_open: np.ndarray

    @property
    def n_bytes(self) -> int:
        return SUM_BYTES * np.count_nonzero(self.is_open) * (len(self.choice.tests) + 1)

    def measure(self, block: Block, leaves: State) -> np.ndarray:
        """Build a histogram per open leaf. Closed leaves share one extra slot, which is dropped."""
        n_open = np.count_nonzero(self.is_open)
        slots = np.where(self.is_open, np.cumsum(self.is_open) - 1, n_open)
        row_slots = np.broadcast_to(slots.take(leaves), block.labels.shape)
        contributions = self.bootstrap.contributions(block)
        return build_histogram(
            block.inputs, self.choice, contributions, row_slots, n_open + 1
        )[:-1]

    def conclude(self, sums: np.ndarray) -> Splits:
        return self.rule.best(sums, self.choice)


class _TreeFit:
    """Training state for one tree of a forest. The per-row state is the row's leaf index.

    Columns are divided into random subsets (``hands``), and each pass evaluates the next subset
    for all open leaves. A leaf is closed once every subset has failed to split it.
    """

    def __init__(
        self, forest: RandomForest, seed: int, tests: Tests, poisson_cdf: np.ndarray
    ):
        self.forest = forest
        self.seed = seed
        self.tests = tests
        hash_multiplier = int(np.random.default_rng(seed).integers(2**63)) * 2 + 1
        self.bootstrap = _BootstrapSampler(hash_multiplier, poisson_cdf)
        self.rule = SplitRule(forest.min_leaf_rows)
        self.tree = Tree()
        self.is_open = np.ones(1, bool)
        self.depths, self.refusals = np.zeros((2, 1), int)

    @cached_property
    def hands(self) -> list[np.ndarray]:
        columns = np.random.default_rng([self.seed, 1]).permutation(
            self.tests.supported_columns(1)
        )
        return np.array_split(np.int32(columns), max(1, math.isqrt(len(columns))))

    def choice(self, iteration: int) -> SplitCandidates:
        return self.tests.on_columns(
            np.sort(np.int64(self.hands[iteration % len(self.hands)]))
        )

    def step(self, iteration: int) -> _LevelStep | None:
        if not self.is_open.any():
            return None
        return _LevelStep(
            self.bootstrap, self.rule, self.choice(iteration), self.is_open
        )

    def apply(self, step_result: Splits) -> Update | None:
        leaves = np.flatnonzero(self.is_open).tolist()
        level = self.tree.grow(step_result, leaves)
        self.refusals += 1
        self.refusals[level.sources] = 0
        self.depths[level.sources] += 1
        self.refusals = np.append(self.refusals, self.refusals[level.sources])
        self.depths = np.append(self.depths, self.depths[level.sources])
        leaves += range(level.first_leaf, level.n_leaves)
        label_sums = np.array([self.tree.pulls[leaf] for leaf in leaves])
        weights = np.array([self.tree.weights[leaf] for leaf in leaves])
        splittable = np.zeros(level.n_leaves, bool)
        splittable[leaves] = (np.abs(label_sums) < weights) & (
            weights >= 2 * self.forest.min_leaf_rows
        )
        self.is_open = (
            splittable
            & (self.depths < self.forest.depth)
            & (self.refusals < len(self.hands))
        )
        return partial(_update_leaf_assignments, level) if level.tests else None

    def result(self) -> Tree:
        tree = self.tree
        stats = map(np.array, (tree.gains, tree.pulls, tree.weights))
        return Tree(
            np.int32(tree.sources), np.int32(tree.tests), *stats, levels=tree.levels
        )

    def grow(self, blocks: Sequence[Block]) -> Tree:
        """Fit the tree locally from binned blocks, which must include its entire sample."""
        binned_rows, contributions = self.bootstrap.sample(blocks)
        postings = self.tests.postings(binned_rows)
        leaves = np.zeros(len(binned_rows), np.int32)
        subsets = [
            _CandidateEntries(postings, self.choice(i)) for i in range(len(self.hands))
        ]
        totals = np.array([contributions.sum()])
        for iteration in count(1):
            if not self.is_open.any():
                return self.result()
            subset = subsets[iteration % len(subsets)]
            open_leaves = np.flatnonzero(self.is_open)
            slots = subset.open_slots(leaves, self.is_open)
            histogram = np.zeros(
                (len(open_leaves), len(subset.choice.tests) + 1), complex
            )
            flat_indices = slots * histogram.shape[1] + subset.positions
            np.add.at(
                histogram.reshape(-1), flat_indices, contributions.take(subset.rows)
            )
            histogram[:, -1] = totals[open_leaves]
            splits = self.rule.best(histogram, subset.choice)
            if self.apply(splits):
                rows, split_ids = subset.passing(splits, slots, len(open_leaves))
                leaves[rows] = len(totals) + split_ids
                totals[open_leaves[splits.leaves]] -= splits.passing
                totals = np.append(totals, splits.passing)


class _CandidateEntries:
    """Postings for a set of split candidates: each entry's row index and candidate position."""

    def __init__(self, postings: Postings, candidates: SplitCandidates):
        starts = postings.starts[candidates.tests]
        stops = postings.starts[candidates.tests + 1]
        positions = np.arange(len(starts), dtype=np.min_scalar_type(len(starts)))
        self.choice = candidates
        self.rows = postings.rows[spans(starts, stops)]
        self.positions = positions.repeat(stops - starts)

    def open_slots(self, leaves: np.ndarray, is_open: np.ndarray) -> np.ndarray:
        """Permanently drop entries in closed leaves, and return the open-leaf slots of the rest."""
        slots = np.where(is_open, np.cumsum(is_open) - 1, -1).take(
            leaves.take(self.rows)
        )
        open_entries = np.flatnonzero(slots >= 0)
        self.rows, self.positions = self.rows.take(open_entries), self.positions.take(
            open_entries
        )
        return slots.take(open_entries)

    def passing(
        self, splits: Splits, slots: np.ndarray, n_open: int
    ) -> tuple[np.ndarray, ...]:
        """Return the rows that pass their leaf's split, and that split's index in ``splits``."""
        split_by_slot = np.full(n_open, -1)
        split_by_slot[splits.leaves] = range(len(splits.leaves))
        entries = np.flatnonzero((split_by_slot >= 0).take(slots))
        split_ids = split_by_slot[slots[entries]]
        first_bins = np.searchsorted(self.choice.tests, splits.tests)
        bin_offsets = self.positions[entries] - first_bins[split_ids]
        passes = (bin_offsets >= 0) & (
            bin_offsets < self.choice.rungs[first_bins][split_ids]
        )
        return self.rows[entries[passes]], split_ids[passes]


def _fit_tree_groups(
    matrix: Matrix, fits: Sequence[_TreeFit], sample_entries: float
) -> list[Tree]:
    cores = matrix.spark.sparkContext.defaultParallelism
    input_cols = matrix.inputs
    n_groups = min(
        len(fits),
        cores * math.ceil(len(fits) * sample_entries / MAX_TREE_GROUP_ENTRIES / cores),
    )
    groups = [fits[offset::n_groups] for offset in range(n_groups)]
    tests = fits[0].tests

    def sample_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = tests.file(
                SparseRows.from_arrow(*(batch[name] for name in input_cols))
            )
            block = Block(
                rows, np.int8(batch["label"]), batch["draw"].to_numpy().view(np.uint64)
            )
            for group_id, group in enumerate(groups):
                sampled = _filter_block(
                    block, np.any([fit.bootstrap.holds(block) for fit in group], axis=0)
                )
                yield pa.record_batch(
                    {"team": np.int32([group_id]), "rows": [pickle.dumps(sampled)]}
                )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_by_group: dict[int, list[Block]] = {}
        for batch in batches:
            for group_id, payload in zip(batch["team"].to_pylist(), batch["rows"]):
                blocks_by_group.setdefault(group_id, []).append(
                    pickle.loads(payload.as_py())
                )
        for group_id, blocks in blocks_by_group.items():
            for fit in groups[group_id]:
                yield pa.record_batch(
                    {"seed": [fit.seed], "tree": [pickle.dumps(fit.grow(blocks))]}
                )

    ship_package(matrix.spark)
    trees_df = (
        matrix.rows.select(
            random_key(matrix.keys, ROW_HASH_SEED).alias("draw"), "label", *input_cols
        )
        .mapInArrow(sample_by_group, "team INT, rows BINARY")
        .repartitionById(n_groups, "team")
        .mapInArrow(fit_partition, "seed BIGINT, tree BINARY")
    )
    trees_by_seed = dict(trees_df.collect())
    return [pickle.loads(trees_by_seed.pop(fit.seed)) for fit in fits]


def _filter_block(block: Block, wanted: np.ndarray) -> Block:
    indices = np.flatnonzero(wanted)
    return Block(
        block.inputs.take(indices), block.labels[indices], block.draws[indices]
    )


def _update_leaf_assignments(
    level: LeafRouter, block: Block, leaves: State
) -> np.ndarray:
    return level.leaves(block.inputs, leaves).astype(np.min_scalar_type(level.n_leaves))
