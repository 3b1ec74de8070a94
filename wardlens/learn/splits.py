"""Candidate split tests for decision trees and histogram-based split finding.

A *test* checks whether a column's value has a given sign and at least a given magnitude. Zero passes
no test, so the cost on sparse rows is proportional to the number of non-zeros. A binary column has
a single presence test. A numeric column has one *threshold group* (``ladder``) per sign, with a
test at each quantile.

Each row contributes two statistics to a histogram: its negative gradient or signed weight (positive
towards label 1) and its weight. They are packed into the real and imaginary parts of one complex
number, which halves the indexing work.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import functions as F

from wardlens.functions.sparse import SparseRows, spans
from wardlens.operators.matrix import Matrix

DEFAULT_BINS = 64
SUM_BYTES = np.dtype(complex).itemsize
MAX_CACHED_CANDIDATE_SETS = 8
MAX_CACHED_ENTRIES = 8_000_000
# Entries are summed in chunks of roughly this size so the working set stays in the CPU cache.
BUFFER_ENTRIES = 16_384
# Gains and weights that differ by no more than this count as equal.
TIE_TOLERANCE = 1e-12

# Test key layout, from high to low bits: column index, sign bit, 32-bit magnitude.
_SIGN_SHIFT = 32
_COLUMN_SHIFT = 33


@dataclass(frozen=True, eq=False)
class Tests:
    """All split tests of a matrix, encoded as keys sorted by column, sign and magnitude."""

    keys: np.ndarray
    support: np.ndarray

    @classmethod
    def of(cls, matrix: Matrix, max_bins: int = DEFAULT_BINS) -> Tests:
        """Compute the tests by aggregation. ``support`` is the row count of a test's threshold group."""
        binary_df = matrix.entries().where(f"feature_id < {matrix.n_binary}")
        tests_df = (
            binary_df.groupBy("feature_id").count().withColumn("value", F.expr("1F"))
        )
        if not matrix.is_binary:
            quantiles = ", ".join(f"{step / max_bins}D" for step in range(1, max_bins))
            min_threshold = f"float(sign * {np.finfo(np.float32).tiny}D)"
            thresholds = f"array_prepend(percentile_approx(value, array({quantiles})), {min_threshold})"
            tests_df = tests_df.union(
                matrix.rows.selectExpr(
                    "inline(arrays_zip(feature_ids, feature_values))"
                )
                .toDF("feature_id", "value")
                .where(f"feature_id >= {matrix.n_binary} AND value != 0")
                .groupBy("feature_id", F.signum("value").alias("sign"))
                .agg(F.count("*").alias("count"), F.expr(thresholds).alias("ladder"))
                .select("feature_id", "count", F.explode(F.array_distinct("ladder")))
            )
        columns, support, values = (
            column.to_numpy() for column in tests_df.toArrow().columns
        )
        keys = _encode_sort_keys(columns, values)
        order = np.argsort(keys)
        return cls(keys[order], support[order])

    def __len__(self) -> int:
        return len(self.keys)

    @cached_property
    def columns(self) -> np.ndarray:
        return self.keys >> _COLUMN_SHIFT

    @cached_property
    def ladder_ends(self) -> np.ndarray:
        """The exclusive end index of each test's threshold group."""
        group_keys = self.keys >> _SIGN_SHIFT
        return np.searchsorted(group_keys, group_keys, "right")

    @cached_property
    def column_starts(self) -> np.ndarray:
        """Offsets such that column ``c`` has the tests ``column_starts[c]:column_starts[c + 1]``."""
        return np.append(0, np.cumsum(np.bincount(self.columns)))

    def supported_columns(self, min_rows: float) -> np.ndarray:
        columns = self.columns[self.support >= min_rows]
        return columns[np.diff(columns, prepend=-1) > 0]

    def on_columns(self, columns: np.ndarray) -> SplitCandidates:
        """Return all tests on the given columns, which must be in ascending order."""
        tests = spans(*self.column_starts.take([columns, columns + 1], mode="clip"))
        return SplitCandidates(
            np.int32(tests), np.int32(self.ladder_ends[tests] - tests)
        )

    def index(self, rows: SparseRows) -> Postings:
        return self.postings(self.file(rows))

    def file(self, rows: SparseRows) -> SparseRows:
        """Bin each entry by the highest test it passes, dropping entries that pass none."""
        keys = _encode_sort_keys(rows.columns, rows.entry_values)
        bins = np.searchsorted(self.keys, keys, "right") - 1
        has_bin = np.append(self.keys >> _SIGN_SHIFT, -1)[bins] == keys >> _SIGN_SHIFT
        offsets = rows.offsets - np.searchsorted(np.flatnonzero(~has_bin), rows.offsets)
        return SparseRows(offsets, bins[has_bin].astype(np.min_scalar_type(len(self))))

    def postings(self, binned: SparseRows) -> Postings:
        order = np.argsort(binned.columns, kind="stable")
        tests = np.arange(len(self) + 1, dtype=binned.columns.dtype)
        starts = np.searchsorted(binned.columns, tests, sorter=order)
        row_ids = np.arange(len(binned), dtype=np.min_scalar_type(len(binned)))
        rows = np.repeat(row_ids, binned.sizes)[order]
        return Postings(len(binned), rows, starts, starts[self.ladder_ends], binned)


@dataclass(frozen=True, eq=False)
class SplitCandidates:
    """The candidate tests for one pass.

    For each test, ``rungs`` is the number of tests at or above it in its threshold group.
    """

    tests: np.ndarray
    rungs: np.ndarray


@dataclass(frozen=True)
class Postings:
    """Inverted index of a block: the rows that pass test ``t`` are ``rows[starts[t]:stops[t]]``.

    ``filed`` holds the same binned entries in row-major order.
    """

    n_rows: int
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    filed: SparseRows
    _entries: dict = field(default_factory=dict)

    def passing(self, test: int) -> np.ndarray:
        return self.rows[self.starts[test] : self.stops[test]].astype(np.intp)

    def entries(self, candidates: SplitCandidates) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and candidate index of each entry binned under a candidate test."""
        if candidates not in self._entries:
            capacity = min(
                MAX_CACHED_CANDIDATE_SETS, MAX_CACHED_ENTRIES // (len(self.rows) + 1)
            )
            if len(self._entries) >= capacity:
                self._entries.clear()
            starts = self.starts[candidates.tests]
            stops = self.starts[candidates.tests + 1]
            bins = np.repeat(np.arange(len(starts)), stops - starts)
            self._entries[candidates] = (
                self.rows[spans(starts, stops)].astype(np.intp),
                bins,
            )
        return self._entries[candidates]


def build_histogram(
    postings: Postings,
    candidates: SplitCandidates,
    contributions: np.ndarray,
    leaves: np.ndarray,
    n_leaves: int,
) -> np.ndarray:
    """Sum the row contributions by leaf and candidate test, with leaf totals in the last column."""
    rows, bins = postings.entries(candidates)
    width = len(candidates.tests) + 1
    sums = np.zeros(n_leaves * width, complex)
    leaf_offsets = leaves * width
    np.add.at(sums, leaf_offsets[rows] + bins, contributions[rows])
    np.add.at(sums, leaf_offsets + (width - 1), contributions)
    return sums.reshape(n_leaves, width)


def build_root_histogram(postings: Postings, contributions: np.ndarray) -> np.ndarray:
    """Build the histogram over all tests for the root leaf, which contains every row."""
    starts = postings.starts
    sums = np.zeros((1, len(postings.starts)), complex)
    nonempty_bins = np.flatnonzero(np.diff(starts))
    chunk_starts = np.flatnonzero(
        np.diff(starts[nonempty_bins] // BUFFER_ENTRIES, prepend=-1)
    )
    for tests in np.split(nonempty_bins, chunk_starts)[1:]:
        start = starts[tests[0]]
        stop = starts[tests[-1] + 1]
        gathered = contributions.take(postings.rows[start:stop])
        sums[0, tests] = np.add.reduceat(gathered, starts[tests] - start)
    sums[0, -1] = contributions.sum()
    return sums


def add_leaf_histograms(
    postings: Postings,
    rows: np.ndarray,
    contributions: np.ndarray,
    leaves: np.ndarray,
    histograms: np.ndarray,
) -> None:
    """Add the contributions of ``rows`` to their leaves' ``histograms`` over all tests, in place."""
    binned = postings.filed
    width = len(postings.starts)
    sums = histograms.reshape(-1)
    leaf_offsets = leaves * width
    starts = binned.offsets[rows]
    stops = binned.offsets[rows + 1]
    sizes = stops - starts
    chunk_size = 1 + BUFFER_ENTRIES * len(rows) // (1 + sizes.sum())
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        flat_indices = leaf_offsets[chunk].repeat(sizes[chunk])
        flat_indices += binned.columns.take(spans(starts[chunk], stops[chunk]))
        np.add.at(sums, flat_indices, contributions[chunk].repeat(sizes[chunk]))
    np.add.at(sums, leaf_offsets + (width - 1), contributions)


def quantize_for_exact_sum(contributions: np.ndarray, total: float) -> np.ndarray:
    """Round contributions to one ULP of an upper bound on their ``total`` magnitude.

    Their sums are then exact in any order, so histogram subtraction has no rounding error.
    """
    scale = 1 / np.spacing(1.001 * total)
    return (np.rint(contributions.view(float) * scale) / scale).view(complex)


@dataclass(frozen=True)
class Splits:
    """Totals for all leaves, plus the test, gain and passing-row total of each leaf that splits."""

    totals: list[complex]
    leaves: list[int]
    tests: list[int]
    gains: list[float]
    passing: list[complex]


@dataclass(frozen=True)
class SplitRule:
    """Split criterion: the gain is the increase in G^2 / (weight + l2) / 2, summed over both sides.

    With gradients as G and Hessians as weights, this is the Newton gain. With signed weights as G
    and no penalty, it equals the decrease in weight * Gini impurity. If ``needs_gain`` is false, an
    impure leaf is split even at zero gain, which lets the next level find a feature interaction.
    """

    min_weight: float
    l2: float = 0.0
    needs_gain: bool = True

    def best(self, histogram: np.ndarray, candidates: SplitCandidates) -> Splits:
        """Find each leaf's best split. Ties within ``TIE_TOLERANCE`` go to the first test."""
        sums = _accumulate_bins(histogram, candidates.rungs)
        totals = histogram[:, -1]
        n_leaves, width = sums.shape
        flat_indices = np.flatnonzero(sums.imag >= self.min_weight)
        leaves = flat_indices // width
        passing = sums.reshape(-1)[flat_indices]
        failing = totals[leaves] - passing
        scores = self._fit(passing) + self._fit(failing)
        scores[failing.imag < self.min_weight] = -np.inf
        parent_scores = self._fit(totals)
        best_scores = np.full(n_leaves, -np.inf)
        np.maximum.at(best_scores, leaves, scores)
        requires_gain = self.needs_gain | (
            totals.imag - np.abs(totals.real) <= TIE_TOLERANCE
        )
        min_scores = np.maximum(
            best_scores - 2 * TIE_TOLERANCE,
            parent_scores
            + np.where(requires_gain, 2 * TIE_TOLERANCE, -2 * TIE_TOLERANCE),
        )
        tied = np.flatnonzero(scores >= min_scores[leaves])
        selected = tied[np.unique(leaves[tied], return_index=True)[1]]
        gains = (scores[selected] - parent_scores[leaves[selected]]) / 2
        tests = candidates.tests[flat_indices[selected] % width]
        split_arrays = (totals, leaves[selected], tests, gains, passing[selected])
        return Splits(*(array.tolist() for array in split_arrays))

    def _fit(self, sums: np.ndarray) -> np.ndarray:
        return np.square(sums.real) / (np.maximum(sums.imag, self.min_weight) + self.l2)


def _encode_sort_keys(columns: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Pack column, sign and magnitude into one sortable integer.

    The bit pattern of a non-negative float32 already sorts by magnitude.
    """
    values = np.asarray(values, np.float32)
    group_bits = (
        np.int64(columns) << _COLUMN_SHIFT | np.int64(values < 0) << _SIGN_SHIFT
    )
    return group_bits | np.abs(values).view(np.int32)


def _accumulate_bins(histogram: np.ndarray, bin_spans: np.ndarray) -> np.ndarray:
    """Convert per-bin sums into cumulative sums over all rows that pass each test."""
    lower_bins = np.flatnonzero(bin_spans > 1)
    if not len(lower_bins):
        return histogram
    cumulative = np.cumsum(histogram[:, lower_bins[0] :], axis=1)
    offsets = lower_bins - lower_bins[0]
    sums = histogram.copy()
    sums[:, lower_bins] += (
        cumulative[:, offsets + bin_spans[lower_bins] - 1] - cumulative[:, offsets]
    )
    return sums
