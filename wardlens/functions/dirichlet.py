"""Per-row topic mixture inference (the variational LDA E-step) for a batch of sparse rows in a task."""

from __future__ import annotations

import numpy as np

from wardlens.functions.sparse import SparseRows

# A row has converged once the mean absolute change of its parameters is at most this value.
TOLERANCE = 1e-3
# Approximate number of elements in a pool of rows updated together, sized to fit the CPU cache.
POOL_NUMBERS = 262_144
# Rows whose sizes are within this ratio are padded to the same length and share a pool.
SIZE_RATIO = 1.5
# Once no rows are pending, the pool is compacted when its active fraction drops below this value.
MIN_ACTIVE_FRACTION = 0.7
_EPSILON = 1e-100
_DIGAMMA_COEFFICIENTS = (
    1 / 12,
    -691 / 32760,
    1 / 132,
    -1 / 240,
    1 / 252,
    -1 / 120,
    1 / 12,
)


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) for positive x from the asymptotic series at x + 6, matching Spark ML."""
    shifted = x + 6
    inverse = 1 / shifted
    inverse_sq = inverse * inverse
    correction = inverse_sq * _DIGAMMA_COEFFICIENTS[0]
    for coefficient in _DIGAMMA_COEFFICIENTS[1:]:
        correction += coefficient
        correction *= inverse_sq
    correction += 0.5 * inverse
    # Compute 1 / x + ... + 1 / (x + 5) as a single fraction.
    product = x * (x + 5)
    correction += (
        (2 * x + 5)
        * ((3 * product + 20) * product + 24)
        / (((product + 10) * product + 24) * product)
    )
    # Spark ML's digamma is lower by this term (up to 3e-9), which fitting amplifies to about 1e-6.
    tail_inverse_sq = 1 / np.square(np.maximum(x, x - np.floor(x) + 49))
    correction += (1 / 60 - tail_inverse_sq / 126) * tail_inverse_sq * tail_inverse_sq
    return shifted * np.exp(-correction)


def infer_mixtures(
    rows: SparseRows,
    topic_weights: np.ndarray,
    start: np.ndarray,
    row_weights: np.ndarray | None = None,
    sufficient_stats: np.ndarray | None = None,
) -> np.ndarray:
    """Return each row's per-topic Dirichlet parameters, iterating from ``start`` until convergence.

    ``topic_weights`` and ``sufficient_stats`` have shape (n_columns, n_topics). If given, the latter
    is incremented in place by each topic's share of each entry, scaled by ``row_weights``.
    """
    sizes = rows.sizes
    mixtures = np.tile(start, (len(rows), 1))
    non_empty = np.flatnonzero(sizes)
    bucket_ids = np.ceil(np.log(sizes[non_empty] + len(start)) / np.log(SIZE_RATIO))
    for bucket in (
        non_empty[bucket_ids == bucket_id] for bucket_id in np.unique(bucket_ids)
    ):
        positions = np.arange(sizes[bucket].max())
        mask = positions < sizes[bucket, None]
        entries = rows.offsets[bucket, None] + positions * mask
        values = mask if rows.values is None else mask * rows.values[entries]
        columns = rows.columns[entries]
        mixtures[bucket] = _iterate_until_converged(
            columns, values, topic_weights, start
        )
        if sufficient_stats is not None:
            sufficient_stats += _allocate_to_topics(
                columns,
                values * row_weights[bucket, None],
                topic_weights,
                mixtures[bucket],
            )
    return mixtures


def _iterate_until_converged(
    columns: np.ndarray,
    values: np.ndarray,
    topic_weights: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Return the converged mixtures of rows padded to the same length.

    Some rows need a hundred times more iterations than others, so rows are updated in a pool in
    which each converged row is replaced by the next pending one.
    """
    n_rows, n_topics = len(columns), len(start)
    n_started = min(
        n_rows, 1 + POOL_NUMBERS // ((columns.shape[1] + n_topics) * n_topics)
    )
    pool_rows = np.arange(n_started)
    ones = np.ones(n_topics)
    factors = np.ascontiguousarray(topic_weights.take(columns[pool_rows], axis=0).mT)
    current = np.tile(start, (n_started, 1))
    mixtures = np.empty((n_rows, n_topics))
    counts, active = values[pool_rows].astype(float), np.ones(n_started, bool)
    while len(pool_rows):
        previous = current
        mixture_weights = exp_digamma(current)
        scales = (mixture_weights[:, None] @ factors)[:, 0]
        scales += _EPSILON
        np.divide(counts, scales, out=scales)
        current = (
            mixture_weights * (factors @ scales[:, :, None])[:, :, 0] + 1 / n_topics
        )
        changed = np.abs(current - previous) @ ones > TOLERANCE * n_topics
        (converged,) = (active & ~changed).nonzero()
        if not len(converged):
            continue
        mixtures[pool_rows[converged]] = current[converged]
        refill_slots = converged[: n_rows - n_started]
        idle_slots = converged[n_rows - n_started :]
        if len(refill_slots):
            new_rows = np.arange(n_started, n_started + len(refill_slots))
            n_started = n_started + len(refill_slots)
            pool_rows[refill_slots], current[refill_slots], counts[refill_slots] = (
                new_rows,
                start,
                values[new_rows],
            )
            factors[refill_slots] = topic_weights.take(columns[new_rows], axis=0).mT
        active[idle_slots] = False
        if np.count_nonzero(active) < MIN_ACTIVE_FRACTION * len(active):
            pool = (pool_rows, current, factors, counts, active)
            pool_rows, current, factors, counts, active = [
                array[active] for array in pool
            ]
    return mixtures


def _allocate_to_topics(
    columns: np.ndarray,
    values: np.ndarray,
    topic_weights: np.ndarray,
    mixtures: np.ndarray,
) -> np.ndarray:
    """Sum entries by column and topic, splitting each in proportion to topic weight times mixture weight."""
    mixture_weights, columns = exp_digamma(mixtures).T[:, :, None], columns.astype(
        np.intp
    )
    normalizers = np.full(columns.shape, _EPSILON)
    for topic_weight, mixture_weight in zip(topic_weights.T, mixture_weights):
        normalizers += topic_weight.take(columns) * mixture_weight
    scales = values / normalizers
    contributions = (
        (scales * mixture_weight).ravel() for mixture_weight in mixture_weights
    )
    sums = [
        np.bincount(columns.ravel(), contribution, len(topic_weights))
        for contribution in contributions
    ]
    return np.column_stack(sums) * topic_weights
