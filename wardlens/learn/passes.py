"""Training by iterative aggregation: in each pass, models sum statistics over all rows.

Rows are cached in blocks along with each model's per-row state, and a task processes one block at
a time. A pass broadcasts the models' steps, merges partial sums with ``reduceByKey``, and collects
only the final results, such as a histogram or a gradient. Small aggregates skip the shuffle.

This is the only module that uses RDDs. Training takes hundreds of passes over numpy blocks, and a
DataFrame would repeat query planning and data conversion in every pass.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import functions as F

from wardlens.functions.sampling import random_key
from wardlens.functions.sparse import SparseRows
from wardlens.operators.matrix import Matrix
from wardlens.session import ship_package
from wardlens.storage import materialize

BLOCK_ENTRIES = 1_000_000
BLOCKS_PER_TASK = 64
# If cores would otherwise be idle, split a block's worth of rows across up to this many tasks.
TASKS_PER_BLOCK = 6
MAX_BROADCAST_BLOCKS = 8
# Fits are long-running, so give each its own task, up to this many per core, to limit stragglers.
FIT_TASKS_PER_CORE = 32
SUMS_PER_REDUCER = 64
# Collect partial sums directly to the driver if their combined size cannot exceed this.
COLLECTED_BYTES = 32 << 20
# With few models, reduce larger sums in parallel, in chunks of at least this size.
PIECE_BYTES = 1 << 20
# Pre-aggregate sums up to this size in each task. Larger ones go to the shuffle, which can spill.
HELD_BYTES = 128 << 20
PASSES_PER_CACHE = 25
# Rebuild the cache from the checkpointed blocks at this interval to keep its lineage short.
PASSES_PER_CHECKPOINT = 100
ROW_HASH_SEED = -1

State = np.ndarray | int
# A dense array, or a sparse one as its shape and the flat indices and values of its non-zeros.
Sums = np.ndarray | tuple[tuple[int, ...], np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Block:
    """A batch of training rows: inputs, 0/1 labels, and a 64-bit hash of each row's key."""

    inputs: Any
    labels: np.ndarray
    draws: np.ndarray


Update = Callable[[Block, State], State]


class Step(Protocol):
    """One model's aggregation for one pass, with ``n_bytes`` of statistics. Runs on executors."""

    n_bytes: int

    def measure(self, block: Block, state: State) -> np.ndarray:
        """Compute a block's additive statistics. ``state`` is the per-row state, initially 0."""

    def add_to(self, sums: np.ndarray, block: Block, state: State) -> None:
        """Add another block's statistics to ``sums`` in place."""
        sums += self.measure(block, state)

    def conclude(self, sums: np.ndarray) -> Any:
        """Compute the step's result from the statistics summed over all rows."""


class Fit(Protocol):
    """The training state of one model."""

    def step(self, iteration: int) -> Step | None:
        """Return the step for pass ``iteration``, or None once training is finished."""

    def apply(self, step_result: Any) -> Update | None:
        """Apply a step's result to the model, and return the per-row state update, if any."""

    def result(self) -> Any:
        """Return the fitted result."""


def run_passes(
    matrix: Matrix,
    fits: Sequence[Fit],
    prepare: Callable[[SparseRows], Any] | None = None,
    block_entries: int = BLOCK_ENTRIES,
) -> list:
    """Run all ``fits`` and return their results. ``prepare`` converts a block's rows to inputs.

    Steps see only sums over all rows, so results don't depend on blocks, partitions or cores. A
    pass over one block takes less time than a Spark job takes to start. An input of at most one
    block per fit, and ``MAX_BROADCAST_BLOCKS`` in total, is therefore broadcast, and training is
    parallelised over fits instead of rows.
    """
    ship_package(matrix.spark)
    n_entries = matrix.rows.selectExpr("sum(size(feature_ids) + 1)").first()[0]
    if not n_entries:
        return [fit.result() for fit in fits]
    n_blocks = math.ceil(n_entries / block_entries)
    if n_blocks <= min(len(fits), MAX_BROADCAST_BLOCKS):
        return _fit_broadcast(_build_blocks(matrix, 1, 1, prepare), fits)
    cores = matrix.spark.sparkContext.defaultParallelism
    n_tasks = max(
        min(cores, TASKS_PER_BLOCK * n_blocks), math.ceil(n_blocks / BLOCKS_PER_TASK)
    )
    n_balanced_blocks = n_tasks * math.ceil(n_blocks / n_tasks)
    return _fit_distributed(
        _build_blocks(matrix, n_balanced_blocks, n_tasks, prepare), fits
    )


def _build_blocks(
    matrix: Matrix,
    n_blocks: int,
    n_tasks: int,
    prepare: Callable[[SparseRows], Any] | None,
) -> RDD:
    input_cols = matrix.inputs

    def serialize_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        rows = SparseRows.from_arrow(
            *(table[name].combine_chunks() for name in input_cols)
        )
        labels = np.int8(table["label"])
        row_hashes = table["draw"].to_numpy().view(np.uint64)
        block = Block(prepare(rows) if prepare else rows, labels, row_hashes)
        return pa.table({"block": [pickle.dumps(block)]})

    blocks_df = (
        matrix.rows.select(
            random_key(matrix.keys, ROW_HASH_SEED).alias("draw"), "label", *input_cols
        )
        .withColumn("number", F.pmod("draw", F.lit(n_blocks)).cast("int"))
        .repartitionById(n_tasks, "number")
        .groupBy("number")
        .applyInArrow(serialize_block, "block BINARY")
    )
    return materialize(blocks_df).rdd.map(lambda row: pickle.loads(row.block))


def _fit_broadcast(blocks: RDD, fits: Sequence[Fit]) -> list:
    broadcast_block = blocks.context.broadcast(blocks.collect()[0])

    def run_fit(fit: Fit) -> Any:
        block, state = broadcast_block.value, 0
        for iteration in count(1):
            if not (step := fit.step(iteration)):
                return fit.result()
            if update := fit.apply(step.conclude(step.measure(block, state))):
                state = update(block, state)

    n_tasks = min(len(fits), FIT_TASKS_PER_CORE * blocks.context.defaultParallelism)
    try:
        return blocks.context.parallelize(fits, n_tasks).map(run_fit).collect()
    finally:
        broadcast_block.destroy()


def _fit_distributed(blocks: RDD, fits: Sequence[Fit]) -> list:
    # Keep blocks and states in one RDD. Zipping two RDDs would need three Python workers per task,
    # which transfer blocks in batches of a hundred.
    def with_empty_states() -> RDD:
        return blocks.map(lambda block: (block, {}))

    rows = with_empty_states().persist(StorageLevel.MEMORY_AND_DISK)
    # Pending updates are replayed in each pass until they are applied to the cached states.
    backlog: dict[int, list[Update]] = defaultdict(list)
    history: dict[int, list[Update]] = defaultdict(list)
    try:
        for iteration in count(1):
            steps = {
                i: step for i, fit in enumerate(fits) if (step := fit.step(iteration))
            }
            if not steps:
                return [fit.result() for fit in fits]
            for i, step_result in _run_pass(rows, steps, backlog):
                if update := fits[i].apply(step_result):
                    backlog[i].append(update)
                    history[i].append(update)
            if backlog and iteration % PASSES_PER_CACHE == 0:
                if iteration % PASSES_PER_CHECKPOINT == 0:
                    rows.unpersist()
                    rows, backlog = with_empty_states(), history
                rows = _catch_up(rows, {i: backlog[i][:] for i in steps})
                backlog = defaultdict(list)
    finally:
        rows.unpersist()


def _run_pass(
    rows: RDD, steps: Mapping[int, Step], backlog: Mapping[int, list[Update]]
) -> list[tuple[int, Any]]:
    broadcast_steps = rows.context.broadcast(
        {i: (step, backlog.get(i, [])) for i, step in steps.items()}
    )
    n_tasks = rows.getNumPartitions()
    n_bytes = sum(step.n_bytes for step in steps.values())
    pre_aggregate = n_bytes <= HELD_BYTES
    cores = rows.context.defaultParallelism
    skip_shuffle = pre_aggregate and n_tasks * n_bytes <= COLLECTED_BYTES
    n_chunks = (
        1
        if skip_shuffle or not pre_aggregate
        else max(min(cores, n_bytes // PIECE_BYTES) // len(steps), 1)
    )

    def compute_partial_sums(
        pairs: Iterator[tuple[Block, dict]],
    ) -> Iterator[tuple[int, Sums]]:
        totals: dict[int, np.ndarray] = {}
        for block, states in pairs:
            for i, (step, updates) in broadcast_steps.value.items():
                state = _apply_updates(updates, block, states.get(i, 0))
                if not pre_aggregate:
                    yield i, _compress_sums(step.measure(block, state))
                elif i in totals:
                    step.add_to(totals[i], block, state)
                else:
                    totals[i] = step.measure(block, state)
        for i, total in totals.items():
            yield from enumerate(
                map(_compress_sums, np.array_split(total, n_chunks)), i * n_chunks
            )

    def salt_keys(
        partition_id: int, partial_sums: Iterator[tuple[int, Sums]]
    ) -> Iterator[tuple]:
        return (((i, partition_id % n_salts), sums) for i, sums in partial_sums)

    def finalize_step(pair: tuple[int, Sums]) -> tuple[int, Any]:
        return pair[0], broadcast_steps.value[pair[0]][0].conclude(_dense(pair[1]))

    def concat_chunks(i: int, chunks: dict[int, Sums]) -> np.ndarray:
        return np.concatenate(
            [_dense(chunks.pop(i * n_chunks + j)) for j in range(n_chunks)]
        )

    n_reducers = min(len(steps) * n_chunks, cores)
    n_salts = math.ceil(n_tasks / SUMS_PER_REDUCER)
    sums = rows.mapPartitions(compute_partial_sums)
    try:
        if skip_shuffle:
            return [
                (i, steps[i].conclude(total))
                for i, total in _sum_by_key(sums.collect())
            ]
        if n_salts > 1:
            sums = sums.mapPartitionsWithIndex(salt_keys).reduceByKey(
                _accumulate_sums, n_salts * n_reducers
            )
            sums = sums.map(lambda pair: (pair[0][0], pair[1]))
        sums = sums.reduceByKey(_accumulate_sums, n_reducers)
        if n_chunks == 1:
            return sums.map(finalize_step).collect()
        chunks = sums.mapValues(_dense).mapValues(_compress_sums).collectAsMap()
        return [
            (i, step.conclude(concat_chunks(i, chunks))) for i, step in steps.items()
        ]
    finally:
        broadcast_steps.destroy()


def _compress_sums(sums: np.ndarray) -> Sums:
    """Encode ``sums`` sparsely for transfer if mostly zero, as they are at deep tree levels."""
    indices = np.flatnonzero(sums != 0)
    return (
        (sums.shape, indices, sums.take(indices))
        if 2 * len(indices) < sums.size
        else sums
    )


def _dense(sums: Sums) -> np.ndarray:
    if isinstance(sums, np.ndarray):
        return sums
    shape, indices, values = sums
    dense = np.zeros(shape, values.dtype)
    dense.put(indices, values)
    return dense


def _accumulate_sums(total: Sums, more: Sums) -> np.ndarray:
    """Add ``more`` to ``total`` and return the result. A dense ``total`` is modified in place."""
    total = _dense(total)
    if isinstance(more, np.ndarray):
        return np.add(total, more, out=total)
    _, indices, values = more
    total.put(indices, total.take(indices) + values)
    return total


def _sum_by_key(
    partial_sums: Iterable[tuple[int, Sums]],
) -> Iterable[tuple[int, np.ndarray]]:
    totals: dict[int, np.ndarray] = {}
    for i, sums in partial_sums:
        totals[i] = _accumulate_sums(totals[i], sums) if i in totals else _dense(sums)
    return totals.items()


def _catch_up(rows: RDD, backlog: Mapping[int, list[Update]]) -> RDD:
    """Update the states of the fits in ``backlog``, cache the new RDD and unpersist ``rows``."""
    broadcast_updates = rows.context.broadcast(list(backlog.items()))

    def update_states(pair: tuple[Block, dict]) -> tuple[Block, dict]:
        block, states = pair
        return block, {
            i: _apply_updates(updates, block, states.get(i, 0))
            for i, updates in broadcast_updates.value
        }

    updated_rows = rows.map(update_states).persist(StorageLevel.MEMORY_AND_DISK)
    updated_rows.count()
    rows.unpersist()
    return updated_rows


def _apply_updates(updates: list[Update], block: Block, state: State) -> State:
    for update in updates:
        state = update(block, state)
    return state
