"""Latent Dirichlet allocation (LDA) with online variational Bayes (Hoffman et al. 2010).

In each step Spark samples a batch of rows, tasks compute expected topic counts for their entries,
and the counts are summed by feature. Priors, learning rates and random draws match ``pyspark.ml``'s
LDA, so the same seed gives the same topics. Spark ML spends most of its time inferring mixtures one
row at a time. Here each task infers hundreds at once and deduplicates repeatedly sampled rows.
"""

from __future__ import annotations

import math
import struct
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dirichlet import exp_digamma, infer_mixtures
from wardlens.functions.sparse import SparseRows
from wardlens.learn.base import per_row
from wardlens.operators.matrix import Matrix
from wardlens.session import ship_package
from wardlens.storage import materialize

LEARNING_OFFSET = 1.0
LEARNING_DECAY = 0.51
INIT_GAMMA_SHAPE = 100.0
# Spark ML's topic models infer mixtures with this seed, regardless of the training seed.
SCORING_SEED = 1_421_925_485
# Approximate number of entries a task processes at a time. Does not affect the result.
HELD_ENTRIES = 4_000_000
# Large partitions are split across several tasks so that stragglers don't leave cores idle.
MAX_TASKS_PER_PARTITION = 4


@dataclass(frozen=True, eq=False)
class Topics:
    """Dirichlet ``counts`` by feature and topic, and the initial mixture (``start``) for all rows."""

    counts: np.ndarray
    start: np.ndarray

    def shares(self, matrix: Matrix) -> Column:
        """Return each row's topic distribution. Rows with no entries get all zeros."""
        affinities = _compute_affinities(self.counts)
        initial_mixture = self.start

        def infer(rows: SparseRows) -> np.ndarray:
            mixtures = infer_mixtures(rows, affinities, initial_mixture)
            return (
                mixtures
                / mixtures.sum(axis=1, keepdims=True)
                * (rows.sizes > 0)[:, None]
            )

        # There are no nulls to remove; array_compact only marks the elements as non-nullable.
        return F.array_compact(per_row(matrix, infer))


def fit_topics(matrix: Matrix, n_topics: int, n_steps: int, seed: int) -> Topics | None:
    """Fit topics on the rows that have entries, or return None if there are none.

    Batches are the size of the training set and are sampled with replacement within each partition.
    """
    spark = matrix.spark
    ship_package(spark)
    id_cols = F.spark_partition_id().alias(
        "part"
    ), F.monotonically_increasing_id().alias("row")
    train_df = materialize(
        matrix.where("size(feature_ids) > 0").rows.select(*id_cols, *matrix.inputs)
    )
    n_entries = train_df.selectExpr("sum(size(feature_ids))").first()[0]
    if not n_entries:
        return None
    n_partitions = train_df.rdd.getNumPartitions()
    n_slices = min(
        math.ceil(n_entries / n_partitions / HELD_ENTRIES), MAX_TASKS_PER_PARTITION
    )
    counts = _init_topic_counts(spark, matrix.width, n_topics, seed)
    n_updates = 0
    # Topic initialization consumed the first seed. Each step uses two, or one if its batch is empty.
    rng = spark._jvm.java.util.Random(seed)
    seeds = deque([rng.nextLong() for _ in range(2 * n_steps + 1)][1:])
    for _ in range(n_steps):
        batch_df = train_df.sample(True, 1.0, seeds.popleft())
        slices = (
            batch_df.where(f"row % {n_slices} = {index}") for index in range(n_slices)
        )
        initial_mixtures = _init_topic_mixtures(spark, n_partitions, n_topics, seeds[0])
        batch_counts = _compute_topic_counts(
            reduce(DataFrame.union, slices), matrix.inputs, counts, initial_mixtures
        )
        if not batch_counts.any():
            continue
        seeds.popleft()
        n_updates += 1
        learning_rate = (LEARNING_OFFSET + n_updates) ** -LEARNING_DECAY
        counts = (1 - learning_rate) * counts + learning_rate * (
            batch_counts + 1 / n_topics
        )
    return Topics(counts, _init_topic_mixtures(spark, 1, n_topics, SCORING_SEED)[0])


def _compute_topic_counts(
    batch_df: DataFrame,
    input_cols: list[str],
    counts: np.ndarray,
    initial_mixtures: np.ndarray,
) -> np.ndarray:
    """Compute expected counts by feature and topic. Each partition has its own initial mixture."""
    broadcast_params = batch_df.sparkSession.sparkContext.broadcast(
        (_compute_affinities(counts), initial_mixtures)
    )
    topic_cols = [f"topic_{topic}" for topic in range(counts.shape[1])]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        affinities, initial_mixtures = broadcast_params.value
        sums = np.zeros(affinities.shape)
        for batch in _coalesce_batches(batches):
            _, first_indices, repeats = np.unique(
                batch["row"], return_index=True, return_counts=True
            )
            rows = SparseRows.from_arrow(
                *(batch[name].take(first_indices) for name in input_cols)
            )
            infer_mixtures(
                rows,
                affinities,
                initial_mixtures[batch["part"][0].as_py()],
                repeats,
                sums,
            )
        nonzero_ids = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_ids, *sums[nonzero_ids].T], ["feature_id", *topic_cols]
        )

    schema = ", ".join(
        ["feature_id BIGINT", *(f"{name} DOUBLE" for name in topic_cols)]
    )
    partial_counts_df = batch_df.mapInArrow(count_partition, schema)
    try:
        feature_ids, *totals = (
            partial_counts_df.groupBy("feature_id").sum(*topic_cols).toArrow().columns
        )
    finally:
        broadcast_params.destroy()
    batch_counts = np.zeros(counts.shape)
    batch_counts[feature_ids.to_numpy()] = np.column_stack(totals)
    return batch_counts


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``HELD_ENTRIES`` entries."""
    buffer, n_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        n_entries += len(batch["feature_ids"].flatten())
        if n_entries >= HELD_ENTRIES:
            yield pa.concat_batches(buffer)
            buffer, n_entries = [], 0
    if n_entries:
        yield pa.concat_batches(buffer)


def _compute_affinities(counts: np.ndarray) -> np.ndarray:
    """Compute the geometric mean of each feature's probability in each topic."""
    return np.ascontiguousarray(exp_digamma(counts) / exp_digamma(counts.sum(axis=0)))


def _init_topic_counts(
    spark: SparkSession, width: int, n_topics: int, seed: int
) -> np.ndarray:
    """Return the counts of an untrained Spark LDA model. The dummy row only sets the feature count."""
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), width)).alias("features")
    untrained = LDA(k=n_topics, maxIter=0, seed=seed).fit(
        spark.range(0, 1, 1, 1).select(zero_vector)
    )
    return untrained.topicsMatrix().toArray()


def _init_topic_mixtures(
    spark: SparkSession, n_starts: int, n_topics: int, seed: int
) -> np.ndarray:
    """Draw near-uniform initial mixtures from consecutive seeds."""
    distributions = spark._jvm.breeze.stats.distributions
    gamma = distributions.Gamma
    rand_basis = distributions.RandBasis
    mersenne_twister = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    # Pass the seed as two words: Py4J sends small numbers as int, which gives a different sequence.
    seed_words = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    mixtures = []
    for offset in range(n_starts):
        seed_words[0], seed_words[1] = struct.unpack(
            ">2i", ((seed + offset) % 2**64).to_bytes(8)
        )
        sampler = gamma(
            INIT_GAMMA_SHAPE,
            1 / INIT_GAMMA_SHAPE,
            rand_basis(mersenne_twister(seed_words)),
        )
        mixtures.append([sampler.draw() for _ in range(n_topics)])
    return np.array(mixtures)
