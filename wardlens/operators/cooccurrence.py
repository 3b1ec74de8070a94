"""Feature co-occurrence counts: the upper triangle of X^T X, computed in tiles.

A self-join would shuffle every feature pair of every record, so pairs are pre-aggregated within
each task instead. A tile is one *shard* of the records and one *stripe* of the features. Its task
emits one row per feature, holding the co-occurring features and their counts. A tree aggregation
with bounded fan-in then merges the shards' partial counts. Tiling also mitigates skew: a very
common feature is spread over all shards, and a record with very many features over all stripes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.sparse import SparseRows, spans
from wardlens.operators.matrix import Matrix
from wardlens.session import ship_package

SHARD_ENTRIES = 4_000_000
MAX_TILE_PAIRS = 200_000_000
MIN_TILE_PAIRS = 2_000_000
BUFFER_PAIRS = 1_000_000
SORT_CHUNK_ENTRIES = 250_000
SHARDS_PER_MERGE = 64

# Pairs encoded as a << 32 | b, and their counts. If counts is None, each element counts once.
PairCounts = tuple[np.ndarray, np.ndarray | None]
_SECOND_FEATURE_MASK = 2**32 - 1
_PARTIAL_SCHEMA = "a INT, partners BINARY, counts BINARY, shard INT"


def count_feature_pairs(matrix: Matrix, threshold: int) -> DataFrame:
    """Return feature id pairs a < b that co-occur in more than ``threshold`` rows, with count n.

    A pair is no more frequent than either of its features, so pruning features at or below the
    threshold from the matrix beforehand saves work without changing the result.
    """
    ship_package(matrix.spark)
    rows = matrix.where("size(feature_ids) > 1").materialized().rows
    (n_shards, n_stripes), buffer_size = _plan_tiles(rows), BUFFER_PAIRS

    def count_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tile := list(batches):
            records = SparseRows.from_arrow(pa.concat_batches(tile)["feature_ids"])
            in_stripe = records.columns % n_stripes == tile[0]["stripe"][0].as_py()
            for pairs, counts in _merge_pair_counts(
                _generate_pairs(records, in_stripe, buffer_size)
            ):
                yield _pack_pair_counts(pairs, counts, tile[0]["shard"][0].as_py())

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            for pairs, counts in _merge_pair_counts(
                map(_unpack_pair_counts, chain([first_batch], batches))
            ):
                yield _pack_pair_counts(pairs, counts, first_batch["shard"][0].as_py())

    def merge_and_filter_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs, counts in _merge_pair_counts(map(_unpack_pair_counts, batches)):
            pairs = pairs[counts > threshold]
            counts = counts[counts > threshold]
            yield pa.record_batch(
                {"a": np.int32(pairs >> 32), "b": np.int32(pairs), "n": counts}
            )

    stripes = F.expr(f"array_distinct(transform(feature_ids, id -> id % {n_stripes}))")
    shard = F.pmod(F.xxhash64(*matrix.keys), F.lit(n_shards)).cast("int")
    partial_counts = (
        rows.select(
            shard.alias("shard"), F.explode(stripes).alias("stripe"), "feature_ids"
        )
        .repartitionById(
            n_shards * n_stripes, F.col("shard") * n_stripes + F.col("stripe")
        )
        .mapInArrow(count_tile_pairs, _PARTIAL_SCHEMA)
    )
    n_partitions = n_shards * n_stripes
    while n_shards > SHARDS_PER_MERGE:
        n_shards = math.ceil(n_shards / SHARDS_PER_MERGE)
        partitions_per_shard = n_partitions // n_shards
        partial_counts = (
            partial_counts.withColumn(
                "shard", F.expr(f"int(shard div {SHARDS_PER_MERGE})")
            )
            .repartitionById(
                n_partitions,
                F.col("shard") * partitions_per_shard
                + F.col("a") % partitions_per_shard,
            )
            .sortWithinPartitions("a")
            .mapInArrow(merge_partial_counts, _PARTIAL_SCHEMA)
        )
    sorted_counts = partial_counts.repartition(n_partitions, "a").sortWithinPartitions(
        "a"
    )
    return sorted_counts.mapInArrow(merge_and_filter_counts, "a INT, b INT, n BIGINT")


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Return the symmetric matrix by emitting each pair as both (a, b) and (b, a)."""
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", "n")


def _plan_tiles(rows: DataFrame) -> tuple[int, int]:
    """Return (n_shards, n_stripes), chosen so that shards fit in memory and tasks are balanced."""
    n_entries, n_pairs, max_row_pairs = rows.selectExpr(
        "coalesce(sum(size(feature_ids)), 1)",
        "coalesce(sum(pow(size(feature_ids), 2) / 2), 1)",
        "coalesce(max(pow(size(feature_ids), 2) / 2), 1)",
    ).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    pairs_per_tile = min(MAX_TILE_PAIRS, max(MIN_TILE_PAIRS, n_pairs / parallelism))
    n_shards = math.ceil(n_entries / SHARD_ENTRIES)
    max_shard_pairs = max_row_pairs + (n_pairs - max_row_pairs) / n_shards
    return n_shards, max(1, round(max_shard_pairs / pairs_per_tile))


def _generate_pairs(
    records: SparseRows, mask: np.ndarray, buffer_size: int
) -> Iterator[PairCounts]:
    """Pair each entry selected by ``mask`` with the later entries in its row, yielding buffers."""
    for positions in _iter_positions_by_feature(records.columns, mask):
        row_ends = records.offsets[np.searchsorted(records.offsets, positions, "right")]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(row_ends - positions - 1) // buffer_size))
            + 1
        )
        for starts, ends in zip(
            np.split(positions, split_points), np.split(row_ends, split_points)
        ):
            features = np.repeat(
                np.int64(records.columns[starts]) << 32, ends - starts - 1
            )
            yield features | records.columns[spans(starts + 1, ends)], None


def _iter_positions_by_feature(
    features: np.ndarray, mask: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the positions selected by ``mask``, sorted by feature id, one id range at a time."""
    lower_bounds = np.unique(np.sort(features[mask])[::SORT_CHUNK_ENTRIES]).tolist()
    for low, high in pairwise([*lower_bounds, int(features.max()) + 1]):
        positions = np.flatnonzero(mask & (features >= low) & (features < high))
        yield positions[np.argsort(features[positions], kind="stable")]


def _merge_pair_counts(buffers: Iterable[PairCounts]) -> Iterator[PairCounts]:
    """Sum the counts per pair across ``buffers``, which must be ordered by first feature.

    Only a buffer's last feature can continue in the next one, so only its counts are carried over.
    """
    pending_pairs = pending_counts = np.empty(0, np.int64)
    for pairs, counts in buffers:
        if counts is None:
            pairs, counts = np.unique(pairs, return_counts=True)
        if not len(pairs):
            continue
        pairs = np.concatenate([pending_pairs, pairs])
        counts = np.concatenate([pending_counts, counts])
        order = np.argsort(pairs, kind="stable")
        starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        pairs = pairs[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
        n_complete = np.searchsorted(pairs, pairs[-1] & ~_SECOND_FEATURE_MASK)
        yield pairs[:n_complete], counts[:n_complete]
        pending_pairs = pairs[n_complete:]
        pending_counts = counts[n_complete:]
    yield pending_pairs, pending_counts


def _pack_pair_counts(
    pairs: np.ndarray, counts: np.ndarray, shard: int
) -> pa.RecordBatch:
    """Serialise to one row per first feature, using binary columns that Spark can bulk-copy."""
    starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))

    def to_binary_array(values: np.ndarray) -> pa.Array:
        chunks = np.split(np.int32(values), starts)[1:]
        return pa.array([chunk.tobytes() for chunk in chunks], pa.binary())

    features = np.int32(pairs[starts] >> 32)
    columns = {
        "a": features,
        "partners": to_binary_array(pairs),
        "counts": to_binary_array(counts),
    }
    return pa.record_batch(columns | {"shard": np.full_like(features, shard)})


def _unpack_pair_counts(batch: pa.RecordBatch) -> PairCounts:
    second_features, counts = (
        [np.frombuffer(chunk, np.int32) for chunk in batch[column].to_pylist()]
        for column in ("partners", "counts")
    )
    features = np.repeat(
        batch["a"].to_numpy().astype(np.int64) << 32, list(map(len, second_features))
    )
    return features | np.concatenate(second_features), np.concatenate(counts).astype(
        np.int64
    )
