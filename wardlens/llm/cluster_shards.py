"""Partition vectors into small overlapping shards so that similar vectors very likely share one.

Large shards are split recursively with k-means. Each shard's centroids are fitted in one task on a
bounded sample and sent only to that shard's slices, so no global index has to fit in memory on the
driver or any executor.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.llm.frames import spill_to_storage
from wardlens.llm.proximity_graph import centres, normalise_vectors
from wardlens.operators.joins import lookup_join
from wardlens.session import ship_package

FANOUT = 64
SAMPLE_ROWS = 2048
SLICE_ROWS = 4096


def assign_overlapping_shards(
    nodes_df: DataFrame, shard_rows: int, overlap: int, threshold: float
) -> DataFrame:
    """Assign each node to up to ``overlap`` shards of about ``shard_rows`` within its ``group``.

    ``nodes_df`` must have ``node``, ``group`` and ``vector`` columns. In the result, ``group`` is
    the shard id and ``size`` is the shard's row count. Dense clusters with cosine similarity above
    ``threshold`` are not split, so a shard may be much larger than the target size.
    """

    def fit_child_centroids(unit_vectors: np.ndarray, shard_size: int) -> np.ndarray:
        return centres(
            unit_vectors,
            min(FANOUT, math.ceil(overlap * shard_size / shard_rows)),
            threshold,
        )

    ship_package(nodes_df.sparkSession)
    members_df = nodes_df.withColumn("closeness", F.lit(1.0))
    sizes_df = _count_group_sizes(members_df)
    max_size = sizes_df.agg(F.max("size")).first()[0] or 0
    n_levels = (
        math.log(overlap * max_size / shard_rows, FANOUT)
        if max_size > shard_rows
        else 0
    )
    similarity_window = Window.partitionBy("node").orderBy(F.desc("closeness"), "group")
    for _ in range(math.ceil(n_levels)):
        sized_df = lookup_join(members_df, sizes_df, ["group"])
        small_df = sized_df.where(F.col("size") <= shard_rows).drop("size")
        split_df = _assign_nearest_centroids(
            sized_df.where(F.col("size") > shard_rows), fit_child_centroids, overlap
        )
        split_df = split_df.withColumn("group", F.xxhash64("group", "centre")).drop(
            "centre"
        )
        ranked_df = small_df.unionByName(split_df).withColumn(
            "rank", F.row_number().over(similarity_window)
        )
        members_df = spill_to_storage(
            ranked_df.where(F.col("rank") <= overlap).drop("rank")
        )
        sizes_df = _count_group_sizes(members_df)
    return lookup_join(members_df.drop("closeness"), sizes_df, ["group"])


def find_dense_cores(members_df: DataFrame, threshold: float) -> DataFrame:
    """Find the vectors near the centroid of each shard's largest dense cluster.

    Returns ``node``, ``copies`` and ``core`` columns. Any two vectors in the same core have cosine
    similarity above ``threshold``. A vector belongs to at most one core.
    """
    half_angle_cosine = math.cos(math.acos(threshold) / 2) + 1e-12

    def fit_core_centroid(unit_vectors: np.ndarray, shard_size: int) -> np.ndarray:
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        np.fill_diagonal(is_similar, True)
        return normalise_vectors(
            [unit_vectors[is_similar[is_similar.sum(axis=1).argmax()]].sum(axis=0)]
        )

    return (
        _assign_nearest_centroids(members_df, fit_core_centroid, 1)
        .where(F.col("closeness") > half_angle_cosine)
        .groupBy("node", "copies")
        .agg(F.min("group").alias("core"))
    )


def _count_group_sizes(members_df: DataFrame) -> DataFrame:
    return members_df.groupBy("group").agg(F.count("*").alias("size"))


def _assign_nearest_centroids(
    members_df: DataFrame, fit_centroids: Callable, top_k: int
) -> DataFrame:
    """Repeat each row for each of the ``top_k`` nearest centroids in its shard.

    Adds ``centre`` (the centroid index) and ``closeness`` (the cosine similarity) columns.
    ``fit_centroids`` receives a sample of the shard's unit vectors and the shard's ``size``.
    """

    def fit_shard(sample: pa.Table) -> pa.Table:
        unit_vectors = normalise_vectors(sample.sort_by("node")["vector"].to_numpy())
        centroids = fit_centroids(unit_vectors, sample["size"][0].as_py())
        return pa.table(
            {
                "shard": sample["group"][:1],
                "size": sample["size"][:1],
                "centres": [centroids.tobytes()],
            }
        )

    def assign_slice(rows: pa.Table, model: pa.Table) -> pa.Table:
        similarities = np.zeros((len(rows), 1))
        if len(rows) and len(model):
            unit_vectors = normalise_vectors(rows["vector"].to_numpy())
            centroids = np.frombuffer(model["centres"][0].as_py()).reshape(
                -1, unit_vectors.shape[1]
            )
            similarities = unit_vectors @ centroids.T
        nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :top_k]
        return (
            rows.take(np.repeat(np.arange(len(rows)), nearest.shape[1]))
            .append_column(
                "closeness", [np.take_along_axis(similarities, nearest, axis=1).ravel()]
            )
            .append_column("centre", [nearest.ravel()])
        )

    n_slices = F.ceil(F.col("size") / SLICE_ROWS)
    centroids_df = (
        members_df.where(
            F.pmod(F.xxhash64("group", "node"), F.col("size")) < SAMPLE_ROWS
        )
        .groupBy("group")
        .applyInArrow(fit_shard, "shard BIGINT, size BIGINT, centres BINARY")
        .withColumn("addressee", F.explode(F.sequence(F.lit(0), n_slices - 1)))
    )
    sliced_df = members_df.withColumn("slice", F.pmod(F.xxhash64("node"), n_slices))
    sliced_df = sliced_df.drop("size", "closeness")
    output_schema = StructType(
        [*sliced_df.schema, *StructType.fromDDL("closeness DOUBLE, centre BIGINT")]
    )
    cogrouped = sliced_df.groupBy("group", "slice").cogroup(
        centroids_df.groupBy("shard", "addressee")
    )
    return cogrouped.applyInArrow(assign_slice, output_schema).drop("slice")
