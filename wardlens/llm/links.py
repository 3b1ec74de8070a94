"""Cluster records by pairwise similarity without materializing the pairs.

Exact duplicates are collapsed into one weighted node. Each group of nodes is split into blocks and
compared in bounded-size tiles (pairs of blocks). A tile emits only each node's link count and one
edge per node to preserve connectivity. The clusters are the connected components of those edges.

In a dense cluster of near-duplicates, the nodes within half the distance threshold of its centre
form a *core*. By the triangle inequality they are all linked, so comparisons within it are skipped.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm.frames import spill_to_storage
from wardlens.operators.joins import lookup_join
from wardlens.session import ship_package

LINK_SUMMARY_SCHEMA = "node BIGINT, weight BIGINT, root BIGINT"
ROWS_PER_BATCH = 8192


class DeduplicatedNodes(NamedTuple):
    """``members`` maps each ``id`` to a ``fingerprint``; ``nodes`` has one row per fingerprint.

    A node is identified by the smallest id among its duplicates, and ``copies`` is their count.
    """

    members: DataFrame
    nodes: DataFrame


def deduplicate_by_fingerprint(rows: DataFrame) -> DeduplicatedNodes:
    """Deduplicate rows by ``fingerprint``, which must determine every column except ``id``.

    Rows with a null id are dropped, and rows with a null fingerprint belong to no node. Rows that
    share an id are counted once, under their smallest fingerprint.
    """
    rows = spill_to_storage(rows.where("id IS NOT NULL"))
    members_df = rows.groupBy("id").agg(F.min("fingerprint").alias("fingerprint"))
    counts_df = members_df.groupBy("fingerprint").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    distinct_df = rows.drop("id").dropDuplicates(["fingerprint"])
    return DeduplicatedNodes(
        members_df, spill_to_storage(distinct_df.join(counts_df, "fingerprint"))
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    action: Callable[[list], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``action`` to each group, passed as a list of named tuples ordered by ``node``.

    Group sizes must be bounded. Groups share Arrow batches, so millions of small groups are cheap.
    """
    ship_package(rows.sparkSession)
    columns = rows.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Row", columns)
        values = (
            zip(*(c.to_numpy(zero_copy_only=False).tolist() for c in b))
            for b in batches
        )
        records = (row_type._make(row) for batch in values for row in batch)
        groups = (list(group) for _, group in groupby(records, attrgetter(*keys)))
        for chunk in batched(
            (row for group in groups for row in action(group)), ROWS_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, "node")
        .mapInArrow(process_partition, schema)
    )


def get_block_id(n_blocks: Column) -> Column:
    """Hash each ``node`` to a block within its ``group``."""
    return F.pmod(F.xxhash64("group", "node"), n_blocks)


def assign_blocks(rows: DataFrame, n_blocks: Column) -> DataFrame:
    """Split each ``group`` into blocks for all-pairs comparison in ``map_tiles``."""
    return rows.withColumns({"part": get_block_id(n_blocks), "partners": n_blocks})


def assign_blocks_with_cores(
    rows: DataFrame, in_core: Column, count_blocks: Callable[[Column], Column]
) -> DataFrame:
    """Like ``assign_blocks``, but ``in_core`` rows are paired only with their group's non-core rows.

    ``count_blocks`` returns an aggregate for the number of blocks needed by rows matching a condition.
    """
    n_non_core_blocks = F.col("rim_parts")
    n_core_blocks = F.col("core_parts")
    block_counts_df = rows.groupBy("group").agg(
        count_blocks(~in_core).alias("rim_parts"),
        count_blocks(in_core).alias("core_parts"),
    )
    block_columns = {
        "part": F.when(
            in_core, n_non_core_blocks + get_block_id(n_core_blocks)
        ).otherwise(get_block_id(n_non_core_blocks)),
        "partners": F.when(in_core, n_non_core_blocks).otherwise(
            n_non_core_blocks + n_core_blocks
        ),
    }
    assigned_df = lookup_join(
        rows, block_counts_df.where(n_non_core_blocks > 0), ["group"]
    ).withColumns(block_columns)
    return assigned_df.drop("rim_parts", "core_parts")


def summarise_core_links(cores: DataFrame) -> DataFrame:
    """Return ``LINK_SUMMARY_SCHEMA`` rows linking each ``node`` to the rest of its ``core``."""
    totals_df = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return lookup_join(cores, totals_df, ["core"]).selectExpr(
        "node", "total - copies AS weight", "root"
    )


def map_tiles(
    rows: DataFrame, compare: Callable[[list, list], Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``compare`` on each block (``part``) and each of its group's first ``partners`` blocks.

    Each pair is compared once, and a task holds at most two blocks at a time. For a
    self-comparison, the same list object is passed as both arguments.
    """

    def compare_blocks(tile: list) -> Iterable[tuple]:
        low, high = tile[0].low, tile[0].high
        left = [row for row in tile if row.part == low]
        right = left if low == high else [row for row in tile if row.part == high]
        return compare(left, right) if left and right and len(tile) > 1 else ()

    exploded_df = rows.withColumn(
        "other", F.expr("explode(sequence(0, partners - 1))")
    ).drop("partners")
    tiled_df = exploded_df.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    )
    return map_groups(
        tiled_df.drop("other"), ["group", "low", "high"], compare_blocks, schema
    )


def summarise_links(
    left: list, right: list, is_linked: np.ndarray
) -> Iterable[tuple[int, int, int]]:
    """Return a tile's ``LINK_SUMMARY_SCHEMA`` rows: node, degree weighted by ``copies``, and root."""
    if left is right:
        rows, adjacency = left, is_linked | is_linked.T
        np.fill_diagonal(adjacency, False)
    else:
        rows = left + right
        adjacency = np.zeros((len(rows), len(rows)), bool)
        adjacency[: len(left), len(left) :], adjacency[len(left) :, : len(left)] = (
            is_linked,
            is_linked.T,
        )
    nodes, copies = np.array([(row.node, row.copies) for row in rows]).T
    weights = np.einsum("ij,j->i", adjacency, copies)
    linked_idx = np.flatnonzero(weights)
    roots = np.full(len(rows), -1)
    for root in linked_idx[np.argsort(nodes[linked_idx])]:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return zip(
        nodes[linked_idx].tolist(),
        weights[linked_idx].tolist(),
        nodes[roots[linked_idx]].tolist(),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``node``-``root`` edges, map each ``node`` to its component's smallest node as ``root``.

    Nodes that are their own root are omitted. Each iteration points every node at its smallest
    neighbour's smallest neighbour (pointer jumping) and moves its other edges to its smallest
    neighbour, until every component is a star.
    """

    def orient_edges(
        rows: DataFrame, endpoints: tuple[Column, Column], changed: Column
    ) -> DataFrame:
        grouped = rows.groupBy(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
        )
        return spill_to_storage(
            grouped.agg(F.max(changed).alias("moved")).where("node > root")
        )

    edges = orient_edges(edges, (F.col("node"), F.col("root")), F.lit(True))
    while True:
        n_edges, changed = edges.agg(F.count("*"), F.max("moved")).first()
        if not changed:
            return edges.drop("moved")
        parents_df = edges.groupBy("node").agg(F.min("root").alias("own"))
        joined_df = lookup_join(edges, parents_df, ["node"], size=n_edges)
        joined_df = lookup_join(
            joined_df, parents_df.toDF("root", "above"), ["root"], "left", n_edges
        )
        endpoints = (F.expr("if(root = own, node, own)"), F.coalesce("above", "root"))
        edges = orient_edges(
            joined_df, endpoints, F.expr("root != own OR above IS NOT NULL")
        )


def assign_link_components(
    deduplicated: DeduplicatedNodes, summaries: DataFrame
) -> DataFrame:
    """Compute ``n_links`` and the component ``root`` per ``id`` from ``LINK_SUMMARY_SCHEMA`` rows."""
    weights_df = summaries.groupBy("node").agg(F.sum("weight").alias("weight"))
    linked_df = (
        deduplicated.nodes.join(weights_df, "node", "left")
        .join(connected_components(summaries), "node", "left")
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(weight, 0) AS n_links",
            "coalesce(root, node) AS root",
        )
        .where("n_links > 0")
    )
    return lookup_join(
        deduplicated.members, linked_df, ["fingerprint"], "left"
    ).selectExpr("id", "coalesce(n_links, 0) AS n_links", "coalesce(root, id) AS root")
