"""Exact Jaccard similarity links within groups of sets, for groups of any size.

Jaccard distance is a metric, so sets close to a large group's consensus (the elements present in
most of its sets) form a core in which all pairs are linked. All other pairs are compared in tiles
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm import links
from wardlens.llm.frames import spill_to_storage
from wardlens.llm.text import lengths_to_offsets, offsets_to_segment_ids
from wardlens.operators.joins import lookup_join

ELEMENTS_PER_BLOCK = 1_000_000
# Elements found in more sets of a tile than this are counted by chunked matrix multiplication.
RARE_ELEMENT_MAX_SETS = 24
MATMUL_CHUNK_COLUMNS = 4096


def find_verified_links(sets: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Find all pairs within a ``group`` whose Jaccard similarity is at least ``threshold``.

    ``sets`` has one row per ``node``, with its ``copies``, ``size`` and packed 64-bit
    ``elements``. The result follows ``links.LINK_SUMMARY_SCHEMA``.
    """

    def count_blocks(condition: Column) -> Column:
        n_elements = F.sum(F.when(condition, F.col("size")).otherwise(0))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / tile_rows, n_elements / ELEMENTS_PER_BLOCK
            )
        )

    def compare_tiles(df: DataFrame) -> DataFrame:
        return links.map_tiles(
            df, partial(_compare_tile, threshold), links.LINK_SUMMARY_SCHEMA
        )

    sets = spill_to_storage(sets)
    large_groups = spill_to_storage(
        sets.groupBy("group")
        .agg(count_blocks(F.lit(True)).alias("parts"))
        .where("parts > 1")
    )
    n_large = large_groups.count()
    small_group_blocks = links.assign_blocks(
        lookup_join(sets, large_groups, ["group"], "left_anti", n_large), F.lit(1)
    )
    if not n_large:
        return compare_tiles(small_group_blocks)

    large_group_sets = lookup_join(sets, large_groups, ["group"], size=n_large)
    core_nodes = spill_to_storage(_find_core_nodes(large_group_sets, threshold))
    sets_with_core = lookup_join(
        large_group_sets,
        core_nodes.drop("copies"),
        ["node"],
        "left",
        core_nodes.count(),
    )
    large_group_blocks = links.assign_blocks_with_cores(
        sets_with_core, F.col("core").isNotNull(), count_blocks
    )
    return compare_tiles(
        small_group_blocks.union(large_group_blocks.select(*small_group_blocks.columns))
    ).union(links.summarise_core_links(core_nodes))


def _find_core_nodes(large_group_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each ``node`` in a ``core``. A group's consensus is computed from its first block."""

    def compute_consensus(rows: list) -> Iterator[tuple]:
        elements, set_counts = np.unique_counts(_unpack_elements(rows))
        majority = elements[2 * set_counts > len(rows)]
        yield rows[0].group, rows[0].parts, 0, len(majority), majority.tobytes()

    def select_core_members(rows: list) -> Iterable[tuple]:
        members = [row for row in rows if row.copies]
        consensus = _unpack_elements([row for row in rows if not row.copies])
        sizes = np.array([row.size for row in members], int)
        intersections = np.bincount(
            offsets_to_segment_ids(lengths_to_offsets(sizes)),
            np.isin(_unpack_elements(members), consensus),
        )
        in_core = (
            intersections / (sizes + len(consensus) - intersections)
            > (1 + threshold) / 2 + 1e-12
        )
        return ((row.node, row.copies, row.group) for row in compress(members, in_core))

    blocked_sets = large_group_sets.withColumn(
        "part", links.get_block_id(F.col("parts"))
    )
    consensus_sets = links.map_groups(
        blocked_sets.where("part = 0"),
        ["group"],
        compute_consensus,
        "group BIGINT, parts BIGINT, copies BIGINT, size BIGINT, elements BINARY",
    )
    replicated_consensus = consensus_sets.selectExpr(
        "*", "0L AS node", "explode(sequence(0, parts - 1)) AS part"
    )
    schema = "node BIGINT, copies BIGINT, core BIGINT"
    return links.map_groups(
        blocked_sets.unionByName(replicated_consensus),
        ["group", "part"],
        select_core_members,
        schema,
    )


def _compare_tile(
    threshold: float, left: list, right: list
) -> Iterable[tuple[int, int, int]]:
    rows = left if left is right else left + right
    sizes = np.array([row.size for row in rows], np.int32)
    left_slice = slice(len(left))
    right_slice = slice(len(rows) - len(right), None)
    intersections = _count_intersections(
        _unpack_elements(rows), sizes, left_slice, right_slice
    )
    similarity = intersections / (
        sizes[left_slice, None] + sizes[right_slice] - intersections
    )
    return links.summarise_links(left, right, similarity >= threshold)


def _unpack_elements(rows: list) -> np.ndarray:
    return np.frombuffer(b"".join(row.elements for row in rows), np.uint64)


def _count_intersections(
    elements: np.ndarray, sizes: np.ndarray, left_slice: slice, right_slice: slice
) -> np.ndarray:
    """Return the intersection size of each left set with each right set that comes after it."""
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_ids = offsets_to_segment_ids(lengths_to_offsets(sizes))[order]
    element_ids = np.concatenate([[0], np.cumsum(elements[1:] != elements[:-1])])
    set_counts = np.bincount(element_ids)[element_ids]
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)

    rare = np.flatnonzero((set_counts > 1) & (set_counts <= RARE_ELEMENT_MAX_SETS))
    element_ids = np.append(element_ids, -1)
    for gap in range(1, min(RARE_ELEMENT_MAX_SETS, len(sizes))):
        rare = rare[element_ids[rare + gap] == element_ids[rare]]
        np.add.at(
            intersections.ravel(),
            set_ids[rare] * len(sizes) + set_ids[rare + gap],
            np.int32(1),
        )

    frequent = np.flatnonzero(set_counts > RARE_ELEMENT_MAX_SETS)
    if len(frequent):
        dense_ids = np.cumsum(np.diff(element_ids[frequent], prepend=-1) > 0) - 1
        for start in range(0, dense_ids[-1] + 1, MATMUL_CHUNK_COLUMNS):
            chunk = slice(
                *np.searchsorted(dense_ids, [start, start + MATMUL_CHUNK_COLUMNS])
            )
            incidence = np.zeros(
                (len(sizes), dense_ids[chunk][-1] - start + 1), np.float32
            )
            incidence[set_ids[frequent[chunk]], dense_ids[chunk] - start] = 1
            intersections[left_slice, right_slice] += (
                incidence[left_slice] @ incidence[right_slice].T
            ).astype(np.int32)
    return intersections[left_slice, right_slice]
