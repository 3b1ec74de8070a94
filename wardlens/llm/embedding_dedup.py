"""Near-duplicate detection for embeddings using a flat proximity graph with robust pruning.

Vectors are partitioned into overlapping cluster shards, a pruned graph is built per shard, and each
vector's adjacency lists are merged. A range search then runs for every vector in each of its
shards, and candidates are verified in double precision. Recall is estimated on a sample against
brute force, and the search is retried with wider settings until it meets the target.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.sparse import slice_batches
from wardlens.learn.base import group_by_key
from wardlens.llm import links
from wardlens.llm.cluster_shards import find_dense_cores, assign_overlapping_shards
from wardlens.llm.frames import spill_to_storage
from wardlens.llm.proximity_graph import (
    centres,
    build_neighbour_graph,
    range_search,
    normalise_vectors,
)
from wardlens.operators.joins import lookup_join
from wardlens.session import ship_package

# The search runs in single precision, so its threshold is relaxed to allow for rounding error.
ROUNDING_MARGIN = 1e-4
AUDIT_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class GraphSearch:
    """Configuration for graph construction, range search and the recall audit.

    Each vector is assigned to up to ``overlap`` shards of about ``shard_rows``. Shards larger than
    ``tile_rows`` are split into blocks, all of which are searched. In each, a vector gets
    ``degree`` neighbours, pruned with slack factor ``alpha``. Searches start from ``medoids`` entry
    points and use a beam width of ``beam``.

    The audit compares batches of ``audit_rows`` vectors against all others until ``audit_linked``
    of them have links or none remain. Vectors inside and outside dense cores are audited
    separately. If either recall is below ``target_recall``, the search is retried with ``overlap``
    and ``beam`` doubled, for at most ``attempts`` searches in total.
    """

    threshold: float = 0.93
    shard_rows: int = 512
    tile_rows: int = 1024
    overlap: int = 3
    degree: int = 10
    alpha: float = 1.2
    medoids: int = 4
    beam: int = 6
    audit_rows: int = 2000
    target_recall: float = 0.95
    attempts: int = 4
    audit_linked: int = 200

    def build(self, rows: list) -> Iterator[tuple]:
        """Build the adjacency lists for one shard, or one block of a large shard."""
        nodes = np.array([row.node for row in rows])
        unit_vectors = normalise_vectors([row.vector for row in rows]).astype(
            np.float32
        )
        for row, neighbours in zip(
            rows, build_neighbour_graph(unit_vectors, self.degree, self.alpha)
        ):
            yield row.node, row.size, row.group, nodes[neighbours[neighbours >= 0]]

    def link(self, left: list, right: list) -> Iterable[tuple[int, int, int]]:
        """Find and verify links between two blocks of a shard, skipping pairs counted elsewhere."""
        left_vectors, right_vectors = (
            normalise_vectors([row.vector for row in rows]) for rows in (left, right)
        )
        matches = self._search(left_vectors, right, right_vectors, left is right)
        if left is not right:
            matches |= self._search(right_vectors, left, left_vectors, False).T
        left_idx = np.flatnonzero(matches.any(axis=1))
        right_idx = np.flatnonzero(matches.any(axis=0))
        counted_elsewhere = _shared_shard_mask(
            [left[i] for i in left_idx], [right[j] for j in right_idx]
        )
        is_similar = (
            left_vectors[left_idx] @ right_vectors[right_idx].T >= self.threshold
        )
        matches[np.ix_(left_idx, right_idx)] &= is_similar & ~counted_elsewhere
        return links.summarise_links(left, right, matches)

    def _search(
        self,
        queries: np.ndarray,
        rows: list,
        unit_vectors: np.ndarray,
        is_self_join: bool,
    ) -> np.ndarray:
        queries = queries.astype(np.float32)
        unit_vectors = unit_vectors.astype(np.float32)
        medoids = (
            centres(unit_vectors, self.medoids, self.threshold) @ unit_vectors.T
        ).argmax(axis=1)
        entry_points = np.tile(medoids, (len(queries), 1))
        if is_self_join:
            entry_points = np.column_stack([entry_points, np.arange(len(queries))])
        min_similarity = self.threshold - ROUNDING_MARGIN
        matches = range_search(
            queries,
            unit_vectors,
            _build_adjacency(rows),
            entry_points,
            min_similarity,
            self.beam,
        )
        return matches & ~np.eye(len(rows), dtype=bool) if is_self_join else matches


def cluster_embeddings(
    embeddings_df: DataFrame,
    config: GraphSearch = GraphSearch(),
    label: str | None = "label",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id``, ``kept`` and
    ``audited_recall``.

    Two vectors are linked if they have the same ``label`` and their ``embedding``s have a cosine
    similarity of at least ``config.threshold`` (inclusive); ``label=None`` compares all vectors.
    ``n_links`` is the number of other vectors linked directly. ``component_id`` is the smallest id
    in the connected component, and that vector is marked ``kept``. There are no false positives,
    and exact duplicates are always linked. ``audited_recall`` is null if there are no links to
    audit other than those between exact duplicates.

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite value, or
    has a null label. Vectors of different lengths are never linked. Rows with the same id count as
    one vector, rows with a null id are dropped, and empty input gives an empty result. Raises
    ``RuntimeError`` if the last attempt still misses the target recall.
    """
    ship_package(embeddings_df.sparkSession)
    group_key = F.lit(0) if label is None else F.col(label)
    is_valid = group_key.isNotNull() & F.expr(
        "exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(salt), group_key, "embedding") for salt in (0, 1))
    )
    deduplicated = links.deduplicate_by_fingerprint(
        embeddings_df.select(
            F.col("vec_id").cast("long").alias("id"),
            F.when(is_valid, fingerprint).alias("fingerprint"),
            F.xxhash64(group_key, F.size("embedding")).alias("group"),
            F.col("embedding").alias("vector"),
        )
    )
    nodes_df = deduplicated.nodes.drop("fingerprint")
    for _ in range(config.attempts):
        summaries_df, cores_df = _find_links(nodes_df, config)
        recall = _estimate_recall(nodes_df, summaries_df, cores_df, config)
        if recall is None or recall >= config.target_recall:
            components_df = links.assign_link_components(deduplicated, summaries_df)
            return components_df.selectExpr(
                "id AS vec_id", "n_links", "root AS component_id", "id = root AS kept"
            ).withColumn("audited_recall", F.lit(recall).cast("double"))
        config = replace(config, overlap=2 * config.overlap, beam=2 * config.beam)
    raise RuntimeError(
        f"{config.attempts} attempts missed a recall of {config.target_recall}"
    )


def _find_links(
    nodes_df: DataFrame, config: GraphSearch
) -> tuple[DataFrame, DataFrame | None]:
    """Return link summaries and the nodes in dense cores (None if no shard is oversized)."""
    members_df = assign_overlapping_shards(
        nodes_df, config.shard_rows, config.overlap, config.threshold
    )
    is_oversized = F.col("size") > config.tile_rows
    if members_df.where(is_oversized).isEmpty():
        null_core_df = members_df.withColumn("core", F.lit(None).cast("long"))
        return (
            spill_to_storage(
                _build_and_search(links.assign_blocks(null_core_df, F.lit(1)), config)
            ),
            None,
        )
    cores_df = spill_to_storage(
        find_dense_cores(members_df.where(is_oversized), config.threshold)
    )
    members_df = lookup_join(
        members_df, cores_df.drop("copies"), ["node"], "left", cores_df.count()
    )
    main_cores_df = (
        members_df.where(is_oversized)
        .groupBy("group")
        .agg(F.mode("core", True).alias("main"))
    )
    split_df = links.assign_blocks_with_cores(
        lookup_join(members_df, main_cores_df, ["group"]),
        F.expr("coalesce(core = main, false)"),
        lambda condition: F.ceil(F.count_if(condition) / config.tile_rows),
    )
    blocks_df = links.assign_blocks(
        members_df.where(~is_oversized), F.lit(1)
    ).unionByName(split_df.drop("main"))
    return (
        spill_to_storage(
            _build_and_search(blocks_df, config).union(
                links.summarise_core_links(cores_df)
            )
        ),
        cores_df,
    )


def _build_and_search(blocks_df: DataFrame, config: GraphSearch) -> DataFrame:
    adjacency_df = links.map_groups(
        blocks_df,
        ["group", "part"],
        config.build,
        "node BIGINT, size BIGINT, group BIGINT, neighbours ARRAY<BIGINT>",
    )
    graph_df = adjacency_df.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
        F.sort_array(F.collect_list(F.struct("size", "group")))["group"].alias(
            "shards"
        ),
    )
    # Count each pair once: in the core containing both nodes, or else in their smallest shared shard.
    # Cores reuse shard ids, so core ids are bitwise-inverted here to avoid collisions.
    smaller_shards = F.expr("slice(shards, 1, int(array_position(shards, group)) - 1)")
    exclusion_ids = F.array_compact(
        F.array_append(smaller_shards, F.bitwise_not("core"))
    )
    queries_df = blocks_df.join(graph_df, "node").withColumn("elsewhere", exclusion_ids)
    return links.map_tiles(
        queries_df.drop("shards", "core", "size"),
        config.link,
        links.LINK_SUMMARY_SCHEMA,
    )


def _build_adjacency(rows: list) -> np.ndarray:
    """Build the merged graph's symmetric adjacency matrix for ``rows``, which must be sorted by node."""
    nodes = np.array([row.node for row in rows])
    sources = np.repeat(np.arange(len(rows)), [len(row.neighbours) for row in rows])
    neighbours = np.concatenate([row.neighbours for row in rows])
    targets = np.searchsorted(nodes, neighbours) % len(rows)
    in_block = nodes[targets] == neighbours
    adjacency = np.zeros((len(rows), len(rows)), bool)
    adjacency[sources[in_block], targets[in_block]] = True
    return adjacency | adjacency.T


def _shared_shard_mask(left: list, right: list) -> np.ndarray:
    id_lists = [row.elsewhere for row in left + right]
    unique_ids, col_idx = np.unique(
        np.concatenate([np.zeros(0, int), *id_lists]), return_inverse=True
    )
    membership = np.zeros((len(id_lists), len(unique_ids)), np.float32)
    membership[
        np.repeat(np.arange(len(id_lists)), np.fromiter(map(len, id_lists), int)),
        col_idx,
    ] = 1
    return membership[: len(left)] @ membership[len(left) :].T > 0


def _estimate_recall(
    nodes_df: DataFrame,
    summaries_df: DataFrame,
    cores_df: DataFrame | None,
    config: GraphSearch,
) -> float | None:
    """Return the lower of the recalls outside and inside cores, or None if no node has a link.

    Cores are linked without a search, so the audit is stratified to keep their many links from
    masking missed ones.
    """
    strata = [nodes_df]
    if cores_df is not None:
        core_nodes_df = cores_df.select("node")
        n_core_nodes = cores_df.count()
        strata = [
            lookup_join(nodes_df, core_nodes_df, ["node"], how, n_core_nodes)
            for how in ("anti", "semi")
        ]
    ground_truths = (
        _sample_true_links(stratum_df, nodes_df, config) for stratum_df in strata
    )
    return min(
        (
            _compute_recall(summaries_df, expected)
            for expected in ground_truths
            if expected
        ),
        default=None,
    )


def _sample_true_links(
    candidates_df: DataFrame, nodes_df: DataFrame, config: GraphSearch
) -> dict[int, int]:
    """Return exact link counts for at least ``audit_linked`` random linked candidates, or all if fewer."""
    # Hashing a single long is injective, so the hash is a unique key for keyset pagination.
    remaining_df = hashed_df = candidates_df.withColumn("draw", F.xxhash64("node"))
    expected = {}
    while sample := remaining_df.orderBy("draw").limit(config.audit_rows).collect():
        expected |= _count_links_brute_force(sample, nodes_df, config)
        if len(expected) >= config.audit_linked or len(sample) < config.audit_rows:
            break
        remaining_df = hashed_df.where(F.col("draw") > sample[-1].draw)
    return expected


def _count_links_brute_force(
    sample: list, nodes_df: DataFrame, config: GraphSearch
) -> dict[int, int]:
    """Count each sampled node's links to other nodes, omitting nodes that have none."""
    queries_by_group = {
        rows[0].group: (
            np.array([r.node for r in rows]),
            normalise_vectors([r.vector for r in rows]),
        )
        for rows in group_by_key(sample, lambda row: row.group)
    }
    broadcast_queries = nodes_df.sparkSession.sparkContext.broadcast(queries_by_group)

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches(batches, AUDIT_BLOCK_ROWS):
            for group, rows in block.to_pandas().groupby("group"):
                query_ids, query_vectors = broadcast_queries.value[group]
                is_linked = (
                    query_vectors @ normalise_vectors(rows["vector"]).T
                    >= config.threshold
                )
                is_linked &= query_ids[:, None] != rows["node"].to_numpy()
                weights = is_linked @ rows["copies"].to_numpy()
                yield pa.record_batch(
                    {"node": query_ids[weights > 0], "weight": weights[weights > 0]}
                )

    same_group_df = nodes_df.where(F.col("group").isin(list(queries_by_group)))
    counts_df = same_group_df.mapInArrow(count_links, "node BIGINT, weight BIGINT")
    try:
        return dict(counts_df.groupBy("node").sum("weight").collect())
    finally:
        broadcast_queries.destroy()


def _compute_recall(summaries_df: DataFrame, expected: dict[int, int]) -> float:
    """Return the lower of micro-averaged (per link) and macro-averaged (per node) recall."""
    audited_df = summaries_df.where(f"node IN ({', '.join(map(str, expected))})")
    actual = dict(audited_df.groupBy("node").sum("weight").collect())
    hits, totals = np.array(
        [(actual.get(node, 0), n) for node, n in sorted(expected.items())]
    ).T
    return float(min(hits.sum() / totals.sum(), (hits / totals).mean()))
