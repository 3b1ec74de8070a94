"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a fixed number of MinHash tokens. A bucket samples a few token positions
and splits into one child per token value at those positions, so similar sets tend to stay in the
same bucket. Small buckets are searched by brute force. Dense buckets, whose members are mostly
similar, would never shrink, so all their members are connected directly. All runs of the recursion
share the same Spark jobs, represented as narrow (path, node) rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.frames import spill_to_storage
from wardlens.llm.links import assign_blocks, map_groups, map_tiles
from wardlens.llm.text import unpack_binary_column, positions, mix_hash64
from wardlens.operators.joins import lookup_join

DENSITY_SAMPLE_ROWS = 64
_BRANCH_BITS = 24


@dataclass(frozen=True)
class ChosenPath:
    """Configuration and per-task operations for Chosen Path search.

    ``target_recall`` is the minimum probability of finding a pair whose Jaccard similarity equals
    ``threshold``, even if its buckets are split to full depth; more similar pairs have higher
    recall. Bucket sizes are checked at each of ``depths``, and splitting stops at ``bucket_rows``
    or fewer. Buckets still larger at the last depth are brute-forced in blocks of ``tile_rows``.
    """

    threshold: float = 0.8
    target_recall: float = 0.999
    n_tokens: int = 128
    depths: tuple[int, ...] = (3, 7, 12)
    bucket_rows: int = 128
    tile_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1], and the target recall in (0, 1)"
            )
        if not self.depths or any(a >= b for a, b in pairwise((0, *self.depths))):
            raise ValueError("depths must be positive and rise")

    @cached_property
    def least_matches(self) -> int:
        """Minimum matching tokens for a candidate pair; uses 10% of the false-negative budget."""
        return int(
            np.searchsorted(self._match_chances.cumsum(), (1 - self.target_recall) / 10)
        )

    @cached_property
    def runs(self) -> int:
        """Number of independent runs needed to reach the target recall."""
        return next(
            n_runs for n_runs in count(1) if self.recall(n_runs) >= self.target_recall
        )

    def recall(self, n_runs: int) -> float:
        """Return the probability that a pair at the threshold shares a full-depth path in any run."""
        similarity = np.linspace(0, 1, self.n_tokens + 1)
        n_children, extra_child_prob = divmod(1 / self.threshold, 1)
        survival_prob = np.ones_like(similarity)
        for _ in range(self.depths[-1]):
            miss_prob = 1 - similarity * survival_prob
            survival_prob = 1 - miss_prob**n_children * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        hit_probs = self._match_chances * (1 - (1 - survival_prob) ** n_runs)
        return float(hit_probs[self.least_matches :].sum())

    def tokens(self, element_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature per non-empty set of ``element_hashes``."""
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=self.n_tokens, dtype="u4"
        )
        odd_hashes = element_hashes.astype(np.uint32) | 1
        minhashes = [
            np.minimum.reduceat(odd_hashes * multiplier, offsets)
            for multiplier in multipliers | 1
        ]
        return np.column_stack(minhashes)

    def extend(
        self, n_levels: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Extend each set's active paths by ``n_levels``; a bucket's path seeds its sampling."""
        for batch in batches:
            tokens = unpack_binary_column(batch["tokens"], np.uint32)[0].reshape(
                -1, self.n_tokens
            )
            paths = batch["paths"].flatten().to_numpy().view(np.uint64)
            set_idx = np.repeat(np.arange(len(batch)), batch["paths"].value_lengths())
            for _ in range(n_levels):
                uniform = (paths >> (64 - _BRANCH_BITS)) / 2**_BRANCH_BITS
                n_children = (1 / self.threshold + uniform).astype(np.int64)
                child_idx = positions(np.zeros_like(n_children), n_children).astype(
                    np.uint64
                )
                paths = np.repeat(paths, n_children)
                set_idx = np.repeat(set_idx, n_children)
                token_idx = (paths + child_idx) % self.n_tokens
                paths = mix_hash64(
                    paths ^ (token_idx << 32) ^ tokens[set_idx, token_idx]
                )
            nodes = batch["node"].to_numpy()[set_idx]
            yield pa.record_batch({"node": nodes, "path": paths.view(np.int64)})

    def connect(self, left: list, right: list) -> Iterator[tuple[int, int]]:
        """Yield (node, root) edges by brute-force sketch comparison, skipping connected pairs."""
        rows = left if left is right else sorted(left + right, key=lambda row: row.node)
        sketches = _sketch_matrix(rows)
        unvisited = np.arange(len(rows))
        while len(unvisited) > 1:
            component, unvisited = [unvisited[0]], unvisited[1:]
            for member in component:
                if not len(unvisited):
                    break
                is_match = (sketches[unvisited] == sketches[member]).sum(
                    axis=1
                ) >= self.least_matches
                component.extend(unvisited[is_match].tolist())
                unvisited = unvisited[~is_match]
            yield from (
                (rows[member].node, rows[component[0]].node) for member in component[1:]
            )

    def dense_path(self, sample: list) -> Iterator[tuple[int]]:
        """Yield the bucket's path if the sample's mean pairwise matches reach ``least_matches``."""
        sketches = _sketch_matrix(sample)
        n_matches = np.count_nonzero(sketches[:, None] == sketches) - sketches.size
        if 0 < n_matches >= self.least_matches * len(sample) * (len(sample) - 1):
            yield (sample[0].path,)

    @cached_property
    def _match_chances(self) -> np.ndarray:
        n, p = self.n_tokens, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def compute_sketches(tokens: np.ndarray) -> np.ndarray:
    """Reduce each token to one byte, which is enough to estimate how many tokens two sets share."""
    return (tokens >> 1).astype(np.uint8)


def find_candidate_edges(sets_df: DataFrame, config: ChosenPath) -> DataFrame:
    """Return (``node``, ``root``) edges that connect every candidate pair found in any run.

    ``sets_df`` must have a ``node`` column and packed binary ``tokens`` and ``sketch`` columns.
    """
    sketches_df = sets_df.select("node", "sketch")
    root_paths = np.random.default_rng([config.seed, 1]).integers(
        -(2**63), 2**63, config.runs
    )
    frontier_df = sets_df.withColumn(
        "paths", F.lit(root_paths.tolist()).cast("array<long>")
    )
    leaf_dfs, edge_dfs = [], []
    for prev_depth, depth in pairwise((0, *config.depths)):
        members_df = _split_buckets(frontier_df, depth - prev_depth, config)
        leaf_dfs.append(members_df.where(F.col("size") <= config.bucket_rows))
        oversized_df = members_df.where(F.col("size") > config.bucket_rows)
        if oversized_df.isEmpty():
            break
        sets_df = spill_to_storage(
            lookup_join(
                sets_df, oversized_df.select("node").distinct(), ["node"], "left_semi"
            )
        )
        dense_df, sparse_df = _split_by_density(oversized_df, sets_df, config)
        edge_dfs.append(dense_df.select("node", "root"))
        if depth == config.depths[-1] or sparse_df.isEmpty():
            leaf_dfs.append(sparse_df)
            break
        active_paths_df = sparse_df.groupBy("node").agg(
            F.collect_list("path").alias("paths")
        )
        frontier_df = sets_df.join(active_paths_df, "node")
    buckets_df = reduce(DataFrame.union, leaf_dfs).selectExpr(
        "path AS group", "size", "node"
    )
    blocks_df = assign_blocks(
        buckets_df.join(sketches_df, "node"), F.ceil(F.col("size") / config.tile_rows)
    )
    leaf_edges_df = map_tiles(
        blocks_df.drop("size"), config.connect, "node BIGINT, root BIGINT"
    )
    return reduce(DataFrame.union, edge_dfs, leaf_edges_df)


def _split_buckets(
    frontier_df: DataFrame, n_levels: int, config: ChosenPath
) -> DataFrame:
    """Return ``node``s sharing a ``path`` after ``n_levels``, with bucket ``size`` and ``root``."""
    paths_df = frontier_df.select("node", "tokens", "paths").mapInArrow(
        partial(config.extend, n_levels), "node BIGINT, path BIGINT"
    )
    # Deduplicate small buckets, since many runs produce buckets with identical members.
    dedup_key = F.expr(
        f"if(count(*) > {config.bucket_rows}, path, bit_xor(xxhash64(node)))"
    )
    buckets_df = (
        paths_df.groupBy("path")
        .agg(
            F.count("*").alias("size"),
            F.min("node").alias("root"),
            dedup_key.alias("identity"),
        )
        .where("size > 1")
        .groupBy("size", "root", "identity")
        .agg(F.min("path").alias("path"))
    )
    return spill_to_storage(
        lookup_join(paths_df, buckets_df.drop("identity"), ["path"])
    )


def _split_by_density(
    members_df: DataFrame, sets_df: DataFrame, config: ChosenPath
) -> list[DataFrame]:
    """Split members into dense and sparse buckets. Neither classification loses a pair."""
    sample_df = members_df.where(
        F.pmod(F.xxhash64("path", "node"), F.col("size")) < DENSITY_SAMPLE_ROWS
    )
    sketches_df = sample_df.join(sets_df.select("node", "sketch"), "node")
    dense_df = spill_to_storage(
        map_groups(sketches_df, ["path"], config.dense_path, "path BIGINT")
    )
    n_dense = dense_df.count()
    return [
        lookup_join(members_df, dense_df, ["path"], how, n_dense)
        for how in ("left_semi", "left_anti")
    ]


def _sketch_matrix(rows: list) -> np.ndarray:
    return np.frombuffer(b"".join(row.sketch for row in rows), np.uint8).reshape(
        len(rows), -1
    )
