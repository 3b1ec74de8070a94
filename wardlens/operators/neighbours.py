"""Nearest-neighbour search by cosine similarity or distance, without broadcasting either side.

Base rows are clustered into cells, and nearby cells are grouped into bundles. A query is shuffled
once to each bundle containing cells it must probe. A task then compares one block of queries with
the probed cells in one block of base rows (together, a tile) and emits at most k matches per query.
Large bundles are split into several tiles along both sides, which bounds the work per task.

Queries have the columns ``id`` and ``vector``. Base rows also have a numeric ``value``, such as a
label, that is passed through to the queries they match. Results have the columns id, neighbour_id,
similarity, value and neighbour_rank. Similarities are compared after rounding, and ties are broken
by the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.sampling import random_key
from wardlens.functions.sparse import (
    SparseRows,
    from_list_array,
    slice_batches,
    to_list_array,
)
from wardlens.operators.joins import MAX_HOT_KEYS, lookup_join
from wardlens.operators.similarity import CosineSpace, Space
from wardlens.session import ship_package, create_local_dataframe
from wardlens.storage import materialize

ROWS_PER_CELL = 4096
ROWS_PER_PROBED_CELL = 512
# Large inputs get this many cells per square root of the row count, which balances the cost of
# routing a query against the cost of searching a cell.
CELLS_PER_SQRT_ROWS = 4
# With fewer cells than this, routing costs more than it saves, so the search is brute force.
MIN_CELLS = 4
# Growth factor for the number of cells probed per round, starting from a query's own bundle.
# The similarity threshold is tightened after each round.
PROBE_GROWTH = 16
SAMPLE_ROWS_PER_CELL = 64
TILE_ROWS = 65_536
# Approximate limit on the number of replicated rows that one task shuffles to tiles.
SENT_ROWS = 250_000
MIN_TILE_PAIRS = 4_000_000
BUFFER_PAIRS = 1_000_000
ROUTING_BATCH_PAIRS = 1 << 21
MAX_TASKS = 200_000
CALIBRATION_QUERIES = 400
SIMILARITY_DECIMALS = 9
# Added to a cell's upper bound so that rounding error never prunes a cell that should be searched.
BOUND_TOLERANCE = 1e-7

MATCH_SCHEMA = "id BIGINT, neighbour_id BIGINT, similarity DOUBLE, value DOUBLE"
RANKED_SCHEMA = f"{MATCH_SCHEMA}, neighbour_rank INT"


def nearest_neighbours(
    queries: DataFrame,
    base: DataFrame,
    k: int,
    kind: type[Space] = CosineSpace,
    decimals: int = SIMILARITY_DECIMALS,
) -> DataFrame:
    """Return the exact ``k`` nearest base rows for each query, or all of them if there are fewer.

    A query first searches its own cell. The k-th similarity found there becomes a threshold, and
    cells whose upper bound is below it are pruned. Remaining cells in the same bundle are searched
    in the same task, then the others, closest first, so that the threshold keeps rising. Pruning
    depends on the data: without cluster structure the number of comparisons, though not the output
    size, approaches that of a cross join.
    """
    index = _CellIndex.build(
        _limit_duplicate_vectors(_select_base_rows(base), k), kind, ROWS_PER_CELL
    )
    return (
        _empty_matches(base)
        if index is None
        else index.nearest(queries, _TopKSelector(k, decimals))
    )


def approx_nearest_neighbours(
    queries: DataFrame, base: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Return the approximate ``k`` nearest dense base rows by probing each query's closest cells.

    The number of probes needed to reach ``recall`` is calibrated on a sample of the queries.
    Similarities are returned with the same rounding that is used for ranking.
    """
    # The result depends on the cells here, so shuffle all rows to make the clustering independent
    # of the input order.
    index = _CellIndex.build(
        _first_copies(_select_base_rows(base), k), CosineSpace, ROWS_PER_PROBED_CELL
    )
    sample = _sample_vectors(queries, CALIBRATION_QUERIES)
    if index is None or not len(sample):
        return _empty_matches(base)
    selector = _TopKSelector(k, SIMILARITY_DECIMALS)
    matches = index.nearest(
        queries, selector, _estimate_probe_count(index, sample, selector, recall)
    )
    return matches.withColumn("similarity", selector.rounded)


def compute_neighbour_votes(neighbours: DataFrame, counts: Sequence[int]) -> DataFrame:
    """Return id and ``votes``, the mean value of the top n neighbours for each n in ``counts``.

    A single search for the largest count covers all smaller ones.
    """
    mean_exprs = (
        f"avg(value) FILTER (WHERE neighbour_rank <= {count})" for count in counts
    )
    return neighbours.groupBy("id").agg(
        F.expr(f"array({', '.join(mean_exprs)}) AS votes")
    )


@dataclass(frozen=True)
class _TopKSelector:
    """Selects each query's top ``k`` matches, using the same ordering within and across tiles."""

    k: int
    decimals: int

    @property
    def step(self) -> float:
        return 10.0**-self.decimals

    @property
    def rounded(self) -> Column:
        return F.rint(F.col("similarity") / self.step) * self.step

    def overall(self, matches: DataFrame) -> DataFrame:
        """Rank matches across tiles and keep the top k per id.

        Each tile already holds at most k per id, so no sorting or rounding precedes the shuffle.
        """
        rank_window = Window.partitionBy("id").orderBy(
            self.rounded.desc(), "neighbour_id"
        )
        repartitioned = matches.drop("neighbour_rank").repartition("id")
        ranked = repartitioned.withColumn(
            "neighbour_rank", F.row_number().over(rank_window)
        )
        return ranked.where(F.col("neighbour_rank") <= self.k)

    def floors(self, ranked: DataFrame) -> DataFrame:
        """Return id and ``floor``, a similarity threshold that at least k matches meet.

        The input may be ranked globally or per tile.
        """
        kth_matches = ranked.where(F.col("neighbour_rank") == self.k)
        # A window shares its sort with the join that follows; groupBy would add a hash table.
        row_number = F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("similarity"))
        )
        highest = kth_matches.withColumn("place", row_number).where("place = 1")
        return highest.selectExpr("id", "similarity AS floor")

    def in_tile(self, kind: type[Space], queries: pa.Table, base: pa.Table) -> pa.Table:
        """Return each query's top k matches by comparing it with every base row."""
        tile = _SearchTile(self, kind, queries, base)
        tile.compare(np.arange(len(queries)), np.arange(len(base)))
        return tile.matches().drop_columns("neighbour_rank")


class _SearchTile:
    """Holds one tile's queries and base rows, and the running top k matches per query id."""

    def __init__(
        self,
        selector: _TopKSelector,
        kind: type[Space],
        queries: pa.Table,
        base: pa.Table,
    ):
        self.best, self.kind = selector, kind
        self.vectors = queries["vector"].combine_chunks()
        self.offering = base.sort_by("id")
        # Queries with the same id share one slot because they share one list of neighbours.
        ids = queries["id"].combine_chunks().dictionary_encode("encode")
        self.ids = ids.dictionary
        self.slots = ids.indices.to_numpy()
        self.given_floors = queries["floor"].to_numpy()
        self.columns = np.full((len(self.ids), selector.k), -1, np.int32)
        self.similarities = np.full(self.columns.shape, -np.inf)

    def floors(self, query_indices: np.ndarray | slice) -> np.ndarray:
        return np.fmax(
            self.given_floors[query_indices],
            self.similarities[self.slots[query_indices], -1],
        )

    def visit(self, cells: pa.ListArray) -> None:
        """Compare each query with the base rows whose ``cell`` is among its ``cells``."""
        probes = SparseRows.from_arrow(cells)
        base_cells = self.offering["cell"].to_numpy()
        for cell in np.unique(base_cells):
            entries = np.flatnonzero(probes.columns == cell)
            query_indices = np.searchsorted(probes.offsets, entries, "right") - 1
            self.compare(query_indices, np.flatnonzero(base_cells == cell))

    def compare(self, query_indices: np.ndarray, base_indices: np.ndarray) -> None:
        """Compare the queries and base rows at these indices, in batches of bounded size."""
        if not (len(query_indices) and len(base_indices)):
            return
        # Batch queries of similar length together to minimize padding.
        query_indices = query_indices[
            pc.sort_indices(self.vectors.value_lengths().take(query_indices)).to_numpy()
        ]
        base_vectors = self.offering["vector"].take(base_indices).combine_chunks()
        find_candidates = self.kind.finder(
            base_vectors, self.best.k, 2 * self.best.step
        )
        batch_size = max(1, BUFFER_PAIRS // len(base_indices))
        for start in range(0, len(query_indices), batch_size):
            batch = query_indices[start : start + batch_size]
            rows, columns, similarities = find_candidates(
                self.vectors.take(batch), self.floors(batch)
            )
            self._admit(self.slots[batch][rows], base_indices[columns], similarities)

    def matches(self) -> pa.Table:
        slots, ranks = np.nonzero(self.columns >= 0)
        columns = self.columns[slots, ranks]
        return pa.table(
            {
                "id": self.ids.take(slots),
                "neighbour_id": self.offering["id"].take(columns),
                "similarity": self.similarities[slots, ranks],
                "value": self.offering["value"].take(columns),
                "neighbour_rank": np.int32(ranks) + 1,
            }
        )

    def _admit(
        self, slots: np.ndarray, columns: np.ndarray, similarities: np.ndarray
    ) -> None:
        """Merge candidate pairs into each slot's top k, breaking ties by the lower base index."""
        updated_slots = np.unique(slots)
        rows, ranks = np.nonzero(self.columns[updated_slots] >= 0)
        existing_indices = updated_slots[rows], ranks
        slots = np.append(slots, updated_slots[rows])
        columns = np.append(columns, self.columns[existing_indices])
        similarities = np.append(similarities, self.similarities[existing_indices])
        order = np.lexsort((columns, -np.rint(similarities / self.best.step), slots))
        slots = slots[order]
        ranks = np.arange(len(slots)) - np.searchsorted(slots, slots)
        in_top_k = ranks < self.best.k
        self.columns[slots[in_top_k], ranks[in_top_k]] = columns[order[in_top_k]]
        self.similarities[slots[in_top_k], ranks[in_top_k]] = similarities[
            order[in_top_k]
        ]


@dataclass(frozen=True)
class _QueryRouter:
    """Selects which of a query's ``n_closest`` cells may contain a match meeting its threshold."""

    space: Space
    radii: np.ndarray
    bundle_of: np.ndarray
    step: float
    n_closest: int

    def at_home(self, tile: _SearchTile, home_cells: np.ndarray) -> pa.ListArray:
        """Return the additional cells to probe in the bundle of each query's own cell."""
        cells = []
        batch_size = max(1, min(ROWS_PER_CELL, BUFFER_PAIRS // self.space.n_cells))
        for start in range(0, len(home_cells), batch_size):
            batch = slice(start, start + batch_size)
            closest, probe_mask = self._closest(
                tile.vectors[batch], tile.floors(batch), home_cells[batch, None]
            )
            cells.append(
                _select_cells(
                    closest, probe_mask & self._same_bundle(closest, home_cells[batch])
                )
            )
        return pa.concat_arrays(cells)

    def away(self, batch: pa.RecordBatch) -> tuple[pa.ListArray, np.ndarray]:
        """Return the cells to probe in other bundles, and all of the closest cells."""
        seen_cells = from_list_array(batch["done"]).astype(int)
        closest, probe_mask = self._closest(
            batch["vector"], batch["floor"].to_numpy(), seen_cells
        )
        probe_mask &= ~self._same_bundle(closest, batch["cell"].to_numpy())
        return _select_cells(closest, probe_mask), closest

    def _closest(
        self, vectors: pa.ListArray, thresholds: np.ndarray, seen_cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the closest cells and a mask of the unseen ones that may meet the threshold."""
        affinity = self.space.affinity(vectors)
        np.put_along_axis(affinity, seen_cells, np.inf, axis=1)
        closest = np.int32(np.argsort(-affinity, axis=1)[:, : self.n_closest])
        upper_bounds = np.take_along_axis(
            self.space.bounds(vectors, self.radii), closest, axis=1
        )
        probe_mask = upper_bounds + self.step + BOUND_TOLERANCE >= thresholds[:, None]
        probe_mask[:, : seen_cells.shape[1]] = False
        return closest, probe_mask

    def _same_bundle(self, cells: np.ndarray, home_cells: np.ndarray) -> np.ndarray:
        return self.bundle_of[cells] == self.bundle_of[home_cells, None]


@dataclass(frozen=True)
class _CellIndex:
    """Index of base rows by ``cell``, with the sizes of non-empty cells and the radii of all cells.

    A single-cell index needs no ``space``.
    """

    rows: DataFrame
    kind: type[Space]
    largest_partition: int
    cell_sizes: dict[int, int]
    space: Space | None = None
    radii: np.ndarray | None = None

    @classmethod
    def build(
        cls, base: DataFrame, kind: type[Space], rows_per_cell: int
    ) -> _CellIndex | None:
        """Build the index, or return None if ``base`` is empty. Scans ``base`` several times."""
        ship_package(base.sparkSession)
        partition_sizes = dict(
            base.groupBy(F.spark_partition_id()).count().collect()
        ).values()
        n_rows = sum(partition_sizes)
        if n_rows == 0:
            return None
        n_cells = math.ceil(
            min(n_rows / rows_per_cell, CELLS_PER_SQRT_ROWS * math.sqrt(n_rows))
        )
        if n_cells < MIN_CELLS:
            return cls(
                _assign_home_cell(base, None), kind, max(partition_sizes), {0: n_rows}
            )
        is_sampled = (
            F.pmod(random_key(["id"]), F.lit(n_rows)) < n_cells * SAMPLE_ROWS_PER_CELL
        )
        space = kind.fit(base.where(is_sampled), n_cells)

        def assign_cells(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [
                np.int32(space.home(batch["vector"])),
                space.radius(batch["vector"]) * 1.0,
            ]

        rows = materialize(
            _add_batch_columns(base, space, "cell INT, radius DOUBLE", assign_cells)
        )
        sizes, radii = {}, np.zeros(space.n_cells)
        for cell, size, radius in (
            rows.groupBy("cell").agg(F.count("*"), F.max("radius")).collect()
        ):
            sizes[cell], radii[cell] = size, radius
        return cls(rows.drop("radius"), kind, max(partition_sizes), sizes, space, radii)

    @cached_property
    def bundles(self) -> tuple[np.ndarray, list[int]]:
        """The cell-to-bundle mapping and the bundle sizes. A small base is spread over all cores."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        rows_per_core = sum(self.cell_sizes.values()) / cores
        cell_to_bundle = np.zeros(self.space.n_cells if self.space else 1, np.int32)
        sizes = [0]
        for cell in self.space.cells_by_nearness() if self.space else [0]:
            size = self.cell_sizes.get(cell, 0)
            if (
                size
                and sizes[-1]
                and (sizes[-1] >= rows_per_core or sizes[-1] + size > TILE_ROWS)
            ):
                sizes.append(0)
            cell_to_bundle[cell] = len(sizes) - 1
            sizes[-1] += size
        return cell_to_bundle, sizes

    def nearest(
        self, queries: DataFrame, selector: _TopKSelector, n_probes: int | None = None
    ) -> DataFrame:
        """Search each query's own bundle, then progressively more cells that may improve its top k.

        If ``n_probes`` is set, only that many of a query's closest cells are considered.
        """
        assigned = materialize(
            _assign_home_cell(queries.select("id", "vector"), self.space)
        )
        routed = assigned.selectExpr(
            "*",
            "double('-inf') AS floor",
            "array(cell) AS cells",
            "array(cell) AS seen",
        )
        cell_to_bundle, sizes = self.bundles
        max_probes = n_probes or len(cell_to_bundle)
        if max_probes == 1:
            return selector.overall(self._search(routed, selector))
        make_router = partial(
            _QueryRouter, self.space, self.radii, cell_to_bundle, selector.step
        )
        matches = self._search(routed, selector, make_router(max_probes))
        tile_counts = sorted(math.ceil(size / TILE_ROWS) for size in sizes)
        # Per-tile ranks give good thresholds, unless a bundle is too large to fit in one tile.
        if tile_counts[-1] > 1:
            matches = selector.overall(matches)
        n_probed = 1
        probe_limit = len(cell_to_bundle) // len(sizes)
        n_queries = assigned.count()
        while n_probed < max_probes:
            matches = materialize(matches)
            probe_limit = probe_limit * PROBE_GROWTH
            n_probed = probe_limit if 2 * probe_limit < max_probes else max_probes
            pending = routed.selectExpr("id", "vector", "cell", "seen AS done")
            pending = pending.join(selector.floors(matches), "id", "left").fillna(
                -math.inf, ["floor"]
            )
            pending = _repartition_for_replication(
                pending, n_queries * sum(tile_counts[-n_probed:])
            )
            routed = _route_queries(
                pending, make_router(n_probed), n_probed < max_probes
            )
            matches = selector.overall(matches.union(self._search(routed, selector)))
        return matches

    def _search(
        self,
        routed: DataFrame,
        selector: _TopKSelector,
        router: _QueryRouter | None = None,
    ) -> DataFrame:
        """Return each query's top matches in its ``cells`` that meet its ``floor``, ranked per tile.

        With a ``router``, queries probe their own cell and then the rest of its bundle.
        """
        spark, kind = routed.sparkSession, self.kind
        cell_to_bundle, _ = self.bundles
        query_counts = (
            _explode_by_bundle(routed.select("cells"), cell_to_bundle)
            .groupBy("bundle")
            .count()
        )
        splits, n_tasks = self._cuts(
            dict(query_counts.collect()), spark.sparkContext.defaultParallelism
        )
        tile_counts = [
            n_query_blocks * n_base_blocks
            for _, n_query_blocks, n_base_blocks in splits
        ]
        split_rows = (
            (*split, offset)
            for split, offset in zip(splits, accumulate(tile_counts, initial=0))
        )
        schema = "bundle INT, n_asking INT, n_offering INT, first INT"
        bundle_splits = create_local_dataframe(spark, split_rows, schema)

        def group_by_tile(rows: DataFrame, side: str, other_side: str) -> GroupedData:
            """Hash each row to one block of its side and replicate it to every opposite block."""
            replicated = lookup_join(
                rows, bundle_splits, ["bundle"], size=len(splits)
            ).selectExpr(
                "*",
                f"int(pmod(xxhash64(id), n_{side})) AS {side}",
                f"explode(sequence(0, n_{other_side} - 1)) AS {other_side}",
            )
            tile_expr = "first + asking * n_offering + offering AS tile"
            tiled = replicated.selectExpr(*rows.drop("bundle").columns, tile_expr)
            # Re-alias the columns to avoid ambiguous references, as both sides may share a source.
            tiled = tiled.toDF(*tiled.columns)
            return tiled.repartitionById(
                min(sum(tile_counts) or 1, n_tasks), "tile"
            ).groupBy("tile")

        def search_tile(query_table: pa.Table, base_table: pa.Table) -> pa.Table:
            tile = _SearchTile(selector, kind, query_table, base_table)
            if len(query_table) and len(base_table):
                cells = query_table["cells"].combine_chunks()
                tile.visit(cells)
                if router:
                    tile.visit(router.at_home(tile, cells.flatten().to_numpy()))
            return tile.matches()

        probes = _explode_by_bundle(
            routed.select("id", "vector", "floor", "cells"), cell_to_bundle
        )
        bundle_lookup = create_local_dataframe(
            spark, enumerate(cell_to_bundle.tolist()), "cell INT, bundle INT"
        )
        base = lookup_join(
            self._senders(splits), bundle_lookup, ["cell"], size=len(cell_to_bundle)
        )
        query_tiles = group_by_tile(probes, "asking", "offering")
        base_tiles = group_by_tile(base, "offering", "asking")
        return query_tiles.cogroup(base_tiles).applyInArrow(search_tile, RANKED_SCHEMA)

    def _senders(self, splits: list[tuple[int, int, int]]) -> DataFrame:
        """Return the base rows, repartitioned only if a task might shuffle too many replicas."""
        _, sizes = self.bundles
        if all(
            self.largest_partition * n_blocks <= SENT_ROWS for _, n_blocks, _ in splits
        ):
            return self.rows
        return _repartition_for_replication(
            self.rows, sum(sizes[bundle] * n_blocks for bundle, n_blocks, _ in splits)
        )

    def _cuts(
        self, query_counts: dict[int, int], cores: int
    ) -> tuple[list[tuple[int, int, int]], int]:
        """Return the number of query and base blocks for each bundle, and the task count."""
        _, sizes = self.bundles
        workloads = [
            (bundle, n_queries, sizes[bundle])
            for bundle, n_queries in query_counts.items()
        ]
        n_pairs = sum(n_queries * size for _, n_queries, size in workloads)
        block_size = min(TILE_ROWS, math.sqrt(max(n_pairs / cores, MIN_TILE_PAIRS)))
        splits = [
            (bundle, *_compute_tile_splits(n_queries, size, block_size))
            for bundle, n_queries, size in workloads
        ]
        return splits, min(math.ceil(2 * n_pairs / block_size**2) or 1, MAX_TASKS)


def _select_base_rows(base: DataFrame) -> DataFrame:
    return base.select("id", "vector", F.col("value").cast("double"))


def _first_copies(base: DataFrame, k: int) -> DataFrame:
    """Keep the k smallest ids of each set of duplicate vectors, as no others can be neighbours.

    Duplicates are identified by a 128-bit hash, which sorts much faster than the vectors.
    """
    duplicate_window = Window.partitionBy(
        F.xxhash64("vector"), F.xxhash64(F.reverse("vector"), "vector")
    )
    numbered = base.withColumn(
        "copy", F.row_number().over(duplicate_window.orderBy("id"))
    )
    return materialize(numbered.where(F.col("copy") <= k).drop("copy"))


def _limit_duplicate_vectors(base: DataFrame, k: int) -> DataFrame:
    """Apply ``_first_copies``, shuffling only the vectors whose hash occurs more than k times.

    Those hashes are broadcast. If there are too many to broadcast, all vectors are shuffled.
    """
    base, vector_hash = materialize(base), F.xxhash64("vector")
    counts = base.groupBy(vector_hash.alias("digest")).count()
    hot_keys = materialize(counts.where(F.col("count") > k).select("digest"))
    n_hot_keys = hot_keys.count()
    if n_hot_keys == 0:
        return base
    if n_hot_keys > MAX_HOT_KEYS:
        return _first_copies(base, k)
    hot_rows, other_rows = (
        base.join(F.broadcast(hot_keys), vector_hash == F.col("digest"), how)
        for how in ("semi", "anti")
    )
    return other_rows.union(_first_copies(hot_rows, k))


def _compute_tile_splits(
    n_queries: int, n_rows: int, block_size: float
) -> tuple[int, int]:
    """Return a bundle's query and base block counts for tiles of about ``block_size**2`` pairs.

    Each block on one side replicates the other side, so counts are only rounded up to respect
    ``TILE_ROWS``.
    """
    n_tiles = round(n_queries * n_rows / block_size**2)
    n_base_blocks = max(
        math.ceil(n_rows / TILE_ROWS), min(n_tiles, int(n_rows / block_size))
    )
    return (
        max(math.ceil(n_queries / TILE_ROWS), round(n_tiles / n_base_blocks)),
        n_base_blocks,
    )


def _route_queries(
    queries: DataFrame, router: _QueryRouter, track_seen: bool
) -> DataFrame:
    """Add ``cells``, the candidate cells to probe outside the bundle of a query's own ``cell``.

    With ``track_seen``, ``seen`` lists all of the closest cells so the next round can skip them.
    """

    def route_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        cells, closest = router.away(batch)
        return [cells, to_list_array(closest if track_seen else closest[:, :0])]

    schema = "cells ARRAY<INT>, seen ARRAY<INT>"
    return materialize(
        _add_batch_columns(queries, router.space, schema, route_batch).drop("done")
    )


def _select_cells(cells: np.ndarray, wanted: np.ndarray) -> pa.ListArray:
    """Return each row's ``wanted`` cells, sorted so that many lists are equal and compress well."""
    sorted_cells = np.sort(np.where(wanted, cells, -1), axis=1)
    return pa.ListArray.from_arrays(
        np.cumsum([0, *wanted.sum(axis=1)]), sorted_cells[sorted_cells >= 0]
    )


def _repartition_for_replication(rows: DataFrame, n_copies: int) -> DataFrame:
    """Repartition ``rows`` so that no task has to buffer too many of the ``n_copies`` replicas."""
    if n_copies <= SENT_ROWS:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        min(max(cores, math.ceil(n_copies / SENT_ROWS)), MAX_TASKS), "id"
    )


def _explode_by_bundle(routed: DataFrame, cell_to_bundle: np.ndarray) -> DataFrame:
    """Return one row per query and probed ``bundle``, with ``cells`` limited to that bundle."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, max(1, BUFFER_PAIRS // len(cell_to_bundle))
        ):
            probes = SparseRows.from_arrow(batch["cells"])
            keys = (
                probes.entry_rows * len(cell_to_bundle) + cell_to_bundle[probes.columns]
            )
            order = np.argsort(keys, kind="stable")
            starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
            rows, bundles = np.divmod(keys[order[starts]], len(cell_to_bundle))
            cells = pa.ListArray.from_arrays(
                np.append(starts, len(keys)), probes.columns[order]
            )
            columns = {
                name: batch[name].take(rows) for name in passthrough_schema.names
            }
            yield pa.record_batch(
                columns | {"cells": cells, "bundle": np.int32(bundles)}
            )

    passthrough_schema = routed.drop("cells").schema
    added_schema = StructType.fromDDL("cells ARRAY<INT>, bundle INT")
    return routed.mapInArrow(
        explode_batches, StructType([*passthrough_schema, *added_schema])
    )


def _empty_matches(base: DataFrame) -> DataFrame:
    return create_local_dataframe(base.sparkSession, [], RANKED_SCHEMA)


def _assign_home_cell(rows: DataFrame, space: Space | None) -> DataFrame:
    if space is None:
        return rows.withColumn("cell", F.lit(0))
    return _add_batch_columns(
        rows, space, "cell INT", lambda b: [np.int32(space.home(b["vector"]))]
    )


def _add_batch_columns(
    rows: DataFrame, space: Space, schema: str, compute: Callable
) -> DataFrame:
    """Add computed columns in batches small enough for a row-by-cell matrix to fit in memory."""
    added_schema = StructType.fromDDL(schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, max(1, ROUTING_BATCH_PAIRS // space.n_cells)
        ):
            yield pa.record_batch(
                batch.columns + compute(batch), batch.column_names + added_schema.names
            )

    return rows.mapInArrow(append_columns, StructType([*rows.schema, *added_schema]))


def _sample_vectors(rows: DataFrame, size: int) -> pa.ListArray:
    """Collect the vectors of at most ``size`` random rows, used only to tune the search."""
    sample = rows.orderBy(random_key(["id"])).limit(size)
    return sample.select("vector").toArrow()["vector"].combine_chunks()


def _estimate_probe_count(
    index: _CellIndex, sample: pa.ListArray, selector: _TopKSelector, recall: float
) -> int:
    """Estimate how many of its closest cells a query must probe to reach the target ``recall``."""
    if index.space is None:
        return 1
    thresholds = np.full(len(sample), -np.inf)
    queries = pa.table(
        {"id": np.arange(len(sample)), "vector": sample, "floor": thresholds}
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from selector.in_tile(
                CosineSpace, queries, pa.table(batch)
            ).to_batches()

    cells_as_values = index.rows.selectExpr("id", "vector", "double(cell) AS value")
    ground_truth = selector.overall(
        cells_as_values.mapInArrow(brute_force_search, MATCH_SCHEMA)
    ).toArrow()
    cell_ranks = np.argsort(np.argsort(-index.space.affinity(sample), axis=1), axis=1)
    required_probes = (
        cell_ranks[
            ground_truth["id"].to_numpy(), ground_truth["value"].to_numpy().astype(int)
        ]
        + 1
    )
    return int(np.quantile(required_probes, recall, method="higher"))
