"""Batches of sparse rows within a task, stored as NumPy arrays in compressed sparse row (CSR) format."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# At or above this fraction of non-zeros, dense matrix multiplication is faster.
DENSITY_THRESHOLD = 0.1
# Approximate number of elements a sparse product gathers at a time, sized to fit the CPU cache.
MAX_GATHER_ELEMENTS = 65_536


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` has entries ``offsets[i]:offsets[i + 1]``; all are 1 if ``values`` is None."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray | None = None

    @classmethod
    def from_arrow(
        cls, ids: pa.ListArray, values: pa.ListArray | None = None
    ) -> SparseRows:
        offsets = ids.offsets.to_numpy().astype(np.int64)
        flat_values = None if values is None else values.flatten().to_numpy()
        return cls(offsets - offsets[0], ids.flatten().to_numpy(), flat_values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def entry_rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def entry_values(self) -> np.ndarray:
        return (
            np.ones(len(self.columns), np.float32)
            if self.values is None
            else self.values
        )

    def take(self, rows: np.ndarray) -> SparseRows:
        starts = self.offsets[rows]
        stops = self.offsets[rows + 1]
        entries = spans(starts, stops)
        offsets = np.concatenate([[0], np.cumsum(stops - starts)])
        values = None if self.values is None else self.values[entries]
        return SparseRows(offsets, self.columns[entries], values)

    def times(self, factors: np.ndarray) -> np.ndarray:
        """Return the matrix product ``self @ factors``, in time linear in the number of entries."""
        if self._is_dense(len(factors)):
            return self._dense(len(factors)) @ factors
        sizes = self.sizes
        product = np.zeros((len(self), factors.shape[1]))
        order = np.argsort(sizes)
        for bucket in np.split(order, np.flatnonzero(np.diff(sizes[order], prepend=0)))[
            1:
        ]:
            entries = self.offsets[bucket] + np.arange(sizes[bucket[0]])[:, None]
            chunk_size = 1 + MAX_GATHER_ELEMENTS // (len(entries) * factors.shape[1])
            for start in range(0, len(bucket), chunk_size):
                chunk = entries[:, start : start + chunk_size]
                terms = factors.take(self.columns.take(chunk), axis=0)
                if self.values is not None:
                    terms = terms * self.values.take(chunk).astype(float)[..., None]
                product[bucket[start : start + chunk_size]] = terms.sum(
                    axis=0, dtype=float
                )
        return product

    def add_transposed_times(self, factors: np.ndarray, out: np.ndarray) -> None:
        """Add the product of this matrix's transpose and ``factors`` to ``out`` in place."""
        if self._is_dense(len(out)):
            out += self._dense(len(out)).T @ factors
            return
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(len(out))), kind="stable"
        )
        starts = np.flatnonzero(np.diff(self.columns[order], prepend=-1))
        values = None if self.values is None else self.values[order]
        transposed = SparseRows(
            np.append(starts, len(order)), self.entry_rows[order], values
        )
        out[self.columns[order[starts]]] += transposed.times(factors)

    def _is_dense(self, width: int) -> bool:
        return len(self.columns) >= DENSITY_THRESHOLD * len(self) * width

    def _dense(self, width: int) -> np.ndarray:
        dense = np.zeros((len(self), width))
        dense[self.entry_rows, self.columns] = self.entry_values
        return dense


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``max_rows`` rows, to bound memory use when it is high per row."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``starts[i]:stops[i]``."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a dense matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def from_list_array(list_array: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a dense float64 matrix."""
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
