"""Read two-dimensional ``.npy`` files in slices so that no task has to load a whole matrix."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from wardlens import storage
from wardlens.functions.sparse import to_list_array
from wardlens.session import ship_package

HEADER_BYTES = 1 << 14
SLICE_BYTES = 1 << 25


@dataclass(frozen=True)
class NpyHeader:
    """Header metadata of a ``.npy`` file, used to locate any row by byte offset."""

    uri: str
    n_rows: int
    width: int
    by_columns: bool
    dtype: np.dtype
    data_offset: int

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> NpyHeader:
        header = io.BytesIO(storage.read_bytes(spark, path, HEADER_BYTES))
        if np.lib.format.read_magic(header) == (1, 0):
            shape, fortran_order, dtype = np.lib.format.read_array_header_1_0(header)
        else:
            shape, fortran_order, dtype = np.lib.format.read_array_header_2_0(header)
        if len(shape) != 2 or dtype.kind not in "biuf":
            raise ValueError(f"{path} is not a numeric matrix")
        return cls(
            storage.uri(spark, path), *shape, fortran_order, dtype, header.tell()
        )

    def read(self, spark: SparkSession, first_id: int = 0) -> DataFrame:
        """Read the matrix as (row_id, features) rows, with row_id starting at ``first_id``."""
        ship_package(spark)
        rows_per_slice = max(1, SLICE_BYTES // max(1, self.width * self.dtype.itemsize))

        def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                rows = self._slice(start, min(rows_per_slice, self.n_rows - start))
                row_ids = first_id + start + np.arange(len(rows))
                yield pa.record_batch(
                    {"row_id": row_ids, "features": to_list_array(np.float32(rows))}
                )

        offsets_df = spark.range(
            0,
            self.n_rows,
            rows_per_slice,
            max(1, math.ceil(self.n_rows / rows_per_slice)),
        )
        return offsets_df.mapInArrow(
            read_slices, "row_id BIGINT, features ARRAY<FLOAT>"
        )

    def _slice(self, start: int, n_rows: int) -> np.ndarray:
        fs, path = FileSystem.from_uri(self.uri)
        with fs.open_input_file(path) as file:

            def read_values(offset: int, count: int) -> np.ndarray:
                item_size = self.dtype.itemsize
                buffer = file.read_at(
                    count * item_size, self.data_offset + offset * item_size
                )
                return np.frombuffer(buffer, self.dtype)

            if self.by_columns:
                column_offsets = range(start, self.n_rows * self.width, self.n_rows)
                return np.column_stack(
                    [read_values(offset, n_rows) for offset in column_offsets]
                )
            return read_values(start * self.width, n_rows * self.width).reshape(
                n_rows, self.width
            )
