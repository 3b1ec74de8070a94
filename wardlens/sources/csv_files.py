"""Read and write CSV files with a header, preserving string values exactly."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardlens import storage
from wardlens.session import ship_package, create_local_dataframe

HEADER_BYTES = 1 << 14


@dataclass(frozen=True)
class CsvLayout:
    """Lowercase column names and line separator, parsed from a file's header."""

    columns: tuple[str, ...]
    line_end: str


FilesByLayout = Mapping[CsvLayout, list[str]]


@dataclass(frozen=True)
class CsvDataset:
    """A single CSV file, or a directory of CSV files whose layouts may differ.

    A file whose quoted fields may contain line breaks is not splittable and must be read by one
    task. With ``single_line`` set, files are split across tasks, and a record that spans multiple
    lines or has the wrong number of fields fails the read.
    """

    spark: SparkSession
    files: FilesByLayout
    single_line: bool = False

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        single_line: bool = False,
        files: FilesByLayout | None = None,
    ) -> CsvDataset:
        """Open the dataset at ``path``. Pass ``files`` to reuse a ``read_layouts`` result."""
        if files is None:
            files = read_layouts(spark, [path])[path]
        files_with_header = {
            layout: paths for layout, paths in files.items() if layout.columns
        }
        return cls(spark, files_with_header, single_line)

    def some_file_has(self, column: str) -> bool:
        return any(column in layout.columns for layout in self.files)

    def every_file_has(self, column: str) -> bool:
        return bool(self.files) and all(
            column in layout.columns for layout in self.files
        )

    def read(self, column_types: Mapping[str, str]) -> DataFrame:
        """Read the given columns as their declared types, filling missing columns with null.

        Empty strings and numeric NaN become null. An invalid value in a numeric column fails
        the read.
        """
        if not self.files:
            schema = ", ".join(
                f"{column} {kind}" for column, kind in column_types.items()
            )
            return create_local_dataframe(self.spark, [], schema)
        return reduce(
            DataFrame.union,
            (self._read_files(layout, column_types) for layout in self.files),
        )

    def _read_files(
        self, layout: CsvLayout, column_types: Mapping[str, str]
    ) -> DataFrame:
        names = layout.columns
        fields = [
            f"{name}_{i}" if name in names[:i] else name for i, name in enumerate(names)
        ]
        strict_options = {"mode": "FAILFAST", "columnPruning": False}
        multiline_options = {"multiLine": True, "lineSep": layout.line_end}
        raw_df = self.spark.read.options(
            **strict_options if self.single_line else multiline_options
        ).csv(
            self.files[layout],
            StructType([StructField(field, StringType()) for field in fields]),
            header=True,
            escape='"',
        )
        return raw_df.selectExpr(
            *(
                f"{_build_cast_expr(name, kind) if name in fields else f'CAST(NULL AS {kind})'} AS `{name}`"
                for name, kind in column_types.items()
            )
        )


def write_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Write ``rows`` to ``<folder>/<name>.csv``, with a header in every part file."""
    rows.write.csv(
        storage.join(folder, f"{name}.csv"),
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_layouts(spark: SparkSession, paths: Iterable[str]) -> dict[str, FilesByLayout]:
    """Group each dataset's files by layout, using one Spark job for all multi-file datasets."""
    listings = {path: storage.list_data_files(spark, path) for path in paths}
    layouts = {
        path: _by_layout(spark, files)
        for path, files in listings.items()
        if len(files) < 2
    }
    dataset_by_file = {
        file: path
        for path in listings
        if path not in layouts
        for file in listings[path]
    }
    for layout, files in _by_layout(spark, list(dataset_by_file)).items():
        for file in files:
            layouts.setdefault(dataset_by_file[file], {}).setdefault(layout, []).append(
                file
            )
    return layouts


def _by_layout(spark: SparkSession, paths: list[str]) -> dict[CsvLayout, list[str]]:
    """Group files by layout. With multiple files, the headers are read on the executors."""
    if len(paths) < 2:
        return {
            _parse_layout(path, storage.read_bytes(spark, path, HEADER_BYTES)): [path]
            for path in paths
        }
    ship_package(spark)

    @F.udf("columns ARRAY<STRING>, line_end STRING", useArrow=True)
    def read_layout(path: str) -> tuple[list[str], str]:
        fs, fs_path = FileSystem.from_uri(quote(path, safe=":/@"))
        with fs.open_input_stream(fs_path) as stream:
            layout = _parse_layout(path, stream.read(HEADER_BYTES))
        return list(layout.columns), layout.line_end

    files_df = create_local_dataframe(spark, zip(paths), "path STRING").withColumn(
        "layout", read_layout("path")
    )
    groups = (
        files_df.groupBy("layout").agg(F.sort_array(F.collect_list("path"))).collect()
    )
    return {
        CsvLayout(tuple(layout.columns), layout.line_end): files
        for layout, files in groups
    }


def _parse_layout(path: str, start: bytes) -> CsvLayout:
    header, line_end = re.match(rb"([^\r\n]*)(\r\n|\r|\n|)", start).groups()
    if len(header) >= HEADER_BYTES - 1:
        raise ValueError(f"{path} does not start with a CSV header")
    columns = next(csv.reader([header.decode("utf-8-sig")]))
    return CsvLayout(
        tuple(column.strip().lower() for column in columns), line_end.decode() or "\n"
    )


def _build_cast_expr(name: str, kind: str) -> str:
    """Build SQL to cast a string column to ``kind``. Exports often write integer 4 as ``4.0``."""
    field = f"`{name}`"
    if kind == "STRING":
        return field
    integer_cast = f"try_cast(regexp_replace({field}, '[.]0*$', '') AS {kind})"
    error_expr = f"raise_error(concat('{name} is not a valid {kind}: ', {field}))"
    has_value = f"lower(trim({field})) NOT IN ('', 'nan')"
    fallback_expr = (
        f"CASE WHEN {has_value} THEN coalesce({integer_cast}, {error_expr}) END"
    )
    cast_expr = f"coalesce(try_cast({field} AS {kind}), {fallback_expr})"
    return f"nanvl({cast_expr}, NULL)" if kind == "DOUBLE" else cast_expr
