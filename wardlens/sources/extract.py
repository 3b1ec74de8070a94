"""Read an extract: a directory with each table stored as ``<table>.parquet`` or ``<table>.csv``."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from wardlens import storage
from wardlens.session import create_local_dataframe
from wardlens.sources.catalogue import LABEL_TABLES, SINGLE_LINE_TABLES, TABLE_SCHEMAS
from wardlens.sources.csv_files import CsvDataset

Tables = Mapping[str, DataFrame]

REQUIRED_TABLES = ("person", *LABEL_TABLES)


class Extract(Tables):
    """Mapping of table names to DataFrames, loaded lazily with their declared schemas.

    A missing event or concept table is read as empty, and a missing column as null. The person
    and label tables are required and raise on access if missing. CSV files of the
    ``single_line`` tables are split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        single_line: Collection[str] = SINGLE_LINE_TABLES,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.single_line = single_line
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)

    def _open(self, name: str) -> DataFrame:
        table_spec = TABLE_SCHEMAS[name]
        base_path = storage.join(self.folder, name)
        if storage.exists(self.spark, f"{base_path}.parquet"):
            return storage.load_table(self.spark, self.folder, name, table_spec.schema)
        if storage.exists(self.spark, f"{base_path}.csv"):
            dataset = CsvDataset.at(
                self.spark, f"{base_path}.csv", name in self.single_line
            )
            validate_label_columns(name, dataset)
            return dataset.read(table_spec.types)
        if name in REQUIRED_TABLES:
            raise FileNotFoundError(f"{self.folder} has no {name} table")
        return create_local_dataframe(self.spark, [], table_spec.schema)


def validate_label_columns(name: str, dataset: CsvDataset) -> None:
    """Raise if a label file lacks a required column, as reading it as null would change labels."""
    required = TABLE_SCHEMAS[name].useful_columns if name in LABEL_TABLES else []
    if missing := [column for column in required if not dataset.every_file_has(column)]:
        raise ValueError(f"label file {name} lacks {', '.join(missing)}")
