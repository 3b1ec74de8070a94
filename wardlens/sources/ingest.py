"""Ingest raw CSV files into typed, column-pruned Parquet tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlens import storage
from wardlens.session import run_concurrently
from wardlens.sources.catalogue import (
    LABEL_TABLES,
    PATIENT_TABLES,
    SINGLE_LINE_TABLES,
    TABLE_SCHEMAS,
    get_default_catalogue,
)
from wardlens.sources.csv_files import CsvDataset, read_layouts
from wardlens.sources.extract import validate_label_columns


def ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tables: Sequence[str] = PATIENT_TABLES,
    catalogue: Mapping[str, Sequence[str]] | None = None,
    single_line: Collection[str] = SINGLE_LINE_TABLES,
) -> dict[str, DataFrame]:
    """Convert each input ``<table>.csv`` to ``<table>.parquet`` and return the written tables.

    Each table keeps the ``catalogue`` columns (by default its ``useful_columns``) that appear in
    its header. All-null columns are dropped, except in label tables. Missing tables are skipped,
    no rows are filtered, and a rerun overwrites the output, which is itself a valid extract.
    Files of the ``single_line`` tables are split across tasks, so their fields must not contain
    line breaks.
    """
    catalogue = get_default_catalogue() if catalogue is None else catalogue
    paths = {
        name: storage.join(input_dir, f"{name}.csv")
        for name in tables
        if name in catalogue
    }
    available_tables = [
        name for name, path in paths.items() if storage.exists(spark, path)
    ]
    layouts = read_layouts(spark, (paths[name] for name in available_tables))

    def ingest_table(name: str) -> DataFrame:
        dataset = CsvDataset.at(
            spark, paths[name], name in single_line, layouts[paths[name]]
        )
        validate_label_columns(name, dataset)
        columns = [
            column for column in catalogue[name] if dataset.some_file_has(column)
        ]
        column_types = TABLE_SCHEMAS[name].types if name in TABLE_SCHEMAS else {}
        df = dataset.read(
            {c: column_types.get(c, "STRING") for c in columns or catalogue[name]}
        )
        if name in LABEL_TABLES:
            return storage.store_table(df, output_dir, name)
        return _write_non_empty_columns(df, output_dir, name)

    return dict(
        zip(available_tables, run_concurrently(spark, ingest_table, available_tables))
    )


def _write_non_empty_columns(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Count non-null values during the write, then rewrite the table to drop any all-null columns.

    Parquet requires at least one column, so if every column is null they all stay in the files.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, *(F.count(column).alias(column) for column in df.columns)
    )
    stored_df = storage.store_table(observed_df, output_dir, name)
    non_empty_columns = [
        column for column, n_values in observation.get.items() if n_values
    ]
    if 0 < len(non_empty_columns) < len(df.columns):
        stored_df = storage.store_table(
            storage.materialize(stored_df.select(*non_empty_columns)), output_dir, name
        )
    return stored_df.select(*non_empty_columns)
