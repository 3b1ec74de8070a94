"""Ingestion jobs for CSV files, incremental deliveries and streaming feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.profiles import profile_columns
from wardlens.operators.stored_matrix import StoredMatrix
from wardlens.sources.catalogue import (
    SINGLE_LINE_TABLES,
    get_default_catalogue,
    read_catalogue,
)
from wardlens.sources.extract import Extract
from wardlens.sources.ingest import ingest
from wardlens.streaming import jobs
from wardlens.streaming.feed import Feed

STREAMING_TABLES = {
    "feature_bags": jobs.stream_feature_bags,
    "person_years": jobs.stream_person_years,
    "concept_prevalence": jobs.stream_concept_prevalence,
    "feature_risk": jobs.stream_feature_risk,
    "person_scores": jobs.stream_person_scores,
}


def ingest_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    catalogue_file: str | None = None,
    all_columns: bool = False,
    single_line: Sequence[str] = SINGLE_LINE_TABLES,
) -> DataFrame:
    """Ingest a directory of CSV files as pruned, typed tables and profile the stored columns.

    ``single_line`` lists the tables with no embedded newlines, whose files are read in splits.
    """
    if catalogue_file is None:
        catalogue = get_default_catalogue(all_columns)
    else:
        catalogue = read_catalogue(spark, catalogue_file, all_columns)
    ingested_tables = ingest(
        spark, input_dir, output_dir, list(catalogue), catalogue, single_line
    )
    return profile_columns(spark, ingested_tables)


def merge_delivery(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Merge an extract into the matrix in ``output_dir`` and count the features added per row."""
    matrix = StoredMatrix(spark, output_dir)
    matrix.merge(Extract(spark, input_dir), delivery=input_dir)
    return matrix.rows(delivery=input_dir)


def follow_feed(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    table: str,
    interval: str | None = None,
) -> DataFrame:
    """Update a streaming table from new files, running continuously if ``interval`` is set."""
    if table not in STREAMING_TABLES:
        raise ValueError(f"unknown table {table}; choose from {list(STREAMING_TABLES)}")
    source = Feed(spark, landing_dir, interval=interval)
    return STREAMING_TABLES[table](
        source, Extract(spark, input_dir), output_dir
    ).await_result()
