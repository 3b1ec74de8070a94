"""Jobs that profile and validate an extract before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import storage
from wardlens.operators.audit import summarise_quality_checks, find_invalid_events
from wardlens.operators.features import (
    CLINICAL_COLUMNS,
    DEFAULT_COLUMNS,
    WIDE_COLUMNS,
    FeatureColumns,
    column_names,
    deduplicate_cells,
    extract_feature_cells,
    get_source_table,
)
from wardlens.operators.profiles import approx_distinct, compute_matrix_shapes
from wardlens.operators.risk import ALLOW_LIST_THRESHOLD
from wardlens.session import create_local_dataframe
from wardlens.sources.allow_lists import read_allow_lists
from wardlens.sources.extract import Extract


def vocabulary_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the distinct values and the allowed values in each candidate feature column."""
    tables = Extract(spark, input_dir)
    vocabulary_df = deduplicate_cells(
        extract_feature_cells(tables, WIDE_COLUMNS, keys=())
    )
    counts_df = (
        read_allow_lists(tables)
        .mark(vocabulary_df)
        .groupBy("feature_col")
        .agg(F.count("*").alias("n_values"), F.count_if("allowed").alias("n_allowed"))
    )
    profile_df = _fill_missing_counts(counts_df, WIDE_COLUMNS)
    return profile_df.select(get_source_table(WIDE_COLUMNS).alias("table_name"), "*")


def matrix_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile matrix shape and sparsity for the default, all-column and allow-listed settings."""
    tables = Extract(spark, input_dir)
    cells_df = read_allow_lists(tables).mark(
        extract_feature_cells(tables, WIDE_COLUMNS)
    )
    is_default_column = F.col("feature_col").isin(column_names(DEFAULT_COLUMNS))
    filters_by_setting = {
        "default": is_default_column,
        "all_columns": F.lit(True),
        "allow_listed": is_default_column & F.col("allowed"),
    }
    return compute_matrix_shapes(cells_df, tables["person"], filters_by_setting)


def dropped_event_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid events to the ``quarantine`` table and count them by table and failed check."""
    tables = Extract(spark, input_dir)
    output_dir = output_dir or storage.new_temp_path(spark, "audit")
    invalid_df = find_invalid_events(tables, read_allow_lists(tables))
    return summarise_quality_checks(
        tables, storage.store_table(invalid_df, output_dir, "quarantine")
    )


def approx_concept_prevalence(
    spark: SparkSession, input_dir: str, threshold: int = ALLOW_LIST_THRESHOLD
) -> DataFrame:
    """Estimate the distinct patient count per clinical concept. Only sketches are shuffled."""
    cells_df = extract_feature_cells(
        Extract(spark, input_dir), CLINICAL_COLUMNS
    ).dropna()
    # With this many sketches, tasks use sort-based aggregation; numeric key first sorts faster.
    estimates_df = approx_distinct(
        cells_df, ["feature_val", "feature_col"], approx_persons="person_id"
    )
    return estimates_df.selectExpr(
        "feature_col",
        "feature_val AS concept_id",
        "approx_persons",
        f"approx_persons > {threshold} AS qualifies",
    )


def approx_matrix_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many columns and non-zeros each feature column would add to the matrix."""
    cells_df = extract_feature_cells(Extract(spark, input_dir)).dropna()
    estimates_df = approx_distinct(
        cells_df,
        ["feature_col"],
        salts=64,
        approx_values="feature_val",
        approx_persons="person_id",
        approx_nonzero="xxhash64(person_id, feature_val)",
    )
    return _fill_missing_counts(estimates_df, DEFAULT_COLUMNS)


def _fill_missing_counts(counts: DataFrame, columns: FeatureColumns) -> DataFrame:
    """Return ``counts`` by feature_col, adding zero-filled rows for any missing columns."""
    names_df = create_local_dataframe(
        counts.sparkSession, zip(column_names(columns)), "feature_col STRING"
    )
    return names_df.join(counts, "feature_col", "left").fillna(0)
