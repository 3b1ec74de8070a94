"""Size, completeness and sparsity profiles for tables, vocabularies and matrices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.features import FEATURE_KEYS, deduplicate_cells
from wardlens.session import create_local_dataframe

# HyperLogLog with 2**14 registers has a standard error of 0.8%, and is near exact on small sets.
SKETCH_BITS = 14

_VALUE_COLUMN_BY_TYPE = {"string": "text", "bigint": "whole", "double": "real"}
_CELL_SCHEMA = "number INT, text STRING, whole BIGINT, real DOUBLE"


def approx_distinct(
    df: DataFrame, group_cols: Sequence[str], salts: int = 1, **exprs: str
) -> DataFrame:
    """Return n_rows and a HyperLogLog distinct count of each bigint expression, per group.

    When there are few groups, use ``salts`` to spread the merging of per-partition sketches over
    that many tasks per group.
    """
    sketches = {
        name: f"hll_sketch_agg({expr}, {SKETCH_BITS})" for name, expr in exprs.items()
    }
    n_rows = F.count("*").alias("n_rows")
    if salts > 1:
        salted = df.withColumn("salt", F.spark_partition_id() % salts).groupBy(
            *group_cols, "salt"
        )
        df = salted.agg(n_rows, *(F.expr(sketches[name]).alias(name) for name in exprs))
        sketches = {name: f"hll_union_agg({name})" for name in exprs}
        n_rows = F.sum("n_rows").alias("n_rows")
    estimates = (
        F.expr(f"hll_sketch_estimate({sketches[name]}) AS {name}") for name in exprs
    )
    return df.groupBy(*group_cols).agg(n_rows, *estimates)


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return n_rows, n_values, n_distinct and (for strings) n_chars for each column of each table.

    All cells are counted by value in a single aggregation, regardless of the number of columns.
    """
    columns, cell_dfs = [], [create_local_dataframe(spark, [], _CELL_SCHEMA)]
    for name, table in tables.items():
        if table.columns:
            cell_dfs.append(_unpivot_typed_cells(table, first_number=len(columns)))
            columns += [
                (name, column, dtype == "string") for column, dtype in table.dtypes
            ]
    value_counts = (
        reduce(DataFrame.union, cell_dfs)
        .groupBy("number", *_VALUE_COLUMN_BY_TYPE.values())
        .count()
    )
    is_not_null = " OR ".join(
        f"{value_col} IS NOT NULL" for value_col in _VALUE_COLUMN_BY_TYPE.values()
    )
    column_stats = value_counts.groupBy("number").agg(
        F.expr("sum(count) AS n_rows"),
        F.expr(f"sum(if({is_not_null}, count, 0)) AS n_values"),
        F.expr(f"count_if({is_not_null}) AS n_distinct"),
        F.expr("sum(count * length(text)) AS n_chars"),
    )
    schema = "number INT, table_name STRING, column_name STRING, is_text BOOLEAN"
    metadata = create_local_dataframe(
        spark, ((index, *column) for index, column in enumerate(columns)), schema
    )
    profile = metadata.join(column_stats, "number", "left").fillna(0)
    n_chars = F.when(F.col("is_text"), F.col("n_chars"))
    return profile.withColumn("n_chars", n_chars).drop("number", "is_text")


def _unpivot_typed_cells(table: DataFrame, first_number: int) -> DataFrame:
    """Unpivot to one row per cell, with its column number and its value in the column for its type."""

    def build_cell_expr(index: int, column: str, dtype: str) -> str:
        target_type = dtype if dtype in _VALUE_COLUMN_BY_TYPE else "bigint"
        return f"{index}, " + ", ".join(
            f"{t}({column if t == target_type else 'NULL'})"
            for t in _VALUE_COLUMN_BY_TYPE
        )

    stack_args = ", ".join(
        build_cell_expr(i, *field) for i, field in enumerate(table.dtypes, first_number)
    )
    return table.selectExpr(f"stack({len(table.columns)}, {stack_args})")


def compute_matrix_shapes(
    cells: DataFrame, person: DataFrame, settings: Mapping[str, Column]
) -> DataFrame:
    """Compute the person-by-feature matrix's shape and sparsity per setting, without building it.

    A setting is a predicate on a cell's feature. All settings share the same two aggregations.
    """
    names = list(settings)
    flagged = cells.select(
        "person_id", *FEATURE_KEYS, *(settings[name].alias(name) for name in names)
    )
    counts = [F.count_if(name).alias(name) for name in names]

    def unpivot_settings(wide_df: DataFrame, value_col: str) -> DataFrame:
        return wide_df.unpivot([], names, "setting", value_col)

    widths = unpivot_settings(
        deduplicate_cells(flagged.drop("person_id")).agg(*counts), "width"
    )
    per_person = deduplicate_cells(flagged).groupBy("person_id").agg(*counts)
    row_sizes = (
        person.select("person_id")
        .join(per_person, "person_id", "left")
        .fillna(0, names)
    )
    return (
        widths.unionByName(
            unpivot_settings(row_sizes, "size"), allowMissingColumns=True
        )
        .groupBy("setting")
        .agg(
            F.expr("count(size) AS n_rows"),
            F.expr("max(width) AS n_cols"),
            F.expr("coalesce(sum(size), 0) AS n_nonzero"),
            F.expr("count_if(size = 0) AS n_empty_rows"),
            F.expr("coalesce(max(size), 0) AS max_row_size"),
        )
    )
