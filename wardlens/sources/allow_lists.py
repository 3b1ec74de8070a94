"""Allow-lists: the concepts that a data provider permits in a feature column."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import storage
from wardlens.operators.features import (
    FEATURE_KEYS,
    WIDE_COLUMNS,
    column_names,
    unpivot,
)
from wardlens.operators.joins import lookup_join
from wardlens.session import create_local_dataframe
from wardlens.sources.csv_files import CsvDataset
from wardlens.sources.extract import Tables


@dataclass(frozen=True)
class AllowLists:
    """Allowed features and the size of each allow-list. Columns without a list are unrestricted."""

    listed: DataFrame
    sizes: dict[str, int]

    @classmethod
    def from_concepts(cls, concept_df: DataFrame) -> AllowLists:
        """Load from the concept table, where ``allow_list`` must exactly match a feature column."""
        allowed_df = concept_df.selectExpr(
            "allow_list AS feature_col", "concept_id AS feature_val"
        )
        allowed_df = allowed_df.where(
            F.col("feature_col").isin(column_names(WIDE_COLUMNS))
        )
        return cls(allowed_df, _count_by_feature_col(allowed_df))

    @classmethod
    def from_files(cls, spark: SparkSession, allow_list_dir: str) -> AllowLists:
        """Load from ``<table>_concepts.csv`` files. Each restricts the columns in its header."""
        if not storage.exists(spark, allow_list_dir):
            raise FileNotFoundError(
                f"there is no folder of allow-lists at {allow_list_dir}"
            )
        dfs = [
            create_local_dataframe(spark, [], "feature_col STRING, feature_val BIGINT")
        ]
        restricted_cols = []
        for table, columns in WIDE_COLUMNS.items():
            path = storage.join(allow_list_dir, f"{table}_concepts.csv")
            if not storage.exists(spark, path):
                continue
            dataset = CsvDataset.at(spark, path)
            header_cols = [
                column for column in columns if dataset.some_file_has(column)
            ]
            if header_cols:
                dfs.append(
                    unpivot(
                        dataset.read(dict.fromkeys(header_cols, "BIGINT")),
                        header_cols,
                        keys=(),
                    )
                )
                restricted_cols += header_cols
        allowed_df = reduce(DataFrame.union, dfs).distinct()
        return cls(
            allowed_df,
            dict.fromkeys(restricted_cols, 0) | _count_by_feature_col(allowed_df),
        )

    def mark(self, cells: DataFrame) -> DataFrame:
        """Add a boolean ``allowed`` column based on each row's feature_col and feature_val."""
        if not self.sizes:
            return cells.withColumn("allowed", F.lit(True))
        allowed_df = self.listed.withColumn("allowed", F.lit(True))
        joined_df = lookup_join(
            cells, allowed_df, FEATURE_KEYS, "left", size=sum(self.sizes.values())
        )
        is_unrestricted = ~F.col("feature_col").isin(list(self.sizes))
        return joined_df.select(
            *cells.columns, F.coalesce("allowed", is_unrestricted).alias("allowed")
        )

    def keep(self, cells: DataFrame) -> DataFrame:
        """Filter to the rows whose feature is allowed."""
        return self.mark(cells).where("allowed").drop("allowed")


def read_allow_lists(tables: Tables, allow_list_dir: str | None = None) -> AllowLists:
    """Read allow-lists from CSV files in ``allow_list_dir`` if given, else from the concept table."""
    if allow_list_dir is None:
        return AllowLists.from_concepts(tables["concept"])
    return AllowLists.from_files(tables["person"].sparkSession, allow_list_dir)


def _count_by_feature_col(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("feature_col").count().collect())
