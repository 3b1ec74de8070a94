"""Read precomputed dense patient vectors, stored as one matrix per split (train, test) and class."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import storage
from wardlens.functions.scores import all_finite
from wardlens.operators.matrix import Matrix
from wardlens.sources.npy_files import NpyHeader

CLASS_LABELS = {"alive": 0, "death": 1}
DEFAULT_WIDTH = 48
ROW_KEY = ("row_id",)
DATASET_SCHEMA = "row_id BIGINT, features ARRAY<FLOAT>"
COMBINED_TABLE = "class_matrix"
COMBINED_SCHEMA = f"{DATASET_SCHEMA}, folder STRING, class_file STRING"


def has_class_matrices(spark: SparkSession, input_dir: str, split: str) -> bool:
    """Return whether ``input_dir`` contains dense input for ``split`` in a supported format."""
    dataset_paths = (f"{split}/{name}.parquet" for name in CLASS_LABELS)
    paths = [f"{COMBINED_TABLE}.parquet", f"{split}_npy", *dataset_paths]
    return any(storage.exists(spark, storage.join(input_dir, path)) for path in paths)


def read_class_matrices(
    spark: SparkSession,
    input_dir: str,
    split: str,
    width: int = DEFAULT_WIDTH,
    class_labels: Mapping[str, int] = CLASS_LABELS,
) -> DataFrame:
    """Return row_id, label and features for the valid rows of a split, unioned across classes.

    The input is a single ``class_matrix`` table with each row's split (``folder``) and class
    (``class_file``), or one ``<split>_npy/<class>.npy`` file per class, with row IDs assigned
    sequentially across files, or one ``<split>/<class>.parquet`` dataset per class.
    ``class_labels`` maps class names to labels. All vectors must have the same length, so a row is
    valid only if it has exactly ``width`` values, all of them finite.
    """
    if storage.exists(spark, storage.join(input_dir, f"{COMBINED_TABLE}.parquet")):
        combined_df = storage.load_table(
            spark, input_dir, COMBINED_TABLE, COMBINED_SCHEMA
        )
        df = combined_df.where(
            (F.col("folder") == split) & F.col("class_file").isin(list(class_labels))
        )
    elif storage.exists(spark, split_dir := storage.join(input_dir, f"{split}_npy")):
        df = _read_npy_files(spark, split_dir, list(class_labels), width)
    else:
        split_dir = storage.join(input_dir, split)
        df = reduce(
            DataFrame.union,
            (_read_class_dataset(spark, split_dir, name) for name in class_labels),
        )
    label_map = F.create_map(
        *(F.lit(item) for pair in class_labels.items() for item in pair)
    )
    valid_df = df.where((F.size("features") == width) & all_finite("features"))
    return valid_df.select(
        "row_id", label_map[F.col("class_file")].alias("label"), "features"
    )


def to_sparse_matrix(dense_df: DataFrame, width: int = DEFAULT_WIDTH) -> Matrix:
    """Convert dense rows to the sparse feature matrix that learners expect."""
    matrix = Matrix.from_dense(dense_df, "features", width, ROW_KEY)
    return matrix.with_rows(matrix.rows.drop("features"))


def _read_npy_files(
    spark: SparkSession, split_dir: str, class_names: list[str], width: int
) -> DataFrame:
    headers = [
        NpyHeader.at(spark, storage.join(split_dir, f"{name}.npy"))
        for name in class_names
    ]
    for header in headers:
        if header.width != width:
            raise ValueError(f"{header.uri} has {header.width} columns, not {width}")
    row_offsets = accumulate((header.n_rows for header in headers), initial=0)
    class_dfs = (
        header.read(spark, row_offset).withColumn("class_file", F.lit(name))
        for name, header, row_offset in zip(class_names, headers, row_offsets)
    )
    return reduce(DataFrame.union, class_dfs)


def _read_class_dataset(
    spark: SparkSession, split_dir: str, class_name: str
) -> DataFrame:
    df = storage.load_table(spark, split_dir, class_name, DATASET_SCHEMA)
    return df.withColumn("class_file", F.lit(class_name))
