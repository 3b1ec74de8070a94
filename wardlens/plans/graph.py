"""Jobs that build the feature co-occurrence graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.cooccurrence import symmetrise_pairs, count_feature_pairs
from wardlens.operators.features import (
    FEATURE_KEYS,
    VISIT_KEYS,
    VISIT_COLUMNS,
    extract_feature_cells,
    get_distinct_visits,
)
from wardlens.operators.matrix import Dictionary
from wardlens.operators.numbering import add_row_numbers
from wardlens.operators.risk import SUPPORT_THRESHOLD
from wardlens.sources.extract import Extract


def visit_feature_cooccurrence(
    spark: SparkSession, input_dir: str, threshold: int = SUPPORT_THRESHOLD
) -> DataFrame:
    """Return the feature pairs that co-occur in more than ``threshold`` visits."""
    tables = Extract(spark, input_dir)
    cells = extract_feature_cells(tables, VISIT_COLUMNS, VISIT_KEYS)
    return _decode_feature_pairs(
        *_build_edges(cells, get_distinct_visits(tables), threshold), "n_visits"
    )


def person_feature_adjacency(
    spark: SparkSession, input_dir: str, threshold: int = SUPPORT_THRESHOLD
) -> DataFrame:
    """Return the symmetric adjacency matrix of person counts for each pair of feature ids."""
    tables = Extract(spark, input_dir)
    pairs_df, _ = _build_edges(
        extract_feature_cells(tables), tables["person"].select("person_id"), threshold
    )
    return symmetrise_pairs(pairs_df).toDF("source_id", "target_id", "n_persons")


def approx_frequent_pairs(
    spark: SparkSession, input_dir: str, share: float = 0.05
) -> DataFrame:
    """Return the feature pairs that co-occur in about ``share`` of all persons or more.

    Few features are that frequent, so their pairs are cheap enough to count exactly.
    """
    tables = Extract(spark, input_dir)
    persons_df = tables["person"].select("person_id")
    threshold = max(math.ceil(round(share * persons_df.count(), 6)) - 1, 0)
    return _decode_feature_pairs(
        *_build_edges(extract_feature_cells(tables), persons_df, threshold),
        "approx_persons",
    )


def _build_edges(
    cells: DataFrame, keys_df: DataFrame, threshold: int
) -> tuple[DataFrame, Dictionary]:
    """Return feature pair counts over the records in ``keys_df``, and the feature dictionary.

    Every feature is assigned an id first. Features with too few cells cannot exceed the support
    threshold, so they are then filtered out before the shuffle by record key.
    """
    indexed_df, n_features = add_row_numbers(
        cells.groupBy(*FEATURE_KEYS).count(), FEATURE_KEYS, "feature_id"
    )
    dictionary = Dictionary(
        indexed_df.where(F.col("count") > threshold).drop("count"), n_features
    )
    matrix = dictionary.matrix(cells, keys_df, tuple(keys_df.columns))
    return count_feature_pairs(matrix, threshold), dictionary


def _decode_feature_pairs(
    pairs_df: DataFrame, dictionary: Dictionary, count: str
) -> DataFrame:
    for side in "ab":
        pairs_df = dictionary.decode(pairs_df, side, (f"col_{side}", f"val_{side}"))
    return pairs_df.select("col_a", "val_a", "col_b", "val_b", F.col("n").alias(count))
