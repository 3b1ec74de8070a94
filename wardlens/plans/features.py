"""Jobs that build feature bags, dictionaries and sparse matrices from an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import storage
from wardlens.functions.sampling import DEFAULT_TRAIN_SHARE, in_train
from wardlens.operators import features
from wardlens.operators.concepts import merge_concepts, twin_concepts
from wardlens.operators.demographics import one_hot_encode
from wardlens.operators.features import (
    CLINICAL_COLUMNS,
    FEATURE_KEYS,
    MORTALITY_COLUMNS,
    WIDE_COLUMNS,
    column_names,
    extract_feature_cells,
    build_person_bags,
)
from wardlens.operators.labels import get_labelled_persons, person_status
from wardlens.operators.matrix import Dictionary, Matrix, build_matrix
from wardlens.operators.risk import ALLOW_LIST_THRESHOLD
from wardlens.sinks.reports import write_allow_lists
from wardlens.sources.allow_lists import read_allow_lists
from wardlens.sources.extract import Extract

# The column to derive an allow-list for, by table.
ALLOW_LIST_COLUMNS = {
    **CLINICAL_COLUMNS,
    "person": ("race_concept_id",),
    "visit_occurrence": ("visit_concept_id",),
}


def feature_dictionary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a stable id to every feature and save the dictionary for later encoding."""
    dictionary = Dictionary.of(extract_feature_cells(Extract(spark, input_dir)))
    return dictionary.save(
        output_dir or storage.new_temp_path(spark, "dictionary")
    ).entries


def person_feature_bags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return demographic and clinical features, one row per person and feature."""
    return build_person_bags(Extract(spark, input_dir))


def allow_listed_feature_bags(
    spark: SparkSession, input_dir: str, allow_list_dir: str | None = None
) -> DataFrame:
    """Return each person's mortality model features: allow-listed and excluding devices."""
    tables = Extract(spark, input_dir)
    cells_df = read_allow_lists(tables, allow_list_dir).keep(
        extract_feature_cells(tables, MORTALITY_COLUMNS)
    )
    return features.build_feature_bags(cells_df, tables["person"].select("person_id"))


def visit_feature_bags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the features recorded in each visit, one row per visit and feature."""
    return features.build_visit_bags(Extract(spark, input_dir))


def person_year_feature_bags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return features per person and calendar year, with demographics repeated for every year."""
    return features.build_person_year_bags(Extract(spark, input_dir))


def sparse_feature_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode every person using all feature columns, and save the matrix and dictionary."""
    tables = Extract(spark, input_dir)
    output_dir = output_dir or storage.new_temp_path(spark, "matrix")
    cells_df = extract_feature_cells(tables, WIDE_COLUMNS)
    dictionary = Dictionary.of(cells_df).save(output_dir)
    matrix = dictionary.matrix(cells_df, tables["person"].select("person_id"))
    return storage.store_table(_add_width_column(matrix), output_dir, "matrix")


def prevalent_feature_matrix(
    spark: SparkSession, input_dir: str, threshold: int = ALLOW_LIST_THRESHOLD
) -> DataFrame:
    """Build a matrix without concepts too rare for an allow-list, with a dropped count per row."""
    tables = Extract(spark, input_dir)
    cells_df = extract_feature_cells(tables, MORTALITY_COLUMNS)
    matrix, dictionary = build_matrix(cells_df, tables["person"].select("person_id"))
    has_allow_list = F.col("feature_col").isin(column_names(ALLOW_LIST_COLUMNS))
    retained_df = dictionary.counts_in(matrix).where(
        ~has_allow_list | (F.col("n_persons") > threshold)
    )
    return _add_width_column(Dictionary.of(retained_df).recode(matrix, dictionary))


def frozen_dictionary_encoding(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Encode unlabelled persons with a dictionary built from labelled persons and saved.

    Out-of-vocabulary features are counted in ``n_unknown``.
    """
    tables = Extract(spark, input_dir)
    model_dir = model_dir or storage.new_temp_path(spark, "dictionary")
    matrix, dictionary = build_matrix(
        extract_feature_cells(tables), person_status(tables)
    )
    Dictionary.of(dictionary.counts_in(matrix.where("label IS NOT NULL"))).save(
        model_dir
    )

    saved_dictionary = Dictionary.load(spark, model_dir)
    unlabelled_matrix = saved_dictionary.recode(
        matrix.where("label IS NULL"), dictionary, "n_unknown"
    )
    return _add_width_column(unlabelled_matrix).drop("label")


def prepare_train_test_sets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_share: float = DEFAULT_TRAIN_SHARE,
) -> DataFrame:
    """Randomly split the labelled matrix into train and test sets for external model training.

    Both sets are written to ``sets.parquet``, partitioned by in_train, alongside their dictionary.
    """
    tables = Extract(spark, input_dir)
    output_dir = output_dir or storage.new_temp_path(spark, "sets")
    cells_df = extract_feature_cells(tables)
    matrix = (
        Dictionary.of(cells_df)
        .save(output_dir)
        .matrix(cells_df, get_labelled_persons(tables))
    )
    split_df = _add_width_column(
        matrix.with_column("in_train", in_train(matrix.keys, 0, train_share))
    )
    return storage.store_table(split_df, output_dir, "sets", partition_by="in_train")


def derive_concept_allow_lists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold: int = ALLOW_LIST_THRESHOLD,
) -> DataFrame:
    """Write per-table and combined lists of concepts seen in more than ``threshold`` patients.

    The output files can be passed to the mortality jobs as allow-lists.
    """
    tables = Extract(spark, input_dir)
    bags_df = build_person_bags(tables, ALLOW_LIST_COLUMNS)
    counts_df = bags_df.groupBy(*FEATURE_KEYS).agg(F.count("*").alias("n_persons"))
    concepts_df = counts_df.where(F.col("n_persons") > threshold).select(
        features.get_source_table(ALLOW_LIST_COLUMNS).alias("table_name"),
        "feature_col",
        F.col("feature_val").alias("concept_id"),
        "n_persons",
    )
    enriched_df = concepts_df.join(tables["concept"], "concept_id", "left")
    enriched_df = storage.materialize(
        enriched_df.select(*concepts_df.columns, "concept_name", "vocabulary_id")
    )
    write_allow_lists(
        enriched_df,
        ALLOW_LIST_COLUMNS,
        output_dir or storage.new_temp_path(spark, "allow-lists"),
    )
    return enriched_df


def merge_twin_procedures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each person's procedures, deduplicating equivalent codes across vocabularies."""
    tables = Extract(spark, input_dir)
    bags_df = build_person_bags(
        tables, {"procedure_occurrence": ("procedure_concept_id",)}
    )
    merged_df = merge_concepts(bags_df, twin_concepts(tables["concept"], "procedure"))
    return merged_df.groupBy("person_id", "merged_concept_id").agg(
        F.expr("int(count(*)) AS n_codes")
    )


def demographic_one_hot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the person table to numeric inputs, one-hot encoding the categorical columns."""
    return one_hot_encode(Extract(spark, input_dir)["person"])


def _add_width_column(matrix: Matrix) -> DataFrame:
    """Return the matrix rows with a width column inserted before feature_ids."""
    columns = matrix.rows.columns
    position = columns.index("feature_ids")
    width_col = F.lit(matrix.width).alias("width")
    return matrix.rows.select(*columns[:position], width_col, *columns[position:])
