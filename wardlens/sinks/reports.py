"""Write report files for users and downstream consumers, overwriting any previous output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens import storage
from wardlens.operators.features import FeatureColumns
from wardlens.session import run_concurrently
from wardlens.sources.csv_files import write_csv


def write_predictions(
    scores: DataFrame, output_dir: str, key: str = "person_id"
) -> None:
    """``predictions.csv``, with header person_id,score. It grows with the data, so it has parts."""
    write_csv(
        scores.selectExpr(f"{key} AS person_id", "score"), output_dir, "predictions"
    )


def write_feature_values(features: DataFrame, output_dir: str) -> None:
    """``features.csv``: each feature_val twice per line, in feature_id order, without a header."""
    line = F.concat_ws(",", "feature_val", "feature_val")
    _write_sorted_file(features, line, storage.join(output_dir, "features.csv"))


def write_feature_weights(features: DataFrame, output_dir: str) -> None:
    """``feature_weights.csv``: one weight per line, in feature_id order, without a header."""
    line = F.col("weight").cast("string")
    _write_sorted_file(features, line, storage.join(output_dir, "feature_weights.csv"))


def write_feature_descriptions(descriptions: DataFrame, output_dir: str) -> None:
    """``features.json`` from rows of feature_id, concept_id, description and weight."""
    # These fields match the schema that downstream consumers expect.
    entry = F.expr("""struct(
            feature_id AS id, concept_id AS name, description, weight,
            array(concept_id) AS concept_codes, string(NULL) AS value_column,
            string(NULL) AS reference_column, 'count' AS function, string(NULL) AS time_range
        )""")
    first_id = descriptions.agg(F.min("feature_id")).first()[0]
    separator = F.when(F.col("feature_id") > F.lit(first_id), ",").otherwise("")
    line = F.concat(separator, F.to_json(entry, {"ignoreNullFields": "false"}))
    path = storage.join(output_dir, "features.json")
    _write_sorted_file(
        descriptions, line, path, head=b'[{"Features": [\n', tail=b"]}]\n"
    )


def write_allow_lists(
    concepts: DataFrame, columns: FeatureColumns, output_dir: str
) -> None:
    """``<table>_concepts.csv`` for each table of ``columns``, and ``all_concepts.csv``."""
    outputs = {"all_concepts": concepts}
    for table, (column,) in columns.items():
        table_concepts = concepts.where(F.col("feature_col") == column)
        outputs[f"{table}_concepts"] = table_concepts.selectExpr(
            f"concept_id AS {column}", "concept_name", "vocabulary_id"
        )
    run_concurrently(
        concepts.sparkSession,
        lambda name: write_csv(outputs[name], output_dir, name),
        outputs,
    )


def _write_sorted_file(
    features: DataFrame, line: Column, path: str, head: bytes = b"", tail: bytes = b""
) -> None:
    """Write a single file with one line per feature by concatenating sorted part files."""
    spark = features.sparkSession
    staging_dir = storage.new_temp_path(spark, "lines")
    features.orderBy("feature_id").select(line).write.text(
        staging_dir, compression="none"
    )
    storage.concatenate_files(
        spark, storage.list_data_files(spark, staging_dir), path, head, tail
    )
