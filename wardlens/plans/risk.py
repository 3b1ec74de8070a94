"""Jobs that compute empirical outcome rates per feature and evaluate simple scores by ROC AUC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.scores import is_finite
from wardlens.operators.auc import approx_roc_auc, roc_auc
from wardlens.operators.concepts import describe_features
from wardlens.operators.features import (
    CLINICAL_COLUMNS,
    build_feature_bags,
    extract_feature_cells,
    build_person_year_bags,
)
from wardlens.operators.labels import (
    build_death_labels,
    get_labelled_persons,
    lagged_label,
    person_status,
)
from wardlens.operators.matrix import build_matrix
from wardlens.operators.risk import SUPPORT_THRESHOLD, feature_risk, compute_record_risk
from wardlens.session import create_local_dataframe
from wardlens.sources.allow_lists import read_allow_lists
from wardlens.sources.class_matrices import DEFAULT_WIDTH, read_class_matrices
from wardlens.sources.extract import Extract


def empirical_feature_risk(
    spark: SparkSession, input_dir: str, threshold: int = SUPPORT_THRESHOLD
) -> DataFrame:
    """Compute the positive rate among tested persons with each feature."""
    tables = Extract(spark, input_dir)
    bags_df = build_feature_bags(
        extract_feature_cells(tables), get_labelled_persons(tables)
    )
    return feature_risk(bags_df, threshold=threshold)


def yearly_feature_risk(
    spark: SparkSession, input_dir: str, threshold: int = SUPPORT_THRESHOLD
) -> DataFrame:
    """Compute the same-year mortality rate among person-years with each feature."""
    tables = Extract(spark, input_dir)
    bags_df = build_person_year_bags(tables).join(
        build_death_labels(tables), "person_id"
    )
    labelled_df = bags_df.withColumn("label", lagged_label([0]))
    return feature_risk(labelled_df, count="n_records", threshold=threshold)


def person_mean_risk(
    spark: SparkSession, input_dir: str, threshold: int = SUPPORT_THRESHOLD
) -> DataFrame:
    """Return each person's feature count and the mean and maximum status risk of their features."""
    tables = Extract(spark, input_dir)
    matrix, _ = build_matrix(extract_feature_cells(tables), person_status(tables))
    return compute_record_risk(matrix, threshold)


def top_mortality_concepts(
    spark: SparkSession,
    input_dir: str,
    top: int = 20,
    threshold: int = SUPPORT_THRESHOLD,
) -> DataFrame:
    """Return the top allowed concepts by mortality rate per clinical domain, with their names."""
    tables = Extract(spark, input_dir)
    cells_df = read_allow_lists(tables).keep(
        extract_feature_cells(tables, CLINICAL_COLUMNS)
    )
    risks_df = feature_risk(
        build_feature_bags(cells_df, build_death_labels(tables)), threshold=threshold
    )
    concept_risks_df = describe_features(
        risks_df.where(F.col("n_persons") > threshold), tables["concept"]
    )
    risk_rank_window = Window.partitionBy("feature_col").orderBy(
        F.desc("risk"), F.desc("n_persons"), "concept_id"
    )
    return concept_risks_df.select(
        "feature_col",
        F.row_number().over(risk_rank_window).alias("risk_rank"),
        "concept_id",
        F.col("description").alias("concept_name"),
        "n_persons",
        F.col("n_positive").alias("n_deaths"),
        "risk",
    ).where(F.col("risk_rank") <= top)


def risk_score_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the ROC AUC of each person's maximum feature risk for predicting status and death."""
    tables = Extract(spark, input_dir)
    status_df = person_status(tables).withColumnRenamed("label", "status")
    death_df = build_death_labels(tables).selectExpr("person_id", "label AS death")
    matrix, _ = build_matrix(
        extract_feature_cells(tables), status_df.join(death_df, "person_id")
    )

    def score_outcome(outcome: str) -> DataFrame:
        labelled_matrix = matrix.with_column("label", F.col(outcome)).where(
            "label IS NOT NULL"
        )
        return compute_record_risk(labelled_matrix).withColumn(
            "outcome", F.lit(outcome)
        )

    auc_df = roc_auc(
        score_outcome("status").union(score_outcome("death")), ["outcome"], "max_risk"
    )
    outcomes_df = create_local_dataframe(
        spark, [("status",), ("death",)], "outcome STRING"
    )
    return outcomes_df.join(auc_df, "outcome", "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def matrix_column_auc(
    spark: SparkSession, input_dir: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compute the univariate ROC AUC of each dense training matrix column for predicting death."""
    train_df = read_class_matrices(spark, input_dir, "train", width)
    scores_df = train_df.selectExpr(
        "label", "posexplode(features) AS (column_index, score)"
    )
    column_indices_df = spark.range(0, width, 1, 1).selectExpr(
        "int(id) AS column_index"
    )
    auc_df = column_indices_df.join(
        roc_auc(scores_df, ["column_index"]), "column_index", "left"
    )
    return auc_df.fillna(0, ["n_positive", "n_negative"])


def approx_measurement_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate, per lab test, the ROC AUC of each person's maximum result for predicting death."""
    tables = Extract(spark, input_dir)
    measurements_df = tables["measurement"].withColumnRenamed(
        "measurement_concept_id", "concept_id"
    )
    max_values_df = (
        measurements_df.where(
            F.col("concept_id").isNotNull() & is_finite(F.col("value_as_number"))
        )
        .groupBy("person_id", "concept_id")
        .agg(F.max("value_as_number").alias("score"))
    )
    return approx_roc_auc(
        max_values_df.join(build_death_labels(tables), "person_id"), ["concept_id"]
    )
