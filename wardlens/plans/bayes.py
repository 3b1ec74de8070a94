"""Naive Bayes baseline jobs for predicting infection status and year of death."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens import storage
from wardlens.functions.scores import probability
from wardlens.operators.features import build_feature_bags, extract_feature_cells
from wardlens.operators.labels import get_labelled_persons
from wardlens.operators.naive_bayes import NaiveBayesTable
from wardlens.operators.risk import fill_missing_risks, aggregate_yearly_risk
from wardlens.plans.training_sets import (
    build_population_dataset,
    with_lagged_label,
    build_yearly_dataset,
)
from wardlens.sources.extract import Extract


def naive_bayes_model(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit naive Bayes on labelled persons and save it. Reload it with ``NaiveBayesTable.load``."""
    tables = Extract(spark, input_dir)
    labels_df = get_labelled_persons(tables)
    model = NaiveBayesTable.fit(
        build_feature_bags(extract_feature_cells(tables), labels_df), labels_df
    )
    return model.save(model_dir or storage.new_temp_path(spark, "bayes")).parameters


def naive_bayes_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each person's naive Bayes log odds and probability of a positive status."""
    matrix, _ = build_population_dataset(Extract(spark, input_dir))
    scored_df = NaiveBayesTable.fit_matrix(
        matrix.where("label IS NOT NULL")
    ).matrix_log_odds(matrix)
    return scored_df.withColumn("score", probability("log_odds"))


def yearly_naive_bayes_risk(
    spark: SparkSession, input_dir: str, lags: Sequence[int] = (0, 1)
) -> DataFrame:
    """Fit a mortality model on person-years and return each person's recent increase in risk."""
    tables = Extract(spark, input_dir)
    yearly_matrix = with_lagged_label(build_yearly_dataset(tables)[0], lags)
    scored_df = NaiveBayesTable.fit_matrix(yearly_matrix).matrix_log_odds(yearly_matrix)
    risks_df = aggregate_yearly_risk(
        scored_df.withColumn("score", probability("log_odds")), max(lags)
    )
    all_risks_df = fill_missing_risks(tables["person"].select("person_id"), risks_df)
    return all_risks_df.selectExpr("person_id", "n_years", "round(risk, 6) AS risk")
