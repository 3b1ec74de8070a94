"""Scoring jobs: apply the saved model's training-time feature encoding and write predictions.

``score`` requires a saved model and does not read labels or fit anything. The model-specific jobs
first train a default model if their model directory does not contain one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import storage
from wardlens.functions.dates import year_of
from wardlens.functions.scores import clamp
from wardlens.learn.saving import SavedModel, resolve_model_dir, load_dictionary
from wardlens.operators.demographics import build_demographic_matrix
from wardlens.operators.features import (
    DEFAULT_COLUMNS,
    MORTALITY_COLUMNS,
    YearExtractor,
    extract_feature_cells,
)
from wardlens.operators.labels import build_death_labels
from wardlens.operators.matrix import Matrix, build_matrix
from wardlens.operators.risk import fill_missing_risks, aggregate_yearly_risk
from wardlens.plans import training
from wardlens.plans.training_sets import build_yearly_matrix
from wardlens.sinks.reports import write_predictions
from wardlens.sources.class_matrices import read_class_matrices, to_sparse_matrix
from wardlens.sources.extract import Extract


def score(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    date_rule: YearExtractor = year_of,
) -> DataFrame:
    """Score the input with whichever model is saved, and write predictions.csv.

    A model that was trained under a ``date_rule`` of the caller's must be given that rule again.
    """
    return _score(
        spark, input_dir, SavedModel.load(spark, model_dir), output_dir, date_rule
    )


def encode_extract(spark: SparkSession, input_dir: str, model_dir: str) -> DataFrame:
    """Encode every person with a saved dictionary, counting out-of-vocabulary features.

    ``model_dir`` holds a saved model or just a dictionary, and is only read. No labels are needed.
    """
    tables, (dictionary, task) = Extract(spark, input_dir), load_dictionary(
        spark, model_dir
    )
    cells_df = extract_feature_cells(
        tables, MORTALITY_COLUMNS if task == "mortality" else DEFAULT_COLUMNS
    )
    encoded_matrix = dictionary.recode(
        *build_matrix(cells_df, tables["person"].select("person_id")), "n_unknown"
    )
    width_col = F.lit(dictionary.size).alias("width")
    return encoded_matrix.rows.select(
        "person_id", width_col, "feature_ids", "n_unknown"
    )


def infer_status_scores(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each person's probability of a positive status."""
    model_dir = training.resolve_status_model_dir(Extract(spark, input_dir), model_dir)
    saved = _load_or_train(
        spark, input_dir, model_dir, training.train_without_selection, "status"
    )
    return _score(spark, input_dir, saved, output_dir)


def infer_mortality_scores(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each person's probability of death."""
    train = partial(training.train_mortality_model, n_splits=0)
    saved = _load_or_train(spark, input_dir, model_dir, train, "mortality")
    return _score(spark, input_dir, saved, output_dir)


def infer_mortality_risk_increase(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each person's risk increase: max recent yearly score minus max earlier score."""
    train = partial(training.train_yearly_mortality_model, n_splits=0)
    saved = _load_or_train(spark, input_dir, model_dir, train, "yearly")
    return _score(spark, input_dir, saved, output_dir)


def infer_matrix_scores(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of death for each dense test row, keeping its input label.

    If training had no dense input and fell back to clinical tables, score their persons instead.
    """
    train = partial(training.train_matrix_model, n_splits=0)
    saved = _load_or_train(spark, input_dir, model_dir, train, "dense", "mortality")
    return _score(spark, input_dir, saved, output_dir)


def train_and_score_demographic_baseline(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the demographic baseline and return each person's score and true label."""
    model_dir = resolve_model_dir(spark, input_dir, model_dir, "demographic")
    training.train_demographic_baseline(spark, input_dir, model_dir)
    scores_df = score(spark, input_dir, model_dir, output_dir)
    labelled_df = scores_df.join(
        build_death_labels(Extract(spark, input_dir)), "person_id"
    )
    return labelled_df.select("person_id", "label", "score")


def _load_or_train(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None,
    train: Callable,
    *tasks: str,
) -> SavedModel:
    model_dir = resolve_model_dir(spark, input_dir, model_dir, tasks[0])
    if not SavedModel.exists(spark, model_dir):
        train(spark, input_dir, model_dir)
    saved = SavedModel.load(spark, model_dir)
    if saved.task not in tasks:
        raise ValueError(
            f"{model_dir} holds a {saved.task} model, not a {tasks[0]} model"
        )
    return saved


def _score(
    spark: SparkSession,
    input_dir: str,
    saved: SavedModel,
    output_dir: str | None,
    date_rule: YearExtractor = year_of,
) -> DataFrame:
    if saved.date_rule not in (None, date_rule.__name__):
        raise ValueError(f"the model was trained under the date rule {saved.date_rule}")
    matrix = _encode(spark, input_dir, saved, date_rule)
    passthrough_cols = matrix.rows.drop(*matrix.inputs).columns
    scores_df = saved.model.score(matrix).rows.select(
        *passthrough_cols, clamp("score").alias("score")
    )
    if saved.task == "yearly":
        persons_df = Extract(spark, input_dir)["person"].select("person_id")
        scores_df = fill_missing_risks(
            persons_df, aggregate_yearly_risk(scores_df, max(saved.lags))
        )
        scores_df = scores_df.drop("pivot_year").withColumnRenamed("risk", "score")
    scores_df = storage.materialize(scores_df)
    write_predictions(
        scores_df, output_dir or storage.new_temp_path(spark, "output"), matrix.keys[0]
    )
    return scores_df


def _encode(
    spark: SparkSession, input_dir: str, saved: SavedModel, date_rule: YearExtractor
) -> Matrix:
    if saved.task == "dense":
        return to_sparse_matrix(
            read_class_matrices(spark, input_dir, "test", saved.width), saved.width
        )
    tables = Extract(spark, input_dir)
    if saved.task == "demographic":
        return build_demographic_matrix(tables["person"], saved.dictionary)
    if saved.task == "yearly":
        return build_yearly_matrix(tables, saved.dictionary, date_rule)
    cells_df = extract_feature_cells(
        tables, DEFAULT_COLUMNS if saved.task == "status" else MORTALITY_COLUMNS
    )
    return saved.dictionary.matrix(cells_df, tables["person"].select("person_id"))
