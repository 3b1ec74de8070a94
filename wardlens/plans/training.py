"""Training jobs: compare candidate models, refit the best on all records, and save it.

``families`` is either a list of family names from ``learn.candidates`` or a mapping of names to
custom learners. Candidates are compared on the same ``n_splits`` random splits; with zero splits,
the first candidate is fitted. If ``model_dir`` is omitted, the model can only be loaded by the
same Spark application with the same input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import storage
from wardlens.functions.dates import year_of
from wardlens.functions.sampling import DEFAULT_TRAIN_SHARE, in_train
from wardlens.learn.base import Learner, Model
from wardlens.learn.bayes import NaiveBayes
from wardlens.learn.candidates import Families, candidates_of
from wardlens.learn.explain import gain_shares, mean_attributions
from wardlens.learn.saving import SavedModel, resolve_model_dir
from wardlens.learn.selection import (
    CrossValidation,
    Selection,
    Target,
    compare,
    make_risk_increase_evaluator,
    select_model,
    compute_split_scores,
    summarize_trials,
    get_best_result,
)
from wardlens.learn.spark_ml import SparkBoosting
from wardlens.learn.trees import TreeEnsemble
from wardlens.operators.concepts import describe_features
from wardlens.operators.demographics import unpivot_categories, build_demographic_matrix
from wardlens.operators.features import YearExtractor
from wardlens.operators.labels import (
    DatedOutcome,
    build_death_labels,
    format_lags,
    person_status,
)
from wardlens.operators.matrix import Dictionary, Matrix
from wardlens.plans import training_sets
from wardlens.plans.labels import LAG_LISTS
from wardlens.sinks import reports
from wardlens.sources.class_matrices import (
    DEFAULT_WIDTH,
    has_class_matrices,
    read_class_matrices,
    to_sparse_matrix,
)
from wardlens.sources.extract import Extract

# SHAP values are averaged over this split's training set. Model selection never uses this split.
SHAP_SPLIT_ID = 1_000_000
# Separate default directories, so a model trained without selection never overwrites a selected one.
SELECTED_STATUS = "status"
UNSELECTED_STATUS = "unselected-status"


def train_status_model(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    families: Families = ("adaboost", "gradient"),
    n_splits: int = 1,
    train_share: float = DEFAULT_TRAIN_SHARE,
    shapley: bool = False,
    labels: training_sets.LabelRule = person_status,
) -> DataFrame:
    """Learn infection status; save the winner and features.json; return each candidate's AUC.

    Features are weighted by their share of split gain, or with ``shapley`` by mean attribution.
    ``labels`` replaces the rule that turns test results into a status.
    """
    tables = Extract(spark, input_dir)
    cv = CrossValidation(n_splits, train_share)
    results, _ = _train_status_model(tables, model_dir, families, cv, shapley, labels)
    return results.select("candidate", "auc", "selected")


def train_ensemble_model(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    families: Families = ("ensembles",),
    train_share: float = DEFAULT_TRAIN_SHARE,
) -> DataFrame:
    """Select the best ensemble status model, refit all of its components, and save it.

    Returns each candidate's score for every tested person, along with its holdout AUC.
    """
    matrix, dictionary = training_sets.build_status_dataset(Extract(spark, input_dir))
    candidates = candidates_of(families)
    scores = compute_split_scores(matrix, candidates, train_share)
    best = get_best_result(scores)
    rationale = CrossValidation(1, train_share).grounds(len(candidates), best.auc)
    selection = Selection(
        scores, best, candidates[best.candidate].fit(matrix), rationale
    )
    model_dir = resolve_model_dir(spark, input_dir, model_dir, "ensemble")
    _save_selected_model("status", selection, matrix, dictionary, model_dir)
    return scores


def train_without_selection(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    families: Families = ("adaboost",),
) -> DataFrame:
    """Fit and save just the first status candidate; return the entries of its features.json."""
    _, descriptions = _train_status_model(
        Extract(spark, input_dir), model_dir, families, CrossValidation(0)
    )
    return descriptions


def train_mortality_model(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    allow_list_dir: str | None = None,
    families: Families = ("adaboost",),
    n_splits: int = 1,
    train_share: float = DEFAULT_TRAIN_SHARE,
) -> DataFrame:
    """Train mortality models on allow-listed features and save the best one.

    Returns its feature importances, and also writes features.csv and feature_weights.csv.
    """
    model_dir = resolve_model_dir(spark, input_dir, model_dir, "mortality")
    matrix, dictionary = training_sets.build_mortality_dataset(
        Extract(spark, input_dir), allow_list_dir
    )
    selection = select_model(
        matrix, candidates_of(families), CrossValidation(n_splits, train_share)
    )
    _save_selected_model("mortality", selection, matrix, dictionary, model_dir)
    importances = storage.materialize(
        _with_feature_importances(dictionary.entries, selection.model)
    )
    reports.write_feature_values(importances, model_dir)
    reports.write_feature_weights(importances, model_dir)
    return importances.withColumns(
        {
            "candidate": F.lit(selection.best.candidate),
            "auc": F.lit(selection.best.auc).cast("double"),
        }
    )


def train_yearly_mortality_model(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    lag_lists: Sequence[Sequence[int]] = ((0,),),
    families: Families = ("adaboost",),
    n_splits: int = 1,
    train_share: float = DEFAULT_TRAIN_SHARE,
    outcome: DatedOutcome = DatedOutcome(),
    date_rule: YearExtractor = year_of,
) -> DataFrame:
    """Train year-of-death models on person-years and save the best one with its lag list.

    Each combination of candidate and lag list is evaluated at the person level. With multiple
    lists, candidate names are suffixed with ``@`` and the lag list. Pass ``outcome`` to predict
    an event other than death, and ``date_rule`` to use periods other than years.
    """
    model_dir = resolve_model_dir(spark, input_dir, model_dir, "yearly")
    matrix, dictionary = training_sets.build_yearly_dataset(
        Extract(spark, input_dir), outcome, date_rule
    )
    cv = CrossValidation(n_splits, train_share)
    selection = select_model(
        _build_yearly_targets(matrix, lag_lists), candidates_of(families), cv
    )
    best_lags = next(
        list(lags) for lags in lag_lists if format_lags(lags) == selection.best.target
    )
    _save_selected_model(
        "yearly",
        selection,
        matrix,
        dictionary,
        model_dir,
        lags=best_lags,
        date_rule=date_rule.__name__,
    )
    candidate_expr = (
        "candidate"
        if len(lag_lists) == 1
        else "concat(candidate, '@', target) AS candidate"
    )
    return selection.results.selectExpr(
        candidate_expr, "n_records", "n_positive", "auc", "selected"
    )


def train_matrix_model(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    families: Families = ("adaboost",),
    n_splits: int = 1,
    train_share: float = DEFAULT_TRAIN_SHARE,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Learn death from ready-made dense matrices; save the winner and feature_weights.csv.

    Dense input is preferred; a folder without any is learnt from its clinical tables.
    """
    model_dir = resolve_model_dir(spark, input_dir, model_dir, "dense")
    if has_class_matrices(spark, input_dir, "train"):
        dense_df = read_class_matrices(spark, input_dir, "train", width)
        matrix = to_sparse_matrix(dense_df, width).materialized()
        dictionary = None
    else:
        matrix, dictionary = training_sets.build_mortality_dataset(
            Extract(spark, input_dir)
        )
    selection = select_model(
        matrix, candidates_of(families), CrossValidation(n_splits, train_share)
    )
    _save_selected_model(
        "dense" if dictionary is None else "mortality",
        selection,
        matrix,
        dictionary,
        model_dir,
    )
    feature_ids = spark.range(0, matrix.width, 1, 1).selectExpr("int(id) AS feature_id")
    reports.write_feature_weights(
        _with_feature_importances(feature_ids, selection.model), model_dir
    )
    return selection.results.drop("target").withColumnRenamed("n_records", "n_rows")


def net_model_selection(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Select among neural network architectures and their nearest-neighbour variants on dense input."""
    families = ("nets", "net_neighbours")
    model_dir = resolve_model_dir(spark, input_dir, model_dir, "dense-net")
    results = train_matrix_model(spark, input_dir, model_dir, families, width=width)
    return results.select("candidate", "auc", "selected")


def train_demographic_baseline(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    learner: Learner = SparkBoosting(),
) -> DataFrame:
    """Train and save a mortality model on demographics only, and return its indicator features."""
    tables = Extract(spark, input_dir)
    dictionary = Dictionary.of(unpivot_categories(tables["person"]))
    unlabelled = build_demographic_matrix(tables["person"], dictionary)
    matrix = unlabelled.with_rows(
        unlabelled.rows.join(build_death_labels(tables), "person_id")
    ).materialized()
    saved_model = SavedModel(
        "demographic", repr(learner), learner.fit(matrix), matrix.width, dictionary
    )
    saved_model.save(spark, model_dir)
    return dictionary.entries


def run_monte_carlo_cv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    families: Families = ("baselines",),
    n_splits: int = 5,
    train_share: float = DEFAULT_TRAIN_SHARE,
) -> DataFrame:
    """Compare status models using Monte Carlo cross-validation.

    Results are saved incrementally, so a restart with the same ``output_dir`` skips completed fits.
    """
    matrix, _ = training_sets.build_status_dataset(Extract(spark, input_dir))
    output_dir = output_dir or storage.get_cache_dir(spark, input_dir, "trials")
    cv = CrossValidation(n_splits, train_share, output_dir)
    return summarize_trials(cv.trials(matrix, candidates_of(families))).drop("position")


def select_lags(
    spark: SparkSession, input_dir: str, lag_lists: Sequence[Sequence[int]] = LAG_LISTS
) -> DataFrame:
    """Select which years before death to label positive, based on naive Bayes performance."""
    matrix, _ = training_sets.build_yearly_dataset(Extract(spark, input_dir))
    results = compare(
        _build_yearly_targets(matrix, lag_lists),
        {"bayes": NaiveBayes()},
        CrossValidation(),
    )
    return results.drop("candidate").withColumnRenamed("target", "lags")


def resolve_status_model_dir(tables: Extract, model_dir: str | None) -> str:
    """Return ``model_dir`` or a default directory, preferring the selected model's if it exists."""
    selected_dir = resolve_model_dir(
        tables.spark, tables.folder, model_dir, SELECTED_STATUS
    )
    if SavedModel.exists(tables.spark, selected_dir):
        return selected_dir
    return resolve_model_dir(tables.spark, tables.folder, model_dir, UNSELECTED_STATUS)


def _train_status_model(
    tables: Extract,
    model_dir: str | None,
    families: Families,
    cv: CrossValidation,
    shapley: bool = False,
    labels: training_sets.LabelRule = person_status,
) -> tuple[DataFrame, DataFrame]:
    """Train and save a status model, and return the candidate results and feature descriptions."""
    matrix, dictionary = training_sets.build_status_dataset(tables, labels)
    dir_name = SELECTED_STATUS if cv.n_splits else UNSELECTED_STATUS
    model_dir = resolve_model_dir(tables.spark, tables.folder, model_dir, dir_name)
    selection = select_model(matrix, candidates_of(families), cv)
    _save_selected_model("status", selection, matrix, dictionary, model_dir)
    shap_matrix = (
        matrix.where(in_train(matrix.keys, SHAP_SPLIT_ID)) if shapley else None
    )
    importances = _with_feature_importances(
        dictionary.entries, selection.model, shap_matrix
    )
    descriptions = describe_features(importances, tables["concept"])
    descriptions = storage.materialize(
        descriptions.select(
            "feature_id", "feature_col", "concept_id", "description", "weight"
        )
    )
    reports.write_feature_descriptions(descriptions, model_dir)
    return selection.results, descriptions


def _build_yearly_targets(
    matrix: Matrix, lag_lists: Sequence[Sequence[int]]
) -> dict[str, Target]:
    def build_target(lags: Sequence[int]) -> Target:
        return Target(
            training_sets.with_lagged_label(matrix, lags),
            make_risk_increase_evaluator(max(lags)),
        )

    return {format_lags(lags): build_target(lags) for lags in lag_lists}


def _save_selected_model(
    task: str,
    selection: Selection,
    matrix: Matrix,
    dictionary: Dictionary | None,
    model_dir: str,
    **settings: object,
) -> None:
    model_args = (
        task,
        selection.best.candidate,
        selection.model,
        matrix.width,
        dictionary,
    )
    SavedModel(*model_args, selection=selection.grounds, **settings).save(
        matrix.spark, model_dir
    )


def _with_feature_importances(
    features: DataFrame, model: Model, shap_matrix: Matrix | None = None
) -> DataFrame:
    """Add a ``weight`` column: normalized gain, or mean attribution over ``shap_matrix`` if given.

    Only tree ensembles have feature importances; the weight is null for other models.
    """
    if not isinstance(model, TreeEnsemble):
        return features.withColumn("weight", F.lit(None).cast("double"))
    if shap_matrix is None:
        importances = gain_shares(features.sparkSession, model)
    else:
        attributions = mean_attributions(model, shap_matrix)
        importances = attributions.withColumnRenamed("mean_attribution", "weight")
    joined_df = features.join(importances, "feature_id", "left").fillna(0, ["weight"])
    return joined_df.select(*features.columns, "weight")
