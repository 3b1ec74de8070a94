"""End-to-end training and scoring jobs for custom models, outcomes or time periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import quarter_of
from wardlens.learn.base import Learner
from wardlens.learn.bayes import NaiveBayes
from wardlens.learn.candidates import Candidates, Families, candidates_of
from wardlens.learn.saving import SavedModel, resolve_model_dir
from wardlens.learn.spark_ml import RidgeLogistic, SparkClassifier
from wardlens.operators.features import YearExtractor
from wardlens.operators.labels import DatedOutcome, person_status
from wardlens.plans import scoring, training, training_sets
from wardlens.sources.extract import Extract

LOGISTIC_REG_PARAMS = (0.001, 0.01, 0.1)
FIRST_DEVICE_USE = DatedOutcome("device_exposure", "drug_exposure_start_date", F.min)


def build_logistic_candidates() -> Candidates:
    """Build one Spark ML logistic regression per L2 penalty, using unscaled binary features."""
    shared_params = {"standardization": False, "maxIter": 1000, "tol": 1e-10}
    return {
        f"logistic/{reg_param}": SparkClassifier(
            RidgeLogistic(LogisticRegression(regParam=reg_param, **shared_params))
        )
        for reg_param in LOGISTIC_REG_PARAMS
    }


def train_and_score_custom_candidates(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    families: Families = (),
) -> DataFrame:
    """Select the best status model from the given candidates, save it, and score every person.

    The candidates default to logistic regressions. Each row includes the selected candidate's name
    and all held-out AUCs in candidate order.
    """
    model_dir = resolve_model_dir(spark, input_dir, model_dir, "own")
    candidates = candidates_of(families or build_logistic_candidates())
    results = training.train_status_model(
        spark, input_dir, model_dir, candidates
    ).collect()
    auc_by_candidate = {row.candidate: F.lit(row.auc).cast("double") for row in results}
    scores_df = scoring.infer_status_scores(spark, input_dir, model_dir, output_dir)
    return scores_df.join(person_status(Extract(spark, input_dir)), "person_id").select(
        "person_id",
        "label",
        F.lit(next(row.candidate for row in results if row.selected)).alias(
            "candidate"
        ),
        F.array(*map(auc_by_candidate.get, candidates)).alias("aucs"),
        "score",
    )


def train_and_score_custom_outcome(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    outcome: DatedOutcome = FIRST_DEVICE_USE,
    date_rule: YearExtractor = quarter_of,
    learner: Learner = NaiveBayes(),
    lags: Sequence[int] = (0,),
) -> DataFrame:
    """Train and save a model that predicts an outcome's period; return each person's risk increase.

    By default the outcome is first device use and periods are calendar quarters. If all periods
    have the same label, naive Bayes gives every person a risk of 0.
    """
    tables = Extract(spark, input_dir)
    model_dir = resolve_model_dir(spark, input_dir, model_dir, "outcome")
    period_matrix, dictionary = training_sets.build_yearly_dataset(
        tables, outcome, date_rule
    )
    model = learner.fit(training_sets.with_lagged_label(period_matrix, lags))
    saved_model_args = (
        "yearly",
        repr(learner),
        model,
        period_matrix.width,
        dictionary,
        list(lags),
    )
    SavedModel(*saved_model_args, date_rule=date_rule.__name__).save(spark, model_dir)
    risks_df = scoring.score(spark, input_dir, model_dir, output_dir, date_rule)
    return risks_df.join(outcome.of_persons(tables, date_rule), "person_id").selectExpr(
        "person_id",
        "outcome_year AS outcome_period",
        "n_years AS n_periods",
        "round(score, 6) AS risk",
    )
