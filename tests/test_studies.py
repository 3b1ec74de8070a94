"""Test training with custom models, outcomes and time periods."""

import numpy as np
import pytest

from tests.awkward import make_edge_case_tables
from tests.support import pairwise_auc, collect_sorted_rows, run_sql, write_extract
from wardlens.functions.dates import quarter_of
from wardlens.learn.base import sigmoid
from wardlens.learn.bayes import NaiveBayes
from wardlens.learn.boosting import AdaBoost, GradientBoosting
from wardlens.learn.composite import OnEmbedding, Stack
from wardlens.learn.forest import RandomForest
from wardlens.learn.net import NeuralNet
from wardlens.learn.saving import SavedModel
from wardlens.learn.spark_ml import SparkBoosting
from wardlens.plans import scoring, studies, training
from wardlens.plans.features_sql import LABELLED_FEATURE_MATRIX
from wardlens.session import create_local_dataframe


def test_spark_classifier_is_selected_saved_and_converges_to_optimum(
    spark, awkward_dir, tmp_path
):
    scores_df = studies.train_and_score_custom_candidates(
        spark, awkward_dir, str(tmp_path)
    )
    ((name, aucs),) = scores_df.select("candidate", "aucs").distinct().collect()
    _, reg_param = max(zip(aucs, studies.LOGISTIC_REG_PARAMS))
    assert (
        name
        == f"logistic/{reg_param}"
        == SavedModel.load(spark, str(tmp_path)).candidate
    )

    persons = collect_sorted_rows(run_sql(LABELLED_FEATURE_MATRIX, awkward_dir))
    inputs = np.array(
        [[1.0, *np.isin(range(width), ids)] for _, _, width, ids in persons]
    )
    labels = np.array([person[1] for person in persons])
    weights = np.zeros(inputs.shape[1])
    ridge = np.diag([0, *[reg_param * len(labels)] * (len(weights) - 1)])
    for _ in range(20):
        probabilities = sigmoid(inputs @ weights)
        hessian = inputs.T * (probabilities - probabilities**2) @ inputs + ridge
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - labels) + ridge @ weights
        )
    labelled_scores = collect_sorted_rows(
        scores_df.where("label IS NOT NULL").select("person_id", "score")
    )
    assert [score for _, score in labelled_scores] == pytest.approx(
        probabilities, abs=1e-3
    )


def test_held_out_labels_do_not_leak_and_selected_model_can_score(
    spark, awkward_dir, tmp_path
):
    net = NeuralNet((8, 4), dropout=0.2, max_passes=5)
    model_dir = str(tmp_path / "model")
    candidates = {
        "embedding": OnEmbedding(net, SparkBoosting(3)),
        "augmented": Stack(
            (net,), GradientBoosting(5, balanced=True), keep_features=True
        ),
        "stack": Stack(
            (net, NaiveBayes(), RandomForest(5), AdaBoost(5)), SparkBoosting(3)
        ),
    }
    scores_df = training.train_ensemble_model(spark, awkward_dir, model_dir, candidates)
    held_out_pdf = scores_df.where("held_out").toPandas()
    for _, group in held_out_pdf.groupby("candidate"):
        assert list(group.auc) == pytest.approx(
            [pairwise_auc(group.label, group.score)] * len(group)
        )
    (best_candidate,) = set(held_out_pdf.candidate[held_out_pdf.selected])
    assert SavedModel.load(spark, model_dir).candidate == best_candidate
    tables = make_edge_case_tables()
    held_out_ids = set(held_out_pdf.person_id)
    assert len(
        scoring.infer_status_scores(spark, awkward_dir, model_dir).collect()
    ) == len(tables["person"])

    tables["goldstandard"] = [
        *(
            row
            for row in tables["goldstandard"]
            if row["person_id"] not in held_out_ids
        ),
        *(
            {"person_id": row.person_id, "status": 1 - row.label}
            for row in held_out_pdf.itertuples()
        ),
    ]
    flipped_dir = write_extract(tmp_path / "flipped", **tables)
    flipped_scores_df = training.train_ensemble_model(
        spark, flipped_dir, model_dir, candidates
    )
    columns = ("candidate", "person_id", "score")
    assert collect_sorted_rows(
        flipped_scores_df.select(*columns)
    ) == collect_sorted_rows(scores_df.select(*columns))


def test_quarter_of_parses_both_date_formats(spark):
    expected = {
        "2020-01-31": 8080,
        "  2020-12-99 x": 8083,
        "04/00/0000": 1,
        "09/30/2021": 8086,
    }
    expected |= dict.fromkeys(
        ["2020-13-01", "\t2020-01-01", "2020-1-01", "2020", "", None]
    )
    dates_df = create_local_dataframe(spark, zip(expected), "day STRING")
    assert dict(dates_df.select("day", quarter_of("day")).collect()) == expected


def test_first_device_use_risk_matches_manual_calculation(spark, tmp_path):
    drugs = [
        (1, 10, "2020-01-05"),
        (1, 20, "05/01/2020"),
        (2, 10, "2020-02-01"),
        (2, 30, "never"),
    ]
    input_dir = write_extract(
        tmp_path / "in",
        person=[{"person_id": person_id} for person_id in (1, 2, 3)],
        drug_exposure=[
            {
                "person_id": person_id,
                "drug_concept_id": drug_id,
                "drug_exposure_start_date": date,
            }
            for person_id, drug_id, date in drugs * 2
        ],
        device_exposure=[
            {"person_id": 1, "drug_exposure_start_date": date}
            for date in ("2021-01-01", "2020-06-30")
        ],
    )
    # The prior odds are 1/2. Drug 20 without drug 10 multiplies them by (2/3 / (1/4))^2, and drug 10
    # without drug 20 by (1/3 / (3/4))^2, which gives probabilities of 32/41 and 8/89.
    risks = collect_sorted_rows(
        studies.train_and_score_custom_outcome(
            spark, input_dir, str(tmp_path / "model")
        )
    )
    risk_increase = round(32 / 41 - 8 / 89, 6)
    initial_risk = round(8 / 89, 6)
    assert risks == [
        (1, 8081, 2, risk_increase),
        (2, None, 1, initial_risk),
        (3, None, 0, 0.0),
    ]
    with pytest.raises(ValueError, match="date rule quarter_of"):
        scoring.score(spark, input_dir, str(tmp_path / "model"))
