"""End-to-end tests that train a model on an extract, save it and score new data."""

import json
import shutil
from dataclasses import replace

import pytest

from tests.awkward import FEATURELESS_PERSON_ID, make_edge_case_tables
from tests.support import (
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
    write_extract,
)
from wardlens.learn.candidates import candidates_of
from wardlens.learn.saving import SavedModel
from wardlens.plans import labels_sql, scoring, training
from wardlens.plans.features_sql import FEATURE_DICTIONARY

FEATURE_FILES = ("features", "feature_weights")


@pytest.fixture
def few_short_candidates(monkeypatch):
    """Sample a few candidates per model family, with a tenth of the trees, to keep tests fast."""

    def get_reduced_candidates(families):
        reduced = {}
        for family in families:
            candidates = list(candidates_of([family]).items())
            for name, learner in candidates[:: max(1, len(candidates) // 3)]:
                has_trees = hasattr(learner, "n_trees")
                reduced[name] = (
                    replace(learner, n_trees=learner.n_trees // 10)
                    if has_trees
                    else learner
                )
        return reduced

    monkeypatch.setattr(training, "candidates_of", get_reduced_candidates)


def compute_reference_auc(scores_df, labels_query, input_dir):
    joined_pdf = scores_df.toPandas().merge(
        run_sql(labels_query, input_dir).to_pandas(), on="person_id"
    )
    return pairwise_auc(joined_pdf.label, joined_pdf.score)


def get_selected_row(results_df):
    rows = results_df.collect()
    (best,) = (row for row in rows if row.selected)
    assert best.auc == max(row.auc for row in rows)
    return best


def test_new_extract_is_encoded_with_saved_dictionary(spark, tmp_path):
    def write_drug_extract(name, drugs, **extra_tables):
        events = [
            {"person_id": person_id, "drug_concept_id": drug_id}
            for person_id, drug_id in drugs
        ]
        persons = [{"person_id": person_id} for person_id in (1, 2, 3)]
        return write_extract(
            tmp_path / name, person=persons, drug_exposure=events, **extra_tables
        )

    model_dir = tmp_path / "model"
    train_dir = write_drug_extract(
        "earlier", [(1, 70), (2, 50), (None, 60)], death=[{"person_id": 1}]
    )
    device = {"person_id": 1, "device_concept_id": 5}
    scoring_dir = write_drug_extract(
        "later", [(1, 70), (1, 50), (1, 55), (2, 56)], device_exposure=[device]
    )
    training.train_mortality_model(spark, train_dir, str(model_dir), n_splits=0)
    mtimes = {file: file.stat().st_mtime_ns for file in model_dir.rglob("*")}
    encoded_rows = collect_sorted_rows(
        scoring.encode_extract(spark, scoring_dir, str(model_dir))
    )
    assert encoded_rows == [(1, 3, [0, 2], 1), (2, 3, [], 1), (3, 3, [], 0)]
    assert mtimes == {file: file.stat().st_mtime_ns for file in model_dir.rglob("*")}


def test_scores_ignore_labels_other_persons_and_unknown_features(
    spark, awkward_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    scores = dict(
        collect_sorted_rows(scoring.infer_status_scores(spark, awkward_dir, model_dir))
    )
    tables = make_edge_case_tables()
    tables["person"] = tables["person"][:20]
    tables["drug_exposure"].append({"person_id": 3, "drug_concept_id": 123456})
    scoring_dir = write_extract(tmp_path / "later", **tables)
    (tmp_path / "later" / "goldstandard.parquet").unlink()
    new_scores = dict(collect_sorted_rows(scoring.score(spark, scoring_dir, model_dir)))
    assert new_scores == {
        person_id: scores[person_id]
        for person_id in [FEATURELESS_PERSON_ID, *range(19)]
    }


def test_scoring_reuses_model_trained_on_same_input(spark, tmp_path, monkeypatch):
    input_dir = write_extract(tmp_path, **make_edge_case_tables())
    training.train_matrix_model(spark, input_dir, n_splits=0)
    monkeypatch.setattr(training, "train_matrix_model", lambda *_, **__: None)
    assert scoring.infer_matrix_scores(spark, input_dir).count() > 0
    write_extract(tmp_path)
    with pytest.raises(FileNotFoundError, match="no model"):
        scoring.infer_matrix_scores(spark, input_dir)


def test_features_can_be_weighted_by_shapley_attribution(spark, awkward_dir, tmp_path):
    training.train_status_model(
        spark, awkward_dir, str(tmp_path), ["gradient"], 0, shapley=True
    )
    (document,) = json.loads((tmp_path / "features.json").read_bytes())
    assert min(entry["weight"] for entry in document["Features"]) < 0


def test_training_without_selection_reports_only_concept_features(spark, awkward_dir):
    feature_rows = collect_sorted_rows(
        training.train_without_selection(spark, awkward_dir)
    )
    concepts_query = f"""
        SELECT feature_id, feature_col, concept_id, concept_name FROM ({FEATURE_DICTIONARY})
        JOIN concept ON concept_id = feature_val WHERE feature_col <> 'year_of_birth'"""
    assert [row[:4] for row in feature_rows] == collect_sorted_rows(
        run_sql(concepts_query, awkward_dir)
    )


def test_mortality_model_uses_and_exports_allow_listed_features(
    spark, medium_dir, tmp_path
):
    weights_pdf = training.train_mortality_model(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    weights_pdf = weights_pdf.sort_values(["feature_col", "feature_val"])
    assert list(weights_pdf.feature_id) == list(range(len(weights_pdf)))
    assert weights_pdf.weight.sum() == pytest.approx(1) and weights_pdf.auc.min() > 0.7
    assert not weights_pdf.feature_col.str.startswith("device").any()
    allowed_ids = run_sql(
        "FROM concept WHERE allow_list = 'race_concept_id'", medium_dir
    )["concept_id"]
    race_ids = weights_pdf.feature_val[weights_pdf.feature_col == "race_concept_id"]
    assert set(race_ids) <= set(allowed_ids.to_pylist())
    lines = {
        name: (tmp_path / f"{name}.csv").read_text().split() for name in FEATURE_FILES
    }
    assert lines["features"] == [
        f"{value},{value}" for value in weights_pdf.feature_val
    ]
    assert list(map(float, lines["feature_weights"])) == list(weights_pdf.weight)
    scores_df = scoring.infer_mortality_scores(spark, medium_dir, str(tmp_path))
    assert compute_reference_auc(scores_df, labels_sql.DEATH_LABELS, medium_dir) > 0.7


@pytest.mark.usefixtures("few_short_candidates")
def test_yearly_model_is_saved_with_best_lags(spark, medium_dir, tmp_path):
    results_df = training.train_yearly_mortality_model(
        spark, medium_dir, str(tmp_path), [[0], [0, 1]]
    )
    best = get_selected_row(results_df)
    saved_model = SavedModel.load(spark, str(tmp_path))
    assert (
        best.candidate
        == f"{saved_model.candidate}@{','.join(map(str, saved_model.lags))}"
    )
    assert best.auc > 0.6
    scores_df = scoring.infer_mortality_risk_increase(spark, medium_dir, str(tmp_path))
    assert compute_reference_auc(scores_df, labels_sql.DEATH_LABELS, medium_dir) > 0.6
    persons = collect_sorted_rows(scores_df)
    assert sum(n_years for _, n_years, *_ in persons) == best.n_records
    for _, n_years, recent_risk, earlier_risk, score in persons:
        assert (recent_risk is None) == (n_years == 0)
        assert score == max(0, (recent_risk or 0) - (earlier_risk or 0))


def test_lag_selection_counts_positive_years_per_lag_list(spark, medium_dir):
    results_df = training.select_lags(spark, medium_dir)
    counts_query = f"SELECT lags, count(*), sum(label) FROM ({labels_sql.LAGGED_DEATH_LABELS}) GROUP BY 1"
    assert [row[:3] for row in collect_sorted_rows(results_df)] == collect_sorted_rows(
        run_sql(counts_query, medium_dir)
    )
    assert get_selected_row(results_df).auc > 0.6


@pytest.mark.parametrize(
    "train", [training.train_matrix_model, training.net_model_selection]
)
def test_dense_models_are_selected_and_applied_to_test_set(
    spark, medium_dir, tmp_path, train
):
    assert get_selected_row(train(spark, medium_dir, str(tmp_path))).auc > 0.7
    assert len((tmp_path / "feature_weights.csv").read_text().splitlines()) == 48
    scores_pdf = scoring.infer_matrix_scores(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert list(scores_pdf.columns) == ["row_id", "label", "score"]
    assert pairwise_auc(scores_pdf.label, scores_pdf.score) > 0.7


def test_falls_back_to_clinical_tables_without_dense_input(
    spark, awkward_dir, tmp_path
):
    input_dir = shutil.copytree(
        awkward_dir, tmp_path / "in", ignore=shutil.ignore_patterns("class_*")
    )
    assert scoring.infer_matrix_scores(spark, str(input_dir)).columns == [
        "person_id",
        "score",
    ]


def test_baselines_are_compared_on_shared_splits(spark, small_dir):
    trials_pdf = training.run_monte_carlo_cv(spark, small_dir, n_splits=2).toPandas()
    assert (
        len(trials_pdf) == 6
        and trials_pdf.groupby("iteration").n_train.nunique().max() == 1
    )
    assert list(trials_pdf.mean_auc) == pytest.approx(
        trials_pdf.groupby("candidate").auc.transform("mean")
    )
    assert list(trials_pdf.selected) == list(
        trials_pdf.mean_auc == trials_pdf.mean_auc.max()
    )


@pytest.mark.parametrize(
    "train",
    [
        training.train_status_model,
        training.train_mortality_model,
        training.train_yearly_mortality_model,
        training.train_matrix_model,
    ],
)
def test_training_on_single_class_raises(spark, tmp_path, train):
    input_dir = write_extract(
        tmp_path,
        person=[{"person_id": 1}],
        goldstandard=[{"person_id": 1, "status": 0}],
        class_matrix=[
            dict(row_id=1, folder="train", class_file="alive", features=[1] * 48)
        ],
    )
    with pytest.raises(ValueError, match="both positive and negative"):
        train(spark, input_dir)
