from dataclasses import dataclass

import pytest

from tests.support import (
    collect_column,
    make_matrix,
    make_noisy_binary_data,
    pairwise_auc,
    collect_sorted_rows,
)
from wardlens.functions.sampling import in_train
from wardlens.learn.bayes import NaiveBayes
from wardlens.learn.boosting import GradientBoosting
from wardlens.learn.candidates import candidates_of
from wardlens.learn.selection import CrossValidation, select_model, summarize_trials
from wardlens.session import create_local_dataframe

FIT_CALLS = []


@dataclass(frozen=True)
class CountingNaiveBayes(NaiveBayes):
    name: str

    def fit_on(self, matrix, parts):
        FIT_CALLS.append(self.name)
        return super().fit_on(matrix, parts)


def test_candidate_families_have_expected_size_and_order():
    names = list(candidates_of(["adaboost", "gradient"]))
    assert len(names) == 204
    assert names[:2] == ["adaboost/2/0.1/100", "adaboost/2/0.1/200"]
    assert names[12:14] == [
        f"gradient/log/0.01/1/0.5/100/{suffix}" for suffix in ("none", "balanced")
    ]
    assert names[-1] == "gradient/cross_entropy/0.5/13/0.75/200/none"
    assert len(candidates_of(["nets", "net_neighbours"])) == 24
    assert "20-10-10-leaky/knn3" in candidates_of(["net_neighbours"])
    with pytest.raises(ValueError, match="unknown"):
        candidates_of(["astrology"])


def test_selects_last_candidate_with_highest_mean_auc_regardless_of_variance(spark):
    aucs = {"a": [0.75, 0.75], "b": [0.5, 1.0], "c": [None, 0.625], "d": [None, None]}
    rows = [
        (p, name, i, auc)
        for p, name in enumerate(aucs)
        for i, auc in enumerate(aucs[name])
    ]
    trials_df = create_local_dataframe(
        spark, rows, "position INT, candidate STRING, iteration INT, auc DOUBLE"
    )
    summary_df = (
        summarize_trials(trials_df)
        .select("candidate", "mean_auc", "std_auc", "selected")
        .distinct()
    )
    assert collect_sorted_rows(summary_df) == [
        ("a", 0.75, 0.0, False),
        ("b", 0.75, 0.25, True),
        ("c", 0.625, 0.0, False),
        ("d", None, None, False),
    ]


def test_trials_report_held_out_auc_on_shared_split(spark):
    matrix = make_matrix(spark, *make_noisy_binary_data(400))
    candidates = {
        "bayes": NaiveBayes(),
        "trees": GradientBoosting(3),
        "twin": NaiveBayes(),
    }
    trials_df = (
        CrossValidation(2, train_share=0.7)
        .trials(matrix, candidates)
        .where("iteration = 1")
    )
    is_train = in_train(matrix.keys, 1, 0.7)
    for trial in trials_df.collect():
        model = candidates[trial.candidate].fit(matrix.where(is_train))
        held_out = model.score(matrix.where(~is_train))
        labels = collect_column(held_out, "label")
        assert (trial.n_train, trial.n_test) == (400 - len(labels), len(labels))
        assert trial.auc == pytest.approx(
            pairwise_auc(labels, collect_column(held_out))
        )


def test_single_positive_label_yields_no_valid_split(spark):
    matrix = make_matrix(spark, make_noisy_binary_data(30)[0], [1] + [0] * 29)
    summary_df = summarize_trials(
        CrossValidation(4).trials(matrix, {"bayes": NaiveBayes()})
    )
    assert (
        collect_sorted_rows(summary_df.select("auc", "selected")) == [(None, False)] * 4
    )
    with pytest.raises(ValueError, match="no split"):
        select_model(matrix, {"bayes": NaiveBayes()})


def test_restart_fits_only_trials_missing_for_current_input(spark, tmp_path):
    def run_trials(n_splits, names, seed=0):
        FIT_CALLS.clear()
        validation = CrossValidation(n_splits, results_dir=str(tmp_path))
        matrix = make_matrix(spark, *make_noisy_binary_data(200, seed=seed))
        trials_df = validation.trials(
            matrix, {name: CountingNaiveBayes(name) for name in names}
        )
        return collect_sorted_rows(trials_df), "".join(sorted(FIT_CALLS))

    (first_trial,), fitted_names = run_trials(1, "a")
    assert fitted_names == "a"
    resumed_trials, fitted_names = run_trials(2, "ab")
    assert (resumed_trials[0], fitted_names) == (first_trial, "abb")
    assert run_trials(2, "ab") == (resumed_trials, "")
    assert run_trials(1, "a", seed=1)[1] == "a"
