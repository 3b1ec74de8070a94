"""Tests that deterministic jobs match their reference SQL on typical, edge-case and empty input."""

import pytest

from tests.support import assert_matches_sql, collect_sorted_rows, run_sql
from wardlens.plans import (
    features,
    features_sql,
    labels,
    profiles,
    profiles_sql,
    risk,
    risk_sql,
)


@pytest.fixture(scope="module", params=["medium", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_train_test_split_partitions_labelled_matrix(spark, folder):
    split_df = features.prepare_train_test_sets(spark, folder, train_share=0.8)
    assert_matches_sql(
        split_df.drop("in_train"), features_sql.LABELLED_FEATURE_MATRIX, folder
    )
    n_rows, n_train = split_df.selectExpr("count(*)", "count_if(in_train)").first()
    assert abs(n_train - 0.8 * n_rows) <= 2 * n_rows**0.5


def test_approx_prevalence_is_within_tolerance(spark, folder):
    estimates = collect_sorted_rows(profiles.approx_concept_prevalence(spark, folder))
    exact = collect_sorted_rows(run_sql(profiles_sql.EXACT_CONCEPT_PREVALENCE, folder))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for (*_, estimate, above_threshold), (*_, count) in zip(estimates, exact):
        assert estimate == pytest.approx(count, rel=0.05, abs=2)
        assert above_threshold == (estimate > 100)


def test_approx_column_profile_is_within_tolerance(spark, folder):
    estimates = collect_sorted_rows(profiles.approx_matrix_profile(spark, folder))
    exact_rows = collect_sorted_rows(run_sql(profiles_sql.EXACT_COLUMN_PROFILE, folder))
    exact_counts = {name: counts for name, *counts in exact_rows}
    assert len(estimates) == 13
    for name, n_rows, *distinct_counts in estimates:
        expected_n_rows, *expected_distinct_counts = exact_counts.get(
            name, [0, 0, 0, 0]
        )
        assert n_rows == expected_n_rows
        assert distinct_counts == pytest.approx(
            expected_distinct_counts, rel=0.05, abs=2 if expected_n_rows else 0
        )


def test_approx_measurement_auc_is_within_tolerance(spark, folder):
    estimates = collect_sorted_rows(risk.approx_measurement_auc(spark, folder))
    exact = collect_sorted_rows(run_sql(risk_sql.EXACT_MEASUREMENT_AUC, folder))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], abs=0.006
    )
