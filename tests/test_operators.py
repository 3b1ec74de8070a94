"""Test operator edge cases on handwritten rows, and code paths specific to large or skewed input."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_matrix,
    pairwise_auc,
    collect_sorted_rows,
    settings,
    write_extract,
)
from wardlens.functions.dates import year_of
from wardlens.functions.sampling import in_train
from wardlens.functions.scores import clamp, probability
from wardlens.operators import cooccurrence, joins, matrix
from wardlens.operators.auc import approx_roc_auc, roc_auc
from wardlens.operators.features import build_person_bags, person_years
from wardlens.operators.numbering import add_row_numbers
from wardlens.operators.risk import (
    compute_factor_weights,
    feature_risk,
    fill_missing_risks,
    aggregate_yearly_risk,
)
from wardlens.operators.stored_matrix import StoredMatrix
from wardlens.plans import bayes, bayes_sql, profiles, profiles_sql, risk, risk_sql
from wardlens.plans.deliveries import merge_delivery
from wardlens.plans.labels import monte_carlo_splits
from wardlens.session import create_local_dataframe
from wardlens.sinks.upserts import UpsertTable
from wardlens.sources.extract import Extract

LARGE_INPUT_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def evaluate_expression(spark, expression, data_type, inputs):
    df = create_local_dataframe(
        spark, enumerate(inputs), f"i INT, x {data_type}"
    ).select("i", expression("x"))
    return [value for _, value in collect_sorted_rows(df)]


def test_year_is_parsed_from_first_four_ascii_digits(spark):
    dates = [
        "2010-05-01",
        "0000",
        "99991",
        None,
        "abcd",
        " 2010",
        "201",
        "-201",
        "٢٠١٩",
        "x\n2010",
    ]
    assert (
        evaluate_expression(spark, year_of, "STRING", dates)
        == [2010, 0, 9999] + [None] * 7
    )


def test_scores_are_clamped_and_tiny_probabilities_are_zero(spark):
    assert evaluate_expression(
        spark, clamp, "DOUBLE", [-0.1, 1.2, math.nan, None, 0.3]
    ) == [0, 1, 0, 0, 0.3]
    assert evaluate_expression(
        spark, probability, "DOUBLE", [0.0, 1e4, -695.0, None]
    ) == [0.5, 1, 0, 0]


def test_feature_columns_and_year_parser_are_configurable(spark, tmp_path):
    drug = {"person_id": 1, "drug_concept_id": 4, "route_concept_id": 8}
    drugs = [drug | {"drug_exposure_start_date": "03/04/2019"}]
    tables = Extract(
        spark, write_extract(tmp_path, person=[{"person_id": 1}], drug_exposure=drugs)
    )
    routes_df = build_person_bags(tables, {"drug_exposure": ["route_concept_id"]})
    assert collect_sorted_rows(routes_df) == [(1, "route_concept_id", 8)]
    years_df = person_years(tables, lambda date: F.substring(date, -4, 4).cast("int"))
    assert collect_sorted_rows(years_df) == [(1, 2019)]


def test_splits_are_balanced_independent_and_match_model_selection(spark, medium_dir):
    splits_df = monte_carlo_splits(spark, medium_dir)
    assignments = splits_df.toPandas().pivot(
        index="person_id", columns="iteration", values="in_train"
    )
    tolerance = 2.5 / math.sqrt(len(assignments))
    assert list(assignments.mean()) == pytest.approx([0.5] * 5, abs=tolerance)
    for a, b in combinations(range(5), 2):
        assert (assignments[a] == assignments[b]).mean() == pytest.approx(
            0.5, abs=tolerance
        )
    iteration_df = splits_df.where("iteration = 3").repartition(5)
    assert iteration_df.where(F.col("in_train") != in_train(["person_id"], 3)).isEmpty()


def test_feature_risk_requires_record_count_above_threshold(spark):
    bags_df = create_local_dataframe(
        spark, [(1, 1)] * 2 + [(2, 1), (2, 0), (2, 1), (2, 1)], "f INT, label INT"
    )
    assert collect_sorted_rows(feature_risk(bags_df, ["f"], threshold=2)) == [
        (1, 2, 2, 0.0),
        (2, 4, 3, 0.75),
    ]


@pytest.mark.parametrize(("max_lag", "expected"), [(0, 0.0), (1, 0.3)])
def test_yearly_scores_aggregate_to_risk_increase(spark, max_lag, expected):
    scores = [(1, 2008, 0.2), (1, 2009, 0.5), (1, 2010, 0.4), (2, 2010, 0.4)]
    yearly_df = create_local_dataframe(
        spark, scores, "person_id BIGINT, event_year INT, score DOUBLE"
    )
    person_risk_df = fill_missing_risks(
        spark.range(1, 4).toDF("person_id"), aggregate_yearly_risk(yearly_df, max_lag)
    )
    risks = collect_sorted_rows(person_risk_df.select("person_id", "n_years", "risk"))
    assert_same_rows(risks, [(1, 3, expected), (2, 1, 0.4), (3, 0, 0.0)])


def test_factor_weights_use_signed_sums_and_are_null_for_zero_divisor(spark):
    def collect_weights(*mixtures):
        df = create_local_dataframe(spark, mixtures, "label INT, mixture ARRAY<DOUBLE>")
        return collect_sorted_rows(compute_factor_weights(df, 2))

    assert collect_weights((1, [1, 0]), (0, [0, 1]), (0, [0, 1])) == [
        (0, 1, 1),
        (1, -2, -2),
    ]
    assert collect_weights((1, [1, 0]), (0, [0, 1])) == [(0, 1, None), (1, -1, None)]
    assert collect_weights() == [(0, 0, None), (1, 0, None)]


def test_rows_are_numbered_across_partitions(spark):
    with settings(spark, LARGE_INPUT_CONF):
        numbered_df, count = add_row_numbers(
            spark.range(500), [F.desc("id")], "place", start=1
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert (collect_sorted_rows(numbered_df), count) == (
        [(i, 500 - i) for i in range(500)],
        500,
    )


def test_auc_across_range_partitions_matches_pairwise_auc(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 900)
    is_tied = rng.random(900) < 1 / 3
    scores = np.where(is_tied, 0.0, np.round(labels + rng.normal(size=900), 1))
    rows = [("mixed", int(y), float(score)) for y, score in zip(labels, scores)]
    rows += [
        ("mixed", 1, None),
        ("one class", 1, 0.5),
        ("tied", 0, 0.0),
        ("tied", 1, -0.0),
    ]
    scored_df = create_local_dataframe(
        spark, rows, "name STRING, label INT, score DOUBLE"
    )
    with settings(spark, LARGE_INPUT_CONF):
        actual = collect_sorted_rows(roc_auc(scored_df, ["name"]))
    expected_mixed = (
        "mixed",
        labels.sum(),
        900 - labels.sum(),
        pairwise_auc(labels, scores),
    )
    assert_same_rows(
        actual, [expected_mixed, ("one class", 1, 0, None), ("tied", 1, 1, 0.5)]
    )


def test_approx_auc_is_within_error_bound_on_large_groups_with_ties(spark):
    score_expr = "if(rand(2) < 0.3 * test, 0, round(label / 2 + randn(3)))"
    labelled_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "id % 3 AS test", "int(rand(1) < 0.2) AS label"
    )
    scored_df = labelled_df.withColumn(
        "score", F.expr(f"if(test = 0, label + randn(4), {score_expr})")
    )
    exact = [row[-1] for row in collect_sorted_rows(roc_auc(scored_df, ["test"]))]
    estimates = [
        row[-1] for row in collect_sorted_rows(approx_roc_auc(scored_df, ["test"]))
    ]
    assert estimates == pytest.approx(exact, abs=0.006)


@pytest.fixture
def salting(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(matrix, "BYTES_PER_SALT", 1000)
    with settings(spark, LARGE_INPUT_CONF):
        yield


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, salting):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 = 0 THEN NULL ELSE id % 500 END AS key"
    )
    skewed_df = spark.range(0, 6000, 1, 16).selectExpr(key_expr)
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS found")
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 2000


def test_jobs_match_reference_sql_with_salting_instead_of_broadcast(
    spark, awkward_dir, salting
):
    for job, sql in [
        (risk.person_mean_risk, risk_sql.PERSON_MEAN_RISK),
        (bayes.yearly_naive_bayes_risk, bayes_sql.YEARLY_NAIVE_BAYES_RISK),
        (profiles.dropped_event_audit, profiles_sql.DROPPED_EVENT_AUDIT),
    ]:
        assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


def test_person_bags_prune_columns_and_deduplicate_before_join(
    spark, small_dir, capsys
):
    with settings(spark, LARGE_INPUT_CONF):
        columns = {"measurement": ["measurement_concept_id"]}
        build_person_bags(Extract(spark, small_dir), columns).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<person_id:bigint,measurement_concept_id:bigint>" in plan
    assert "IsNotNull(measurement_concept_id)" in plan
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate")


def test_quarantine_lists_all_failed_checks_per_row(spark, tmp_path):
    valid_event = {
        "person_id": 1,
        "observation_concept_id": 5,
        "observation_date": "2020",
    }
    events = [valid_event | {"observation_id": row_id} for row_id in (1, 2, 2)]
    events += [
        {"observation_id": 3},
        valid_event | {"observation_id": 4, "observation_concept_id": 6},
    ]
    concept = [{"concept_id": 5, "allow_list": "observation_concept_id"}]
    extract_dir = write_extract(
        tmp_path, person=[{"person_id": 1}], observation=events, concept=concept
    )
    profiles.dropped_event_audit(spark, extract_dir, extract_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{extract_dir}/quarantine.parquet")
    ) == [
        ("observation", 2, ["repeated"], 2),
        ("observation", 3, ["no_person", "no_concept", "no_year"], 1),
        ("observation", 4, ["not_allowed"], 1),
    ]


@pytest.mark.parametrize("threshold", [0, 6])
def test_pair_counts_across_tiles_match_brute_force(spark, monkeypatch, threshold):
    sizes = {
        "SHARD_ENTRIES": 250,
        "MAX_TILE_PAIRS": 500,
        "BUFFER_PAIRS": 25,
        "SHARDS_PER_MERGE": 2,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(cooccurrence, name, size)
    features = np.random.default_rng(2).random((150, 40)) < 0.15
    features[:, 3] = features[0] = True
    features[1] = False
    counts = Counter(
        pair for row in features for pair in combinations(np.flatnonzero(row), 2)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = collect_sorted_rows(
            cooccurrence.count_feature_pairs(make_matrix(spark, features), threshold)
        )
    assert actual == sorted((*pair, n) for pair, n in counts.items() if n > threshold)


def test_merge_delivery_is_incremental_restartable_and_idempotent(
    spark, tmp_path, monkeypatch
):
    def write_delivery(name, person_ids, drugs):
        events = [
            {"person_id": person, "drug_concept_id": drug} for person, drug in drugs
        ]
        person = [{"person_id": person_id} for person_id in person_ids]
        return write_extract(tmp_path / name, person=person, drug_exposure=events)

    first_dir = write_delivery("first", [1, 2, 3], [(1, 50), (2, 70), (99, 10)])
    second_dir = write_delivery(
        "second", [4], [(1, 50), (1, 70), (1, 60), (4, 20), (99, 30)]
    )
    matrix_dir = str(tmp_path / "matrix")
    assert collect_sorted_rows(merge_delivery(spark, first_dir, matrix_dir)) == [
        (1, [0], 1),
        (2, [1], 1),
        (3, [], 0),
    ]

    original_upsert = UpsertTable.upsert

    def fail_on_keyed_upsert(table, df):
        if table.keys:
            raise InterruptedError
        return original_upsert(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", fail_on_keyed_upsert)
        merge_delivery(spark, second_dir, matrix_dir)
    for _ in range(2):
        merged_rows = collect_sorted_rows(merge_delivery(spark, second_dir, matrix_dir))
        assert merged_rows == [(1, [0, 1, 3], 2), (2, [1], 0), (3, [], 0), (4, [2], 1)]
        StoredMatrix(spark, matrix_dir).compact()
    dictionary_df = (
        StoredMatrix(spark, matrix_dir)
        .dictionary()
        .entries.select("feature_id", "feature_val")
    )
    assert collect_sorted_rows(dictionary_df) == [(0, 50), (1, 70), (2, 20), (3, 60)]
