"""Tests that check jobs against hand-computed results on a small extract."""

import pytest

from tests.support import collect_sorted_rows, write_extract
from wardlens.plans import features, profiles, risk


def make_events(concept_col: str, person_ids_by_concept: dict) -> list[dict]:
    return [
        {"person_id": person_id, concept_col: concept_id}
        for concept_id, person_ids in person_ids_by_concept.items()
        for person_id in person_ids
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write a small extract and return its path.

    Persons 1 and 2 have gold-standard labels, 4 has no features, and 9 is missing from the
    person table.
    """
    procedures = [
        (31, "Knee  Repair", "A"),
        (32, " knee repair", "B"),
        (33, "X", "A"),
        (34, "x", "A"),
    ]
    return write_extract(
        tmp_path_factory.mktemp("by-hand"),
        person=[
            {"person_id": 1, "gender_concept_id": 7, "location_id": 5},
            {"person_id": 2, "gender_concept_id": 7},
            {"person_id": 3, "gender_concept_id": 8},
            {"person_id": 4},
        ],
        goldstandard=[{"person_id": 1, "status": 1}, {"person_id": 2, "status": 0}],
        drug_exposure=make_events(
            "drug_concept_id", {20: [1, 1, 2, 3], 21: [3], 22: [9, None]}
        ),
        procedure_occurrence=make_events(
            "procedure_concept_id", {31: [1], 32: [1, 1, 3], 34: [2]}
        ),
        concept=[
            {"concept_id": 20, "allow_list": "drug_concept_id"},
            *(
                dict(
                    concept_id=i,
                    concept_name=name,
                    domain_id="procedure",
                    vocabulary_id=vocabulary,
                )
                for i, name, vocabulary in procedures
            ),
        ],
    )


def test_duplicate_procedures_merge_only_across_vocabularies(spark, folder):
    merged = collect_sorted_rows(features.merge_twin_procedures(spark, folder))
    assert merged == [(1, 31, 2), (2, 34, 1), (3, 31, 1)]


def test_matrix_profile_counts_columns_of_unknown_persons_but_not_their_entries(
    spark, folder
):
    assert collect_sorted_rows(profiles.matrix_profile(spark, folder)) == [
        ("all_columns", 4, 9, 12, 1, 5),
        ("allow_listed", 4, 6, 10, 1, 4),
        ("default", 4, 8, 11, 1, 4),
    ]


def test_prevalent_matrix_keeps_only_features_above_threshold(spark, folder):
    """Only drug 20, both genders and procedure 32 are retained."""
    assert collect_sorted_rows(
        features.prevalent_feature_matrix(spark, folder, threshold=1)
    ) == [
        (1, 4, [0, 1, 3], 1),
        (2, 4, [0, 1], 1),
        (3, 4, [0, 2, 3], 1),
        (4, 4, [], 0),
    ]


def test_frozen_dictionary_excludes_unseen_features(spark, folder):
    """Drug 21 and gender 8 are not in the frozen dictionary."""
    encoded = collect_sorted_rows(features.frozen_dictionary_encoding(spark, folder))
    assert encoded == [(3, 5, [0, 3], 2), (4, 5, [], 0)]


def test_named_frequent_concepts_are_ranked_by_risk_then_support(spark, tmp_path):
    person_ids_by_drug = {
        1: range(22),
        2: range(44),
        3: range(20),
        4: range(21),
        5: range(5, 30),
    }
    folder = write_extract(
        tmp_path,
        person=[{"person_id": person_id} for person_id in range(44)],
        death=[
            {"person_id": person_id} for person_id in [0, *range(11), *range(33, 44)]
        ],
        drug_exposure=make_events("drug_concept_id", person_ids_by_drug),
        concept=[{"concept_id": i, "concept_name": f"drug {i}"} for i in (1, 2, 3, 5)],
    )
    assert collect_sorted_rows(risk.top_mortality_concepts(spark, folder)) == [
        ("drug_concept_id", 1, 2, "drug 2", 44, 22, 0.5),
        ("drug_concept_id", 2, 1, "drug 1", 22, 11, 0.5),
        ("drug_concept_id", 3, 5, "drug 5", 25, 6, 0.24),
    ]
