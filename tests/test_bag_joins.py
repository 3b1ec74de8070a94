"""Tests that broadcast joins are chosen by row count rather than file size."""

import pytest

from tests.support import collect_sorted_rows, write_extract
from wardlens.operators import joins
from wardlens.plans.features import visit_feature_bags


@pytest.mark.parametrize(("most", "broadcast"), [(2, False), (3, True)])
def test_visits_are_broadcast_only_within_row_limit(
    spark, tmp_path, monkeypatch, capsys, most, broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most)
    visits = [
        {"visit_occurrence_id": visit_id, "visit_concept_id": 7}
        for visit_id in (1, 2, 3, 3)
    ]
    bags_df = visit_feature_bags(
        spark, write_extract(tmp_path, visit_occurrence=visits)
    )
    assert collect_sorted_rows(bags_df) == [
        (visit_id, "visit_concept_id", 7) for visit_id in (1, 2, 3)
    ]
    bags_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == broadcast
