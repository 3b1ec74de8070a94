"""Tests that the audit scales with event count by adding partitions of bounded size."""

from tests.support import collect_sorted_rows, write_extract
from wardlens.operators import audit
from wardlens.sources.allow_lists import read_allow_lists
from wardlens.sources.extract import Extract


def test_partition_count_scales_with_event_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audit, "EVENTS_PER_TASK", 2)
    events = [{"observation_id": i // 2} for i in range(40)]
    tables = Extract(spark, write_extract(tmp_path, observation=events))
    invalid_df = audit.find_invalid_events(tables, read_allow_lists(tables))
    assert invalid_df.rdd.getNumPartitions() >= 20
    assert collect_sorted_rows(invalid_df.select("row_id", "n_copies")) == [
        (row_id, 2) for row_id in range(20)
    ]
