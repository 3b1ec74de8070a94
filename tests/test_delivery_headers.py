"""Tests that ingestion reads the CSV headers of a delivery in a single batch."""

from tests.support import collect_sorted_rows
from tests.test_sources import write_files
from wardlens.sources import csv_files
from wardlens.sources.ingest import ingest


def write_delivery(input_dir):
    # Synthetic files with null and duplicate IDs, mismatched headers, and a missing header.
    write_files(input_dir, goldstandard="person_id,status\n1,1\n")
    shared_header = "person_id,visit_occurrence_id\n"
    write_files(
        input_dir / "measurement.csv",
        a=f"{shared_header}1,7\n1,7\n",
        b=f"{shared_header},8\n",
        c="",
    )
    write_files(
        input_dir / "observation.csv",
        a=f"{shared_header}2,\n",
        b="value_as_string,person_id\nx,3\n",
    )
    write_files(input_dir / "person.csv", a="person_id\n1\n", b="person_id\n")
    write_files(input_dir / "drug_exposure.csv")
    return str(input_dir)


def test_headers_of_all_multi_file_tables_are_read_in_one_job(
    spark, tmp_path, monkeypatch
):
    file_counts = []
    original_by_layout = csv_files._by_layout

    def spy_by_layout(spark, paths):
        file_counts.append(len(paths))
        return original_by_layout(spark, paths)

    monkeypatch.setattr(csv_files, "_by_layout", spy_by_layout)
    ingest(spark, write_delivery(tmp_path / "in"), str(tmp_path / "out"))
    assert [count for count in file_counts if count > 1] == [7]


def test_tables_with_identical_headers_are_not_merged(spark, tmp_path):
    tables = ingest(spark, write_delivery(tmp_path / "in"), str(tmp_path / "out"))
    assert tables.pop("drug_exposure").columns == []
    assert tables["observation"].columns == ["person_id", "value_as_string"]
    assert {name: collect_sorted_rows(df) for name, df in tables.items()} == {
        "person": [(1,)],
        "measurement": [(1, 7), (1, 7), (None, 8)],
        "observation": [(2, None), (3, "x")],
        "goldstandard": [(1, 1)],
    }
