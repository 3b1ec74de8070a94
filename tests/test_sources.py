import csv
import gzip
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_rows, settings, write_table
from wardlens.operators.features import build_person_bags
from wardlens.plans.deliveries import ingest_delivery
from wardlens.plans.features import (
    allow_listed_feature_bags,
    derive_concept_allow_lists,
)
from wardlens.session import create_local_dataframe
from wardlens.sources import npy_files
from wardlens.sources.allow_lists import AllowLists
from wardlens.sources.catalogue import PATIENT_TABLES, get_default_catalogue
from wardlens.sources.class_matrices import has_class_matrices, read_class_matrices
from wardlens.sources.csv_files import CsvDataset, write_csv
from wardlens.sources.extract import Extract
from wardlens.sources.ingest import ingest

# Synthetic strings that cover CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    " a ",
    "x\r\ny",
    "x\ry",
    "\n",
    '"',
    '"a',
    'a,"\n"b',
    "a\\",
    '\\"',
    "null",
    "#x",
    "\0",
]
EDGE_CASE_TEXTS += ["é😀", " ", "\t", "NaN", "long " * 20_000]
NOTE_COLUMN_TYPES = {"id": "BIGINT", "text": "STRING"}


def write_files(directory, **contents):
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / f"{name}.csv").write_text(content)
    return str(directory)


def test_default_catalogue_column_counts():
    assert (
        sum(
            len(get_default_catalogue(all_columns=True)[name])
            for name in PATIENT_TABLES
        )
        == 130
    )
    assert sum(len(get_default_catalogue()[name]) for name in PATIENT_TABLES) == 68


def test_csv_round_trip_preserves_text(spark, tmp_path):
    notes_df = create_local_dataframe(
        spark, enumerate([*EDGE_CASE_TEXTS, "", None]), "id BIGINT, text STRING"
    )
    write_csv(notes_df, str(tmp_path), "notes")
    df = CsvDataset.at(spark, str(tmp_path / "notes.csv")).read(NOTE_COLUMN_TYPES)
    assert collect_sorted_rows(df) == list(enumerate([*EDGE_CASE_TEXTS, None, None]))


def test_reads_csv_with_crlf_line_endings_and_bom(spark, tmp_path):
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([NOTE_COLUMN_TYPES, *enumerate(EDGE_CASE_TEXTS)])
    df = CsvDataset.at(spark, str(tmp_path / "notes.csv")).read(NOTE_COLUMN_TYPES)
    assert collect_sorted_rows(df) == list(enumerate(EDGE_CASE_TEXTS))


def test_reads_csv_files_with_different_headers(spark, tmp_path):
    messy_csv = ",TEXT,x.y,x.y, id\n0,b,?,?,2\n"
    input_dir = write_files(
        tmp_path, a="id,text\n1,a\n", b=messy_csv, c="id\n3\n", d=""
    )
    (tmp_path / "e 5%.csv.gz").write_bytes(gzip.compress(b"text,id\ne,5\n"))
    df = CsvDataset.at(spark, input_dir).read(NOTE_COLUMN_TYPES)
    assert collect_sorted_rows(df) == [(1, "a"), (2, "b"), (3, None), (5, "e")]


def test_single_line_csv_is_split_into_multiple_partitions(spark, tmp_path):
    texts = [text for text in EDGE_CASE_TEXTS if not {*text} & {*"\r\n"}] * 5
    with open(
        tmp_path / "measurement.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        csv.writer(file).writerows(
            [("measurement_id", "unit_source_value"), *enumerate(texts)]
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        df = Extract(spark, tmp_path)["measurement"].select(
            "measurement_id", "unit_source_value"
        )
        assert df.rdd.getNumPartitions() > 3
        assert collect_sorted_rows(df) == list(enumerate(texts))


def test_multiline_record_raises_in_single_line_mode(spark, tmp_path):
    input_dir = write_files(
        tmp_path, measurement='measurement_id,unit_source_value\n1,"a\n2"\n'
    )
    with pytest.raises(Exception, match="MALFORMED"):
        Extract(spark, input_dir)["measurement"].select("unit_source_value").collect()
    multiline_df = Extract(spark, input_dir, single_line=())["measurement"].select(
        "unit_source_value"
    )
    assert collect_sorted_rows(multiline_df) == [("a\n2",)]


def test_missing_allow_list_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="allow-lists"):
        AllowLists.from_files(spark, str(tmp_path / "mistyped"))


def test_parses_mixed_numeric_formats(spark, tmp_path):
    input_dir = write_files(
        tmp_path, a="i,x\n4,NaN\n5.0,1e-3\n9007199254740993,-Infinity\nnan,\n"
    )
    df = CsvDataset.at(spark, input_dir).read({"i": "BIGINT", "x": "DOUBLE"})
    assert collect_sorted_rows(df) == [
        (4, None),
        (5, 0.001),
        (2**53 + 1, -math.inf),
        (None, None),
    ]


def test_invalid_value_in_numeric_column_raises(spark, tmp_path):
    input_dir = write_files(tmp_path, a="id\n4.5\n")
    with pytest.raises(Exception, match="id is not a valid BIGINT: 4.5"):
        CsvDataset.at(spark, input_dir).read(NOTE_COLUMN_TYPES).collect()


def test_extract_reads_mixed_formats_and_skips_missing_tables_and_columns(
    spark, tmp_path
):
    input_dir = write_files(tmp_path, person="year_of_birth,person_id\n1950,1\n")
    drugs = [{"person_id": 1, "drug_concept_id": 4}]
    write_table(tmp_path / "drug_exposure.parquet", "drug_exposure", drugs)
    tables = Extract(spark, input_dir)
    assert collect_sorted_rows(build_person_bags(tables)) == [
        (1, "drug_concept_id", 4),
        (1, "year_of_birth", 1950),
    ]
    with pytest.raises(FileNotFoundError, match="goldstandard"):
        tables["goldstandard"]


def test_ingest_keeps_populated_useful_columns_and_overwrites_on_rerun(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        person="location_id,person_id,time_of_birth,year_of_birth\n9,1,,1950\n9,2,,\n",
        death="person_id,death_date,death_type_concept_id\n1,,\n1,,\n",
        measurement="measurement_id,person_id\n",
        observation="",
    )
    output_dir = str(tmp_path / "out")
    ingest_delivery(spark, input_dir, output_dir, all_columns=True)
    assert "location_id" in spark.read.parquet(f"{output_dir}/person.parquet").columns
    assert collect_sorted_rows(ingest_delivery(spark, input_dir, output_dir)) == [
        ("death", "death_date", 2, 0, 0, 0),
        ("death", "death_type_concept_id", 2, 0, 0, None),
        ("death", "person_id", 2, 2, 1, None),
        ("person", "person_id", 2, 2, 2, None),
        ("person", "year_of_birth", 2, 1, 1, None),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/person.parquet")) == [
        (1, 1950),
        (2, None),
    ]


def test_ingest_uses_site_catalogue(spark, tmp_path):
    catalogue_csv = "TabNam,ColNam,Useful\nperson,person_id,TRUE\nperson,ward,TRUE\nperson,bed,FALSE\n"
    input_dir = write_files(
        tmp_path, person="person_id,ward,bed\n1,east,2\n", columns=catalogue_csv
    )
    profile_df = ingest_delivery(
        spark, input_dir, f"{input_dir}/out", f"{input_dir}/columns.csv"
    )
    assert collect_sorted_rows(profile_df) == [
        ("person", "person_id", 1, 1, 1, None),
        ("person", "ward", 1, 1, 1, 4),
    ]


def test_ingest_of_empty_directory_returns_empty_profile(spark, tmp_path):
    assert (
        collect_sorted_rows(
            ingest_delivery(spark, str(tmp_path), str(tmp_path / "out"))
        )
        == []
    )


def test_missing_label_column_raises(spark, tmp_path):
    input_dir = write_files(tmp_path, goldstandard="person_id\n1\n")
    with pytest.raises(ValueError, match="lacks status"):
        ingest(spark, input_dir, f"{input_dir}/out")
    with pytest.raises(ValueError, match="lacks status"):
        Extract(spark, input_dir)["goldstandard"]


def test_allow_list_filters_only_columns_in_its_header(spark, tmp_path):
    allow_list_dir = write_files(
        tmp_path,
        person_concepts="race_concept_id,concept_name\n5,Five\n5,Again\n",
        drug_exposure_concepts="drug_concept_id,concept_name\n",
    )
    allowed_rows = [
        ("gender_concept_id", 6),
        ("race_concept_id", 5),
        ("visit_concept_id", 6),
    ]
    excluded_rows = [("race_concept_id", 6), ("drug_concept_id", 5)]
    features_df = create_local_dataframe(
        spark, allowed_rows + excluded_rows, "feature_col STRING, feature_val BIGINT"
    )
    assert (
        collect_sorted_rows(
            AllowLists.from_files(spark, allow_list_dir).keep(features_df)
        )
        == allowed_rows
    )


def test_derived_allow_lists_can_be_applied(spark, awkward_dir, tmp_path):
    derived_rows = collect_sorted_rows(
        derive_concept_allow_lists(spark, awkward_dir, str(tmp_path), threshold=60)
    )
    bags_df = allow_listed_feature_bags(spark, awkward_dir, str(tmp_path))
    is_unrestricted = bags_df.feature_col.rlike(
        "^(year_of_birth|gender|ethnicity|visit_type)"
    )
    restricted_groups = bags_df.where(~is_unrestricted).groupBy(
        "feature_col", "feature_val"
    )
    assert (
        collect_sorted_rows(restricted_groups.count())
        == sorted(row[1:4] for row in derived_rows)
        != []
    )
    assert (tmp_path / "all_concepts.csv").exists()


def test_class_datasets_are_labelled_and_unioned(spark, tmp_path):
    (tmp_path / "train").mkdir()
    for name, ids, vectors in [("well", [1, 2], [[1, 0], [1]]), ("ill", [3], [[0, 2]])]:
        table = pa.table(
            {"row_id": ids, "features": pa.array(vectors, pa.list_(pa.float32()))}
        )
        pq.write_table(table, tmp_path / "train" / f"{name}.parquet")
    df = read_class_matrices(spark, str(tmp_path), "train", 2, {"well": 0, "ill": 1})
    assert collect_sorted_rows(df) == [(1, 0, [1, 0]), (3, 1, [0, 2])]


def test_npy_files_are_read_in_slices(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(npy_files, "SLICE_BYTES", 100)
    values = np.arange(60).reshape(20, 3)
    npy_dir = tmp_path / "with space" / "train_npy"
    npy_dir.mkdir(parents=True)
    np.save(npy_dir / "alive.npy", values[:13].astype(">f8"))
    np.save(npy_dir / "death.npy", np.asfortranarray(values[13:]))
    assert has_class_matrices(spark, str(npy_dir.parent), "train")
    assert not has_class_matrices(spark, str(npy_dir.parent), "test")
    df = read_class_matrices(spark, str(npy_dir.parent), "train", width=3)
    assert collect_sorted_rows(df) == [
        (i, int(i >= 13), row) for i, row in enumerate(values.tolist())
    ]
    with pytest.raises(ValueError, match="3 columns, not 4"):
        read_class_matrices(spark, str(npy_dir.parent), "train", width=4)
