import json

from tests.support import read_csv_parts, collect_sorted_rows, settings
from wardlens.session import create_local_dataframe
from wardlens.sinks import reports
from wardlens.sinks.upserts import UpsertTable

FEATURE_DESCRIPTION_SCHEMA = (
    "feature_id INT, concept_id BIGINT, description STRING, weight DOUBLE"
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_write_predictions_overwrites_only_previous_predictions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for rows in ([(1, 0.5), (2, 0.5)], [(3, 0.25)]):
        scores_df = create_local_dataframe(spark, rows, "row_id BIGINT, score DOUBLE")
        reports.write_predictions(scores_df, str(tmp_path), "row_id")
    assert read_csv_parts(tmp_path / "predictions.csv") == (
        ["person_id", "score"],
        [["3", "0.25"]],
    )
    assert (tmp_path / "notes.txt").exists()


def test_feature_files_are_sorted_by_feature_id(spark, tmp_path):
    features_df = spark.range(50).selectExpr(
        "49 - id feature_id", "id feature_val", "id / 4 weight"
    )
    with settings(spark, NO_COALESCE_CONF):
        reports.write_feature_values(features_df, str(tmp_path))
        reports.write_feature_weights(features_df, str(tmp_path))
    values = range(49, -1, -1)
    assert (tmp_path / "features.csv").read_text().split() == [
        f"{v},{v}" for v in values
    ]
    assert (tmp_path / "feature_weights.csv").read_text().split() == [
        str(v / 4) for v in values
    ]


def test_descriptions_are_one_json_document_with_explicit_nulls(spark, tmp_path):
    descriptions_df = create_local_dataframe(
        spark,
        [(9, 2**40, None, 0.0), (4, 7, 'é "x"\n\\', 0.5)],
        FEATURE_DESCRIPTION_SCHEMA,
    )
    with settings(spark, NO_COALESCE_CONF):
        reports.write_feature_descriptions(descriptions_df, str(tmp_path))
    constant_fields = dict(
        value_column=None, reference_column=None, function="count", time_range=None
    )
    entries = [
        {
            "id": 4,
            "name": 7,
            "description": 'é "x"\n\\',
            "weight": 0.5,
            "concept_codes": [7],
        },
        {
            "id": 9,
            "name": 2**40,
            "description": None,
            "weight": 0.0,
            "concept_codes": [2**40],
        },
    ]
    document = json.loads((tmp_path / "features.json").read_bytes())
    assert document == [{"Features": [entry | constant_fields for entry in entries]}]

    reports.write_feature_descriptions(
        create_local_dataframe(spark, [], FEATURE_DESCRIPTION_SCHEMA), str(tmp_path)
    )
    assert json.loads((tmp_path / "features.json").read_bytes()) == [{"Features": []}]


def test_upsert_table_reads_latest_committed_row_per_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id INT, text STRING", ("id",))

    def make_df(*rows):
        return create_local_dataframe(spark, rows, table.schema)

    assert collect_sorted_rows(table.read()) == []
    assert table.upsert(make_df((1, "a"), (2, "b")), version=9)
    assert table.upsert(make_df((2, None), (3, "c")))
    assert not table.upsert(make_df((1, "replayed")), version=10)
    make_df((1, "unfinished")).write.parquet(f"{tmp_path}/kind=changes/version=11")
    (tmp_path / "kind=changes/version=11/_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, None), (3, "c")]

    table.compact()
    table.upsert(make_df((3, "d")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, None), (3, "d")]
    assert not any("version=9" in path for path in table.read().inputFiles())
