"""Each stream ends at its batch twin's result, despite repeats, restarts and a lost commit."""

import pytest

from tests.awkward import make_edge_case_tables
from tests.support import assert_matches_sql, collect_sorted_rows, write_table
from wardlens.plans.deliveries import follow_feed
from wardlens.sources.catalogue import EVENT_TABLES
from wardlens.sources.extract import Extract
from wardlens.streaming import feed, jobs, jobs_sql

STREAMS = {
    jobs.stream_feature_bags: (EVENT_TABLES, jobs_sql.FEATURE_BAGS),
    jobs.stream_person_years: (["measurement"], jobs_sql.MEASUREMENT_YEARS),
    jobs.stream_concept_prevalence: (
        ["condition_occurrence"],
        jobs_sql.DIAGNOSIS_PREVALENCE,
    ),
    jobs.stream_feature_risk: (["goldstandard"], jobs_sql.FEATURE_RISK),
    jobs.stream_person_scores: (["measurement"], jobs_sql.UNTESTED_LOG_ODDS),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_reaches_the_batch_result(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(feed, "COMPACT_EVERY", 2)
    (streamed, sql), rows = STREAMS[job], make_edge_case_tables()
    landing = tmp_path / "landing"
    output = tmp_path / "output"

    def deliver(file, part):
        for name in streamed:
            write_table(landing / name / f"{file}.parquet", name, rows[name][part])

    def run():
        arrivals = feed.Feed(spark, str(landing), files_per_batch=1, state_partitions=3)
        return job(arrivals, Extract(spark, awkward_dir), str(output)).await_result()

    deliver("odd", slice(1, None, 2))
    deliver("overlapping", slice(None, None, -3))
    run()
    # As if the job had stopped after storing its second batch but before noting that down.
    for commit in (output / "checkpoint" / "commits").glob("*1*"):
        commit.unlink()
    deliver("even", slice(0, None, 2))
    assert_matches_sql(run(), sql, awkward_dir)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_a_feed_without_files_leaves_the_demographics(spark, awkward_dir, tmp_path):
    bags = follow_feed(
        spark, awkward_dir, str(tmp_path), str(tmp_path / "out"), "feature_bags"
    )
    assert len(collect_sorted_rows(bags.select("feature_col").distinct())) == 4
    assert all(spark.conf.get(name, None) is None for name in feed.STATE_STORE_SETTINGS)


@pytest.mark.parametrize("table", ["feature_risk", "person_scores"])
def test_a_batch_about_one_person_reads_only_their_bucket(
    spark, awkward_dir, tmp_path, table
):
    landing = tmp_path / "landing"
    output = tmp_path / "output"

    def run():
        return set(
            collect_sorted_rows(
                follow_feed(spark, awkward_dir, str(landing), str(output), table)
            )
        )

    before = run()
    (stored,) = output.glob("frozen/*/rows.parquet")
    person = (
        spark.read.parquet(str(stored))
        .where("person_id > 0")
        .orderBy("person_id")
        .first()
    )
    others = [
        f for f in stored.glob("*/part-*") if f.parent.name != f"bucket={person.bucket}"
    ]
    for file in others:
        file.write_bytes(b"made unreadable for the test")
    measured = [
        row | {"person_id": person.person_id}
        for row in make_edge_case_tables()["measurement"]
    ]
    write_table(landing / "measurement" / "new.parquet", "measurement", measured)
    result = {"person_id": person.person_id, "status": 1}
    write_table(landing / "goldstandard" / "new.parquet", "goldstandard", [result])
    assert others and run() - before
