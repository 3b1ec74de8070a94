"""Streaming counterparts of the batch jobs.

Each job takes a streaming source, the static ``tables`` and an output directory for its table and
checkpoint, and starts a query. The table always matches the batch result over the files processed
so far, regardless of arrival order, batching, duplicate deliveries and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens import storage
from wardlens.operators.features import (
    DEFAULT_COLUMNS,
    FEATURE_KEYS,
    PERSON_KEYS,
    PERSON_YEAR_KEYS,
    extract_dated_cells,
    extract_feature_cells,
    apply_with_encoded_columns,
)
from wardlens.operators.labels import person_status
from wardlens.operators.matrix import Dictionary, build_matrix
from wardlens.operators.naive_bayes import NaiveBayesTable
from wardlens.operators.risk import (
    ALLOW_LIST_THRESHOLD,
    SUPPORT_THRESHOLD,
    risk_with_min_support,
)
from wardlens.sinks.buckets import BucketedTable
from wardlens.sources.catalogue import EVENT_TABLES
from wardlens.sources.extract import Tables
from wardlens.streaming.feed import Feed, LiveTable, first_seen, start_upsert_stream

_MEASUREMENT_COLUMNS = {"measurement": DEFAULT_COLUMNS["measurement"]}


def stream_feature_bags(feed: Feed, tables: Tables, output_dir: str) -> LiveTable:
    """Maintain the distinct (person_id, feature_col, feature_val) rows from all event tables."""
    event_columns = {table: DEFAULT_COLUMNS[table] for table in EVENT_TABLES}
    new_cells_df = apply_with_encoded_columns(
        extract_feature_cells(feed, event_columns).dropna(), first_seen
    )
    demographics_df = extract_feature_cells(
        tables, {"person": DEFAULT_COLUMNS["person"]}
    )
    return start_upsert_stream(
        feed,
        _filter_known_persons(new_cells_df, tables),
        output_dir,
        initial=demographics_df,
    )


def stream_person_years(feed: Feed, tables: Tables, output_dir: str) -> LiveTable:
    """Maintain measurement concept_ids per person-year; late events update their event year."""
    concept_ids = F.sort_array(F.collect_set("feature_val")).alias("concept_ids")
    years_df = (
        extract_dated_cells(feed, _MEASUREMENT_COLUMNS)
        .dropna()
        .groupBy(*PERSON_YEAR_KEYS)
        .agg(concept_ids)
    )
    return start_upsert_stream(
        feed,
        years_df,
        output_dir,
        PERSON_YEAR_KEYS,
        finish=lambda df: _filter_known_persons(df, tables),
    )


def stream_concept_prevalence(
    feed: Feed, tables: Tables, output_dir: str, threshold: int = ALLOW_LIST_THRESHOLD
) -> LiveTable:
    """Maintain n_persons per diagnosis, and whether the diagnosis qualifies for the allow-list."""
    conditions_df = feed["condition_occurrence"]
    diagnoses_df = conditions_df.selectExpr(
        "person_id", "condition_concept_id AS concept_id"
    ).dropna()
    counts_df = (
        _filter_known_persons(first_seen(diagnoses_df), tables)
        .groupBy("concept_id")
        .agg(F.count("*").alias("n_persons"))
        .withColumn("qualifies", F.col("n_persons") > threshold)
    )
    return start_upsert_stream(feed, counts_df, output_dir, ("concept_id",))


def stream_feature_risk(
    feed: Feed, tables: Tables, output_dir: str, threshold: int = SUPPORT_THRESHOLD
) -> LiveTable:
    """Maintain n_persons, n_positive and risk per feature as test results arrive.

    The "tested" and "positive" facts are monotonic: each is recorded at most once per person and
    never reverted. Counting them lets a retest change a label without requiring retractions.
    """
    snapshot_dir = _get_or_create_snapshot(tables, output_dir, _store_features)
    dictionary = Dictionary.load(feed.spark, snapshot_dir)
    matrix = BucketedTable.load(feed.spark, storage.join(snapshot_dir, "matrix"))
    risk_expr = risk_with_min_support("n_persons", threshold)
    results_df = feed["goldstandard"].where("status IN (0, 1)")
    facts_df = results_df.selectExpr(
        "person_id",
        "explode(slice(array('tested', 'positive'), 1, status + 1)) AS fact",
    )

    def aggregate_risk(
        counts_df: DataFrame, group_keys: Sequence[str] = FEATURE_KEYS
    ) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("n_persons", "n_positive"))
        return (
            counts_df.groupBy(*group_keys).agg(*sum_exprs).withColumn("risk", risk_expr)
        )

    def compute_deltas(new_facts_df: DataFrame) -> DataFrame:
        counts_df = matrix.join(new_facts_df).selectExpr(
            "explode(feature_ids) AS feature_id",
            "int(fact = 'tested') AS n_persons",
            "int(fact = 'positive') AS n_positive",
        )
        decoded_df = dictionary.decode(aggregate_risk(counts_df, ["feature_id"]))
        return decoded_df.select(*FEATURE_KEYS, "n_persons", "n_positive", "risk")

    return start_upsert_stream(
        feed,
        first_seen(facts_df),
        output_dir,
        FEATURE_KEYS,
        None,
        compute_deltas,
        aggregate_risk,
    )


def stream_person_scores(feed: Feed, tables: Tables, output_dir: str) -> LiveTable:
    """Maintain log_odds for untested persons as their measurements arrive.

    The naive Bayes model is fitted on the static tables on the first run and never refitted. Log
    odds are additive over features, so measurement weights are added to each person's baseline.
    """
    snapshot_dir = _get_or_create_snapshot(tables, output_dir, _store_model)
    model = NaiveBayesTable.load(feed.spark, snapshot_dir)
    baseline = BucketedTable.load(feed.spark, storage.join(snapshot_dir, "baseline"))
    cells_df = extract_feature_cells(feed, _MEASUREMENT_COLUMNS).dropna()
    concepts_df = cells_df.groupBy("person_id").agg(
        F.collect_set("feature_val").alias("concept_ids")
    )

    def rescore(batch_df: DataFrame) -> DataFrame:
        bags_df = baseline.join(batch_df).selectExpr(
            "person_id",
            "log_odds",
            "'measurement_concept_id' AS feature_col",
            "explode(concept_ids) AS feature_val",
        )
        scores_df = model.evidence(bags_df, ["person_id", "log_odds"])
        return scores_df.selectExpr("person_id", "log_odds + evidence AS log_odds")

    return start_upsert_stream(
        feed, concepts_df, output_dir, PERSON_KEYS, baseline.read(), rescore
    )


def _get_or_create_snapshot(
    tables: Tables, output_dir: str, write_snapshot: Callable[[Tables, str], None]
) -> str:
    """Return the snapshot directory, written on the first run so restarts see the same data."""
    spark = tables["person"].sparkSession
    folder = storage.join(output_dir, "frozen")
    marker_path = storage.join(folder, storage.SUCCESS_MARKER)
    if not storage.exists(spark, marker_path):
        write_snapshot(tables, folder)
        storage.write_bytes(spark, marker_path, b"")
    return folder


def _store_features(tables: Tables, folder: str) -> None:
    cells_df = extract_feature_cells(tables)
    matrix = (
        Dictionary.of(cells_df)
        .save(folder)
        .matrix(cells_df, tables["person"].select("person_id"))
    )
    _store_bucketed_by_person(matrix.rows, tables, storage.join(folder, "matrix"))


def _store_model(tables: Tables, folder: str) -> None:
    """Fit and save the model, plus untested persons' baseline log odds excluding measurements."""
    matrix, dictionary = build_matrix(
        extract_feature_cells(tables), person_status(tables)
    )
    model = NaiveBayesTable.fit_matrix(matrix.where("label IS NOT NULL"))
    decoded_params_df = dictionary.decode(model.parameters)
    replace(model, parameters=decoded_params_df.drop("feature_id")).save(folder)
    baseline_params_df = decoded_params_df.where(
        "feature_col != 'measurement_concept_id'"
    ).drop(*FEATURE_KEYS)
    baseline_df = replace(model, parameters=baseline_params_df).matrix_log_odds(
        matrix.where("label IS NULL")
    )
    _store_bucketed_by_person(baseline_df, tables, storage.join(folder, "baseline"))


def _store_bucketed_by_person(df: DataFrame, tables: Tables, folder: str) -> None:
    BucketedTable.store(df, "person_id", tables["person"].count(), folder)


def _filter_known_persons(df: DataFrame, tables: Tables) -> DataFrame:
    # person_id is unique. Unlike a semi join, an inner join isn't pushed below the deduplication.
    return df.join(tables["person"].select("person_id"), "person_id")
