"""Data quality checks for event rows that feature extraction would silently drop."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.dates import year_of
from wardlens.operators.joins import lookup_join
from wardlens.sources.allow_lists import AllowLists
from wardlens.sources.catalogue import EVENT_TABLES
from wardlens.sources.extract import Tables

EVENTS_PER_TASK = 500_000

QUALITY_CHECKS = {
    "no_person": "person_id IS NULL OR stranger IS NOT NULL",
    "no_concept": "feature_val IS NULL",
    "not_allowed": "feature_val IS NOT NULL AND NOT allowed",
    "no_year": "event_year IS NULL",
}


def find_invalid_events(tables: Tables, allow_lists: AllowLists) -> DataFrame:
    """Return table_name, row_id, faults and n_copies for each invalid or duplicated event.

    Rows with the same id are exact duplicates, so they fail the same checks and are reported once.
    """
    events = reduce(
        DataFrame.union, (_select_events(tables, name) for name in EVENT_TABLES)
    )
    orphan_ids = (
        events.select("person_id")
        .distinct()
        .join(tables["person"], "person_id", "anti")
    )
    orphan_ids = orphan_ids.withColumn("stranger", F.lit(True))
    annotated = lookup_join(allow_lists.mark(events), orphan_ids, ["person_id"], "left")
    flags = (
        F.expr(condition).alias(check) for check, condition in QUALITY_CHECKS.items()
    )
    # The grouping key is nearly unique, so size partitions by row count rather than by bytes.
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(events.count() / EVENTS_PER_TASK))
    event_keys = ("table_name", "row_id")
    flagged = annotated.select(*event_keys, *flags).repartition(
        n_partitions, *event_keys
    )
    event_counts = flagged.groupBy(*event_keys, *QUALITY_CHECKS).agg(
        F.count("*").alias("n_copies")
    )
    checks = ["repeated", *QUALITY_CHECKS]
    failed_checks = F.array_compact(
        F.array(*(F.when(F.col(check), check) for check in checks))
    )
    return (
        event_counts.withColumn("repeated", F.col("n_copies") > 1)
        .where(" OR ".join(checks))
        .select("table_name", "row_id", failed_checks.alias("faults"), "n_copies")
    )


def summarise_quality_checks(tables: Tables, invalid_events: DataFrame) -> DataFrame:
    """Count total rows, extra duplicate rows and rows failing each check, per event table."""
    row_counts = (
        tables[name].selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name in EVENT_TABLES
    )
    failure_aggs = (
        F.expr(f"sum(if(array_contains(faults, '{check}'), n_copies, 0)) AS n_{check}")
        for check in QUALITY_CHECKS
    )
    failure_counts = invalid_events.groupBy("table_name").agg(
        F.expr("sum(n_copies - 1) AS n_repeats"), *failure_aggs
    )
    return (
        reduce(DataFrame.union, row_counts)
        .join(failure_counts, "table_name", "left")
        .fillna(0)
    )


def _select_events(tables: Tables, name: str) -> DataFrame:
    columns = EVENT_TABLES[name]
    return tables[name].select(
        F.lit(name).alias("table_name"),
        F.col(columns.row_id).alias("row_id"),
        "person_id",
        F.lit(columns.concept).alias("feature_col"),
        F.col(columns.concept).alias("feature_val"),
        year_of(columns.date).alias("event_year"),
    )
