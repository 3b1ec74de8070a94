"""Test data builders, assertion helpers and reference implementations."""

from __future__ import annotations

import csv
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.matrix import Matrix
from wardlens.session import create_local_dataframe
from wardlens.sources.catalogue import TABLE_SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
}
SCHEMAS = {
    name: pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in table.types.items()}
    )
    for name, table in TABLE_SCHEMAS.items()
    if name != "observation_period"
}
SCHEMAS["class_matrix"] = pa.schema(
    {
        "row_id": pa.int64(),
        "folder": pa.string(),
        "class_file": pa.string(),
        "features": pa.list_(pa.float32()),
    }
)


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[name]), path)


def write_extract(folder: Path, **tables: list[dict]) -> str:
    """Write the given rows as a Parquet extract. Omitted tables are empty, omitted columns null."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_matrix(
    spark: SparkSession, dense: np.ndarray, labels: Iterable[int] | None = None
) -> Matrix:
    """Build a feature matrix with the row index as person_id. Boolean input gives a 0/1 matrix."""
    labels = np.zeros(len(dense)) if labels is None else labels
    rows = (
        (
            person_id,
            int(label),
            np.flatnonzero(row).tolist(),
            row[row != 0].astype(float).tolist(),
        )
        for person_id, (row, label) in enumerate(zip(dense, labels))
    )
    schema = "person_id BIGINT, label INT, feature_ids ARRAY<INT>, feature_values ARRAY<FLOAT>"
    df = create_local_dataframe(spark, rows, schema)
    return Matrix(
        df.drop("feature_values") if dense.dtype == bool else df, dense.shape[1]
    )


def make_noisy_binary_data(
    n_rows: int, width: int = 12, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate binary features and noisy labels.

    The labels depend on the first four features, partly through an interaction term.
    """
    rng = np.random.default_rng(seed)
    features = rng.random((n_rows, width)) < 0.35
    return features, (rng.logistic(size=n_rows) < true_log_odds(features)).astype(int)


def true_log_odds(features: np.ndarray) -> np.ndarray:
    """Return the Bayes-optimal log-odds for the labels of ``make_noisy_binary_data``."""
    return (
        3.0 * features[:, 0]
        - 2.5 * features[:, 1]
        + 3.0 * (features[:, 2] & features[:, 3])
        - 1
    )


def collect_column(matrix: Matrix, name: str = "score") -> np.ndarray:
    """Collect one column of a matrix as an array, sorted by the key columns."""
    return np.array(
        [row[-1] for row in collect_sorted_rows(matrix.rows.select(*matrix.keys, name))]
    )


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by the non-floating-point columns with nulls last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_indices = [
        i
        for i, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def run_concurrently(
    jobs: Iterable[Callable], run_job: Callable
) -> dict[Callable, Future]:
    """Run jobs in a thread pool and return their completed futures, keyed by job.

    Jobs on small inputs spend most of their time waiting, so concurrency is much faster.
    """
    with ThreadPoolExecutor(8) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, folder: str) -> None:
    expected = run_sql(sql, folder)
    assert result.schema.names == expected.column_names
    assert_same_rows(collect_sorted_rows(result), collect_sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, within a tolerance for floating-point columns."""

    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

    assert len(actual) == len(expected)
    assert [
        (a, b) for a, b in zip(actual, expected) if not all(map(values_match, a, b))
    ][:3] == []


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def cosine_similarities(queries: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of every query with every base row, or 0 for zero vectors."""
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(base, axis=1)
    )
    return (
        queries.astype(float) @ base.T / np.where(norm_products > 0, norm_products, 1)
    )


def read_csv_parts(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Read the part files of a CSV dataset and return their shared header and all rows."""
    headers, rows = set(), []
    for part_path in sorted(folder.glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        headers.add(tuple(header))
        rows += data_rows
    (header,) = headers
    return list(header), rows


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
