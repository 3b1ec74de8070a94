"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import collect_sorted_rows
from wardlens.session import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row salt salts id node group root size count shard slot tokens length score label draws"
    " fingerprint position origin block epoch weight kept spans file offset"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï çødé  　 text 😀 日本語\x00",
    "123 456 ?!",
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text``, ``extra_schema`` and the conflicting columns."""
    return add_conflicting_columns(
        create_local_dataframe(
            spark,
            rows,
            f"doc_id BIGINT, text STRING{extra_schema and ', '}{extra_schema}",
        )
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("?") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def plain_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return (
        _tokenizer(tokenizer_path(name))
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def query_rows(sql: str, data_dir: str, table_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return collect_sorted_rows(connection.sql(sql).to_arrow_table())


def brute_force_components(ids: list[int], is_linked) -> list[tuple[int, int, int]]:
    """Return ``(id, degree, smallest ID in its connected component)`` by comparing all pairs."""
    neighbours = {a: {b for b in ids if a != b and is_linked(a, b)} for a in ids}
    roots = {}
    for start in sorted(ids):
        frontier = {start} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, start)
            frontier = (
                set().union(*(neighbours[node] for node in frontier)) - roots.keys()
            )
    return [(a, len(neighbours[a]), roots[a]) for a in sorted(ids)]
