"""Broadcast and salted joins for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.storage import materialize

BROADCAST_ROWS = 1_000_000
ROWS_PER_SALT = 2_000_000
MAX_HOT_KEYS = 100_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join skewed ``rows`` with a narrow ``lookup`` table that has one row per join key.

    Broadcasts the lookup table if it has at most ``BROADCAST_ROWS`` rows, and otherwise salts the
    hot keys. Pass its row count as ``size``, if known, to avoid counting it. ``how`` must be an
    inner join or one of the left join types.
    """
    if size is None:
        lookup = materialize(lookup)
        size = lookup.count()
    if size <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(on), how)
    return _salted_join(rows, lookup, list(on), how)


def apply_join_hint(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent broadcasting a ``lookup`` of over ``BROADCAST_ROWS`` rows.

    Spark estimates size from file sizes, which make a key column with millions of rows look small.
    """
    return lookup if lookup.count() <= BROADCAST_ROWS else lookup.hint("merge")


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count.

    The salt is derived from the input partition id rather than the row contents, so duplicate rows
    are spread out too and a retried task assigns the same salts.
    """
    salt_counts = rows.groupBy(*on).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("salts")
    )
    hot_keys = materialize(
        salt_counts.where("salts > 1").orderBy(F.desc("salts")).limit(MAX_HOT_KEYS)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(hot_keys), on, "left").fillna(1, ["salts"])

    partition_id = F.spark_partition_id()
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in on))
    salt = F.when(has_null_key, partition_id).otherwise(partition_id % F.col("salts"))
    salted_rows = with_salt_count(rows).withColumn("salt", salt).drop("salts")
    replicated_lookup = with_salt_count(lookup).withColumn(
        "salt", F.expr("explode(sequence(0L, salts - 1))")
    )
    return salted_rows.join(replicated_lookup.drop("salts"), [*on, "salt"], how).drop(
        "salt"
    )
