"""Weighted rendezvous hashing, which minimises data movement when the shard count changes.

Each (key, shard) pair gets a score from a hash of that pair, and the key goes to the shard with the
highest score (Thaler and Ravishankar, 1998; weights after Schindelhauer and Schomaker, 2005).
Adding a shard only moves records into that shard, and removing one only moves its own records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.storage import materialize

_RANDOM_BITS = 52
# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def get_shard_id(
    key: str | Column, shards: int | Mapping[int, float], seed: int = 0
) -> Column:
    """Return the shard ID for each ``key``, given a shard count or a ``{shard: weight}`` mapping.

    A shard's expected share of the keys is proportional to its weight, and weight 0 drains it.
    Keys are hashed as strings, so widening their type does not reassign them. Null is treated like
    any other key. Ties go to the higher shard ID.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )
    candidates_sql = ", ".join(
        f"named_struct('shard', {int(shard)}, 'weight', {float(weight)}D)"
        for shard, weight in weights.items()
        if weight
    )
    key_string = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(candidate: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), key_string, candidate["shard"]), 64 - _RANDOM_BITS
        )
        score = F.ln((hash_bits + 0.5) / float(2**_RANDOM_BITS)) / candidate["weight"]
        return F.struct(score.alias("amount"), candidate["shard"].alias("shard"))

    return F.array_max(F.transform(F.expr(f"array({candidates_sql})"), score_shard))[
        "shard"
    ]


def assign_shards(
    df: DataFrame, shards: int | Mapping[int, float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by a hash of the key, so each shard is in pseudorandom order. Rows with the
    same key, including null, share a shard and get adjacent slots in input order. Existing
    ``shard`` and ``slot`` columns are replaced; all others pass through unchanged. Empty input
    gives an empty result.

    No task has to hold an entire shard or key: rows are range-partitioned by the sort, and only
    the row counts of the ranges are accumulated.
    """
    sort_keys = {
        "shard": get_shard_id(key, shards, seed),
        "draw": F.xxhash64(F.lit(seed), F.col(key).cast("string")),
        "position": F.monotonically_increasing_id(),
    }
    keyed_df = df.select(
        F.struct("*").alias("row"),
        *(expr.alias(name) for name, expr in sort_keys.items()),
    )
    # Materialize before sorting so that a retried task gives its rows the same positions.
    sorted_df = materialize(keyed_df).orderBy(*sort_keys)
    indexed_df = materialize(
        sorted_df.select("row", "shard", F.monotonically_increasing_id().alias("place"))
    ).withColumn("range", F.shiftright("place", _POSITION_BITS))
    # Sorted rows form at most one run per shard plus one per partition, so this table is small.
    runs = indexed_df.groupBy("shard", "range").agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("size")
    slot_offsets = runs.select(
        "shard", "range", (preceding_rows - F.col("first")).alias("shift")
    )
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return indexed_df.join(F.broadcast(slot_offsets), ["shard", "range"]).select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "shard",
        (F.col("place") + F.col("shift")).alias("slot"),
    )
