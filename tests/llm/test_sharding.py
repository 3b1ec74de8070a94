import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows, settings
from wardlens.llm.queries import shard_manifest
from wardlens.llm.sharding import assign_shards, get_shard_id
from wardlens.storage import load_table


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_counts = (
        spark.range(40_000)
        .groupBy(get_shard_id("id", {0: 1, 1: 2, 5: 5, 6: 0}))
        .count()
    )
    assert dict(shard_counts.collect()) == pytest.approx(
        {0: 5000, 1: 10_000, 5: 25_000}, rel=0.04
    )


def test_adding_or_upweighting_a_shard_moves_records_only_to_that_shard(spark):
    increased_weights = dict.fromkeys(range(8), 1) | {3: 2}
    shard_cols = (
        get_shard_id("id", shards).alias(f"s{n}")
        for n, shards in enumerate((8, 9, increased_weights))
    )
    rows = spark.range(18_000).select(*shard_cols).collect()
    assert Counter(new for old, new, _ in rows if old != new) == {
        8: pytest.approx(2000, rel=0.08)
    }
    assert {new for old, _, new in rows if old != new} == {3}


def test_manifest_describes_every_document(spark, medium_dir):
    rows = shard_manifest(spark, medium_dir).collect()
    docs = load_table(spark, medium_dir, "documents")
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(24))
    assert all(row.grown_shard in (row.shard, 24) for row in rows)
    assert {(row.doc_id, row.size, row.text_crc32) for row in rows} == {
        (row.doc_id, len(row.text.encode()) + 8, zlib.crc32(row.text.encode()))
        for row in docs.collect()
    }
    repartitioned_df = assign_shards(
        docs.select(F.col("doc_id").cast("int")).repartition(5), 24
    )
    assert collect_sorted_rows(repartitioned_df) == sorted(
        (row.doc_id, row.shard, row.slot) for row in rows
    )


def test_edge_case_rows_get_slots_and_hot_key_spans_multiple_tasks(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)]),
        (None, "a"),
        (None, "b"),
        *[(9, "c")] * 600,
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded = assign_shards(documents(spark, rows), 3).withColumn(
            "task", F.spark_partition_id()
        )
        sharded = sharded.collect()
    assert_contiguous_slots(sharded)
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    assert len({row.shard for row in sharded if row.doc_id == 9}) == 1
    assert len({row.task for row in sharded if row.doc_id == 9}) > 4


def test_accepts_empty_table_and_rejects_invalid_weights(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0
    for shards in (0, {0: -1, 1: 1}, {0: 0}, {0: float("nan")}):
        with pytest.raises(ValueError):
            get_shard_id("doc_id", shards)
