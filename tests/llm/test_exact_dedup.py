import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, query_rows
from tests.support import collect_sorted_rows, settings
from wardlens.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from wardlens.llm.queries import exact_duplicates
from wardlens.llm.queries_sql import EXACT_DUPLICATES

LONG_TEXT = generate_text(1, 40_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("a b", "ab", "a\x0bb", " a  b ", "a b", "A b", "😀 😀", "😀\x0c\r😀"),
    *(
        LONG_TEXT,
        LONG_TEXT.replace(" ", "\n"),
        LONG_TEXT + "!",
        LONG_TEXT[:99_000] + "!" + LONG_TEXT[99_001:],
    ),
    *(generate_text(seed % 20, 30) for seed in range(50)),
]


def test_sample_matches_reference_sql(spark, medium_dir):
    expected = query_rows(EXACT_DUPLICATES, medium_dir, "documents")
    assert collect_sorted_rows(exact_duplicates(spark, medium_dir)) == expected


@pytest.mark.parametrize("chunking", [ChunkingConfig(), ChunkingConfig(digest_bits=2)])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, chunking):
    groups = defaultdict(list)
    for doc_id, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    expected = [
        (
            i,
            min(group)[1],
            len(group),
            i == min(group)[1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for _, i in group
    ]
    result_df = find_exact_duplicates(documents(spark, enumerate(TEXTS)), chunking)
    assert collect_sorted_rows(result_df.drop("n_chunks")) == sorted(expected)


@pytest.mark.parametrize(
    "syllables", ["ba de ki lo mu nax pef riz sow", "да не то ли мы 語 本 日 文"]
)
def test_chunks_cover_text_and_are_stable_under_insertion(spark, syllables):
    text = generate_text(2, 20_000, syllables)
    docs = documents(spark, enumerate([text, "inserted" + text])).orderBy("doc_id")
    (original,), (shifted,) = docs.select(
        ChunkingConfig().chunks(F.col("text"))
    ).collect()
    assert "".join(original).encode("latin-1") == text.encode()
    assert all(512 <= len(chunk) <= 4096 for chunk in original[:-1])
    assert len(set(original) - set(shifted)) <= 3 < len(original) / 10


def test_deduplicates_repeated_rows_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
        (2, "b "),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (1, "a"),
        (2, "b "),
        (None, "c"),
    ]
    assert find_exact_duplicates(docs).count() == len(rows)
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_skewed_group_is_spread_across_partitions(spark):
    docs = documents(spark, [(doc_id, "the same") for doc_id in range(2000)])
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_conf):
        rows = (
            find_exact_duplicates(docs)
            .select(F.spark_partition_id(), "group_size")
            .collect()
        )
    assert {size for _, size in rows} == {2000}
    assert max(Counter(rows).values()) < 400
