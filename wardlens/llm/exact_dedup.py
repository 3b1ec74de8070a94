"""Exact deduplication using content-defined chunking.

Texts are split wherever their bytes match a fixed pattern, so a passage yields the same chunks in
every document that contains it. Each task shuffles each distinct chunk once to detect digest
collisions by comparing bytes. A document is then represented by its chunk signature (``recipe``),
the ordered list of its chunk ids. Equal signatures guarantee equal texts, so full texts are never
shuffled for comparison.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.frames import drop_duplicates_by_key, with_group_totals
from wardlens.operators.joins import lookup_join
from wardlens.storage import materialize

# Whitespace ignored in comparisons: space, tab, line feed, vertical tab, form feed, carriage return.
IGNORED_CHARACTERS = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    Chunks are ``min_bytes`` to ``max_bytes`` long and end at the first anchor within that range.
    An anchor is a run of ``anchor_bytes`` bytes, each matching a position-specific class that
    contains half of all byte values. Anchors therefore occur about every ``2**anchor_bytes``
    bytes, regardless of the writing system.
    """

    min_bytes: int = 512
    max_bytes: int = 4096
    anchor_bytes: int = 8
    digest_bits: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.anchor_bytes <= self.min_bytes <= self.max_bytes:
            raise ValueError(
                "sizes must satisfy 0 < anchor_bytes <= min_bytes <= max_bytes"
            )
        if not 0 < self.digest_bits <= 64:
            raise ValueError("digests have 1 to 64 bits")

    def chunks(self, text: Column) -> Column:
        """Split a text's UTF-8 bytes into chunks, returned as strings with one character per byte."""
        anchor = "".join(map(_random_byte_class, range(self.anchor_bytes)))
        prefix_range = (
            f"{self.min_bytes - self.anchor_bytes},{self.max_bytes - self.anchor_bytes}"
        )
        pattern = f"(?s).{{{prefix_range}}}?{anchor}|.{{1,{self.max_bytes}}}+"
        return F.regexp_extract_all(
            F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(pattern), 0
        )

    def digest(self, chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - self.digest_bits)


def normalize_text(text: str | Column = "text") -> Column:
    """Remove ``IGNORED_CHARACTERS`` from a text, treating null as empty."""
    non_null_text = F.coalesce(text, F.lit(""))
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), IGNORED_CHARACTERS, non_null_text
    )


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group documents whose full texts are identical, ignoring whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the retained row),
    ``group_size`` in rows, ``kept``, ``text_sha256`` of the normalised text, and ``n_chunks``.

    The row with the most code points is retained. Ties go to the smallest id, with null ids last.
    Null, empty and blank texts are treated as equal. Identical rows are counted individually, and
    if one is marked as kept, all are. Empty input returns an empty result.
    """
    return _group_duplicates(docs, chunking).select(
        "key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("keeper")).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row per ``find_exact_duplicates`` group."""
    duplicate_keys = (
        _group_duplicates(docs, chunking)
        .where("group_size > 1")
        .groupBy("key", (F.col("key") == F.col("keeper")).alias("keep_one"))
        .count()
        .where("NOT keep_one OR count > 1")
    )
    return drop_duplicates_by_key(docs, _row_key(), duplicate_keys.drop("count"))


def _group_duplicates(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    sort_key = F.struct(-F.col("code_points"), F.isnull("key.doc_id"), "key")
    return with_group_totals(
        _build_chunk_signatures(docs, chunking),
        "recipe",
        F.min(sort_key)["key"].alias("keeper"),
        F.count("*").alias("group_size"),
    )


def _build_chunk_signatures(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Build each row's signature (``recipe``): the digest and collision variant of every chunk."""
    chunked = docs.select(
        _row_key().alias("key"),
        F.coalesce(F.length("text"), F.lit(0)).alias("code_points"),
        normalize_text().alias("text"),
    ).withColumns(
        {"chunks": chunking.chunks(F.col("text")), "text_sha256": F.sha2("text", 256)}
    )
    chunks = chunked.select(
        "key", F.posexplode_outer("chunks").alias("position", "chunk")
    )
    variants = _resolve_digest_collisions(
        chunks.withColumn("digest", chunking.digest(F.col("chunk")))
    )
    digests = F.transform("chunks", lambda chunk: chunking.digest(chunk))
    with_digests = chunked.withColumn("digests", digests).join(variants, "key", "left")

    def build_chunk_id(digest: Column, position: Column) -> Column:
        variant = F.coalesce(F.try_element_at("variants", position), F.lit(0))
        return F.struct(digest.alias("digest"), variant.alias("variant"))

    signature = F.transform("digests", build_chunk_id).alias("recipe")
    return with_digests.select("key", "code_points", "text_sha256", signature)


def _resolve_digest_collisions(chunks: DataFrame) -> DataFrame:
    """Number distinct chunks that share a digest; return a position-to-variant map per affected row."""
    distinct_chunks = chunks.select("digest", "chunk").distinct()
    collisions = materialize(
        distinct_chunks.groupBy("digest").count().where("count > 1").select("digest")
    )
    n_collisions = collisions.count()
    if not n_collisions:
        return chunks.select(
            "key", F.lit(None).cast("map<int, int>").alias("variants")
        ).limit(0)
    affected = materialize(
        lookup_join(
            chunks, collisions, ["digest"], "left_semi", n_collisions
        ).distinct()
    )
    variant_number = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants = (
        affected.select("digest", "chunk")
        .distinct()
        .withColumn("number", variant_number)
    )
    return (
        affected.join(materialize(variants), ["digest", "chunk"])
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", "number"))).alias(
                "variants"
            )
        )
    )


def _row_key() -> Column:
    """Build a composite key that distinguishes rows even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _random_byte_class(position: int) -> str:
    """Build a regex character class with one pseudorandom byte value from each adjacent pair."""
    random_bytes = hashlib.shake_128(bytes([position])).digest(128)
    return (
        "["
        + "".join(rf"\x{2 * i + byte % 2:02x}" for i, byte in enumerate(random_bytes))
        + "]"
    )
