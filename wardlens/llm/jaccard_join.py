"""Similarity self-join of documents using the Jaccard similarity of their word n-grams.

The Chosen Path search uses compact signatures to find candidate pairs and cluster them into groups.
Only documents in a candidate group are re-read, and every link is verified on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm import links
from wardlens.llm.chosen_path import ChosenPath, find_candidate_edges, compute_sketches
from wardlens.llm.frames import (
    drop_duplicates_by_key,
    configure_text_processing,
    spill_to_storage,
    to_utf8_bytes,
)
from wardlens.llm.set_links import find_verified_links
from wardlens.llm.text import (
    HASH_BASE,
    SYMBOL,
    TextBatch,
    lengths_to_offsets,
    positions,
    mix_hash64,
    iter_batch_slices,
    pack_binary_column,
)
from wardlens.operators.joins import lookup_join


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``kept`` per document.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity greater than or equal to ``search.threshold``. The full text is lowercased and
    tokenised on whitespace. ``n_links`` counts the other directly linked documents, including exact
    duplicates. ``class_id`` is the smallest id in the connected component, and that document is
    ``kept``. There are no false positives, and ``search`` bounds the false negative rate.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null, empty and blank
    texts are never linked. Rows that share an id are treated as one document, with one of their
    texts chosen deterministically. Rows with a null id are excluded, and empty input returns an
    empty result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    configure_text_processing(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), to_utf8_bytes().alias("text")
    )
    signatures = texts.mapInArrow(
        partial(_compute_signatures, shingle_words, search),
        "id BIGINT, fingerprint BINARY, tokens BINARY, sketch BINARY",
    )
    deduplicated = links.deduplicate_by_fingerprint(signatures)
    candidates = _group_candidates(deduplicated.nodes, search)
    shingle_sets = (
        lookup_join(texts.withColumnRenamed("id", "node"), candidates, ["node"])
        .mapInArrow(
            partial(_compute_shingle_sets, shingle_words),
            "group BIGINT, node BIGINT, copies BIGINT, size BIGINT, elements BINARY",
        )
        .dropDuplicates(["node"])
    )
    verified_links = find_verified_links(
        shingle_sets, search.threshold, search.tile_rows
    )
    return links.assign_link_components(
        deduplicated, spill_to_storage(verified_links)
    ).selectExpr("id AS doc_id", "root AS class_id", "n_links", "id = root AS kept")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Keep one row per ``cluster_near_duplicates`` cluster, plus all rows with a null id."""
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1")
    duplicate_keys = (
        cluster_near_duplicates(docs, shingle_words, search)
        .join(duplicate_ids, "doc_id", "left")
        .where("NOT kept OR count > 1")
        .selectExpr("doc_id AS key", "kept AS keep_one")
    )
    return drop_duplicates_by_key(docs, F.col("doc_id").cast("long"), duplicate_keys)


def _group_candidates(nodes: DataFrame, search: ChosenPath) -> DataFrame:
    """Return the nodes that have a candidate edge, with their connected component as ``group``."""
    components = links.connected_components(find_candidate_edges(nodes, search))
    roots = components.select("root").distinct().select("root", "root")
    groups = components.union(roots).toDF("node", "group")
    return nodes.select("node", "copies", "fingerprint").join(groups, "node")


def _hash_shingles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return shingle hashes, their per-text offsets, and text fingerprints (null if a text has no words)."""
    text_batch = TextBatch(texts.to_pylist())
    words = text_batch.words(SYMBOL)
    word_hashes = mix_hash64(text_batch.hashes(words.starts, words.ends))
    word_counts = np.diff(words.bounds)
    # Zero-pad after each text so that shingles do not span text boundaries.
    padded_offsets = lengths_to_offsets(word_counts + size - 1)
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[positions(padded_offsets[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(size):
        rolling_hashes = (
            rolling_hashes * np.uint64(HASH_BASE)
            + padded[shift : shift + len(rolling_hashes)]
        )
    n_shingles = np.maximum(word_counts - size + 1, word_counts > 0)
    fingerprints = [
        (
            hashlib.blake2b(word_hashes[start:end], digest_size=16).digest()
            if end > start
            else None
        )
        for start, end in pairwise(words.bounds)
    ]
    shingles = mix_hash64(rolling_hashes[positions(padded_offsets[:-1], n_shingles)])
    return shingles, lengths_to_offsets(n_shingles), pa.array(fingerprints, pa.binary())


def _compute_signatures(
    size: int, search: ChosenPath, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sub_batch in (
        batch[rows] for batch in batches for rows in iter_batch_slices(batch["text"])
    ):
        shingles, offsets, fingerprints = _hash_shingles(sub_batch["text"], size)
        n_shingles = np.diff(offsets)
        tokens = np.zeros((len(sub_batch), search.n_tokens), np.uint32)
        tokens[n_shingles > 0] = search.tokens(shingles, offsets[:-1][n_shingles > 0])
        yield pa.record_batch(
            [
                sub_batch["id"],
                fingerprints,
                pack_binary_column(tokens),
                pack_binary_column(compute_sketches(tokens)),
            ],
            ["id", "fingerprint", "tokens", "sketch"],
        )


def _compute_shingle_sets(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sub_batch in (
        batch[rows] for batch in batches for rows in iter_batch_slices(batch["text"])
    ):
        shingles, offsets, fingerprints = _hash_shingles(sub_batch["text"], size)
        shingle_sets = [
            np.unique_counts(shingles[start:end]).values
            for start, end in pairwise(offsets)
        ]
        result = (
            sub_batch.select(["group", "node", "copies"])
            .append_column("size", pa.array(map(len, shingle_sets), pa.int64()))
            .append_column(
                "elements", pa.array(map(np.ndarray.tobytes, shingle_sets), pa.binary())
            )
        )
        # When rows share an id, keep only the text that matches the node's fingerprint.
        yield result.filter(pc.equal(fingerprints, sub_batch["fingerprint"]))
