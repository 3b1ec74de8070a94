"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.embedding_dedup import cluster_embeddings
from wardlens.llm.exact_dedup import find_exact_duplicates
from wardlens.llm.frames import to_utf8_bytes
from wardlens.llm.jaccard_join import cluster_near_duplicates
from wardlens.llm.language_id import fit_language_identifier, identify_languages
from wardlens.llm.mixing import MixtureConfig, plan_mixture
from wardlens.llm.packing import pack_documents
from wardlens.llm.sharding import assign_shards, get_shard_id
from wardlens.llm.token_counts import length_histogram
from wardlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from wardlens.storage import load_table

RECORD_HEADER_BYTES = 8


def held_out() -> Column:
    """Flag the 25% of documents whose labels are held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(docs: DataFrame, input_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``labels`` table, excluding the holdout set."""
    return fit_toxicity(
        docs, load_table(docs.sparkSession, input_dir, "labels").where(~held_out())
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction at threshold 0.3, and toxic spans."""
    docs = load_table(spark, input_dir, "documents")
    scored_df = score_toxicity(docs, train_toxicity_model(docs, input_dir))
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "spans"
    )


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label, at cosine similarity 0.93."""
    return cluster_embeddings(load_table(spark, input_dir, "embeddings"))


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's link count and cluster at Jaccard similarity 0.8 on 5-word shingles."""
    return cluster_near_duplicates(load_table(spark, input_dir, "documents"))


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = load_table(spark, input_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_identifier(docs.where(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), *predictions_df.columns[1:]
    )


def token_length_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with totals, quantiles and truncated totals."""
    return length_histogram(load_table(spark, input_dir, "documents"))


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(load_table(spark, input_dir, "documents"))
    return with_checksums(pieces).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 checksum of each packed piece's token ids."""
    return pieces.select(
        *("doc_id", "start", "length"),
        F.crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "token_ids"),
    )


def shard_manifest(spark: SparkSession, input_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard with ``shards + 1``."""
    records_df = load_table(spark, input_dir, "documents").select(
        "doc_id",
        (F.length(to_utf8_bytes()).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(records_df, shards)
    return sharded_df.withColumn("grown_shard", get_shard_id("doc_id", shards + 1))


def source_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan a corpus-sized sample with near-uniform source weights and at most four epochs each."""
    return plan_mixture(
        load_table(spark, input_dir, "documents"), MixtureConfig(target_entropy=0.999)
    )


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the canonical record among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(load_table(spark, input_dir, "documents")).drop(
        "n_chunks"
    )
