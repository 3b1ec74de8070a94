"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. Its output is written to Parquet and read back as the next stage's ``docs``, so losing an
executor recomputes at most one stage. Every stage but the last returns rows of ``docs`` unmodified
and preserves the input schema. All stages accept an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm.exact_dedup import drop_exact_duplicates
from wardlens.llm.jaccard_join import drop_near_duplicates
from wardlens.llm.mixing import MixtureConfig, mix_documents
from wardlens.llm.packing import pack_documents
from wardlens.llm.queries import train_toxicity_model, with_checksums
from wardlens.llm.toxicity import drop_toxic
from wardlens.storage import load_table, new_temp_path, store_table

# Keep as many words as balanced sources allow without reintroducing duplicates. Rebalancing may
# drop at most 20% of the words; otherwise one tiny source would downsample all others to its size.
MIXTURE = MixtureConfig(budget=0.8, target_entropy=1.0, max_epochs=1.0, fill=True)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more. Null and empty texts are non-toxic."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. This includes duplicate rows and blank texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster, plus all rows with a null ID or no words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample only overrepresented sources, per ``MIXTURE``. Null counts as its own source."""
    return mix_documents(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document pieces packed into 2,048-token sequences. Empty texts yield only EOS."""
    return with_checksums(pack_documents(docs))


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to the shared directory."""
    output_dir = new_temp_path(spark, "corpus-pipeline")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = store_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
