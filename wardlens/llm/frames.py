"""DataFrame helpers shared by the corpus operators. All avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.operators.joins import lookup_join
from wardlens.session import ship_package
from wardlens.storage import materialize, new_temp_path, store_table

N_SALT_BUCKETS = 1024
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"


def configure_text_processing(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is configured.

    Several copies of each batch are held outside the executor heap, and Spark's default is 64 MB.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def to_utf8_bytes(text: str | Column = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def spill_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Unlike a checkpoint, the result supports column pruning and gives Spark its actual size instead
    of an estimate whose error compounds across loop iterations.
    """
    return store_table(df, new_temp_path(df.sparkSession, "corpus"), "rows")


def with_group_totals(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add aggregates per non-null ``key`` to each row, like a window function but without skew.

    Groups are partially aggregated within tasks first. Each group's result is then replicated for
    every salt value among its rows, which spreads the join for a large group across many tasks.
    """
    salt = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(N_SALT_BUCKETS))
    salted = materialize(df.withColumn("salt", salt))
    group_totals = salted.groupBy(key).agg(
        *aggregates, F.collect_set("salt").alias("salt")
    )
    return salted.join(
        group_totals.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    rank: Column,
    range_bits: int,
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Add exclusive prefix sums within each group, ordered by ``rank``.

    ``sum_cols`` maps each output column to the column to sum. ``rank`` must be an integer that is
    unique within its group. It is bucketed into ranges of ``2**range_bits``. Rows are summed within
    each range, so only the range totals need a group-wide window.
    """
    bucketed = df.withColumns(
        {
            "_group": F.struct(F.lit(0), *group_cols),
            "_range": F.shiftright(rank, range_bits),
            "_rank": rank,
        }
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    range_window = Window.partitionBy("_group", "_range").orderBy("_rank")

    def exclusive_sum(column: str, window: Window) -> Column:
        return F.sum(column).over(window) - F.col(column)

    range_totals = bucketed.groupBy("_group", "_range").agg(
        *(F.sum(c).alias(c) for c in sum_cols.values())
    )
    range_offsets = range_totals.select(
        "_group",
        "_range",
        *(exclusive_sum(c, group_window).alias(name) for name, c in sum_cols.items()),
    )
    return (
        bucketed.join(range_offsets, ["_group", "_range"])
        .withColumns(
            {
                name: F.col(name) + exclusive_sum(c, range_window)
                for name, c in sum_cols.items()
            }
        )
        .select(*df.columns, *sum_cols)
    )


def drop_duplicates_by_key(
    docs: DataFrame, key: Column, duplicate_keys: DataFrame
) -> DataFrame:
    """Drop rows whose ``key`` is in ``duplicate_keys``, keeping one where ``keep_one`` is true.

    ``duplicate_keys`` has the columns ``key`` and ``keep_one``, with one row per key.
    """
    duplicate_keys = materialize(duplicate_keys)
    n_keys, n_keep_one = duplicate_keys.agg(
        F.count("*"), F.count_if("keep_one")
    ).first()
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    unmatched = lookup_join(
        keyed, duplicate_keys.select("key"), ["key"], "left_anti", n_keys
    )
    to_deduplicate = lookup_join(
        keyed, duplicate_keys.where("keep_one"), ["key"], "left_semi", n_keep_one
    )
    return unmatched.unionByName(to_deduplicate.dropDuplicates(["key"])).select("row.*")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Take a deterministic random sample of full texts, capped per label by count and total bytes.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either are ignored, and duplicates
    count once. Texts larger than a quarter of ``max_bytes`` are excluded. Returns ``doc_id``,
    ``label``, ``text`` as bytes, a pseudorandom ``draw``, and ``population``, the label's document
    count before sampling. Ids are sampled first, so only the selected texts are shuffled.
    """
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    label_counts = valid_labels.groupBy("label").agg(F.count("*").alias("population"))
    label_window = Window.partitionBy("label").orderBy("draw", "doc_id")
    sampled_ids = (
        lookup_join(valid_labels, label_counts, ["label"])
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("doc_id"), 1))
        .where(
            F.col("draw") / float(2**63) * F.col("population") <= 2 * max_documents + 50
        )
        .withColumn("number", F.row_number().over(label_window))
        .where(F.col("number") <= max_documents)
        .groupBy("doc_id")
        .agg(F.max(F.struct("label", "draw", "population")).alias("choice"))
    )
    texts = (
        lookup_join(
            docs.select("doc_id", to_utf8_bytes().alias("text")),
            sampled_ids,
            ["doc_id"],
        )
        .where(F.length("text") <= max_bytes // 4)
        .groupBy("doc_id", "choice")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "choice.*", "text")
    )
    within_budget = F.sum(F.length("text")).over(label_window) <= max_bytes
    return texts.withColumn("fits", within_budget).where("fits").drop("fits")
