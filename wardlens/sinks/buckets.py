"""Tables partitioned by a hash bucket of the key, so key lookups scan only matching buckets."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import storage

ROWS_PER_BUCKET = 250_000
MIN_BUCKETS = 8


@dataclass(frozen=True)
class BucketedTable:
    rows: DataFrame
    key: str
    n_buckets: int

    @staticmethod
    def store(df: DataFrame, key: str, n_rows: int, table_dir: str) -> None:
        n_buckets = max(MIN_BUCKETS, math.ceil(n_rows / ROWS_PER_BUCKET))
        bucketed_df = df.withColumn("bucket", _bucket_id(key, n_buckets)).repartition(
            "bucket"
        )
        storage.store_table(bucketed_df, table_dir, "rows", partition_by="bucket")
        metadata = {
            "key": key,
            "n_buckets": n_buckets,
            "schema": bucketed_df.schema.toNullable().toDDL(),
        }
        storage.write_json(
            df.sparkSession, storage.join(table_dir, "layout.json"), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, table_dir: str) -> BucketedTable:
        metadata = storage.read_json(spark, storage.join(table_dir, "layout.json"))
        return cls(
            storage.load_table(spark, table_dir, "rows", metadata.pop("schema")),
            **metadata,
        )

    def read(self) -> DataFrame:
        return self.rows.drop("bucket")

    def join(self, batch_df: DataFrame) -> DataFrame:
        """Inner join with a materialized ``batch_df``, scanning only the buckets of its keys."""
        bucket_ids = (
            batch_df.select(_bucket_id(self.key, self.n_buckets)).distinct().collect()
        )
        pruned_df = self.rows.where(
            F.col("bucket").isin([bucket for (bucket,) in bucket_ids])
        )
        return batch_df.join(pruned_df.drop("bucket"), self.key)


def _bucket_id(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")
