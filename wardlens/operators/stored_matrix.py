"""A persisted person-by-feature matrix that is updated incrementally with each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import storage
from wardlens.operators.features import PERSON_KEYS, extract_feature_cells
from wardlens.operators.matrix import DICTIONARY_SCHEMA, Dictionary, Matrix
from wardlens.sinks.upserts import UpsertTable
from wardlens.sources.extract import Tables


class StoredMatrix:
    """A feature matrix and its dictionary, stored under ``folder``. Both are initially empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self._features = UpsertTable(
            spark, storage.join(folder, "dictionary"), DICTIONARY_SCHEMA
        )
        self._rows = UpsertTable(
            spark,
            storage.join(folder, "matrix"),
            "person_id BIGINT, feature_ids ARRAY<INT>, n_added INT, delivery STRING",
            PERSON_KEYS,
        )

    def dictionary(self) -> Dictionary:
        entries_df = self._features.read()
        return Dictionary(entries_df, entries_df.count())

    def rows(self, delivery: str) -> DataFrame:
        """Return person_id, feature_ids and n_added (features added by the latest ``delivery``)."""
        n_added = F.when(F.col("delivery") == delivery, F.col("n_added")).otherwise(0)
        return self._rows.read().select(
            "person_id", "feature_ids", n_added.alias("n_added")
        )

    def merge(self, tables: Tables, delivery: str) -> None:
        """Upsert a delivery's persons, and its events for any known person.

        Earlier deliveries are not re-read. New features are appended to the dictionary with the
        next available ids, and only rows for persons in the delivery are shuffled and written.

        The dictionary is written before the rows that reference it, and both steps add only what
        is missing. The merge is therefore idempotent and safe to retry after a partial failure.
        """
        cells_df = extract_feature_cells(tables)
        batch_dictionary = Dictionary.of(cells_df)
        persons_df = tables["person"].selectExpr("person_id", "true AS listed")
        incoming_df = persons_df.join(
            batch_dictionary.matrix(cells_df).rows, "person_id", "full"
        )
        incoming_df = storage.materialize(incoming_df)
        existing_df = self._rows.read(incoming_df).selectExpr(
            "person_id", "feature_ids AS stored_ids"
        )
        valid_df = incoming_df.join(existing_df, "person_id", "left").where(
            "listed OR stored_ids IS NOT NULL"
        )
        valid_df = storage.materialize(valid_df)
        batch_matrix = Matrix(
            valid_df.select("person_id", "feature_ids"), batch_dictionary.size
        )

        new_features = self.dictionary().additions(
            batch_dictionary.counts_in(batch_matrix)
        )
        if new_features.size:
            self._features.upsert(new_features.entries)

        stored_ids_expr = "coalesce(stored_ids, array())"
        merged_df = (
            self.dictionary()
            .recode(batch_matrix, batch_dictionary)
            .rows.join(valid_df.select("person_id", "stored_ids"), "person_id")
            .withColumn(
                "new_ids", F.expr(f"array_except(feature_ids, {stored_ids_expr})")
            )
        )
        changed_df = merged_df.where("stored_ids IS NULL OR size(new_ids) > 0").select(
            "person_id",
            F.expr(f"sort_array(concat({stored_ids_expr}, new_ids)) AS feature_ids"),
            F.size("new_ids").alias("n_added"),
            F.lit(delivery).alias("delivery"),
        )
        self._rows.upsert(changed_df)

    def compact(self) -> None:
        """Compact both tables to speed up merges and reads after many deliveries."""
        self._features.compact()
        self._rows.compact()
