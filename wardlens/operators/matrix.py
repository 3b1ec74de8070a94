"""DataFrame-backed sparse matrices and the dictionary that maps features to column indices."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import storage
from wardlens.operators.features import FEATURE_KEYS, PERSON_KEYS
from wardlens.operators.joins import lookup_join
from wardlens.operators.numbering import add_row_numbers

DICTIONARY_SCHEMA = "feature_col STRING, feature_val BIGINT, feature_id INT"
BYTES_PER_SALT = 1 << 36
MAX_SALTS = 1024


@dataclass(frozen=True)
class Matrix:
    """A sparse matrix with ``width`` columns and one row per record, identified by ``keys``.

    ``feature_ids`` lists a row's non-zero column indices in ascending order, so its length is at
    most ``width``. The values are in ``feature_values``, or all 1 if that column is absent. The
    first ``n_indicators`` columns are known to be binary in either case. Any other DataFrame
    columns, such as ``label``, are passed through.
    """

    rows: DataFrame
    width: int
    keys: tuple[str, ...] = PERSON_KEYS
    n_indicators: int = 0

    @classmethod
    def from_dense(
        cls,
        rows: DataFrame,
        vector: str,
        width: int,
        keys: tuple[str, ...] = PERSON_KEYS,
    ) -> Matrix:
        """Build a sparse matrix from the dense array expression ``vector`` of length ``width``."""
        ids_expr = f"filter(sequence(0, {width - 1}), i -> float({vector}[i]) != 0)"
        values_expr = f"transform(feature_ids, i -> float({vector}[i]))"
        sparse_rows = rows.withColumn("feature_ids", F.expr(ids_expr))
        return cls(
            sparse_rows.withColumn("feature_values", F.expr(values_expr)), width, keys
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def is_binary(self) -> bool:
        return "feature_values" not in self.rows.columns

    @property
    def n_binary(self) -> int:
        """The number of leading columns that contain only 0 and 1."""
        return self.width if self.is_binary else self.n_indicators

    @property
    def inputs(self) -> list[str]:
        """The names of the DataFrame columns that store the matrix entries."""
        return ["feature_ids"] if self.is_binary else ["feature_ids", "feature_values"]

    @property
    def values(self) -> Column:
        """The array of values aligned with ``feature_ids``."""
        return F.expr(
            "array_repeat(1F, size(feature_ids))"
            if self.is_binary
            else "feature_values"
        )

    def with_rows(self, rows: DataFrame) -> Matrix:
        return replace(self, rows=rows)

    def with_column(self, name: str, value: Column) -> Matrix:
        return self.with_rows(self.rows.withColumn(name, value))

    def where(self, condition: Column | str) -> Matrix:
        return self.with_rows(self.rows.where(condition))

    def materialized(self) -> Matrix:
        return self.with_rows(storage.materialize(self.rows))

    def spread(self) -> Matrix:
        """Repartition this materialized matrix if it has fewer partitions than there are cores.

        Spark sizes partitions by bytes, which gives too little parallelism for costly per-row work.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        if self.rows.rdd.getNumPartitions() >= parallelism:
            return self
        return self.with_rows(
            self.rows.repartition(parallelism, *self.keys)
        ).materialized()

    def entries(self, *columns: str, outer: bool = False) -> DataFrame:
        """Explode to ``columns`` and feature_id per non-zero entry; ``outer`` keeps empty rows."""
        explode = F.explode_outer if outer else F.explode
        return self.rows.select(*columns, explode("feature_ids").alias("feature_id"))

    def append(self, numeric_columns: Sequence[str]) -> Matrix:
        """Append numeric DataFrame columns to the matrix as new features, treating null as 0."""
        entries = [F.expr(f"nullif(float({column}), 0)") for column in numeric_columns]
        indices = (
            F.when(entry.isNotNull(), i) for i, entry in enumerate(entries, self.width)
        )
        ids = F.array_compact(F.array(*indices))
        values = F.array_compact(F.array(*entries))
        rows = self.rows.withColumns(
            {
                "feature_ids": F.concat("feature_ids", ids),
                "feature_values": F.concat(self.values, values),
            }
        )
        return Matrix(rows, self.width + len(numeric_columns), self.keys, self.n_binary)


@dataclass(frozen=True)
class Dictionary:
    """A mapping of ``size`` features from (feature_col, feature_val) to a zero-based feature_id."""

    entries: DataFrame
    size: int

    @classmethod
    def of(cls, cells: DataFrame) -> Dictionary:
        """Index the distinct features by column name, then value, so that ids are deterministic."""
        return cls(
            *add_row_numbers(
                cells.select(*FEATURE_KEYS).distinct(), FEATURE_KEYS, "feature_id"
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Dictionary:
        entries = storage.load_table(spark, folder, "dictionary", DICTIONARY_SCHEMA)
        return cls(entries, entries.count())

    def save(self, folder: str) -> Dictionary:
        """Write the dictionary to ``folder`` and return the stored copy."""
        return Dictionary(
            storage.store_table(self.entries, folder, "dictionary"), self.size
        )

    def additions(self, cells: DataFrame) -> Dictionary:
        """Return the features in ``cells`` missing from this dictionary, with ids from ``size`` up."""
        new_features = (
            cells.select(*FEATURE_KEYS)
            .distinct()
            .join(self.entries, list(FEATURE_KEYS), "left_anti")
        )
        return Dictionary(
            *add_row_numbers(new_features, FEATURE_KEYS, "feature_id", start=self.size)
        )

    def encode(self, cells: DataFrame, how: str = "inner") -> DataFrame:
        """Replace features with their feature_id. Unknown ones are dropped, or null in a left join."""
        return lookup_join(cells, self.entries, FEATURE_KEYS, how, self.size).drop(
            *FEATURE_KEYS
        )

    def decode(
        self,
        rows: DataFrame,
        id_column: str = "feature_id",
        output_columns: Sequence[str] = FEATURE_KEYS,
    ) -> DataFrame:
        """Look up the feature for each id in ``id_column`` and add it as two ``output_columns``."""
        entries = self.entries.select("feature_id", *FEATURE_KEYS).toDF(
            id_column, *output_columns
        )
        return lookup_join(rows, entries, [id_column], size=self.size)

    def matrix(
        self,
        cells: DataFrame,
        records: DataFrame | None = None,
        keys: tuple[str, ...] = PERSON_KEYS,
    ) -> Matrix:
        """Build a binary matrix from ``cells``, ignoring features missing from this dictionary.

        The result has the rows and columns of ``records`` if given, and otherwise one row per key
        in ``cells``. Id sets are aggregated map-side before the shuffle and are bounded by the
        dictionary size.
        """
        encoded = self.encode(cells, "left" if records is None else "inner")
        rows = _collect_feature_ids(
            encoded,
            keys,
            math.ceil(storage.estimate_size_bytes(cells) / BYTES_PER_SALT),
        )
        if records is None:
            return Matrix(rows, self.size, keys)
        rows = records.join(rows, list(keys), "left")
        ids_or_empty = F.expr("coalesce(feature_ids, CAST(array() AS ARRAY<INT>))")
        return Matrix(rows.withColumn("feature_ids", ids_or_empty), self.size, keys)

    def recode(
        self, matrix: Matrix, source: Dictionary, dropped_count_col: str = "n_dropped"
    ) -> Matrix:
        """Remap a binary matrix from the feature ids of ``source`` to those of this dictionary.

        The new column ``dropped_count_col`` counts each row's features missing from this dictionary.
        """
        old_ids = source.entries.select(
            *FEATURE_KEYS, F.col("feature_id").alias("old_id")
        )
        id_mapping = self.entries.join(old_ids, list(FEATURE_KEYS)).select(
            "old_id", "feature_id"
        )
        passthrough_columns = matrix.rows.drop("feature_ids").columns
        entries = matrix.entries(*passthrough_columns, outer=True).withColumnRenamed(
            "feature_id", "old_id"
        )
        remapped = lookup_join(entries, id_mapping, ["old_id"], "left", self.size)
        rows = remapped.groupBy(*passthrough_columns).agg(
            F.expr("sort_array(collect_list(feature_id)) AS feature_ids"),
            F.expr(f"int(count(old_id) - count(feature_id)) AS {dropped_count_col}"),
        )
        return Matrix(rows, self.size, matrix.keys)

    def counts_in(self, matrix: Matrix, name: str = "n_persons") -> DataFrame:
        """Return each feature present in ``matrix`` with its row count in the column ``name``."""
        return self.decode(
            matrix.entries().groupBy("feature_id").agg(F.count("*").alias(name))
        )


def build_matrix(
    cells: DataFrame, records: DataFrame, keys: tuple[str, ...] = PERSON_KEYS
) -> tuple[Matrix, Dictionary]:
    """Build a materialized matrix of ``records`` over all features in ``cells``, and its dictionary.

    This is the cheapest representation for reading feature bags repeatedly. The cells are scanned
    twice, but shuffled only as sets of small integers.
    """
    dictionary = Dictionary.of(cells)
    return dictionary.matrix(cells, records, keys).materialized(), dictionary


def _collect_feature_ids(
    encoded: DataFrame, keys: Sequence[str], n_salts: int
) -> DataFrame:
    """Collect the sorted, distinct feature_ids for each key.

    A record with events in every input partition shuffles one partial set from each. On very large
    inputs, a salted pre-aggregation merges these in ``n_salts`` tasks rather than in a single one.
    """
    if n_salts > 1:
        salted = encoded.withColumn(
            "salt", F.spark_partition_id() % min(n_salts, MAX_SALTS)
        )
        partial_sets = salted.groupBy(*keys, "salt").agg(
            F.collect_set("feature_id").alias("part")
        )
        encoded = partial_sets.select(
            *keys, F.explode_outer("part").alias("feature_id")
        )
    return encoded.groupBy(*keys).agg(
        F.expr("sort_array(collect_set(feature_id)) AS feature_ids")
    )
