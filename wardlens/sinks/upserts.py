"""Upserts on plain Parquet, for tables that are too large to rewrite for every change."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import storage
from wardlens.operators.joins import lookup_join
from wardlens.session import create_local_dataframe


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table of versioned change sets, where the latest row per key is current.

    Write cost is proportional to the number of changed rows. A version is visible only once it is
    committed and is never rewritten after that, so an interrupted writer can safely retry.
    A table without ``keys`` is append-only.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: tuple[str, ...] = ()

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._versions("changes"), default=-1)

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Write ``df`` (at most one row per key) as ``version``, which defaults to the next one.

        Returns False without writing if the table is already at or past that version.
        """
        latest = self.latest_version()
        if version is not None and version <= latest:
            return False
        self._write(df, "changes", latest + 1 if version is None else version)
        return True

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the distinct keys in ``wanted``."""
        return self._read_up_to(self.latest_version(), wanted)

    def compact(self) -> None:
        """Write the current rows as a snapshot so that readers can skip earlier change sets."""
        latest = self.latest_version()
        if latest > max(self._versions("snapshot"), default=-1):
            self._write(self._read_up_to(latest), "snapshot", latest)

    def _read_up_to(
        self, max_version: int, wanted: DataFrame | None = None
    ) -> DataFrame:
        snapshot_version = max(self._versions("snapshot"), default=-1)
        change_versions = (
            version
            for version in self._versions("changes")
            if snapshot_version < version <= max_version
        )
        paths = (
            [self._path("snapshot", snapshot_version)] if snapshot_version >= 0 else []
        )
        paths += [self._path("changes", version) for version in change_versions]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        columns = df.drop("kind", "version").columns
        if wanted is not None:
            df = lookup_join(df, wanted.select(*self.keys), self.keys, "left_semi")
        if len(paths) == 1 or not self.keys:
            return df.select(*columns)
        latest_row = F.max_by(F.struct(*columns), "version").alias("newest")
        return df.groupBy(*self.keys).agg(latest_row).select("newest.*")

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._path(kind, version), mode="overwrite")

    def _path(self, kind: str, version: int) -> str:
        return storage.get_version_dir(
            storage.join(self.folder, f"kind={kind}"), version
        )

    def _versions(self, kind: str) -> list[int]:
        return storage.list_committed_versions(
            self.spark, storage.join(self.folder, f"kind={kind}")
        )
