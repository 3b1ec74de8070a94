"""Streaming source for event files, and helpers for upserting a stream into a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlens import storage
from wardlens.session import create_local_dataframe
from wardlens.sinks.upserts import UpsertTable
from wardlens.sources.catalogue import TABLE_SCHEMAS

COMPACT_EVERY = 50

# Late data is never dropped, so state has no watermark and grows with the population. RocksDB keeps
# it on disk rather than on the heap. Values already set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """Streaming source for Parquet files that land under ``<folder>/<table>/``.

    A job polls for new files every ``interval`` (such as "5 minutes"). Without an interval it
    processes the available files and stops, and can be restarted later. ``state_partitions``
    defaults to the session's shuffle partition count and cannot change after the first run.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def __getitem__(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table].schema)
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        # A glob path need not exist yet, so a table's first file can arrive at any time.
        return reader.parquet(storage.join(self.folder, f"{{{table}}}"))


@dataclass(frozen=True)
class LiveTable:
    """An output table and the streaming query that updates it."""

    table: UpsertTable
    query: StreamingQuery

    def await_result(self) -> DataFrame:
        """Wait for the query to terminate and return the table's rows."""
        self.query.awaitTermination()
        return self.table.read()


def first_seen(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    Spark does no partial aggregation for streaming deduplication, so each Arrow batch is
    deduplicated first to reduce the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates()


def start_upsert_stream(
    feed: Feed,
    changes_df: DataFrame,
    output_dir: str,
    keys: tuple[str, ...] = (),
    initial: DataFrame | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> LiveTable:
    """Upsert a stream's changed rows into ``<output_dir>/table``, resuming from the checkpoint.

    ``initial`` seeds a new table, and ``finish`` transforms each micro-batch into table rows.
    ``merge`` reduces these rows and the existing rows with the same keys to one row per key.
    Each micro-batch maps to one table version, so replaying a batch is idempotent.
    """
    empty_df = create_local_dataframe(feed.spark, [], changes_df.schema.toDDL())
    schema = (finish(empty_df) if finish else empty_df).schema.toNullable().toDDL()
    table = UpsertTable(feed.spark, storage.join(output_dir, "table"), schema, keys)
    if initial is not None:
        table.upsert(initial, version=0)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        updates_df = finish(storage.materialize(batch_df)) if finish else batch_df
        if merge:
            updates_df = storage.materialize(updates_df)
            updates_df = merge(updates_df.unionByName(table.read(wanted=updates_df)))
        if not table.upsert(updates_df, version):
            # Force evaluation, since Spark commits a batch's state only when its rows are computed.
            batch_df.write.format("noop").mode("append").save()
        if keys and version % COMPACT_EVERY == 0:
            table.compact()

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = (
        changes_df.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .trigger(**trigger)
    )
    with _override_state_store_settings(feed):
        query = writer.start(checkpointLocation=storage.join(output_dir, "checkpoint"))
    return LiveTable(table, query)


@contextmanager
def _override_state_store_settings(feed: Feed) -> Iterator[None]:
    """Temporarily override the session config. A query keeps the copy it takes at startup."""
    conf = feed.spark.conf
    overrides = {
        name: value
        for name, value in STATE_STORE_SETTINGS.items()
        if not conf.get(name, None)
    }
    if feed.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(feed.state_partitions)
    previous_values = {name: conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
