"""Read, write and index WARC 1.1 archives with one gzip member per record.

An index has ``file``, a name within the archive's folder, and each record's ``offset`` and
``length`` in bytes. Tasks access the files through PyArrow, so the folder may be on any file system
that both PyArrow and Spark support.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, count, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.llm.frames import spill_to_storage, to_utf8_bytes
from wardlens.session import ship_package
from wardlens.storage import list_data_files, uri

SEGMENT_BITS = 25
TASK_BYTES = 1 << 30
READ_BYTES = 1 << 16
READ_AHEAD_BYTES = 1 << 20
ROWS_PER_BATCH = 1024
# Characters that do not need percent-encoding in a URI.
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;=~"

INDEX_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
PAGE_INDEX_SCHEMA = INDEX_SCHEMA.append(pa.field("page_id", pa.int64()))


class CorruptRecordError(ValueError):
    """Raised when stored bytes are not one complete record with matching checksums."""


def encode_record(url: str | None, content: bytes, date: str, name: str) -> bytes:
    """Encode a gzip-compressed resource record whose ID is derived from ``name``."""
    digest = hashlib.sha256(content).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {date} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", URI_SAFE_CHARS),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(content),
    }
    header = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + content + b"\r\n\r\n", 1, mtime=0
    )


def decode_record(stored: bytes) -> tuple[dict[str, str], bytes]:
    """Decode a stored record into its header fields, keyed by lower-case name, and its content."""
    try:
        header, _, body = gzip.decompress(stored).partition(b"\r\n\r\n")
        version, *lines = header.decode(errors="replace").split("\r\n")
        parts = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in parts}
        size = int(fields["content-length"])
    except (OSError, EOFError, zlib.error, KeyError, ValueError) as error:
        raise CorruptRecordError(f"unreadable record: {error}") from error
    if not version.startswith("WARC/") or body[size:] != b"\r\n\r\n":
        raise CorruptRecordError("the record's framing is broken")
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    actual_digest = hashlib.sha256(body[:size]).hexdigest()
    if (
        algorithm == "sha256"
        and len(expected_digest) == len(actual_digest)
        and expected_digest != actual_digest
    ):
        raise CorruptRecordError("the content does not match its digest")
    return fields, body[:size]


def write_warc(
    pages: DataFrame, folder: str, date: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Archive each row's ``url`` and ``html``, captured at ``date``, in a new ``folder``.

    Returns the index, with ``page_id``. Every row becomes a record, including duplicates. Null HTML
    is written as empty content, a missing URL becomes ``about:blank``, and empty input gives an
    empty folder. Each task rolls over to a new file after ``file_bytes``. Files are written to a
    temporary path and renamed once complete.
    """
    ship_package(pages.sparkSession)
    folder_uri = uri(pages.sparkSession, folder)
    file_system, path = FileSystem.from_uri(folder_uri)
    file_system.create_dir(path)
    if list_data_files(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} already holds files")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        task = TaskContext.get()
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        for file_number in count():
            if row is None:
                return
            name = f"part-{task.partitionId():05d}-{file_number:04d}.warc.gz"
            temp_path = posixpath.join(path, f".{name}.{task.taskAttemptId()}")
            offset = 0
            with file_system.open_output_stream(temp_path, None, READ_BYTES) as stream:
                while row is not None and offset < file_bytes:
                    record = encode_record(
                        row["url"], row["html"], date, f"{name}@{offset}"
                    )
                    stream.write(record)
                    yield name, offset, len(record), row["page_id"]
                    offset, row = offset + len(record), next(rows, None)
            file_system.move(temp_path, posixpath.join(path, name))

    contents = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        to_utf8_bytes("html").alias("html"),
    )
    return spill_to_storage(
        _map_partitions(
            contents.sortWithinPartitions(*contents.columns),
            write_partition,
            PAGE_INDEX_SCHEMA,
        )
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the name and ``size`` of each ``file`` in a folder, which must exist."""
    name = F.url_decode(
        F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    files = spark.read.format("binaryFile").load(folder)
    return files.select(name.alias("file"), F.col("length").alias("size"))


def index_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index of an intact archive by streaming through each file once."""
    ship_package(spark)
    file_system, path = FileSystem.from_uri(uri(spark, folder))

    def scan_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with file_system.open_input_stream(
                posixpath.join(path, name), None
            ) as stream:
                yield from ((name, *member) for member in _iter_gzip_members(stream))

    return _map_partitions(list_files(spark, folder), scan_files, INDEX_SCHEMA)


def read_warc(index: DataFrame, folder: str) -> DataFrame:
    """Read each indexed record's ``file``, ``offset``, ``url`` and ``content``; fail if corrupt."""
    folder_uri = uri(index.sparkSession, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment_ids = np.cumsum(batch["length"].to_numpy()) >> SEGMENT_BITS
            for entries in (
                batch.filter(segment_ids == segment_id)
                for segment_id in np.unique(segment_ids)
            ):
                headers, contents = zip(
                    *map(decode_record, read_record_bytes(folder_uri, entries))
                )
                urls = pa.array(
                    [header.get("warc-target-uri") for header in headers], pa.string()
                )
                metadata = entries.select(["file", "offset"]).append_column("url", urls)
                yield metadata.append_column("content", pa.array(contents, pa.binary()))

    schema = "file STRING, offset BIGINT, url STRING, content BINARY"
    return partition_by_segment(index).mapInArrow(read_partition, schema)


def partition_by_segment(index: DataFrame) -> DataFrame:
    """Deduplicate valid entries and sort them in read order, splitting large files across tasks."""
    ship_package(index.sparkSession)
    entries = index.select(
        "file", F.col("offset").cast("long"), F.col("length").cast("long")
    )
    # Spark would size tasks by the index, which is a thousand times smaller than the data read.
    n_bytes = entries.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(
        n_bytes // TASK_BYTES, index.sparkSession.sparkContext.defaultParallelism
    )
    return (
        entries.where("file IS NOT NULL AND offset >= 0 AND length > 0")
        .withColumn("segment", F.shiftright("offset", SEGMENT_BITS))
        .repartition(n_tasks, "file", "segment")
        .groupBy("file", "segment", "offset")
        .agg(F.max("length").alias("length"))
        .drop("segment")
        .sortWithinPartitions("file", "offset")
    )


def read_record_bytes(folder_uri: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield each index entry's raw bytes: partial or empty if its file is truncated or missing."""
    file_system, path = FileSystem.from_uri(folder_uri)
    rows = zip(*(entries[name].to_pylist() for name in INDEX_SCHEMA.names))
    for name, records in groupby(rows, key=lambda row: row[0]):
        try:
            file = file_system.open_input_file(posixpath.join(path, name))
        except FileNotFoundError:
            file = pa.BufferReader(b"")
        with file:
            start, buffer = 0, b""
            for _, offset, length in records:
                if offset < start or offset + length > start + len(buffer):
                    start = min(offset, file.size())
                    read_size = max(length, READ_AHEAD_BYTES)
                    buffer = file.read_at(min(read_size, file.size() - start), start)
                yield buffer[offset - start : offset - start + length]


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int]]:
    offset, pending = 0, b""
    while pending := pending or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(READ_BYTES)):
                raise CorruptRecordError(
                    f"the file ends within the record at offset {offset}"
                )
            decompressor.decompress(pending)
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length
        offset += length


def _map_partitions(df: DataFrame, make_rows: Callable, schema: pa.Schema) -> DataFrame:
    """Apply ``make_rows`` to each partition's Arrow batches and return its tuples as rows."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(make_rows(batches), ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))
