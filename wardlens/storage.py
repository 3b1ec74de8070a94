"""Shared storage utilities for checkpointing and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import hashlib
import json
import os
import posixpath
import uuid
from collections.abc import Iterable
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_DIR_ENV_VAR = "WARDLENS_LOCAL_CHECKPOINT_DIR"
SUCCESS_MARKER = "_SUCCESS"
COPY_BUFFER_BYTES = 1 << 16

join = posixpath.join


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then uses the folder that the environment
    variable ``WARDLENS_LOCAL_CHECKPOINT_DIR`` names, or else one in its warehouse.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        if (
            posixpath.dirname(current_dir or "")
            != _qualify_path(spark, configured_dir).toString()
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        default_dir = join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")
        sc.setCheckpointDir(os.environ.get(LOCAL_CHECKPOINT_DIR_ENV_VAR, default_dir))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return join(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def get_cache_dir(spark: SparkSession, input_dir: str, prefix: str) -> str:
    """Return a shared cache path, stable within this application until ``input_dir`` changes."""
    fs, hadoop_path = _get_fs_and_path(spark, input_dir)
    mtimes = sorted(
        status.getModificationTime() for status in fs.listStatus(hadoop_path)
    )
    fingerprint = (
        uri(spark, input_dir),
        fs.getContentSummary(hadoop_path).getLength(),
        mtimes,
    )
    digest = hashlib.sha256(repr(fingerprint).encode()).hexdigest()[:16]
    return join(get_shared_dir(spark), f"{prefix}-{digest}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on file sizes without a scan."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def store_table(
    rows: DataFrame, base_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite ``<base_dir>/<name>.parquet`` with ``rows`` and read the table back."""
    path = join(base_dir, f"{name}.parquet")
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_table(
    spark: SparkSession, base_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``. Pass ``schema`` to skip schema inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(join(base_dir, f"{name}.parquet"))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    return _qualify_path(spark, path).toUri().toASCIIString()


def get_version_dir(base_dir: str, version: int | str) -> str:
    return join(base_dir, f"version={version}")


def list_committed_versions(spark: SparkSession, base_dir: str) -> list[int]:
    """Return the sorted version numbers under ``base_dir`` that have a success marker."""
    fs, marker_glob = _get_fs_and_path(
        spark, join(get_version_dir(base_dir, "*"), SUCCESS_MARKER)
    )
    paths = (status.getPath().toString() for status in fs.globStatus(marker_glob) or ())
    return sorted(
        int(path.rpartition("/version=")[2].partition("/")[0]) for path in paths
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the file or directory at ``path`` in sorted order, excluding markers and checksums."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    paths = (status.getPath().toString() for status in fs.listStatus(hadoop_path))
    return sorted(
        path for path in paths if not posixpath.basename(path).startswith(("_", "."))
    )


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read all of a small file, or the first ``limit`` bytes of any, decompressing if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory_cls = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory_cls(fs.getConf()).getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    with _open_output_stream(spark, path) as stream:
        stream.write(content)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(spark, path, json.dumps(document).encode())


def concatenate_files(
    spark: SparkSession,
    part_paths: Iterable[str],
    path: str,
    head: bytes = b"",
    tail: bytes = b"",
) -> None:
    """Stream ``part_paths`` into a single file at ``path``, between ``head`` and ``tail``."""
    copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    with _open_output_stream(spark, path) as target:
        target.write(head)
        for part_path in part_paths:
            fs, hadoop_path = _get_fs_and_path(spark, part_path)
            with closing(fs.open(hadoop_path)) as source:
                copy_bytes(source, target, COPY_BUFFER_BYTES, False)
        target.write(tail)


def _open_output_stream(spark: SparkSession, path: str) -> closing:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return closing(fs.create(hadoop_path, True))


def _qualify_path(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
