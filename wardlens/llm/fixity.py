"""Merkle tree fixity audit: locate differences between web archive replicas and identify bad copies.

Each replica's records are hashed in place. The hashes are aggregated in offset order into ranges,
segments, files, file buckets and a single root. If the roots match, the audit stops. Otherwise only
the children of mismatched nodes are compared, and only the records at mismatched leaves are re-read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm import warc
from wardlens.llm.frames import spill_to_storage
from wardlens.operators.joins import lookup_join
from wardlens.storage import materialize, uri

FILE_BUCKETS = 1024
RANGE_BITS = 18
# A tree node at depth n is identified by the first n of these columns.
ADDRESS_COLUMNS = ("bucket", "file", "segment", "range", "offset")


def audit_replicas(index: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Find faults in two or more replicas of the indexed archive, given as ``{name: folder}``.

    Returns one row per damaged copy: ``replica``, ``file``, ``offset``, ``length``, ``fault``, and
    ``repair_from``, a replica with a valid copy if there is one. A copy is ``missing``,
    ``truncated``, or ``corrupt`` if it fails its own checksums. Conflicts between valid copies are
    resolved by plurality vote: losing copies are ``outvoted``, and in a tie all are ``disputed``.
    Bytes after a file's last indexed record, or in unindexed files, are ``surplus``.

    Identical replicas report no faults, even if they share the same corruption. Inserted or deleted
    bytes invalidate all later records in the file. Index entries with nulls are ignored, duplicate
    entries count once, and an empty index can only produce ``surplus`` faults.
    """
    if len(replicas) < 2:
        raise ValueError("an audit compares at least two replicas")
    mismatched_leaves = find_mismatched_leaves(
        build_merkle_trees(index, replicas), len(replicas)
    )
    return _diagnose_faults(mismatched_leaves, replicas)


def build_merkle_trees(
    index: DataFrame, replicas: Mapping[str, str]
) -> list[DataFrame]:
    """Build one DataFrame per tree level, roots first.

    Each holds a ``digest`` per ``replica`` and node, keyed by a prefix of ``ADDRESS_COLUMNS``.
    """
    address_exprs = {
        "bucket": F.pmod(F.xxhash64("file"), F.lit(FILE_BUCKETS)),
        "segment": F.shiftright("offset", warc.SEGMENT_BITS),
        "range": F.shiftright("offset", RANGE_BITS),
    }
    leaves = _hash_records(index, replicas).unionByName(
        _find_trailing_data(index, replicas)
    )
    levels = [spill_to_storage(leaves.withColumns(address_exprs))]
    for depth in reversed(range(len(ADDRESS_COLUMNS))):
        children = F.sort_array(
            F.collect_list(F.struct(ADDRESS_COLUMNS[depth], "digest"))
        )
        digest = F.unhex(F.sha2(F.to_json(children), 256)).alias("digest")
        levels.insert(
            0,
            spill_to_storage(
                levels[0].groupBy("replica", *ADDRESS_COLUMNS[:depth]).agg(digest)
            ),
        )
    return levels


def find_mismatched_leaves(levels: list[DataFrame], n_replicas: int) -> DataFrame:
    """Traverse the trees top-down and return all copies of the leaves that differ across replicas."""
    is_mismatch = (F.min("digest") != F.max("digest")) | F.count("*").between(
        1, n_replicas - 1
    )
    nodes, bucket_filter = levels[0], F.lit(True)
    for depth, children in enumerate(levels[1:]):
        address = ADDRESS_COLUMNS[:depth]
        compared = nodes.groupBy(*address).agg(is_mismatch.alias("differs"))
        mismatches = materialize(compared.where("differs"))
        n_mismatches = mismatches.count()
        if not n_mismatches:
            return levels[-1].limit(0)
        if address == ("bucket",):
            # The list is small, and pushing it down as a filter lets later scans skip healthy buckets.
            bucket_filter = F.col("bucket").isin(
                [row.bucket for row in mismatches.collect()]
            )
        nodes = children.where(bucket_filter)
        if address:
            nodes = lookup_join(nodes, mismatches, address, "left_semi", n_mismatches)
    address = (
        nodes.groupBy(*ADDRESS_COLUMNS)
        .agg(is_mismatch.alias("differs"))
        .where("differs")
    )
    return nodes.join(address, list(ADDRESS_COLUMNS), "left_semi")


def _hash_records(index: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    replica_uris = {
        name: uri(index.sparkSession, folder) for name, folder in replicas.items()
    }

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batches:
            for replica, replica_uri in replica_uris.items():
                records = warc.read_record_bytes(replica_uri, entries)
                sizes, digests = zip(
                    *((len(r), hashlib.sha256(r).digest()) for r in records)
                )
                yield pa.record_batch(
                    [
                        *entries.columns,
                        pa.repeat(replica, len(entries)),
                        sizes,
                        digests,
                    ],
                    [*entries.column_names, "replica", "found", "digest"],
                )

    return warc.partition_by_segment(index).mapInArrow(
        hash_batches,
        "file STRING, offset LONG, length LONG, replica STRING, found LONG, digest BINARY",
    )


def _find_trailing_data(index: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Return a leaf with expected length 0 for each file with data after its last indexed record."""
    listings = (
        warc.list_files(index.sparkSession, folder).withColumn("replica", F.lit(name))
        for name, folder in replicas.items()
    )
    end_offsets = index.groupBy("file").agg(
        F.expr("max(bigint(offset) + length)").alias("offset")
    )
    return (
        reduce(DataFrame.unionByName, listings)
        .join(end_offsets, "file", "left")
        .fillna(0, ["offset"])
        .where("size > offset")
        .selectExpr(
            "file", "offset", "0L AS length", "replica", "size - offset AS found"
        )
        .withColumn("digest", F.unhex(F.sha2(F.col("found").cast("string"), 256)))
    )


def _diagnose_faults(
    mismatched_leaves: DataFrame, replicas: Mapping[str, str]
) -> DataFrame:
    replica_uris = {
        name: uri(mismatched_leaves.sparkSession, folder)
        for name, folder in replicas.items()
    }

    def validate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, replica_uri in replica_uris.items():
                entries = batch.filter(
                    batch["replica"].to_numpy(zero_copy_only=False) == replica
                )
                is_valid = [
                    _is_valid_record(r)
                    for r in warc.read_record_bytes(replica_uri, entries)
                ]
                yield entries.append_column("sound", pa.array(is_valid, pa.bool_()))

    sorted_leaves = mismatched_leaves.sortWithinPartitions("file", "offset")
    record_window = Window.partitionBy("file", "offset")
    votes = F.count_if("sound").over(Window.partitionBy("file", "offset", "digest"))
    max_votes = F.max("votes").over(record_window)
    has_max_votes = F.col("sound") & (F.col("votes") == F.col("most"))
    is_untied = F.count_if(has_max_votes).over(record_window) == F.col("most")
    fault = (
        F.when(F.col("length") == 0, "surplus")
        .when(F.col("found") == 0, "missing")
        .when(F.col("found") < F.col("length"), "truncated")
        .when(~F.col("sound"), "corrupt")
        .when(~is_untied, "disputed")
        .when(~has_max_votes, "outvoted")
    )
    repair_source = F.when(
        is_untied, F.min(F.when(has_max_votes, F.col("replica"))).over(record_window)
    )
    return (
        sorted_leaves.mapInArrow(
            validate_batches, sorted_leaves.withColumn("sound", F.lit(True)).schema
        )
        .withColumn("votes", votes)
        .withColumn("most", max_votes)
        .select(
            *("replica", "file", "offset"),
            F.greatest("length", "found").alias("length"),
            fault.alias("fault"),
            repair_source.alias("repair_from"),
        )
        .where("fault IS NOT NULL")
    )


def _is_valid_record(record_bytes: bytes) -> bool:
    try:
        warc.decode_record(record_bytes)
    except warc.CorruptRecordError:
        return False
    return True
