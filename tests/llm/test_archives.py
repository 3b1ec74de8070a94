import gzip
import random
import shutil
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns, generate_text
from tests.support import collect_sorted_rows
from wardlens.llm import warc
from wardlens.llm.fixity import (
    audit_replicas,
    build_merkle_trees,
    find_mismatched_leaves,
)
from wardlens.session import create_local_dataframe

DATE = "2020-02-02T00:00:00Z"
INDEX_SCHEMA = "file STRING, offset BIGINT, length BIGINT"


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def write_replicas(base_dir, contents: dict[str, dict[str, bytes]]) -> dict[str, str]:
    for replica, files in contents.items():
        (base_dir / replica).mkdir()
        for name, content in files.items():
            (base_dir / replica / name).write_bytes(content)
    return {replica: str(base_dir / replica) for replica in contents}


def flipped(content: bytes, position: int) -> bytes:
    """Flip the lowest bit of the byte at ``position`` to simulate corruption."""
    return content[:position] + bytes([content[position] ^ 1]) + content[position + 1 :]


def test_warc_round_trip_and_identical_replicas_pass_audit(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 400_000),
        "WARC/1.1\r\n\r\n",
        *(generate_text(i, 300) for i in range(40)),
    ]
    rows = [(i, f"https://example.org/{i}", text) for i, text in enumerate(texts)]
    rows += [rows[-1], (None, None, "x"), (99, "https://example.org/\r\né", "y")]
    archive_dir = str(tmp_path / "an archive")
    index_df = warc.write_warc(
        make_pages_df(spark, rows), archive_dir, DATE, file_bytes=2000
    )
    escaped_urls = {
        None: "about:blank",
        rows[-1][1]: "https://example.org/%0D%0A%C3%A9",
    }
    assert Counter(
        collect_sorted_rows(
            warc.read_warc(index_df, archive_dir).select("url", "content")
        )
    ) == Counter(
        (escaped_urls.get(url, url), (html or "").encode()) for _, url, html in rows
    )
    assert collect_sorted_rows(
        warc.index_warc(spark, archive_dir)
    ) == collect_sorted_rows(index_df.drop("page_id"))
    with gzip.open(f"{archive_dir}/{index_df.first().file}") as file:
        assert file.readline() == b"WARC/1.1\r\n"
    with pytest.raises(FileExistsError):
        warc.write_warc(make_pages_df(spark, []), archive_dir, DATE)
    replica_dir = str(shutil.copytree(archive_dir, tmp_path / "copy"))
    assert audit_replicas(index_df, {"a": archive_dir, "b": replica_dir}).count() == 0


def test_audit_locates_each_corruption_type(spark, tmp_path):
    rng = random.Random(0)
    records = [
        warc.encode_record("u", rng.randbytes(3000), DATE, str(i)) for i in range(300)
    ]
    archive = b"".join(records)
    offsets = [sum(map(len, records[:i])) for i in range(301)]
    entries = [("big +1", offsets[i], len(records[i])) for i in range(300)] + [
        ("small", 0, offsets[1])
    ]
    index_df = create_local_dataframe(
        spark, [*entries, entries[5], (None, 0, 1), ("small", None, None)], INDEX_SCHEMA
    )
    # Byte 4 of a gzip member is part of its timestamp, which no checksum covers.
    replicas = write_replicas(
        tmp_path,
        {
            "a": {
                "big +1": flipped(archive, offsets[7] + 500),
                "small": records[0] + b"junk",
            },
            "b": {"big +1": flipped(archive, offsets[200] + 4), "stray": b"12345"},
            "c": {"big +1": archive[: offsets[298] + 9], "small": records[0]},
        },
    )
    assert collect_sorted_rows(
        audit_replicas(add_conflicting_columns(index_df), replicas)
    ) == [
        ("a", *entries[7], "corrupt", "b"),
        ("a", "small", offsets[1], 4, "surplus", None),
        ("b", *entries[200], "outvoted", "a"),
        ("b", *entries[300], "missing", "a"),
        ("b", "stray", 0, 5, "surplus", None),
        ("c", *entries[298], "truncated", "a"),
        ("c", *entries[299], "missing", "a"),
    ]
    two_replicas = {name: replicas[name] for name in "ab"}
    tied_df = audit_replicas(index_df, two_replicas).where(f"offset = {offsets[200]}")
    assert collect_sorted_rows(tied_df) == [
        (name, *entries[200], "disputed", None) for name in "ab"
    ]


def test_merkle_diff_skips_subtrees_with_equal_digests(spark, tmp_path):
    files = {"x": b"ab", "y": b"cd"}
    replicas = write_replicas(tmp_path, {"a": files, "b": files | {"y": b"cD"}})
    index_df = create_local_dataframe(
        spark, [(name, offset, 1) for name in "xy" for offset in (0, 1)], INDEX_SCHEMA
    )
    *upper_levels, leaves_df = build_merkle_trees(index_df, replicas)
    # Drop replica b's leaves for file x, so traversing that subtree would report extra mismatches.
    pruned_df = leaves_df.where("file = 'y' OR replica = 'a'")
    mismatched_df = find_mismatched_leaves([*upper_levels, pruned_df], 2).select(
        "replica", "file", "offset"
    )
    assert collect_sorted_rows(mismatched_df) == [("a", "y", 1), ("b", "y", 1)]


def test_empty_archives_pass_audit_and_single_replica_raises(spark, tmp_path):
    replicas = {name: str(tmp_path / name) for name in "ab"}
    index_df, _ = (
        warc.write_warc(make_pages_df(spark, []), replica_dir, DATE)
        for replica_dir in replicas.values()
    )
    assert index_df.count() == audit_replicas(index_df, replicas).count() == 0
    with pytest.raises(ValueError):
        audit_replicas(index_df, {"a": replicas["a"]})
