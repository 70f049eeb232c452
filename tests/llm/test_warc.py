"""Test WARC I/O and fixity audits using synthetic pages and deliberately corrupted replicas."""

import gzip

import pytest
from pyspark.sql import functions as F

from chargetally.llm.fixity import (
    audit_replicas,
    build_merkle_trees,
    find_mismatched_leaves,
)
from chargetally.llm.warc import (
    pack_archives,
    read_pages,
    read_replicas,
    iter_records,
    write_archives,
)
from tests.builders import to_multiset
from tests.llm.builders import LONG_TEXT, generate_text, with_conflicting_columns

DATE = "2024-01-01T00:00:00Z"
PAGES = [(n, f"https://example.org/{n}", generate_text(n, 900)) for n in range(60)]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    ).coalesce(1)


def make_replicas_df(spark, rows):
    files_df = spark.createDataFrame(
        rows, "replica string, archive string, content binary"
    )
    return with_conflicting_columns(files_df.selectExpr("*", "bigint(NULL) AS offset"))


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0x10]) + content[offset + 1 :]


@pytest.fixture(scope="module")
def archive(spark):
    return bytes(pack_archives(make_pages_df(spark, PAGES), DATE).first().content)


@pytest.fixture(scope="module")
def offsets(archive):
    return [record.offset for record in iter_records(archive)]


def test_edge_case_pages_round_trip_through_archives(spark, tmp_path):
    rows = [
        (1, "http://a.test/é x\r\n", "WARC/1.1\r\n\r\n\x1f"),
        (2, None, None),
        (None, "u", LONG_TEXT),
        *PAGES[:1] * 2,
    ]

    write_archives(
        pack_archives(make_pages_df(spark, rows), DATE, archive_bytes=500),
        str(tmp_path),
    )

    pages_df = read_pages(read_replicas(spark, {"only": str(tmp_path)})).select(
        "page_id", "url", "html"
    )
    assert to_multiset(pages_df) == to_multiset(
        [
            (1, "http://a.test/%C3%A9%20x%0D%0A", rows[0][2]),
            (2, "about:blank", ""),
            *rows[2:],
        ]
    )
    files = [gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()]
    assert len(files) > 1 and all(
        file.startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n") for file in files
    )
    assert pack_archives(make_pages_df(spark, []), DATE).isEmpty()


def test_single_byte_corruption_does_not_affect_other_records(archive, offsets):
    content = archive[: offsets[3]]

    for offset in range(offsets[1], offsets[2]):
        first, corrupted, last = iter_records(flip_bit(content, offset))
        assert (
            first.intact
            and last.intact
            and (corrupted.offset, last.offset) == (offsets[1], offsets[2])
        )


def test_merkle_root_of_corrupted_file_is_independent_of_split_size(
    spark, archive, offsets, tmp_path
):
    replica_dir = tmp_path / "copy [1]"
    replica_dir.mkdir()
    (replica_dir / "x.warc.gz").write_bytes(
        b"junk" + archive[: offsets[9] + 50] + bytes(70_000) + archive[offsets[20] : -9]
    )
    (replica_dir / "empty.warc.gz").touch()
    unsplit_df, split_df = (
        read_replicas(spark, {name: str(replica_dir)}, split_bytes)
        for name, split_bytes in (("a", 1 << 30), ("b", 3000))
    )

    roots_df, *_ = build_merkle_trees(unsplit_df.union(split_df))

    assert unsplit_df.count() == 1 and split_df.count() > 30
    assert list(to_multiset(roots_df.select("digest")).values()) == [2]


def test_single_byte_corruption_in_uncompressed_archive_does_not_affect_other_records(
    archive, offsets
):
    content = gzip.decompress(archive[: offsets[3]])
    _, middle_offset, last_offset = (
        record.offset for record in iter_records(content, "x.warc")
    )

    for offset in [
        *range(middle_offset, middle_offset + 600),
        *range(last_offset - 10, last_offset),
    ]:
        first, corrupted, last = iter_records(flip_bit(content, offset), "x.warc")
        assert (
            first.intact
            and last.intact
            and (corrupted.offset, last.offset) == (middle_offset, last_offset)
        )


def test_audit_includes_uncompressed_archives_and_subdirectories(
    spark, archive, offsets, tmp_path
):
    uncompressed = gzip.decompress(archive)
    record_offset = len(gzip.decompress(archive[: offsets[30]]))
    intact_files = {
        "2023/x.warc.gz": archive,
        "2024/x.warc.gz": archive,
        "day=1/in é/x.warc": uncompressed,
    }
    corrupted_files = {
        "2024/x.warc.gz": flip_bit(archive, offsets[4] + 99),
        "day=1/in é/x.warc": flip_bit(uncompressed, record_offset + 999),
    }
    replica_dirs = {"a": tmp_path / "a", "b": tmp_path / "deeper" / "copy [1]"}
    for replica, files in {
        "a": intact_files,
        "b": intact_files | corrupted_files,
    }.items():
        for name, content in files.items():
            (replica_dirs[replica] / name).parent.mkdir(parents=True)
            (replica_dirs[replica] / name).write_bytes(content)

    archives_df = read_replicas(
        spark,
        {name: f"{replica_dir}/" for name, replica_dir in replica_dirs.items()},
        split_bytes=50_000,
    )

    assert to_multiset(
        audit_replicas(archives_df, ["a", "b"]).select(
            "replica", "archive", "offset", "problem", "page_id"
        )
    ) == to_multiset(
        [
            ("b", "2024/x.warc.gz", offsets[4], "corrupt", 4),
            ("b", "day=1/in é/x.warc", record_offset, "corrupt", 30),
        ]
    )


def test_audit_locates_every_corruption_type(spark, archive, offsets):
    variants = {
        "sound": archive,
        "flipped": flip_bit(flip_bit(archive, offsets[5] + 100), offsets[50]),
        "redated": flip_bit(archive, offsets[7] + 4),
        "cut": archive[: offsets[58] + 10],
        "shifted": archive[: offsets[57]] + archive[offsets[58] :],
        "longer": archive
        + gzip.compress(b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"),
    }
    rows = [
        (replica, name, variant if replica == "c" else archive)
        for name, variant in variants.items()
        for replica in "abc"
    ]
    rows += [(replica, "lost", archive[: offsets[1]]) for replica in "ab"]

    findings_df = audit_replicas(make_replicas_df(spark, rows), ["a", "b", "c"])

    assert to_multiset(
        findings_df.selectExpr(
            "replica", "archive", "offset", "problem", "page_id", "size(restore_from)"
        )
    ) == to_multiset(
        ("c", *finding)
        for finding in [
            ("flipped", offsets[5], "corrupt", 5, 2),
            ("flipped", offsets[50], "corrupt", 50, 2),
            ("redated", offsets[7], "altered", 7, 2),
            ("cut", offsets[58], "corrupt", 58, 2),
            ("cut", offsets[59], "missing", 59, 2),
            ("shifted", offsets[57], "missing", 57, 2),
            ("shifted", offsets[57], "moved", 58, 0),
            ("shifted", offsets[57] + offsets[59] - offsets[58], "moved", 59, 0),
            ("longer", len(archive), "extra", None, 0),
            ("lost", 0, "missing", 0, 2),
        ]
    )


def test_two_replica_audit_prefers_intact_record_and_marks_intact_conflicts_disputed(
    spark, archive, offsets
):
    rows = [
        ("a", "x", flip_bit(archive, offsets[1] + 50)),
        ("b", "x", flip_bit(archive, offsets[2] + 4)),
    ]

    findings_df = audit_replicas(make_replicas_df(spark, rows), ["a", "b"])

    assert to_multiset(
        findings_df.selectExpr("replica", "page_id", "problem", "string(restore_from)")
    ) == to_multiset(
        [
            ("a", 1, "corrupt", "[b]"),
            ("a", 2, "disputed", "[]"),
            ("b", 2, "disputed", "[]"),
        ]
    )


def test_audit_short_circuits_on_matching_roots_despite_edge_case_rows(spark, archive):
    rows = [
        ("a", None, archive),
        ("a", None, archive),
        ("b", None, archive),
        ("b", "y", None),
        (None, "z", b"other"),
    ]

    roots_df, *lower_levels = build_merkle_trees(make_replicas_df(spark, rows))

    unreadable_levels = [
        level_df.withColumn("digest", F.raise_error("read").cast("string"))
        for level_df in lower_levels
    ]
    assert find_mismatched_leaves([roots_df, *unreadable_levels], ["a", "b"]).isEmpty()
    assert audit_replicas(make_replicas_df(spark, []), ["a", "b"]).isEmpty()
