"""Tests for WARC reading, writing and recovery. All pages and archive corruption are synthetic."""

import gzip
import hashlib
import io
import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from flowwarden.llm import queries
from flowwarden.llm.kernels import gzip_members, warc_records
from flowwarden.llm.kernels.warc_records import (
    Gap,
    Record,
    find_split_offset,
    format_record,
    recover_records,
)
from flowwarden.llm.warc import read_archives, recover_archives, write_archives
from tests.checks import assert_same_rows, rows
from tests.llm.corpora import make_df, random_text, run_reference_sql

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [
    b"first",
    b"",
    b"holds WARC/1.1\r\nand \x1f\x8b\x08 as text",
    random.Random(20).randbytes(40_000),
    b"last",
]


def record(block):
    return format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:test>", "WARC-Date": "2025"},
        block,
    )


def read_records_and_gaps(data):
    entries = list(recover_records(io.BytesIO(data)))
    ranges = [
        span
        for span, _ in itertools.groupby((entry.start, entry.end) for entry in entries)
    ]
    assert [0, *(end for _, end in ranges)] == [
        *(start for start, _ in ranges),
        len(data),
    ], "every byte is covered"
    return [e.block for e in entries if isinstance(e, Record)], [
        e for e in entries if isinstance(e, Gap)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.booleans(), min_size=5, max_size=5),
    st.integers(0, 4),
    st.floats(0, 1),
    st.binary(max_size=20),
)
def test_truncated_record_does_not_affect_other_records(
    gzip_flags, corrupt_index, keep_fraction, junk
):
    parts = [
        gzip.compress(record(block)) if use_gzip else record(block)
        for block, use_gzip in zip(BLOCKS, gzip_flags)
    ]
    parts[corrupt_index] = (
        parts[corrupt_index][
            : int(keep_fraction * min(400, len(parts[corrupt_index]) - 9))
        ]
        + junk
    )
    blocks, gaps = read_records_and_gaps(b"".join(parts))
    start = sum(map(len, parts[:corrupt_index]))
    assert blocks == BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :]
    assert [gap[:2] for gap in gaps] == [
        (start, start + len(parts[corrupt_index]))
    ] * bool(parts[corrupt_index])


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"\0" * 50_000, "no version line"),
        (record(b"text").replace(b"text", b"test"), "block digest differs"),
        (
            record(b"text").replace(b"Length: 4", b"Length: 90"),
            "record does not end at its length",
        ),
        (record(b"text").replace(b"Length: 4", b"Length: 9000"), "record is cut off"),
        (
            record(b"text").replace(b"Length: 4", b"Length: -4"),
            "length is not a number",
        ),
        (
            record(b"text").replace(b"WARC-Date", b"Date"),
            "header lacks a required field",
        ),
        (record(b"text").replace(b"Date:", b"Date"), "header is malformed"),
        (gzip.compress(record(b"text"))[:-8] + bytes(8), "gzip member is corrupt"),
        (gzip.compress(bytes(2**21)), "no version line"),
        (gzip.compress(record(bytes(2**21))), "record is too large"),
        (gzip.compress(b""), "gzip member is empty"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_reports_reason_and_byte_range(monkeypatch, damaged, reason):
    monkeypatch.setattr(warc_records, "MOST_RECORD_BYTES", 2**20)
    start = len(record(b"before"))
    actual = read_records_and_gaps(record(b"before") + damaged + record(b"after"))
    assert actual == ([b"before", b"after"], [Gap(start, start + len(damaged), reason)])


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("block_bytes", [700, 2**24])
def test_reads_large_gzip_member_fully_or_up_to_corruption(
    monkeypatch, level, block_bytes
):
    monkeypatch.setattr(warc_records, "MOST_RECORD_BYTES", 5_000)
    monkeypatch.setattr(gzip_members, "BLOCK_BYTES", block_bytes)
    texts = [random_text(random.Random(seed), 100).encode() for seed in range(300)]
    member = gzip.compress(b"".join(map(record, texts)), level)
    assert read_records_and_gaps(member + record(b"after")) == ([*texts, b"after"], [])

    blocks, gaps = read_records_and_gaps(member[: len(member) // 2])
    assert blocks == texts[: len(blocks)] and len(blocks) > 140
    assert gaps[0].reason == "gzip member is cut off"

    blocks, gaps = read_records_and_gaps(
        member[: len(member) // 2] + b"\xff" * 70_000 + gzip.compress(record(b"after"))
    )
    assert blocks == [*texts[: len(blocks) - 1], b"after"] and len(blocks) > 120
    assert gaps[0].reason.startswith("gzip member is")


def mixed_archive():
    """Return archive chunks: plain and gzipped records, a nested archive, corrupt data and multi-record members."""
    uncompressed = list(map(record, BLOCKS[:3]))
    compressed = [gzip.compress(record(block), mtime=0) for block in BLOCKS[:3]]
    multi_record = gzip.compress(b"".join(uncompressed * 3), 0, mtime=0)
    nested = record(b"".join(uncompressed + compressed))
    return [
        *uncompressed,
        *compressed,
        nested,
        bytes(900),
        uncompressed[0][:60],
        compressed[2][:50],
        multi_record,
        multi_record[:1000],
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(mixed_archive()), min_size=1, max_size=12),
    st.integers(20, 2_000),
)
def test_reading_splits_matches_reading_whole_file(chunks, split_bytes):
    file = io.BytesIO(data := b"".join(chunks))
    offsets = (
        find_split_offset(file, start, start + split_bytes) or 0
        for start in range(0, len(data), split_bytes)
    )
    splits = itertools.pairwise(itertools.accumulate(offsets, max, initial=0))
    assert [
        entry for split in splits for entry in recover_records(file, *split)
    ] == list(recover_records(file))


def test_large_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "large.warc").write_bytes(b"".join(mixed_archive() * 2))
    (tmp_path / "small.warc").write_bytes(record(b"alone"))
    split_rows = rows(
        read_archives(spark, str(tmp_path), task_bytes=1_000).withColumn(
            "task", spark_partition_id()
        )
    )
    assert len({row.pop("task") for row in split_rows}) > 4
    assert sorted(map(str, split_rows)) == sorted(
        map(str, rows(read_archives(spark, str(tmp_path))))
    )


def test_reads_format_variants_from_other_writers():
    digest = hashlib.sha256(b"hi").hexdigest().encode()
    folded_header_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test>\r\nWARC-Date: 2025\r\n"
        b"WARC-Block-Digest: SHA256:%b\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n" % digest
    )
    assert read_records_and_gaps(
        gzip.compress(folded_header_record + record(b"same member"))
    ) == ([b"hi", b"same member"], [])


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_payload_deduplication(
    spark, tmp_path, as_if_huge, compress
):
    duplicate_html = "é" * 500
    small_html = "x" * 999
    long_html = random_text(random.Random(21), 200_000)
    pages = [
        (i, "http://site.test/a b\r\nForged: field", duplicate_html) for i in range(20)
    ] + [(None, None, duplicate_html)]
    pages += [
        (20, "", small_html),
        (21, "", small_html),
        (22, None, None),
        (23, None, ""),
        (24, "u", long_html),
        pages[19],
    ]
    archive_dir = str(tmp_path / "the archives")
    conflicting_columns_df = make_df(spark, pages, PAGES_SCHEMA).withColumns(
        {"content": lit(1), "original": lit(1)}
    )
    assert write_archives(
        conflicting_columns_df, archive_dir, compress=compress
    ).groupBy().sum("records").first()[0] == len(pages)

    entries = rows(read_archives(spark, archive_dir))
    payloads_by_id = {
        row["record_id"]: row["payload"]
        for row in entries
        if row["record_type"] == "response"
    }
    restored = [
        payloads_by_id[dict(row["fields"]).get("warc-refers-to", row["record_id"])]
        for row in entries
    ]
    assert sorted(restored) == sorted((html or "").encode() for _, _, html in pages)
    for row, payload in zip(entries, restored):
        fields = dict(row["fields"])
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        is_duplicate = (
            payload == duplicate_html.encode() and fields.get("page-id") != "19"
        )
        expected = ("revisit", "19") if is_duplicate else ("response", None)
        assert (row["record_type"], fields.get("refers-to-page-id")) == expected
        assert "forged" not in fields
    with pytest.raises(FileExistsError):
        write_archives(conflicting_columns_df, archive_dir)


def test_recovers_valid_records_and_quarantines_gaps(spark, tmp_path):
    (tmp_path / "in").mkdir()
    members = [gzip.compress(record(block)) for block in BLOCKS]
    (tmp_path / "in" / "cut.warc.gz").write_bytes(
        members[0] + members[3][:100] + members[4]
    )
    (tmp_path / "in" / "empty.warc").touch()
    records, gaps = recover_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(row["payload"] for row in rows(records)) == [b"first", b"last"]
    assert [(gap["start_byte"], gap["end_byte"]) for gap in rows(gaps)] == [
        (len(members[0]), len(members[0]) + 100)
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        rows(write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none")))
        == []
    )
    assert rows(read_archives(spark, str(tmp_path / "none"))) == []


def test_archived_pages_matches_reference_sql(spark, traffic):
    assert_same_rows(
        rows(queries.archived_pages(spark, traffic)),
        run_reference_sql("archived_pages", traffic),
    )
