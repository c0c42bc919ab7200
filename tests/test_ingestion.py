"""Tests for ingesting CSV files from disk and for the resulting tables and reports. Capture data is synthetic."""

import bz2
import gzip
import logging
from collections import Counter
from pathlib import Path
from urllib.parse import unquote

import pytest

from flowwarden.plans import ingestion
from flowwarden.sources.captures import read_capture_lines
from flowwarden.sources.tables import SCHEMAS
from flowwarden.sources.workspace import Workspace
from tests.builders import HEADER
from tests.checks import (
    rows,
    run_reference_sql,
    read_stored_report,
    stored_rows,
    read_table_rows,
)


def line(value, label="BENIGN"):
    return [str(value)] * 19 + [label]


def text(*lines, end="\n"):
    return "".join(",".join(fields) + end for fields in lines).encode()


@pytest.fixture
def captures(tmp_path):
    input_dir = tmp_path / "captures"
    (input_dir / "nested").mkdir(parents=True)
    malformed = [[""], line("12 ms"), line(1)[1:], HEADER]
    (input_dir / "a.csv").write_bytes(
        b"\xef\xbb\xbf" + text(HEADER, line(1), *malformed, line("inf", ""), end="\r\n")
    )
    reversed_columns = (
        ["x", *fields[::-1]]
        for fields in (HEADER, line(1), line(3, "Flood"), line(3, "Scan"))
    )
    (input_dir / "nested" / "b.csv.gz").write_bytes(
        gzip.compress(text(*reversed_columns))
    )
    (input_dir / "c.csv").write_bytes(text([*HEADER[:-1], "label"], line(9)))
    (input_dir / "d.csv.uploading").write_bytes(text(HEADER, line(7)))
    return input_dir


def place(row):
    return Path(row["file_id"]).name, row["line_no"]


def test_ingests_capture_directory_with_per_file_validation(
    spark, captures, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        processed = rows(ingestion.ingest_flow_files(spark, captures, tmp_path))

    assert {place(row): (row["idle_mean"], row["label"]) for row in processed} == {
        ("a.csv", 2): (1.0, 0),
        ("a.csv", 7): (2.0, 1),
        ("b.csv.gz", 3): (3.0, 1),
    }
    assert {
        place(row): row["reason"] for row in stored_rows(tmp_path, "quarantined_lines")
    } == {
        ("a.csv", 3): "blank",
        ("a.csv", 4): "bad_number",
        ("a.csv", 5): "wrong_width",
        ("a.csv", 6): "bad_number",
        ("c.csv", 2): "rejected_file",
    }
    rejected, skipped = sorted(
        stored_rows(tmp_path, "rejected_files"), key=lambda row: row["file_id"]
    )
    assert (Path(rejected["file_id"]).name, rejected["missing_columns"]) == (
        "c.csv",
        ["Label"],
    )
    assert (Path(skipped["file_id"]).name, skipped["reason"]) == (
        "d.csv.uploading",
        "other_suffix",
    )
    assert "c.csv: it lacks Label" in caplog.text
    label_counts = {
        row["raw_label"]: row["flow_count"]
        for row in stored_rows(tmp_path, "raw_label_counts")
    }
    assert label_counts == {"BENIGN": 2, "Flood": 1, "Scan": 1}
    report = read_stored_report(tmp_path, "cleaning")
    assert (
        report["infinite_values"],
        report["missing_values"],
        report["duplicates_removed"],
    ) == (19, 19, 2)


def test_scans_single_file(spark, captures):
    assert sorted(
        map(place, rows(ingestion.scan_flow_csv(spark, captures / "a.csv")))
    ) == [("a.csv", 2), ("a.csv", 7)]


def test_explicit_file_path_allows_any_extension(spark, captures):
    assert ingestion.scan_flow_csv(spark, captures / "d.csv.uploading").count() == 1


def test_validation_reports_every_file_as_accepted_or_rejected(spark, tmp_path):
    content = text(HEADER, line(1))
    readable = {
        "a b.Csv": content,
        "c.CSV.gz": gzip.compress(content),
        "d.CSV.GZ": gzip.compress(content),
    }
    readable |= {
        "e.csv.bz2": bz2.compress(content),
        "f.csv.gzip": gzip.compress(content),
    }
    unreadable = {
        "empty.csv": b"",
        "empty.csv.gz": gzip.compress(b""),
        "notes 1.txt": content,
    }
    for name, data in (readable | unreadable).items():
        (tmp_path / name).write_bytes(data)

    report = rows(ingestion.validate_flow_files(spark, tmp_path))
    assert sorted(
        (unquote(Path(row["file_id"]).name), row["accepted"], row["data_lines"])
        for row in report
    ) == sorted(
        [(name, True, 1) for name in readable]
        + [(name, False, 0) for name in unreadable]
    )


def test_column_screening_reports_skipped_files(spark, captures, tmp_path):
    column_stats = rows(ingestion.screen_capture_columns(spark, captures, tmp_path))
    assert {
        row["column_name"]: row["file_count"] for row in column_stats
    } == dict.fromkeys(HEADER[:-1], 2) | {"x": 1}
    skipped_files = {
        Path(row["file_id"]).name for row in stored_rows(tmp_path, "unlabeled_files")
    }
    assert skipped_files == {"c.csv", "d.csv.uploading"}


def test_invalid_utf8_label_is_treated_as_malicious(spark, tmp_path):
    (tmp_path / "legacy.csv").write_bytes(
        text(HEADER, line(1, "Probe – Script")).decode().encode("cp1252")
    )
    assert [
        row["label"] for row in rows(ingestion.ingest_flow_files(spark, tmp_path))
    ] == [1]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("first.csv", "second.csv"):
        (tmp_path / name).write_text(
            "\n".join(str(line_no) for line_no in range(1, 3_001))
        )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "0")
    lines = rows(read_capture_lines(str(tmp_path), Workspace(small_split_session)))
    assert len(lines) == 6_000
    assert all(int(row["line"]) == row["line_no"] for row in lines)


def test_cap_applies_before_cleaning_and_rerun_overwrites_table(
    spark, small_traffic, tmp_path
):
    ingestion.ingest_flow_files(spark, small_traffic, tmp_path)
    capped = rows(ingestion.ingest_flow_files(spark, small_traffic, tmp_path, cap=10))
    assert read_stored_report(tmp_path, "cleaning")["rows_read"] == 20
    assert len(stored_rows(tmp_path, "processed_flows")) == len(capped) <= 20


def test_merge_preserves_existing_rows_and_is_idempotent(spark, awkward, tmp_path):
    def read_merged_rows():
        table = Workspace(spark, tmp_path).ledger(
            "merged_flows", SCHEMAS["labeled_flows"]
        )
        return rows(table.read().orderBy("sample_id"))

    existing_rows = sorted(
        read_table_rows(awkward, "labeled_flows"), key=lambda row: row["sample_id"]
    )
    actions = Counter(
        run_reference_sql("merge_new_flows", awkward)["merge_action"].to_pylist()
    )
    assert actions["skip"] and actions["insert"]

    ingestion.merge_new_flows(spark, awkward, tmp_path)
    merged_rows = read_merged_rows()
    assert merged_rows[: len(existing_rows)] == existing_rows
    assert (
        len({row["sample_id"] for row in merged_rows})
        == len(merged_rows)
        == len(existing_rows) + actions["insert"]
    )

    rerun_result = rows(ingestion.merge_new_flows(spark, awkward, tmp_path))
    assert {row["merge_action"] for row in rerun_result} == {"skip"}
    assert read_merged_rows() == merged_rows
