"""WARC I/O: a writer that deduplicates payloads, and a reader that recovers records from corrupt files.

Tasks stream their files through PyArrow's file systems (local, HDFS, S3, GCS), one record at a time.
"""

import gzip
import hashlib
import io
import itertools
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    nullif,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from flowwarden.llm.batches import SLICE_BYTES, arrow_schema, map_batches, sanitize_text
from flowwarden.llm.joins import join_skewed_groups
from flowwarden.llm.kernels.warc_records import (
    BLANK_LINE,
    Gap,
    Record,
    find_split_offset,
    parse_digest,
    format_record,
    format_digest,
    recover_records,
)
from flowwarden.session import materialize
from flowwarden.sources import files

ENTRY_FIELDS = """
    file string, start_byte bigint, end_byte bigint, damage string,
    record_type string, record_id string, url string, fields map<string, string>,
    payload binary, payload_bytes bigint, payload_digest string"""

# The profile that the WARC 1.1 standard defines for revisits of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_HTTP_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE | re.MULTILINE
)
_BUFFER_BYTES = 2**20
_ROW_BYTES = 1024

# A typical 1 GB archive is read in a single pass by one task. Only files above this size are split.
TASK_BYTES = 2**31


def write_archives(
    pages: DataFrame,
    folder: str,
    min_dedup_bytes: int = 1000,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) to a new folder; return `records` counts by `file`.

    Identical payloads of at least `min_dedup_bytes` are deduplicated: the page with the largest id is
    written as a response record and the others as revisit records. Ids are stored in the `Page-ID` and
    `Refers-To-Page-ID` fields. Null html becomes an empty payload, a null url becomes `about:blank`,
    and a null id sorts lowest. Duplicate rows are each written, with the same record type.

    Each task writes one temporary file and renames it on completion, so task retries neither lose nor
    duplicate records. Pages are never truncated. Other columns are ignored, and empty input produces
    an empty folder.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)

    payloads = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("html"),
    )
    hashed = payloads.withColumn("content", unhex(sha2("html", 256)))
    meets_min_size = F.length("html") >= min_dedup_bytes
    duplicate_groups = materialize(
        hashed.groupBy("content")
        .agg(
            count("*").alias("members"),
            F.max(when(meets_min_size, col("page_id"))).alias("original"),
        )
        .filter(col("members") > 1)
    )
    records = join_skewed_groups(
        hashed, duplicate_groups, "content", struct("page_id", "url")
    ).select("page_id", "url", "html", nullif("original", "page_id").alias("refers_to"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, files.full_uri(spark, folder), compress, date
    )
    return materialize(
        map_batches(records, write_partition, "file string, records bigint")
    )


def read_archives(
    spark: SparkSession, path: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Read all recoverable records and gaps (corrupt byte ranges) at `path`, with the ENTRY_FIELDS schema.

    A gap row has only its file, byte offsets and the reason in `damage`. `payload` is the record block
    without its HTTP headers, and `payload_bytes` and `payload_digest` (hex SHA-1) are computed from it.
    Revisit records store no payload, so they report the values declared in their headers, or null.
    Empty files and folders produce no rows.

    Files larger than `task_bytes` are split across tasks, which doesn't affect the result. A file compressed
    as a single gzip member is streamed by one task; if it is corrupt, the records up to that point are recovered.
    """
    binary_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    ranges = binary_files.selectExpr(
        "_metadata.file_path AS file", "0L AS start", "length AS stop"
    )
    splits = ranges.filter(col("stop") <= task_bytes)
    large_files = ranges.filter(col("stop") > task_bytes)
    if tasks := large_files.agg(F.sum(ceil(col("stop") / task_bytes))).first()[0]:
        splits = splits.union(
            _split_at_record_boundaries(large_files, task_bytes, tasks)
        )
    return map_batches(
        splits, partial(_read_splits, arrow_schema(ENTRY_FIELDS).names), ENTRY_FIELDS
    )


def recover_archives(
    spark: SparkSession, path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the archives once into a new Parquet folder, and return the recovered records and quarantined gaps."""
    entries = read_archives(spark, path).withColumn(
        "quarantined", col("damage").isNotNull()
    )
    entries.write.partitionBy("quarantined").parquet(output_path)
    stored = spark.read.schema(entries.schema).parquet(output_path)
    gaps = stored.filter("quarantined").select(
        "file", "start_byte", "end_byte", "damage"
    )
    return stored.filter(~col("quarantined")).drop("quarantined", "damage"), gaps


def _write_file(
    folder: str, compress: bool, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    task, record_count = TaskContext.get(), 0
    file_system, root = FileSystem.from_uri(folder)
    file_name = f"pages-{task.partitionId():06d}.warc{'.gz' if compress else ''}"
    temp_path = f"{root}/.{file_name}.{task.taskAttemptId()}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for page in itertools.chain([first_page], pages):
            record = _format_page_record(date, **page)
            file.write(
                gzip.compress(record, compresslevel=6, mtime=0) if compress else record
            )
            record_count += 1
    file_system.move(temp_path, f"{root}/{file_name}")
    yield [[f"{folder}/{file_name}"], [record_count]]


def _format_page_record(
    date: str, page_id: int | None, url: str, html: bytes, refers_to: int | None
) -> bytes:
    digest = format_digest(hashlib.sha1(html).digest())
    is_revisit = refers_to is not None

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {target_page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(refers_to) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields, _HTTP_HEAD.format(len(html)).encode() + (b"" if is_revisit else html)
    )


def _split_at_record_boundaries(
    large_files: DataFrame, task_bytes: int, tasks: int
) -> DataFrame:
    """Divide files into splits (`file`, `start`, `stop`) aligned to record boundaries.

    A byte range inside a record may mistake a nested archive's records for top-level ones. Its split
    offset is then lower than that of the range where the outer record starts, so it is discarded.
    """
    start = explode(sequence("start", col("stop") - 1, lit(task_bytes))).alias("start")
    ranges = (
        large_files.select("file", start)
        .withColumn("stop", col("start") + task_bytes)
        .repartition(tasks)
    )
    offsets = materialize(
        map_batches(
            ranges,
            _find_split_offsets,
            "file string, searched_from bigint, stop bigint",
        )
    )
    # This window processes only one row per byte range.
    preceding = (
        Window.partitionBy("file")
        .orderBy("searched_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = offsets.select(
        "file", zeroifnull(F.max("stop").over(preceding)).alias("start"), "stop"
    )
    return splits.filter("start < stop").repartition(tasks)


def _open_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, io.BufferedReader, int, int]]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        file_system, path = FileSystem.from_uri(split["file"])
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            yield split["file"], file, split["start"], split["stop"]


def _find_split_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for uri, file, start, stop in _open_splits(batches):
        yield [[uri], [start], [find_split_offset(file, start, stop)]]


def _read_splits(names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for uri, file, start, stop in _open_splits(batches):
        rows, buffered_bytes = [], 0
        for entry in recover_records(file, start, stop):
            content = (
                {"damage": entry.reason}
                if isinstance(entry, Gap)
                else _record_to_row(entry)
            )
            rows.append(
                {"file": uri, "start_byte": entry.start, "end_byte": entry.end}
                | content
            )
            buffered_bytes += _estimate_record_bytes(entry)
            if buffered_bytes >= SLICE_BYTES:
                yield [[row.get(name) for row in rows] for name in names]
                rows, buffered_bytes = [], 0
        yield [[row.get(name) for row in rows] for name in names]


def _estimate_record_bytes(entry: Record | Gap) -> int:
    if isinstance(entry, Gap):
        return _ROW_BYTES
    return _ROW_BYTES + len(entry.block) + sum(map(len, entry.fields.values()))


def _record_to_row(record: Record) -> dict:
    http_headers, payload = b"", record.block
    if record.fields.get("content-type", "").lower().startswith("application/http"):
        http_headers, _, payload = record.block.partition(
            BLANK_LINE if BLANK_LINE in record.block else b"\n\n"
        )
    if record.fields["warc-type"] == "revisit":
        length = (
            int(length_match[1])
            if (length_match := _HTTP_LENGTH.search(http_headers))
            else None
        )
        digest = parse_digest(record.fields.get("warc-payload-digest", ""), "sha1")
    else:
        length = len(payload)
        digest = hashlib.sha1(payload).digest()
    return {
        "record_type": record.fields["warc-type"],
        "record_id": record.fields["warc-record-id"],
        "url": record.fields.get("warc-target-uri"),
        "fields": list(record.fields.items()),
        "payload": payload,
        "payload_bytes": length,
        "payload_digest": digest.hex() if digest else None,
    }
