"""Serialize WARC records (ISO 28500) and recover the valid records from a possibly corrupt file."""

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

from flowwarden.llm.kernels.gzip_members import GzipMember

READ_BYTES = 2**14
MAX_HEADER_BYTES = 2**24

# Spark cannot hold a 2 GB value, so a record whose Content-Length exceeds this limit is reported as a gap.
MOST_RECORD_BYTES = 2**30

BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_MARKER_BYTES = len(_VERSION_LINES[0])
_START_PATTERN = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}


class Record(NamedTuple):
    """A validated record and its byte range in the file. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A skipped byte range and the first validation error found in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC field value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(field_value: str, algorithm: str) -> bytes | None:
    """Decode a base32 or hex digest field. Return None if it is malformed or uses a different algorithm."""
    name, _, value = field_value.partition(":")
    if name.lower() != algorithm:
        return None
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return bytes.fromhex(value)
        return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
    except ValueError:
        return None


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields set to None and adding the block's length and digest."""
    computed_fields = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}"
        for name, value in (fields | computed_fields).items()
        if value is not None
    )
    return b"".join([_VERSION_LINES[-1], lines.encode(), BLANK_LINE, block, BLANK_LINE])


def recover_records(
    file: BinaryIO, start: int = 0, stop: int | None = None, *, inflated: bool = False
) -> Iterator[Record | Gap]:
    """Yield the valid records that start in `[start, stop)` and the gaps between them, covering every byte.

    The file may mix uncompressed records and gzip members. After a validation failure, reading resumes
    at the next gzip magic number or version line. The search starts at the second byte of the failed
    entry, so an incorrect length cannot cause later records to be skipped. All entries within a gzip
    member are reported with that member's byte range.
    """
    size = file.seek(0, io.SEEK_END)
    position = start
    gap = None
    stop = size if stop is None else min(stop, size)
    while position < stop:
        try:
            is_member = (
                not inflated
                and _read_at(file, position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            )
            entries = (
                _read_member(file, position, size)
                if is_member
                else [_read_record(file, position, size)]
            )
        except _CorruptRecordError as error:
            next_start = _find_next_start(file, position + 1, stop)
            gap = (
                gap._replace(end=next_start)
                if gap
                else Gap(position, next_start, str(error))
            )
            position = next_start
            continue
        if gap:
            yield gap
        for entry in entries:
            yield entry
            position, gap = entry.end, None
    if gap:
        yield gap


def find_split_offset(file: BinaryIO, start: int, stop: int) -> int | None:
    """Return the offset of the first record after all entries that start in this range, or the file size.

    Return None if no valid record starts in the range, since an earlier range then finds the same split.
    """
    size, last_end, has_record = file.seek(0, io.SEEK_END), start, False
    for entry in recover_records(file, start, stop):
        last_end, has_record = entry.end, has_record or isinstance(entry, Record)
    if last_end == stop < size and not has_record:
        return None
    return next(
        (
            entry.start
            for entry in recover_records(file, last_end)
            if isinstance(entry, Record)
        ),
        size,
    )


def _read_at(file: BinaryIO, position: int, count: int) -> bytes:
    file.seek(position)
    return file.read(count)


def _find_next_start(file: BinaryIO, position: int, stop: int) -> int:
    for offset in range(position, stop, READ_BYTES):
        if match := _START_PATTERN.search(
            _read_at(file, offset, READ_BYTES + _MARKER_BYTES)
        ):
            return min(offset + match.start(), stop)
    return stop


def _read_member(file: BinaryIO, start: int, size: int) -> Iterable[Record | Gap]:
    """Read the entries in a gzip member. If it is corrupt, return its verified prefix followed by a gap."""
    member = GzipMember(file, start)
    content, valid_length, end, trailing_gaps = (
        member.content(),
        member.size,
        member.end,
        [],
    )
    if member.damage:
        if not (valid_length := _verified_prefix_length(content)):
            raise _CorruptRecordError(member.damage)
        end = member.end_of(valid_length)
        trailing_gaps = [Gap(end, _find_next_start(file, end, size), member.damage)]
    if not valid_length:
        return [Gap(start, end, "gzip member is empty")]
    return chain(
        (
            entry._replace(start=start, end=end)
            for entry in recover_records(content, 0, valid_length, inflated=True)
        ),
        trailing_gaps,
    )


def _verified_prefix_length(content: BinaryIO) -> int:
    """Return the end offset of the last digest-verified record that is followed by another record.

    The block digest substitutes for the corrupt gzip member's own integrity check.
    """
    records = (
        entry
        for entry in recover_records(content, inflated=True)
        if isinstance(entry, Record)
    )
    ends = (record.end for record in records if _digest_algorithm(record.fields))
    return max(
        (
            end
            for end in ends
            if _read_at(content, end, _MARKER_BYTES) in _VERSION_LINES
        ),
        default=0,
    )


def _digest_algorithm(fields: dict[str, str]) -> str | None:
    """Return the block digest algorithm, or None if it is missing or unsupported."""
    name = fields.get("warc-block-digest", "").partition(":")[0].lower()
    return name if name in ("sha1", "sha256") else None


def _read_record(file: BinaryIO, start: int, size: int) -> Record:
    fields, block_start = _read_header(file, start)
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("length is not a number")
    length = int(fields["content-length"])
    end = block_start + length + len(BLANK_LINE)
    if end > size:
        raise _CorruptRecordError("record is cut off")
    if _read_at(file, block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("record does not end at its length")
    if length > MOST_RECORD_BYTES:
        raise _CorruptRecordError("record is too large")
    block = _read_at(file, block_start, length)
    algorithm = _digest_algorithm(fields)
    if (
        algorithm
        and parse_digest(fields["warc-block-digest"], algorithm)
        != hashlib.new(algorithm, block).digest()
    ):
        raise _CorruptRecordError("block digest differs")
    return Record(start, end, fields, block)


def _read_header(file: BinaryIO, start: int) -> tuple[dict[str, str], int]:
    """Parse the record header at `start` and return its fields and the offset of the content block."""
    if _read_at(file, start, _MARKER_BYTES) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    fields = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        if not line.endswith(b"\r\n"):
            raise _CorruptRecordError("header is cut off")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A duplicate required field indicates a truncated header that ran into the next one.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptRecordError("header is malformed")
        if name in _REQUIRED_FIELDS and line.endswith(_VERSION_LINES):
            raise _CorruptRecordError("header is cut off")
        fields[name] = value.strip()
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptRecordError("header lacks a required field")
    return fields, file.tell()
