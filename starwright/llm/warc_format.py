"""Encode and parse WARC records (ISO 28500), recovering valid records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_FIRST_READ, _LARGEST_READ = 2**12, 2**20
_SMALL_CHUNK_BYTES = 64

# Called as read(offset, size); returns up to size bytes of a file, starting at offset.
Reader = Callable[[int, int], bytes]


class Record(NamedTuple):
    """A validated record. ``offset`` and ``length`` refer to the enclosing gzip member or gap, if any."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range that is not a valid record or gzip member. ``reason`` is its first validation failure."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """No valid record or gzip member starts at this offset. ``rescued`` holds any records recovered from the member."""

    def __init__(self, reason: str, recovered: Sequence[tuple[dict, bytes]] = ()):
        super().__init__(reason)
        self.rescued = recovered


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record, omitting null headers and adding the content length and block digest."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            _VERSION_LINES[-1],
            f"{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            _BLANK_LINE,
        ]
    )


def make_bytes_reader(content: bytes) -> Reader:
    """Return a ``Reader`` over in-memory bytes."""
    return lambda offset, size: content[offset : offset + size]


def recover_records(
    read: Reader, size: int, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield every valid record, plain or gzipped, and the gaps between them, in file order.

    A record is valid if its gzip checksum, headers, length and digests all pass validation. After a failure,
    parsing scans from the next byte for a gzip magic number or WARC version line instead of trusting the corrupt
    record's declared length. A record or member larger than ``max_record_bytes`` is reported as a gap.

    A corrupt multi-record member, such as a file gzipped as a whole, yields a gap followed by the records
    recovered from it. If the member's checksum is wrong or truncated, only records with their own block digest
    are recovered, and the integrity of their headers cannot be verified.
    """
    position = 0
    while position < size:
        try:
            records, end = _read_records_at(read, position, size, max_record_bytes)
        except _CorruptRecordError as exc:
            records, end = exc.rescued, _find_gap_end(
                read, position, size, max_record_bytes, exc.rescued
            )
            yield Gap(position, end - position, str(exc))
        yield from (
            Record(position, end - position, headers, payload)
            for headers, payload in records
        )
        position = end


def _find_gap_end(
    read: Reader,
    position: int,
    size: int,
    limit: int,
    recovered: Sequence[tuple[dict, bytes]],
) -> int:
    """Return the offset of the next new record. ``recovered`` records can reappear if gzip stored them uncompressed."""
    recovered_ids = {headers["warc-record-id"] for headers, _ in recovered}
    while (position := _find_next_record_start(read, position + 1, size)) < size:
        try:
            records, _ = _read_records_at(read, position, size, limit)
        except _CorruptRecordError as exc:
            records = exc.rescued
        if records and (
            _is_gzip_member(read, position)
            or records[0][0]["warc-record-id"] not in recovered_ids
        ):
            break
    return position


def _is_gzip_member(read: Reader, position: int) -> bool:
    return read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC


def _read_records_at(
    read: Reader, position: int, size: int, limit: int
) -> tuple[list[tuple[dict, bytes]], int]:
    if not _is_gzip_member(read, position):
        record, end = _parse_record(read, position, size, limit)
        return [record], end
    content, end, member_error = _inflate(read, position, limit)
    records, record_error = _parse_member_records(content, limit)
    if member_error:
        # If the member has only one record, assume that record is the corrupt one.
        verified_records = [
            record for record in records if "warc-block-digest" in record[0]
        ]
        raise _CorruptRecordError(
            member_error, verified_records if len(verified_records) > 1 else ()
        )
    if record_error:
        raise _CorruptRecordError(record_error, records)
    return records, end


def _parse_member_records(
    content: bytes, limit: int
) -> tuple[list[tuple[dict, bytes]], str | None]:
    """Return the valid records in a decompressed gzip member and the first validation error, if any."""
    read = make_bytes_reader(content)
    records = []
    position = 0
    error = None
    while position < len(content):
        try:
            record, position = _parse_record(read, position, len(content), limit)
            records.append(record)
        except _CorruptRecordError as exc:
            error, position = error or str(exc), _find_next_record_start(
                read, position + 1, len(content)
            )
    return records, error


def _inflate(
    read: Reader, start: int, limit: int, chunk_size: int = _LARGEST_READ
) -> tuple[bytes, int, str | None]:
    """Decompress as much of a gzip member as possible. Return the content, end offset and error, if any."""
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    parts = []
    end = start
    remaining = limit
    for chunk in _iter_chunks(read, start, chunk_size):
        try:
            parts.append(decompressor.decompress(chunk, remaining + 1))
        except zlib.error:
            # A failed call returns no output, so retry with smaller chunks to recover more data before the corruption.
            if chunk_size > _SMALL_CHUNK_BYTES:
                parts.clear()
                return _inflate(read, start, limit, _SMALL_CHUNK_BYTES)
            return b"".join(parts), end, "corrupt member"
        end = end + len(chunk)
        remaining = remaining - len(parts[-1])
        if remaining < 0:
            raise _CorruptRecordError("oversized member")
        if decompressor.eof:
            return b"".join(parts), end - len(decompressor.unused_data), None
    return b"".join(parts), end, "truncated member"


def _iter_chunks(read: Reader, position: int, chunk_size: int) -> Iterator[bytes]:
    read_size = _FIRST_READ
    while data := read(position, read_size):
        yield from (
            data[start : start + chunk_size]
            for start in range(0, len(data), chunk_size)
        )
        position = position + len(data)
        read_size = min(2 * read_size, _LARGEST_READ)


def _parse_record(
    read: Reader, position: int, size: int, limit: int
) -> tuple[tuple[dict, bytes], int]:
    head = read(position, _FIRST_READ)
    if not head.startswith(_VERSION_LINES):
        raise _CorruptRecordError("no version line")
    head, is_complete, _ = (
        head if _BLANK_LINE in head else read(position, _LARGEST_READ)
    ).partition(_BLANK_LINE)
    if not is_complete:
        raise _CorruptRecordError("truncated headers")
    headers = _parse_headers(head)
    start = position + len(head) + len(_BLANK_LINE)
    length = int(headers["content-length"])
    if start + length + len(_BLANK_LINE) > size:
        raise _CorruptRecordError("truncated block")
    if length > limit:
        raise _CorruptRecordError("oversized block")
    if read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    return (
        headers,
        _extract_verified_payload(headers, read(start, length)),
    ), start + length + len(_BLANK_LINE)


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse and validate the header fields, lowercasing names and unfolding continuation lines."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace"))
    fields = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    names = [name.lower() for name, _, _ in fields]
    headers = dict(zip(names, (value.strip() for _, _, value in fields), strict=True))
    # A required field appears twice when a record is truncated mid-header and followed by another record.
    is_valid = all(colon for _, colon, _ in fields) and all(
        names.count(name) == 1 for name in _REQUIRED_FIELDS
    )
    if not is_valid or not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("malformed headers")
    return headers


def _extract_verified_payload(headers: dict[str, str], block: bytes) -> bytes:
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in headers:
        _verify_digest(headers["warc-block-digest"], block, "wrong block digest")
    elif headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _verify_digest(
            headers.get("warc-payload-digest", ""), payload, "wrong payload digest"
        )
    return payload


def _verify_digest(expected_digest: str, content: bytes, reason: str) -> None:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise _CorruptRecordError(reason)


def _find_next_record_start(read: Reader, position: int, size: int) -> int:
    read_size = _FIRST_READ
    while position < size:
        if match := _RECORD_START.search(
            read(position, read_size + len(_VERSION_LINES[0]))
        ):
            return position + match.start()
        position = position + read_size
        read_size = min(2 * read_size, _LARGEST_READ)
    return size
