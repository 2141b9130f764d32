"""Write web pages to WARC archives and read them back, tolerating corrupt or truncated files."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.llm.frames import (
    broadcast_if_small,
    row_identity,
    with_group_aggregates,
)
from starwright.llm.warc_format import (
    GZIP_FORMAT,
    Gap,
    Record,
    encode_record,
    format_digest,
    make_bytes_reader,
    recover_records,
)
from starwright.llm.workers import SLICE_BYTES, ship_library, slice_batch
from starwright.operators.relational import union_by_name
from starwright.sources.files import Folder
from starwright.sources.scratch import materialize, scratch_scope

PAGE_ID_HEADER = "WARC-Page-ID"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# Profile URI that the WARC standard defines for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_ENTRY_SCHEMA = """path string, offset bigint, length bigint, record_type string, record_id string, target_uri string,
    refers_to string, headers map<string, string>, payload binary, damage string"""
_ENTRY_OVERHEAD = 1024


def write_warc(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 1000,
    gzip_level: int = 3,
    file_bytes: int = 32 * 2**20,
) -> None:
    """Write one WARC record per row to files of about ``file_bytes`` in the new directory ``path``.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the largest id becomes a response record and the others become revisit records.
    Each record is a separate gzip member unless ``gzip_level`` is 0. Files are written through Spark's commit
    protocol, so task retries do not duplicate output.

    The id is stored in a ``WARC-Page-ID`` header. Null ids omit the header and sort lowest. A null URL is written
    as ``about:blank``, and whitespace and control characters in URLs are percent-encoded. Duplicate rows are all
    written, with the same record type and record id. Other columns are ignored. Empty input produces an empty archive.
    """
    ship_library(pages.sparkSession)
    pages = pages.select(
        F.col(key).alias("id"),
        F.col(url).alias("url"),
        F.coalesce(html, F.lit("")).alias("html"),
    )
    pages = pages.select(row_identity("id", "html").alias("page"), "url", "html")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    # The text writer appends a separator to each row (here a whole file), so use the file's last byte as the separator.
    suffix, last_byte = (".warc.gz", b"\0") if gzip_level else (".warc", b"\n")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            pa.record_batch(cols, batch.schema.names)
            for batch in batches
            for cols in slice_batch(batch.columns)
        )
        records = (
            _encode_page(date, **row) for chunk in chunks for row in chunk.to_pylist()
        )
        members = (
            (zlib.compress(record, gzip_level, GZIP_FORMAT) for record in records)
            if gzip_level
            else records
        )
        for group in _batch_by_size(
            ((member, len(member)) for member in members), file_bytes
        ):
            if not group[-1].endswith(last_byte):
                group.append(zlib.compress(b"", gzip_level, GZIP_FORMAT))
            yield pa.record_batch({"file": [b"".join([*group[:-1], group[-1][:-1]])]})

    with scratch_scope():
        revisits = _find_revisits(pages, min_revisit_bytes)
        responses = pages.join(
            broadcast_if_small(revisits.select("page")), "page", "anti"
        )
        files = union_by_name(
            df.mapInArrow(encode_partition, "file binary")
            for df in (responses, revisits)
        )
        writer = files.select(F.col("file").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(path, compression="none", lineSep=last_byte.decode())
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        folder.rename(name, name.removesuffix(".txt") + suffix)


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 2**30,
    max_loaded_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Read all plain or gzipped files under ``path``, returning one row per valid record or corrupt byte range.

    Every row has ``path``, ``offset`` and ``length``. Valid records also have ``record_type``, ``record_id``,
    ``target_uri``, ``refers_to``, ``headers`` (keyed by lowercase name) and ``payload`` (without HTTP headers).
    Corrupt ranges add only ``damage``, the failure reason, and serve as the quarantine log. See
    ``recover_records`` for how parsing resumes. Records recovered from a corrupt gzip member share the offset of
    that member's quarantine row. Empty files produce no rows.

    Files of up to ``max_loaded_bytes`` are loaded by Spark. Larger files are streamed one record at a time, so
    they must be on a file system that PyArrow can also open.
    """
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch.to_pylist())
        rows = (
            _entry_to_row(file["path"], entry)
            for file in files
            for entry in _read_entries(max_record_bytes, **file)
        )
        for group in _batch_by_size(
            ((row, _ENTRY_OVERHEAD + len(row.get("payload", b""))) for row in rows),
            SLICE_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(group, schema)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    is_small = F.col("length") <= max_loaded_bytes
    loaded = files.where(is_small)
    streamed = files.where(~is_small).drop("content")
    return (
        union_by_name([loaded, streamed])
        .select("path", "length", "content")
        .mapInArrow(parse_partition, _ENTRY_SCHEMA)
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the rows with a duplicate payload, with its ``size``, ``sha1`` and the ``original`` row that stores it."""
    size = F.octet_length("html")
    # SHA-1 is vulnerable to collision attacks, so payloads must also match on a second hash.
    payload_key = F.struct(
        size.alias("size"), F.sha1("html").alias("sha1"), "page.content"
    ).alias("payload")
    digests = materialize(
        pages.where(size >= min_bytes).select("page", "url", payload_key), "payloads"
    )
    duplicates = with_group_aggregates(
        digests, "payload", "page", original=F.max(F.struct("page", "url"))
    )
    duplicates = duplicates.where(F.col("page") != F.col("original.page"))
    return materialize(
        duplicates.select("page", "url", "payload.size", "payload.sha1", "original"),
        "revisits",
    )


def _encode_page(
    date: str,
    page: dict,
    url: str | None,
    html: str = "",
    size: int = 0,
    sha1: str = "",
    original: dict | None = None,
) -> bytes:
    payload = html.encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(url or _NO_URL),
        PAGE_ID_HEADER: (
            None if page["id"] is None else _escape_header_value(str(page["id"]))
        ),
        "WARC-Payload-Digest": format_digest(
            bytes.fromhex(sha1) if original else hashlib.sha1(payload).digest()
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(**original)
        headers["WARC-Refers-To-Target-URI"] = _escape_header_value(
            original["url"] or _NO_URL
        )
        headers["WARC-Refers-To-Date"] = date
    return encode_record(
        headers, _HTTP_HEAD.format(size or len(payload)).encode() + payload
    )


def _record_id(page: dict, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((url, page['id'], page['content']))).urn}>"


def _escape_header_value(value: str) -> str:
    return re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), value)


def _read_entries(
    max_record_bytes: int, path: str, length: int, content: bytes | None
) -> Iterator[Record | Gap]:
    if content is not None:
        yield from recover_records(make_bytes_reader(content), length, max_record_bytes)
        return
    file_system, file_path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
    with file_system.open_input_file(file_path) as file:
        yield from recover_records(
            lambda offset, size: file.read_at(size, offset), length, max_record_bytes
        )


def _entry_to_row(path: str, entry: Record | Gap) -> dict:
    row = {"path": path, "offset": entry.offset, "length": entry.length}
    if isinstance(entry, Gap):
        return row | {"damage": entry.reason}
    return row | {
        "record_type": entry.headers["warc-type"],
        "record_id": entry.headers["warc-record-id"],
        "target_uri": entry.headers.get("warc-target-uri"),
        "refers_to": entry.headers.get("warc-refers-to"),
        "headers": entry.headers,
        "payload": entry.payload,
    }


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], max_bytes: int
) -> Iterator[list]:
    """Group items into batches, yielding each batch once its total size reaches ``max_bytes``."""
    batch, batch_bytes = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_bytes += size
        if batch_bytes >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
