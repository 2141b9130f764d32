"""Tests for WARC round trips and record recovery from deliberately corrupted archives."""

import gzip
import random
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starwright.llm.warc import read_warc, write_warc
from starwright.llm.warc_format import (
    Gap,
    Record,
    encode_record,
    make_bytes_reader,
    recover_records,
)
from starwright.sources.literals import create_literal_df
from tests.compare import assert_rows_equal


def make_warc_record(record_id: int, payload: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return encode_record(headers, payload)


def parse_entries(content: bytes, max_bytes: int = 2**20) -> list[Record | Gap]:
    entries = list(recover_records(make_bytes_reader(content), len(content), max_bytes))
    spans = sorted({(entry.offset, entry.offset + entry.length) for entry in entries})
    assert [start for start, _ in spans] + [len(content)] == [0] + [
        end for _, end in spans
    ]
    return entries


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_recovers_all_records_outside_corrupted_range(pack):
    rng = random.Random(1)
    # Each payload contains a WARC version line and gzip magic bytes to mimic a record boundary.
    payloads = [
        rng.randbytes(rng.choice([5, 300, 9000])) + b"WARC/1.1\r\n\x1f\x8b\x08"
        for _ in range(12)
    ]
    members = [pack(make_warc_record(i, payload)) for i, payload in enumerate(payloads)]
    archive = b"".join(members)
    spans = list(pairwise(accumulate(map(len, members), initial=0)))
    assert [entry.payload for entry in parse_entries(archive)] == payloads

    for _ in range(300):
        start = rng.choice(
            [rng.randrange(len(archive)), rng.choice(spans)[0] + rng.randrange(150)]
        )
        end = start + rng.choice([0, 1, 40, 5000, len(archive)])
        entries = parse_entries(
            archive[:start] + rng.randbytes(rng.choice([0, 1, 40])) + archive[end:]
        )
        recovered = [entry.payload for entry in entries if isinstance(entry, Record)]
        intact = [
            payloads[i]
            for i, (span_start, span_end) in enumerate(spans)
            if span_end <= start or span_start >= end
        ]
        assert set(intact) <= set(recovered) and recovered == [
            payload for payload in payloads if payload in recovered
        ]


@pytest.mark.parametrize(
    ("damage", "reason"),
    [
        (lambda data: data.replace(b"middle", b"muddle"), "wrong block digest"),
        (lambda data: data.replace(b"Length: 6", b"Length: 9"), "wrong length"),
        (lambda data: data.replace(b"Length: 6", b"Length: 99999"), "truncated block"),
        (lambda data: data[:40], "malformed headers"),
        (lambda data: data[1:], "no version line"),
        (lambda data: gzip.compress(data)[:-8] + bytes(8), "corrupt member"),
        (lambda data: gzip.compress(bytes(2**21)), "oversized member"),
    ],
)
def test_gap_reports_offset_length_and_reason(damage, reason):
    first = make_warc_record(0, b"first")
    corrupted = damage(make_warc_record(1, b"middle"))
    last = make_warc_record(2, b"last")
    before, gap, after = parse_entries(first + corrupted + last)
    assert (before.payload, gap, after.payload) == (
        b"first",
        Gap(len(first), len(corrupted), reason),
        b"last",
    )


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize(
    ("before_packing", "after_packing", "reason", "nearest"),
    [
        (
            lambda data: data.replace(b"page 7:", b"page 7;"),
            bytes,
            "wrong block digest",
            7,
        ),
        (bytes, lambda data: data[:-100], "truncated member", 39),
        (bytes, lambda data: data[:-8] + bytes(8), "corrupt member", 39),
    ],
)
def test_whole_file_gzip_loses_only_record_nearest_corruption(
    level, before_packing, after_packing, reason, nearest
):
    rng = random.Random(1)
    payloads = [b"page %d:" % i + rng.randbytes(300) for i in range(40)]
    content = b"".join(
        make_warc_record(i, payload) for i, payload in enumerate(payloads)
    )
    assert [
        entry.payload for entry in parse_entries(gzip.compress(content, level))
    ] == payloads

    member = after_packing(gzip.compress(before_packing(content), level))
    for trailing_payloads in ([], [b"last"]):
        gap, *rest = parse_entries(
            member
            + b"".join(
                gzip.compress(make_warc_record(40, payload))
                for payload in trailing_payloads
            )
        )
        recovered = [entry.payload for entry in rest if isinstance(entry, Record)]
        assert (gap.offset, rest[0].offset) == (0, 0) and (
            trailing_payloads or gap.reason == reason
        )
        assert recovered in (
            [*payloads[:nearest], *payloads[nearest + 1 :], *trailing_payloads],
            payloads + trailing_payloads,
        )


def test_drops_records_without_digest_when_gzip_checksum_fails():
    content = b"".join(
        make_warc_record(i, b"page").replace(b"WARC-Block-Digest", b"X-Remark")
        for i in range(40)
    )
    member = gzip.compress(content)[:-8] + bytes(8)
    assert parse_entries(member) == [Gap(0, len(member), "corrupt member")]


@pytest.mark.parametrize(("gzip_level", "max_loaded_bytes"), [(3, 2**20), (0, 0)])
def test_write_read_round_trip(spark, tmp_path, gzip_level, max_loaded_bytes):
    output_dir = str(tmp_path / "new archives")
    large_html = "é" * 500
    rows = [
        (1, "http://a.example/ b\r\n", large_html),
        (2, "u", large_html),
        (None, "u", large_html),
        (3, None, None),
    ]
    rows += [(4, "u", "small\r\n\r\n\0")] * 2 + [(5, "u", "x" * 2**24)]
    pages_df = create_literal_df(
        spark, rows, "page_id bigint, url string, html string"
    ).withColumn("page", F.lit("x"))
    write_warc(pages_df.coalesce(1), output_dir, gzip_level=gzip_level, file_bytes=500)

    files = list(Path(output_dir).glob("*.warc.gz" if gzip_level else "*.warc"))
    contents = [
        (gzip.decompress if gzip_level else bytes)(file.read_bytes()) for file in files
    ]
    assert len(files) > 2 and all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in contents
    )
    entries_df = read_warc(spark, output_dir, max_loaded_bytes=max_loaded_bytes)
    actual_df = entries_df.select(
        F.col("headers")["warc-page-id"],
        "record_type",
        "target_uri",
        F.decode("payload", "UTF-8"),
    )
    expected = [
        (str(page_id), "response", url or "about:blank", html or "")
        for page_id, url, html in [rows[1], *rows[3:]]
    ]
    assert_rows_equal(
        actual_df,
        [
            *expected,
            ("1", "revisit", "http://a.example/%20b%0D%0A", ""),
            (None, "revisit", "u", ""),
        ],
    )


def test_read_warc_returns_gaps_alongside_records(spark, tmp_path):
    member = gzip.compress(make_warc_record(0, b"kept"))
    (tmp_path / "cut.warc.gz").write_bytes(b"junk" + member + member[:-5])
    (tmp_path / "empty.warc").touch()
    expected = [(0, 4, None, "no version line"), (4, len(member), b"kept", None)]
    expected += [(4 + len(member), len(member) - 5, None, "truncated member")]
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select("offset", "length", "payload", "damage"),
        expected,
    )
