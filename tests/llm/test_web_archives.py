"""Tests for WARC archives: lossless round trips and compatibility with other readers."""

import gzip
import random
import re
import zlib
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from handover.llm.queries import warc_revisits
from handover.llm.warc_records import WarcFormatError, build_gzip_record, parse_records
from handover.llm.web_archives import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics the boundary between two WARC records.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def read_gzip_members(directory):
    """Yield the decompressed gzip members of every archive in a directory."""
    for path in directory.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_duplicate_payloads_are_revisits_of_max_page_id(spark, tmp_path, no_broadcasts):
    rng = random.Random(8)
    bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        FAKE_WARC_HEADER,
        *["<p>common</p>"] * 50,
        *(generate_prose(rng, 9) for _ in range(50)),
    ]
    rng.shuffle(bodies)
    pages = [(i, f"http://example.org/{i}", html) for i, html in enumerate(bodies)]
    spark.createDataFrame(pages, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    payloads = [(html or "").encode() for html in bodies]
    max_id_by_payload = {payload: i for i, payload in enumerate(payloads)}
    expected = []
    for i, payload in enumerate(payloads):
        type_and_ref = (
            ("response", None)
            if max_id_by_payload[payload] == i
            else ("revisit", max_id_by_payload[payload])
        )
        expected.append(
            (i, len(payload), b32encode(sha1(payload).digest()).decode(), *type_and_ref)
        )
    assert sorted(warc_revisits(spark, str(tmp_path)).collect()) == expected


def test_round_trip_preserves_payloads_of_edge_case_rows(spark, tmp_path):
    pages = [
        (1, "a", FAKE_WARC_HEADER),
        (1, "a", FAKE_WARC_HEADER),
        (2, None, FAKE_WARC_HEADER),
        (2, None, FAKE_WARC_HEADER),
        (None, "é\r\n x", FAKE_WARC_HEADER),
    ]
    pages += [(3, "", None), (4, "big", "é" * (9 << 20))]
    uri = str(tmp_path / "archives")
    write_archives(
        with_conflicting_columns(
            spark.createDataFrame(pages, SCHEMA), "digest", "payload"
        ),
        uri,
    )
    records = resolve_revisits(read_archives(spark, uri)).collect()
    assert sorted(
        (r.page_id or 0, r.url, r.record_type, r.refers_to) for r in records
    ) == [
        (0, "%C3%A9%0D%0A%20x", "revisit", 2),
        *[(1, "a", "revisit", 2)] * 2,
        *[(2, "about:blank", "response", None)] * 2,
        (3, "about:blank", "response", None),
        (4, "big", "response", None),
    ]
    assert {(r.page_id, r.payload.decode()) for r in records} == {
        (i, h or "") for i, _, h in pages
    }


def test_each_gzip_member_contains_one_valid_warc_record(spark, tmp_path):
    pages = [
        (i, f"http://example.org/{i}", html)
        for i, html in enumerate(["long", "long", "s", "s"])
    ]
    archive_dir = tmp_path / "archives"
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    pages_df = spark.createDataFrame(pages, SCHEMA).coalesce(1)
    write_archives(
        pages_df,
        str(archive_dir),
        min_bytes=4,
        captured_at=captured_at,
        records_per_archive=2,
    )
    records = {}
    for member in read_gzip_members(archive_dir):
        header, _, block = (
            member.decode().removesuffix("\r\n\r\n").partition("\r\n\r\n")
        )
        version, *lines = header.split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-05-06T07:08:09Z")
        assert int(fields["Content-Length"]) == len(block) and block.startswith(
            "HTTP/1.1 200 OK"
        )
        assert re.fullmatch("<urn:uuid:[-0-9a-f]{36}>", fields["WARC-Record-ID"])
        records[int(fields["Page-ID"])] = fields | {
            "payload": block.partition("\r\n\r\n")[2]
        }
    assert [(records[i]["WARC-Type"], records[i]["payload"]) for i in range(4)] == [
        ("revisit", ""),
        ("response", "long"),
        ("response", "s"),
        ("response", "s"),
    ]
    assert records[0]["WARC-Refers-To"] == records[1]["WARC-Record-ID"]
    assert records[0]["WARC-Payload-Digest"] == records[1]["WARC-Payload-Digest"]


def test_corrupt_archives_raise_format_error():
    raw_record = gzip.decompress(
        build_gzip_record({"WARC-Type": "resource"}, b"content", level=1)
    )
    assert [record.payload for record in parse_records(raw_record * 2)] == [
        b"content"
    ] * 2
    # Deliberately corrupt inputs: a truncated record, a modified payload and non-WARC data.
    for corrupt_data in (
        raw_record[:-6],
        raw_record.replace(b"content", b"contort"),
        b"hello",
    ):
        with pytest.raises(WarcFormatError):
            list(parse_records(corrupt_data))


def test_empty_input_returns_no_records(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert warc_revisits(spark, str(tmp_path)).collect() == []
