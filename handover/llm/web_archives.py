"""Deduplicated web archives: each payload is stored once, and duplicates become revisit records.

Only headers are shuffled by digest. Archives are written and read through Spark's built-in file
sources, so they work on any file system Spark supports, and task retries leave no stray output.
"""

import gzip
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import islice
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from handover.llm.arrays import split_batches_by_bytes
from handover.llm.frames import skew_safe_left_join, null_to_empty
from handover.llm.warc_records import (
    HTTP_RESPONSE,
    WarcRecord,
    encode_base32,
    build_gzip_record,
    build_http_header,
    parse_records,
    sha1_base32,
    sanitize_target_uri,
)
from handover.operators.joins import null_safe_join
from handover.storage.folder import Folder, concurrently
from handover.storage.scratch import materialize

RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BYTES_PER_BATCH = 4 << 20
_RECORDS_PER_BATCH = 256


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Return the headers of duplicate pages, each with the id and URL of its `original`.

    Among pages that share a payload of at least `min_bytes`, the largest `page_id` is the original.
    """
    size = F.octet_length("payload").alias("size")
    headers = _select_payloads(pages).select("page_id", "url", "digest", size)
    headers = materialize(headers.where(F.col("size") >= min_bytes))
    original = F.max(F.struct("page_id", "url")).alias("original")
    duplicate_digests = (
        headers.groupBy("digest").agg(original, F.count("*").alias("n")).where("n > 1")
    )
    joined = skew_safe_left_join(
        headers, duplicate_digests.drop("n"), "digest", "page_id"
    )
    return joined.where(
        "original IS NOT NULL AND page_id IS DISTINCT FROM original.page_id"
    )


def write_archives(
    pages: DataFrame,
    uri: str,
    min_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_archive: int = 5000,
    compression_level: int = 3,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to `.warc.gz` files in a new folder.

    The payload is the UTF-8 encoded `html`, or empty if that is null. Pages returned by
    `find_revisits` become revisit records without a payload; all others become response records.
    Every record gets a generated id, digests and the date `captured_at` (default: now). The page id
    is stored in the `Page-ID` header.

    Duplicate rows are each written, always with the same record type. A null id sorts lowest. URLs
    are percent-encoded where a header requires it, and a missing URL becomes `about:blank`. Other
    columns are ignored, and empty input produces an empty archive.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    revisits = materialize(find_revisits(pages, min_bytes))
    join_keys = ["page_id", "digest"]
    responses = null_safe_join(
        _select_payloads(pages), revisits.select(*join_keys), join_keys, "left_anti"
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "payload", _BYTES_PER_BATCH):
            gzip_members = (
                _page_to_record(page, date, compression_level)
                for page in batch.to_pylist()
            )
            yield pa.record_batch(
                {"line": [_strip_trailing_zero_byte(member) for member in gzip_members]}
            )

    records = responses.unionByName(revisits, allowMissingColumns=True)
    lines = records.mapInArrow(encode_partition, "line binary").select(
        F.col("line").cast("string")
    )
    writer = lines.write.option("maxRecordsPerFile", records_per_archive)
    writer.text(uri, compression="none", lineSep="\0")
    folder = Folder(pages.sparkSession, uri)
    part_files = list(folder.children("."))
    concurrently(
        lambda part: folder.move(part, f"{part.removesuffix('.txt')}.warc.gz"),
        part_files,
    )


def read_archives(spark: SparkSession, uri: str) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files into a DataFrame with `RECORDS_SCHEMA`.

    Revisit records have a null payload and take their digest from the header. For other records the
    digest is computed from the payload. Each task holds one compressed file in memory at a time. A
    corrupt file fails the job.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (
            content.as_py() for batch in batches for content in batch["content"]
        )
        rows = (
            _record_to_row(record)
            for archive in archives
            for record in parse_records(archive)
        )
        while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, RECORDS_SCHEMA)

    files = spark.read.format("binaryFile").load(uri, pathGlobFilter="*.{warc,warc.gz}")
    return files.select("content").mapInArrow(
        decode_partition, from_arrow_schema(RECORDS_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, inherit: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `inherit` columns from its response, and add that page id as `refers_to`.

    Responses are matched on payload digest; if several match, the largest `page_id` is used.
    `refers_to` is null for other record types and for revisits with no matching response.
    """
    records = materialize(records.drop("original", "refers_to"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    join_key = "payload_digest"
    originals = (
        records.where(F.col("record_type") == "response")
        .join(revisits.select(join_key).distinct(), join_key, "left_semi")
        .groupBy(join_key)
        .agg(F.max(F.struct("page_id", *inherit)).alias("original"))
    )
    inherited_columns = {name: F.col("original")[name] for name in inherit}
    resolved = skew_safe_left_join(revisits, originals, join_key, "record_id")
    resolved = resolved.withColumns(
        {**inherited_columns, "refers_to": F.col("original.page_id")}
    )
    non_revisits = records.where(~is_revisit)
    return non_revisits.unionByName(resolved.drop("original"), allowMissingColumns=True)


def _select_payloads(pages: DataFrame) -> DataFrame:
    payload = null_to_empty("html").cast("binary")
    digest = F.unhex(F.sha1(payload)).alias("digest")
    return pages.select("page_id", "url", payload.alias("payload"), digest)


def _page_to_record(page: dict, date: str, compression_level: int) -> bytes:
    digest = encode_base32(page["digest"])

    def build_record_id(row: dict) -> str:
        name = f"{sanitize_target_uri(row['url'])} {row['page_id']} {digest} {date}"
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"

    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": sanitize_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": HTTP_RESPONSE,
    }
    if not original:
        return build_gzip_record(
            fields,
            build_http_header(len(page["payload"])) + page["payload"],
            compression_level,
        )
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": sanitize_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return build_gzip_record(fields, build_http_header(page["size"]), compression_level)


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Strip the final zero byte, which Spark's text writer adds back as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is
    non-zero for the rare record of 16 MiB or more, so an empty member is appended first.
    """
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def _record_to_row(record: WarcRecord) -> dict:
    get_field = record.fields.get
    payload = None if get_field("warc-type") == "revisit" else record.payload
    header_digest = get_field("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "date": get_field("warc-date"),
        "url": get_field("warc-target-uri"),
        "page_id": int(get_field("page-id")) if get_field("page-id") else None,
        "payload_digest": header_digest if payload is None else sha1_base32(payload),
        "refers_to_record": get_field("warc-refers-to"),
        "payload": payload,
    }
