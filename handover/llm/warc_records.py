"""Encode and parse WARC 1.1 records (ISO 28500), using one gzip member per record."""

import gzip
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from io import BytesIO
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1"
HTTP_RESPONSE = "application/http; msgtype=response"

_CRLF = b"\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class WarcFormatError(ValueError):
    """Raised when an archive is corrupt or a record doesn't match its digest."""


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lower-case name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_DOUBLE_CRLF)[2] if is_http else self.block


def encode_base32(digest: bytes) -> str:
    """Encode a digest in base32, as used in WARC headers."""
    return b32encode(digest).decode()


def sha1_base32(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in upper-case base32."""
    return encode_base32(sha1(content).digest())


def sanitize_target_uri(url: str | None) -> str:
    """Percent-encode a URL for a header. Every record needs one, so default to `about:blank`."""
    return quote(url, safe=punctuation) if url else "about:blank"


def build_http_header(content_length: int) -> bytes:
    """Build the header of a 200 OK response with an HTML payload of `content_length` bytes."""
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {content_length}"]).encode()
        + _DOUBLE_CRLF
    )


def build_gzip_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Build a gzipped record from the non-null fields, adding the block's digest and length."""
    digest = f"sha1:{sha1_base32(block)}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    record = _CRLF.join([VERSION, *lines]) + _DOUBLE_CRLF + block + _DOUBLE_CRLF
    return gzip.compress(record, level, mtime=0)


def parse_records(archive: bytes) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped archive, verifying SHA-1 block digests."""
    stream = (
        gzip.open(BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else BytesIO(archive)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise WarcFormatError(f"expected a record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(_CRLF):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        content_length = fields.get("content-length", "")
        block = stream.read(int(content_length)) if content_length.isdecimal() else None
        if block is None or stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise WarcFormatError(
                f"record {fields.get('warc-record-id')} has a wrong length"
            )
        algorithm, _, digest = fields.get("warc-block-digest", "").partition(":")
        if algorithm == "sha1" and digest != sha1_base32(block):
            raise WarcFormatError(
                f"record {fields.get('warc-record-id')} has a wrong digest"
            )
        yield WarcRecord(fields, block)
