"""Encoding and decoding of pages as WARC 1.1 records (ISO 28500), one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# The standard profile URI for a revisit whose payload is identical to the referenced record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "urn:page:without-url"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORD_ID_PATTERN = re.compile("<urn:page:(-?[0-9]+):")
_SCAN_CHUNK_BYTES = 1 << 16


class Record(NamedTuple):
    """A page's WARC record. A revisit omits ``payload`` but keeps its size and SHA-256 digest."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str
    payload: bytes | None


def clean_url(url: str | None) -> str | None:
    """Percent-encode spaces and control characters so that the URL fits on one header line."""
    return url and _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def encode(record: Record, date: str, compression: int) -> bytes:
    """Serialize a record as a gzip member. A revisit keeps the HTTP header and omits the body."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _format_record_id(record.page_id, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            PLACEHOLDER_URL if record.url is None else clean_url(record.url)
        ),
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == REVISIT:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_record_id(
            record.refers_to, record.payload_digest
        )
    return zlib.compress(
        _encode_header(_VERSION, fields) + block + _BLANK_LINE, compression, _GZIP_WBITS
    )


def decode(member: bytes) -> Record:
    """Parse a record from a gzip member. Raise ``ValueError`` on corruption or a SHA-256 mismatch.

    Externally written records have no ``page_id``, and non-SHA-256 digests keep their prefix.
    """
    try:
        content = zlib.decompress(member, _GZIP_WBITS)
    except zlib.error as error:
        raise ValueError(f"not a whole compressed record: {error}") from error
    fields, rest = _parse_message(content)
    if not content.startswith(b"WARC/") or not fields.keys() >= {
        "warc-type",
        "content-length",
    }:
        raise ValueError("not a WARC record")
    block = rest[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, body = _parse_message(block) if is_http else ({}, block)

    url = fields.get("warc-target-uri")
    declared_digest = fields.get("warc-payload-digest", "")
    id_and_url = _parse_page_id(fields.get("warc-record-id")), (
        None if url == PLACEHOLDER_URL else url
    )
    digest = declared_digest.removeprefix("sha256:")
    if fields["warc-type"] == REVISIT:
        size = (
            int(http_headers["content-length"])
            if http_headers.get("content-length", "").isdecimal()
            else None
        )
        return Record(
            *id_and_url,
            REVISIT,
            _parse_page_id(fields.get("warc-refers-to")),
            size,
            digest,
            None,
        )
    actual_digest = sha256(body).hexdigest()
    if len(digest) == len(actual_digest) and digest.lower() != actual_digest:
        raise ValueError("the payload doesn't match its digest")
    return Record(
        *id_and_url, fields["warc-type"], None, len(body), digest or actual_digest, body
    )


def iter_gzip_members(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each gzip member of a stream, still compressed. The last member may be truncated."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    buffer = bytearray()
    while chunk := stream.read(_SCAN_CHUNK_BYTES):
        while chunk:
            decompressor.decompress(chunk)
            buffer += chunk[: len(chunk) - len(decompressor.unused_data)]
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield bytes(buffer)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                buffer = bytearray()
    if buffer:
        yield bytes(buffer)


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest[:16]}>"


def _parse_page_id(record_id: str | None) -> int | None:
    match = _RECORD_ID_PATTERN.match(record_id or "")
    return int(match[1]) if match else None


def _encode_header(start_line: str, fields: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body
