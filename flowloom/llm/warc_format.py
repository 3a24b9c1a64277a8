"""Streaming serialization and parsing of WARC/1.1 records (ISO 28500) in bounded chunks."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
RECORD_END = b"\r\n\r\n"
MAX_HEAD_BYTES = 16 * 2**20

# Standard profile URI for revisit records whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Maps chunk table columns to WARC header fields. The page ID is an extension field.
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "page_id": "warc-page-id",
    "refers_to_record": "warc-refers-to",
}

_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _format_record_id(record_hash: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_hash[:16], version=5).urn}>"


def _escape_uri(url: bytes | None) -> str:
    """Percent-encode a URL to prevent header injection."""
    return quote(url or b"about:blank", _URI_PUNCTUATION)


def build_record_headers(record: Mapping, date: str) -> bytes:
    """Serialize the WARC and HTTP headers that precede a record's payload."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['size']}\r\n\r\n"
    original = record["original"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _format_record_id(record["name"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(record["url"]),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha1:{encode_base32(record['sha1'])}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + (0 if original else record["size"]),
    }
    if original:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _format_record_id(original["name"])
        fields["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_headers}".encode()


def _read_headers(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line or ``max_bytes``. Return the fields by lowercase name and the byte count."""
    fields, name, bytes_read = {}, "", 0
    while True:
        line = stream.readline(max_bytes - bytes_read)
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip("\r\n"):
            return fields, bytes_read
        if text[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()


def read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield each record's payload as one or more numbered chunks with their cumulative size and SHA-1.

    Raises ``ValueError`` on reaching malformed or truncated WARC data.
    """
    while line := stream.readline(64):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("expected the start of a record")
        fields, _ = _read_headers(stream, MAX_HEAD_BYTES)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record states no length")
        size = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            size -= _read_headers(stream, min(size, MAX_HEAD_BYTES))[1]
        yield from _read_payload_chunks(stream, fields, size, chunk_bytes)


def _read_payload_chunks(
    stream: BinaryIO, fields: Mapping[str, str], size: int, chunk_bytes: int
) -> Iterator[dict]:
    record = {column: fields.get(name) for column, name in HEADER_COLUMNS.items()}
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    can_verify = algorithm == "SHA1" and record["record_type"] != REVISIT
    hasher = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if start + len(data) < end:
            raise ValueError("the archive ends inside a record")
        hasher.update(data)
        running_digest = encode_base32(hasher.digest())
        is_mismatch = (
            end == size
            and can_verify
            and expected_digest not in (running_digest, hasher.hexdigest().upper())
        )
        yield record | {
            "chunk_no": chunk_no,
            "is_last": end == size,
            "data": data,
            "bytes_so_far": end,
            "digest_so_far": running_digest,
            "fault": (
                "the payload does not have its declared digest" if is_mismatch else None
            ),
        }
