"""Serialization and parsing of WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20


def format_record(record: Mapping) -> bytes:
    """Serialize a response record with its payload, or a revisit with only the HTTP header if ``refers_to`` is set."""
    is_revisit = record["refers_to"] is not None
    http_fields = {
        "Content-Type": record["content_type"],
        "Content-Length": record["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else record["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{quote(record['record_id'], _PRINTABLE)}>",
        "WARC-Date": record["date"],
        "WARC-Target-URI": quote(record["url"], _PRINTABLE),
        "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{quote(record['refers_to'], _PRINTABLE)}>",
        }
    return _format_header("WARC/1.1", fields) + block + RECORD_END


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Return empty bytes at EOF."""
    line = b"\n"
    while line in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {line[:40]!r}")
    header = bytearray(line)
    while header and line not in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        if not line:
            raise ValueError("the head of a record does not end")
        header += line
    return bytes(header)


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield a record's content block in bounded-size chunks, using the length declared in its header fields."""
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record states no length")
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise ValueError(f"a record lacks its last {remaining} bytes")
        remaining -= len(chunk)
        yield chunk


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name. Folded lines are joined."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields


def get_record_identity(fields: Mapping[str, str]) -> dict:
    """Extract a record's type, id and URL from its header fields."""
    return {
        "record_type": fields.get("warc-type"),
        "record_id": _strip_angle_brackets(fields.get("warc-record-id")),
        "url": _strip_angle_brackets(fields.get("warc-target-uri")),
    }


def parse_record(content: bytes) -> dict:
    """Parse a record's metadata and payload. For revisits, use the declared size and digest of the original payload."""
    stream = io.BytesIO(content)
    fields = parse_header_fields(read_header(stream))
    http_header = b""
    payload = b"".join(read_block(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, *body = re.split(rb"\r?\n\r?\n", payload, maxsplit=1)
        payload = b"".join(body)
    if fields.get("warc-type") == "revisit":
        length = parse_header_fields(http_header).get("content-length", "")
        size = int(length) if length.isdecimal() else None
        digest = _sha1_to_hex(fields.get("warc-payload-digest", ""))
        payload = None
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return get_record_identity(fields) | {
        "date": fields.get("warc-date"),
        "refers_to": _strip_angle_brackets(fields.get("warc-refers-to")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _sha1_to_hex(labelled_digest: str) -> str | None:
    """Convert a base16 or base32 (used by most crawlers) SHA-1 digest to hex. Return None for any other digest."""
    match = re.fullmatch(
        "SHA-?1:(?:([0-9A-F]{40})|([A-Z2-7]{32}))", labelled_digest.upper()
    )
    return match and (
        match[1].lower() if match[1] else base64.b32decode(match[2]).hex()
    )


def _strip_angle_brackets(uri: str | None) -> str | None:
    return uri[1:-1] if uri and uri.startswith("<") and uri.endswith(">") else uri


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    return "\r\n".join(
        [first_line, *(f"{name}: {value}" for name, value in fields.items()), "", ""]
    ).encode()
