"""Serialize and parse WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"
MAX_HEAD_BYTES = 16 << 20
BLOCK_CHUNK_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# RFC 3986 reserved characters and the percent sign, which are left unescaped when quoting a URL.
URL_SYNTAX = ":/?#[]@!$&'()*+,;=%"


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated WARC record."""


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    size: int,
    digest: str,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record (HTTP header only) if ``refers_to`` gives the original page ID."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, URL_SYNTAX) if url else "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, digest),
            "Refers-To-Page-ID": refers_to,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + RECORD_END


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict with lowercase keys, skipping the first line and joining folded lines."""
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if line.startswith((" ", "\t")) and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            raw_name, _, value = line.partition(":")
            name = raw_name.strip().lower()
            fields[name] = value.strip()
    return fields


def split_records(
    stream: BinaryIO,
) -> Iterator[tuple[bytes, dict[str, str], Iterator[bytes]]]:
    """Yield each record's raw header, parsed fields and content block as an iterator of chunks.

    The chunks must be consumed before advancing to the next record. Record boundaries depend only on Content-Length,
    so a block may contain arbitrary bytes, including other records.
    """
    while line := stream.readline(MAX_HEAD_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {line[:40]!r}")
        header = bytearray(line)
        while line.strip(b"\r\n"):
            line = stream.readline(MAX_HEAD_BYTES)
            header += line
            if not line or len(header) > MAX_HEAD_BYTES:
                raise CorruptArchiveError("a record's header does not end")
        fields = parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no Content-Length")
        yield bytes(header), fields, _read_chunks(stream, int(fields["content-length"]))


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        chunk = stream.read(min(length, BLOCK_CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("a record is shorter than it declares")
        length -= len(chunk)
        yield chunk


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"
