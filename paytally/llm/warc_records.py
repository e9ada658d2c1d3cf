"""Serialization and parsing of individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes

    @property
    def page_id(self) -> int | None:
        return int(self.headers["Page-ID"]) if "Page-ID" in self.headers else None


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record with no payload if `refers_to` is set."""
    is_revisit = refers_to is not None
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(
            url if page_id is None else page_id, digest, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(refers_to, digest, date) if is_revisit else None
        ),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )


def parse_record(data: bytes) -> Record:
    """Parse one record into its WARC headers and HTTP message body."""
    header_bytes, _, block = data.partition(_HEADER_TERMINATOR)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or block[length:] != _HEADER_TERMINATOR:
        raise ValueError("not a whole WARC record")
    return Record(
        headers,
        block[block.index(_HEADER_TERMINATOR) + len(_HEADER_TERMINATOR) : length],
    )


def _make_record_id(page_key: int | str | None, digest: str, date: str) -> str:
    """Build a deterministic id so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_key} {digest} {date}').urn}>"
