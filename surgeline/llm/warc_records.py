"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"


class Capture(NamedTuple):
    """Unique key of a record. ``repeat`` distinguishes otherwise identical captures."""

    page_id: int | None
    url: str | None
    digest: str
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _make_record_id(
            f"{self.page_id} {self.target} {self.digest} {self.repeat}"
        )

    @property
    def target(self) -> str:
        """The URL, percent-encoded to prevent header injection."""
        return quote(self.url or "about:blank", safe=string.punctuation)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: surgeline\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record with the payload, or a revisit record if ``original`` is given."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    if not original:
        return _serialize_record(headers, block + payload)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
        "WARC-Truncated": "length",
    }
    return _serialize_record(headers, block)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from a WARC stream, raising ValueError if it is corrupt."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = _parse_headers(lines)
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError(f"Record {headers.get('warc-record-id')} is cut short")
        _verify_digest(headers.get("warc-block-digest"), block)
        if headers.get("warc-type") in ("response", "revisit"):
            yield _parse_page(headers, block)


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_DOUBLE_CRLF)
    if headers["warc-type"] == "response":
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    else:
        size = _parse_optional_int(
            _parse_headers(http_headers.splitlines()[1:]).get("content-length")
        )
        payload = None
        algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
        digest = digest if algorithm == "sha256" else None
    return {
        "page_id": _parse_optional_int(headers.get("page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": headers["warc-type"],
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
        "url": headers.get("warc-target-uri"),
        "payload": payload,
    }


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    all_headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    return b"".join([_serialize_headers("WARC/1.1", all_headers), block, _DOUBLE_CRLF])


def _serialize_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    parts = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def _verify_digest(expected: str | None, block: bytes) -> None:
    """Verify a block's digest, if given, in hex (as written here) or base32 (most crawlers)."""
    if expected:
        algorithm, _, value = expected.partition(":")
        actual = hashlib.new(algorithm, block).digest()
        if (
            value.lower() != actual.hex()
            and value.upper() != base64.b32encode(actual).decode()
        ):
            raise ValueError(f"A record does not match its digest {expected}")


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _parse_optional_int(field: str | None) -> int | None:
    return None if field is None else int(field)
