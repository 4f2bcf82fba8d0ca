"""Serialization and parsing of WARC 1.1 records (ISO 28500), with one gzip member per record."""

import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

# Constants defined by the file format.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


def build_warcinfo_member(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _uuid_urn(
            hashlib.sha256(f"{file_name} {date}".encode()).hexdigest()
        ),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: viewcrest\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_member(page: Mapping, date: str) -> bytes:
    """Build a page's response record, or a revisit record if its `original` is set."""
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _uuid_urn(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _uuid_urn(original["record_id"])
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["n_bytes"],
    }
    return _build_gzip_member(
        headers,
        _encode_headers("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b""),
    )


def parse_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a decompressed stream. Raise on a corrupt record."""
    while version := stream.readline():
        if version.strip() != _VERSION.encode():
            raise ValueError(
                f"Expected the start of a WARC record, not {version[:40]!r}."
            )
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        terminator = stream.read(len(_BLANK_LINE))
        if terminator != _BLANK_LINE or _digest(block) != headers["WARC-Block-Digest"]:
            raise ValueError(
                f"Record {headers['WARC-Record-ID']} does not match its digest."
            )
        if headers["WARC-Type"] in ("response", "revisit"):
            yield {
                "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
                "url": headers["WARC-Target-URI"],
                "record_type": headers["WARC-Type"],
                "record_id": headers["WARC-Record-ID"],
                "response_id": headers.get("WARC-Refers-To", headers["WARC-Record-ID"]),
                "payload": block.partition(_BLANK_LINE)[2],
            }


def _build_gzip_member(headers: Mapping, block: bytes) -> bytes:
    block_headers = {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    record = (
        _encode_headers(_VERSION, {**headers, **block_headers}) + block + _BLANK_LINE
    )
    return zlib.compress(record, wbits=_GZIP_WBITS)


def _encode_headers(first_line: str, headers: Mapping) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _uuid_urn(hex_digest: str) -> str:
    return f"<{uuid.UUID(hex_digest[:32], version=5).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"
