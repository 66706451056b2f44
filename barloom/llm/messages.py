"""Parsing of the message format shared by WARC records and HTTP responses, plus body decoding and digest checks."""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

Headers = list[tuple[str, str]]

# Maximum number of bytes produced per decompression step.
_CHUNK_BYTES = 2**22
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# Number of leading bytes of a page to scan for a charset declaration.
_CHARSET_SNIFF_BYTES = 1024


class Message(NamedTuple):
    """A parsed message: the start line, the headers in their original order and case, and the raw body."""

    first_line: str
    headers: Headers
    body: bytes


def split_message(content: bytes) -> Message:
    """Parse arbitrary bytes into a message. Without a blank line, the whole input is treated as the header section."""
    head, *body = _HEADER_END_PATTERN.split(content, maxsplit=1)
    text = head.decode(errors="replace")
    first_line, *lines = (
        _HEADER_FOLD_PATTERN.sub(" ", text) if "\n " in text or "\n\t" in text else text
    ).split("\n")
    fields = [line.partition(":") for line in lines]
    headers = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    return Message(first_line.strip(), headers, b"".join(body))


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def content_length(headers: Headers) -> int | None:
    """Return the Content-Length value, or None if it is missing or invalid."""
    declared = headers_to_dict(headers).get("content-length", "")
    return int(declared) if re.fullmatch("[0-9]{1,18}", declared) else None


def digest_matches(expected_digest: str | None, content: bytes) -> bool | None:
    """Verify a hex or Base32 ``algorithm:value`` digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def decode_body(
    body: bytes, headers: dict[str, str], max_bytes: int | None = None
) -> str:
    """Dechunk, decompress and decode an HTTP body. Raises ``ValueError`` if it cannot be decompressed.

    The charset comes from the byte order mark, the headers or the page itself, and defaults to UTF-8. The body is
    decompressed in full unless ``max_bytes`` is set, in which case decompression fails once the output exceeds it.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _dechunk_body(body)
    body = _unpacked(body, headers.get("content-encoding", "").lower(), max_bytes)
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET_PATTERN.search(
        headers.get("content-type", "").encode()
    ) or _CHARSET_PATTERN.search(body, 0, _CHARSET_SNIFF_BYTES)
    if (
        charset_match
        and charset_match[1].lower() != b"utf-8"
        and not body.startswith(codecs.BOM_UTF8)
    ):
        try:
            return (
                body.decode(charset_match[1].decode(), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")


def _dechunk_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Crawlers often store a dechunked body but keep the header."""
    chunks, position = [], 0
    while (match := _CHUNK_SIZE_PATTERN.match(body, position)) and 0 < (
        length := int(match[1], 16)
    ) <= len(body):
        position = match.end() + length
        chunks.append(body[match.end() : position])
    return b"".join(chunks) if chunks or body.strip() == b"0" else body


def _unpacked(body: bytes, encoding: str, max_bytes: int | None) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    # Try a gzip or zlib header first, then fall back to raw deflate.
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        content = bytearray()
        remaining = body
        with suppress(zlib.error):
            while not decompressor.eof and (
                chunk := decompressor.decompress(remaining, _CHUNK_BYTES)
            ):
                content += chunk
                remaining = decompressor.unconsumed_tail
                if max_bytes is not None and len(content) > max_bytes:
                    raise ValueError(f"content unpacks to more than {max_bytes} bytes")
        if decompressor.eof:
            return bytes(content)
    raise ValueError("corrupt compressed content")
