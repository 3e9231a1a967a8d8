"""Decode archived HTTP response payloads to UTF-8.

Crawlers store responses in wire format: chunked, compressed and in any charset. Some decode the
body but leave the encoding header in place, so bytes that do not match the declared encoding are
passed through unchanged.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Mapping

HEADER_FIELDS = ("content-encoding", "content-type", "transfer-encoding")
MAX_INFLATED_BYTES = 256 * 1024**2
CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
# zlib `wbits` values to try for each encoding. Servers send `deflate` either zlib-wrapped or raw.
ZLIB_FORMATS = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}
CHARSET = r"""charset\s*=\s*["']?([\w.:-]+)"""
HEADER_CHARSET = re.compile(CHARSET, re.IGNORECASE)
META_CHARSET = re.compile(f"<meta[^>]*?{CHARSET}", re.IGNORECASE)
# HTML requires the charset declaration to appear within this many bytes.
DECLARATION_BYTES = 1024
# Browsers decode these charsets using their supersets.
SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "gbk": "gb18030",
}


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (size_match := CHUNK_SIZE.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else body


def _decompress(body: bytes, wbits_options: tuple[int, ...]) -> bytes | None:
    for wbits in wbits_options:
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, MAX_INFLATED_BYTES + 1)
        except zlib.error:
            continue
        if len(content) > MAX_INFLATED_BYTES:
            return None
        # Raw deflate has no header, so only a clean end of stream distinguishes it from plain text.
        if (wbits > 0 and content) or (
            decompressor.eof and not decompressor.unused_data
        ):
            return content
    return body


def _transcode_to_utf8(body: bytes, content_type: str) -> bytes:
    header_match = HEADER_CHARSET.search(content_type)
    charset_match = header_match or META_CHARSET.search(
        body[:DECLARATION_BYTES].decode("latin-1")
    )
    try:
        charset = codecs.lookup(charset_match[1] if charset_match else "utf-8").name
        # If the meta tag was readable as single-byte text, the page cannot be UTF-16 or UTF-32.
        if charset == "utf-8" or (charset.startswith("utf") and not header_match):
            return body
        return body.decode(SUPERSETS.get(charset, charset), "replace").encode(
            errors="replace"
        )
    except (LookupError, ValueError):
        return body


def decode_body(payload: bytes, header: Mapping[str, str]) -> bytes | None:
    """Decode `payload` to UTF-8 according to the response's `HEADER_FIELDS`.

    A truncated payload is decoded up to the point of truncation. An unknown or undeclared charset
    is treated as UTF-8. Return None for encodings other than chunked, gzip and deflate, or if the
    decompressed content exceeds `MAX_INFLATED_BYTES`.
    """
    encodings = (
        f"{header.get('content-encoding', '')},{header.get('transfer-encoding', '')}"
    )
    body: bytes | None = payload
    for encoding in reversed(encodings.lower().replace(",", " ").split()):
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif encoding not in ("identity", "none"):
            body = (
                _decompress(body, ZLIB_FORMATS[encoding])
                if encoding in ZLIB_FORMATS
                else None
            )
        if body is None:
            return None
    return _transcode_to_utf8(body, header.get("content-type", ""))
