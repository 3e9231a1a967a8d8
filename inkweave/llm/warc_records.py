"""Serialise, validate and scan WARC records (ISO 28500), resynchronising after corruption.

A record consists of a version line, header fields, an empty line, a block of `Content-Length` bytes
and two CRLFs. A file is a sequence of records, either uncompressed or in gzip members.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from inkweave.llm.http_bodies import HEADER_FIELDS

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r?\n")
RECORD_START_PATTERN = re.compile(GZIP_MAGIC + b"|" + VERSION_LINE.pattern)
MAX_RECORD_START_BYTES = 11
FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)\n")
CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
RECORD_END = b"\r\n\r\n"
EMPTY_LINES = (b"\r\n", b"\n")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
MAX_HEADER_BYTES = 64 * 1024**2
CHUNK_BYTES = 16 * 1024
NO_RECORD = "no record starts here"
MALFORMED = "malformed header"


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


class WarcRecord(NamedTuple):
    """A validated record with lowercase header field names.

    The payload is the block excluding any HTTP header. `payload` and the `http` headers that
    describe its encoding are only populated when the record is read with `keep_payload`.
    """

    fields: dict[str, str]
    payload_bytes: int
    payload_sha1: str
    payload: bytes
    http: dict[str, str]


class ScanResult(NamedTuple):
    """The byte range `[offset, end)` of either a valid record or a gap with a failure reason.

    Records in the same gzip member share its offset and are distinguished by `ordinal`.
    """

    offset: int
    end: int
    ordinal: int = 0
    record: WarcRecord | None = None
    reason: str | None = None


def encode_base32(digest: bytes) -> str:
    """Encode a digest as unpadded base32, as used in WARC headers."""
    return base64.b32encode(digest).decode().rstrip("=")


def sha1_digest_field(content: bytes) -> str:
    """Return the `sha1:<base32>` digest field value for `content`."""
    return f"sha1:{encode_base32(hashlib.sha1(content).digest())}"


def serialise_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialise a record, adding its length and block digest and omitting fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest_field(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + RECORD_END
    return zlib.compress(record, wbits=GZIP_WBITS) if compress else record


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    if not VERSION_LINE.fullmatch(stream.readline(MAX_RECORD_START_BYTES)):
        raise CorruptRecordError(NO_RECORD)
    fields = {}
    name = None
    remaining = MAX_HEADER_BYTES
    while (raw_line := stream.readline(remaining)) not in EMPTY_LINES:
        line = raw_line.decode(errors="replace")
        remaining = remaining - len(raw_line)
        if match := FIELD_PATTERN.fullmatch(line):
            name = match[1].lower()
            # A repeated WARC-Type indicates a truncated header running into the next record's.
            if name == "warc-type" and name in fields:
                raise CorruptRecordError(MALFORMED)
            fields[name] = match[2].strip(" \t\r")
        elif name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            raise CorruptRecordError(MALFORMED)
    if "warc-type" not in fields or not CONTENT_LENGTH_PATTERN.fullmatch(
        fields.get("content-length", "")
    ):
        raise CorruptRecordError(MALFORMED)
    return fields


class _DigestVerifier:
    """Verifies content against a digest field.

    If the field names no supported algorithm, content is hashed with SHA-1 and is not verified.
    """

    def __init__(self, digest_field: str):
        algorithm, _, declared = digest_field.partition(":")
        algorithm = algorithm.lower().replace("-", "")
        self._declared = (
            declared.upper().rstrip("=") if algorithm in DIGEST_ALGORITHMS else None
        )
        self.hash = hashlib.new(algorithm if algorithm in DIGEST_ALGORITHMS else "sha1")

    def check(self, label: str) -> None:
        actual = self.hash.digest()
        if self._declared not in (None, encode_base32(actual), actual.hex().upper()):
            raise CorruptRecordError(f"{label} digest differs")


def read_record(stream: BinaryIO, keep_payload: bool = False) -> WarcRecord:
    """Read and validate the record at the current position, streaming its payload in chunks."""
    fields = _read_fields(stream)
    remaining = int(fields["content-length"])
    block_verifier = _DigestVerifier(fields.get("warc-block-digest", ""))
    # These records declare the digest of a payload they do not store verbatim, so skip that check.
    skip_payload_check = fields["warc-type"] == "revisit" or "warc-truncated" in fields
    skip_payload_check |= "warc-segment-number" in fields
    in_http_header = (
        fields.get("content-type", "").lower().startswith("application/http")
    )
    http_headers: dict[str, str] = {}
    while in_http_header and (
        line := stream.readline(min(remaining, MAX_HEADER_BYTES))
    ):
        block_verifier.hash.update(line)
        skip_payload_check |= line[:18].lower() == b"transfer-encoding:"
        remaining = remaining - len(line)
        in_http_header = line not in EMPTY_LINES
        if keep_payload:
            name, _, value = line.decode("latin-1").lower().partition(":")
            if name in HEADER_FIELDS:
                http_headers[name] = (
                    f"{http_headers.get(name, '')},{value.strip()}".lstrip(",")
                )
    payload_verifier = _DigestVerifier(
        "" if skip_payload_check else fields.get("warc-payload-digest", "")
    )
    sha1 = (
        payload_verifier.hash
        if payload_verifier.hash.name == "sha1"
        else hashlib.sha1()
    )
    payload_bytes, chunks = remaining, []
    while remaining and (chunk := stream.read(min(remaining, CHUNK_BYTES))):
        for hasher in {block_verifier.hash, payload_verifier.hash, sha1}:
            hasher.update(chunk)
        remaining -= len(chunk)
        if keep_payload:
            chunks.append(chunk)
    if remaining or stream.read(len(RECORD_END)) != RECORD_END:
        raise CorruptRecordError("block length differs")
    block_verifier.check("block")
    payload_verifier.check("payload")
    return WarcRecord(
        fields,
        payload_bytes,
        encode_base32(sha1.digest()),
        b"".join(chunks),
        http_headers,
    )


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the position of `source`, verifying its checksum at EOF."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._inflater = zlib.decompressobj(GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                CHUNK_BYTES
            )
            try:
                decompressed = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptRecordError("corrupt gzip member") from error
            if not (compressed or decompressed):
                raise CorruptRecordError("corrupt gzip member")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)

    def reached(self) -> int:
        """Return the file offset up to which the member has been decompressed."""
        inflater = self._inflater
        return self._source.tell() - len(
            inflater.unused_data or inflater.unconsumed_tail
        )


def read_records_at(
    source: BinaryIO, offset: int, keep_payload: bool = False
) -> Iterator[ScanResult]:
    """Yield the uncompressed record at `offset`, or every record in the gzip member there."""
    source.seek(offset)
    is_gzip = source.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    source.seek(offset)
    if not is_gzip:
        record = read_record(source, keep_payload)
        yield ScanResult(offset, source.tell(), 0, record)
        return
    member = _GzipMemberReader(source)
    ordinal = 0
    has_more = True
    stream = io.BufferedReader(member, CHUNK_BYTES)
    while has_more:
        record = read_record(stream, keep_payload)
        has_more = stream.peek(1)
        yield ScanResult(offset, member.reached(), ordinal, record)
        ordinal += 1


def _find_record_start(source: BinaryIO, start: int, stop: int) -> int:
    """Return the first offset of a gzip member or version line in `[start, stop)`, else `stop`."""
    for offset in range(start, stop, CHUNK_BYTES):
        source.seek(offset)
        match = RECORD_START_PATTERN.search(
            source.read(CHUNK_BYTES + MAX_RECORD_START_BYTES)
        )
        if match and match.start() < CHUNK_BYTES:
            return min(offset + match.start(), stop)
    return stop


def scan_records(source: BinaryIO, start: int, stop: int) -> Iterator[ScanResult]:
    """Yield the valid records that begin in `[start, stop)` and the gaps between them.

    If a record fails validation, none of its fields are trusted, including its length, so the
    search for the next record resumes from its second byte.
    """
    offset = start
    while offset < stop:
        try:
            for result in read_records_at(source, offset):
                yield result
        except CorruptRecordError as error:
            result = ScanResult(
                offset, _find_record_start(source, offset + 1, stop), reason=str(error)
            )
            yield result
        offset = result.end
