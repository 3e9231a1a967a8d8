"""Tests for HTTP body decoding. All pages are synthetic, and any corruption is deliberate."""

import gzip
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inkweave.llm import http_bodies
from inkweave.llm.http_bodies import decode_body
from tests.llm.conftest import prose

PAGE = f"<p>{prose(1, 3000)}".encode()


def encode_chunked(body, chunk_size=700):
    chunks = [
        body[start : start + chunk_size] for start in range(0, len(body), chunk_size)
    ]
    return b"".join(
        b"%X;note=1\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


CODINGS = [
    ("gzip", gzip.compress),
    ("deflate", zlib.compress),
    ("deflate", lambda body: zlib.compress(body, wbits=-15)),
    ("identity", bytes),
]


@settings(deadline=None, database=None)
@given(st.binary(), st.lists(st.sampled_from(CODINGS), max_size=3), st.integers(1, 40))
def test_stacked_encodings_round_trip(page, codings, chunk_size):
    body = page
    for _, encode in codings:
        body = encode(body)
    content_encoding = ", ".join(name for name, _ in codings)
    headers = {"content-encoding": content_encoding, "transfer-encoding": "chunked"}
    assert decode_body(encode_chunked(body, chunk_size), headers) == page


@pytest.mark.parametrize("coding", ["gzip", "deflate", "chunked"])
@pytest.mark.parametrize("page", [PAGE, b"", b"x", b"Kind regards"], ids=len)
def test_payload_already_decoded_by_crawler_is_unchanged(coding, page):
    assert decode_body(page, {"transfer-encoding": coding}) == page


def test_truncated_payload_decodes_to_prefix():
    body = encode_chunked(gzip.compress(PAGE))
    headers = {"content-encoding": "gzip", "transfer-encoding": "chunked"}
    prefix = decode_body(body[: len(body) // 2], headers)
    assert PAGE.startswith(prefix) and len(prefix) > len(PAGE) // 3
    assert (
        decode_body(b"FFFFFFFFFFFFFFFF\r\nHi", {"transfer-encoding": "chunked"})
        == b"Hi"
    )


def test_unsupported_encodings_and_decompression_bombs_return_none(monkeypatch):
    monkeypatch.setattr(http_bodies, "MAX_INFLATED_BYTES", len(PAGE))
    assert decode_body(gzip.compress(PAGE), {"content-encoding": "gzip"}) == PAGE
    assert decode_body(gzip.compress(PAGE + b"!"), {"content-encoding": "gzip"}) is None
    assert decode_body(PAGE, {"content-encoding": "br"}) is None


@pytest.mark.parametrize(
    ("content_type", "page", "actual"),
    [
        ('text/html; charset="iso-8859-1"', "“café” for 3 €", "cp1252"),
        ("text/html; charset=utf-16", "café", "utf-16"),
        ("text/html; charset=utf-8", "\ufeff<meta charset=koi8-r>café", "utf-8"),
        ("text/html", "<META content='text/html; Charset=KOI8-R'>кафе", "koi8-r"),
        ("", "<meta charset=utf-16>café", "utf-8"),
        ("", "charset=koi8-r café", "utf-8"),
        ("text/html; charset=no-such-set", "café", "utf-8"),
        ("text/html; charset=base64", "café", "utf-8"),
        ("text/html; charset=idna", "café", "utf-8"),
    ],
)
def test_charset_comes_from_header_with_meta_tag_fallback(content_type, page, actual):
    assert (
        decode_body(page.encode(actual), {"content-type": content_type})
        == page.encode()
    )
