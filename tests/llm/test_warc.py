"""Tests for writing and recovering WARC files, using synthetic pages and deliberate corruption."""

import base64
import gzip
import hashlib
import io
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from inkweave.llm import jobs, queries, queries_sql
from inkweave.llm.warc import ArchiveIndex, write_archives
from inkweave.llm.warc_records import scan_records, serialise_record
from tests.comparison import assert_matches_sql, sorted_rows
from tests.llm.conftest import EDGE_CASE_TEXTS, prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
PARAMETRIZE_COMPRESSION = pytest.mark.parametrize("compress", [True, False])


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, compress, block=None):
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<x:{page_id}>",
        "WARC-Page-ID": page_id,
    }
    return serialise_record(fields, block or prose(page_id, 40).encode(), compress)


def recover_page_ids(content):
    spans = list(scan_records(io.BytesIO(content), 0, len(content)))
    assert [span.offset for span in spans[1:]] == [span.end for span in spans[:-1]]
    assert not spans or (spans[0].offset, spans[-1].end) == (0, len(content))
    return [span.record.fields.get("warc-page-id") for span in spans if span.record]


def test_round_trip_matches_reference_sql(spark, data_dirs):
    result_df = queries.archive_round_trip(spark, data_dirs["sf0.01"])
    assert_matches_sql(result_df, queries_sql.ARCHIVE_ROUND_TRIP, data_dirs["sf0.01"])


def test_output_is_standard_gzip_and_warc(table, tmp_path):
    manifest = write_archives(
        table(PAGE_SCHEMA, (7, "http://a/b c\r\n", "<p>é")), tmp_path
    ).first()
    header, block = gzip.decompress((tmp_path / manifest.file).read_bytes()).split(
        b"\r\n\r\n", 1
    )
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert version == "WARC/1.1" and fields["WARC-Target-URI"] == "http://a/b%20c%0D%0A"
    assert block.startswith(b"HTTP/1.1 200 OK\r\n")
    assert block.endswith("\r\n\r\n<p>é\r\n\r\n".encode())
    assert int(fields["Content-Length"]) == len(block) - 4
    assert fields["WARC-Block-Digest"] == f"sha1:{digest(block[:-4])}"
    with pytest.raises(FileExistsError):
        write_archives(table(PAGE_SCHEMA), tmp_path)


def test_duplicate_payloads_refer_to_max_page_id_unless_small(spark, table, tmp_path):
    texts = {
        1: "long one",
        9: "long one",
        4: "long one",
        2: "ab",
        3: "ab",
        5: "another",
    }
    write_archives(
        table(PAGE_SCHEMA, *((i, "x://", t) for i, t in texts.items())), tmp_path, 3
    )
    captures_df = ArchiveIndex.read(spark, tmp_path).captures()
    assert sorted_rows(
        captures_df.select("page_id", "record_type", "refers_to", "payload_bytes")
    ) == [
        (1, "revisit", 9, 8),
        (2, "response", None, 2),
        (3, "response", None, 2),
        (4, "revisit", 9, 8),
        (5, "response", None, 7),
        (9, "response", None, 8),
    ]


@PARAMETRIZE_COMPRESSION
def test_edge_case_rows_round_trip(spark, table, tmp_path, as_on_a_cluster, compress):
    nested_records = record(99, False).decode() * 40
    rows = [
        (i, f"x://{'u' * 30_000 * i}", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, nested_records])
    ]
    rows += [rows[-2], (None, None, None)]
    output_dir = tmp_path / "with space%20"
    write_archives(
        with_conflicting_columns(table(PAGE_SCHEMA, *rows)),
        output_dir,
        compress=compress,
        file_bytes=9999,
    )
    index = ArchiveIndex.read(spark, output_dir, split_bytes=3000)
    expected = [(i, url or "about:blank", text or "") for i, url, text in rows]
    assert sorted_rows(index.pages()) == sorted(
        expected, key=lambda row: (row[0] is None, row)
    )
    assert sorted_rows(index.gaps()) == []
    revisits_df = (
        index.captures()
        .filter("record_type = 'revisit'")
        .select("page_id", "refers_to")
    )
    assert sorted_rows(revisits_df) == [(0, 1), (7, 8), (None, 1)]


def test_empty_input_produces_empty_archives(spark, table, tmp_path):
    assert write_archives(table(PAGE_SCHEMA), tmp_path).count() == 0
    index = ArchiveIndex.read(spark, tmp_path)
    assert (
        sorted_rows(index.captures())
        == sorted_rows(index.gaps())
        == sorted_rows(index.pages())
        == []
    )


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    pages_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id AS page_id", "'' url", "string(id) html"
    )
    write_archives(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema),
        tmp_path,
        file_bytes=10**6,
    )
    (tmp_path / "archives" / "unlisted.warc.gz").write_bytes(record(1, True))
    assert ArchiveIndex.read(spark, tmp_path).records().count() == 30_000


@PARAMETRIZE_COMPRESSION
@pytest.mark.parametrize("split_bytes", [97, 10**6])
def test_quarantines_corrupt_data_and_recovers_later_records(
    spark, tmp_path, compress, split_bytes
):
    records = [record(i, compress) for i in range(11)]
    records[1] = records[1][:-30] + bytes([records[1][-30] ^ 1]) + records[1][-29:]
    records[3] = records[3][:-40]
    records[5] = b"\0junk WARC/1.0\r\nnot a field\x1f\x8b\x08" * 9
    records[7] = record(7, False).replace(b"Content-Length: ", b"Content-Length: 9999")
    records[7] = gzip.compress(records[7]) if compress else records[7]
    records[10] = records[10][:45]
    (tmp_path / "crawl").write_bytes(b"".join(records))
    index = ArchiveIndex.read(spark, tmp_path, split_bytes)
    assert sorted_rows(index.records().select("page_id")) == [
        (i,) for i in (0, 2, 4, 6, 8, 9)
    ]
    reasons = {
        1: "block digest differs",
        3: "block length differs",
        10: "malformed header",
    }
    reasons = dict.fromkeys(reasons, "corrupt gzip member") if compress else reasons
    reasons |= {5: "no record starts here", 7: "block length differs"}
    offsets = [0, *accumulate(map(len, records))]
    gaps = sorted_rows(index.gaps().drop("file"))
    assert [gap[:2] for gap in gaps] == [
        (offsets[i], len(records[i])) for i in sorted(reasons)
    ]
    # A corrupt gzip member may fail WARC record validation before the gzip integrity checks.
    predictable_gaps = slice(2 * compress, None)
    assert [gap[2] for gap in gaps][predictable_gaps] == [
        reasons[i] for i in sorted(reasons)
    ][predictable_gaps]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.booleans(), min_size=6, max_size=6), st.data())
def test_recovers_all_records_outside_corrupted_range(compress_flags, data):
    records = [record(i, compress) for i, compress in enumerate(compress_flags)]
    content = b"".join(records)
    ends = list(accumulate(map(len, records)))
    start = data.draw(st.integers(0, len(content)))
    stop = start + data.draw(st.integers(0, 600))
    corrupted = content[:start] + data.draw(st.binary(max_size=50)) + content[stop:]
    intact_ids = {
        str(i)
        for i, end in enumerate(ends)
        if end <= start or end - len(records[i]) >= stop
    }
    assert intact_ids <= set(recover_page_ids(corrupted))


def test_recovers_record_after_long_run_of_random_bytes():
    for length in range(16_370, 16_390):
        assert recover_page_ids(
            Random(length).randbytes(length) + record(1, length % 2)
        ) == ["1"]


def test_reads_third_party_archives(spark, tmp_path):
    def make_raw_record(record_type, block, extra_headers=""):
        fields = f"warc-type: {record_type}\r\nWARC-Target-URI:\r\n x://{record_type}\r\n{extra_headers}"
        return f"WARC/1.0\r\n{fields}content-length:{len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    digests = (hashlib.sha256(payload).hexdigest() for payload in (b"Hi", b""))
    valid_digest, invalid_digest = (
        f"WARC-Payload-Digest: sha256:{value}\r\n" for value in digests
    )
    content_type = "Content-Type: application/http\r\n"
    archive = make_raw_record("warcinfo", "a: b") + make_raw_record(
        "response", "HTTP/1.0 200\n\nHi", content_type + valid_digest
    )
    archive += make_raw_record("response", "Ho")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one member.gz").write_bytes(gzip.compress(archive))
    (tmp_path / "in" / "wrong").write_bytes(
        make_raw_record("response", "Hi", invalid_digest)
    )
    (tmp_path / "in" / "empty").touch()
    pages_df = jobs.salvage_archives(spark, tmp_path / "in", tmp_path / "out")
    assert sorted_rows(pages_df) == [
        (None, "x://response", "Hi"),
        (None, "x://response", "Ho"),
    ]
    gaps_df = spark.read.parquet(str(tmp_path / "out" / "gaps"))
    assert sorted_rows(gaps_df.select("offset", "reason")) == [
        (0, "payload digest differs")
    ]


def test_orphaned_revisit_keeps_payload_digest(spark, table, tmp_path):
    write_archives(
        table(PAGE_SCHEMA, (1, "x", "same"), (2, "x", "same")), tmp_path, compress=False
    )
    for file in (tmp_path / "archives").iterdir():
        file.write_bytes(file.read_bytes().replace(b"same", b"sane"))
    index = ArchiveIndex.read(spark, tmp_path)
    captures_df = index.captures().select(
        "page_id", "refers_to", "payload_bytes", "payload_digest"
    )
    assert sorted_rows(captures_df) == [(1, None, None, digest(b"same"))]
    assert index.gaps().count() == 1 and sorted_rows(index.pages()) == []


def test_revisit_resolves_to_any_valid_response_with_matching_digest(spark, tmp_path):
    def make_revisit(page_id, refers_to, payload):
        fields = {
            "WARC-Type": "revisit",
            "WARC-Page-ID": page_id,
            "WARC-Refers-To": refers_to,
        }
        return serialise_record(
            fields | {"WARC-Payload-Digest": f"sha1:{digest(payload)}"}, b"", True
        )

    records = [
        record(1, True, b"same")[:-9],
        record(2, True, b"same"),
        record(3, True, b"same"),
    ]
    records += [
        make_revisit(4, "<x:1>", b"same"),
        make_revisit(5, None, b"same"),
        make_revisit(6, "<x:3>", b"same"),
    ]
    (tmp_path / "crawl").write_bytes(
        b"".join([*records, make_revisit(7, None, b"other")])
    )
    index = ArchiveIndex.read(spark, tmp_path)
    revisits_df = (
        index.captures()
        .filter("record_type = 'revisit'")
        .select("page_id", "refers_to")
    )
    assert sorted_rows(revisits_df) == [(4, 2), (5, 2), (6, 3), (7, None)]
    assert sorted_rows(index.pages().drop("url")) == [
        (page_id, "same") for page_id in range(2, 7)
    ]


def test_pages_are_decoded_but_digests_use_raw_bytes(spark, tmp_path):
    compressed = gzip.compress("<p>café".encode("latin-1"))
    body = b"%x\r\n%b\r\n0\r\n\r\n" % (len(compressed), compressed)
    header = (
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nCONTENT-ENCODING: %b\r\n"
    )
    header += b"Content-Type: text/html; charset=ISO-8859-1\r\n\r\n"
    fields = {"WARC-Type": "response", "Content-Type": "application/http"}
    records = (
        serialise_record(
            fields | {"WARC-Page-ID": page_id}, header % encoding + body, True
        )
        for page_id, encoding in enumerate([b"gzip", b"br"])
    )
    (tmp_path / "crawl").write_bytes(b"".join(records))
    index = ArchiveIndex.read(spark, tmp_path)
    assert sorted_rows(index.pages().drop("url")) == [(0, "<p>café"), (1, None)]
    assert (
        sorted_rows(index.captures().select("payload_digest")) == [(digest(body),)] * 2
    )
