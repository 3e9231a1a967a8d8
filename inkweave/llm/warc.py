"""Write web pages to WARC archives, and recover valid records from archives written by any tool.

    <folder>/archives/<task>-<number>-<attempt>.warc.gz   one gzip member per record
    <folder>/manifest/*.parquet                           (file, n_bytes, n_records)

Each task attempt writes its own files and Spark commits the manifest rows of only one attempt, so
executor failures cannot corrupt the output. Files are read in parallel as byte-range splits, and
each task finds its first record with the same scan that resynchronises after corruption. Reading
only builds an index; payloads are fetched by offset on demand and are never shuffled.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from inkweave.functions.literals import text_literal
from inkweave.llm.batches import SLICE_BYTES, slice_texts
from inkweave.llm.corpus import sanitise_text
from inkweave.llm.http_bodies import decode_body
from inkweave.llm.warc_records import (
    NO_RECORD,
    ScanResult,
    read_records_at,
    scan_records,
    serialise_record,
    sha1_digest_field,
)
from inkweave.plans.filesystem import Location, resolve_arrow_path
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import estimate_task_count
from inkweave.plans.staging import stage

MAX_FILE_BYTES = 1024**3
SPLIT_BYTES = 32 * 1024**2
READ_AHEAD_BYTES = 1024**2
BYTES_PER_ROW = 256
PLACEHOLDER_URL = "about:blank"
UNPRINTABLE_PATTERN = re.compile(r"[\x00-\x20\x7f]")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
MANIFEST_SCHEMA = "file string, n_bytes bigint, n_records bigint"
# Maps index column names to the WARC header fields they store.
INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": "warc-page-id",
    "original_id": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
INDEX_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("split", "offset", "end", "ordinal", "payload_bytes")
    ]
    + [
        (name, pa.string())
        for name in ("file", "reason", "payload_digest", *INDEXED_FIELDS)
    ]
)
PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]
)

Row = dict[str, Any]


def _record_id(page_id: int | None, payload_hash: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{payload_hash}')}>"


def _serialise_page(page: Row, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original_page_id = page["original"]
    target_uri = UNPRINTABLE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", page["url"] or PLACEHOLDER_URL
    )
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], page["identity"]),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": sha1_digest_field(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original_page_id is None:
        return serialise_record(fields, HTTP_HEADER % len(payload) + payload, compress)
    fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Refers-To"] = _record_id(original_page_id, page["identity"])
    return serialise_record(fields, HTTP_HEADER % len(payload), compress)


def _write_files(
    records: Iterator[bytes], folder: str, suffix: str, file_bytes: int
) -> Iterator[Row]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    for file_number, first_record in enumerate(records):
        file_system, base_path = resolve_arrow_path(folder)
        file_system.create_dir(f"{base_path}/archives")
        name = f"archives/{partition_id:07d}-{file_number:05d}-{attempt_id}{suffix}"
        n_bytes = 0
        n_records = 0
        with file_system.open_output_stream(
            f"{base_path}/{name}", None, READ_AHEAD_BYTES
        ) as sink:
            for record in chain([first_record], records):
                sink.write(record)
                n_bytes, n_records = n_bytes + len(record), n_records + 1
                if n_bytes >= file_bytes:
                    break
        yield {"file": name, "n_bytes": n_bytes, "n_records": n_records}


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return `(page_id, url, payload, identity, original)` with duplicate payloads marked.

    `original` is the id of the page that a duplicate refers to, and null for all other pages.
    """
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        sanitise_text("url").alias("url"),
        F.expr("coalesce(binary(html), X'') AS payload"),
    ).withColumn("identity", F.sha2("payload", 256))
    duplicates = stage(
        hashed_pages.where(f"length(payload) >= {int(min_bytes)}")
        .groupBy("identity")
        .agg(F.expr("max(page_id) AS original"), F.expr("count(*) AS n"))
        .where("n > 1")
        .drop("n")
    )
    original = F.expr("if(original <=> page_id, NULL, original)")
    return lookup(hashed_pages, duplicates, "identity", "left").withColumn(
        "original", original
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per `(page_id, url, html)` row and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated by SHA-256: the page with the highest
    id is written as a `response` and the others as `revisit` records that refer to it. Duplicate
    rows are all written and share a record id, and a null page id sorts lowest. A null `html` is
    written as an empty payload. A null or empty URL becomes `about:blank`, and spaces and control
    characters in URLs are percent-encoded. Empty input produces no archive files. Raises
    `FileExistsError` if `folder` already has a manifest.
    """
    spark = pages.sparkSession
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder, suffix = Location(spark, str(folder)).uri(), (
        ".warc.gz" if compress else ".warc"
    )
    if Location(spark, f"{folder}/manifest").matches():
        raise FileExistsError(f"{folder} already holds archives")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialise_page(page, date, compress)
            for batch in batches
            for chunk in slice_texts(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        for manifest_row in _write_files(records, folder, suffix, file_bytes):
            yield pa.RecordBatch.from_pylist([manifest_row])

    manifest = _mark_duplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return `(file, n_bytes)` from the manifest at `location`, or else by a recursive listing."""
    location = Location(spark, str(location)).uri()
    if Location(spark, f"{location}/manifest").matches():
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{location}/manifest")
        return manifest.selectExpr(
            f"concat({text_literal(location)}, '/', file) AS file", "n_bytes"
        )
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return files.selectExpr("path AS file", "length AS n_bytes")


def _open_file(file: str) -> BinaryIO:
    file_system, path = resolve_arrow_path(file)
    return io.BufferedReader(file_system.open_input_file(path), READ_AHEAD_BYTES)


def _to_record_batches(
    rows: Iterable[Row], size_col: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield `rows` in size-bounded batches, estimating row size from the length of `size_col`."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += BYTES_PER_ROW + len(row.get(size_col) or "")
        if n_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _to_index_entry(result: ScanResult) -> Row:
    entry = result._asdict()
    if record := entry.pop("record"):
        entry |= {
            "payload_bytes": record.payload_bytes,
            "payload_digest": record.payload_sha1,
        }
        entry |= {
            column: record.fields.get(field) for column, field in INDEXED_FIELDS.items()
        }
    return entry


def _index_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_file(split["file"]) as source:
            for result in scan_records(source, split["split"], split["stop"]):
                yield split | _to_index_entry(result)


def _fetch_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file, file_rows in groupby(rows, itemgetter("file")):
        with _open_file(file) as source:
            for offset, offset_rows in groupby(file_rows, itemgetter("offset")):
                results = read_records_at(source, offset, keep_payload=True)
                for ordinal, captures in groupby(offset_rows, itemgetter("ordinal")):
                    record = next(
                        result.record for result in results if result.ordinal == ordinal
                    )
                    body = decode_body(record.payload, record.http)
                    for row in captures:
                        yield row | {"payload": body}


@dataclass(frozen=True)
class ArchiveIndex:
    """An index of the valid records and unreadable byte ranges in a set of WARC files."""

    entries: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, location: str, split_bytes: int = SPLIT_BYTES
    ) -> ArchiveIndex:
        """Validate and index all records in `write_archives` output or any file, folder or glob.

        A valid record has a well-formed header, matches its declared length and digests and, if
        compressed, is in an intact gzip member. Corruption never raises an error or causes later
        records to be lost. A record nested inside a valid record is treated as part of its payload.
        """
        files = _list_files(spark, location).where("n_bytes > 0")
        n_bytes = files.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]
        entries = stage(
            files.selectExpr(
                "*", f"explode(sequence(0L, n_bytes - 1, {split_bytes})) AS split"
            )
            .selectExpr(
                "file", "split", f"least(split + {split_bytes}, n_bytes) AS stop"
            )
            .repartition(estimate_task_count(spark, n_bytes, SPLIT_BYTES))
            .mapInArrow(
                lambda splits: _to_record_batches(
                    _index_splits(splits), "url", INDEX_SCHEMA
                ),
                from_arrow_schema(INDEX_SCHEMA),
            )
        )
        preceding_splits = (
            "ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        overlaps = stage(
            entries.groupBy("file", "split")
            .agg(F.expr("max(end) FILTER (WHERE reason IS NULL) AS reach"))
            .selectExpr(
                "file",
                "split",
                f"max(reach) OVER (PARTITION BY file {preceding_splits}) AS taken",
            )
            .where("taken > split")
        )
        return cls(
            lookup(entries, overlaps, ["file", "split"], "left").fillna(0, "taken")
        )

    def records(self) -> DataFrame:
        """Return one row per valid record of any type, with its location, header fields, and the
        size and base32 SHA-1 of its own payload as computed from the bytes read."""
        return (
            self.entries.where("reason IS NULL AND offset >= taken")
            .select(
                "file",
                "offset",
                "end",
                "ordinal",
                *INDEXED_FIELDS,
                "payload_bytes",
                "payload_digest",
            )
            .withColumn("page_id", F.col("page_id").try_cast("bigint"))
        )

    def gaps(self) -> DataFrame:
        """Return `(file, offset, n_bytes, reason)` for each maximal range of quarantined bytes.

        `reason` is the check that failed at the start of the range. A corrupt gzip member with
        multiple records is reported in full, although records before the corruption are recovered.
        """
        offset_window = "OVER (PARTITION BY file ORDER BY offset)"
        return (
            self.entries.where("reason IS NOT NULL AND end > taken")
            .selectExpr(
                "file",
                "greatest(offset, taken) AS offset",
                "end",
                f"if(offset < taken, '{NO_RECORD}', reason) AS reason",
            )
            .selectExpr("*", f"int(NOT lag(end) {offset_window} <=> offset) AS opens")
            .withColumn("gap", F.expr(f"sum(opens) {offset_window}"))
            .groupBy("file", "gap")
            .agg(
                F.expr("min(offset) AS offset"),
                F.expr("max(end) - min(offset) AS n_bytes"),
                F.expr("min_by(reason, offset) AS reason"),
            )
            .drop("gap")
        )

    def captures(self) -> DataFrame:
        """Return one row per response or revisit with its full payload's size, digest and location.

        A revisit takes these from the response it references, whose page id is `refers_to`. If the
        response or the reference is missing, it falls back to any valid response with the declared
        SHA-1. If neither lookup matches, they are null except for the declared digest.
        """
        capture_cols = ["page_id", "url", "record_type"]
        payload_cols = ["payload_bytes", "payload_digest", "file", "offset", "ordinal"]
        responses = self.records().where("record_type = 'response'")
        first_response = F.min(
            F.struct(F.col("page_id").alias("refers_to"), *payload_cols)
        )
        by_id = (
            responses.groupBy("record_id")
            .agg(first_response)
            .toDF("original_id", "named")
        )
        by_digest = (
            responses.groupBy("payload_digest")
            .agg(first_response)
            .toDF("declared", "equal")
        )
        revisits = (
            self.records()
            .where("record_type = 'revisit'")
            .withColumn(
                "declared", F.upper(F.substring_index("declared_digest", ":", -1))
            )
            .transform(lookup, by_id, "original_id", "left")
            .transform(lookup, by_digest, "declared", "left")
            .selectExpr(*capture_cols, "declared", "coalesce(named, equal) AS original")
            .select(*capture_cols, "declared", "original.*")
            .withColumn("payload_digest", F.coalesce("payload_digest", "declared"))
            .drop("declared")
        )
        return responses.selectExpr(
            *capture_cols, "bigint(NULL) AS refers_to", *payload_cols
        ).union(revisits)

    def pages(self) -> DataFrame:
        """Return `(page_id, url, html)` for each capture whose payload is recoverable.

        Chunked encoding, compression and the charset are decoded, and `html` is null if
        `decode_body` fails. Invalid bytes are replaced with U+FFFD. `page_id` is null for archives
        written by other tools.
        """
        sort_cols = ["file", "offset", "ordinal", "page_id"]
        recoverable = self.captures().where("file IS NOT NULL")
        n_bytes = recoverable.selectExpr("coalesce(sum(payload_bytes), 0)").first()[0]
        n_tasks = estimate_task_count(recoverable.sparkSession, n_bytes, SPLIT_BYTES)
        return (
            recoverable.select(*sort_cols, "url")
            .repartitionByRange(n_tasks, *sort_cols, F.xxhash64("url"))
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(
                lambda batches: _to_record_batches(
                    _fetch_payloads(batches), "payload", PAGE_SCHEMA
                ),
                from_arrow_schema(PAGE_SCHEMA),
            )
            .selectExpr("page_id", "url", "make_valid_utf8(string(payload)) AS html")
        )
