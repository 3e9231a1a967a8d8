"""Write a corpus to compact binary token files in document order, and read it back.

    <folder>/tokens/<task>-<number>-<attempt>.s8b   token files, see `simple8b`
    <folder>/manifest/*.parquet                     (file, n_documents, n_tokens, start)

Each task attempt writes its own files, and Spark commits the manifest rows of only one attempt.
Executor loss and speculative execution can therefore leave orphan files but never corrupt the
output. The folder can be on any file system accessible to both Spark and Arrow.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkweave.llm.batches import (
    to_list_array,
    to_numpy_mask,
    slice_by_size,
    counts_to_offsets,
    slice_texts,
)
from inkweave.llm.corpus import sanitise_text
from inkweave.llm.simple8b import FileReader, FileWriter
from inkweave.plans.filesystem import Location, resolve_arrow_path
from inkweave.plans.parallelism import estimate_task_count
from inkweave.plans.ranking import offsets
from inkweave.plans.staging import stage

TOKENS_PER_FILE = 2**27
DOCUMENTS_PER_FILE = 2**21
SLICE_TOKENS = 2**20
SLICE_TEXT_BYTES = 4 * 1024**2
TOKENS_PER_READER = 2**24
FILE_STATS_SCHEMA = "file string, n_documents bigint, n_tokens bigint"

EncodedBatches = Iterator[tuple[pa.Array, pa.ListArray]]
"""Batches of documents as `(document ids, token id lists)` pairs."""


def _write_files(
    encoded: EncodedBatches, folder: str, file_tokens: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    for file_index, first_batch in enumerate(encoded):
        file_system, base_path = resolve_arrow_path(folder)
        file_system.create_dir(f"{base_path}/tokens")
        file_name = f"tokens/{partition_id:07d}-{file_index:05d}-{attempt_id}.s8b"
        with file_system.open_output_stream(f"{base_path}/{file_name}") as sink:
            writer = FileWriter(sink)
            for doc_ids, token_lists in itertools.chain([first_batch], encoded):
                sizes = token_lists.value_lengths().to_numpy()
                columns = [
                    doc_ids.fill_null(0).to_numpy(),
                    to_numpy_mask(doc_ids.is_valid()),
                    sizes,
                ]
                writer.add(np.stack(columns, axis=1), token_lists.flatten().to_numpy())
                if (
                    writer.n_ids >= file_tokens
                    or writer.n_documents >= DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        stats = {
            "file": file_name,
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_ids,
        }
        yield pa.RecordBatch.from_pylist([stats])


def _sort_and_write(
    df: DataFrame,
    encode: Callable[[pa.RecordBatch], EncodedBatches],
    folder: str,
    file_tokens: int,
) -> DataFrame:
    """Sort and write `(doc_id, content)` rows, with each task writing one contiguous range."""
    spark = df.sparkSession
    folder = Location(spark, str(folder)).uri()
    if Location(spark, f"{folder}/manifest").matches():
        raise FileExistsError(f"{folder} already holds token files")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = itertools.chain.from_iterable(map(encode, batches))
        return _write_files(encoded, folder, file_tokens)

    # Break ties by source partition so that duplicate rows can also be split across tasks.
    sorted_df = (
        df.selectExpr(
            "*", "xxhash64(content) AS digest", "spark_partition_id() AS origin"
        )
        .orderBy("doc_id", "digest", "origin")
        .select("doc_id", "content")
    )
    file_stats = stage(sorted_df.mapInArrow(write_partition, FILE_STATS_SCHEMA))
    offsets(file_stats, ["file"], "n_tokens", "start").write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def write_texts(
    documents: DataFrame,
    encoder: Callable[[pa.Array], pa.ListArray],
    folder: str,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Encode `(doc_id, text)` rows, write them in ascending `doc_id` order and return the manifest.

    Rows are sorted before encoding because texts are smaller than their token ids. Null texts are
    treated as empty. Null `doc_id`s sort first, and rows with the same `doc_id` are all written,
    ordered by content hash. Files roll over at about `file_tokens` tokens, always on a document
    boundary. Raises `FileExistsError` if the folder already has a manifest.
    """

    def encode(batch: pa.RecordBatch) -> EncodedBatches:
        for chunk in slice_texts(batch["content"], SLICE_TEXT_BYTES):
            yield batch["doc_id"][chunk], encoder(batch["content"][chunk])

    df = documents.select(
        F.col("doc_id").cast("bigint"), sanitise_text().alias("content")
    )
    return _sort_and_write(df, encode, folder, file_tokens)


def write_ids(
    encoded: DataFrame, folder: str, file_tokens: int = TOKENS_PER_FILE
) -> DataFrame:
    """Write `(doc_id, ids)` rows like `write_texts`; null lists are empty, null elements dropped."""

    def split_batch(batch: pa.RecordBatch) -> EncodedBatches:
        sizes = batch["content"].value_lengths().to_numpy()
        for chunk in slice_by_size(sizes, min(SLICE_TOKENS, file_tokens)):
            yield batch["doc_id"][chunk], batch["content"][chunk]

    content_expr = (
        "coalesce(array_compact(CAST(ids AS array<bigint>)), array()) AS content"
    )
    return _sort_and_write(
        encoded.selectExpr("bigint(doc_id) AS doc_id", content_expr),
        split_batch,
        folder,
        file_tokens,
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read `(file, n_documents, n_tokens, start)`; `start` is the file's global token offset."""
    return spark.read.schema(f"{FILE_STATS_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def _read_file(folder: str, file_name: str, start: int) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_arrow_path(folder)
    with file_system.open_input_file(f"{base_path}/{file_name}") as source:
        reader = FileReader(source)
        doc_ids, has_id, sizes = reader.documents.T
        doc_offsets = counts_to_offsets(sizes)
        for chunk in slice_by_size(sizes, SLICE_TOKENS):
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[chunk], mask=has_id[chunk] == 0),
                    "start": start + doc_offsets[chunk],
                    "ids": to_list_array(
                        reader.ids(doc_offsets[chunk.start], doc_offsets[chunk.stop]),
                        sizes[chunk],
                    ),
                }
            )


def scan_token_files(
    spark: SparkSession,
    folder: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each batch of `read_ids` rows in the task that decodes it.

    This keeps the token ids off the executor JVM heap, where they take four times the space.
    """
    folder = Location(spark, str(folder)).uri()
    manifest = read_manifest(spark, folder)
    n_tokens = manifest.selectExpr("coalesce(sum(n_tokens), 0)").first()[0]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from map(
                    transform, _read_file(folder, entry["file"], entry["start"])
                )

    n_tasks = estimate_task_count(spark, n_tokens, TOKENS_PER_READER)
    return manifest.repartition(n_tasks, "file").mapInArrow(scan_partition, schema)


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as `(doc_id, start, ids)`; `start` is the document's global token offset."""
    return scan_token_files(
        spark,
        folder,
        lambda batch: batch,
        "doc_id bigint, start bigint, ids array<bigint>",
    )
