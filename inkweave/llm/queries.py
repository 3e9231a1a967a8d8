"""Queries that run the training-data operators on a data directory with production settings."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from inkweave.llm import quality_rules, token_files
from inkweave.llm.bpe import BytePairEncoding
from inkweave.llm.corpus import read_table
from inkweave.llm.html_extraction import extract_main_text
from inkweave.llm.impact_search import ImpactIndex, quantise
from inkweave.llm.mixing import build_mixing_plan
from inkweave.llm.near_duplicates import find_duplicate_groups
from inkweave.llm.quality_model import QualityModel
from inkweave.llm.recipe import (
    BYTE_BPE_RANKS_FILE,
    END_OF_DOCUMENT_ID,
    IS_HELD_OUT,
    LANGUAGE_WEIGHTS,
    URL_RULES,
    WORD_TOKENIZER_FILE,
    build_url_labels,
    train_language_classifier,
    get_tokenizer_path,
    train_toxicity_model,
)
from inkweave.llm.tokenising import build_text_encoder
from inkweave.llm.url_filter import TemplateTree
from inkweave.llm.warc import ArchiveIndex, write_archives
from inkweave.plans.staging import new_shared_path


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and check them against its language/source thresholds."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 neighbours by score for each embedding whose id is divisible by 20."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return ImpactIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on heuristic weak labels."""
    documents = read_table(spark, data_dir, "documents")
    return QualityModel.fit(documents).score(documents)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and their decoded text."""
    encoding = BytePairEncoding.load(get_tokenizer_path(BYTE_BPE_RANKS_FILE))
    return encoding.round_trip(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the static rules, falling back to its path template."""
    pages = read_table(spark, data_dir, "pages")
    tree = TemplateTree.fit(
        build_url_labels(pages, read_table(spark, data_dir, "labels"))
    )
    return tree.judge(pages, URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def _with_checksums(rows: pa.RecordBatch) -> pa.RecordBatch:
    token_counts = rows["ids"].value_lengths().cast(pa.int64())
    token_ids = rows["ids"].flatten().to_numpy().astype("<u4")
    checksums = map(zlib.crc32, np.split(token_ids, np.cumsum(token_counts))[:-1])
    with_counts = rows.drop_columns("ids").append_column("n_tokens", token_counts)
    return with_counts.append_column("ids_crc32", pa.array(checksums, pa.int64()))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset, length and checksum."""
    output_dir = new_shared_path(spark, "token-files")
    encoder = build_text_encoder(
        spark, get_tokenizer_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID, by_word=True
    )
    token_files.write_texts(
        read_table(spark, data_dir, "documents"), encoder, output_dir
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return token_files.scan_token_files(spark, output_dir, _with_checksums, schema)


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain memberships and how often to sample it to meet the target weights."""
    documents = read_table(spark, data_dir, "documents")
    return build_mixing_plan(
        documents, train_language_classifier(documents), LANGUAGE_WEIGHTS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set."""
    scores = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scores.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, deduplicating payloads, and read back each record's metadata."""
    output_dir = new_shared_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    captures = ArchiveIndex.read(spark, output_dir).captures()
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
