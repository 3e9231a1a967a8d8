"""Jobs that apply one training-data operator to Parquet tables and write the result.

Result tables are written as plain Parquet to the `output` directory, which must not already exist.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from inkweave.llm import quality_rules, recipe, token_files, warc
from inkweave.llm.bpe import BytePairEncoding
from inkweave.llm.conversations import ConversationRepairs
from inkweave.llm.html_extraction import extract_main_text
from inkweave.llm.impact_search import ImpactIndex, quantise
from inkweave.llm.mixing import DomainClassifier, apply_mixing_plan, build_mixing_plan
from inkweave.llm.near_duplicates import drop_near_duplicates
from inkweave.llm.quality_model import QualityModel
from inkweave.llm.spelling_variants import group_variants, extract_word_occurrences
from inkweave.llm.tokenising import build_text_encoder
from inkweave.llm.toxicity import ToxicityModel
from inkweave.llm.url_filter import UrlRule, TemplateTree
from inkweave.plans.staging import temporary_stages


def _write_parquet(
    spark: SparkSession, output: str, make: Callable[[], DataFrame]
) -> DataFrame:
    with temporary_stages(spark):
        df = make()
        df.write.parquet(str(output))
        return spark.read.schema(df.schema).parquet(str(output))


def _parse_rules(verdict: str, rules_csv: str) -> list[UrlRule]:
    parts = (
        entry.strip().partition("/") for entry in rules_csv.split(",") if entry.strip()
    )
    return [UrlRule(verdict, host, "/" + path) for host, _, path in parts]


def judge_urls(
    spark: SparkSession,
    pages: str,
    labelled: str,
    output: str,
    allow: str = "",
    block: str = "",
) -> DataFrame:
    """Classify pages by URL with a model trained on a `(url, bad)` table.

    `allow` and `block` take rules such as `example.com/en/,example.org`, which override the model.
    """
    rules = _parse_rules("allow", allow) + _parse_rules("block", block)

    def classify_pages() -> DataFrame:
        tree = TemplateTree.fit(spark.read.parquet(labelled))
        return tree.judge(spark.read.parquet(pages), rules)

    return _write_parquet(spark, output, classify_pages)


def extract_texts(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Extract the main text of web pages."""
    return _write_parquet(
        spark, output, lambda: extract_main_text(spark.read.parquet(pages))
    )


def apply_quality_rules(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Filter out documents that are outliers for their language and source."""
    docs_df = spark.read.parquet(documents)
    return _write_parquet(spark, output, lambda: quality_rules.keep(docs_df))


def drop_poor(
    spark: SparkSession, documents: str, output: str, threshold: float = 0.5
) -> DataFrame:
    """Filter out low-quality documents with a weakly supervised quality model."""
    docs_df = spark.read.parquet(documents)
    return _write_parquet(
        spark, output, lambda: QualityModel.fit(docs_df).keep(docs_df, threshold)
    )


def drop_toxic(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out toxic documents with a model trained on a `(doc_id, toxic)` table."""
    docs_df = spark.read.parquet(documents)
    labels_df = spark.read.parquet(labels)
    return _write_parquet(
        spark,
        output,
        lambda: ToxicityModel.fit(docs_df, labels_df).keep(docs_df, threshold),
    )


def deduplicate(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    docs_df = spark.read.parquet(documents)
    return _write_parquet(spark, output, lambda: drop_near_duplicates(docs_df))


def mix(
    spark: SparkSession,
    documents: str,
    labels: str,
    weights: str,
    output: str,
    max_rate: float = 4.0,
) -> DataFrame:
    """Resample documents to weights such as `code=1,web=3`, using `(doc_id, domain)` labels."""
    docs_df = spark.read.parquet(documents)
    pairs = (entry.split("=") for entry in weights.split(","))
    target_weights = {domain.strip(): float(weight) for domain, weight in pairs}

    def build_mixture() -> DataFrame:
        classifier = DomainClassifier.fit(
            docs_df, spark.read.parquet(labels), list(target_weights)
        )
        return apply_mixing_plan(
            docs_df, build_mixing_plan(docs_df, classifier, target_weights, max_rate)
        )

    return _write_parquet(spark, output, build_mixture)


def encode(spark: SparkSession, documents: str, ranks: str, output: str) -> DataFrame:
    """Encode texts as byte-level token ids using a local file of merge ranks."""
    encoding = BytePairEncoding.load(ranks)
    return _write_parquet(
        spark, output, lambda: encoding.encode(spark.read.parquet(documents))
    )


def decode(spark: SparkSession, ids: str, ranks: str, output: str) -> DataFrame:
    """Decode byte-level token ids back into texts."""
    encoding = BytePairEncoding.load(ranks)
    return _write_parquet(
        spark, output, lambda: encoding.decode(spark.read.parquet(ids))
    )


def write_token_files(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    end_id: int = recipe.END_OF_DOCUMENT_ID,
    by_word: bool = False,
) -> DataFrame:
    """Write documents as binary token files in id order, using a local tokenizer definition."""
    encoder = build_text_encoder(spark, tokenizer, end_id, by_word)
    with temporary_stages(spark):
        return token_files.write_texts(spark.read.parquet(documents), encoder, output)


def search_vectors(
    spark: SparkSession,
    embeddings: str,
    queries: str,
    output: str,
    k: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the exact top `k` embeddings for each query by quantised inner product."""
    vectors_df, queries_df = (
        quantise(spark.read.parquet(path), scale) for path in (embeddings, queries)
    )
    return _write_parquet(
        spark,
        output,
        lambda: ImpactIndex.build(vectors_df).search(queries_df, k, skip_own=False),
    )


def repair_conversations(
    spark: SparkSession, conversations: str, output: str
) -> DataFrame:
    """Make speakers alternate using minimum-cost edits; write the `turns` and `report` tables."""
    with temporary_stages(spark):
        repairs = ConversationRepairs.of(spark.read.parquet(conversations))
        _write_parquet(spark, f"{output}/turns", repairs.turns)
        return _write_parquet(spark, f"{output}/report", repairs.report)


def write_archives(
    spark: SparkSession,
    pages: str,
    output: str,
    min_revisit_bytes: int = 0,
    plain: bool = False,
) -> DataFrame:
    """Write pages as WARC files, deduplicating identical payloads."""
    with temporary_stages(spark):
        return warc.write_archives(
            spark.read.parquet(pages), output, min_revisit_bytes, not plain
        )


def salvage_archives(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Recover the `pages` table from WARC files and record corrupt byte ranges in `gaps`."""
    with temporary_stages(spark):
        index = warc.ArchiveIndex.read(spark, archives)
        _write_parquet(spark, f"{output}/gaps", index.gaps)
        return _write_parquet(spark, f"{output}/pages", index.pages)


def group_spellings(
    spark: SparkSession,
    documents: str,
    output: str,
    min_length: int = 7,
    dominance: int = 10,
) -> DataFrame:
    """Map each rare spelling to a much more frequent word at edit distance one."""
    words_df = extract_word_occurrences(spark.read.parquet(documents), min_length)
    return _write_parquet(
        spark, output, lambda: group_variants(words_df, min_length, dominance=dominance)
    )
