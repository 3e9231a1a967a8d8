"""Production settings and models shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkweave.llm.corpus import read_table, sanitise_text
from inkweave.llm.mixing import DomainClassifier
from inkweave.llm.toxicity import ToxicityModel
from inkweave.llm.url_filter import PATH_PATTERN, UrlRule
from inkweave.plans.joins import lookup

BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# The last segment of a page's URL path is its document id.
DOC_ID_PATH_PATTERN = r"/([0-9]+)(?:/|\.html)?\z"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return str(Path(tokenizer_dir, filename))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def train_language_classifier(documents: DataFrame) -> DomainClassifier:
    """Train a classifier for the languages in `LANGUAGE_WEIGHTS`, using the `lang` column as labels."""
    labels = documents.selectExpr("doc_id", "lang AS domain")
    return DomainClassifier.fit(documents, labels, list(LANGUAGE_WEIGHTS))


def build_url_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `(url, bad)` for each page.

    `bad` is true if the page's document is labelled toxic or low quality, and null if unlabelled.
    """
    path = F.regexp_extract(sanitise_text("url"), PATH_PATTERN, 1)
    doc_id = F.regexp_extract(path, DOC_ID_PATH_PATTERN, 1).try_cast("bigint")
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("max(greatest(NOT boolean(quality), boolean(toxic))) AS bad")
    )
    urls = pages.select("url", doc_id.alias("doc_id"))
    return lookup(urls, doc_labels, "doc_id", "left").select("url", "bad")
