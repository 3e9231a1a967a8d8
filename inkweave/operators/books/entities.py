"""Aggregate reports on the named entities mentioned in books.

`counts` has columns `(book_id, entity, n)` and `mentions` has `(book_id, sent_no, entity)`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.plans.joins import lookup, sharded_join
from inkweave.plans.ranking import score_desc, add_row_numbers, top_k
from inkweave.plans.staging import stage


def aggregate_library_totals(counts: DataFrame) -> DataFrame:
    """Aggregate entity counts across all books into `(entity, n, n_books)`."""
    return counts.groupBy("entity").agg(
        F.expr("sum(n) AS n"), F.expr("count(*) AS n_books")
    )


def rank_entities(totals: DataFrame) -> DataFrame:
    """Return `(entity, n, rank)` ranked by descending count, breaking ties by code point order."""
    return add_row_numbers(
        totals.select("entity", "n"), [F.desc("n"), "entity"], "rank", start=1
    )


def entity_index(mentions: DataFrame) -> DataFrame:
    """Build a per-book index of `(book_id, entity, n, first_sent_no, last_sent_no, rank)`."""
    entries = mentions.groupBy("book_id", "entity").agg(
        F.expr("count(*) AS n"),
        F.expr("min(sent_no) AS first_sent_no"),
        F.expr("max(sent_no) AS last_sent_no"),
    )
    return add_row_numbers(
        entries, [F.desc("n"), "entity"], "rank", group=["book_id"], start=1
    )


def resolve_aliases(counts: DataFrame) -> DataFrame:
    """Resolve aliases to full names, returning `(book_id, entity, n, full_name, n_total, rank)`.

    A single-token name resolves to the most mentioned longer name in the same book that starts or
    ends with it, with ties broken lexicographically, provided the longer name has at least a quarter
    as many mentions. Any other name resolves to itself. `n_total` and `rank` refer to the full name.
    """
    counts = stage(counts)
    first_and_last_tokens = (
        "array(substring_index(entity, ' ', 1), substring_index(entity, ' ', -1))"
    )
    candidates = (
        counts.filter("contains(entity, ' ')")
        .selectExpr(
            "book_id",
            "struct(-n, entity, n) AS longer",
            f"explode({first_and_last_tokens}) AS token",
        )
        .groupBy("book_id", F.expr("token AS entity"))
        .agg(F.expr("min(longer) AS longer"))
    )
    resolved = stage(
        counts.join(candidates, ["book_id", "entity"], "left").selectExpr(
            "book_id",
            "entity",
            "n",
            "if(4 * longer.n >= n, longer.entity, entity) AS full_name",
        )
    )
    totals = resolved.groupBy("book_id", "full_name").agg(F.expr("sum(n) AS n_total"))
    ranks = add_row_numbers(
        totals, [F.desc("n_total"), "full_name"], "rank", ["book_id"], start=1
    )
    return resolved.join(ranks, ["book_id", "full_name"]).select(
        *resolved.columns, "n_total", "rank"
    )


def top_entities_by_tfidf(counts: DataFrame, n_books: int, k: int = 10) -> DataFrame:
    """Return each book's top `k` entities by TF-IDF as `(book_id, rank, entity, n, weight)`."""
    counts = stage(counts)
    doc_frequencies = aggregate_library_totals(counts).select("entity", "n_books")
    weighted = lookup(counts, doc_frequencies, "entity").withColumn(
        "weight", F.expr(f"n * ln({n_books} / n_books)")
    )
    return top_k(weighted, ["book_id"], [score_desc("weight"), "entity"], k).select(
        "book_id", "rank", "entity", "n", "weight"
    )


def count_cooccurrences(mentions: DataFrame) -> DataFrame:
    """Count sentence co-occurrences as `(book_id, entity_a, entity_b, n_sentences, overlap)`.

    `overlap` is the Jaccard similarity of the two entities' sentence sets. Entities are never
    collected into per-sentence arrays, and a sentence with very many is sharded across tasks.
    """
    sentence_key = ["book_id", "sent_no"]
    distinct_mentions = stage(mentions.select(*sentence_key, "entity").distinct())
    entities_per_sentence = (
        distinct_mentions.groupBy(*sentence_key)
        .agg(F.expr("count(*) AS size"))
        .filter("size > 1")
    )
    cooccurring = lookup(distinct_mentions, entities_per_sentence, sentence_key)
    left, right = (
        cooccurring.withColumnRenamed("entity", f"entity_{side}") for side in "ab"
    )
    pairs = (
        sharded_join(left, right, sentence_key, size="size", member="entity_b")
        .filter("entity_a < entity_b")
        .groupBy("book_id", "entity_a", "entity_b")
        .agg(F.expr("count(*) AS n_sentences"))
    )
    sentences_per_entity = distinct_mentions.groupBy("book_id", "entity").count()
    for side in "ab":
        join_keys = ["book_id", f"entity_{side}"]
        pairs = lookup(
            pairs, sentences_per_entity.toDF(*join_keys, f"n_{side}"), join_keys
        )
    return pairs.selectExpr(
        "book_id",
        "entity_a",
        "entity_b",
        "n_sentences",
        "n_sentences / (n_a + n_b - n_sentences) AS overlap",
    )


def find_frequent_entities(mentions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return `(entity, n, n_total)` for entities with roughly `min_share` or more of all mentions.

    A fixed-size frequent-items sketch avoids shuffling every entity. Its error is under a quarter of
    `min_share`, so every entity that reaches `min_share` is reported and none below half of it is.
    """
    max_items_tracked = math.ceil(16 / min_share)
    max_results = math.ceil(2 / min_share)
    return (
        mentions.selectExpr(
            f"approx_top_k(entity, {max_results}, {max_items_tracked}) AS leaders",
            "count(*) AS n_total",
        )
        .selectExpr("inline(leaders) AS (entity, n)", "n_total")
        .filter(f"n >= {0.75 * min_share} * n_total")
    )
