"""Document similarity search using the cosine similarity of TF-IDF vectors."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import double_literal
from inkweave.operators.search.index import SIZE_AGGREGATES, WEIGHT_SQL, SearchIndex
from inkweave.operators.search.max_score import best_in_shards
from inkweave.operators.search.overlaps import IndexedBlock, SparseVectors
from inkweave.operators.search.ranking import QueryBatch, cosine_hits
from inkweave.plans.joins import lookup, sharded_join, join_vocabulary
from inkweave.plans.parallelism import repartition_small_scan
from inkweave.plans.ranking import score_desc, top_k
from inkweave.plans.staging import stage, stage_with_totals
from inkweave.plans.tiles import (
    StagedPartitions,
    add_hash_bucket,
    map_partition_ids,
    stage_partitions,
    estimate_partition_count,
)

# Fraction of the threshold that a pair's shared rare terms must contribute before it is scored.
RARE_TERM_SHARE = 0.2
TILE_ENTRIES = 2_000_000
VECTOR_TOTALS = {"docs": "count(*)", "entries": "coalesce(sum(size(entries)), 0)"}


def _weights_with_term_ids(index: SearchIndex) -> DataFrame:
    """Return `(doc_id, term, df, tf, weight)` with each term encoded as a numeric id."""
    terms_with_ids = (
        index.dictionary().drop("n").withColumn("id", F.monotonically_increasing_id())
    )
    terms, totals = stage_with_totals(terms_with_ids, **SIZE_AGGREGATES)
    matched_postings = join_vocabulary(
        index.postings, terms, f"df / {totals['n_postings']}", totals["n_terms"]
    )
    return matched_postings.selectExpr("doc_id", "id AS term", "df", "tf", WEIGHT_SQL)


def _weight_vectors(index: SearchIndex) -> DataFrame:
    """Return `(doc_id, norm, entries, digest)` for documents with non-zero vectors.

    `entries` holds the sorted `(df, term, tf, weight)` structs that can contribute to a cosine
    similarity: those with a positive weight and a term that occurs in another document. Documents
    with identical term frequencies have the same `digest`.
    """
    return (
        _weights_with_term_ids(index)
        .groupBy("doc_id")
        .agg(
            F.expr("sqrt(sum(weight * weight)) AS norm"),
            F.expr("sort_array(collect_list(struct(df, term, tf, weight))) AS entries"),
        )
        .filter("norm > 0")
        .selectExpr(
            "doc_id",
            "norm",
            "filter(entries, entry -> entry.weight > 0 AND entry.df > 1) AS entries",
            "sha2(concat(string(entries.term), string(entries.tf)), 256) AS digest",
        )
    )


def _partition_by_document(rows: DataFrame, n_entries: int) -> StagedPartitions:
    n_partitions = estimate_partition_count(rows.sparkSession, n_entries, TILE_ENTRIES)
    return stage_partitions(
        add_hash_bucket(rows, "doc_id", n_partitions, "_hand"), "_hand", n_partitions
    )


def _stage_unit_vectors(vectors: DataFrame, n_entries: int) -> StagedPartitions:
    """Stage `(doc_id, terms, units)`, rarest term first, for vectors with any shared term."""
    unit_weights_sql = "transform(entries, entry -> entry.weight / norm) AS units"
    non_empty = vectors.filter("size(entries) > 0")
    return _partition_by_document(
        non_empty.selectExpr("doc_id", "entries.term AS terms", unit_weights_sql),
        n_entries,
    )


def _read_vectors(
    partitions: StagedPartitions, partition_ids: Iterable[int] | None = None
) -> Iterator[SparseVectors]:
    tables = map(
        partitions.read, range(partitions.n) if partition_ids is None else partition_ids
    )
    return map(SparseVectors, filter(None, tables))


def _find_candidate_pairs(
    vectors: DataFrame, n_entries: int, threshold: float
) -> DataFrame:
    """Return `(doc_a, doc_b, score)` for a superset of the pairs with similarity >= `threshold`.

    The vectors are partitioned and staged once. Each task compares its partition with itself and
    with half of the others, reading them directly, so neither candidates nor vectors are shuffled.
    """
    partitions = _stage_unit_vectors(vectors, n_entries)
    cutoff = threshold * (1 - RARE_TERM_SHARE)

    def compare_partition(partition_id: int) -> Iterator[pa.Table]:
        if rows := partitions.read(partition_id):
            block = IndexedBlock(rows)
            other_ids = (
                i
                for i in range(partitions.n)
                if i != partition_id and (i + partition_id) % 2 == (i < partition_id)
            )
            shards = itertools.chain([block], _read_vectors(partitions, other_ids))
            yield from block.close_pairs(shards, threshold, cutoff)

    schema = "doc_a {0}, doc_b {0}, score double".format(dict(vectors.dtypes)["doc_id"])
    return map_partition_ids(
        vectors.sparkSession, partitions.n, compare_partition, schema
    ).selectExpr(
        "least(doc_a, doc_b) AS doc_a", "greatest(doc_a, doc_b) AS doc_b", "score"
    )


def find_similar_groups(
    index: SearchIndex, threshold: float = 0.5
) -> tuple[DataFrame, DataFrame]:
    """Find all similar documents, grouping duplicates to keep the output small.

    Returns two DataFrames: `(group_id, doc_id, n_copies)` groups documents with identical term
    frequencies, and `(doc_a, doc_b, score)` links group ids with cosine similarity >= `threshold`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vectors, totals = stage_with_totals(_weight_vectors(index), **VECTOR_TOTALS)
    groups = stage(
        vectors.groupBy("digest").agg(
            F.expr("min(doc_id) AS group_id"), F.expr("count(*) AS n_copies")
        )
    )
    deduplicated = vectors.join(
        groups.selectExpr("group_id AS doc_id"), "doc_id", "semi"
    )
    candidate_pairs = _find_candidate_pairs(deduplicated, totals["entries"], threshold)
    group_members = lookup(vectors, groups, "digest").select(
        "group_id", "doc_id", "n_copies"
    )
    return group_members, stage(candidate_pairs).filter(
        f"round(score, 6) >= {threshold}"
    )


def find_grouped_pairs(index: SearchIndex, threshold: float = 0.5) -> DataFrame:
    """Return `find_similar_groups` results as one table `(doc_a, doc_b, kind, score, n_a, n_b)`.

    Each group is represented by its smallest id. Rows of kind `copy` link the representative to
    each other member, and rows of kind `similar` link two representatives. `n_a` and `n_b` are the
    group sizes.
    """
    group_members, group_pairs = find_similar_groups(index, threshold)
    group_sizes = group_members.filter("doc_id = group_id").select(
        "group_id", "n_copies"
    )
    for side in "ab":
        group_pairs = lookup(
            group_pairs, group_sizes.toDF(f"doc_{side}", f"n_{side}"), f"doc_{side}"
        )
    duplicates = group_members.filter("doc_id != group_id")
    return group_pairs.selectExpr(
        "doc_a", "doc_b", "'similar' AS kind", "score", "n_a", "n_b"
    ).union(
        duplicates.selectExpr(
            "group_id", "doc_id", "'copy'", "1D", "n_copies", "n_copies"
        )
    )


def find_similar_pairs(index: SearchIndex, threshold: float = 0.5) -> DataFrame:
    """Find exactly the document pairs with cosine similarity >= `threshold`.

    Returns `(doc_a, doc_b, score)` with `doc_a < doc_b`. Each group of duplicates is compared once
    and expanded into document pairs only in the output, with the expansion spread across tasks.
    """
    group_members, group_pairs = find_similar_groups(index, threshold)
    group_sizes = group_members.filter("doc_id = group_id").select(
        "group_id", "n_copies"
    )
    self_pairs = group_sizes.filter("n_copies > 1").selectExpr(
        "group_id", "group_id", "1D"
    )
    pairs = group_pairs.union(self_pairs).toDF("group_a", "group_b", "score")
    for side in "ab":
        group_col = f"group_{side}"
        member_col = f"member_{side}"
        size_col = f"size_{side}"
        pairs_with_size = lookup(
            pairs, group_sizes.toDF(group_col, size_col), group_col
        )
        pairs = sharded_join(
            pairs_with_size,
            group_members.toDF(group_col, member_col, size_col),
            group_col,
            size_col,
            member_col,
        )
    return pairs.filter("group_a != group_b OR member_a < member_b").selectExpr(
        "least(member_a, member_b) AS doc_a",
        "greatest(member_a, member_b) AS doc_b",
        "score",
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(
        pairs.filter("doc_a != doc_b"), ["doc_a"], [score_desc("score"), "doc_b"], k
    )


def _stage_champion_lists(vectors: DataFrame, depth: int) -> StagedPartitions:
    """Stage each term's top `depth` postings by normalised weight, as `(doc_id, terms, units)`."""
    unit_weights = (
        repartition_small_scan(vectors, "doc_id")
        .selectExpr("doc_id", "norm", "inline(entries)")
        .selectExpr("doc_id", "term", "weight / norm AS unit")
    )
    champions, totals = stage_with_totals(
        top_k(unit_weights, ["term"], [F.desc("unit"), "doc_id"], depth)
        .groupBy("doc_id")
        .agg(F.expr("collect_list(struct(term, unit)) AS entries")),
        **VECTOR_TOTALS,
    )
    champion_vectors = champions.selectExpr(
        "doc_id", "entries.term AS terms", "entries.unit AS units"
    )
    return _partition_by_document(champion_vectors, totals["entries"])


def _neighbours(
    vectors: DataFrame,
    queries: StagedPartitions,
    corpus: StagedPartitions,
    k: int,
    champion_lists: StagedPartitions | None = None,
    depth: int = 0,
) -> DataFrame:
    """Return `(doc_a, doc_b, score, rank)` for each query's top `k` neighbours in `corpus`.

    `queries` and `corpus` are both staged from `vectors`. With `champion_lists`, only the top
    `depth` documents on those postings are fully scored; otherwise the search is exact.
    """

    def search_partition(partition_id: int) -> Iterable[pa.Table]:
        if not (rows := queries.read(partition_id)):
            return []
        if champion_lists:
            return IndexedBlock(rows).neighbours(
                _read_vectors(champion_lists), _read_vectors(corpus), depth, k
            )
        shards = (
            shard.postings("doc_id", "term", "unit") for shard in _read_vectors(corpus)
        )
        return best_in_shards(
            shards, SparseVectors(rows).postings("query_id", "term", "share"), k + 1
        )

    schema = "query_id {0}, doc_id {0}, score double".format(
        dict(vectors.dtypes)["doc_id"]
    )
    pairs = map_partition_ids(vectors.sparkSession, queries.n, search_partition, schema)
    return _top_k_neighbours(pairs.toDF("doc_a", "doc_b", "score"), k)


def find_exact_neighbours(
    index: SearchIndex, doc_filter: str, k: int = 10
) -> DataFrame:
    """Find the exact top `k` neighbours of each `doc_id` matching the SQL predicate `doc_filter`.

    Returns `(doc_a, doc_b, score, rank)`.
    """
    vectors = index.normalise(index.weights().filter(doc_filter))
    batch = QueryBatch.of(
        vectors.selectExpr("*", "doc_id AS query_id", "'cosine' AS mode")
    )
    hits = cosine_hits(index, batch, k + 1)
    return _top_k_neighbours(
        hits.selectExpr("query_id AS doc_a", "doc_id AS doc_b", "score"), k
    )


def _log_e_value(
    approx_hits: DataFrame, exact_hits: DataFrame, quality: float, k: int
) -> float:
    """Return the log e-value for approximate scores exceeding a `quality` fraction of exact scores.

    This is a betting-based test with one bet per randomly sampled document. If the approximate
    scores do not exceed that fraction on average, Markov's inequality bounds the probability of
    the e-value reaching `w` by `1 / w` (Waudby-Smith and Ramdas, 2024).
    """
    signed_scores = approx_hits.selectExpr("doc_a", "score").union(
        exact_hits.selectExpr("doc_a", f"-{double_literal(quality)} * score")
    )
    log_factors = signed_scores.groupBy("doc_a").agg(
        F.expr(f"log1p(sum(score) / {k}) AS won")
    )
    return log_factors.selectExpr("coalesce(sum(won), 0)").first()[0]


def find_nearest_neighbours(
    index: SearchIndex,
    k: int = 10,
    quality: float = 0.9,
    failure_prob: float = 1e-4,
    n_exact: int = 1500,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each document.

    Returns `(doc_a, doc_b, score, rank)`, where `score` is the exact cosine similarity. On any
    corpus, the scores sum to at least a `quality` fraction of the optimal total with probability
    at least `1 - failure_prob`.

    Candidates come from per-term champion lists, and results are validated against an exact search
    on a random sample of about `n_exact` documents. The list depth and sample size both double
    until validation passes, falling back to exact search once the sample covers the corpus.
    """
    vectors, totals = stage_with_totals(
        _weight_vectors(index).drop("digest"), **VECTOR_TOTALS
    )
    index = replace(index, stored_norms=vectors.select("doc_id", "norm"))
    corpus = None
    for attempt in itertools.count():
        depth = (k + 2) << attempt
        sample_size = n_exact << attempt
        if sample_size >= totals["docs"]:
            return find_exact_neighbours(index, "true", k)
        corpus = corpus or _stage_unit_vectors(vectors, totals["entries"])
        champion_lists = _stage_champion_lists(vectors, depth)
        # Each task holds its documents' candidate lists in memory as well as their entries.
        workload = max(totals["entries"], totals["docs"] * depth)
        sample_filter = f"pmod(xxhash64(doc_id), {totals['docs']}) < {sample_size}"
        min_parallel_workload = min(
            workload,
            TILE_ENTRIES * vectors.sparkSession.sparkContext.defaultParallelism,
        )
        sample_workload = max(
            min_parallel_workload, workload * sample_size // totals["docs"]
        )
        sample = _stage_unit_vectors(vectors.filter(sample_filter), sample_workload)
        exact_hits = stage(_neighbours(vectors, sample, corpus, k))
        approx_hits = _neighbours(vectors, sample, corpus, k, champion_lists, depth)
        # Alpha spending: each attempt uses half of the remaining failure probability.
        min_log_e_value = math.log(2 ** (attempt + 1) / failure_prob)
        if _log_e_value(approx_hits, exact_hits, quality, k) >= min_log_e_value:
            unsampled = _stage_unit_vectors(
                vectors.filter(f"NOT {sample_filter}"), workload
            )
            return exact_hits.union(
                stage(_neighbours(vectors, unsampled, corpus, k, champion_lists, depth))
            )
