"""Topic modelling with latent Dirichlet allocation (LDA).

Inference uses zero-order collapsed variational Bayes (CVB0; Asuncion et al., 2009). Each posting
has a distribution over topics (its topic shares), so every term and document contributes to every
update. The shares are many times larger than the corpus and are never persisted: each shard
recomputes them from the term counts of earlier updates, and its task emits only counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.operators.search.index import SearchIndex
from inkweave.operators.search.latent import LatentSpace, assign_clusters
from inkweave.operators.search.shards import (
    Shard,
    ShardedPostings,
    columns_to_list_array,
    sum_points,
)
from inkweave.plans.joins import lookup
from inkweave.plans.ranking import score_desc, top_k
from inkweave.plans.staging import RollingCheckpoint
from inkweave.plans.tiles import StagedPartitions, map_partition_ids, stage_partitions

# Dirichlet priors for the document-topic and topic-term distributions.
TOPIC_PRIOR, TERM_PRIOR = 0.1, 0.01
# Initial weight given to the topic of a document's cluster; the rest is spread uniformly.
HEAD_START = 0.8
POSTINGS_AT_ONCE = 8192

# Inputs to one update: term-topic counts partitioned by shard, and smoothed per-topic totals.
TopicUpdate = tuple[StagedPartitions, np.ndarray]


def _sum_topic_counts(
    shard: Shard, shares: np.ndarray, key_indices: np.ndarray
) -> np.ndarray:
    """Return the expected occurrence count for each topic and key."""
    tf = shard.values["tf"].to_numpy().astype(np.float64)
    return np.stack(
        [np.bincount(key_indices, tf * topic_shares) for topic_shares in shares]
    )


def _init_topic_shares(shard: Shard, n_topics: int) -> np.ndarray:
    # The last column is a uniform distribution for documents without a cluster.
    cluster_topics = np.c_[np.eye(n_topics), np.full(n_topics, 1 / n_topics)]
    shares = (HEAD_START * cluster_topics + (1 - HEAD_START) / n_topics).astype(
        np.float32
    )
    return shares.take(
        shard.values["cluster_id"].fill_null(n_topics).to_numpy(), axis=1
    )


def _update_topic_shares(
    shard: Shard,
    shares: np.ndarray,
    term_topic_counts: np.ndarray,
    topic_totals: np.ndarray,
) -> None:
    """Apply one CVB0 update to `shares` in place, using leave-one-out document and term counts."""
    doc_topic_counts = _sum_topic_counts(shard, shares, shard.docs)
    for start in range(0, len(shard.docs), POSTINGS_AT_ONCE):
        batch = slice(start, start + POSTINGS_AT_ONCE)
        weights = (
            doc_topic_counts.take(shard.docs[batch], axis=1)
            - shares[:, batch]
            + TOPIC_PRIOR
        )
        weights *= (
            term_topic_counts.take(shard.terms[batch], axis=1)
            - shares[:, batch]
            + TERM_PRIOR
        )
        weights /= topic_totals[:, None]
        shares[:, batch] = weights / weights.sum(axis=0)


def _compute_shard_topic_counts(
    postings: StagedPartitions,
    updates: Sequence[TopicUpdate],
    n_topics: int,
    key: str,
    number: int,
) -> Iterator[pa.Table]:
    """Replay `updates` on one shard and yield its topic counts `(key, point)` by term or doc_id."""
    if rows := postings.read(number):
        shard = Shard(rows)
        shares = _init_topic_shares(shard, n_topics)
        for term_counts, topic_totals in updates:
            _update_topic_shares(
                shard,
                shares,
                shard.term_vectors(term_counts.read(number)),
                topic_totals,
            )
        key_indices, key_values = (
            (shard.terms, shard.words) if key == "term" else (shard.docs, shard.doc_ids)
        )
        yield pa.table(
            {
                key: key_values,
                "point": columns_to_list_array(
                    _sum_topic_counts(shard, shares, key_indices)
                ),
            }
        )


def _aggregate_topic_counts(topic_counts: DataFrame, key: str) -> DataFrame:
    """Explode count vectors into `(key, topic_id, n, share)`; `share` is `n` normalised per key."""
    return (
        topic_counts.selectExpr(
            "*", "aggregate(point, 0D, (total, n) -> total + n) AS total"
        )
        .selectExpr(key, "total", "posexplode(point) AS (topic_id, n)")
        .selectExpr(key, "topic_id", "n", "n / total AS share")
    )


def _top_topic_words(terms: DataFrame, n_words: int) -> DataFrame:
    """Label each topic with its top `n_words` terms, ranked by frequency and exclusivity."""
    order = [score_desc("n * share * share"), "term"]
    return (
        top_k(_aggregate_topic_counts(terms, "term"), ["topic_id"], order, n_words)
        .groupBy("topic_id")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(rank, term))).term, ' ') AS words"
            )
        )
    )


def compute_topic_mixtures(
    index: SearchIndex,
    n_topics: int = 12,
    n_top_words: int = 10,
    updates: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Return `(doc_id, topic_id, share, leading_words)` per topic for each document with terms.

    A document's shares sum to 1. `leading_words` is space-separated. Topics are initialised from
    clusters in a latent space, avoiding the many updates that random initialisation needs before
    topics emerge.
    """
    latent_space = LatentSpace.fit(index, dimensions=2 * n_topics, passes=1, seed=seed)
    clustered_postings = lookup(
        index.postings, assign_clusters(latent_space, n_topics, seed), "doc_id", "left"
    )
    shards = ShardedPostings.of(clustered_postings, index.postings.count())
    smoothing = TERM_PRIOR * max(1, index.terms.count())
    checkpoint = RollingCheckpoint()
    update_history = []
    sums_sql = ", ".join(
        f"coalesce(sum(point[{topic}]), 0)" for topic in range(n_topics)
    )

    def compute_counts_by(key: str) -> DataFrame:
        count_fn = partial(
            _compute_shard_topic_counts,
            shards.parts,
            tuple(update_history),
            n_topics,
            key,
        )
        schema = f"{key} {dict(clustered_postings.dtypes)[key]}, point array<double>"
        return map_partition_ids(
            clustered_postings.sparkSession, shards.parts.n, count_fn, schema
        )

    while True:
        term_counts, totals = checkpoint.advance(
            sum_points(compute_counts_by("term"), "term", n_topics),
            sizes=f"array({sums_sql})",
        )
        if len(update_history) >= updates:
            break
        sharded_term_counts = stage_partitions(
            shards.deal(term_counts), "shard", shards.parts.n
        )
        update_history.append(
            (sharded_term_counts, np.array(totals["sizes"]) + smoothing)
        )
    topic_labels = F.broadcast(_top_topic_words(term_counts, n_top_words))
    mixtures = _aggregate_topic_counts(compute_counts_by("doc_id"), "doc_id").join(
        topic_labels, "topic_id"
    )
    return mixtures.selectExpr("doc_id", "topic_id", "share", "words AS leading_words")
