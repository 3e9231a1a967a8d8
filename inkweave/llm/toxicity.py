"""Score documents for toxicity by fuzzy matching against a lexicon learned from labels.

Terms are words, in any language, that are significantly overrepresented in documents labelled
toxic. Levenshtein automata match their misspellings, and the context of each match distinguishes
abuse from quotation. A small logistic regression converts the matches to a probability. It is
fitted on out-of-fold features, so terms that overfit the training set do not bias it. The lexicon
is never broadcast: tasks read it one shard at a time, so it can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import double_literal, is_in
from inkweave.llm.abuse import (
    MAX_CACHED_SHARDS,
    AbuseScorer,
    normalise_words,
    compute_context_scores,
)
from inkweave.llm.batches import (
    Words,
    to_list_array,
    map_texts,
    broadcast_singleton,
    bounded_cache,
    sigmoid,
    slice_texts,
)
from inkweave.llm.corpus import sample_training_documents
from inkweave.llm.fuzzy_lexicon import FuzzyLexicon
from inkweave.llm.superminhash import compute_shingle_sets, compute_signatures
from inkweave.plans.parallelism import repartition_small_scan
from inkweave.plans.staging import stage, stage_with_totals
from inkweave.plans.tiles import (
    StagedPartitions,
    stage_hash_partitions,
    stage_partitions,
)
from inkweave.sources.tables import create_literal_table

# Common English insults, included as terms unless the labelled data contradicts them.
SEED_TERMS = frozenset(
    """asshole bastard bitch cretin disgusting dumb dumbass idiot imbecile jerk loser moron
    pathetic scum scumbag stupid worthless""".split()
)
# Pseudo-count of toxic documents added to each seed term.
SEED_DOCUMENTS = 4
# Prior expectation of the number of terms in the vocabulary.
EXPECTED_TERMS = 50
MIN_WEIGHT = 0.1
SHARD_TERMS = 5000
TYPO_RATE = 0.02
# One lexicon is trained per held-out fold, plus a final one on all data with index `ALL_FOLDS`.
N_FOLDS = ALL_FOLDS = 4
N_DEDUP_HASHES = 3
# Mean and precision of the Gaussian prior on the coefficients of `AbuseScorer.features`.
PRIOR_COEFFICIENTS = (-4.0, 2.0, 2.0, 0.0)
PRIOR_PRECISION = 0.5


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Remove near-duplicate documents from the sample and return `(label, text, fold)`.

    Otherwise every rare word in a heavily duplicated toxic text would look like a term. A document
    is kept if, for each of its MinHash values, it has the lowest `doc_id` with that value and label.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        signatures = compute_signatures(
            compute_shingle_sets(texts), N_DEDUP_HASHES
        ).view(np.int64)
        return to_list_array(signatures.ravel(), np.full(len(texts), N_DEDUP_HASHES))

    sample = stage(
        sample.withColumn("hashes", map_texts(compute_minhashes, "array<bigint>"))
    )
    retained_ids = (
        sample.selectExpr("doc_id", "label", "posexplode(hashes) AS (place, value)")
        .groupBy("label", "place", "value")
        .agg(F.expr("min(doc_id) AS doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(f"count = {N_DEDUP_HASHES}")
    )
    return repartition_small_scan(
        sample.join(F.broadcast(stage(retained_ids)), "doc_id", "semi"), "doc_id"
    ).selectExpr("label", "text", f"int(pmod(hashes[0], {N_FOLDS})) AS fold")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies by label and fold, skipping uses discounted by context."""
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            words = Words.of(batch["text"][chunk])
            cells = batch["cell"][chunk].to_numpy()
            normalised = normalise_words(words)
            encoded = normalised.dictionary_encode()
            n_words = len(encoded.dictionary)
            is_direct_use = (
                compute_context_scores(words, normalised, np.arange(len(words.codes)))
                >= 1
            )
            doc_word_keys = (
                words.rows * n_words + encoded.indices.to_numpy()[words.codes]
            )
            rows, codes = np.divmod(
                np.unique(doc_word_keys[is_direct_use], return_counts=True)[0],
                max(1, n_words),
            )
            counts = np.bincount(
                cells[rows] * n_words + codes, minlength=2 * N_FOLDS * n_words
            )
            columns = [
                encoded.dictionary,
                *counts.astype(np.int32).reshape(2 * N_FOLDS, n_words),
            ]
            yield pa.record_batch(
                columns, ["word", *(f"n{i}" for i in range(2 * N_FOLDS))]
            )


def _build_vocabulary(
    sample: DataFrame, seed_terms: Collection[str]
) -> tuple[DataFrame, float, float]:
    """Return `(word, counts, clean, toxic)`, the toxic base rate and a term's prior log odds."""
    count_cols = [f"n{cell}" for cell in range(2 * N_FOLDS)]
    schema = ", ".join(["word string", *(f"{name} int" for name in count_cols)])
    seed_rows = create_literal_table(
        sample.sparkSession,
        [(seed, *[0] * len(count_cols)) for seed in seed_terms],
        schema,
    )
    vocabulary, totals = stage_with_totals(
        sample.selectExpr("text", f"label * {N_FOLDS} + fold AS cell")
        .mapInArrow(_count_words, schema)
        .union(seed_rows)
        .filter("word != ''")
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .selectExpr(
            "word",
            f"array({', '.join(count_cols)}) AS counts",
            f"{' + '.join(count_cols[:N_FOLDS])} AS clean",
            f"{' + '.join(count_cols[N_FOLDS:])} AS toxic",
        ),
        share="(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(toxic + clean), 0) + 2)",
        size="count_if(toxic + clean > 1)",
    )
    prior_log_odds = math.log(
        EXPECTED_TERMS / max(totals["size"], 100 * EXPECTED_TERMS)
    )
    return vocabulary, totals["share"], prior_log_odds


def _expand_by_fold(words: DataFrame) -> DataFrame:
    """Repeat each row per `left_out` fold, excluding that fold from `clean` and `toxic`."""
    fold_exprs = [
        f"{i}, clean - counts[{i}], toxic - counts[{N_FOLDS + i}]"
        for i in range(N_FOLDS)
    ]
    fold_exprs.append(f"{ALL_FOLDS}, clean, toxic")
    stack_expr = (
        f"stack({len(fold_exprs)}, {', '.join(fold_exprs)}) AS (left_out, clean, toxic)"
    )
    return words.selectExpr("* EXCEPT (counts, clean, toxic)", stack_expr)


def _compute_term_weights(
    vocabulary: DataFrame,
    seed_terms: Collection[str],
    base_rate: float,
    prior_log_odds: float,
) -> DataFrame:
    """Return `(left_out, term, n_uses, weight)`.

    The weight is the word's smoothed toxic rate times the posterior probability that it is a term.
    """
    is_seed = is_in("word", seed_terms)
    base_rate = double_literal(base_rate)
    log_odds = f"""{double_literal(prior_log_odds)} + n * ln(purity / {base_rate})
        + clean * ln((1 - purity) / (1 - {base_rate}))"""
    return (
        _expand_by_fold(vocabulary.filter(f"toxic > 1 OR {is_seed}"))
        .selectExpr("*", f"toxic + if({is_seed}, {SEED_DOCUMENTS}, 0) AS n")
        .filter("n > greatest(clean, 1)")
        .selectExpr("*", "(n + 0.5D) / (n + clean + 1) AS purity")
        .selectExpr(
            "left_out",
            "word AS term",
            "toxic AS n_uses",
            f"purity / if({is_seed}, 1, 1 + exp(-({log_odds}))) AS weight",
        )
        .filter(f"weight >= {MIN_WEIGHT}")
    )


def _fuzzy_match_terms(
    vocabulary: DataFrame, term_shards: StagedPartitions
) -> DataFrame:
    """Return each `vocabulary` row once for every `term` that its word fuzzy-matches."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @bounded_cache(MAX_CACHED_SHARDS)
        def load_shard(shard_id: int) -> tuple[list[str], FuzzyLexicon]:
            terms = (
                rows["term"].to_pylist() if (rows := term_shards.read(shard_id)) else []
            )
            return terms, FuzzyLexicon(terms)

        for batch in batches:
            for terms, lexicon in map(load_shard, range(term_shards.n)):
                matches = enumerate(map(lexicon.disguised, batch["word"].to_pylist()))
                pairs = [
                    (row, terms[term_id])
                    for row, word_matches in matches
                    for term_id in dict(word_matches)
                ]
                if pairs:
                    rows, matched_terms = zip(*pairs, strict=True)
                    yield batch.take(pa.array(rows)).append_column(
                        "term", pa.array(matched_terms)
                    )

    schema = f"{vocabulary.schema.toDDL()}, term string"
    return repartition_small_scan(vocabulary, "word").mapInArrow(
        match_partition, schema
    )


def _build_lexicons(
    sample: DataFrame, seed_terms: Collection[str], shard_terms: int
) -> tuple[DataFrame, int]:
    """Return `(left_out, term, weight, trust, harmless)` and the number of shards per lexicon.

    Words seen exactly once estimate the frequency of unseen words (Good, 1953), so a term's `trust`
    decreases with the number of its fuzzy matches that occur in exactly one clean document.
    """
    vocabulary, base_rate, prior_log_odds = _build_vocabulary(sample, seed_terms)
    terms = stage(
        _compute_term_weights(vocabulary, seed_terms, base_rate, prior_log_odds)
    )
    distinct_terms = terms.select("term").distinct()
    shards = stage_hash_partitions(
        distinct_terms, "term", distinct_terms.count(), shard_terms
    )
    neighbours = (
        _expand_by_fold(_fuzzy_match_terms(vocabulary, shards))
        .join(
            terms.selectExpr("left_out", "term AS word"), ["left_out", "word"], "anti"
        )
        .groupBy("left_out", "term")
        .agg(
            F.expr("sum(if(clean = 0, toxic, 0)) AS n_typos"),
            F.expr("count_if(clean = 1) AS n_accidents"),
            F.expr("sort_array(collect_list(if(clean > 0, word, NULL))) AS harmless"),
        )
    )
    true_matches = f"1 + {TYPO_RATE}D * n_uses + coalesce(n_typos, 0)"
    trust_expr = (
        f"({true_matches}) / ({true_matches} + coalesce(n_accidents, 0)) AS trust"
    )
    term_stats = terms.join(neighbours, ["left_out", "term"], "left")
    return (
        stage(
            term_stats.selectExpr("left_out", "term", "weight", trust_expr, "harmless")
        ),
        shards.n,
    )


def _build_feature_column(get_scorer: Callable[[], AbuseScorer]) -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        features = get_scorer().features(texts)
        return to_list_array(features.ravel(), np.full(len(texts), features.shape[1]))

    return map_texts(extract_features, "array<double>").alias("features")


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return MAP logistic regression coefficients, using Newton's method with clipped steps."""
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - labels) + PRIOR_PRECISION * (
            coefficients - prior
        )
        hessian = (features.T * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + PRIOR_PRECISION * np.eye(len(prior)), gradient)
        coefficients -= step / max(1, 2 * np.abs(step).max())
    return coefficients.round(6)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier whose scores depend only on the text.

    `lexicon` has columns `(term, weight, trust, harmless)`, `meter` returns its `AbuseScorer`, and
    `coefficients` holds the logistic regression weights for that scorer's features.
    """

    lexicon: DataFrame
    meter: Callable[[], AbuseScorer]
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        seed_terms: Collection[str] = SEED_TERMS,
        max_training_documents: int = 20_000,
        shard_terms: int = SHARD_TERMS,
    ) -> ToxicityModel:
        """Train on at most `max_training_documents` documents that have `(doc_id, toxic)` labels.

        The lexicon keeps every term supported by the data, along with every harmless word that
        resembles one, in shards of about `shard_terms` terms. Null labels are ignored. Without
        labels, the model falls back to the lowercase `seed_terms` and the prior coefficients.
        """
        int_labels = labels.selectExpr("doc_id", "int(boolean(toxic))")
        sample = _deduplicate_sample(
            sample_training_documents(documents, int_labels, max_training_documents)
        )
        lexicons, n_shards = _build_lexicons(sample, frozenset(seed_terms), shard_terms)
        sharded = lexicons.selectExpr(
            "*", f"left_out * {n_shards} + pmod(xxhash64(term), {n_shards}) AS shard"
        )
        shards = stage_partitions(sharded, "shard", n_shards * (N_FOLDS + 1))
        scorer_factory = partial(AbuseScorer, shards)
        scorers = [
            broadcast_singleton(
                sample.sparkSession,
                scorer_factory,
                range(first_shard, first_shard + n_shards),
            )
            for first_shard in range(0, shards.n, n_shards)
        ]
        fold_features = (
            sample.filter(f"fold = {fold}").select(
                "label", _build_feature_column(scorers[fold])
            )
            for fold in range(N_FOLDS)
        )
        out_of_fold = reduce(DataFrame.union, fold_features).toArrow()
        features = np.reshape(
            out_of_fold["features"].to_pylist(), (-1, len(PRIOR_COEFFICIENTS))
        )
        lexicon = lexicons.filter(f"left_out = {ALL_FOLDS}").drop("left_out")
        return cls(
            lexicon,
            scorers[ALL_FOLDS],
            _fit_logistic(features, out_of_fold["label"].to_numpy()),
        )

    def probability(self) -> Column:
        """Return a column with the probability that `text` is toxic."""
        get_scorer = self.meter
        coefficients = self.coefficients
        return map_texts(
            lambda texts: pa.array(
                sigmoid(get_scorer().features(texts) @ coefficients)
            ),
            "double",
        )

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `(doc_id, score, predicted)` for every row, including duplicates.

        `predicted` is 1 if `score >= threshold`. Null and empty texts get the same score as any
        other text with no matching terms.
        """
        texts = repartition_small_scan(documents.select("doc_id", "text"))
        scored = texts.select("doc_id", self.probability().alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out documents predicted to be toxic, without a shuffle."""
        return documents.filter(self.probability() < threshold)
