"""Resample a corpus to target domain weights under soft domain membership, using Spark SQL.

A classifier trained on labelled documents assigns each document a posterior over the domains, and
the document's tokens count towards each domain in that proportion. Projected gradient descent then
fits a sampling rate for every document, minimising the squared error between each domain's
expected token count and its target. In this module, a token is a word.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import (
    double_literal,
    is_in,
    string_array_literal,
    text_literal,
)
from inkweave.functions.text import extract_matches
from inkweave.llm.corpus import (
    WORD,
    draw,
    stage_for_join,
    sample_training_documents,
    sanitise_text,
)
from inkweave.plans.parallelism import repartition_small_scan
from inkweave.plans.staging import RollingCheckpoint, stage, stage_with_totals

# Words are hashed into this many features, which bounds the size of the broadcast model.
N_FEATURES = 2**16
# Smoothing weight of the all-domain word frequencies in each domain's word frequencies.
BACKGROUND_FRACTION = 0.1
STEPS_PER_STAGE = 4
# Gradient descent stops when every domain's error is within this fraction of the total target,
TOLERANCE = 1e-4
# or when the optimality gap is at most this fraction of the squared error.
OPTIMALITY_TOLERANCE = 1e-4
# Each iteration tries gradient steps of these sizes and Newton steps with these damping factors.
STEP_SIZES = (1, 4, 32, 256, 4096)
DAMPING_FACTORS = (1e-2, 1e-3, 1e-4, 1e-5, 1e-6, 1e-9)


def _extract_features(texts: DataFrame, key: str) -> DataFrame:
    """Return `(key, feature)` per word; a text without words gets one row with a null feature."""
    words = texts.selectExpr(
        key, f"explode_outer({extract_matches('text', WORD)}) AS word"
    )
    return words.selectExpr(
        key, f"if(word IS NULL, NULL, pmod(hash(word), {N_FEATURES})) feature"
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial Naive Bayes over hashed words.

    `evidence` holds the per-domain log-likelihoods as `(feature, d0, d1, ...)`.
    """

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    evidence: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        max_training_documents: int = 20_000,
    ) -> DomainClassifier:
        """Train on at most `max_training_documents` rows of `labels (doc_id, domain)`.

        Labels outside `domains` are ignored. A domain without labelled words gets a zero prior, so
        no document belongs to it. If no domain has labelled words, all memberships are uniform.
        """
        valid_labels = labels.selectExpr("doc_id", "string(domain) AS domain")
        valid_labels = valid_labels.filter(is_in("domain", domains))
        sample = sample_training_documents(
            documents, valid_labels, max_training_documents
        )
        columns = [f"d{i}" for i in range(len(domains))]
        count_exprs = (
            F.expr(f"count_if(label = {text_literal(domain)}) AS {column}")
            for domain, column in zip(domains, columns, strict=True)
        )
        counts, domain_totals = stage_with_totals(
            _extract_features(sample, "label")
            .dropna()
            .groupBy("feature")
            .agg(*count_exprs),
            **{column: f"coalesce(sum({column}), 0)" for column in columns},
        )
        total = sum(domain_totals.values())
        background_sql = (
            f"{BACKGROUND_FRACTION}D * ({' + '.join(columns)}) / {max(total, 1)}"
        )
        log_likelihoods = (
            f"ln({1 - BACKGROUND_FRACTION}D * {column} / {max(domain_totals[column], 1)} + {background_sql}) AS {column}"
            for column in columns
        )
        priors = tuple(
            domain_totals[column] / total if total else 1 / len(columns)
            for column in columns
        )
        return cls(
            tuple(domains),
            priors,
            stage(counts.selectExpr("feature", *log_likelihoods)),
        )

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Return `(doc_id, n_tokens, memberships)` with one posterior per domain, in domain order.

        Words are far from independent, so the log-likelihood is divided by the square root of the
        word count. A text without known words gets the priors. Rows that share an id, including
        null, are treated as one document.
        """
        texts = repartition_small_scan(
            documents.select("doc_id", sanitise_text().alias("text")), "doc_id"
        )
        sum_exprs = (
            F.expr(f"coalesce(sum(d{i}), 0) AS d{i}") for i in range(len(self.priors))
        )
        scores_sql = ", ".join(
            (
                f"{double_literal(math.log(prior))} + d{i} / sqrt(greatest(n_tokens, 1))"
                if prior
                else "double('-inf')"
            )
            for i, prior in enumerate(self.priors)
        )
        softmax_steps = (
            f"array({scores_sql}) AS scores",
            "transform(scores, score -> exp(score - array_max(scores))) AS odds",
            "transform(odds, x -> round(x / aggregate(odds, 0D, (a, b) -> a + b), 9)) memberships",
        )
        df = (
            _extract_features(texts, "doc_id")
            .join(F.broadcast(self.evidence), "feature", "left")
            .groupBy("doc_id")
            .agg(F.expr("count(feature) AS n_tokens"), *sum_exprs)
        )
        for step in softmax_steps:
            df = df.selectExpr("doc_id", "n_tokens", step)
        return df


def _domain_tokens_sql(n_domains: int, rate: str = "1") -> str:
    """Build SQL for the array of tokens per domain; `{}` in `rate` is filled by the membership."""
    memberships = (f"memberships[{i}]" for i in range(n_domains))
    sums = (
        f"coalesce(sum({rate.format(membership)} * n_tokens * {membership}), 0)"
        for membership in memberships
    )
    return f"array({', '.join(f'round({total}, 3)' for total in sums)})"


def _compute_token_targets(
    supply: Sequence[float],
    capacity: Sequence[float],
    weights: Sequence[float],
    total_tokens: float | None,
) -> list[float]:
    """Return the target token count per domain, redistributing the weight of empty domains."""
    weights = [
        weight if tokens > 0 else 0
        for weight, tokens in zip(weights, supply, strict=True)
    ]
    if not any(weights):
        return [0.0] * len(weights)
    fractions = [weight / sum(weights) for weight in weights]
    if total_tokens is None:
        limits = [
            n / fraction
            for n, fraction in zip(capacity, fractions, strict=True)
            if n and fraction
        ]
        total_tokens = min([sum(supply), *limits])
    return [fraction * total_tokens for fraction in fractions]


def _projection_sql(direction: np.ndarray) -> str:
    """Build SQL for the dot product of a document's memberships and a per-domain `direction`."""
    terms = (
        f"memberships[{i}] * {float(f'{x:.9g}')!r}D" for i, x in enumerate(direction)
    )
    return f"({' + '.join(terms)})"


def _compute_gap_and_hessian(
    rates_df: DataFrame, gradient: np.ndarray, max_rate: float
) -> tuple[float, np.ndarray]:
    """Return the optimality gap (a bound on further error reduction) and the free-rate Hessian."""
    indices = range(len(gradient))
    hessian_sql = ", ".join(
        f"round(sum(if(room = 0, 0, n_tokens * memberships[{i}] * memberships[{j}])), 6)"
        for i in indices
        for j in indices
    )
    gap, hessian = (
        rates_df.selectExpr("*", f"{_projection_sql(gradient)} AS slope")
        .selectExpr(
            "*", f"if(slope > 0, rate, rate - {double_literal(max_rate)}) AS room"
        )
        .selectExpr("2 * sum(n_tokens * slope * room)", f"array({hessian_sql})")
        .first()
    )
    return gap, np.reshape(hessian, (len(indices), -1))


def fit_sampling_rates(
    memberships_df: DataFrame,
    supply: Sequence[float],
    targets: Sequence[float],
    max_rate: float,
) -> tuple[DataFrame, np.ndarray]:
    """Add a `rate` column that minimises the sum of `(tokens - target)^2 / supply` over domains.

    Also returns each domain's residual, `tokens - target`. Distances between rates are weighted by
    token count, so the gradient is 1-Lipschitz and a unit step always reduces the error. However,
    convergence is slow when memberships are similar. Each iteration therefore also evaluates larger
    steps and damped Newton steps based on the small domains x domains Hessian, all in one
    aggregation, and takes the best. Only sums per domain or domain pair are sent to the driver.
    """
    checkpoint = RollingCheckpoint()
    scale = np.where(np.array(supply) > 0, supply, 1)
    targets = np.array(targets)
    uniform_rate = min(max_rate, sum(targets) / sum(supply) if sum(supply) else 1)
    rates_df = memberships_df.withColumn("rate", F.lit(float(uniform_rate)))
    residual = uniform_rate * np.array(supply) - targets
    for step in itertools.count(1):
        if np.abs(residual).max() <= TOLERANCE * sum(targets):
            break
        error = (residual**2 / scale).sum()
        gap, hessian = _compute_gap_and_hessian(rates_df, residual / scale, max_rate)
        if gap <= OPTIMALITY_TOLERANCE * error:
            break
        directions = [step_size * residual / scale for step_size in STEP_SIZES]
        directions += [
            np.linalg.solve(hessian + np.diag(d * scale), residual)
            for d in DAMPING_FACTORS
        ]
        trial_exprs = [
            f"least(greatest(rate - {_projection_sql(direction)}, 0), {double_literal(max_rate)})"
            for direction in directions
        ]
        trial_totals = (
            rates_df.selectExpr(
                "*", f"posexplode(array({', '.join(trial_exprs)})) AS (trial, tried)"
            )
            .groupBy("trial")
            .agg(F.expr(_domain_tokens_sql(len(supply), "tried")))
        )
        trial_residuals = (
            np.array([tokens for _, tokens in sorted(trial_totals.collect())]) - targets
        )
        trial_errors = (trial_residuals**2 / scale).sum(axis=1)
        if trial_errors.min() >= error:
            break
        rates_df = rates_df.withColumn(
            "rate", F.expr(trial_exprs[trial_errors.argmin()])
        )
        residual = trial_residuals[trial_errors.argmin()]
        if step % STEPS_PER_STAGE == 0:
            rates_df, _ = checkpoint.advance(rates_df)
    return rates_df, residual


def build_mixing_plan(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    max_rate: float = 4.0,
    total_tokens: float | None = None,
    seed: int = 1,
) -> DataFrame:
    """Return `(doc_id, n_tokens, domain, memberships, rate, n_copies, miss)` for each document.

    `rate`, from 0 to `max_rate`, is the document's expected number of copies in the mixture, and
    `n_copies` rounds it up or down based on a hash of the id. `total_tokens` is the target mixture
    size; it defaults to the most that `weights` and `max_rate` allow, capped at the corpus size.
    `domain` is the most likely domain, with ties going to the first. Rows that share an id,
    including null, are treated as one document with their combined tokens. A text without words is
    sampled like an average document.

    `miss` is the same in all rows: the largest deviation of any domain from its target, as a
    fraction of the total target. It exceeds `TOLERANCE` only if the targets are infeasible.
    """
    if min(weights.values(), default=-1) < 0 or not set(weights) <= set(
        classifier.domains
    ):
        raise ValueError(
            "give non-negative weights for domains that the classifier knows"
        )
    memberships_df, token_totals = stage_with_totals(
        classifier.memberships(documents),
        supply=_domain_tokens_sql(len(classifier.domains)),
        own=_domain_tokens_sql(
            len(classifier.domains), "int({} = array_max(memberships))"
        ),
    )
    # Capacity counts only documents for which the domain is the most likely. Its small memberships
    # elsewhere are sampled with other domains, so a target relying on them would converge slowly.
    supply = token_totals["supply"]
    capacity = [max_rate * own_tokens for own_tokens in token_totals["own"]]
    domain_weights = [weights.get(domain, 0) for domain in classifier.domains]
    targets = _compute_token_targets(supply, capacity, domain_weights, total_tokens)
    argmax_sql = "int(array_position(memberships, array_max(memberships)))"
    rates_df, residual = fit_sampling_rates(memberships_df, supply, targets, max_rate)
    return rates_df.selectExpr(
        "doc_id",
        "n_tokens",
        f"element_at({string_array_literal(classifier.domains)}, {argmax_sql}) AS domain",
        "memberships",
        "rate",
        f"int(floor(rate) + int({draw(seed)} < rate % 1)) AS n_copies",
        f"{double_literal(round(np.abs(residual).max() / (sum(targets) or 1), 9))} AS miss",
    )


def apply_mixing_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixture by repeating each row of `documents` `n_copies` times, as set in `plan`."""
    copy_counts, _ = stage_for_join(
        plan.filter("n_copies > 0").select("doc_id", "n_copies")
    )
    nested_df = documents.select(F.struct("*").alias("row"))
    return (
        nested_df.join(copy_counts, F.expr("row.doc_id <=> doc_id"))
        .selectExpr("row", "explode(sequence(1, n_copies))")
        .select("row.*")
    )
