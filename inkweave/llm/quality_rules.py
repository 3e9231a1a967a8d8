"""Quality rules with adaptive thresholds per language and source, implemented in pure Spark SQL.

Long words are normal in German and symbols are normal in code, so no fixed cutoff suits a whole
corpus. Each signal gets a quantile sketch per language and source, and a document is rejected if it
falls far outside its group's interquartile range (IQR). Texts are read once and never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import double_literal, text_literal
from inkweave.functions.text import extract_matches
from inkweave.llm.corpus import WORD, stage_for_join, sanitise_text, exclude_by_ids
from inkweave.llm.quantile_sketch import merge, estimate_quantiles, sketch
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import repartition_small_scan
from inkweave.plans.staging import stage

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\s]"
WINDOW_WORDS = 8
FAILS_BASE_RULES = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
GROUP_KEY = "named_struct('lang', lang, 'source', source)"


class QualitySignal(NamedTuple):
    """The ratio `count / per`.

    `grain` is its resolution: the approximate change caused by one word, line or repeated n-gram.
    """

    count: str
    per: str
    grain: str = "1 / n_words"


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words"),
    "symbols": QualitySignal("n_symbols", "n_words"),
    "capitals": QualitySignal("n_capitals", "word_chars"),
    "non_letters": QualitySignal("n_non_letters", "word_chars"),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", "1 / n_lines"),
    "repeated_windows": QualitySignal(
        "n_repeat_words", "n_words", f"{2 * WINDOW_WORDS} / n_words"
    ),
    "doubled_words": QualitySignal("n_doubled_words", "n_words"),
}


def _count_matching_chars(char_class: str) -> str:
    return f"bigint(n_chars - length(regexp_replace(text, {text_literal(char_class + '+')}, '')))"


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Replace the `words` array with `n_repeat_words`, the number of words in repeated n-grams."""
    other_columns = [column for column in df.columns if column != "words"]
    ngram_words = ", ".join(f"words[i + {offset}]" for offset in range(WINDOW_WORDS))
    ngrams_expr = f"transform(sequence(0, size(words) - {WINDOW_WORDS}), i -> concat_ws(' ', {ngram_words}))"
    steps = (
        f"if(size(words) > {WINDOW_WORDS}, {ngrams_expr}, array()) AS windows",
        """if(size(array_distinct(windows)) = size(windows), array(),
            sort_array(transform(windows, (phrase, start) -> struct(phrase, start)))) AS sorted""",
        """sort_array(filter(sorted, (this, i) ->
            this.phrase = get(sorted, i - 1).phrase OR this.phrase = get(sorted, i + 1).phrase
        ).start) AS starts""",
        f"""aggregate(
            transform(starts, (start, i) -> least({WINDOW_WORDS}, get(starts, i + 1) - start)),
            0L, (total, covered) -> total + covered) AS n_repeat_words""",
    )
    for step in steps:
        df = df.selectExpr(*other_columns, step)
    return df


def compute_text_stats(documents: DataFrame) -> DataFrame:
    """Return `(doc_id, lang, source, ...)` for each row, with the counts that the rules use.

    `word_chars` counts the code points in words, `n_dup_lines` the lines that contain a word and
    duplicate an earlier line, and `n_repeat_words` the words in 8-grams that occur more than once.
    """
    group_columns = [F.col(column).cast("string") for column in ("lang", "source")]
    texts = repartition_small_scan(
        documents.select("doc_id", *group_columns, sanitise_text().alias("text"))
    )
    text_stats = texts.selectExpr(
        "*",
        "length(text) AS n_chars",
        f"{extract_matches('text', WORD)} AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE {text_literal(WORD)}) AS lines",
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "words",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        f"{_count_matching_chars(SYMBOL_PATTERN)} AS n_symbols",
        f"{_count_matching_chars(UPPERCASE_PATTERN)} AS n_capitals",
        f"{_count_matching_chars(NON_LETTER_PATTERN)} AS n_non_letters",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "bigint(size(filter(words, (word, i) -> word = get(words, i - 1)))) AS n_doubled_words",
    )
    return _with_repeat_word_count(text_stats)


def build_signal_sketches(text_stats: DataFrame) -> DataFrame:
    """Return `(lang, source, signal, is_grain, bucket, n)` sketches over all documents with words.

    Sketches from multiple batches can be stored, unioned and passed to `compute_thresholds`.
    """
    stack_args = ", ".join(
        f"'{name}', false, {count} / {per}, '{name}', true, {grain}"
        for name, (count, per, grain) in SIGNALS.items()
    )
    signals = text_stats.filter("n_words > 0").selectExpr(
        "lang",
        "source",
        f"stack({2 * len(SIGNALS)}, {stack_args}) AS (signal, is_grain, value)",
    )
    return sketch(signals, ["lang", "source", "signal", "is_grain"], "value")


def compute_thresholds(
    sketches: DataFrame, reach: float = 6.0, min_documents: int = 100
) -> DataFrame:
    """Return `(lang, source, n_documents, <signal>_low, <signal>_high, ...)`, one row per group.

    The bounds lie `reach` times the IQR beyond the quartiles, so they are robust as long as less
    than a quarter of a group has the same defect. A group with fewer than `min_documents` falls back
    to the merged sketches of its language, then of the whole corpus. A zero IQR follows the same
    fallback order and, if still zero, is replaced by the lower quartile of the group's `grain`.
    """
    exploded = sketches.selectExpr(
        "*",
        """explode(array(
            named_struct('width', 0, 'lang', lang, 'source', source),
            named_struct('width', 1, 'lang', lang, 'source', NULL),
            named_struct('width', 2, 'lang', NULL, 'source', NULL))) AS pool""",
    )
    keys = ["pool", "signal", "is_grain"]
    quartiles = estimate_quantiles(merge(exploded, keys), keys, lower=0.25, upper=0.75)
    quartiles = quartiles.filter(f"n >= {int(min_documents)} OR pool.width = 2")
    group_pools = exploded.select("lang", "source", *keys).distinct()
    iqr_expr = """coalesce(
        min_by(upper - lower, pool.width) FILTER (WHERE upper > lower AND NOT is_grain),
        min_by(lower, pool.width) FILTER (WHERE is_grain))"""
    bound_columns = (
        F.expr(f"max(if(signal = '{name}', {bound}, NULL)) AS {name}_{side}")
        for name in SIGNALS
        for side, bound in (
            ("low", "own.lower - margin"),
            ("high", "own.upper + margin"),
        )
    )
    return (
        lookup(group_pools, quartiles, keys)
        .groupBy("lang", "source", "signal")
        .agg(
            F.expr(
                "min_by(struct(n, lower, upper), pool.width) FILTER (WHERE NOT is_grain) own"
            ),
            F.expr(f"{double_literal(reach)} * {iqr_expr} AS margin"),
        )
        .groupBy("lang", "source")
        .agg(F.expr("max(own.n) AS n_documents"), *bound_columns)
    )


def judge(
    documents: DataFrame,
    reach: float = 6.0,
    min_documents: int = 100,
    earlier_sketches: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the quality rules on `(doc_id, text, lang, source)` rows.

    Returns `(doc_id, *BASE_COUNT_COLUMNS, base_failed, kept, outliers)`. `base_failed` flags texts
    with fewer than 20 words, including null and empty ones, and texts with over 30% of their words
    in repeated n-grams. `outliers` is a comma-separated list of the signals that fall outside their
    group's bounds by more than `reach * grain`, a tolerance that stops a few unusual words from
    rejecting a short text. A document is `kept` if neither applies.

    A null language or source forms its own group, limits are inclusive, and duplicate rows are
    counted and evaluated separately.
    """
    text_stats = stage(compute_text_stats(documents))
    sketches = build_signal_sketches(text_stats)
    if earlier_sketches is not None:
        sketches = sketches.unionByName(earlier_sketches)
    thresholds = stage(compute_thresholds(stage(sketches), reach, min_documents))
    outlier_exprs = ", ".join(
        f"""CASE WHEN n_words = 0 THEN NULL
            WHEN round(greatest({name}_low - {count} / {per}, {count} / {per} - {name}_high)
                       / ({grain}), 9) > {double_literal(reach)} THEN '{name}' END"""
        for name, (count, per, grain) in SIGNALS.items()
    )
    return (
        lookup(
            text_stats.withColumn("peers", F.expr(GROUP_KEY)),
            thresholds.withColumn("peers", F.expr(GROUP_KEY)).drop("lang", "source"),
            "peers",
            "left",
        )
        .selectExpr(
            "*",
            f"{FAILS_BASE_RULES} AS base_failed",
            f"concat_ws(',', {outlier_exprs}) AS outliers",
        )
        .selectExpr(
            "doc_id",
            *BASE_COUNT_COLUMNS,
            "base_failed",
            "NOT base_failed AND outliers = '' AS kept",
            "outliers",
        )
    )


def keep(documents: DataFrame, **settings: float) -> DataFrame:
    """Drop rows with a null id, and all rows of any id for which `judge` rejects at least one row."""
    rejected_ids, _ = stage_for_join(
        judge(documents, **settings).filter("NOT kept").select("doc_id")
    )
    return exclude_by_ids(documents.filter("doc_id IS NOT NULL"), rejected_ids)
