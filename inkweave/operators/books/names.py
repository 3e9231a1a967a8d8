"""Capitalisation-based name extraction from sentences or passages `(book_id, sent_no, sentence)`.

A token is a name token if it is capitalised, is not a stop word, and appears with the same spelling
mid-sentence somewhere in the same book. A mention is a maximal run of name tokens.

Only the first token of a sentence is therefore ambiguous. Capitalised runs are extracted directly
from the text, without exploding it into tokens, and only the first word of each run is looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import is_in
from inkweave.functions.text import (
    CAPITALISED_WORD_PATTERN,
    WORD_CHARACTER,
    StopWords,
    is_name_candidate,
    extract_matches,
    is_full_match,
)
from inkweave.operators.books.text import (
    BLOCK_LINES,
    split_block_edges,
    join_block_edges,
    tokenise,
)
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import run_concurrently
from inkweave.plans.staging import stage

_WHOLE_WORD = rf"{CAPITALISED_WORD_PATTERN}(?![\p{{N}}_]|-{WORD_CHARACTER})"
# A line feed marks the start of a sentence. The lookbehind allows two code units so that it also
# matches letters outside the Basic Multilingual Plane.
CAPITALISED_RUN = rf"(?=[\n\p{{Lu}}])(?<!{WORD_CHARACTER}{{1,2}}-?)\n?{_WHOLE_WORD}(?: {_WHOLE_WORD})*+"


def _extract_runs_sql(text: str) -> str:
    """Return SQL for the array of capitalised runs in text that may contain several sentences."""
    for terminator in ".!?":
        text = rf"replace({text}, '{terminator} ', '{terminator}\n')"
    return extract_matches(rf"concat('\n', {text})", CAPITALISED_RUN)


def _extract_capitalised_runs(sentences: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return `(book_id, sent_no, opens, run)` for each capitalised run, split at stop words."""
    runs_sql = extract_matches(r"concat('\n', sentence)", CAPITALISED_RUN)
    matches = sentences.selectExpr(
        "book_id", "sent_no", f"explode({runs_sql}) AS found"
    )
    return _split_at_stop_words(matches, stop_words)


def _split_at_stop_words(matches: DataFrame, stop_words: StopWords) -> DataFrame:
    masked_sql = f"""array_join(transform(
        split(replace(found, '\\n'), ' '),
        word -> if({is_in("lower(word)", stop_words)}, ',', word)), ' ')"""
    return (
        matches.selectExpr("*", f"posexplode(split({masked_sql}, ',')) AS (part, run)")
        .selectExpr(
            "* EXCEPT (found, part, run)",
            r"part = 0 AND startswith(found, '\n') AS opens",
            "trim(run) AS run",
        )
        .filter("run != ''")
    )


def _find_mid_sentence_words(runs: DataFrame) -> DataFrame:
    """Return `(book_id, word, attested)` for each capitalised word a book uses mid-sentence."""
    return (
        runs.selectExpr("book_id", "opens", "posexplode(split(run, ' ')) AS (i, word)")
        .filter("i > 0 OR NOT opens")
        .selectExpr("book_id", "word", "true AS attested")
        .distinct()
    )


def _resolve_entities(runs: DataFrame) -> DataFrame:
    """Add `entity`: the run, minus its first word if that is never capitalised mid-sentence."""
    runs = stage(runs)
    keyed_runs = runs.withColumn("word", F.expr("substring_index(run, ' ', 1)"))
    return (
        lookup(keyed_runs, _find_mid_sentence_words(runs), ["book_id", "word"], "left")
        .withColumn(
            "entity", F.expr("if(attested, run, substr(run, length(word) + 2))")
        )
        .filter("entity != ''")
    )


def find_mentions(sentences: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return one `(book_id, sent_no, entity)` row per mention."""
    return _resolve_entities(_extract_capitalised_runs(sentences, stop_words)).select(
        "book_id", "sent_no", "entity"
    )


def _count_runs(runs: DataFrame, per_book: bool = True) -> DataFrame:
    group_keys = ["book_id", "entity"] if per_book else ["entity"]
    return _resolve_entities(runs).groupBy(*group_keys).agg(F.expr("sum(count) AS n"))


def count_mentions(sentences: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return mention counts as `(book_id, entity, n)`.

    Cheaper than aggregating `find_mentions`, because runs are pre-aggregated before the lookup.
    """
    runs = _extract_capitalised_runs(sentences, stop_words)
    return _count_runs(runs.groupBy("book_id", "opens", "run").count())


def count_mentions_from_lines(
    lines: DataFrame,
    stop_words: StopWords,
    block_lines: int = BLOCK_LINES,
    per_book: bool = True,
) -> DataFrame:
    """Compute `count_mentions` directly from book lines, or `(entity, n)` if `per_book` is false.

    Skips sentence splitting and numbering, and stages only the runs and block edges.
    """
    blocks = split_block_edges(lines, block_lines)
    blocks = stage(
        blocks.withColumn("runs", F.expr(_extract_runs_sql("body"))).drop("body")
    )
    matches = blocks.selectExpr("book_id", "explode(runs) AS found").union(
        join_block_edges(blocks).selectExpr(
            "book_id", f"explode({_extract_runs_sql('seam')})"
        )
    )
    runs = _split_at_stop_words(matches.groupBy("book_id", "found").count(), stop_words)
    return _count_runs(runs, per_book)


def tag_tokens(passages: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return `(book_id, sent_no, pos, token, tag, bio)` for each token in `split_passages` output.

    `tag` is PROPN, STOP, NUM, PUNCT or WORD. `bio` is B for the first token of a mention, I for its
    remaining tokens and O otherwise. The passages are staged so they are computed only once.
    """
    passages = stage(passages)
    mid_sentence_words, tokenised = run_concurrently(
        passages.sparkSession,
        lambda: stage(
            _find_mid_sentence_words(_extract_capitalised_runs(passages, stop_words))
        ),
        lambda: tokenise(passages),
    )

    def is_name(token: str, pos: str) -> str:
        return f"({is_name_candidate(token, stop_words)} AND ({pos} > 0 OR attested))"

    is_number = is_full_match("token", r"\p{N}+")
    is_punctuation = is_full_match("token", r"[^\p{L}\p{N}]+")
    # Fast path: most tokens are classified by their first byte, before any regex is evaluated.
    tag_sql = f"""CASE
        WHEN {is_in("lower(token)", stop_words)} THEN 'STOP'
        WHEN token >= 'a' AND token < '{{' THEN 'WORD'
        WHEN {is_punctuation} THEN 'PUNCT'
        WHEN {is_name("token", "pos")} THEN 'PROPN'
        WHEN {is_number} THEN 'NUM'
        ELSE 'WORD' END"""
    bio_sql = f"""CASE
        WHEN tag != 'PROPN' THEN 'O'
        WHEN {is_name("get(tokens, pos - 1)", "pos - 1")} THEN 'I'
        ELSE 'B' END"""
    keyed_passages = tokenised.withColumn("word", F.expr("get(tokens, 0)"))
    return (
        lookup(keyed_passages, mid_sentence_words, ["book_id", "word"], "left")
        .selectExpr("*", "posexplode_outer(tokens) AS (pos, token)")
        .withColumn("tag", F.expr(tag_sql))
        .selectExpr(
            "book_id",
            "sent_no",
            "first_pos + pos AS pos",
            "token",
            "tag",
            f"{bio_sql} AS bio",
        )
    )
