"""Map rare spelling variants in a corpus to much more frequent words at edit distance 1."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.text import extract_matches
from inkweave.llm.corpus import sanitise_text
from inkweave.llm.variable_grams import GramDictionary
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import repartition_small_scan
from inkweave.plans.staging import RollingCheckpoint, stage

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10


def extract_word_occurrences(
    documents: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return `(doc_id, word)` for each maximal run of at least `min_length` Latin-1 letters.

    Only A-Z are lowercased. Null or empty texts yield no rows; duplicate rows are not removed.
    """
    ascii_lower_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    matches_expr = extract_matches("text", f"{LETTER_PATTERN}{{{int(min_length)},}}+")
    return (
        repartition_small_scan(
            documents.select("doc_id", sanitise_text().alias("text"))
        )
        .selectExpr("doc_id", f"explode({matches_expr}) AS run")
        .selectExpr(
            "doc_id",
            f"if(octet_length(run) = length(run), lower(run), {ascii_lower_expr}) AS word",
        )
    )


def find_one_edit_pairs(vocabulary: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Return each pair of `(word_id, word, ...)` rows at edit distance 1 once, as `one` and `other`.

    Words in a merged posting list differ in only a few characters, so list length does not grow
    with the vocabulary. Candidates are verified in two steps: those characters must differ by one
    edit, at a position assigned to that list, and then the remaining prefix and suffix must match.
    """
    postings = dictionary.merged_lists(
        repartition_small_scan(vocabulary, "word_id")
    ).hint("merge")
    range_start = "greatest(a.first, b.first)"
    range_end = "least(a.last, b.last) + 1"
    join_condition = f"""a.list = b.list AND a.word_id < b.word_id AND NOT (a.is_shorter AND b.is_shorter)
        AND left(a.middle, {range_start}) = left(b.middle, {range_start})
        AND left(a.middle, {range_end}) != left(b.middle, {range_end})
        AND levenshtein(a.middle, b.middle) = 1"""
    pairs = (
        postings.alias("a")
        .join(postings.alias("b"), F.expr(join_condition))
        .selectExpr(
            "a.word_id AS one_id",
            "b.word_id AS other_id",
            "greatest(a.head, b.head) AS head",
            "greatest(a.tail, b.tail) AS tail",
        )
    )
    for side in ("one", "other"):
        side_words = vocabulary.selectExpr(
            f"word_id AS {side}_id", f"struct(*) AS {side}"
        )
        pairs = pairs.join(side_words, f"{side}_id")
    return pairs.filter("""left(one.word, head) = left(other.word, head)
           AND right(one.word, tail) = right(other.word, tail)""").select(
        "one", "other"
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve `(word, form)` to `(word, root)` by pointer jumping, doubling the depth each pass."""
    roots = forms.toDF("word", "root")
    checkpoint = RollingCheckpoint()
    while True:
        joined = lookup(roots, roots.toDF("root", "further"), "root", "left")
        joined, metrics = checkpoint.advance(joined, n="count(further)")
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")
        if not metrics["n"]:
            return roots


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: int = DOMINANCE_RATIO,
) -> DataFrame:
    """Group spelling variants, returning `(word, form, root, n, n_near, form_n)`.

    The input has one row per occurrence of a `word`; other columns are ignored. Only non-null words
    with at least `min_length` code points and `min_count` occurrences (`n`) are considered.

    `n_near` counts a word's neighbours: words that differ by one inserted, deleted or substituted
    code point. `form` is the most frequent neighbour, with ties broken by code point order, and
    `form_n` is its count. Both are null unless it is at least `dominance` times as frequent as the
    word. `root` is the end of the chain of forms, or the word itself if it has no form.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    vocabulary = stage(
        occurrences.filter(f"length(word) >= {max(1, int(min_length))}")
        .groupBy("word")
        .agg(F.expr("count(*) AS n"))
        .filter(f"n >= {int(min_count)}")
        .withColumn("word_id", F.monotonically_increasing_id())
    )
    symmetric_pairs_expr = (
        "stack(2, one.word_id, -other.n, other.word, other.word_id, -one.n, one.word)"
    )
    neighbours = (
        find_one_edit_pairs(vocabulary, GramDictionary.fit(vocabulary))
        .selectExpr(f"{symmetric_pairs_expr} AS (word_id, rarity, word)")
        .groupBy("word_id")
        .agg(F.expr("count(*) AS n_near"), F.expr("min(struct(rarity, word)) AS best"))
    )
    is_dominant = f"-best.rarity >= {int(dominance)} * n"
    words = stage(
        vocabulary.join(neighbours, "word_id", "left").selectExpr(
            "word",
            f"if({is_dominant}, best.word, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"if({is_dominant}, -best.rarity, NULL) AS form_n",
        )
    )
    roots = _resolve_roots(words.filter("form IS NOT NULL").select("word", "form"))
    return words.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
