"""Tests for variable-length n-grams and spelling variant grouping, using synthetic words."""

from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from inkweave.llm import jobs
from inkweave.llm.spelling_variants import (
    group_variants,
    find_one_edit_pairs,
    extract_word_occurrences,
)
from inkweave.llm.variable_grams import GramDictionary, PackedWords
from tests.comparison import sorted_rows
from tests.llm.brute_force import is_one_edit_apart, spelling_groups
from tests.llm.conftest import with_conflicting_columns

VOCABULARY_SCHEMA = "word_id bigint, word string"


def make_dense_vocabulary(seed, n=700):
    rng = Random(seed)
    letters = (
        rng.choices("aaaabbbcé\0\U0001f600", k=rng.randint(1, 9)) for _ in range(n)
    )
    return sorted(set(map("".join, letters)))


def make_word_occurrences(table, counts):
    counts_df = table("word string, n int", *counts.items())
    return with_conflicting_columns(
        counts_df.selectExpr("explode(array_repeat(word, n)) AS word", "1 AS word_id")
    )


def word_ngrams(dictionary, word):
    """Return `(start, end, gram)` tuples with offsets relative to the word's first letter."""
    packed = PackedWords(pa.array([word]), dictionary.longest)
    grams = dictionary.decompose(packed)
    word_start = packed.starts[0]
    return [
        (a - word_start, b - word_start, packed.text[a:b])
        for a, b in zip(*grams[:2], strict=True)
    ]


def test_frequent_ngrams_are_replaced_by_longer_ngrams(table):
    words = [f"{first}{second}tion" for first in "bcdfgh" for second in "aeuyw"]
    dictionary = GramDictionary.fit(
        table(VOCABULARY_SCHEMA, *enumerate(words)), max_frequent=20
    )
    unpadded_grams = [
        gram for *_, gram in word_ngrams(dictionary, "bation") if "\0" not in gram
    ]
    assert unpadded_grams == ["ba", "at", "tion"]
    assert len(dictionary.frequent) <= 2 * 20


def test_merged_posting_list_is_within_intersection_of_ngram_postings(table):
    words = [word for word in make_dense_vocabulary(1, 3000) if len(word) == 7]
    vocabulary_df = table(VOCABULARY_SCHEMA, *enumerate(words))
    dictionary = GramDictionary.fit(vocabulary_df, max_frequent=40)
    postings = defaultdict(set)
    merged_postings = defaultdict(set)
    unaffected_grams = {}
    for word in words:
        for gram in word_ngrams(dictionary, word):
            postings[gram].add(word)
    for row in (
        dictionary.merged_lists(vocabulary_df).filter("NOT is_shorter").collect()
    ):
        word, edit_pos = words[row.word_id], row.head + row.first
        merged_postings[row.list].add(word)
        unaffected_grams[row.list] = [
            g for g in word_ngrams(dictionary, word) if not g[0] <= edit_pos < g[1]
        ]
        variants = {
            w
            for w in words
            if w[:edit_pos] + word[edit_pos] + w[edit_pos + 1 :] == word
        }
        assert all(variants <= postings[gram] for gram in unaffected_grams[row.list])
    for key, members in merged_postings.items():
        assert members <= set.intersection(
            *(postings[gram] for gram in unaffected_grams[key])
        )


@pytest.mark.parametrize(
    "settings", [(2, 4, 10_000), (2, 4, 30), (1, 6, 90), (3, 3, 9), (2, 5, 1)]
)
def test_finds_each_one_edit_pair_once_with_any_dictionary(table, settings):
    words = make_dense_vocabulary(str(settings))
    vocabulary_df = table(VOCABULARY_SCHEMA, *enumerate(words))
    pairs_df = find_one_edit_pairs(
        vocabulary_df, GramDictionary.fit(vocabulary_df, *settings)
    )
    expected = [
        (a, b) for a in words for b in words if a < b and is_one_edit_apart(a, b)
    ]
    assert sorted_rows(pairs_df.select("one.word", "other.word")) == expected


def test_common_prefix_does_not_skew_posting_lists(spark):
    words_df = spark.range(10_000).selectExpr(
        "id word_id", "'commonstem' || lpad(id, 4, '0') word"
    )
    sizes_df = (
        GramDictionary.fit(words_df).merged_lists(words_df).groupBy("list").count()
    )
    assert sizes_df.selectExpr("max(count)").first()[0] <= 1000
    assert sizes_df.selectExpr("sum(count * count) / sum(count)").first()[0] < 50


def test_groups_match_hand_computed_example(table):
    counts = {
        "receive": 2000,
        "recieve": 150,
        "receeve": 200,
        "reecve": 9,
        "recteve": 15,
    }
    counts |= {"rectevex": 2, "deceive": 2000, "xeceive": 3, "receivee": 1}
    assert sorted_rows(group_variants(make_word_occurrences(table, counts))) == [
        ("deceive", None, "deceive", 2000, 2, None),
        ("receeve", "receive", "receive", 200, 3, 2000),
        ("receive", None, "receive", 2000, 3, None),
        ("recieve", None, "recieve", 150, 2, None),
        ("recteve", "receeve", "receive", 15, 3, 200),
        ("rectevex", None, "rectevex", 2, 1, None),
        ("xeceive", "deceive", "deceive", 3, 2, 2000),
    ]


def test_groups_match_brute_force(table, as_on_a_cluster):
    rng = Random(2)
    counts = {
        "stem" + word: rng.choice([1, 2, 2, 3, 20, 20, 200])
        for word in make_dense_vocabulary(2)
    }
    counts |= {"z" * (7 + step): 2 * 10**step for step in range(6)}
    counts |= {"x" * 100_000: 20, "x" * 99_999: 2, "x" * 50_000 + "y" + "x" * 49_999: 2}
    eligible_counts = {
        word: n for word, n in counts.items() if len(word) >= 7 and n >= 2
    }
    assert sorted_rows(
        group_variants(make_word_occurrences(table, counts | {None: 5}))
    ) == spelling_groups(eligible_counts)


def test_extracts_whole_words_and_lowercases_only_ascii(documents):
    texts = [
        "ÉLÉPHANTS, Elephants2elephants short aaa×bbb÷ über-größeres ĀbcdefgĀ",
        None,
    ]
    assert Counter(
        row.word for row in extract_word_occurrences(documents(texts)).collect()
    ) == {
        "ÉlÉphants": 1,
        "elephants": 2,
        "aaa×bbb÷": 1,
        "größeres": 1,
    }


@pytest.mark.parametrize("condition", ["true", "false"])
def test_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, tmp_path, condition
):
    documents_df = odd_documents.filter(condition)
    documents_df.write.parquet(str(tmp_path / "in"))
    counts = Counter(
        row.word for row in extract_word_occurrences(documents_df).collect()
    )
    groups_df = jobs.group_spellings(spark, str(tmp_path / "in"), tmp_path / "out")
    assert sorted_rows(groups_df) == spelling_groups(
        {word: n for word, n in counts.items() if n > 1}
    )
