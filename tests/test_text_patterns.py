"""Fuzz tests comparing the optimized text patterns with their reference SQL."""

from random import Random

import pytest

from inkweave.queries import books, books_sql, search, search_sql
from tests.awkward import write_table
from tests.comparison import assert_matches_sql

# Covers letters inside and outside the Basic Multilingual Plane, clitic fragments, joining
# punctuation, a combining accent, and characters that some regex engines treat as line terminators.
TEXT_FRAGMENTS = [
    *"AaBbntsdm1_--..''//!     \t\r\n",
    *[
        "n't",
        "'re",
        "'ll",
        "Ab",
        "Ba",
        " Ab ",
        " Ba ",
        ". ",
        "\U00010400",
        "\U00010428",
        "\u01c5",
    ],
    *["\U0001d7ce", "\U0001f600", "\u0301", "\u00a0", "\u0085", "\u2028"],
]


@pytest.fixture(scope="module")
def soup(spark, tmp_path_factory):
    rng = Random(5)
    input_dir = tmp_path_factory.mktemp("soup")
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    tables = {
        "stop_words": [("a",), ("bb",)],
        "plot_summaries": [(n, n, text) for n, text in enumerate(texts)],
        "book_lines": [(n % 2 and n // 8, n, text) for n, text in enumerate(texts)],
    }
    for name, rows in tables.items():
        write_table(input_dir / f"{name}.parquet", name, rows)
    return str(input_dir)


@pytest.mark.parametrize(
    ("analysis", "sql"),
    [
        (search.search_terms, search_sql.SEARCH_TERMS),
        (books.tag_tokens, books_sql.TAG_TOKENS),
        (books.entity_mentions, books_sql.ENTITY_MENTIONS),
        (books.assemble_paragraphs, books_sql.ASSEMBLE_PARAGRAPHS),
    ],
    ids=["terms", "tokens", "mentions", "paragraphs"],
)
def test_patterns_match_reference_sql(spark, soup, analysis, sql):
    assert_matches_sql(analysis(spark, soup), sql, soup)
