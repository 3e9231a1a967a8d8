"""Edge-case rows that every training-data operator must handle. All text is synthetic."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    """score kept label count n_words words host path bucket rate n_copies row ids start
    sketch tree site content shard _route""".split()
)


def prose(seed, n_words=80, syllables="ka lo mi ren tus va po she dil nor"):
    """Generate sentences of pseudo-words and English function words; the text varies by seed."""
    rng, words = Random(seed), []
    for i in range(n_words):
        pseudo_word = "".join(rng.choices(syllables.split(), k=rng.randint(2, 3)))
        word = (
            pseudo_word
            if i % 3
            else rng.choice(["the", "of", "and", "to", "in", "with"])
        )
        words.append(word.capitalize() if i % 9 == 0 else word + "." * (i % 9 == 8))
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 3 o'clock,\xa0 ÉMILE   said\r\n\r\n<|endoftext|> \U0001f600\x00 ΟΔΟΣ é \x1c x",
    "x" * 100_000,
    prose("long", 40_000),
    prose("twin"),
    prose("twin"),
]


def with_conflicting_columns(df):
    """Add columns to `df` whose names collide with those the operators use."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def load_column_mapping(data_dir, name, key, value):
    """Load the `key` and `value` columns of table `name` in `data_dir` as a dict."""
    columns = pq.read_table(
        Path(data_dir) / f"{name}.parquet", columns=[key, value]
    ).to_pydict()
    return dict(zip(columns[key], columns[value], strict=True))


@pytest.fixture
def documents(table):
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""
    return lambda texts: table(
        DOCUMENT_SCHEMA, *((i, text, "en", "web") for i, text in enumerate(texts))
    )


@pytest.fixture
def odd_documents(table):
    """Return `EDGE_CASE_TEXTS` with ids from 0, plus a duplicate last row and an all-null row."""
    rows = [
        (i, text, "en" if i % 2 else None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return with_conflicting_columns(
        table(DOCUMENT_SCHEMA, *rows, rows[-1], (None, None, None, None))
    )


@pytest.fixture
def odd_rows():
    """Return the `(doc_id, text)` rows of `odd_documents`, sorted with the null id last."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (len(EDGE_CASE_TEXTS) - 1, EDGE_CASE_TEXTS[-1]),
        (None, None),
    ]
