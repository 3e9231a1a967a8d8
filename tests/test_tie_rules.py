"""Hand-computed tests of tie-breaking, padding, unknown terms and null timestamps on synthetic data."""

from datetime import timedelta
from math import hypot, log

import pytest

from inkweave.sources.tables import SCHEMAS
from tests.awkward import START_TIME, write_table
from tests.comparison import assert_same_rows, sorted_rows

# Two of the 16 plots have no terms. Document frequency is 11 for `film`, 3 for `dog` and 2 for `cat`.
MOVIE_IDS = [1, 2, 3, 4, 5, 6, 7, 8, 11, 12, 200]
FILM = log(16 / 11)
DOG = log(16 / 3)
CAT = log(16 / 2)
BOTH, FILLER = hypot(DOG, CAT), "the " * 30
INPUT_TABLES = {
    "stop_words": [("the",)],
    "plot_summaries": [
        (0, 0, "The"),
        (1, -1, None),
        (2, 9, "dog"),
        (3, 10, "Dog's\tthe (CAT)"),
        (4, 100, f"dog {FILLER} cat"),
        *((5 + movie_id, movie_id, "film") for movie_id in MOVIE_IDS),
    ],
    "movie_metadata": [
        (1, 9, None, "Later", None, None),
        (0, 9, None, "Nine", None, None),
    ],
    "search_queries": [
        (0, "cat zebra dog"),
        (1, "dog dog zebra"),
        (2, "zebra yak"),
        (3, None),
    ],
    # Of the 12 candidates, only `9` has two mutual friends; `8` is already a friend.
    "friend_lists": [
        (0, "u", "f,8"),
        (1, "f", "u,8,9,89,1,10,11,2,3,4,5,B,a,é"),
        (2, "8", "9,9"),
    ],
    # The hash-based split assigns IDs 1, 3, 4 and 7 to the training set and 2, 5 and 6 to the test set.
    "text_messages": [
        (1, "ham", "lunch", None, None, None),
        (3, "ham", "lunch", None, None, START_TIME + timedelta(microseconds=1)),
        (4, "spam", "cash", None, None, START_TIME),
        (4, "spam", "cash", None, None, START_TIME),
        (7, "spam", "cash", None, None, START_TIME - timedelta(days=20_000)),
        (2, "ham", "The zebra, 42!", None, None, START_TIME),
        (5, "ham", "zebra cash", None, None, None),
        (6, "ham", "the 7", None, None, START_TIME),
        (-5_000_000_000, None, None, None, None, None),
    ],
}

EXPECTED_OUTPUTS = {
    # Weight ties are broken by ID in descending string order, so `9` outranks `100` and `1` is dropped.
    "top_single_term": [
        ("cat", 1, 100, CAT),
        ("cat", 2, 10, CAT),
        ("dog", 1, 9, DOG),
        ("dog", 2, 100, DOG),
        ("dog", 3, 10, DOG),
        *(
            ("film", rank, movie_id, FILM)
            for rank, movie_id in enumerate([8, 7, 6, 5, 4, 3, 200, 2, 12, 11], start=1)
        ),
    ],
    # Cosine ties are broken by ascending numeric ID. Plots without terms are never used as padding.
    "top_cosine": [
        (0, 1, 10, 1),
        (0, 2, 100, 1),
        (0, 3, 9, DOG / BOTH),
        *((0, 3 + movie_id, movie_id, 0) for movie_id in range(1, 8)),
    ],
    "cosine_scores": [(0, 9, DOG / BOTH), (0, 10, 1), (0, 100, 1)],
    "explain_hits": [
        (0, 1, 10, "cat", 1, (CAT / BOTH) ** 2),
        (0, 1, 10, "dog", 1, (DOG / BOTH) ** 2),
        (0, 2, 100, "cat", 1, (CAT / BOTH) ** 2),
        (0, 2, 100, "dog", 1, (DOG / BOTH) ** 2),
        (0, 3, 9, "dog", 1, DOG / BOTH),
        (1, 1, 9, "dog", 1, DOG),
        (1, 2, 100, "dog", 1, DOG),
        (1, 3, 10, "dog", 1, DOG),
    ],
    # In plot 100, the two terms are too far apart for one snippet, so the first match is shown.
    "search_snippets": [
        (0, 1, 10, None, 0, 2, "Dog's the (CAT)", [0, 2]),
        (0, 2, 100, None, 0, 1, "dog" + " the" * 29, [0]),
        (0, 3, 9, "Nine", 0, 1, "dog", [0]),
        (1, 1, 9, "Nine", 0, 1, "dog", [0]),
        (1, 2, 100, None, 0, 1, "dog" + " the" * 29, [0]),
        (1, 3, 10, None, 0, 1, "Dog's the (CAT)", [0]),
    ],
    "top_candidates": [("u", ["9", "1", "10", "11", "2", "3", "4", "5", "89", "B"])],
    # Tied priors resolve to the second label. Messages 5 (a known term) and 6 (no terms) are excluded.
    "prior_fallback": [(2, 0, log(1 / 2), log(1 / 2), 1)],
    # Leave-one-out scores: message 5 scores 3/5 * 2/6 * 1/6 for ham and 2/5 * 1/5 * 3/5 for spam.
    # Each of the two spam messages scores 4/5 * 2/7 for ham and 1/5 * 2/4 for spam.
    "audit_labels": [
        (4, "spam", "ham", log(16 / 7), 1),
        (5, "ham", "spam", log(36 / 25), 3),
        (7, "spam", "ham", log(16 / 7), 2),
    ],
    # Null timestamps sort last, and timestamp ties are broken by message ID.
    "assign_row_ids": [
        (-5_000_000_000, 5),
        (1, 6),
        (2, 1),
        (3, 4),
        (4, 2),
        (5, 7),
        (6, 3),
        (7, 0),
    ],
}


@pytest.fixture(scope="module")
def data_dirs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("ties")
    for name in SCHEMAS:
        write_table(input_dir / f"{name}.parquet", name, INPUT_TABLES.get(name, []))
    return {"ties": str(input_dir)}


@pytest.mark.parametrize("data", ["ties"])
@pytest.mark.parametrize("query", EXPECTED_OUTPUTS)
def test_query_returns_expected_rows(query, result):
    assert_same_rows(sorted_rows(result), EXPECTED_OUTPUTS[query])
