"""Tests comparing query output with hand-computed results on small synthetic tables."""

from datetime import timedelta
from math import log

import pytest

from inkweave.sources.tables import SCHEMAS
from tests.awkward import START_TIME, write_table
from tests.comparison import assert_same_rows, sorted_rows


def make_timestamp(minutes, microseconds=0):
    return START_TIME + timedelta(minutes=minutes, microseconds=microseconds)


def compute_bm25_term_score(term_freq, doc_freq, doc_length):
    """Return one term's BM25 score for a corpus of five plots with eight terms in total."""
    idf = log(1 + (5 - doc_freq + 0.5) / (doc_freq + 0.5))
    return idf * 2.2 * term_freq / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / 1.6))


# The hash-based split assigns IDs 1, 3, 4 and 7 to the training set and 2, 5 and 6 to the test set.
# The user sample contains only x.
INPUT_TABLES = {
    "stop_words": [("the",)],
    "plot_summaries": [
        (0, 1, "The robot, robot dog"),
        (1, 2, "dog cat"),
        (2, 3, "Cat dog"),
        (3, 4, None),
        (4, 4, "ignored"),
        (5, 5, "cot"),
    ],
    "movie_metadata": [
        (0, 1, None, "One", "1987-05", "action"),
        (1, 2, None, " ", "87", "drama"),
        (2, 2, None, "Two", None, "action"),
        (3, 3, None, "Three", "1980", "drama"),
        (4, 9, None, "Nine", None, None),
    ],
    "summary_edits": [
        (1, 5, "upsert", "dog, cat", make_timestamp(0)),
        (1, 5, "upsert", "dog, cat", make_timestamp(0)),
        (2, 5, "delete", None, make_timestamp(0)),
        (3, 1, "upsert", "war", make_timestamp(9)),
        (4, 1, "upsert", "dog", make_timestamp(8)),
        (5, 2, "delete", None, None),
    ],
    "search_queries": [
        (0, "dog"),
        (1, "CAT dog dog"),
        (2, "the"),
        (3, None),
        (4, "zebra"),
    ],
    "search_log": [
        (1, "u", "dog", 2, make_timestamp(0)),
        (1, "u", "dog", 2, make_timestamp(0)),
        (2, "u", "dog", 9, make_timestamp(30)),
        (3, "u", "zebra", 1, make_timestamp(60, 1)),
        (4, None, "cut dgo", None, None),
        (5, "v", None, None, make_timestamp(0)),
        (6, None, "dog dog", None, make_timestamp(360)),
    ],
    "friend_lists": [
        (0, "x", "a,b,,x,a"),
        (1, "a", "x,b,10,9"),
        (2, "b", "9,x"),
        (3, "b", "c"),
        (4, "c", None),
    ],
    "friend_events": [
        (1, "x", "10", "add", make_timestamp(0)),
        (1, "x", "10", "add", make_timestamp(0)),
        (2, "x", "10", "remove", make_timestamp(0)),
        (3, "c", "a", "add", make_timestamp(5)),
        (4, "c", "c", "add", make_timestamp(5)),
    ],
    "text_messages": [
        (1, "ham", "lunch", "x", "10", make_timestamp(0, -1)),
        (3, "ham", "lunch", "x", "10", make_timestamp(0)),
        (4, "spam", "Cash cash", "x", "10", make_timestamp(60)),
        (4, "spam", "Cash cash", "x", "10", make_timestamp(60)),
        (2, "spam", "the cash", "x", "10", make_timestamp(60, 1)),
        (5, "ham", "lunch", "a", "x", None),
        (6, None, "cash!", "a", "c", make_timestamp(6)),
        (7, None, None, None, None, None),
    ],
    "book_lines": [
        (1, 0, "Then Ann Lee met Bob and Bob. Bob left"),
        (1, 1, "with Ann. Later came Lee, Lee, Lee, Lee and Lee."),
        (2, 0, "Bob slept."),
    ],
    "upload_files": [
        (1, "book", "﻿Ann saw Ann."),
        (2, "book", "Bob saw\nAnn"),
        (3, "titles", "a Bob"),
    ],
}

EXPECTED_OUTPUTS = {
    "bm25_search": [
        (0, 1, 2, compute_bm25_term_score(1, 3, 2)),
        (0, 2, 3, compute_bm25_term_score(1, 3, 2)),
        (0, 3, 1, compute_bm25_term_score(1, 3, 3)),
        (1, 1, 2, compute_bm25_term_score(1, 3, 2) + compute_bm25_term_score(1, 2, 2)),
        (1, 2, 3, compute_bm25_term_score(1, 3, 2) + compute_bm25_term_score(1, 2, 2)),
        (1, 3, 1, compute_bm25_term_score(1, 3, 3)),
    ],
    "search_facets": [
        (0, "decade", "(none)", 1),
        (0, "decade", "1980", 2),
        (0, "genre", "action", 1),
        (0, "genre", "drama", 2),
        (1, "decade", "(none)", 1),
        (1, "decade", "1980", 1),
        (1, "genre", "drama", 2),
    ],
    "search_quality": [(0, 2, 1, 0.1, 0.5, 0.5), (4, 1, 0, 0, 0, 0)],
    "unmatched_queries": [
        ("", "no_terms", 1, 1),
        ("cut dgo", "unknown_terms", 1, 0),
        ("zebra", "unknown_terms", 1, 1),
    ],
    "spelling_suggestions": [
        ("cut", 1, "cat", 2),
        ("dgo", 1, None, None),
        ("zebra", 1, None, None),
    ],
    "query_completions": sorted(
        [
            *((prefix, 1, "dog", 1, 2) for prefix in ("d", "do", "dog")),
            *((prefix, 2, "dog dog", 0, 1) for prefix in ("d", "do", "dog")),
            *(
                (prefix, 1, "dog dog", 0, 1)
                for prefix in ("dog ", "dog d", "dog do", "dog dog")
            ),
        ]
    ),
    "similar_movie_groups": [(2, 3, "copy", 1, 2, 2)],
    "audit_catalog": [
        (2, "blank_title", 1, 2),
        (2, "conflicting_title", 1, 2),
        (2, "repeated_metadata", 1, 2),
        (4, "blank_summary", 2, 0),
        (4, "no_metadata", 2, 0),
        (4, "repeated_summary", 2, 0),
        (5, "no_metadata", 1, 0),
        (9, "no_summary", 0, 1),
    ],
    "classify_genres": [(2, "drama", "drama", log(1 / 2) + 2 * log(2 / 5))],
    "recommend_friends": [("x", 1, "9", 2), ("x", 2, "10", 1), ("x", 3, "c", 1)],
    "recommend_friends_weighted": [
        ("a", 1, "c", 1, 1 / log(4), "b"),
        ("b", 1, "a", 1, 1 / log(3), "x"),
        ("x", 1, "9", 2, 1 / log(4) + 1 / log(5), "b"),
        ("x", 2, "c", 1, 1 / log(4), "b"),
        ("x", 3, "10", 1, 1 / log(5), "a"),
    ],
    "recommendation_hit_rate": [
        (1, 3, 0, 2, 0, 0),
        (2, 4, 1, 2, 0.25, 0.5),
        *((k, 5, 1, 2, 0.2, 0.5) for k in range(3, 11)),
    ],
    "two_hop_paths": [("a", 4), ("b", 1), ("x", 5)],
    "exclude_friends": [("a", 1), ("b", 1), ("x", 4)],
    "mutual_counts": [
        ("a", "10", False, 0),
        ("a", "9", False, 1),
        ("a", "b", False, 1),
        ("a", "x", True, 1),
        ("b", "9", False, 0),
        ("b", "c", False, 0),
        ("b", "x", True, 0),
        ("x", "a", True, 0),
        ("x", "b", True, 1),
    ],
    "mutual_friends": [("a", "x", 1, ["b"]), ("b", "x", 0, [])],
    "triangle_clustering": [
        ("10", 1, 0, 0),
        ("9", 2, 1, 1),
        ("a", 4, 2, 1 / 3),
        ("b", 4, 2, 1 / 3),
        ("c", 1, 0, 0),
        ("x", 2, 1, 1),
    ],
    "audit_friend_lists": [
        ("a", 1, 4, 0, 0, 0, 4, 2, 1),
        ("b", 2, 3, 0, 0, 0, 3, 1, 1),
        ("c", 1, 0, 0, 0, 0, 0, 0, 0),
        ("x", 1, 5, 1, 1, 1, 2, 0, 0),
    ],
    "entity_index": [
        (1, "Ann", 1, 1, 1, 3),
        (1, "Ann Lee", 1, 0, 0, 4),
        (1, "Bob", 3, 0, 1, 2),
        (1, "Lee", 5, 2, 2, 1),
    ],
    "entity_cooccurrence": [(1, "Ann", "Bob", 1, 0.5), (1, "Ann Lee", "Bob", 1, 0.5)],
    "entity_aliases": [
        (1, "Ann", 1, "Ann Lee", 2, 3),
        (1, "Ann Lee", 1, "Ann Lee", 2, 3),
        (1, "Bob", 3, "Bob", 3, 2),
        (1, "Lee", 5, "Lee", 5, 1),
    ],
    # Spam log-odds are ln(2) for the held-out spam message and -ln(4.5) for the held-out ham message.
    "threshold_curve": [
        (t, int(t < 1), int(t >= 1), int(t < -1), int(t >= -1)) for t in range(-20, 21)
    ],
    # The first fold contains every spam message, so it is scored by a model trained only on ham.
    "cross_validate_smoothing": [
        (denominator, alpha, fold, n_test, 1, 1 / n_test)
        for denominator in ("documents", "tokens")
        for fold, n_test in ((0, 3), (3, 1), (4, 1))
        for alpha in (0.25, 0.5, 1, 2)
    ],
    "spam_sender_report": [("a", 2, 1, 0.5, 2, 1), ("x", 4, 2, 0.5, 1, 4)],
    "stream_spam_filter": [(i, "ham" if i % 2 else "spam") for i in range(1, 8)],
    "stream_model_counts": [("ham", "lunch", 3, 3, 3), ("spam", "cash", 3, 2, 2)],
    "stream_search": [
        (1, "term", 3, log(5 / 3)),
        (2, "term", 3, log(5 / 3)),
        *((search_id, "none", None, None) for search_id in (3, 4, 5)),
        (6, "term", 3, log(5 / 3)),
    ],
    "stream_query_alerts": [
        (0, 1, 5, make_timestamp(0)),
        (0, 4, 1, make_timestamp(8)),
        (1, 1, 5, make_timestamp(0)),
    ],
    "stream_document_frequency": [
        ("cat", 2, log(2)),
        ("dog", 2, log(2)),
        ("war", 1, log(4)),
    ],
    "stream_query_trends": sorted(
        [
            *(
                (make_timestamp(360 * i), 1, "dog", n)
                for i, n in enumerate((2, 3, 3, 3, 1), start=-3)
            ),
            *((make_timestamp(360 * i), 2, "zebra", 1) for i in range(-3, 1)),
        ]
    ),
    "stream_search_sessions": [
        ("u", make_timestamp(0), make_timestamp(30), 2, 1, 2),
        ("u", make_timestamp(60, 1), make_timestamp(60, 1), 1, 1, 1),
        ("v", make_timestamp(0), make_timestamp(0), 1, 0, 0),
    ],
    "stream_entity_counts": [("Ann", 3, 2)],
    "stream_friend_counts": [
        ("10", 0, 1),
        ("9", 0, 2),
        ("a", 4, 2),
        ("b", 3, 2),
        ("c", 1, 1),
        ("x", 2, 2),
    ],
    "stream_new_friend_messages": [
        (1, "x", "10", 2, make_timestamp(0)),
        (3, "c", "a", 0, None),
    ],
}


@pytest.fixture(scope="module")
def data_dirs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    for name in SCHEMAS:
        write_table(input_dir / f"{name}.parquet", name, INPUT_TABLES.get(name, []))
    return {"worked": str(input_dir)}


@pytest.mark.parametrize("data", ["worked"])
@pytest.mark.parametrize("query", EXPECTED_OUTPUTS)
def test_query_returns_expected_rows(query, result):
    assert_same_rows(sorted_rows(result), EXPECTED_OUTPUTS[query])
