"""Tests comparing iterative and sketch-based queries with brute-force reference results."""

import bisect
from collections import defaultdict

import pytest

from inkweave.queries import books_sql, friends_sql, messages_sql, search_sql
from tests import brute_force
from tests.comparison import assert_same_rows, sorted_rows, run_sql

pytestmark = pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])


def parametrize_query(name):
    return pytest.mark.parametrize("query", [name])


def load_reference_graph(data_dir, directed=False):
    friend_lists = sorted_rows(
        run_sql("SELECT user_id, friend_ids FROM friend_lists", data_dir)
    )
    return brute_force.build_graph(friend_lists, directed)


@pytest.mark.parametrize(
    ("query", "algorithm"),
    [
        ("friend_core_numbers", brute_force.core_numbers),
        ("friend_components", brute_force.components),
        ("friend_communities", brute_force.communities),
        ("degrees_of_separation", brute_force.separation),
    ],
)
def test_exact_graph_algorithms(algorithm, result, data_dir):
    assert sorted_rows(result) == algorithm(load_reference_graph(data_dir))


@parametrize_query("friend_pagerank")
def test_pagerank_is_within_one_percent_for_all_users(result, data_dir):
    expected = brute_force.pagerank(load_reference_graph(data_dir, directed=True))
    assert dict(sorted_rows(result)) == pytest.approx(dict(expected), rel=0.01)


@parametrize_query("recommend_by_random_walk")
def test_random_walk_recommendations(result, data_dir):
    graph = load_reference_graph(data_dir, directed=True)
    users = sorted_rows(run_sql(friends_sql.SAMPLE_USERS, data_dir))
    expected = [
        row
        for (user,) in users
        for row in brute_force.random_walk_recommendations(graph, user)
    ]
    assert_same_rows(sorted_rows(result), expected)


@parametrize_query("approx_two_hop_reach")
def test_two_hop_reach_is_within_tolerance(result, data_dir):
    graph = load_reference_graph(data_dir)
    rows = sorted_rows(result)
    assert [row[:2] for row in rows] == [
        (user, len(graph[user])) for user in sorted(graph)
    ]
    n_within_tolerance = 0
    for user, degree, reach in rows:
        exact = len(
            graph[user].union(*(graph[friend] for friend in graph[user])) - {user}
        )
        assert abs(reach - exact) <= (max(3, 0.3 * exact) if degree else 0)
        n_within_tolerance += abs(reach - exact) <= max(3, 0.1 * exact)
    assert n_within_tolerance >= 0.9 * len(rows)


@parametrize_query("approx_separation_profile")
def test_separation_profile_is_monotonic_and_within_tolerance(result, data_dir):
    graph = load_reference_graph(data_dir)
    rows = sorted_rows(result)
    distances = sorted(
        hops
        for user in graph
        for hops in brute_force.hop_distances(graph, user).values()
        if hops
    )
    assert [(row[0], row[2]) for row in rows] == [
        (hops, len(graph)) for hops in range(1, 7)
    ]
    estimates = [row[1] for row in rows]
    assert estimates == sorted(estimates)
    exact = [bisect.bisect_right(distances, hops) for hops in range(1, 7)]
    assert estimates == pytest.approx(exact, rel=0.15, abs=2)


@parametrize_query("self_trained_classifier")
def test_self_training(result, data_dir):
    labelled = run_sql(
        f"{messages_sql.MESSAGES} SELECT label, terms FROM examples", data_dir
    )
    unlabelled = run_sql(
        f"""{messages_sql.MESSAGES}
        SELECT message_id, terms FROM messages WHERE category IS NULL AND len(terms) > 0""",
        data_dir,
    )
    expected = brute_force.self_training_scores(
        sorted_rows(labelled), dict(sorted_rows(unlabelled))
    )
    assert_same_rows(sorted_rows(result), expected)


@parametrize_query("approx_vocabulary_size")
def test_vocabulary_estimates_are_within_tolerance(result, data_dir):
    exact_rows = sorted_rows(run_sql(books_sql.EXACT_VOCABULARY_SIZE, data_dir))
    for estimated, exact in zip(sorted_rows(result), exact_rows, strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


@parametrize_query("approx_top_entities")
def test_top_entities_include_frequent_and_exclude_rare_entities(result, data_dir):
    exact_counts = {
        entity: n
        for entity, n, _ in sorted_rows(run_sql(books_sql.ENTITY_COUNTS, data_dir))
    }
    total = sum(exact_counts.values())
    rows = sorted_rows(result)
    assert {entity for entity, n in exact_counts.items() if n >= 0.001 * total} <= {
        r[0] for r in rows
    }
    for entity, n, n_total in rows:
        assert n_total == total
        assert exact_counts[entity] >= 0.0005 * total >= abs(n - exact_counts[entity])


@parametrize_query("approx_summary_lengths")
def test_length_quantile_rank_error_is_within_one_percent(result, data_dir):
    lengths = defaultdict(list)
    for genre, length in sorted_rows(run_sql(search_sql.SUMMARY_LENGTHS, data_dir)):
        lengths[genre].append(length)
    rows = sorted_rows(result)
    assert [row[:2] for row in rows] == [
        (g, p) for g in sorted(lengths) for p in (50, 90, 99)
    ]
    for genre, percentile, n_movies, n_terms in rows:
        assert n_movies == len(lengths[genre])
        assert n_terms in lengths[genre]
        assert (
            100 * bisect.bisect_right(lengths[genre], n_terms)
            >= (percentile - 1) * n_movies
        )
        assert (
            100 * bisect.bisect_left(lengths[genre], n_terms)
            <= (percentile + 1) * n_movies
        )


@parametrize_query("approx_similar_movies")
def test_approx_neighbours_have_exact_scores_and_near_optimal_total(result, data_dir):
    cosines = defaultdict(dict)
    neighbours = defaultdict(list)
    for movie, neighbour, score in sorted_rows(
        run_sql(search_sql.ALL_COSINES, data_dir)
    ):
        cosines[movie][neighbour] = score
    for movie, rank, neighbour, score in sorted_rows(result):
        assert score == pytest.approx(cosines[movie][neighbour])
        neighbours[movie].append((-round(score, 6), neighbour))
        assert rank == len(neighbours[movie]) <= 10
    assert all(ranking == sorted(set(ranking)) for ranking in neighbours.values())
    optimal_total = sum(
        sum(sorted(scores.values())[-10:]) for scores in cosines.values()
    )
    assert sum(result["score"].to_pylist()) >= 0.9 * optimal_total
