"""Tests for recommendations and graph algorithms, using small page sizes so many users are hubs."""

from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest

from inkweave.jobs import friends as jobs
from inkweave.operators.graph import (
    cores,
    distances,
    groups,
    recommend,
    stored,
    structure,
    walks,
)
from inkweave.operators.graph import network as layout
from inkweave.operators.graph.links import (
    paginate_followers,
    collect_followers,
    explode_friend_lists,
)
from inkweave.operators.graph.network import Network
from inkweave.plans import joins
from inkweave.plans.staging import stage_with_totals
from inkweave.queries import friends_sql
from inkweave.sources.store import TableStore
from inkweave.sources.tables import load_table
from tests import brute_force
from tests.awkward import START_TIME
from tests.comparison import assert_matches_sql, sorted_rows

FRIEND_LISTS_TSV = "1\t2,3\n2\t1,3,4\n3\t1,2,4,5\n4\t2,3\n5\t3\n6\t\n7\t89\n89\t7,8,10\n12\t98,99\nno tab\n"


def build_reference_graph(friend_lists, directed=False):
    return brute_force.build_graph(
        sorted_rows(friend_lists.select("user_id", "friend_ids")), directed
    )


@pytest.fixture
def awkward_lists(spark, data_dirs):
    return load_table(spark, data_dirs["awkward"], "friend_lists")


def test_rerun_from_text_overwrites_recommendations(spark, tmp_path):
    (tmp_path / "lists.txt").write_text(FRIEND_LISTS_TSV)
    paths = (str(tmp_path / "lists.txt"), str(tmp_path / "out"))
    assert jobs.recommend_to_everyone(spark, *paths).count() == 10
    assert sorted_rows(jobs.recommend_to_everyone(spark, *paths, k=1)) == [
        ("1", 1, "4", 2),
        ("2", 1, "5", 1),
        ("4", 1, "1", 2),
        ("5", 1, "1", 1),
        ("7", 1, "10", 1),
    ]


@pytest.mark.parametrize(
    ("data", "page_size", "tally_cost"), [("awkward", 3, 1), ("sf0.01", 14, 8)]
)
@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.usefixtures("as_on_a_cluster")
def test_hub_optimization_does_not_change_recommendations(
    spark, data_dir, page_size, tally_cost, weighted, monkeypatch
):
    monkeypatch.setattr(recommend, "MAX_DIRECT_HUB_PATHS", 0)
    monkeypatch.setattr(recommend, "TALLY_COST", tally_cost)
    edges = explode_friend_lists(load_table(spark, data_dir, "friend_lists"))
    sql = (
        friends_sql.RECOMMEND_FRIENDS_WEIGHTED
        if weighted
        else friends_sql.RECOMMEND_FRIENDS_ALL
    )
    recommendations = recommend.recommend_all(
        edges, weighted=weighted, page_size=page_size
    )
    assert_matches_sql(recommendations, sql, data_dir)


def test_two_global_hubs_do_not_generate_all_user_pairs(spark):
    # Enumerating the five billion paths through these hubs would not finish.
    edges = spark.range(100_000, 150_000).selectExpr(
        "stack(4, string(id), 'a', string(id), 'b', 'a', string(id), 'b', string(id))"
    )
    recommendations = recommend.recommend_all(edges.toDF("user_id", "friend_id"), k=1)
    assert sorted_rows(recommendations.groupBy("candidate_id", "mutual").count()) == [
        ("100000", 2, 49_999),
        ("100001", 2, 1),
        ("a", 50_000, 1),
        ("b", 50_000, 1),
    ]


def test_recommends_to_single_follower_of_hub_exceeding_task_path_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(recommend, "MAX_DIRECT_HUB_PATHS", 0)
    monkeypatch.setattr(recommend, "PATHS_PER_TASK", 400)
    edges = spark.range(100, 600).selectExpr(
        "stack(2, 'fan', 'hub', 'hub', string(id))"
    )
    recommendations = recommend.recommend_all(
        edges.toDF("user_id", "friend_id").distinct(), k=2, page_size=4
    )
    assert sorted_rows(recommendations) == [("fan", 1, "100", 1), ("fan", 2, "101", 1)]


def test_mutual_friends_match_sql_for_oversized_lists(
    awkward_lists, data_dirs, monkeypatch
):
    monkeypatch.setattr(joins, "SHARD_ROWS", 2)
    mutual = structure.mutual_friends(awkward_lists, max_list_in_row=2)
    assert_matches_sql(mutual, friends_sql.MUTUAL_FRIENDS, data_dirs["awkward"])


def test_followers_are_paginated_in_order(table):
    friend_lists = table("friend_lists", *((n, f"u{n}", "star,star") for n in range(5)))
    assert sorted_rows(paginate_followers(friend_lists, page_size=2)) == [
        ("star", 0, ["u0", "u1"]),
        ("star", 1, ["u2", "u3"]),
        ("star", 2, ["u4"]),
    ]


def test_hub_pagination_preserves_communities_cores_and_distances(
    awkward_lists, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(layout, "MAX_BALANCED_DEGREE", 5)
    network = Network.build(awkward_lists, False, page_size=2)
    graph = build_reference_graph(awkward_lists)
    assert not network.balanced
    assert network.pages.count() > network.n_members
    assert sorted_rows(
        groups.detect_communities(network, steps=3)
    ) == brute_force.communities(graph, steps=3)
    assert sorted_rows(
        cores.compute_core_numbers(network, shard_links=5)
    ) == brute_force.core_numbers(graph)
    assert sorted_rows(
        distances.shortest_paths_from_top_hub(network)
    ) == brute_force.separation(graph)


def test_hub_pagination_preserves_pagerank(awkward_lists):
    scores = walks.pagerank(Network.build(awkward_lists, directed=True, page_size=2))
    expected = brute_force.pagerank(build_reference_graph(awkward_lists, directed=True))
    assert dict(sorted_rows(scores)) == pytest.approx(dict(expected), rel=0.01)


def test_connected_components_without_broadcast_joins(awkward_lists, as_on_a_cluster):
    components = groups.components(awkward_lists)
    assert sorted_rows(components) == brute_force.components(
        build_reference_graph(awkward_lists)
    )


def test_connected_components_merge_chain_and_hub_across_blocks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    friend_lists = spark.range(600).selectExpr(
        "string(id) AS user_id", "if(id < 400, string(id + 2), 'hub') AS friend_ids"
    )
    components = groups.components(
        friend_lists.filter("id != 200").repartition(3), block_bytes=2000
    )
    assert sorted_rows(components) == brute_force.components(
        build_reference_graph(friend_lists.filter("id != 200"))
    )


def test_recommendations_break_ties_by_lexicographic_id(table):
    edges = [
        ("me", "via"),
        *(("via", friend_id) for friend_id in ("9", "10", "é", "Z", "a")),
    ]
    recommendations = recommend.recommend_all(
        table("user_id string, friend_id string", *edges), k=4
    )
    assert sorted_rows(recommendations) == [
        ("me", 1, "10", 1),
        ("me", 2, "9", 1),
        ("me", 3, "Z", 1),
        ("me", 4, "a", 1),
    ]


def test_graph_algorithms_converge_on_long_chain(spark):
    chain = spark.range(3000).selectExpr(
        "string(id) AS user_id", "string(id + 1) AS friend_ids"
    )
    graph = build_reference_graph(chain)
    assert sorted_rows(groups.components(chain)) == brute_force.components(graph)
    network = Network.build(chain, directed=False)
    assert sorted_rows(
        distances.shortest_paths_from_top_hub(network)
    ) == brute_force.separation(graph)
    assert sorted_rows(cores.compute_core_numbers(network)) == brute_force.core_numbers(
        graph
    )


@pytest.mark.parametrize("walks", ["abcdefa", "abcdea afghijk almnk kopq ar xyzx"])
def test_distances_and_core_numbers_handle_cycles_and_parallel_chains(table, walks):
    edges = [(0, *edge) for walk in walks.split() for edge in pairwise(walk)]
    friend_lists = table("friend_lists", *edges)
    network = Network.build(friend_lists, directed=False, page_size=1)
    graph = build_reference_graph(friend_lists)
    assert sorted_rows(
        distances.shortest_paths_from_top_hub(network)
    ) == brute_force.separation(graph)
    assert sorted_rows(cores.compute_core_numbers(network)) == brute_force.core_numbers(
        graph
    )


def test_shortest_paths_on_ladder_graph_stop_staging_settled_vertices(
    table, monkeypatch
):
    staged_row_counts = []

    def stage_spy(df, **aggregates):
        staged, totals = stage_with_totals(df, n="count(*)", **aggregates)
        staged_row_counts.append(totals["n"])
        return staged, totals

    monkeypatch.setattr(distances, "stage_with_totals", stage_spy)
    chains = [["hub", *(f"{side}{n}" for n in range(9))] for side in "lr"]
    paths = [
        *chains,
        *zip(*chains, strict=True),
        *(("hub", f"fan{n}") for n in range(300)),
    ]
    friend_lists = table(
        "friend_lists", *((0, *edge) for path in paths for edge in pairwise(path))
    )
    actual = distances.shortest_paths_from_top_hub(
        Network.build(friend_lists, directed=False)
    )
    assert sorted_rows(actual) == brute_force.separation(
        build_reference_graph(friend_lists)
    )
    assert len(staged_row_counts) > 8 and max(staged_row_counts[4:]) < 12


@pytest.mark.parametrize("seed", [1, 2])
def test_mixed_length_chains_do_not_revisit_settled_vertices(table, seed):
    rng = Random(seed)
    chains = [
        [f"c{i}-{n}" for n in range(rng.choice([0, 0, 1, 3, 20]))] for i in range(45)
    ]
    paths = [
        [f"j{rng.randrange(25)}", *chain, f"j{rng.randrange(25)}"] for chain in chains
    ]
    friend_lists = table(
        "friend_lists", *((0, *edge) for path in paths for edge in pairwise(path))
    )
    actual = distances.shortest_paths_from_top_hub(
        Network.build(friend_lists, directed=False)
    )
    assert sorted_rows(actual) == brute_force.separation(
        build_reference_graph(friend_lists)
    )


def test_skewed_adjacency_list_is_collected_into_one_row(
    spark, tmp_path, as_on_a_cluster
):
    edges = spark.range(3000).selectExpr(
        "string(id)", "if(id % 3 = 0, 'hub', string(id + 1))"
    )
    expected_ids = sorted(map(str, range(0, 3000, 3)))
    followers = collect_followers(edges.union(edges).toDF("user_id", "friend_ids"))
    assert sorted_rows(followers.filter("n_users > 1")) == [("hub", 1000, expected_ids)]
    store = TableStore(spark, tmp_path)
    stored.create_friend_lists(store, edges.toDF("friend_ids", "user_id"))
    hub_lists = stored.read_friend_lists(store).filter("n_friends > 1")
    assert sorted_rows(hub_lists) == [("hub", 1000, ",".join(expected_ids))]


def test_stale_and_duplicate_events_are_ignored(spark, table, tmp_path):
    next_day = START_TIME + timedelta(days=1)
    friend_lists = table(
        "friend_lists", (0, "a", "b"), (1, "b", "c"), (2, "x", "y"), (3, "y", "z")
    )
    recent_events = table(
        "friend_events",
        (1, "b", "c", "remove", next_day),
        (2, "n", "x", "add", next_day),
        (3, "n", "n", "add", next_day),
    )
    late_events = table(
        "friend_events",
        (4, "b", "c", "add", START_TIME),
        (0, "n", "x", "remove", next_day),
    )
    friend_store = TableStore(spark, tmp_path / "lists")
    recommendation_store = TableStore(spark, tmp_path / "best")
    stored.create_friend_lists(friend_store, friend_lists)
    stored.create_recommendations(recommendation_store, friend_lists)
    first_changes = [("a", 1, "c", 1, None, None), ("n", 1, None, None, "y", 1)]
    for events, expected_changes in (
        (recent_events, first_changes),
        (late_events.union(recent_events), []),
    ):
        stored.merge_events(friend_store, events)
        stored.refresh_recommendations(recommendation_store, events)
        assert sorted_rows(recommendation_store.read("changes")) == expected_changes
        assert sorted_rows(recommendation_store.read("recommendations")) == [
            ("n", 1, "y", 1),
            ("x", 1, "z", 1),
        ]
        assert sorted_rows(
            stored.read_friend_lists(friend_store).select("user_id", "friend_ids")
        ) == [
            ("a", "b"),
            ("b", ""),
            ("n", "x"),
            ("x", "y"),
            ("y", "z"),
        ]
        assert friend_store.read("rejected_events").count() == 1


def test_core_support_for_hub_is_distributed_across_shards(spark):
    friend_lists = spark.range(1, 6001).selectExpr(
        "id AS line_no",
        "string(id) AS user_id",
        "concat_ws(',', 'hub', id + 1, id + 2) friend_ids",
    )
    network = Network.build(friend_lists, directed=False)
    bounds = network.members.selectExpr(
        "vertex", "3L AS bound", "4L AS before", "degree n_links"
    )
    bounds = bounds.union(bounds.limit(1).selectExpr("-32L", "2L", "3L", "0L"))
    support_by_shard = cores._compute_support(network, bounds, 500).groupBy(
        "bound", "shard"
    )
    assert 0 < support_by_shard.count().selectExpr("max(count)").first()[0] < 500
