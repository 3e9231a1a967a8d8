"""Scaling test for recommendations on a synthetic graph where a few users follow a hub."""

from inkweave.operators.graph import recommend
from inkweave.operators.graph.links import explode_friend_lists
from tests.comparison import sorted_rows
from tests.scaling.helpers import generate_friend_lists, shuffling_at_most


def test_shuffles_full_candidate_set_only_for_hub_followers(
    spark, table, monkeypatch, as_on_a_cluster
):
    followers = [(0, str(user), "hub") for user in range(20)]
    hub = (0, "hub", ",".join(map(str, range(600))))
    edges_df = explode_friend_lists(
        table("friend_lists", *generate_friend_lists(1000, 50), *followers, hub)
    )
    expected = sorted_rows(recommend.recommend_all(edges_df))
    monkeypatch.setattr(recommend, "MAX_DIRECT_HUB_PATHS", 0)
    with shuffling_at_most(spark, 4500):
        actual = sorted_rows(recommend.recommend_all(edges_df))
    assert actual == expected
