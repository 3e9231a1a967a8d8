"""Scaling test for mutual friends on a synthetic graph with short and long friend lists."""

from inkweave.operators.graph.links import explode_friend_lists
from inkweave.operators.graph.reasons import top_mutual_friends
from tests.comparison import sorted_rows
from tests.scaling.helpers import generate_friend_lists, shuffling_at_most


def test_short_friend_lists_avoid_per_candidate_lookups(spark, table, as_on_a_cluster):
    friend_lists = generate_friend_lists(1000, 42)
    friends = {user: set(ids.split(",")) - {user} for _, user, ids in friend_lists}
    pairs = [
        (user, str((int(user) + offset) % 1000))
        for user in friends
        for offset in range(1, 21)
    ]
    edges_df = explode_friend_lists(table("friend_lists", *friend_lists))
    with shuffling_at_most(spark, 3000):
        actual = sorted_rows(
            top_mutual_friends(
                table("user_id string, candidate_id string", *pairs), edges_df, 2
            )
        )
    mutual_friends = {
        (user, candidate): sorted(
            (len(friends[f]), f) for f in friends[user] if candidate in friends[f]
        )
        for user, candidate in pairs
    }
    assert actual == sorted(
        (*pair, [f for _, f in ranked[:2]])
        for pair, ranked in mutual_friends.items()
        if ranked
    )
