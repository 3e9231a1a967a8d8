"""Test that mutual friends are counted without exploding to one row per path, using synthetic friend lists."""

from collections import Counter

import pytest

from inkweave.operators.graph import recommend
from inkweave.operators.graph.links import explode_friend_lists
from tests.comparison import sorted_rows
from tests.scaling.helpers import generate_friend_lists


@pytest.mark.parametrize("max_direct_paths", [0, 10**9])
def test_mutual_friend_counts_are_exact_without_exploding_pages(
    table, configure, monkeypatch, capsys, max_direct_paths
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    monkeypatch.setattr(recommend, "MAX_DIRECT_HUB_PATHS", max_direct_paths)
    monkeypatch.setattr(recommend, "TALLY_COST", 0)
    friend_lists = generate_friend_lists(200, 20)
    friends = {user: set(ids.split(",")) - {user} for _, user, ids in friend_lists}
    expected = []
    for user, user_friends in friends.items():
        mutual_counts = Counter(
            candidate
            for friend in user_friends
            for candidate in friends[friend] - user_friends - {user}
        )
        top_candidates = sorted(
            mutual_counts.items(), key=lambda item: (-item[1], item[0])
        )[:3]
        expected += [
            (user, rank, *item) for rank, item in enumerate(top_candidates, start=1)
        ]
    result_df = recommend.recommend_all(
        explode_friend_lists(table("friend_lists", *friend_lists)), 3, page_size=16
    )
    assert sorted_rows(result_df) == sorted(expected)
    result_df.explain()
    assert "explode(parcel" not in capsys.readouterr().out
