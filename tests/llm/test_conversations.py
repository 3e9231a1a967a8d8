"""Tests for conversation repair. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inkweave.llm import jobs, turn_edits
from inkweave.llm.conversations import ConversationRepairs
from inkweave.llm.turn_edits import EditCosts, find_min_cost_edits
from tests.comparison import sorted_rows
from tests.llm.brute_force import min_cost_repair, conversation_repair
from tests.llm.conftest import EDGE_CASE_TEXTS, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FAULTS = {"-": None, "b": "blank", "d": "duplicate", "t": "truncated"}
TURN_RUNS = st.tuples(*map(st.sampled_from, ("suua?a", "---tbd", [1, 1, 2, 7])))


def random_turns(seed, conv_id, n_turns):
    rng = Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "", None]
    for position in range(n_turns):
        text = f"Line {rng.randrange(2 * n_turns)}" + rng.choice(
            [".", ".", "?\n", "", ". x"]
        )
        turn = rng.choice([position] * 12 + [position - 1, position + 2, None])
        role = rng.choice(roles) if rng.random() < 0.4 else roles[position % 2]
        yield conv_id, turn, role, rng.choice([text] * 12 + ["", "\t ", None])


def assert_matches_brute_force(repairs, rows):
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    expected = {
        conv_id: conversation_repair(turns) for conv_id, turns in conversations.items()
    }
    assert {row[0]: row[1:] for row in sorted_rows(repairs.report())} == {
        conv_id: metrics for conv_id, (metrics, _) in expected.items()
    }
    assert set(sorted_rows(repairs.turns().drop("edit", "original_turn"))) == {
        (conv_id, turn_index, *turn)
        for conv_id, (_, turns) in expected.items()
        for turn_index, turn in enumerate(turns)
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(TURN_RUNS, max_size=6),
    st.just(EditCosts()) | st.builds(EditCosts, *[st.integers(1, 6)] * 4),
)
def test_run_length_edits_match_brute_force(runs, costs):
    role_codes, faults = (
        "".join(run[field] * run[2] for run in runs) for field in (0, 1)
    )
    turns = [
        (role, "", FAULTS[fault])
        for role, fault in zip(role_codes, faults, strict=True)
    ]
    edits = find_min_cost_edits(costs, role_codes, faults)
    cost, audit, repaired = min_cost_repair(turns, *costs)
    assert edits[:3] == (audit, "".join(role[0] for role, _ in repaired), cost)


def test_million_turn_run_takes_few_steps(monkeypatch):
    monkeypatch.setattr(
        turn_edits, "_unrolled", unrolled_spy := Mock(wraps=turn_edits._unrolled)
    )
    edits = find_min_cost_edits(EditCosts(), "u" * 10**6, "-" * 10**6)
    assert (edits.audit, edits.cost) == ("KR" * 500_000, 10**6)
    assert unrolled_spy.call_count < 200


def test_worked_example(table):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 5, "user", "Yes, I hear"),
        (2, 3, "assistant", "Done! "),
        (3, None, "user", " \n"),
    ]
    repairs = ConversationRepairs.of(table(TURN_SCHEMA, *rows))
    texts = (
        "system:Be brief.\nuser:Hello?\nassistant:Yes, I hear",
        "user:\nassistant:Done! ",
        "",
    )
    digests = [sha256(text.encode()).hexdigest() for text in texts]
    assert sorted_rows(repairs.report()) == [
        (1, 2, 0, 1, 1, 2, 6, "KKDR", digests[0]),
        (2, 0, 0, 0, 0, 0, 2, "IK", digests[1]),
        (3, 0, 1, 0, 0, 0, 3, "D", digests[2]),
    ]
    assert sorted_rows(repairs.turns()) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "Hello?", "K", 1),
        (1, 2, "assistant", "Yes, I hear", "R", 5),
        (2, 0, "user", "", "I", None),
        (2, 1, "assistant", "Done! ", "K", 3),
    ]


@pytest.mark.parametrize("segment_bytes", [1, 700, 10**6])
def test_results_are_independent_of_segment_boundaries(table, segment_bytes):
    rows = [row for i in range(150) for row in random_turns(i, i, 1 + i % 11)]
    rows += random_turns("hot", 77_000, 600)
    Random(1).shuffle(rows)
    assert_matches_brute_force(
        ConversationRepairs.of(table(TURN_SCHEMA, *rows), segment_bytes=segment_bytes),
        rows,
    )


@pytest.mark.parametrize("turn", ["id", "0L"])
def test_skewed_conversation_is_split_across_tasks(spark, as_on_a_cluster, turn):
    turns_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "1L AS conv_id", f"{turn} AS turn", "'user' AS role", "'Again.' AS text"
    )
    repairs = ConversationRepairs.of(turns_df, segment_bytes=100_000)
    n_tasks, max_segment_turns = repairs.parts.selectExpr(
        "count(DISTINCT shiftright(segment, 33))", "max(size(texts))"
    ).first()
    assert n_tasks > 1 and max_segment_turns < 1500
    report = repairs.report().first()
    assert (report.duplicate, report.audit) == (29_999, "K" + "D" * 29_999 + "I")


def test_edge_case_rows(table):
    rows = [
        (i % 3 or None, i // 2, "user", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[-1],
        (None, None, None, None),
        (5, -(2**62), "a", "x."),
        (5, 2**61, "u", "y."),
    ]
    conflicting_df = with_conflicting_columns(table(TURN_SCHEMA, *rows)).selectExpr(
        "*", "1 AS origin", "2 AS segment"
    )
    assert_matches_brute_force(ConversationRepairs.of(conflicting_df), rows)


def test_empty_table_and_string_ids(spark, table, tmp_path):
    repairs = ConversationRepairs.of(table(TURN_SCHEMA))
    assert sorted_rows(repairs.report()) == sorted_rows(repairs.turns()) == []
    turns_df = table(
        TURN_SCHEMA.replace("bigint", "string", 1), ("a", 0, "user", "Hi.")
    )
    turns_df.write.parquet(str(tmp_path / "in"))
    report = jobs.repair_conversations(spark, str(tmp_path / "in"), tmp_path / "out")
    assert sorted_rows(report.select("conv_id", "audit")) == [("a", "KI")]
    assert spark.read.parquet(str(tmp_path / "out" / "turns")).count() == 2
