"""Tests for staging, joins and row numbering using the query plans for large inputs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from inkweave.plans import joins
from inkweave.plans.changes import prune_to_time_slots
from inkweave.plans.parallelism import (
    repartition_small_scan,
    repartition_for_grouping,
    run_concurrently,
)
from inkweave.plans.ranking import add_row_numbers, offsets, top_k, add_prefix_sums
from inkweave.plans.staging import (
    RollingCheckpoint,
    get_shared_folder,
    stage,
    stage_with_totals,
    temporary_stages,
)
from inkweave.plans.tiles import stage_hash_partitions, map_tiles
from tests.comparison import sorted_rows


def get_staged_folder(staged_df):
    return Path(urlparse(staged_df.inputFiles()[0]).path).parent


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_writes_to_checkpoint_dir(spark):
    assert get_staged_folder(stage(spark.range(3))).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_stage_with_totals_handles_empty_input(spark):
    _, totals = stage_with_totals(
        spark.range(5).filter("id > 9"), n="count(*)", top="max(id)"
    )
    assert totals == {"n": 0, "top": None}


def test_task_retries_do_not_affect_totals_or_row_numbers(spark, as_on_a_cluster):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = spark.range(0, 90, 1, 3).mapInArrow(fail_first_attempt, "id bigint")
    staged_df, totals = stage_with_totals(df, n="count(*)")
    assert staged_df.count() == totals["n"] == 90
    assert sorted_rows(add_row_numbers(df, ["id"], "n")) == [(n, n) for n in range(90)]


def test_temporary_stages_removes_only_tables_staged_in_scope(spark):
    outer_folder = get_staged_folder(stage(spark.range(3)))
    with temporary_stages(spark):
        temp_folders = run_concurrently(
            spark, *[lambda: get_staged_folder(stage(spark.range(3)))] * 2
        )
        assert all(folder.exists() for folder in temp_folders)
    assert outer_folder.exists()
    assert not any(folder.exists() for folder in temp_folders)


def test_rolling_checkpoint_keeps_only_latest_state(spark):
    checkpoint = RollingCheckpoint()
    first_df, _ = checkpoint.advance(spark.range(3))
    first_folder = get_staged_folder(first_df)
    second_df, totals = checkpoint.advance(
        first_df.selectExpr("id + 1 AS id"), total="sum(id)"
    )
    assert (totals, second_df.count(), first_folder.exists()) == (
        {"total": 6},
        3,
        False,
    )


def test_repartitioning_skips_tiny_and_large_tables(spark):
    tiny, small, medium, large = (
        spark.range(0, n, 1, 1) for n in (9, 10**5, 10**7, 10**10)
    )
    assert repartition_small_scan(small, "id").rdd.getNumPartitions() == 3
    assert [
        repartition_small_scan(scan, "id") is scan for scan in (tiny, medium, large)
    ] == [True, False, True]
    assert [
        repartition_for_grouping(scan, "id") is scan for scan in (small, medium)
    ] == [False, True]


def test_lookup_uses_skew_join_against_unstaged_aggregate(
    spark, configure, as_on_a_cluster
):
    configure(
        {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts = spark.range(0, 30_000, 1, 6).selectExpr(
        "md5(string(id)) v", "if(id % 3 = 0, 0, id) k"
    )
    joined = joins.lookup(facts, facts.groupBy("k").count(), "k")
    summary = joined.groupBy("k").agg(F.max("v"), F.sum("count"))
    assert "skew=true" in get_executed_plan(summary)
    assert joined.count() == 30_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_only_frequent_terms_of_a_large_vocabulary_are_broadcast(
    spark, monkeypatch, as_on_a_cluster, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", 20)
    words = spark.range(300).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 70)) AS term"
    )
    vocabulary = words.filter("term != '5'").groupBy("term").count()
    joined = joins.join_vocabulary(
        words, vocabulary, "count / 300", n_terms=70, how=how
    )
    assert sorted_rows(joined) == sorted_rows(words.join(vocabulary, "term", how))
    assert "BroadcastHashJoin" in get_executed_plan(joined)


def test_sharded_join_returns_all_pairs_and_distributes_skewed_key(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(joins, "SHARD_ROWS", 5)
    members = spark.range(60).selectExpr("id AS member", "0 AS k", "60 AS size")
    probes = spark.range(7).selectExpr("id AS probe", "0 AS k", "60 AS size")
    pairs = joins.sharded_join(probes, members, "k", size="size", member="member")
    rows = sorted_rows(pairs.selectExpr("probe", "member", "spark_partition_id()"))
    assert [row[:2] for row in rows] == [(p, m) for p in range(7) for m in range(60)]
    assert len({row[2] for row in rows}) == 3


def test_top_k_limits_groups_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id", "id % 2 AS k"), ["k"], [F.desc("id")], 2
    )
    assert sorted_rows(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_row_numbers_are_consecutive_across_partitions(spark, as_on_a_cluster):
    df = spark.range(300).selectExpr("id", "if(id < 250, 0, id % 7 + 1) AS k")
    numbered_df = add_row_numbers(df, [F.desc("id")], "n")
    assert [row[2] for row in sorted_rows(numbered_df)] == list(range(299, -1, -1))
    expected = df.selectExpr("*", "row_number() OVER (PARTITION BY k ORDER BY id)")
    assert sorted_rows(
        add_row_numbers(df, ["id"], "n", group=["k"], start=1)
    ) == sorted_rows(expected)


def test_prefix_sums_accumulate_across_position_ranges(spark, as_on_a_cluster):
    df = spark.range(400).selectExpr(
        "id % 2 AS k", "id * 3 - 200 AS position", "id % 5 AS v"
    )
    expected = df.selectExpr("*", "sum(v) OVER (PARTITION BY k ORDER BY position) - v")
    assert sorted_rows(add_prefix_sums(df, "k", "position", before="v")) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "types", [("int", "bigint"), ("bigint", "smallint"), ("int", "double")]
)
def test_lookup_equals_a_plain_join_when_key_types_differ(table, types, how):
    facts = table(
        f"key {types[0]}, fact string", (1, "a"), (1, "b"), (2, "c"), (None, "d")
    )
    lookup_df = table(
        f"key {types[1]}, value string", (1, "one"), (3, "three"), (None, "none")
    )
    expected = sorted_rows(facts.join(lookup_df, "key", how))
    assert (
        expected and sorted_rows(joins.lookup(facts, lookup_df, "key", how)) == expected
    )


def test_offsets_sum_preceding_rows_across_partitions(spark, as_on_a_cluster):
    sizes = spark.range(200).selectExpr("-id AS place", "id % 7 AS n")
    expected = [(-i, i % 7, sum(j % 7 for j in range(i + 1, 200))) for i in range(200)]
    assert sorted_rows(offsets(sizes, ["place"], "n", "start")) == sorted(expected)


def test_pruning_with_late_row_skips_intervening_time_slots(spark, table):
    history = stage(spark.range(1000).toDF("slot"))
    pruned_df = prune_to_time_slots(
        history, table("slot bigint", (3,), (998,), (999,)), "slot"
    )
    assert sorted_rows(pruned_df) == [(3,), (998,), (999,)]
    assert sorted_rows(prune_to_time_slots(history, table("slot bigint"), "slot")) == []


def test_map_tiles_processes_each_tile_once_with_linear_call_count(spark):
    def emit_pairs(shards, block):
        ids = [i for shard in shards for i in shard["id"].to_pylist()]
        yield pa.table(
            {"pairs": [[100 * q + i for q in block["id"].to_pylist() for i in ids]]}
        )

    shards, blocks = (
        stage_hash_partitions(spark.range(n), "id", n, 2) for n in (60, 40)
    )
    calls = map_tiles(
        spark, shards, blocks, emit_pairs, "pairs array<bigint>"
    ).collect()
    pairs = sorted(pair for call in calls for pair in call.pairs)
    assert pairs == [100 * q + i for q in range(40) for i in range(60)]
    assert len(calls) <= 2 * (shards.n + blocks.n)
