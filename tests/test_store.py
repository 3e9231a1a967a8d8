"""Tests for TableStore atomic commits, appends and upserts."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from inkweave.sources import store as storage
from inkweave.sources.store import Append, TableStore, Upsert
from tests.comparison import sorted_rows

KEY_VALUE_SCHEMA = "k int, v string"


def test_rerun_replaces_table_without_deleting_files(spark, table, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    previous_df = (
        TableStore(spark, tmp_path)
        .commit({"t": table(KEY_VALUE_SCHEMA, (1, "old"))})
        .read("t")
    )
    store = TableStore(spark, tmp_path).commit(
        {"t": table(KEY_VALUE_SCHEMA, (2, "new"))}, run=2
    )
    assert sorted_rows(TableStore(spark, tmp_path).read("t")) == [(2, "new")]
    assert sorted_rows(previous_df) == [(1, "old")]
    assert store.properties == {"run": 2}
    assert ["/t/v1-" in folder for folder in store.obsolete_folders()] == [True]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_failed_commit_leaves_tables_unchanged(spark, table, tmp_path):
    store = TableStore(spark, tmp_path).commit(
        {"a": table(KEY_VALUE_SCHEMA, (1, "x")), "b": spark.range(1)}
    )
    failing_df = spark.range(2).selectExpr("bigint(raise_error('lost')) AS id")
    with pytest.raises(PySparkException, match="lost"):
        store.commit({"a": table(KEY_VALUE_SCHEMA, (2, "y")), "b": failing_df})
    assert sorted_rows(TableStore(spark, tmp_path).read("a")) == [(1, "x")]


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.commit({"t": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.commit({"t": spark.range(2)})
    assert TableStore(spark, tmp_path).read("t").count() == 1


def test_reading_dropped_table_requires_schema(spark, tmp_path):
    store = (
        TableStore(spark, tmp_path).commit({"t": spark.range(1)}).commit({"t": None})
    )
    assert store.read("t", KEY_VALUE_SCHEMA).collect() == []
    with pytest.raises(LookupError):
        store.read("t")


def test_upserts_and_appends_write_plain_parquet(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "BUCKET_BYTES", 20_000)
    rng = Random(3)
    expected = {key: [rng.randbytes(40).hex()] for key in range(400)}
    store = TableStore(spark, tmp_path)
    store.commit(
        {
            "t": table(
                KEY_VALUE_SCHEMA,
                *((key, values[0]) for key, values in expected.items()),
            )
        }
    )
    for step in range(8):
        keys = range(step, 12, 2)
        changes = {key: [f"{step}a", f"{step}b"][: rng.randrange(3)] for key in keys}
        expected.update(changes)
        rows = [
            (key, value)
            for key, values in changes.items()
            for value in values or [None]
        ]
        upsert = Upsert(table(KEY_VALUE_SCHEMA, *rows), ["k"], delete_if="v IS NULL")
        store.commit({"t": upsert, "log": Append(table("step int", (step,)))})
        assert sorted_rows(store.read("t")) == [
            (k, v) for k in sorted(expected) for v in expected[k]
        ]
    assert sorted_rows(store.read("log")) == [(step,) for step in range(8)]
    arrow_tables = [
        pq.read_table(folder, partitioning=None) for folder in store.folders("t")
    ]
    assert sorted_rows(pa.concat_tables(arrow_tables)) == sorted_rows(store.read("t"))


def test_upsert_rewrites_only_affected_buckets(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "BUCKET_BYTES", 1)
    monkeypatch.setattr(storage, "MAX_BUCKETS", 8)
    store = TableStore(spark, tmp_path).commit(
        {"t": spark.range(200).selectExpr("id k", "'a' v")}
    )
    before = set(
        store.commit({"t": Upsert(table(KEY_VALUE_SCHEMA, (1, "b")), ["k"])}).folders(
            "t"
        )
    )
    after = set(
        store.commit({"t": Upsert(table(KEY_VALUE_SCHEMA, (2, "c")), ["k"])}).folders(
            "t"
        )
    )
    assert (len(before), len(after), len(before & after)) == (8, 8, 7)
    assert (
        set(store.commit({"t": Upsert(table(KEY_VALUE_SCHEMA), ["k"])}).folders("t"))
        == after
    )
    assert [f for f in store.obsolete_folders() if "/v1-" not in f] == list(
        before - after
    )
    assert sorted_rows(store.read("t")) == [
        (k, {1: "b", 2: "c"}.get(k, "a")) for k in range(200)
    ]
    store.commit({"t": Upsert(store.read("t"), ["k"], delete_if="true")})
    assert sorted_rows(store.read("t")) == []
    store.commit({"t": Upsert(table(KEY_VALUE_SCHEMA, (3, "d")), ["k"])})
    assert sorted_rows(store.read("t")) == [(3, "d")]
