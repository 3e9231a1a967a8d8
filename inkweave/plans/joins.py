"""Join helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 2048
MAX_BROADCAST_CELLS = 2_000_000
MAX_BROADCAST_TERM_LENGTH = 64


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _route(facts: DataFrame, table: DataFrame, keys: list[str]) -> Column:
    """Return a hash of the join keys that matches for equal keys, even if their types differ.

    Only one bit is kept, since a full hash would dominate the compressed size of a narrow row.
    """
    fact_types = dict(facts.dtypes)
    table_types = dict(table.dtypes)
    if all(
        key in fact_types and fact_types[key] == table_types.get(key) for key in keys
    ):
        return F.expr(f"xxhash64({', '.join(keys)}) & 1")
    schema = facts.select(*keys).union(table.select(*keys)).schema
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    ).bitwiseAND(1)


def lookup(
    facts: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `facts` to a lookup `table` with one or a few rows per key.

    Spark broadcasts `table` if its measured size allows. Otherwise adaptive query execution (AQE)
    splits the skewed partitions of `facts`, but only if both sides come directly from a shuffle and
    no downstream step relies on the join's partitioning. A table just aggregated by the same key
    prevents this. Adding a hash of the keys as an extra join key re-enables it in any plan.
    """
    keys = _as_list(keys)
    key_hash = _route(facts, table, keys)
    return (
        facts.withColumn("_route", key_hash)
        .join(table.withColumn("_route", key_hash), [*keys, "_route"], how)
        .drop("_route")
    )


def select_frequent_terms(table: DataFrame, share: str, n_terms: int) -> DataFrame:
    """Filter a `table` of `n_terms` rows to the frequent terms that fit the broadcast limits.

    `share` is a SQL expression for relative frequency and must sum to 1 over `table`.
    """
    max_rows = MAX_BROADCAST_CELLS // len(table.columns)
    short_terms = table.filter(f"length(term) <= {MAX_BROADCAST_TERM_LENGTH}")
    return (
        short_terms
        if n_terms <= max_rows
        else short_terms.filter(f"({share}) * {max_rows} >= 1")
    )


def join_vocabulary(
    facts: DataFrame, table: DataFrame, share: str, n_terms: int, how: str = "inner"
) -> DataFrame:
    """Join `facts` on `term` to a vocabulary `table` of `n_terms` rows.

    `share` is a SQL expression for relative frequency and must sum to 1 over `table`.

    Word frequencies are highly skewed, so for a large vocabulary the few frequent terms are
    broadcast and only rows with rare terms are shuffled. This also removes hot keys, but reads
    `facts` twice. At most `n` terms can have a share of `1 / n`, which bounds the broadcast size.
    """
    if n_terms <= MAX_BROADCAST_CELLS // len(table.columns):
        return lookup(facts, table, "term", how)
    frequent_terms = F.broadcast(select_frequent_terms(table, share, n_terms))
    rare_joined = lookup(facts.join(frequent_terms, "term", "anti"), table, "term", how)
    return rare_joined.unionByName(facts.join(frequent_terms, "term"))


def with_join_hint(rows: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if `n_rows` narrow rows fit the limit, otherwise a sort-merge join.

    Intended for exploded rows, whose size Spark would estimate from their source table.
    """
    return rows.hint(
        "broadcast" if n_rows * len(rows.columns) <= MAX_BROADCAST_CELLS else "merge"
    )


def sharded_join(
    probes: DataFrame,
    members: DataFrame,
    keys: str | Sequence[str],
    size: str,
    member: str,
) -> DataFrame:
    """Run a salted many-to-many inner join that splits large groups across tasks.

    Both sides must have the column `size`, the number of `members` rows with that key. A group's
    members are hashed on the column `member` into shards of about `SHARD_ROWS` rows, and each probe
    row is replicated to every shard of its group. Small groups have one shard and no overhead.
    """
    n_shards = f"greatest(1, ceil({size} / {SHARD_ROWS}))"
    replicated = probes.withColumn(
        "_shard", F.expr(f"explode(sequence(0, {n_shards} - 1))")
    )
    salted = members.withColumn(
        "_shard", F.expr(f"pmod(xxhash64({member}), {n_shards})")
    )
    # Force a sort-merge join even when one side is small: the shuffle distributes the shards.
    return replicated.join(
        salted.drop(size).hint("merge"), [*_as_list(keys), "_shard"]
    ).drop("_shard")
