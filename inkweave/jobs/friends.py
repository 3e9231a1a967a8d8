"""Jobs that maintain friend lists and compute friend recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkweave.functions.sampling import DEFAULT_SEED
from inkweave.operators.graph import links, reasons, recommend, stored
from inkweave.plans.parallelism import repartition_small_scan
from inkweave.plans.staging import stage, temporary_stages
from inkweave.sources import inputs
from inkweave.sources.store import TableStore
from inkweave.sources.tables import read_parquet


def _read_friend_lists(store: TableStore, path: str) -> DataFrame:
    parsed = inputs.read_friend_lists(store.spark, path)
    inputs.commit_quarantine(store, lists=parsed)
    return repartition_small_scan(parsed.accepted, "line_no")


def export_edges(spark: SparkSession, friend_lists: str, output: str) -> DataFrame:
    """Convert friend lists to a cleaned edge table that flags reciprocal friendships."""
    store = TableStore(spark, output)
    with temporary_stages(spark):
        edges = links.pairs_to_links(
            links.neighbour_pairs(_read_friend_lists(store, friend_lists))
        )
        return store.commit({"edges": edges}).read("edges")


def recommend_to_sample(
    spark: SparkSession,
    friend_lists: str,
    output: str,
    n_users: int = 10,
    k: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the top k recommendations by mutual friend count for a sample of users."""
    with temporary_stages(spark):
        parsed = inputs.read_friend_lists(spark, friend_lists)
        users = links.sample_users(parsed.accepted, n_users, seed=seed)
        recommendations = recommend.recommend_for_users(
            links.explode_friend_lists(parsed.accepted), users, k
        )
        tables = {
            "recommendations": recommendations,
            **inputs.build_quarantine_tables(lists=parsed),
        }
        return TableStore(spark, output).commit(tables).read("recommendations")


def recommend_to_everyone(
    spark: SparkSession, friend_lists: str, output: str, k: int = 10
) -> DataFrame:
    """Compute and save friend recommendations for all users, overwriting any previous run."""
    store = TableStore(spark, output)
    with temporary_stages(spark):
        stored.create_recommendations(store, _read_friend_lists(store, friend_lists), k)
    return store.read("recommendations")


def recommend_with_reasons(
    spark: SparkSession, friend_lists: str, output: str, k: int = 10, n_shown: int = 3
) -> DataFrame:
    """Save recommendations for all users, each with the mutual friends to display as its reason."""
    store = TableStore(spark, output)
    with temporary_stages(spark):
        edges = stage(links.directed_links(_read_friend_lists(store, friend_lists)))
        with_reasons = reasons.add_recommendation_reasons(
            stage(recommend.recommend_all(edges, k)), edges, n_shown
        )
        return store.commit({"explained": with_reasons}).read("explained")


def refresh_recommendations(
    spark: SparkSession, events: str, recommendations: str
) -> DataFrame:
    """Update saved recommendations from a table of friend events and return the changes."""
    store = TableStore(spark, recommendations)
    stored.refresh_recommendations(store, read_parquet(spark, events, "friend_events"))
    return store.read("changes")


def merge_friend_lists(
    spark: SparkSession, friend_lists: str, events: str, output: str
) -> DataFrame:
    """Merge friend events into the saved friend lists, bootstrapping from a dump on the first run."""
    store = TableStore(spark, output)
    if "links" not in store.tables:
        with temporary_stages(spark):
            stored.create_friend_lists(store, _read_friend_lists(store, friend_lists))
    stored.merge_events(store, read_parquet(spark, events, "friend_events"))
    return stored.read_friend_lists(store)
