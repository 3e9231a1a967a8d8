"""Jobs that export tables as text feeds for downstream systems.

Each job writes a new directory of text files and records its path in the output's `files` property.
Rows that the format cannot represent are saved to the `unwritten` table, which the job returns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from inkweave.operators.graph import links, recommend
from inkweave.operators.search.catalog import build_plot_documents
from inkweave.plans.parallelism import repartition_small_scan
from inkweave.plans.staging import stage, temporary_stages
from inkweave.sources import inputs, sinks
from inkweave.sources.store import TableStore


def _run_export(
    store: TableStore,
    rows: Callable[[], DataFrame],
    write: Callable[[DataFrame, str, str | None], DataFrame],
    compression: str | None,
) -> DataFrame:
    export_dir = store.new_attachment("files")
    with temporary_stages(store.spark):
        store.commit(
            {"unwritten": write(stage(rows()), export_dir, compression)},
            files=export_dir,
        )
    return store.read("unwritten")


def export_summaries(
    spark: SparkSession, corpus: str, output: str, compression: str | None = None
) -> DataFrame:
    """Write each movie's first plot summary as a tab-separated line."""

    def build_summaries() -> DataFrame:
        documents = build_plot_documents(inputs.read_summaries(spark, corpus).accepted)
        return documents.toDF("doc_id", "summary")

    return _run_export(
        TableStore(spark, output), build_summaries, sinks.write_summaries, compression
    )


def export_recommendations(
    spark: SparkSession,
    friend_lists: str,
    output: str,
    k: int = 10,
    compression: str | None = None,
) -> DataFrame:
    """Write one line per user: the user id, a tab, and the recommended ids in rank order."""

    def build_recommendations() -> DataFrame:
        adjacency = repartition_small_scan(
            inputs.read_friend_lists(spark, friend_lists).accepted, "line_no"
        )
        recommendations = recommend.recommend_all(
            links.explode_friend_lists(adjacency), k
        )
        return recommend.collect_recommendation_lists(recommendations).toDF(
            "user_id", "friend_ids"
        )

    return _run_export(
        TableStore(spark, output),
        build_recommendations,
        sinks.write_adjacency,
        compression,
    )


def export_messages(
    spark: SparkSession, messages: str, output: str, compression: str | None = None
) -> DataFrame:
    """Write deduplicated labelled messages as CSV files for training other spam filters."""

    def read_labelled_messages() -> DataFrame:
        labelled = inputs.read_messages(spark, messages).accepted.filter(
            "category IS NOT NULL"
        )
        return labelled.select("message_id", "category", "message").distinct()

    return _run_export(
        TableStore(spark, output),
        read_labelled_messages,
        sinks.write_messages,
        compression,
    )
