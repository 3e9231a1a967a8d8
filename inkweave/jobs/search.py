"""Jobs that index and search plot summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkweave.operators.search import catalog, explanations, ranking, stored
from inkweave.operators.search.completions import completions
from inkweave.operators.search.expansion import ExpansionConfig, search_with_expansion
from inkweave.operators.search.index import SearchIndex
from inkweave.plans.joins import lookup
from inkweave.plans.staging import temporary_stages
from inkweave.sources import inputs
from inkweave.sources.store import TableStore
from inkweave.sources.tables import read_parquet


def _build_search_report(
    index: SearchIndex, titles: str, queries: str, k: int
) -> dict[str, DataFrame]:
    spark = index.postings.sparkSession
    metadata = inputs.read_titles(spark, titles)
    query_batch = inputs.read_queries(spark, queries).withColumnRenamed(
        "query_text", "text"
    )
    report = ranking.search_report(
        query_batch,
        ranking.best_hits(index, query_batch, k),
        catalog.deduplicate_metadata(metadata.accepted, "title"),
    ).withColumnsRenamed({"text": "query_text", "doc_id": "movie_id"})
    return {"report": report, **inputs.build_quarantine_tables(titles=metadata)}


def search_corpus(
    spark: SparkSession,
    corpus: str,
    titles: str,
    queries: str,
    output: str,
    stop_words: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Index plot summaries and report the top k titles per query, including queries with no hits."""
    with temporary_stages(spark):
        stop_list = inputs.read_stop_words(spark, stop_words)
        summaries = inputs.read_summaries(spark, corpus)
        index = SearchIndex.build(
            catalog.build_plot_documents(summaries.accepted), stop_list
        )
        tables = _build_search_report(
            index, titles, queries, k
        ) | inputs.build_quarantine_tables(corpus=summaries)
        return (
            TableStore(spark, output)
            .commit(tables)
            .read("report")
            .orderBy("query_id", "rank")
        )


def search_with_snippets(
    spark: SparkSession,
    corpus: str,
    titles: str,
    queries: str,
    output: str,
    stop_words: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Search plot summaries and return each hit with its title and best-matching snippet."""
    with temporary_stages(spark):
        stop_list = inputs.read_stop_words(spark, stop_words)
        summaries = inputs.read_summaries(spark, corpus)
        metadata = inputs.read_titles(spark, titles)
        documents = catalog.build_plot_documents(summaries.accepted)
        query_batch = inputs.read_queries(spark, queries).withColumnRenamed(
            "query_text", "text"
        )
        hits = ranking.best_hits(
            SearchIndex.build(documents, stop_list), query_batch, k
        )
        hits_with_titles = lookup(
            hits,
            catalog.deduplicate_metadata(metadata.accepted, "title"),
            "doc_id",
            "left",
        )
        results = explanations.add_snippets(
            hits_with_titles.select("query_id", "rank", "doc_id", "title"),
            documents,
            query_batch,
            stop_list,
        ).withColumnRenamed("doc_id", "movie_id")
        tables = {
            "results": results,
            **inputs.build_quarantine_tables(corpus=summaries, titles=metadata),
        }
        return (
            TableStore(spark, output)
            .commit(tables)
            .read("results")
            .orderBy("query_id", "rank")
        )


def search_expanded(
    spark: SparkSession,
    corpus: str,
    queries: str,
    output: str,
    stop_words: str | None = None,
    k: int = 10,
    n_hits: int = ExpansionConfig.n_hits,
    n_terms: int = ExpansionConfig.n_terms,
) -> DataFrame:
    """Search with query expansion, adding terms from each query's initial top hits.

    Writes the results to `hits` and the terms of each expanded query to `terms`.
    """
    expansion_config = ExpansionConfig(n_hits, n_terms)
    with temporary_stages(spark):
        stop_list = inputs.read_stop_words(spark, stop_words)
        summaries = inputs.read_summaries(spark, corpus)
        index = SearchIndex.build(
            catalog.build_plot_documents(summaries.accepted), stop_list
        )
        query_batch = inputs.read_queries(spark, queries).withColumnRenamed(
            "query_text", "text"
        )
        terms, hits = search_with_expansion(index, query_batch, k, expansion_config)
        tables = {"terms": terms, "hits": hits.withColumnRenamed("doc_id", "movie_id")}
        store = TableStore(spark, output).commit(
            tables | inputs.build_quarantine_tables(corpus=summaries)
        )
    return store.read("hits").orderBy("query_id", "rank")


def build_index(
    spark: SparkSession, corpus: str, output: str, stop_words: str | None = None
) -> DataFrame:
    """Build and save a TF-IDF index of plot summaries for later searches."""
    store = TableStore(spark, output)
    with temporary_stages(spark):
        summaries = inputs.read_summaries(spark, corpus)
        documents = catalog.build_plot_documents(summaries.accepted)
        stored.create_index(store, documents, inputs.read_stop_words(spark, stop_words))
        inputs.commit_quarantine(store, corpus=summaries)
    normalised_postings = stored.load_index(store).units()
    return normalised_postings.selectExpr(
        "term", "doc_id AS movie_id", "tf", "weight", "unit"
    )


def search_index(
    spark: SparkSession, index: str, titles: str, queries: str, output: str, k: int = 10
) -> DataFrame:
    """Report the top k titles per query from a saved index."""
    with temporary_stages(spark):
        tables = _build_search_report(
            stored.load_index(TableStore(spark, index)), titles, queries, k
        )
        return (
            TableStore(spark, output)
            .commit(tables)
            .read("report")
            .orderBy("query_id", "rank")
        )


def build_completions(
    spark: SparkSession,
    log: str,
    corpus: str,
    output: str,
    stop_words: str | None = None,
) -> DataFrame:
    """Save autocomplete suggestions: for each prefix, the most popular queries that have results."""
    with temporary_stages(spark):
        summaries = inputs.read_summaries(spark, corpus)
        suggestions = completions(
            read_parquet(spark, log, "search_log"),
            catalog.build_plot_documents(summaries.accepted),
            inputs.read_stop_words(spark, stop_words),
        )
        tables = {
            "completions": suggestions,
            **inputs.build_quarantine_tables(corpus=summaries),
        }
        return TableStore(spark, output).commit(tables).read("completions")


def refresh_index(spark: SparkSession, edits: str, index: str) -> DataFrame:
    """Update a saved index from a table of summary edits."""
    store = TableStore(spark, index)
    stored.refresh_index(store, read_parquet(spark, edits, "summary_edits"))
    stored.refresh_norms(store)
    return stored.load_index(store).dictionary()


def merge_summaries(
    spark: SparkSession, corpus: str, edits: str, output: str
) -> DataFrame:
    """Merge summary edits into the saved corpus, bootstrapping from a dump on the first run."""
    store = TableStore(spark, output)
    if "documents" not in store.tables:
        with temporary_stages(spark):
            summaries = inputs.read_summaries(spark, corpus)
            inputs.commit_quarantine(store, corpus=summaries)
            stored.create_corpus(
                store, catalog.build_plot_documents(summaries.accepted)
            )
    stored.merge_edits(store, read_parquet(spark, edits, "summary_edits"))
    return stored.read_corpus(store).toDF("movie_id", "summary", "edit_id")
