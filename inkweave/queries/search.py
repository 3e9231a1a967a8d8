"""Queries for the plot summary index, search ranking, and the movie catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkweave.functions.sampling import is_train_split
from inkweave.functions.text import StopWords, extract_search_terms
from inkweave.jobs import search as jobs
from inkweave.operators.search import (
    catalog,
    explanations,
    feedback,
    gaps,
    latent,
    matching,
    ranking,
    similarity,
    stored,
    topics,
)
from inkweave.operators.search import index as indexing
from inkweave.operators.search.index import SearchIndex
from inkweave.plans.parallelism import repartition_small_scan
from inkweave.plans.staging import new_shared_path
from inkweave.sources.store import TableStore
from inkweave.sources.tables import load_stop_words, load_table, table_path


def _load_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.build_plot_documents(load_table(spark, data_dir, "plot_summaries"))


def _load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.deduplicate_metadata(
        load_table(spark, data_dir, "movie_metadata"), "title"
    )


def _load_standing_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "search_queries").toDF("query_id", "text")


def _build_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    return SearchIndex.build(
        _load_plots(spark, data_dir), load_stop_words(spark, data_dir)
    )


def _build_single_use_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    return SearchIndex.single_use(
        _load_plots(spark, data_dir), load_stop_words(spark, data_dir)
    )


def _create_index_store(
    spark: SparkSession, data_dir: str, with_norms: bool
) -> TableStore:
    store = TableStore(spark, new_shared_path(spark, "index"))
    stop_words = load_stop_words(spark, data_dir)
    stored.create_index(store, _load_plots(spark, data_dir), stop_words, with_norms)
    return store


def _compute_term_statistics(
    spark: SparkSession, data_dir: str, stop_words: StopWords
) -> DataFrame:
    return indexing.term_statistics(
        indexing.term_frequencies(_load_plots(spark, data_dir), stop_words)
    )


def _build_standing_query_batch(
    index: SearchIndex, data_dir: str
) -> ranking.QueryBatch:
    return ranking.QueryBatch.analyse(
        index, _load_standing_queries(index.terms.sparkSession, data_dir)
    )


def _rename_to_movie_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("doc_id", "movie_id")


def search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles per standing query, including queries with no hits."""
    return jobs.search_corpus(
        spark,
        corpus=table_path(data_dir, "plot_summaries"),
        titles=table_path(data_dir, "movie_metadata"),
        queries=table_path(data_dir, "search_queries"),
        output=new_shared_path(spark, "search"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best snippet and its matching word positions for each standing query hit."""
    return jobs.search_with_snippets(
        spark,
        corpus=table_path(data_dir, "plot_summaries"),
        titles=table_path(data_dir, "movie_metadata"),
        queries=table_path(data_dir, "search_queries"),
        output=new_shared_path(spark, "results-page"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def explain_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the score of each standing query hit into per-term contributions."""
    index = _build_index(spark, data_dir)
    queries = _load_standing_queries(spark, data_dir)
    return _rename_to_movie_id(
        explanations.explain_scores(index, queries, ranking.best_hits(index, queries))
    )


def expanded_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 plots per standing query after expansion by pseudo-relevance feedback."""
    return jobs.search_expanded(
        spark,
        corpus=table_path(data_dir, "plot_summaries"),
        queries=table_path(data_dir, "search_queries"),
        output=new_shared_path(spark, "expanded-search"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stored index and read back its postings with raw and L2-normalized weights."""
    return jobs.build_index(
        spark,
        corpus=table_path(data_dir, "plot_summaries"),
        output=new_shared_path(spark, "index"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def refresh_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the summary edits to a stored index and return its weighted postings."""
    store = _create_index_store(spark, data_dir, with_norms=False)
    stored.refresh_index(store, load_table(spark, data_dir, "summary_edits"))
    return _rename_to_movie_id(
        stored.load_index(store).weights().select("term", "doc_id", "tf", "weight")
    )


def merge_summary_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the summary edits into the stored corpus and return the result."""
    return jobs.merge_summaries(
        spark,
        corpus=table_path(data_dir, "plot_summaries"),
        edits=table_path(data_dir, "summary_edits"),
        output=new_shared_path(spark, "corpus"),
    )


def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, blank, duplicate and conflicting summaries and titles."""
    return catalog.audit(
        load_table(spark, data_dir, "plot_summaries"),
        load_table(spark, data_dir, "movie_metadata"),
    )


def approx_summary_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of plot length per genre."""
    metadata = load_table(spark, data_dir, "movie_metadata")
    stop_words = load_stop_words(spark, data_dir)
    return catalog.length_quantiles(_load_plots(spark, data_dir), metadata, stop_words)


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents, including those with no terms."""
    return _load_plots(spark, data_dir).selectExpr("count(*) AS n_docs")


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each plot into an array of index terms."""
    terms_expr = extract_search_terms(
        "coalesce(text, '')", load_stop_words(spark, data_dir)
    )
    return _load_plots(spark, data_dir).selectExpr(
        "doc_id AS movie_id", f"{terms_expr} AS terms"
    )


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each plot."""
    stop_words = load_stop_words(spark, data_dir)
    return _rename_to_movie_id(
        indexing.term_frequencies(_load_plots(spark, data_dir), stop_words)
    )


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plots that contain each term."""
    return _compute_term_statistics(
        spark, data_dir, load_stop_words(spark, data_dir)
    ).select("term", "df")


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's document frequency, total occurrence count and IDF."""
    return _build_single_use_index(spark, data_dir).dictionary()


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each plot."""
    return _rename_to_movie_id(
        _build_index(spark, data_dir).weights().select("term", "doc_id", "weight")
    )


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plot's L2-normalized weights, one row per term."""
    return _rename_to_movie_id(
        _build_index(spark, data_dir).units().select("doc_id", "term", "unit")
    )


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sparse, L2-normalized vector per plot."""
    return _rename_to_movie_id(indexing.document_vectors(_build_index(spark, data_dir)))


def movie_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 terms per plot by TF-IDF weight, with the movie title."""
    keywords = indexing.extract_keywords(_build_index(spark, data_dir))
    with_titles = keywords.join(_load_titles(spark, data_dir), "doc_id", "left")
    return _rename_to_movie_id(
        with_titles.select("doc_id", "rank", "title", "term", "weight")
    )


def query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit vector and ranking mode (single-term or cosine) of each logged search."""
    search_log = load_table(spark, data_dir, "search_log")
    searches = search_log.selectExpr(
        "search_id AS query_id", "query_text AS text"
    ).distinct()
    vectors = ranking.query_vectors(_build_single_use_index(spark, data_dir), searches)
    return vectors.selectExpr("query_id AS search_id", "term", "weight", "unit", "mode")


def route_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking mode and indexed term count of each standing query with indexed terms."""
    queries = _load_standing_queries(spark, data_dir)
    vectors = ranking.query_vectors(_build_single_use_index(spark, data_dir), queries)
    return vectors.groupBy("query_id", "mode").agg(F.expr("count(*) AS n_terms"))


def single_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every matching plot for each single-term standing query."""
    index = _build_index(spark, data_dir)
    return _rename_to_movie_id(
        ranking.single_term_scores(index, _build_standing_query_batch(index, data_dir))
    )


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all positive cosine similarities between multi-term standing queries and plots."""
    index = _build_index(spark, data_dir)
    return _rename_to_movie_id(
        ranking.cosine_scores(index, _build_standing_query_batch(index, data_dir))
    )


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query text, rank and title for each standing query hit."""
    queries = _load_standing_queries(spark, data_dir)
    hits = ranking.best_hits(_build_index(spark, data_dir), queries)
    report = ranking.search_report(queries, hits, _load_titles(spark, data_dir)).filter(
        "rank > 0"
    )
    return report.selectExpr("query_id", "text AS query_text", "rank", "title")


def top_single_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies for every indexed term."""
    top_docs = ranking.top_documents_per_term(_build_index(spark, data_dir).weights())
    return _rename_to_movie_id(top_docs.select("term", "rank", "doc_id", "weight"))


def top_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits per multi-term standing query from a stored index, padded to 10."""
    index = stored.load_index(_create_index_store(spark, data_dir, with_norms=True))
    return _rename_to_movie_id(
        ranking.padded_cosine_hits(index, _build_standing_query_batch(index, data_dir))
    )


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies per standing query by BM25, which normalizes for plot length."""
    queries = _load_standing_queries(spark, data_dir)
    return _rename_to_movie_id(
        ranking.bm25_hits(_build_index(spark, data_dir), queries)
    )


def search_long_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 long documents most similar to each benchmark passage."""
    documents = repartition_small_scan(
        load_table(spark, data_dir, "documents"), "doc_id"
    )
    index = SearchIndex.build(
        documents, load_stop_words(spark, data_dir), in_place=True
    )
    passages = load_table(spark, data_dir, "benchmark").toDF("query_id", "text")
    return ranking.passage_hits(index, passages).withColumnRenamed(
        "query_id", "item_id"
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the plots that contain a standing query as an exact phrase."""
    queries = _load_standing_queries(spark, data_dir)
    return _rename_to_movie_id(
        matching.match_phrases(_load_plots(spark, data_dir), queries)
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies that match all terms of each standing query, by genre and by decade."""
    queries = _load_standing_queries(spark, data_dir)
    stop_words = load_stop_words(spark, data_dir)
    matches = matching.match_all_terms(
        _load_plots(spark, data_dir), queries, stop_words
    )
    return catalog.count_facets(matches, load_table(spark, data_dir, "movie_metadata"))


def unmatched_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged query texts that have no indexed terms, with their search counts."""
    search_log = load_table(spark, data_dir, "search_log")
    stop_words = load_stop_words(spark, data_dir)
    return gaps.find_unmatched_searches(
        search_log, _compute_term_statistics(spark, data_dir, stop_words), stop_words
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an indexed term for each out-of-vocabulary term in the search log."""
    search_log = load_table(spark, data_dir, "search_log")
    index = _build_index(spark, data_dir)
    return gaps.suggest_spellings(search_log, index.terms, index.stop_words)


def query_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the autocomplete table: the 10 most popular queries with indexed terms per prefix."""
    return jobs.build_completions(
        spark,
        log=table_path(data_dir, "search_log"),
        corpus=table_path(data_dir, "plot_summaries"),
        output=new_shared_path(spark, "completions"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and reciprocal rank per standing query from logged clicks."""
    queries = _load_standing_queries(spark, data_dir)
    hits = ranking.best_hits(_build_index(spark, data_dir), queries)
    return feedback.evaluate_search_quality(
        hits, queries, load_table(spark, data_dir, "search_log")
    )


def learn_search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each standing query's hits using clicks from a 70% training split of the log."""
    queries = _load_standing_queries(spark, data_dir)
    train_log = load_table(spark, data_dir, "search_log").filter(
        is_train_split("search_id")
    )
    hits = ranking.best_hits(_build_index(spark, data_dir), queries)
    return _rename_to_movie_id(feedback.rerank(hits, queries, train_log))


def similar_movie_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all movie pairs whose plots have a cosine similarity of at least 0.5."""
    return similarity.find_similar_pairs(_build_index(spark, data_dir)).toDF(
        "movie_a", "movie_b", "score"
    )


def similar_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar movie pairs, grouping duplicate plots to avoid a blow-up in pair count."""
    groups = similarity.find_grouped_pairs(_build_index(spark, data_dir))
    return groups.withColumnsRenamed({"doc_a": "movie_a", "doc_b": "movie_b"})


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's 10 approximate nearest neighbours by plot similarity."""
    neighbours = similarity.find_nearest_neighbours(_build_index(spark, data_dir))
    return neighbours.selectExpr(
        "doc_a AS movie_id", "rank", "doc_b AS similar_id", "score"
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 plots nearest each standing query in latent space, even without shared terms."""
    index = _build_index(spark, data_dir)
    latent_space = latent.LatentSpace.fit(index)
    hits = latent.semantic_hits(
        index, latent_space, _load_standing_queries(spark, data_dir)
    )
    return _rename_to_movie_id(
        hits.select("query_id", "rank", "doc_id", "score", "n_shared_terms")
    )


def cluster_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the plots into 20 clusters and report how close each movie is to its cluster."""
    latent_space = latent.LatentSpace.fit(
        _build_index(spark, data_dir), dimensions=32, passes=1
    )
    return _rename_to_movie_id(latent.cluster_documents(latent_space))


def plot_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plot's distribution over 12 topics, with the top terms of each topic."""
    return _rename_to_movie_id(
        topics.compute_topic_mixtures(_build_index(spark, data_dir))
    )
