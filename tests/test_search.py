"""Tests for indexing, ranking and similarity using synthetic plot summaries."""

import math
from datetime import timedelta
from itertools import product
from random import Random

import numpy as np
import pytest

from inkweave.jobs import search as jobs
from inkweave.operators.search import latent, ranking, similarity, stored, topics
from inkweave.operators.search.catalog import build_plot_documents
from inkweave.operators.search.index import SearchIndex
from inkweave.operators.search.matching import match_phrases
from inkweave.plans import joins
from inkweave.queries import search as queries
from inkweave.queries import search_sql
from inkweave.sources.store import TableStore
from inkweave.sources.tables import load_stop_words, load_table
from tests.awkward import START_TIME, write_table
from tests.comparison import assert_matches_sql, assert_same_rows, sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"
QUERY_SCHEMA = "query_id bigint, text string"
FILES = {
    "corpus": (
        "1\tThe robot loves the robot dog.\n2\tA dog chases a cat.\n"
        "3\tSpace robot war, sci-fi 2049.\n4\tThe and of\n5\tCat war\nno tab\nx\tno number\n"
    ),
    "titles": "1\t-\tTin Friend\n2\t-\tThe Chase\n4\t-\tNothing\n5\t-\tClaws\n",
    "queries": "robot\nrobot dog\nthe zebra\ndog dog zebra\n",
}
EXPECTED_REPORT = [
    (0, "term", 1, 1, "Tin Friend", 1.832581),
    (0, "term", 2, 3, None, 0.916291),
    (1, "cosine", 1, 1, "Tin Friend", 0.746038),
    (1, "cosine", 2, 2, "The Chase", 0.313568),
    (1, "cosine", 3, 3, None, 0.313568),
    (2, "none", 0, None, None, None),
    (3, "term", 1, 2, "The Chase", 0.916291),
    (3, "term", 2, 1, "Tin Friend", 0.916291),
]


@pytest.fixture
def files(tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).write_text(content)
    return {name: str(tmp_path / name) for name in FILES}


def report_rows(report):
    columns = ("query_id", "mode", "rank", "movie_id", "title", "round(score, 6)")
    return sorted_rows(report.selectExpr(*columns))


def test_search_corpus_ranks_hits_and_rejects_malformed_lines(spark, files, tmp_path):
    report = jobs.search_corpus(spark, **files, output=str(tmp_path / "out"))
    assert report_rows(report) == EXPECTED_REPORT
    rejected = TableStore(spark, tmp_path / "out").read("rejected_corpus")
    assert sorted_rows(rejected.select("line_no", "reason")) == [
        (5, "fewer than 2 fields"),
        (6, "id is not an integer"),
    ]


def test_stored_index_supports_refresh_and_search_without_corpus(
    spark, files, tmp_path
):
    index_path = str(tmp_path / "index")
    jobs.build_index(spark, files.pop("corpus"), index_path)
    (tmp_path / "corpus").write_text("")
    write_table(
        tmp_path / "edits.parquet",
        "summary_edits",
        [(1, 5, "upsert", "War, cat", START_TIME)],
    )
    jobs.refresh_index(spark, str(tmp_path / "edits.parquet"), index_path)
    report = jobs.search_index(spark, index_path, **files, output=str(tmp_path / "out"))
    assert report_rows(report) == EXPECTED_REPORT


def test_small_batch_pushes_term_filter_down_to_postings_scan(
    spark, table, tmp_path, capsys
):
    store = TableStore(spark, tmp_path)
    stored.create_index(store, table(DOCUMENT_SCHEMA, (1, "robot dog"), (2, "cat")), [])
    hits = ranking.best_hits(
        stored.load_index(store), table(QUERY_SCHEMA, (0, "dog robot"))
    )
    hits.explain("formatted")
    assert "PushedFilters: [In(term, [dog,robot])" in capsys.readouterr().out


def test_term_in_every_document_has_zero_weight_but_still_matches(table):
    index = SearchIndex.build(
        table(DOCUMENT_SCHEMA, (9, "film reel"), (10, "film reel noir")), []
    )
    assert {row[:2] for row in sorted_rows(index.units().where("unit > 0"))} == {
        (10, "noir")
    }
    queries_df = table(QUERY_SCHEMA, (0, "film"), (1, "film reel"))
    assert sorted_rows(ranking.best_hits(index, queries_df)) == [
        (0, 1, 9, 0, "term"),
        (0, 2, 10, 0, "term"),
    ]
    padded_hits = ranking.padded_cosine_hits(
        index, ranking.QueryBatch.analyse(index, queries_df)
    )
    assert sorted_rows(padded_hits) == [(1, 1, 9, 0), (1, 2, 10, 0)]


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_large_batch_plans_match_reference_sql(
    spark, data_dir, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(ranking, "MAX_PUSHED_TERMS", 0)
    monkeypatch.setattr(ranking, "MAX_BROADCAST_TERMS", 0)
    monkeypatch.setattr(ranking, "MAX_UNPRUNED_PRODUCTS", 0)
    monkeypatch.setattr(joins, "SHARD_ROWS", 4)
    monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", 100)
    assert_matches_sql(queries.search(spark, data_dir), search_sql.SEARCH, data_dir)
    assert_matches_sql(
        queries.bm25_search(spark, data_dir), search_sql.BM25_SEARCH, data_dir
    )
    assert_matches_sql(
        queries.top_cosine(spark, data_dir), search_sql.TOP_COSINE, data_dir
    )


def test_match_phrases_handles_overlaps_and_repeated_words(table):
    documents = table(DOCUMENT_SCHEMA, (1, "Ha, ha ha! Ha ho"), (2, "ha ho ha"))
    phrases = table(QUERY_SCHEMA, (0, "ha ha ha"), (1, "HA-HO"), (2, "ha"))
    assert sorted_rows(match_phrases(documents, phrases)) == [
        (0, 1, 2, 0),
        (1, 1, 1, 3),
        (1, 2, 1, 0),
    ]


@pytest.mark.parametrize("threshold", [0.15, 1.0])
def test_similar_pairs_are_exact_at_other_thresholds(
    spark, data_dirs, monkeypatch, threshold
):
    monkeypatch.setattr(joins, "SHARD_ROWS", 2)
    data_dir = data_dirs["awkward"]
    documents = build_plot_documents(load_table(spark, data_dir, "plot_summaries"))
    index = SearchIndex.build(documents, load_stop_words(spark, data_dir))
    pairs = similarity.find_similar_pairs(index, threshold).toDF(
        "movie_a", "movie_b", "score"
    )
    sql = search_sql.SIMILAR_MOVIE_PAIRS.replace(">= 0.5", f">= {threshold}")
    assert_matches_sql(pairs, sql, data_dir)


def test_many_duplicate_documents_form_one_group(spark):
    documents = spark.range(3000).selectExpr(
        "id AS doc_id",
        """CASE WHEN id % 3 = 0 THEN 'robot dog' WHEN id = 1 THEN 'robot dog dog'
           ELSE translate(string(id), '0123456789', 'abcdefghij') END AS text""",
    )
    duplicate_groups, edges = similarity.find_similar_groups(
        SearchIndex.build(documents, [])
    )
    assert sorted_rows(
        duplicate_groups.where("n_copies > 1").groupBy("group_id").count()
    ) == [(0, 1000)]
    assert_same_rows(sorted_rows(edges), [(0, 1, 3 / math.sqrt(10))])


def test_semantic_search_finds_a_plot_without_the_query_word(table, monkeypatch):
    monkeypatch.setattr(latent, "TILE_QUERIES", 1)
    monkeypatch.setattr(latent, "TILE_DOCUMENTS", 2)
    plots = [
        "ship sail",
        "sail harbour",
        "harbour ship",
        "oven bread",
        "bread flour",
        "flour oven",
    ]
    index = SearchIndex.build(table(DOCUMENT_SCHEMA, *enumerate(plots)), [])
    latent_space = latent.LatentSpace.fit(index, dimensions=2, passes=4)
    hits = latent.semantic_hits(
        index, latent_space, table(QUERY_SCHEMA, (0, "ship"), (1, "bread")), k=3
    )
    assert sorted_rows(hits.select("query_id", "doc_id", "n_shared_terms")) == [
        (0, 0, 1),
        (0, 1, 0),
        (0, 2, 1),
        (1, 3, 1),
        (1, 4, 1),
        (1, 5, 0),
    ]


def test_nearest_neighbours_stay_accurate_with_mostly_null_summaries(spark):
    words_expr = "transform(sequence(1, 12), i -> repeat(chr(97 + pmod(hash(id, i), 26)), 1 + i % 3))"
    documents = spark.range(50_000).selectExpr(
        "id AS doc_id", f"if(id < 300, array_join({words_expr}, ' '), NULL) AS text"
    )
    index = SearchIndex.build(documents, [])
    unit_vectors = (
        index.units()
        .toArrow()
        .to_pandas()
        .pivot(index="doc_id", columns="term", values="unit")
    )
    cosines = unit_vectors.fillna(0).to_numpy() @ unit_vectors.fillna(0).to_numpy().T
    total_score = (
        similarity.find_nearest_neighbours(index).selectExpr("sum(score)").first()[0]
    )
    assert total_score >= 0.95 * sum(sum(sorted(row)[-11:-1]) for row in cosines)


@pytest.mark.parametrize("near", [False, True])
def test_nearest_neighbours_find_duplicates_despite_high_weight_short_documents(
    table, near
):
    rng = Random(1)
    terms = ["".join(pair) for pair in product("abcde", "uvwxyz")]
    originals = [" ".join(rng.sample(terms, 10)) for _ in range(70)]
    plots = terms * 25 + [
        f"{plot} {rng.choice(terms) * near}" for plot in originals * 11
    ]
    index = SearchIndex.build(table(DOCUMENT_SCHEMA, *enumerate(plots)), [])
    counts = np.array([[plot.split().count(term) for term in terms] for plot in plots])
    weights = counts * np.log(len(plots) / (counts > 0).sum(axis=0))
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - np.eye(len(plots))
    neighbours = sorted_rows(similarity.find_nearest_neighbours(index, n_exact=300))
    assert [row[2] for row in neighbours] == pytest.approx(
        [cosines[row[:2]] for row in neighbours]
    )
    assert sum(row[2] for row in neighbours) >= 0.9 * np.sort(cosines)[:, -10:].sum()


def test_cooccurring_rare_terms_form_separate_topic(spark):
    prefix_expr = (
        "CASE WHEN id < 40 THEN 'rare' WHEN id % 2 = 0 THEN 'sea' ELSE 'hill' END"
    )
    suffix_expr = (
        "translate(pmod(hash(id, i), if(id < 40, 60, 30)), '0123456789', 'abcdefghij')"
    )
    text_expr = f"array_join(transform(sequence(1, 15), i -> {prefix_expr} || {suffix_expr}), ' ')"
    index = SearchIndex.build(
        spark.range(600).selectExpr("id AS doc_id", f"{text_expr} AS text"), []
    )
    dominant_topics = sorted_rows(
        topics.compute_topic_mixtures(index, n_topics=3, updates=3).where("share > 0.9")
    )
    assert [row[0] for row in dominant_topics if row[3].count("rare") == 10] == list(
        range(40)
    )


def test_stale_and_replayed_edits_are_ignored(spark, table, tmp_path):
    next_day = START_TIME + timedelta(days=1)
    recent_edits = table(
        "summary_edits",
        (5, 1, "delete", None, next_day),
        (6, 2, "upsert", "cat cat", next_day),
        (7, 4, "upsert", None, next_day),
        (8, 3, "rename", "x", next_day),
    )
    stale_edits = table(
        "summary_edits",
        (9, 1, "upsert", "revived", START_TIME),
        (4, 2, "delete", None, next_day),
    )
    documents = table(DOCUMENT_SCHEMA, (1, "robot dog"), (2, "dog"), (3, "cat war"))
    corpus_store = TableStore(spark, tmp_path / "corpus")
    index_store = TableStore(spark, tmp_path / "index")
    stored.create_corpus(corpus_store, documents)
    stored.create_index(index_store, documents, [])
    for edits in (recent_edits, stale_edits.union(recent_edits)):
        stored.merge_edits(corpus_store, edits)
        stored.refresh_index(index_store, edits)
    stored.refresh_norms(index_store)

    merged = stored.read_corpus(corpus_store)
    assert sorted_rows(merged) == [
        (2, "cat cat", 6),
        (3, "cat war", None),
        (4, None, 7),
    ]
    assert [row.edit_id for row in corpus_store.read("rejected_edits").collect()] == [8]
    refreshed = stored.load_index(index_store)
    rebuilt = SearchIndex.build(merged, [])
    assert sorted_rows(refreshed.terms) == [("cat", 2, 3), ("war", 1, 1)]
    assert_same_rows(sorted_rows(refreshed.units()), sorted_rows(rebuilt.units()))
