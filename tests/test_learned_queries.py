"""Tests for model quality on held-out rows and output shape on edge-case and empty input."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from inkweave.queries import books_sql, friends_sql, messages_sql, search_sql
from inkweave.queries.friends_sql import hash_bucket_sql
from tests.comparison import sorted_rows, run_sql

# Quality thresholds only apply at this scale factor, which has enough training data.
LARGE_SCALE_FACTOR = "sf0.1"

pytestmark = pytest.mark.parametrize("data", [LARGE_SCALE_FACTOR, "awkward", "empty"])


def parametrize_query(name):
    return pytest.mark.parametrize("query", [name])


def f1(predicted, actual):
    return 2 * len(predicted & actual) / (len(predicted) + len(actual))


def roc_auc(scores, is_positive):
    ranks = scores.rank()[is_positive]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (~is_positive).sum()


def held_out_tokens(tag_col, data_dir):
    sql = f"""
        SELECT sentence_id, generate_subscripts(tokens, 1) - 1, unnest(tokens), unnest({tag_col})
        FROM (SELECT DISTINCT * FROM tagged_sentences)
        WHERE {hash_bucket_sql("sentence_id")} >= 70 AND len(tokens) = len({tag_col})
          AND list_count(tokens) = len(tokens) AND list_count({tag_col}) = len(tokens)"""
    return sorted_rows(run_sql(sql, data_dir))


@parametrize_query("learn_spam_classifier")
def test_logistic_spam_filter(result, data, data_dir):
    rows = sorted_rows(result)
    assert [r[:2] for r in rows] == [
        r[:2] for r in sorted_rows(run_sql(messages_sql.PREDICT_LABELS, data_dir))
    ]
    assert all(0 <= p <= 1 and prediction == (p >= 0.5) for _, _, p, prediction in rows)
    if data == LARGE_SCALE_FACTOR:
        assert f1({r[0] for r in rows if r[3]}, {r[0] for r in rows if r[1]}) >= 0.8


@parametrize_query("learn_word_classes")
def test_part_of_speech_tagger(result, data, data_dir):
    rows = sorted_rows(result)
    assert [row[:4] for row in rows] == held_out_tokens("word_classes", data_dir)
    assert all(row[4] is not None for row in rows)
    if data == LARGE_SCALE_FACTOR:
        assert sum(row[3] == row[4] for row in rows) >= 0.93 * len(rows)


@parametrize_query("learn_entity_chunker")
def test_entity_chunker(result, data, data_dir):
    rows = sorted_rows(result)
    assert [row[:3] for row in rows] == [
        row[:3] for row in held_out_tokens("chunk_tags", data_dir)
    ]
    assert {tag for row in rows for tag in row[3:]} <= set("BIO")

    def extract_spans(col_index):
        tags = "".join(("" if row[1] else " ") + row[col_index] for row in rows)
        return {match.span() for match in re.finditer("[BI]I*", tags)}

    if data == LARGE_SCALE_FACTOR:
        assert f1(extract_spans(4), extract_spans(3)) >= 0.85


@parametrize_query("entity_frequency_learned")
def test_learned_top_entities_agree_with_rule_based_ranking(result, data, data_dir):
    ranking = sorted(sorted_rows(result), key=lambda row: (-row[1], row[0]))
    assert [row[2] for row in ranking] == list(range(1, len(ranking) + 1))
    if data == LARGE_SCALE_FACTOR:
        rule_ranking = run_sql(
            f"{books_sql.ENTITY_FREQUENCY} QUALIFY rank <= 100", data_dir
        )
        assert (
            len(
                {row[0] for row in ranking[:50]}
                & set(rule_ranking["entity"].to_pylist())
            )
            >= 40
        )
        model_counts = Counter({entity: n for entity, n, _ in ranking})
        rule_counts = Counter(
            dict(r[:2] for r in sorted_rows(run_sql(books_sql.ENTITY_COUNTS, data_dir)))
        )
        assert (model_counts & rule_counts).total() >= 0.7 * max(
            model_counts.total(), rule_counts.total()
        )
        non_entity_sql = """
            SELECT token FROM (
                SELECT unnest(tokens) AS token, unnest(chunk_tags) AS tag
                FROM (SELECT DISTINCT * FROM tagged_sentences) WHERE len(tokens) = len(chunk_tags))
            GROUP BY token HAVING count(*) >= 20 AND bool_and(tag = 'O')"""
        non_entity_tokens = set(run_sql(non_entity_sql, data_dir)["token"].to_pylist())
        n_likely_errors = sum(
            n
            for entity, n in model_counts.items()
            if non_entity_tokens & set(entity.split())
        )
        assert n_likely_errors <= 0.03 * model_counts.total()


@parametrize_query("entity_types")
def test_predicted_types_match_annotations_for_unseen_entities(result, data, data_dir):
    rows = sorted_rows(result)
    index = sorted_rows(run_sql(books_sql.ENTITY_INDEX, data_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in index]
    assert all(row[3] is not None for row in rows)
    if data == LARGE_SCALE_FACTOR:
        held_out_sql = f"""{books_sql.ANNOTATED_SPANS}
            SELECT entity, min(substr(chunk_tags[first_pos + 1], 3)) AS entity_type
            FROM spans JOIN usable USING (sentence_id) GROUP BY entity
            HAVING min({hash_bucket_sql("sentence_id")}) >= 70
               AND entity_type = max(substr(chunk_tags[first_pos + 1], 3))"""
        annotated_types = dict(sorted_rows(run_sql(held_out_sql, data_dir)))
        for entity_type in ("PERSON", "PLACE", "ORG"):
            predictions = [
                row[3] for row in rows if annotated_types.get(row[1]) == entity_type
            ]
            assert predictions.count(entity_type) >= 0.88 * len(predictions) > 0


@parametrize_query("learn_friend_links")
def test_link_model_is_calibrated_and_no_worse_than_mutual_counts(
    result, data, data_dir
):
    expected_sql = f"""
        SELECT user_id, candidate_id, mutual,
               EXISTS (FROM friend_events e WHERE e.user_id = r.user_id AND friend_id = candidate_id
                       AND change_kind = 'add' AND changed_at IS NOT NULL)
        FROM ({friends_sql.RECOMMEND_FRIENDS_ALL}) r WHERE {hash_bucket_sql("user_id")} >= 70"""
    assert [row[:4] for row in sorted_rows(result)] == sorted_rows(
        run_sql(expected_sql, data_dir)
    )
    predictions = result.to_pandas()
    assert predictions.probability.between(0, 1).all()
    if data == LARGE_SCALE_FACTOR:
        baseline_auc = roc_auc(predictions.mutual, predictions.added)
        assert (
            roc_auc(predictions.probability, predictions.added) >= baseline_auc - 0.02
        )
        assert predictions.probability.mean() == pytest.approx(
            predictions.added.mean(), rel=0.25
        )


@parametrize_query("learn_search_ranking")
def test_reranking_improves_mean_reciprocal_rank_of_held_out_clicks(
    result, data, data_dir
):
    rows = sorted_rows(result)
    hits_sql = f"{search_sql.STANDING_HITS} SELECT query_id, movie_id, rank FROM hits"
    assert [row[:3] for row in rows] == sorted_rows(run_sql(hits_sql, data_dir))
    assert sorted((row[0], row[2]) for row in rows) == sorted(
        (row[0], row[3]) for row in rows
    )
    if data == LARGE_SCALE_FACTOR:
        clicks_sql = f"""
            SELECT DISTINCT search_id, query_id, opened_movie_id AS movie_id
            FROM search_log JOIN search_queries USING (query_text)
            WHERE {hash_bucket_sql("search_id")} >= 70 AND opened_movie_id IS NOT NULL"""
        clicked_hits = (
            run_sql(clicks_sql, data_dir).to_pandas().merge(result.to_pandas())
        )
        assert (1 / clicked_hits.new_rank).mean() > (1 / clicked_hits.old_rank).mean()


@parametrize_query("cluster_movies")
def test_clusters_are_more_cohesive_than_arbitrary_assignment(result, data, data_dir):
    sql = f"{search_sql.INDEX} SELECT movie_id, term, unit FROM postings WHERE norm > 0"
    unit_vectors = run_sql(sql, data_dir).to_pandas()

    def compute_centroid_similarities(assignments):
        df = unit_vectors.assign(cluster=unit_vectors.movie_id.map(assignments))
        df["overlap"] = df.unit * df.groupby(["cluster", "term"]).unit.transform("sum")
        cluster_norm = np.sqrt(df.groupby("cluster").overlap.transform("sum"))
        return (df.overlap / cluster_norm).groupby(df.movie_id).sum()

    actual = result.to_pandas().set_index("movie_id").sort_index()
    assert actual.cluster_id.between(0, 19).all()
    assert list(actual.index) == sorted(set(unit_vectors.movie_id))
    assert list(actual.similarity) == pytest.approx(
        list(compute_centroid_similarities(actual.cluster_id))
    )
    if data == LARGE_SCALE_FACTOR:
        assert actual.cluster_id.nunique() >= 10
        assert (
            actual.similarity.mean()
            >= 1.15 * compute_centroid_similarities(lambda movie: movie % 20).mean()
        )


@parametrize_query("plot_topics")
def test_topic_mixtures_sum_to_one_and_align_with_genres(result, data, data_dir):
    mixtures = defaultdict(list)
    for movie, _, share, top_words in sorted_rows(result):
        mixtures[movie].append(share)
        assert top_words
    indexed_movies = run_sql(
        f"{search_sql.INDEX} SELECT DISTINCT movie_id FROM postings", data_dir
    )
    assert sorted(mixtures) == sorted(indexed_movies["movie_id"].to_pylist())
    assert all(sum(shares) == pytest.approx(1) for shares in mixtures.values())
    if data == LARGE_SCALE_FACTOR:
        genres = run_sql(
            f"SELECT movie_id, genre FROM {search_sql.DESCRIPTIONS}", data_dir
        )
        genre_counts_by_topic = defaultdict(Counter)
        for movie, genre in sorted_rows(genres):
            if genre and movie in mixtures:
                genre_counts_by_topic[np.argmax(mixtures[movie])][genre] += 1
        n_in_dominant_genre = sum(
            max(counts.values()) for counts in genre_counts_by_topic.values()
        )
        assert n_in_dominant_genre > 1.5 * max(
            sum(genre_counts_by_topic.values(), Counter()).values()
        )


@parametrize_query("semantic_search")
def test_semantic_search_finds_plots_with_and_without_query_terms(
    result, data, data_dir
):
    hits = result.to_pandas().sort_values(["query_id", "rank"])
    assert list(hits["rank"]) == list(hits.groupby("query_id").cumcount() + 1)
    assert hits.score.between(0, 1 + 1e-9).all()
    shared_terms_sql = f"""{search_sql.STANDING_HITS}
        SELECT query_id, movie_id, count(*) FROM vectors JOIN postings USING (term) GROUP BY ALL"""
    shared_term_counts = {
        row[:2]: row[2] for row in sorted_rows(run_sql(shared_terms_sql, data_dir))
    }
    nonzero_queries_sql = (
        f"{search_sql.STANDING_HITS} SELECT query_id FROM vectors WHERE weight > 0"
    )
    assert set(hits.query_id) == set(
        run_sql(nonzero_queries_sql, data_dir)["query_id"].to_pylist()
    )
    pairs = zip(hits.query_id, hits.movie_id, strict=True)
    assert list(hits.n_shared_terms) == [
        shared_term_counts.get(pair, 0) for pair in pairs
    ]
    if data == LARGE_SCALE_FACTOR:
        assert 0.2 < (hits.n_shared_terms > 0).mean() < 1
