"""Tests comparing exact top-k search with a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from inkweave.llm import queries, queries_sql
from inkweave.llm.impact_search import ImpactIndex, IndexShard, quantise
from tests.comparison import assert_matches_sql, sorted_rows
from tests.llm.brute_force import top_dot_products
from tests.llm.conftest import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def test_nearest_embeddings_match_sql(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    hits = queries.nearest_embeddings(spark, data_dir)
    assert_matches_sql(hits, queries_sql.NEAREST_EMBEDDINGS, data_dir)


@pytest.mark.parametrize("spread", [0.02, 0.2, 3000])
def test_search_is_exact_with_many_tiles_ties_and_quantised_impacts(table, spread):
    matrix = np.random.default_rng(1).normal(0, spread, (900, 12))
    matrix[::3] = matrix[0]
    embeddings = dict(enumerate(matrix.tolist(), start=-50))
    vectors = quantise(table(EMBEDDING_SCHEMA, *embeddings.items()))
    index = ImpactIndex.build(vectors, shard_vectors=300)
    hits = index.search(vectors.filter("vec_id % 10 = 0"), k=5, block_queries=40)
    assert sorted_rows(hits) == top_dot_products(embeddings, range(-50, 850, 10), 5)


def test_search_terminates_early_on_skewed_impacts(table):
    matrix = np.random.default_rng(2).exponential(0.3, (2000, 16)) ** 3
    vectors = quantise(
        table(EMBEDDING_SCHEMA, *enumerate(matrix.clip(0.02, 0.99).tolist()))
    )
    shard = IndexShard(ImpactIndex.build(vectors).shards.read(0))
    hits = shard.best(
        pa.table({"vec_id": [-1], "vector": [[1] * 16]}), 3, skip_own=False
    )
    assert (
        hits["score"].to_pylist() == sorted(shard.vectors.sum(axis=1), reverse=True)[:3]
    )
    assert shard.postings_read < 0.3 * matrix.size


def test_score_threshold_from_earlier_shards_reduces_postings_read(table):
    matrix = np.random.default_rng(3).normal(0, 0.2, (2000, 16))
    index = ImpactIndex.build(
        quantise(table(EMBEDDING_SCHEMA, *enumerate(matrix.tolist())))
    )
    query = pa.table({"vec_id": [-1], "vector": [[1] * 16]})
    baseline_shard, pruned_shard = (IndexShard(index.shards.read(0)) for _ in range(2))
    scores = baseline_shard.best(query, 20, False)["score"].to_pylist()
    assert (
        pruned_shard.best(query, 20, False, np.array(scores[:1]))["score"][0].as_py()
        == scores[0]
    )
    assert pruned_shard.postings_read < baseline_shard.postings_read


def test_edge_case_vectors(table):
    embeddings = {
        0: [0.5, -0.001],
        1: None,
        2: [None, 1.0],
        3: [math.nan],
        4: [-math.inf],
        5: [],
    }
    embeddings |= {6: [0.0, 0.0], 7: [1.0], 8: [-1.0, 2.0, 3.0], 9: [1.0]}
    rows = [*embeddings.items(), (9, [1.0]), (9, [0.5]), (None, [1.0])]
    vectors = quantise(with_conflicting_columns(table(EMBEDDING_SCHEMA, *rows)))
    for shard_vectors in (1, 100):
        hits = ImpactIndex.build(vectors, shard_vectors).search(vectors)
        assert sorted_rows(hits) == top_dot_products(embeddings, embeddings, 20)


def test_empty_or_single_vector_index_returns_no_hits(table):
    for rows in ([], [(0, [1.0])]):
        vectors = quantise(table(EMBEDDING_SCHEMA, *rows))
        assert sorted_rows(ImpactIndex.build(vectors).search(vectors)) == []


def test_quantise_raises_if_scores_would_overflow(table):
    with pytest.raises(Exception, match="would overflow"):
        quantise(table(EMBEDDING_SCHEMA, (0, [1e30]))).collect()
