"""Tests for fitting a latent space across several shards. Uses synthetic plots."""

from inkweave.operators.search import latent
from inkweave.operators.search.index import SearchIndex
from inkweave.plans import tiles
from tests.comparison import assert_same_rows, sorted_rows
from tests.scaling.helpers import (
    DOCUMENT_SCHEMA,
    QUERY_SCHEMA,
    generate_texts,
    shuffling_at_most,
)


def test_each_document_is_projected_in_a_single_task(
    spark, table, monkeypatch, configure, as_on_a_cluster
):
    index = SearchIndex.build(
        table(DOCUMENT_SCHEMA, *enumerate(generate_texts(1000, 20, 100))), []
    )
    queries = table(QUERY_SCHEMA, *enumerate(generate_texts(5, 3, 100, seed=2)))
    single_shard_hits = sorted_rows(
        latent.semantic_hits(index, latent.LatentSpace.fit(index), queries)
    )
    monkeypatch.setattr(tiles, "MIN_PART_ROWS", 100)
    space = latent.LatentSpace.fit(index)
    configure({"spark.sql.shuffle.partitions": "12"})
    with shuffling_at_most(spark, 2000):
        hits = sorted_rows(latent.semantic_hits(index, space, queries))
    assert_same_rows(hits, single_shard_hits)
