"""Tests for the shuffle overhead of lookup joins."""

from inkweave.plans.joins import lookup
from tests.scaling.helpers import shuffling_at_most


def test_lookup_adds_little_shuffle_overhead_to_join_keys(spark, as_on_a_cluster):
    with shuffling_at_most(spark, 1500):
        assert (
            lookup(spark.range(100_000), spark.range(1, 100_001), "id").count()
            == 99_999
        )
