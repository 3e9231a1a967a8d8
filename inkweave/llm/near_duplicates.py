"""Near-duplicate document detection using SuperMinHash, LSH banding, verification and union-find.

1. Documents with identical shingle sets are linked to the one with the lowest id, which represents
   them in the remaining steps.
2. LSH banding of the signatures assigns documents to buckets.
3. Each member of a bucket is compared with the bucket's leader. This is linear in the bucket size
   and usually connects an entire group of duplicates.
4. Members of a bucket that are still in different components are compared pairwise, unless an exact
   prefix filter rules out a match. Bucket sizes are not capped, so no candidates are dropped.

Every match is verified against the full shingle sets. Only candidate texts are read a second time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkweave.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    to_struct_array,
    map_texts,
    slice_by_size,
)
from inkweave.llm.corpus import (
    deduplicate_by_id,
    stage_for_join,
    sanitise_text,
    filter_by_ids,
    exclude_by_ids,
)
from inkweave.llm.superminhash import (
    SHINGLE_WORDS,
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from inkweave.llm.union_find import components
from inkweave.plans.joins import lookup, sharded_join
from inkweave.plans.parallelism import repartition_small_scan, run_concurrently
from inkweave.plans.staging import stage, stage_with_totals

SEVERAL_GROUPS = "min(component_id) != max(component_id) AS several_groups"


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold (`percent`) and the shingling and LSH settings used for matching.

    A pair exactly at the threshold shares no band with a probability of at most
    `(1 - (percent / 100) ** band_rows) ** n_bands`, which is five in a million with the defaults.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    n_bands: int = 32
    band_rows: int = 4

    def is_reached(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether sets with these sizes and overlap meet the threshold."""
        return (
            f"100L * {overlap} >= {self.percent} * ({size} + {other_size} - {overlap})"
        )

    def sketch(self) -> Column:
        """Return a `(n_shingles, fingerprint, buckets)` struct computed from the `text` column."""

        def sketch_texts(texts: pa.Array) -> pa.Array:
            shingle_sets = compute_shingle_sets(texts, self.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(shingle_sets, self.n_bands * self.band_rows),
                self.n_bands,
            )
            return to_struct_array(
                n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
                fingerprint=pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                buckets=to_list_array(
                    band_keys.ravel(), np.full(len(shingle_sets), self.n_bands)
                ),
            )

        schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
        return map_texts(sketch_texts, schema)

    def shingles(self) -> Column:
        """Return the distinct shingle hashes of the `text` column as an array."""

        def list_shingles(texts: pa.Array) -> pa.Array:
            shingle_sets = compute_shingle_sets(texts, self.shingle_words)
            return to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                np.array(list(map(len, shingle_sets))),
            )

        return map_texts(list_shingles, "array<bigint>")

    def confirm(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the `(doc_id, other_id)` pairs whose exact Jaccard similarity meets the threshold."""

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pair_bytes = sum(
                    pc.binary_length(batch[column]).to_numpy()
                    for column in ("text", "other")
                )
                for row_slice in slice_by_size(pair_bytes, SLICE_BYTES):
                    yield self._linked(batch[row_slice])

        text_pairs = lookup(
            lookup(pairs, texts, "doc_id"), texts.toDF("other_id", "other"), "other_id"
        )
        return text_pairs.mapInArrow(verify_partition, pairs.schema)

    def _linked(self, pairs: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.concat_arrays([pairs["text"], pairs["other"]]).dictionary_encode()
        shingle_sets = compute_shingle_sets(texts.dictionary, self.shingle_words)
        is_match = []
        for i, j in texts.indices.to_numpy().reshape(2, -1).T:
            overlap = len(
                np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
            )
            union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
            is_match.append(100 * overlap >= self.percent * union_size)
        return pairs.select(["doc_id", "other_id"]).filter(is_match)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return `(doc_id, other_id)`, pairing each duplicate with the lowest id of the same shingle set."""
    canonical_ids = (
        sketches.groupBy("fingerprint")
        .agg(F.expr("min(doc_id) AS other_id"), F.expr("count(*) AS n"))
        .filter("n > 1")
    )
    duplicates = lookup(
        sketches.select("doc_id", "fingerprint"), canonical_ids, "fingerprint"
    )
    return duplicates.filter("doc_id != other_id").select("doc_id", "other_id")


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return `(bucket, doc_id, n_shingles, crowd)` for buckets whose size (`crowd`) exceeds one."""
    members = sketches.selectExpr("doc_id", "n_shingles", "explode(buckets) AS bucket")
    bucket_sizes = (
        members.groupBy("bucket").agg(F.expr("count(*) AS crowd")).filter("crowd > 1")
    )
    return members.join(stage_for_join(bucket_sizes)[0], "bucket")


def _pair_with_bucket_leaders(
    members: DataFrame, collision_counts: DataFrame
) -> DataFrame:
    """Return the non-leader members of each bucket, with the bucket's leader as `other_id`.

    The leader is the member with the most collisions across all its bands, since that is typically
    the original document.
    """
    leaders = (
        members.join(collision_counts, "doc_id")
        .groupBy("bucket")
        .agg(F.expr("min(struct(-standing, doc_id)).doc_id AS other_id"))
    )
    return lookup(members, leaders, "bucket").filter("doc_id != other_id")


def _find_unresolved_documents(non_leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """Return `(doc_id, component_id, n_shingles)` where a bucket's non-leaders span multiple components."""
    assigned = non_leaders.filter("crowd > 2").join(groups, "doc_id", "left")
    assigned = assigned.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    unresolved_buckets = (
        assigned.groupBy("bucket").agg(F.expr(SEVERAL_GROUPS)).filter("several_groups")
    )
    members = lookup(assigned, unresolved_buckets, "bucket", "semi")
    return members.select("doc_id", "component_id", "n_shingles").distinct()


def _build_prefix_index(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(shingle, doc_id, component_id, n_shingles, n_left)` for each document's rarest shingles.

    Only shingles that occur in multiple components can link two components. With those ordered
    rarest first, the overlap of two sets is at most `n_left`, the number of shingles remaining from
    their first common one onwards (Xiao et al., 2008). Frequent shingles, such as boilerplate or the
    text shared by many near duplicates, sort last and so are rarely indexed.
    """
    shingles = documents.withColumn(
        "shingle", F.explode_outer(similarity.shingles())
    ).drop("text")
    shared_shingles, _ = stage_for_join(
        shingles.groupBy("shingle")
        .agg(F.expr("count(*) AS n_holders"), F.expr(SEVERAL_GROUPS))
        .filter("several_groups")
        .drop("several_groups")
    )
    n_left_expr = "row_number() OVER (PARTITION BY doc_id ORDER BY n_holders DESC, shingle) AS n_left"
    return (
        shingles.join(shared_shingles, "shingle")
        .selectExpr("shingle", "doc_id", "component_id", "n_shingles", n_left_expr)
        .filter(similarity.is_reached("n_left", "n_shingles", "n_left"))
    )


def _find_candidate_pairs(
    prefix_index: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-component `(doc_id, other_id)` pairs that pass the prefix filter.

    Members of each shingle's largest component are excluded from the probe side of the join, so they
    are never paired with each other.
    """
    shingle_stats = (
        prefix_index.groupBy("shingle", "component_id")
        .agg(F.expr("count(*) AS n"), F.expr("min(n_shingles) AS smallest"))
        .groupBy("shingle")
        .agg(
            F.expr("sum(n) AS crowd"),
            F.expr("min(smallest) AS smallest"),
            F.expr("max(struct(n, component_id)).component_id AS largest_group"),
        )
    )
    postings = lookup(prefix_index, shingle_stats, "shingle")
    probes = (
        postings.filter("component_id != largest_group")
        .filter(similarity.is_reached("n_left", "n_shingles", "smallest"))
        .selectExpr(
            "shingle", "crowd", "(doc_id, component_id, n_shingles, n_left) AS seeker"
        )
    )
    max_overlap = "least(n_left, seeker.n_left)"
    return (
        sharded_join(probes, postings, "shingle", size="crowd", member="doc_id")
        .filter("component_id != seeker.component_id")
        .filter(similarity.is_reached(max_overlap, "n_shingles", "seeker.n_shingles"))
        .selectExpr("least(doc_id, seeker.doc_id)", "greatest(doc_id, seeker.doc_id)")
        .toDF("doc_id", "other_id")
        .distinct()
    )


def _find_linked_components(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(doc_id, component_id)` for documents that match at least one other document."""
    exact_duplicates, _ = stage_for_join(_find_exact_duplicates(sketches))
    members = stage(_find_bucket_members(exclude_by_ids(sketches, exact_duplicates)))
    collision_counts, _ = stage_for_join(
        members.groupBy("doc_id").agg(F.expr("sum(crowd) AS standing"))
    )
    non_leaders, candidate_texts = run_concurrently(
        texts.sparkSession,
        lambda: stage(_pair_with_bucket_leaders(members, collision_counts)),
        lambda: stage(filter_by_ids(texts, collision_counts)),
    )
    leader_pairs = non_leaders.select("doc_id", "other_id").distinct()
    groups = components(
        stage(similarity.confirm(leader_pairs, candidate_texts)).union(exact_duplicates)
    )

    unresolved, n_unresolved = stage_for_join(
        _find_unresolved_documents(non_leaders, groups)
    )
    if not n_unresolved:
        return groups
    prefix_index = stage(
        _build_prefix_index(candidate_texts.join(unresolved, "doc_id"), similarity)
    )
    candidate_pairs = stage(_find_candidate_pairs(prefix_index, similarity))
    new_edges, totals = stage_with_totals(
        similarity.confirm(candidate_pairs, candidate_texts), n="count(*)"
    )
    return components(groups.union(new_edges)) if totals["n"] else groups


def _group_unique_documents(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = documents.select("doc_id", sanitise_text().alias("text"))
    sketched = repartition_small_scan(texts).select(
        "doc_id", similarity.sketch().alias("sketch")
    )
    sketches = stage(sketched.select("doc_id", "sketch.*"))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    return sketches.join(
        _find_linked_components(texts, valid_sketches, similarity), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_id = doc_id, true) AS kept",
    )


def find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for `(doc_id, text)` rows with integer ids.

    `component_id` is the smallest id in the connected component, and only that document is `kept`.
    Texts without words and rows with a null id match nothing and are always kept. Rows that share an
    id are deduplicated to the one with the maximum text. The similarity threshold is inclusive.
    """
    return _group_unique_documents(
        deduplicate_by_id(documents.select("doc_id", "text")), similarity
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row of `documents` per duplicate group, as selected by `find_duplicate_groups`."""
    unique_documents = deduplicate_by_id(documents)
    duplicate_ids = (
        _group_unique_documents(unique_documents, similarity)
        .filter("NOT kept")
        .select("doc_id")
    )
    return exclude_by_ids(unique_documents, stage_for_join(duplicate_ids)[0])
