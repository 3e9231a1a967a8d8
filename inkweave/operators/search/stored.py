"""Persist the corpus and search index, and update them incrementally from a CDC feed of edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from inkweave.functions.text import StopWords
from inkweave.operators.search.index import (
    SearchIndex,
    term_frequencies,
    term_statistics,
)
from inkweave.plans.changes import (
    INITIAL_CDC_COLUMNS,
    get_pending_changes,
    filter_by_keys,
    apply_count_increments,
    version_expr,
)
from inkweave.plans.parallelism import run_concurrently
from inkweave.plans.staging import stage, stage_with_totals, temporary_stages
from inkweave.sources.store import TableChanges, TableStore, Upsert
from inkweave.sources.tables import create_literal_table

VALID_EDIT_CONDITION = """
    movie_id IS NOT NULL AND edited_at IS NOT NULL AND change_kind IN ('upsert', 'delete')"""
DOC_KEY = ["doc_id"]


def _get_pending_edits(store: TableStore, edits: DataFrame) -> DataFrame:
    changes = edits.filter(VALID_EDIT_CONDITION).selectExpr(
        "movie_id AS doc_id",
        "if(change_kind = 'upsert', summary, NULL) AS text",
        "change_kind = 'upsert' AS live",
        version_expr("edited_at", "edit_id"),
    )
    return get_pending_changes(changes, store.read("documents"), DOC_KEY)


def _quarantine_invalid_edits(edits: DataFrame) -> dict[str, Upsert]:
    invalid_edits = edits.filter(f"({VALID_EDIT_CONDITION}) IS NOT TRUE").distinct()
    return {"rejected_edits": Upsert(invalid_edits, ["edit_id"])}


def create_corpus(store: TableStore, documents: DataFrame) -> None:
    """Store `(doc_id, text)` as a corpus that `merge_edits` can update."""
    store.commit(
        {"documents": documents.selectExpr("doc_id", "text", *INITIAL_CDC_COLUMNS)}
    )


def merge_edits(store: TableStore, edits: DataFrame) -> None:
    """Apply upserts and deletes to a stored corpus; invalid edits go to `rejected_edits`."""
    pending = _get_pending_edits(store, edits).drop("was_live")
    store.commit(
        {"documents": Upsert(pending, DOC_KEY), **_quarantine_invalid_edits(edits)}
    )


def read_corpus(store: TableStore) -> DataFrame:
    """Read live documents as `(doc_id, text, edit_id)`; `edit_id` is null if never edited."""
    documents = store.read("documents").filter("live")
    return documents.selectExpr("doc_id", "text", "version.id AS edit_id")


def _build_corpus_size_table(store: TableStore, n_docs: int) -> DataFrame:
    return create_literal_table(store.spark, [(n_docs,)], "n_docs bigint")


def create_index(
    store: TableStore,
    documents: DataFrame,
    stop_words: StopWords,
    with_norms: bool = True,
) -> None:
    """Index `(doc_id, text)` into `store` in one commit, replacing any existing index.

    Each postings file is sorted by term, so queries can skip pages that don't contain their terms.
    """
    frequencies = term_frequencies(documents, stop_words)
    doc_count_observation = Observation()
    observed_docs = documents.selectExpr("doc_id", *INITIAL_CDC_COLUMNS).observe(
        doc_count_observation, F.expr("count(*) AS n")
    )
    postings, doc_versions = run_concurrently(
        store.spark,
        lambda: store.draft("postings", frequencies.sortWithinPartitions("term")),
        lambda: store.draft("documents", observed_docs),
    )
    n_docs = doc_count_observation.get["n"]
    terms = store.draft("terms", term_statistics(postings.rows))
    index = SearchIndex(postings.rows, terms.rows, n_docs, stop_words)
    tables = {
        "postings": postings,
        "terms": terms,
        "documents": doc_versions,
        "corpus": _build_corpus_size_table(store, n_docs),
        "norms": index.norms() if with_norms else None,
    }
    store.commit(tables, stop_words=sorted(stop_words))


def load_index(store: TableStore) -> SearchIndex:
    """Load the index from `store`. The source documents are not required."""
    return SearchIndex(
        store.read("postings"),
        store.read("terms"),
        store.read("corpus").first().n_docs,
        store.properties["stop_words"],
        store.read("norms") if "norms" in store.tables else None,
    )


def index_changes(store: TableStore, edits: DataFrame) -> TableChanges:
    """Build the table changes that apply `edits` to a stored index, analysing only edited texts.

    The stored norms are dropped because any edit invalidates them all; `refresh_norms` recomputes
    them.
    """
    index = load_index(store)
    pending, totals = stage_with_totals(
        _get_pending_edits(store, edits), growth="count_if(live) - count_if(was_live)"
    )
    added_postings = stage(term_frequencies(pending, index.stop_words))
    removed_postings = filter_by_keys(index.postings, pending, DOC_KEY)
    increments = added_postings.selectExpr("term", "1 AS df", "tf AS n").union(
        removed_postings.selectExpr("term", "-1", "-tf")
    )
    # A null-term row is a delete marker: it clears a document's postings even if none replace them.
    postings = added_postings.unionByName(
        pending.select("doc_id"), allowMissingColumns=True
    )
    return {
        "postings": Upsert(postings, DOC_KEY, delete_if="term IS NULL", order=["term"]),
        "terms": Upsert(
            apply_count_increments(index.terms, increments, ["term"]),
            ["term"],
            "df = 0",
        ),
        "documents": Upsert(pending.select("doc_id", "live", "version"), DOC_KEY),
        "corpus": _build_corpus_size_table(store, index.n_docs + totals["growth"]),
        "norms": None,
        **_quarantine_invalid_edits(edits),
    }


def refresh_index(store: TableStore, edits: DataFrame) -> None:
    """Apply upserts and deletes to a stored index, rewriting only the buckets that change."""
    with temporary_stages(store.spark):
        store.commit(index_changes(store, edits))


def refresh_norms(store: TableStore) -> None:
    """Persist document norms if they are missing, so cosine queries don't recompute them."""
    if "norms" not in store.tables:
        store.commit({"norms": load_index(store).norms()})
