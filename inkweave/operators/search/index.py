"""Inverted index for TF-IDF search.

The index stores raw counts. Weights (`tf * ln(N / df)`) are computed at read time, because adding
a document changes `N`, and therefore every weight, but not the other documents' counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.text import (
    StopWords,
    is_term,
    extract_plain_words,
    group_repeated_words,
)
from inkweave.plans.joins import lookup, join_vocabulary
from inkweave.plans.ranking import score_desc, top_k
from inkweave.plans.staging import stage_with_totals

WEIGHT_SQL = "tf * idf AS weight"
UNIT_WEIGHT_SQL = "if(norm > 0, weight / norm, 0) AS unit"
SIZE_AGGREGATES = {"n_terms": "count(*)", "n_postings": "coalesce(sum(df), 0)"}


def term_occurrences(
    texts: DataFrame, stop_words: StopWords, *keep_cols: str
) -> DataFrame:
    """Return `(*keep_cols, term)` with one row per term occurrence in the `text` column."""
    return texts.selectExpr(
        *keep_cols, f"explode({extract_plain_words('text')}) AS term"
    ).filter(is_term("term", stop_words))


def term_frequencies(
    texts: DataFrame, stop_words: StopWords, key: str = "doc_id"
) -> DataFrame:
    """Return `(key, term, tf)` for `(key, text)` rows with unique keys."""
    occurrences = term_occurrences(texts, stop_words, key)
    return occurrences.groupBy(key, "term").agg(F.expr("count(*) AS tf"))


def term_statistics(postings: DataFrame) -> DataFrame:
    """Return each term's document frequency and total occurrence count as `(term, df, n)`."""
    return postings.groupBy("term").agg(
        F.expr("count(*) AS df"), F.expr("sum(tf) AS n")
    )


def _explode_with_null_sql(words_sql: str) -> str:
    return f"explode(array_append(coalesce({words_sql}, array()), NULL))"


def _count_terms(documents: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return `(doc_id, term, tf)`, with one null-term row per document for counting documents."""
    return (
        documents.selectExpr(
            "doc_id", f"{_explode_with_null_sql(extract_plain_words('text'))} AS term"
        )
        .filter(f"term IS NULL OR {is_term('term', stop_words)}")
        .groupBy("doc_id", "term")
        .agg(F.expr("count(*) AS tf"))
    )


def _count_terms_per_row(documents: DataFrame, stop_words: StopWords) -> DataFrame:
    """Like `_count_terms`, but count within each row and aggregate only rows with duplicate ids."""
    id_counts = documents.groupBy(F.expr("doc_id AS id")).count()
    duplicate_ids, totals = stage_with_totals(
        id_counts.filter("count > 1"), n="count(*)"
    )
    same_id = F.expr("doc_id <=> id")
    unique_docs = (
        documents.join(duplicate_ids, same_id, "anti") if totals["n"] else documents
    )
    counts = (
        unique_docs.selectExpr(
            "doc_id",
            f"{_explode_with_null_sql(group_repeated_words(extract_plain_words('text')))} AS run",
        )
        .selectExpr("*", "substring_index(run, ' ', 1) AS term")
        .filter(f"term IS NULL OR {is_term('term', stop_words)}")
        .selectExpr(
            "doc_id", "term", "octet_length(run) DIV (octet_length(term) + 1) AS tf"
        )
    )
    if not totals["n"]:
        return counts
    return counts.union(
        _count_terms(documents.join(duplicate_ids, same_id, "semi"), stop_words)
    )


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index of `postings (doc_id, term, tf)` and `terms (term, df, n)`.

    `n_docs` counts all documents, including those without terms. Queries are analysed with the same
    `stop_words` as the documents. `stored_norms`, if present, lets queries skip a full scan of the
    postings. `size` holds the term and posting counts if they are already known.
    """

    postings: DataFrame
    terms: DataFrame
    n_docs: int
    stop_words: StopWords
    stored_norms: DataFrame | None = None
    size: tuple[int, int] | None = None

    @classmethod
    def build(
        cls, documents: DataFrame, stop_words: StopWords, in_place: bool = False
    ) -> SearchIndex:
        """Index `(doc_id, text)` rows with unique ids. The texts are analysed exactly once.

        Grouping the terms requires a shuffle unless the documents are partitioned by id. With
        `in_place`, terms are counted within each row, regardless of partitioning.
        """
        counts = (_count_terms_per_row if in_place else _count_terms)(
            documents, stop_words
        )
        staged_counts, totals = stage_with_totals(
            counts, n_docs="count_if(term IS NULL)"
        )
        postings = staged_counts.filter("term IS NOT NULL")
        n_docs = totals["n_docs"]
        terms, size = stage_with_totals(term_statistics(postings), **SIZE_AGGREGATES)
        return cls(
            postings,
            terms,
            n_docs,
            stop_words,
            size=(size["n_terms"], size["n_postings"]),
        )

    @classmethod
    def single_use(cls, documents: DataFrame, stop_words: StopWords) -> SearchIndex:
        """Build an index without staging it, for callers that read only one of its tables once."""
        postings = term_frequencies(documents, stop_words)
        return cls(postings, term_statistics(postings), documents.count(), stop_words)

    def dictionary(self) -> DataFrame:
        """Return `(term, df, n, idf)`. IDF is unsmoothed, so a term in every document gets 0."""
        return self.terms.selectExpr(
            "term", "df", "n", f"ln({self.n_docs} / df) AS idf"
        )

    def weigh(self, frequencies: DataFrame) -> DataFrame:
        """Add `df`, `idf` and `weight` to rows with `term` and `tf`; unknown terms are dropped."""
        return lookup(frequencies, self.dictionary().drop("n"), "term").selectExpr(
            "*", WEIGHT_SQL
        )

    def weights(self) -> DataFrame:
        """Return the TF-IDF weighted postings as `(term, doc_id, tf, df, idf, weight)`."""
        return self._weights(self.dictionary().drop("n"))

    def _weights(self, dictionary: DataFrame) -> DataFrame:
        n_terms, n_postings = (
            self.size or self.terms.selectExpr(*SIZE_AGGREGATES.values()).first()
        )
        joined = join_vocabulary(
            self.postings, dictionary, f"df / {n_postings}", n_terms
        )
        return joined.selectExpr("*", WEIGHT_SQL)

    def norms(self) -> DataFrame:
        """Return `(doc_id, norm)`, the L2 norm of the weights of each document that has terms."""
        if self.stored_norms is not None:
            return self.stored_norms
        return (
            self.weights()
            .groupBy("doc_id")
            .agg(F.expr("sqrt(sum(weight * weight)) AS norm"))
        )

    def normalise(self, weights: DataFrame) -> DataFrame:
        """Add `norm` and the L2-normalised weight `unit` to a subset of the rows of `weights()`."""
        return weights.join(self.norms(), "doc_id").selectExpr("*", UNIT_WEIGHT_SQL)

    def units_of(self, terms: DataFrame) -> DataFrame:
        """Return `(term, df, doc_id, unit)` for the distinct `terms`, scanning the postings once.

        A single aggregation computes each document's norm and collects its requested postings, so
        only those postings are shuffled.
        """
        requested_terms = terms.selectExpr("term", "true AS is_wanted")
        return (
            self._weights(
                self.dictionary().drop("n").join(requested_terms, "term", "left")
            )
            .groupBy("doc_id")
            .agg(
                F.expr("sqrt(sum(weight * weight)) AS norm"),
                F.expr(
                    "collect_list(if(is_wanted, struct(term, df, weight), NULL)) AS entries"
                ),
            )
            .selectExpr("doc_id", "norm", "inline(entries)")
            .selectExpr("term", "df", "doc_id", UNIT_WEIGHT_SQL)
        )

    def units(self) -> DataFrame:
        """Return `(doc_id, term, tf, weight, unit)`, where `unit` is the L2-normalised weight.

        `unit` is 0 for documents whose weights are all 0.
        """
        if self.stored_norms is not None:
            unit_weights = self.normalise(self.weights())
        else:
            norm_sql = "sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS norm"
            unit_weights = (
                self.weights()
                .selectExpr("*", norm_sql)
                .selectExpr("*", UNIT_WEIGHT_SQL)
            )
        return unit_weights.select("doc_id", "term", "tf", "weight", "unit")


def document_vectors(index: SearchIndex) -> DataFrame:
    """Return `(doc_id, terms, units, norm)`: a sparse unit vector per document, in term order."""
    return (
        index.weights()
        .groupBy("doc_id")
        .agg(
            F.expr("sort_array(collect_list(struct(term, weight))) AS entries"),
            F.expr("sqrt(sum(weight * weight)) AS norm"),
        )
        .selectExpr(
            "doc_id",
            "entries.term AS terms",
            "transform(entries, entry -> if(norm > 0, entry.weight / norm, 0)) AS units",
            "norm",
        )
    )


def extract_keywords(index: SearchIndex, k: int = 10) -> DataFrame:
    """Return each document's top `k` terms by TF-IDF weight as `(doc_id, rank, term, weight)`."""
    weights = index.weights().select("doc_id", "term", "weight")
    return top_k(weights, ["doc_id"], [score_desc("weight"), "term"], k)
