"""The movie catalogue: line-numbered dumps deduplicated to one document and metadata row per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.text import StopWords, extract_search_terms
from inkweave.plans.parallelism import repartition_for_grouping

MISSING_VALUE_LABEL = "(none)"
# Bounds the rank error of approximate quantiles to 1/2000 of a group's row count.
QUANTILE_ACCURACY = 2000


def build_plot_documents(summaries: DataFrame) -> DataFrame:
    """Return `(doc_id, text)` from each movie's first summary in the dump, even if it is null."""
    return (
        repartition_for_grouping(summaries, "movie_id")
        .groupBy(F.expr("movie_id AS doc_id"))
        .agg(F.expr("min_by(summary, line_no) AS text"))
    )


def deduplicate_metadata(metadata: DataFrame, *columns: str) -> DataFrame:
    """Return `(doc_id, *columns)` from each movie's first row in the metadata dump."""
    return metadata.groupBy(F.expr("movie_id AS doc_id")).agg(
        *(F.expr(f"min_by({column}, line_no) AS {column}") for column in columns)
    )


def _profile_dump(dump: DataFrame, column: str, prefix: str) -> DataFrame:
    return dump.groupBy("movie_id").agg(
        F.expr(f"count(*) AS n_{prefix}_rows"),
        F.expr(
            f"min(sha2({column}, 256)) != max(sha2({column}, 256)) AS conflicting_{column}"
        ),
        F.expr(f"min_by(coalesce(trim({column}), '') = '', line_no) AS blank_{column}"),
    )


def audit(summaries: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return `(movie_id, problem, n_summary_rows, n_metadata_rows)` per data quality issue."""
    problem_conditions = {
        "no_summary": "n_summary_rows = 0",
        "no_metadata": "n_metadata_rows = 0",
        "repeated_summary": "n_summary_rows > 1",
        "repeated_metadata": "n_metadata_rows > 1",
        "conflicting_summary": "conflicting_summary",
        "conflicting_title": "conflicting_title",
        "blank_summary": "blank_summary",
        "blank_title": "blank_title",
    }
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in problem_conditions.items()
    )
    return (
        _profile_dump(summaries, "summary", "summary")
        .join(_profile_dump(metadata, "title", "metadata"), "movie_id", "full")
        .fillna(0, ["n_summary_rows", "n_metadata_rows"])
        .selectExpr(
            "movie_id",
            f"explode(array_compact(array({checks_sql}))) AS problem",
            "n_summary_rows",
            "n_metadata_rows",
        )
    )


def count_facets(matches: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count `(query_id, doc_id)` matches by genre and by decade of release."""
    facets = deduplicate_metadata(metadata, "genre", "release_date")
    decade_expr = (
        "if(release_date RLIKE '^[0-9]{4}', concat(left(release_date, 3), '0'), NULL)"
    )
    return (
        matches.join(facets, "doc_id", "left")
        .selectExpr(
            "query_id",
            f"stack(2, 'genre', genre, 'decade', {decade_expr}) AS (facet, value)",
        )
        .groupBy(
            "query_id",
            "facet",
            F.expr(f"coalesce(value, '{MISSING_VALUE_LABEL}') AS facet_value"),
        )
        .agg(F.expr("count(*) AS n_movies"))
    )


def length_quantiles(
    documents: DataFrame,
    metadata: DataFrame,
    stop_words: StopWords,
    percentiles: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Return approximate plot length quantiles per genre: `(genre, percent, n_movies, n_terms)`."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    labels_sql = ", ".join(map(str, percentiles))
    return (
        documents.selectExpr(
            "doc_id",
            f"coalesce(array_size({extract_search_terms('text', stop_words)}), 0L) AS length",
        )
        .join(deduplicate_metadata(metadata, "genre"), "doc_id", "left")
        .groupBy(F.expr(f"coalesce(genre, '{MISSING_VALUE_LABEL}') AS genre"))
        .agg(
            F.expr("count(*) AS n_movies"),
            F.expr(
                f"percentile_approx(length, array({fractions_sql}), {QUANTILE_ACCURACY}) AS lengths"
            ),
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({labels_sql}), lengths)) AS (percent, n_terms)",
        )
        .select("genre", "percent", "n_movies", "n_terms")
    )
