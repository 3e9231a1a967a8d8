"""Filter, deduplicate and sample a corpus by ID, avoiding shuffles of its text where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkweave.functions.literals import double_literal, text_literal
from inkweave.plans.joins import with_join_hint
from inkweave.plans.staging import stage, stage_with_totals
from inkweave.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
# Oversample by this factor, since some labels will have no matching document.
OVERSAMPLING_FACTOR = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table `name` under `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitise_text(column: Column | str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def draw(seed: int | str) -> str:
    """Return SQL for a pseudo-random number in [0, 1) determined only by `seed` and `doc_id`."""
    return f"shiftrightunsigned(xxhash64({text_literal(str(seed))}, string(doc_id)), 11) / {2**53}"


def stage_for_join(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage a narrow DataFrame for a join and count its rows. It is broadcast only if small."""
    staged_df, totals = stage_with_totals(df, n="count(*)")
    return with_join_hint(staged_df, totals["n"]), totals["n"]


def filter_by_ids(documents_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids_df`, preserving column order."""
    return documents_df.join(ids_df, documents_df["doc_id"] == ids_df["doc_id"], "semi")


def exclude_by_ids(documents_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents with no match in `ids_df`, the complement of `filter_by_ids`."""
    return documents_df.join(ids_df, documents_df["doc_id"] == ids_df["doc_id"], "anti")


def deduplicate_by_id(documents_df: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, choosing the maximum text. Rows with a null ID are all kept.

    Only IDs are shuffled to find duplicates, and only duplicate rows are shuffled to resolve them.
    """
    duplicate_ids_df, n_duplicate_ids = stage_for_join(
        documents_df.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    if not n_duplicate_ids:
        return documents_df
    deduplicated_df = (
        filter_by_ids(documents_df, duplicate_ids_df)
        .groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), sanitise_text()).alias("row"))
        .select("row.*")
    )
    return exclude_by_ids(documents_df, duplicate_ids_df).union(deduplicated_df)


def sample_training_documents(
    documents_df: DataFrame, labels_df: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` labelled documents as `(doc_id, label, text)`.

    `labels_df` holds `(doc_id, label)`. Null labels and labels with no matching document are
    ignored. If a document has several labels, the maximum is used. Sampling is deterministic,
    based on a hash of the IDs.
    """
    labels_df = labels_df.toDF("doc_id", "label").filter("label IS NOT NULL")
    fraction = double_literal(
        OVERSAMPLING_FACTOR * max_documents / max(1, labels_df.count())
    )
    sampled_df = stage(
        labels_df.filter(f"{draw('training')} < {fraction}")
        .join(documents_df.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.expr("max(label) AS label"))
        .orderBy(F.expr(draw("training")), "doc_id")
        .limit(max_documents)
    )
    texts_df = documents_df.select("doc_id", sanitise_text().alias("text"))
    return deduplicate_by_id(texts_df.join(F.broadcast(sampled_df), "doc_id")).select(
        "doc_id", "label", "text"
    )
