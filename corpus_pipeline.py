"""Pipeline that filters, deduplicates, mixes and tokenises raw documents into a training corpus.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the data directory. Every stage except the last preserves the schema of `docs`,
including any extra columns, and all stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkweave.llm import recipe
from inkweave.llm.bpe import BytePairEncoding
from inkweave.llm.corpus import read_table
from inkweave.llm.mixing import apply_mixing_plan, build_mixing_plan
from inkweave.llm.near_duplicates import drop_near_duplicates
from inkweave.llm.quality_model import QualityModel
from inkweave.plans.staging import RollingCheckpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5, using a model trained on the labels in `sf_dir`.

    Null and empty texts are kept. Duplicate rows get the same prediction.
    """
    return recipe.train_toxicity_model(spark, sf_dir).keep(docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a weakly supervised model trained on `docs`.

    Null and blank texts are dropped, and a score of exactly 0.5 is kept. Duplicate rows each count
    in training and get the same prediction.
    """
    return QualityModel.fit(docs).keep(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Rows with a null id are kept. Null and empty texts never count as duplicates, even of each other.
    """
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest sample without replacement that matches the target language weights.

    Documents with a null or unlisted language are classified from their text. Null or empty texts
    are sampled like average documents. Rows with the same id are kept or dropped together.
    """
    classifier = recipe.train_language_classifier(docs)
    return apply_mixing_plan(
        docs, build_mixing_plan(docs, classifier, recipe.LANGUAGE_WEIGHTS, max_rate=1)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row with byte-pair encoding and return `(doc_id, n_tokens, ids, lossless)`.

    `lossless` is true if the token ids decode to the original text. Null or empty texts have no
    token ids, and duplicate rows are each encoded.
    """
    encoding = BytePairEncoding.load(
        recipe.get_tokenizer_path(recipe.BYTE_BPE_RANKS_FILE)
    )
    return encoding.round_trip(docs).selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "lossless"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_poor),
    ("near_duplicates", drop_copies),
    ("mixing", mix_domains),
    ("byte_pair_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is checkpointed as Parquet in the shared directory and read back. The
    stage's intermediate data and the previous checkpoint are then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, apply_stage in STAGES:
        docs = checkpoint.advance_by(apply_stage, spark, docs, sf_dir)
    return docs
