"""Named entity recognition jobs for books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkweave.functions.sampling import is_train_split
from inkweave.operators.books import annotation, entities, entity_types, names, text
from inkweave.operators.books.chunking import Chunker
from inkweave.operators.classify import tagging
from inkweave.operators.classify.many_classes import MulticlassNaiveBayes
from inkweave.plans.staging import temporary_stages
from inkweave.sources import inputs
from inkweave.sources.store import TableStore
from inkweave.sources.tables import read_parquet


def _write_ranking(mention_counts: DataFrame, output: str) -> DataFrame:
    store = TableStore(mention_counts.sparkSession, output)
    return (
        store.commit({"ranking": entities.rank_entities(mention_counts)})
        .read("ranking")
        .orderBy("rank")
    )


def _count_names(
    spark: SparkSession, books: str, stop_words: str | None, per_book: bool
) -> DataFrame:
    lines = inputs.read_books(spark, books)
    return names.count_mentions_from_lines(
        lines, inputs.read_stop_words(spark, stop_words), per_book=per_book
    )


def rank_names(
    spark: SparkSession, books: str, output: str, stop_words: str | None = None
) -> DataFrame:
    """Rank names by mention count across books, read from a table of lines or plain text files."""
    with temporary_stages(spark):
        return _write_ranking(
            _count_names(spark, books, stop_words, per_book=False), output
        )


def rank_characters(
    spark: SparkSession, books: str, output: str, stop_words: str | None = None
) -> DataFrame:
    """Rank names per book, resolving standalone given or family names to the full name."""
    with temporary_stages(spark):
        ranking = entities.resolve_aliases(
            _count_names(spark, books, stop_words, per_book=True)
        )
        return TableStore(spark, output).commit({"ranking": ranking}).read("ranking")


def _split(sentences: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_train = is_train_split("sentence_id")
    return sentences.filter(is_train), sentences.filter(f"NOT {is_train}")


def type_names(
    spark: SparkSession,
    books: str,
    sentences: str,
    output: str,
    stop_words: str | None = None,
) -> DataFrame:
    """Predict entity types for each book's names, training on 70% of the annotated sentences."""
    stop_list = inputs.read_stop_words(spark, stop_words)
    train, _ = _split(read_parquet(spark, sentences, "tagged_sentences"))
    with temporary_stages(spark):
        lines = inputs.read_books(spark, books)
        classifier = entity_types.fit_type_classifier(train)
        counts = names.count_mentions_from_lines(lines, stop_list)
        typed_names = entity_types.predict_entity_types(
            classifier, counts, text.split_passages(lines), stop_list
        )
        return TableStore(spark, output).commit({"names": typed_names}).read("names")


def evaluate_word_tagger(spark: SparkSession, sentences: str, output: str) -> DataFrame:
    """Train and save a part-of-speech tagger on 70% of the annotated sentences, and tag the rest."""
    store = TableStore(spark, output)
    tagged_sentences = read_parquet(spark, sentences, "tagged_sentences")
    train, test = _split(
        annotation.filter_fully_annotated(tagged_sentences, "word_classes")
    )
    with temporary_stages(spark):
        tagging.fit_tagger(train, "word_classes").save(store)
    held_out = tagging.tag_tokens(
        MulticlassNaiveBayes.load(store),
        test,
        "sentence_id",
        "word_classes[pos] AS word_class",
    ).selectExpr(
        "sentence_id", "pos", "token", "word_class", "predicted AS predicted_class"
    )
    return store.commit({"held_out": held_out}).read("held_out")


def evaluate_chunker(spark: SparkSession, sentences: str, output: str) -> DataFrame:
    """Train and save a chunker on 70% of the annotated sentences, and BIO-tag the rest."""
    store = TableStore(spark, output)
    tagged_sentences = read_parquet(spark, sentences, "tagged_sentences")
    train, test = _split(annotation.select_chunked_sentences(tagged_sentences))
    with temporary_stages(spark):
        Chunker.fit(train).save(store)
    predictions = Chunker.load(store).mark_tokens(
        test, ["sentence_id"], "marks[pos] AS bio"
    )
    held_out = predictions.selectExpr(
        "sentence_id", "pos", "token", "bio", "predicted AS predicted_bio"
    )
    return store.commit({"held_out": held_out}).read("held_out")


def train_chunker(spark: SparkSession, sentences: str, output: str) -> DataFrame:
    """Train a named entity chunker on all annotated sentences and save the model."""
    store = TableStore(spark, output)
    with temporary_stages(spark):
        examples = annotation.select_chunked_sentences(
            read_parquet(spark, sentences, "tagged_sentences")
        )
        Chunker.fit(examples).save(store)
    return store.read("classes")


def rank_names_by_model(
    spark: SparkSession, books: str, chunker: str, output: str
) -> DataFrame:
    """Extract names from books with a saved chunker and rank them by mention count."""
    model = Chunker.load(TableStore(spark, chunker))
    with temporary_stages(spark):
        mentions = model.find_mentions(inputs.read_books(spark, books))
        return _write_ranking(
            mentions.groupBy("entity").agg(F.expr("count(*) AS n")), output
        )


def learn_and_rank_names(
    spark: SparkSession, books: str, sentences: str, output: str
) -> DataFrame:
    """Train a chunker on annotated sentences, rank names with it, and save the model and ranking."""
    train_chunker(spark, sentences, output)
    return rank_names_by_model(spark, books, output, output)
