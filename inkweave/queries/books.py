"""Book queries: text segmentation, named entity recognition and tagging."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from inkweave.jobs import books as jobs
from inkweave.operators.books import annotation, entities, names, text
from inkweave.operators.books.sentence_models import capitalisation_model
from inkweave.plans.staging import new_shared_path
from inkweave.sources.tables import load_stop_words, load_table, table_path


def _load_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.split_passages(load_table(spark, data_dir, "book_lines"))


def _count_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_table(spark, data_dir, "book_lines")
    return names.count_mentions_from_lines(lines, load_stop_words(spark, data_dir))


def entity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all entities in the books by mention count and write the result to a folder."""
    return jobs.rank_names(
        spark,
        books=table_path(data_dir, "book_lines"),
        output=new_shared_path(spark, "names"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def entity_frequency_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by mention count using a chunker trained on the hand-annotated sentences."""
    return jobs.learn_and_rank_names(
        spark,
        books=table_path(data_dir, "book_lines"),
        sentences=table_path(data_dir, "tagged_sentences"),
        output=new_shared_path(spark, "names"),
    )


def entity_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each book's entities after resolving standalone given and family names to full names."""
    return jobs.rank_characters(
        spark,
        books=table_path(data_dir, "book_lines"),
        output=new_shared_path(spark, "characters"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def entity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each book's entities as people, places or organisations.

    The model is trained on the annotated spans.
    """
    return jobs.type_names(
        spark,
        books=table_path(data_dir, "book_lines"),
        sentences=table_path(data_dir, "tagged_sentences"),
        output=new_shared_path(spark, "typed-names"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each book line on spaces and return the words with their positions."""
    return text.split_words(load_table(spark, data_dir, "book_lines"))


def assemble_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate book lines into consecutive text blocks, so no row has to hold a whole book."""
    return text.build_text_blocks(load_table(spark, data_dir, "book_lines")).filter(
        "text != ''"
    )


def assemble_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble hard-wrapped book lines into numbered paragraphs."""
    return text.assemble_paragraphs(load_table(spark, data_dir, "book_lines"))


def sentence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each book into numbered sentences."""
    return text.split_sentences(load_table(spark, data_dir, "book_lines"))


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sentence into numbered tokens."""
    return text.split_tokens(_load_passages(spark, data_dir))


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each token with a coarse part-of-speech (POS) tag and a BIO entity tag."""
    return names.tag_tokens(
        _load_passages(spark, data_dir), load_stop_words(spark, data_dir)
    )


def chunk_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the entity tokens, with their BIO tags."""
    return tag_tokens(spark, data_dir).filter("tag = 'PROPN'").drop("tag")


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entity mention with its book and sentence."""
    return names.find_mentions(
        _load_passages(spark, data_dir), load_stop_words(spark, data_dir)
    )


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entity's mentions and the books it appears in."""
    return entities.aggregate_library_totals(_count_mentions(spark, data_dir))


def rank_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entities with their rank, sorted by descending mention count."""
    return entities.rank_entities(entity_counts(spark, data_dir)).orderBy("rank")


def entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each book's entity index, with mention counts and first and last occurrences."""
    return entities.entity_index(entity_mentions(spark, data_dir))


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each book's character network from entities that co-occur in a sentence."""
    return entities.count_cooccurrences(entity_mentions(spark, data_dir))


def distinctive_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top ten entities by TF-IDF."""
    n_books = (
        load_table(spark, data_dir, "book_lines").select("book_id").distinct().count()
    )
    return entities.top_entities_by_tfidf(_count_mentions(spark, data_dir), n_books)


def approx_top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with roughly 0.1% or more of all mentions, using a fixed-size sketch."""
    return entities.find_frequent_entities(entity_mentions(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words in each book and in the whole library."""
    lines = load_table(spark, data_dir, "book_lines")
    return text.estimate_vocabulary(lines, load_stop_words(spark, data_dir))


def annotate_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each token's POS and BIO tags with the baseline Python model."""
    sentences = load_table(spark, data_dir, "tagged_sentences").select(
        "sentence_id", "tokens"
    )
    load_model = partial(capitalisation_model, load_stop_words(spark, data_dir))
    return (
        annotation.annotate(sentences.distinct(), load_model)
        .selectExpr("*", "posexplode(tokens) AS (i, token)")
        .selectExpr(
            "sentence_id",
            "bigint(i) AS pos",
            "token",
            "tags[i] AS tag",
            "marks[i] AS bio",
        )
    )


def annotated_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities in the hand-annotated sentences."""
    return annotation.count_annotated_entities(
        load_table(spark, data_dir, "tagged_sentences")
    )


def entity_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the capitalisation rule against the hand-annotated entities."""
    tagged = load_table(spark, data_dir, "tagged_sentences")
    return annotation.evaluate_capitalisation_rule(
        tagged, load_stop_words(spark, data_dir)
    )


def learn_word_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tagger; return annotated and predicted POS tags for held-out sentences."""
    sentences_path = table_path(data_dir, "tagged_sentences")
    return jobs.evaluate_word_tagger(
        spark, sentences_path, new_shared_path(spark, "tagger")
    )


def learn_entity_chunker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a chunker; return annotated and predicted BIO tags for held-out sentences."""
    sentences_path = table_path(data_dir, "tagged_sentences")
    return jobs.evaluate_chunker(
        spark, sentences_path, new_shared_path(spark, "chunker")
    )
