"""Tests for sentence splitting, paragraph assembly and named entity extraction. Uses synthetic texts."""

from itertools import batched

import pytest
from pyspark.errors import PythonException

from inkweave.jobs.books import rank_names
from inkweave.operators.books import annotation, entities, names, text
from inkweave.operators.books.chunking import Chunker
from inkweave.operators.classify.tagging import SENTENCE_BREAK
from inkweave.plans import joins
from inkweave.queries import books as queries
from inkweave.queries import books_sql
from inkweave.sources.tables import load_table
from tests.awkward import STOP_WORDS
from tests.comparison import assert_matches_sql, sorted_rows

STORY = """Yesterday  Anna Petrova met Boris in New
York. Later Boris wrote to Anna Petrova.

Boris saw Moscow.
"""


def test_names_are_ranked_from_plain_text_files(spark, tmp_path):
    (tmp_path / "books").mkdir()
    (tmp_path / "books" / "story.txt").write_text(STORY)
    (tmp_path / "books" / "other.txt").write_text("Moscow slept.")
    ranking = rank_names(spark, str(tmp_path / "books"), str(tmp_path / "out"))
    assert sorted_rows(ranking.select("rank", "entity", "n")) == [
        (1, "Boris", 3),
        (2, "Anna Petrova", 2),
        (3, "Moscow", 1),
        (4, "New York", 1),
    ]


@pytest.mark.parametrize("block_lines", [1, 3])
def test_block_boundaries_do_not_affect_results(
    spark, data_dirs, block_lines, as_on_a_cluster
):
    data_dir = data_dirs["awkward"]
    lines = load_table(spark, data_dir, "book_lines")
    assert_matches_sql(
        text.split_sentences(lines, block_lines), books_sql.SENTENCE_TABLE, data_dir
    )
    paragraphs = text.assemble_paragraphs(lines, block_lines)
    assert_matches_sql(paragraphs, books_sql.ASSEMBLE_PARAGRAPHS, data_dir)
    passages = text.split_passages(lines, block_lines)
    assert_matches_sql(
        names.tag_tokens(passages, STOP_WORDS), books_sql.TAG_TOKENS, data_dir
    )
    mentions = names.find_mentions(passages, STOP_WORDS)
    assert_matches_sql(mentions, books_sql.ENTITY_MENTIONS, data_dir)
    counts = entities.aggregate_library_totals(
        names.count_mentions_from_lines(lines, STOP_WORDS, block_lines)
    )
    assert_matches_sql(counts, books_sql.ENTITY_COUNTS, data_dir)


def test_unpunctuated_book_is_not_aggregated_into_one_row(spark):
    lines = spark.range(5000).selectExpr(
        "1 AS book_id", "id AS line_no", "'York and New' AS line"
    )
    passages = text.split_passages(lines, block_lines=10)
    assert passages.selectExpr("max(length(sentence))").first()[0] < 20 * len(
        "York and New "
    )
    for counts in (
        names.count_mentions(passages, []),
        names.count_mentions_from_lines(lines, [], 10),
    ):
        assert sorted_rows(counts) == [
            (1, "New", 1),
            (1, "New York", 4999),
            (1, "York", 1),
        ]


def test_very_long_entities_and_tokens_are_matched_in_full(table):
    entity = " ".join(["Anna"] * 20_000)
    token = "-".join(["a"] * 20_000)
    schema = "book_id int, sent_no int, part int, sentence string"
    sentences = table(schema, (1, 0, None, f"{token} {entity}"))
    assert sorted_rows(names.find_mentions(sentences, [])) == [(1, 0, entity)]
    assert text.split_tokens(sentences).filter("pos = 0").first().token == token


def test_sharded_cooccurrence_join_matches_sql(spark, data_dirs, monkeypatch):
    monkeypatch.setattr(joins, "SHARD_ROWS", 1)
    pairs = queries.entity_cooccurrence(spark, data_dirs["awkward"])
    assert_matches_sql(pairs, books_sql.ENTITY_COOCCURRENCE, data_dirs["awkward"])


def test_finds_frequent_entities_when_cardinality_exceeds_sketch_size(spark):
    mentions = spark.range(200_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 = 1 THEN 'warm' "
        "WHEN id % 3000 = 2 THEN 'cool' ELSE string(id) END AS entity"
    )
    counts = {
        entity: n
        for entity, n, _ in sorted_rows(entities.find_frequent_entities(mentions))
    }
    assert counts == pytest.approx({"hot": 66_667, "warm": 334}, abs=100)


def test_adjacent_entities_are_not_merged(table):
    sentence = (
        1,
        ["Anna", "Petrova", "Moscow", "left", "Omsk"],
        ["B", "I", "B", "O", "I"],
    )
    tagged = table("id int, tokens array<string>, marks array<string>", sentence)
    assert sorted_rows(annotation.extract_marked_mentions(tagged, ["id"])) == [
        (1, 0, "Anna Petrova"),
        (1, 2, "Moscow"),
        (1, 4, "Omsk"),
    ]


def test_custom_model_receives_full_sentences_in_token_order(table):
    sentences = table(
        "id bigint, tokens array<string>", (1, ["a", "b"]), (2, []), (3, None)
    )
    annotated = annotation.annotate(
        sentences, lambda: lambda tokens: [("".join(tokens), t) for t in tokens]
    )
    assert sorted_rows(annotated) == [(1, ["a", "b"], ["ab", "ab"], ["a", "b"])]


def test_rejects_model_output_of_wrong_length(table):
    sentences = table("tokens array<string>", (["a", "b"],))
    with pytest.raises(PythonException, match="1 tags for 2 tokens"):
        annotation.annotate(sentences, lambda: lambda tokens: [("WORD", "O")]).collect()


def build_chunker(table, titles):
    """Fit a chunker on sentences with each title before a name, and sentences ending in that name."""
    sentences = [
        (["We", "met", title, "Smith", "today", "."], list("OOBIOO"))
        for title in titles
    ]
    sentences += [(["We", "met", "Smith", "."], list("OOBO"))] * len(titles)
    return Chunker.fit(table("tokens array<string>, marks array<string>", *sentences))


def test_abbreviated_title_does_not_end_sentence(table):
    lines = table(
        "book_lines", (1, 0, "We met Mr."), (1, 1, "Smith today. We met Smith. We met")
    )
    chunker = build_chunker(table, ["Mr."])
    assert sorted(
        " ".join(chunker.tokenise(lines).first().tokens).split(SENTENCE_BREAK)
    ) == [
        "We met",
        "We met Mr. Smith today .",
        "We met Smith .",
    ]
    assert sorted_rows(chunker.find_mentions(lines)) == [(1, "Mr. Smith"), (1, "Smith")]


def test_tokeniser_preserves_large_set_of_abbreviations(table):
    titles = [
        f"{a}{b}{c}." for a in "ABCDEFGHIJ" for b in "abcdefghij" for c in ("x", "(\\E")
    ]
    lines = table(
        "book_lines",
        *((1, n, f"We met {t} Smith today.") for n, t in enumerate(titles)),
    )
    mentions = build_chunker(table, titles).find_mentions(lines)
    assert sorted_rows(mentions) == sorted((1, f"{title} Smith") for title in titles)


@pytest.mark.parametrize("line", ["met Smith today", "SMITH"])
def test_chunker_splits_unpunctuated_book_into_short_passages(spark, table, line):
    lines = spark.range(2000).selectExpr(
        "1 AS book_id", "id AS line_no", f"'{line}' AS line"
    )
    chunker = build_chunker(table, ["Mr."])
    longest = (
        chunker.tokenise(lines, 10)
        .selectExpr("max(length(array_join(tokens, ' ')))")
        .first()
    )
    assert longest[0] < 20 * len(line + " ")
    mentions = sorted_rows(chunker.find_mentions(lines, block_lines=10))
    assert " ".join(entity for _, entity in mentions).lower().count("smith") == 2000


@pytest.mark.parametrize("block_lines", [1, 512])
def test_chunker_mentions_do_not_depend_on_line_wrapping(table, block_lines):
    examples = [
        ("Port Dirdulstad met Port Dirdulstad .".split(), list("BIOBIO")),
        ("Mr. Smith met Bank of Berg .".split(), list("BIOBIIO")),
    ]
    chunker = Chunker.fit(
        table("tokens array<string>, marks array<string>", *examples * 9)
    )
    words = (
        "Mr. Smith met Bank of Berg. " + "Port Dirdulstad met Port Dirdulstad. " * 600
    ).split()
    lines = [
        (width, 2 * i, " ".join(line))
        for width in (1, 5, 10, 10_000)
        for i, line in enumerate(batched(words, width))
    ]
    mentions = chunker.find_mentions(
        table("book_lines", *lines, (1, 1, " ")), block_lines
    )
    assert sorted_rows(mentions.groupBy("book_id", "entity").count()) == [
        (width, *count)
        for width in (1, 5, 10, 10_000)
        for count in (("Bank of Berg", 1), ("Mr. Smith", 1), ("Port Dirdulstad", 1200))
    ]


def test_cooccurrence_counts_all_pairs_for_skewed_sentence(spark, monkeypatch):
    monkeypatch.setattr(joins, "SHARD_ROWS", 16)
    mentions = spark.range(300).selectExpr(
        "1 AS book_id", "if(id < 100, 0, id) AS sent_no", "string(id % 100) AS entity"
    )
    pairs = (
        entities.count_cooccurrences(mentions).groupBy("n_sentences", "overlap").count()
    )
    assert sorted_rows(pairs) == [(1, 0.2, 100 * 99 // 2)]
