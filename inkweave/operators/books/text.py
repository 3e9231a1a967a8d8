"""Text reconstruction and segmentation for hard-wrapped lines `(book_id, line_no, line)`.

A book is never collected into a single row. Lines are grouped into blocks of consecutive line
numbers, each block is split independently, and only the fragments at block edges are shuffled again
to be merged. A row spans more than two blocks only when a whole sentence or paragraph is requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import text_literal
from inkweave.functions.text import (
    StopWords,
    is_term,
    extract_matches,
    extract_plain_words,
    sentences_of,
    normalise_whitespace,
    tokenise_sentence,
)
from inkweave.plans.parallelism import repartition_small_scan
from inkweave.plans.ranking import add_prefix_sums
from inkweave.plans.staging import stage

BLOCK_LINES = 512
GAP_OUTSIDE_NAMES = r" (?=\P{Lu})"
BYTE_ORDER_MARK = "\ufeff"
# 2^14 registers estimate distinct words with a standard error of 0.8%.
VOCABULARY_SKETCH_BITS = 14


def _blocks(lines: DataFrame, block_lines: int) -> DataFrame:
    """Return `(book_id, block, lines)` with each block's deduplicated, non-null lines in order."""
    return (
        lines.filter("line IS NOT NULL")
        .groupBy("book_id", F.expr(f"line_no DIV {block_lines} AS block"))
        .agg(F.expr("sort_array(collect_set(struct(line_no, line))) AS lines"))
    )


def split_words(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and split them on spaces into `(book_id, line_no, pos, word)`."""
    return lines.distinct().selectExpr(
        "book_id",
        "line_no",
        f"posexplode({extract_matches('line', '[^ ]+')}) AS (pos, word)",
    )


def build_text_blocks(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return `(book_id, block, text)` with whitespace normalised.

    Concatenating a book's non-empty blocks with spaces gives its full text.
    """
    text_sql = normalise_whitespace("array_join(lines.line, ' ')")
    return _blocks(lines, block_lines).selectExpr(
        "book_id", "block", f"{text_sql} AS text"
    )


def _segment_text(
    lines: DataFrame, block_lines: int, *fallback_patterns: str
) -> DataFrame:
    """Split text at sentence boundaries.

    A block with no sentence boundary is split once, on the first fallback pattern that matches.
    """
    # Appending a space makes a block's last fragment empty if and only if the block ends a
    # sentence, and leaves each incomplete fragment with the space needed to concatenate the next.
    sentences_sql = sentences_of("ltrim(concat(text, ' '))")
    fallback_cases = "".join(
        f"WHEN sentences[0] RLIKE {pattern} THEN split(sentences[0], {pattern}, 2) "
        for pattern in map(text_literal, fallback_patterns)
    )
    fragments_sql = f"CASE WHEN size(sentences) > 1 THEN sentences {fallback_cases}ELSE sentences END"
    split_blocks = stage(
        build_text_blocks(lines, block_lines)
        .selectExpr("book_id", "block", f"{sentences_sql} AS sentences")
        .selectExpr(
            "book_id",
            "block",
            "size(sentences) - 1 AS n_ends",
            f"{fragments_sql} AS pieces",
        )
        .selectExpr(
            "book_id",
            "block",
            "n_ends",
            "size(pieces) - 1 AS n_cuts",
            "pieces[0] AS head",
            "slice(pieces, 2, greatest(size(pieces) - 2, 0)) AS body",
            "if(size(pieces) > 1, element_at(pieces, -1), '') AS tail",
        )
    )
    blocks = add_prefix_sums(
        split_blocks, "book_id", "block", first_no="n_ends", first_cut="n_cuts"
    )
    interior = blocks.selectExpr(
        "book_id", "first_no", "posexplode(body) AS (i, sentence)"
    )
    edge_segments = (
        blocks.selectExpr(
            "book_id",
            "block",
            """stack(2, first_no, first_cut, head, first_no + n_ends, first_cut + n_cuts, tail)
                AS (sent_no, part, piece)""",
        )
        .filter("piece != ''")
        .groupBy("book_id", "sent_no", "part")
        .agg(
            F.expr(
                "rtrim(array_join(sort_array(collect_list(struct(block, piece))).piece, ''))"
            )
        )
    )
    interior_segments = interior.selectExpr(
        "book_id", "first_no + i + 1 AS sent_no", "NULL AS part", "sentence"
    )
    return interior_segments.union(edge_segments)


def split_sentences(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return `(book_id, sent_no, sentence)`, numbered from 0 per book. Sentences may span lines."""
    return _segment_text(lines, block_lines).drop("part")


def split_passages(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Like `split_sentences`, but split a sentence that spans whole blocks into several rows.

    This keeps even a very large book without punctuation distributed. The extra splits never
    precede a capital letter, so they neither break a name nor put one at the start of a row. `part`
    orders the rows of a sentence, and is null for a sentence in the interior of a block.
    """
    return _segment_text(lines, block_lines, GAP_OUTSIDE_NAMES)


def blocks_with_context(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return `(book_id, block, text, previous_block, word_before, word_after)` per non-empty block.

    The context words are empty at the start and end of a book. Only each block's first and last
    words are shuffled for the per-book window.
    """
    blocks = stage(build_text_blocks(lines, block_lines).filter("text != ''"))
    book_window = "OVER (PARTITION BY book_id ORDER BY block)"
    edge_words = (
        "substring_index(text, ' ', 1) AS first",
        "substring_index(text, ' ', -1) AS last",
    )
    context = blocks.selectExpr("book_id", "block", *edge_words).selectExpr(
        "book_id",
        "block",
        f"lag(block) {book_window} AS previous_block",
        f"lag(last, 1, '') {book_window} AS word_before",
        f"lead(first, 1, '') {book_window} AS word_after",
    )
    return repartition_small_scan(blocks, "book_id", "block").join(
        stage(context), ["book_id", "block"]
    )


def split_block_edges(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Split the edges off each block, returning `(book_id, block, n_cuts, head, body, tail)`.

    Splits never precede a capital letter, so each name falls entirely within a `body` or within a
    `seam` from `join_block_edges`.
    """
    body_pattern = text_literal(rf"(?s)\A(.*){GAP_OUTSIDE_NAMES}")
    return (
        build_text_blocks(lines, block_lines)
        .selectExpr(
            "book_id",
            "block",
            f"split(text, {text_literal(GAP_OUTSIDE_NAMES)}, 2) AS cut",
        )
        .selectExpr("*", f"regexp_extract(get(cut, 1), {body_pattern}, 1) AS body")
        .selectExpr(
            "book_id",
            "block",
            "size(cut) - 1 AS n_cuts",
            "cut[0] AS head",
            "body",
            "ltrim(substr(get(cut, 1), length(body) + 1)) AS tail",
        )
    )


def join_block_edges(edges: DataFrame) -> DataFrame:
    """Merge adjacent edges from `split_block_edges` into `(book_id, seam)`.

    A `seam` is the text between one block body and the next.
    """
    return (
        add_prefix_sums(edges, "book_id", "block", first_cut="n_cuts")
        .selectExpr(
            "*", "stack(2, first_cut, head, first_cut + n_cuts, tail) AS (place, piece)"
        )
        .filter("piece != ''")
        .groupBy("book_id", "place")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(block, piece))).piece, ' ') seam"
            )
        )
        .drop("place")
    )


def split_whole_books(books: DataFrame) -> DataFrame:
    """Like `split_sentences`, for input with one `(book_id, body)` row per book."""
    text_sql = normalise_whitespace(
        f"if(startswith(body, '{BYTE_ORDER_MARK}'), substr(body, 2), body)"
    )
    return books.selectExpr(
        "book_id", f"posexplode({sentences_of(text_sql)}) AS (sent_no, sentence)"
    ).filter("sentence != ''")


def tokenise(passages: DataFrame) -> DataFrame:
    """Tokenise each passage into `(book_id, sent_no, first_pos, tokens)`.

    `first_pos` is the offset of the passage's first token within its sentence.
    """
    passage_keys = ["book_id", "sent_no", "part"]
    tokenised = passages.selectExpr(
        *passage_keys, f"{tokenise_sentence('sentence')} AS tokens"
    )
    token_offsets = stage(
        tokenised.filter("part IS NOT NULL")
        .selectExpr(*passage_keys, "size(tokens) AS n")
        .selectExpr(
            *passage_keys,
            "sum(n) OVER (PARTITION BY book_id, sent_no ORDER BY part) - n AS n",
        )
        .filter("n > 0")
    )
    return tokenised.join(token_offsets, passage_keys, "left").selectExpr(
        "book_id", "sent_no", "coalesce(n, 0) AS first_pos", "tokens"
    )


def split_tokens(passages: DataFrame) -> DataFrame:
    """Return `(book_id, sent_no, pos, token)`, preserving case and punctuation."""
    # Every passage has at least one token, so the outer explode is safe. A plain explode would add
    # a filter that tokenises each passage a second time.
    tokens = tokenise(passages).selectExpr(
        "*", "posexplode_outer(tokens) AS (i, token)"
    )
    return tokens.selectExpr("book_id", "sent_no", "first_pos + i AS pos", "token")


def _split_at_blank_lines(lines: DataFrame, block_lines: int) -> DataFrame:
    """Split each block at blank lines, returning `(book_id, block, n_blanks, pieces)`.

    Each element of `pieces` is an array of whitespace-normalised `(line_no, text)` structs,
    delimited by blank lines or block edges.
    """
    normalised_sql = f"transform(lines, l -> struct(l.line_no, {normalise_whitespace('l.line')} AS text))"
    blank_positions_sql = (
        "array_compact(transform(lines, (l, i) -> if(l.text = '', i + 1, NULL)))"
    )
    fragment_sql = "slice(lines, cuts[i] + 1, cuts[i + 1] - cuts[i] - 1)"
    return (
        _blocks(lines, block_lines)
        .withColumn("lines", F.expr(normalised_sql))
        .withColumn(
            "cuts",
            F.expr(f"concat(array(0), {blank_positions_sql}, array(size(lines) + 1))"),
        )
        .selectExpr(
            "book_id",
            "block",
            "size(cuts) - 2 AS n_blanks",
            f"transform(sequence(0, size(cuts) - 2), i -> {fragment_sql}) AS pieces",
        )
    )


def assemble_paragraphs(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Merge consecutive non-blank lines into paragraphs, with whitespace normalised.

    Returns `(book_id, para_no, first_line_no, last_line_no, n_words, paragraph)`.
    """
    split_blocks = stage(_split_at_blank_lines(lines, block_lines))
    paragraph_sql = """struct(
        lines[0].line_no AS first_line_no,
        element_at(lines, -1).line_no AS last_line_no,
        array_join(lines.text, ' ') AS text)"""
    # Fragments preceded by the same number of blank lines form one paragraph. Paragraphs are then
    # grouped by their starting block so they can be numbered from per-block offsets.
    paragraphs_by_block = stage(
        add_prefix_sums(split_blocks, "book_id", "block", blanks_before="n_blanks")
        .selectExpr("book_id", "blanks_before", "posexplode(pieces) AS (i, piece)")
        .filter("size(piece) > 0")
        .groupBy("book_id", F.expr("blanks_before + i"))
        .agg(F.expr("flatten(sort_array(collect_list(piece))) AS lines"))
        .groupBy("book_id", F.expr(f"lines[0].line_no DIV {block_lines} AS block"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"sort_array(collect_list({paragraph_sql})) AS started"),
        )
    )
    return (
        add_prefix_sums(paragraphs_by_block, "book_id", "block", first_no="n")
        .selectExpr("book_id", "first_no", "posexplode(started) AS (i, p)")
        .selectExpr(
            "book_id",
            "first_no + i AS para_no",
            "p.first_line_no",
            "p.last_line_no",
            "octet_length(p.text) - octet_length(replace(p.text, ' ')) + 1L AS n_words",
            "p.text AS paragraph",
        )
    )


def estimate_vocabulary(lines: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return `(book_id, n_terms, vocabulary, library_vocabulary)` without a word-level shuffle.

    `n_terms` is exact. Distinct term counts are estimated with one HyperLogLog sketch per book, and
    with the union of those sketches for the whole library.
    """
    book_sketches = stage(
        lines.distinct()
        .selectExpr("book_id", f"explode_outer({extract_plain_words('line')}) AS word")
        .selectExpr("book_id", f"if({is_term('word', stop_words)}, word, NULL) AS term")
        .groupBy("book_id")
        .agg(
            F.expr("count(term) AS n_terms"),
            F.expr(f"hll_sketch_agg(term, {VOCABULARY_SKETCH_BITS}) AS sketch"),
        )
    )
    library_estimate = book_sketches.selectExpr(
        "hll_sketch_estimate(hll_union_agg(sketch))"
    ).scalar()
    return book_sketches.select(
        "book_id",
        "n_terms",
        F.expr("hll_sketch_estimate(sketch) AS vocabulary"),
        library_estimate.alias("library_vocabulary"),
    )
