"""DuckDB reference SQL for `queries.books`, written for clarity rather than scale."""

from inkweave.queries.search_sql import search_terms_sql


def mention_ctes(books: str) -> str:
    """Build the CTEs that derive `mentions` from `books`, a query returning `(book_id, body)`."""
    return rf"""
    WITH texts AS (
        SELECT book_id, trim(regexp_replace(body, '[ \t\r\n]+', ' ', 'g'), ' ') AS text
        FROM ({books})),
    sentences AS (
        SELECT book_id, generate_subscripts(parts, 1) - 1 AS sent_no, unnest(parts) AS sentence
        FROM (SELECT book_id,
                     string_split(regexp_replace(text, '([.!?]) ', '\1' || chr(10), 'g'), chr(10))
                         AS parts
              FROM texts WHERE text != '')),
    tokens AS (
        SELECT book_id, sent_no, generate_subscripts(parts, 1) - 1 AS pos, unnest(parts) AS token
        FROM (SELECT *,
                     regexp_extract_all(sentence, '[\pL\pN_]+(-[\pL\pN_]+)*|[^\x20]') AS parts
              FROM sentences)),
    named AS (
        SELECT *, word IS NOT NULL AS is_stop,
               regexp_full_match(token, '\p{{Lu}}\pL+') AND NOT is_stop
                   AND max(pos) OVER (PARTITION BY book_id, token) > 0 AS is_name
        FROM tokens LEFT JOIN stop_words ON word = lower(token)),
    marked AS (
        SELECT *, CASE WHEN NOT is_name THEN 'O'
                       WHEN lag(is_name) OVER sentence THEN 'I' ELSE 'B' END AS bio,
               count_if(NOT is_name) OVER sentence AS run
        FROM named WINDOW sentence AS (PARTITION BY book_id, sent_no ORDER BY pos)),
    mentions AS (
        SELECT book_id, sent_no, string_agg(token, ' ' ORDER BY pos) AS entity
        FROM marked WHERE is_name GROUP BY book_id, sent_no, run)"""


_NAMES = mention_ctes("""
    SELECT book_id, string_agg(line, ' ' ORDER BY line_no) AS body
    FROM (SELECT DISTINCT * FROM book_lines) GROUP BY book_id""")

ANNOTATED_SPANS = """
    WITH usable AS (
        SELECT DISTINCT sentence_id, tokens, chunk_tags FROM tagged_sentences
        WHERE len(tokens) = len(chunk_tags)
          AND list_count(tokens) = len(tokens) AND list_count(chunk_tags) = len(tokens)),
    tokens AS (
        SELECT sentence_id, generate_subscripts(tokens, 1) - 1 AS pos, unnest(tokens) AS token,
               left(unnest(chunk_tags), 2) AS mark
        FROM usable),
    starts AS (
        SELECT *, mark = 'B-' OR lag(mark, 1, 'O') OVER sentence NOT IN ('B-', 'I-') AS is_start
        FROM tokens WINDOW sentence AS (PARTITION BY sentence_id ORDER BY pos)),
    spans AS (
        SELECT sentence_id, min(pos) AS first_pos, max(pos) AS last_pos,
               string_agg(token, ' ' ORDER BY pos) AS entity
        FROM (SELECT *, count_if(is_start) OVER (PARTITION BY sentence_id ORDER BY pos) AS span
              FROM starts)
        WHERE mark IN ('B-', 'I-') GROUP BY sentence_id, span)"""

SPLIT_WORDS = """
    SELECT book_id, line_no, generate_subscripts(words, 1) - 1 AS pos, unnest(words) AS word
    FROM (SELECT DISTINCT *, list_filter(string_split(line, ' '), lambda w: w != '') AS words
          FROM book_lines)"""

ASSEMBLE_TEXT = r"""
    SELECT book_id, block, array_to_string(regexp_extract_all(body, '[^ \t\r\n]+'), ' ') AS text
    FROM (SELECT book_id, line_no // 512 AS block, string_agg(line, ' ' ORDER BY line_no) AS body
          FROM (SELECT DISTINCT * FROM book_lines) GROUP BY ALL)
    WHERE length(text) > 0"""

ASSEMBLE_PARAGRAPHS = r"""
    WITH lines AS (
        SELECT DISTINCT book_id, line_no, regexp_extract_all(line, '[^ \t\r\n]+') AS words
        FROM book_lines WHERE line IS NOT NULL),
    runs AS (
        SELECT *, count_if(len(words) = 0) OVER (PARTITION BY book_id ORDER BY line_no) AS run
        FROM lines)
    SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY run) - 1 AS para_no,
           min(line_no) AS first_line_no, max(line_no) AS last_line_no,
           sum(len(words))::BIGINT AS n_words,
           string_agg(array_to_string(words, ' '), ' ' ORDER BY line_no) AS paragraph
    FROM runs WHERE len(words) > 0 GROUP BY book_id, run"""

SENTENCE_TABLE = f"{_NAMES} SELECT * FROM sentences"

TOKEN_TABLE = f"{_NAMES} SELECT * FROM tokens"

TAG_TOKENS = rf"""{_NAMES}
    SELECT book_id, sent_no, pos, token,
           CASE WHEN is_name THEN 'PROPN'
                WHEN is_stop THEN 'STOP'
                WHEN regexp_full_match(token, '\pN+') THEN 'NUM'
                WHEN NOT regexp_matches(token, '[\pL\pN]') THEN 'PUNCT'
                ELSE 'WORD' END AS tag,
           bio
    FROM marked"""

CHUNK_ENTITIES = (
    f"{_NAMES} SELECT book_id, sent_no, pos, token, bio FROM marked WHERE is_name"
)

ENTITY_MENTIONS = f"{_NAMES} SELECT * FROM mentions"

ENTITY_COUNTS = f"""{_NAMES}
    SELECT entity, count(*) AS n, count(DISTINCT book_id) AS n_books FROM mentions GROUP BY ALL"""

ENTITY_FREQUENCY = f"""{_NAMES}
    SELECT entity, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, entity) AS rank
    FROM mentions GROUP BY entity"""

RANK_ENTITIES = f"{ENTITY_FREQUENCY} ORDER BY rank"

ENTITY_INDEX = f"""{_NAMES}
    SELECT book_id, entity, count(*) AS n, min(sent_no) AS first_sent_no,
           max(sent_no) AS last_sent_no,
           row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, entity) AS rank
    FROM mentions GROUP BY book_id, entity"""

ENTITY_ALIASES = f"""{_NAMES},
    counted AS (SELECT book_id, entity, count(*) AS n FROM mentions GROUP BY ALL),
    resolved AS (
        SELECT *, coalesce((
            SELECT entity FROM counted longer
            WHERE book_id = own.book_id AND contains(entity, ' ') AND 4 * n >= own.n
              AND own.entity IN (split(entity, ' ')[1], split(entity, ' ')[-1])
            ORDER BY n DESC, entity LIMIT 1), entity) AS full_name
        FROM counted own),
    summed AS (
        SELECT *, (sum(n) OVER (PARTITION BY book_id, full_name))::BIGINT AS n_total FROM resolved)
    SELECT *, dense_rank() OVER (PARTITION BY book_id ORDER BY n_total DESC, full_name) AS rank
    FROM summed"""

ENTITY_COOCCURRENCE = f"""{_NAMES},
    present AS (
        SELECT *, count(*) OVER (PARTITION BY book_id, entity) AS n
        FROM (SELECT DISTINCT * FROM mentions))
    SELECT book_id, a.entity AS entity_a, b.entity AS entity_b, count(*) AS n_sentences,
           count(*) / (min(a.n) + min(b.n) - count(*)) AS overlap
    FROM present a JOIN present b USING (book_id, sent_no)
    WHERE a.entity < b.entity GROUP BY ALL"""

DISTINCTIVE_ENTITIES = f"""{_NAMES},
    weighted AS (
        SELECT book_id, entity, count(*) AS n,
               count(*) * ln((SELECT count(DISTINCT book_id) FROM book_lines)
                             / count(*) OVER (PARTITION BY entity)) AS weight
        FROM mentions GROUP BY book_id, entity)
    SELECT book_id,
           row_number() OVER (PARTITION BY book_id ORDER BY round(weight, 6) DESC, entity) AS rank,
           entity, n, weight
    FROM weighted QUALIFY rank <= 10"""

EXACT_VOCABULARY_SIZE = f"""
    WITH used AS (
        SELECT book_id, unnest({search_terms_sql("line")}) AS term FROM (SELECT DISTINCT * FROM book_lines))
    SELECT book_id, count(term) AS n_terms, count(DISTINCT term) AS vocabulary,
           (SELECT count(DISTINCT term) FROM used) AS library_vocabulary
    FROM (SELECT DISTINCT book_id FROM book_lines) LEFT JOIN used USING (book_id)
    GROUP BY book_id"""

ANNOTATE_WITH_MODEL = r"""
    WITH tokens AS (
        SELECT sentence_id, generate_subscripts(tokens, 1) - 1 AS pos, unnest(tokens) AS token
        FROM (SELECT DISTINCT sentence_id, tokens FROM tagged_sentences)),
    tagged AS (
        SELECT *, CASE WHEN regexp_full_match(token, '\p{Lu}\pL+')
                        AND lower(token) NOT IN (SELECT word FROM stop_words)
                       THEN 'PROPN' ELSE 'WORD' END AS tag
        FROM tokens)
    SELECT *, CASE WHEN tag = 'WORD' THEN 'O'
                   WHEN lag(tag) OVER (PARTITION BY sentence_id ORDER BY pos) = 'PROPN' THEN 'I'
                   ELSE 'B' END AS bio
    FROM tagged"""

ANNOTATED_ENTITY_COUNTS = f"""{ANNOTATED_SPANS}
    SELECT entity, count(*) AS n, count(DISTINCT sentence_id) AS n_sentences
    FROM spans GROUP BY entity"""

ENTITY_RULE_QUALITY = rf"""{ANNOTATED_SPANS},
    names AS (
        SELECT * FROM tokens
        WHERE regexp_full_match(token, '\p{{Lu}}\pL+')
          AND lower(token) NOT IN (SELECT word FROM stop_words)
        QUALIFY max(pos) OVER (PARTITION BY token) > 0),
    found AS (
        SELECT sentence_id, min(pos) AS first_pos, max(pos) AS last_pos
        FROM (SELECT *, pos - row_number() OVER (PARTITION BY sentence_id ORDER BY pos) AS run
              FROM names)
        GROUP BY sentence_id, run)
    SELECT *, n_correct / nullif(n_found, 0) AS precision, n_correct / nullif(n_true, 0) AS recall,
           2 * n_correct / nullif(n_found + n_true, 0) AS f1
    FROM (SELECT (SELECT count(*) FROM spans) AS n_true, (SELECT count(*) FROM found) AS n_found,
                 (SELECT count(*) FROM found NATURAL JOIN spans) AS n_correct)"""
