"""DuckDB reference SQL for `queries.search`, written for clarity rather than scale."""

STOP_LIST = "(SELECT coalesce(list(word), []) FROM stop_words)"


def remove_stop_words_sql(words: str, predicate: str = "true") -> str:
    """Return SQL that drops stop words, and any word `w` failing `predicate`, from `words`."""
    filtered = (
        f"list_filter({words}, lambda w: {predicate} AND NOT list_contains(stop, w))"
    )
    return f"coalesce(list_transform([{STOP_LIST}], lambda stop: {filtered})[1], [])"


def search_terms_sql(text: str) -> str:
    """Return SQL that tokenizes `text` into a list of search terms."""
    normalized = (
        rf"regexp_replace(lower({text}), '(n''t|''(s|re|ve|ll|d|m))(\PL|$)', ' ', 'g')"
    )
    words = rf"regexp_extract_all({normalized}, '[\pL\pN_]+([-./''][\pL\pN_]+)*')"
    return remove_stop_words_sql(words, r"regexp_full_match(w, '\pL+')")


def index_ctes(documents: str) -> str:
    """Build the CTEs ending in `postings` from `documents`, a query for `(movie_id, text)`."""
    return f"""
    WITH docs AS ({documents}),
    frequencies AS (
        SELECT movie_id, term, count(*) AS tf
        FROM (SELECT movie_id, unnest({search_terms_sql("text")}) AS term FROM docs) GROUP BY ALL),
    dictionary AS (
        SELECT term, count(*) AS df, sum(tf)::BIGINT AS n,
               ln((SELECT count(*) FROM docs) / count(*)) AS idf
        FROM frequencies GROUP BY term),
    postings AS (
        SELECT term, movie_id, tf, df, tf * idf AS weight,
               sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY movie_id)) AS norm,
               coalesce(weight / nullif(norm, 0), 0) AS unit
        FROM frequencies JOIN dictionary USING (term))"""


def hit_ctes(queries: str) -> str:
    """Build the CTEs ending in `hits` from `queries`, a query for `(query_id, query_text)`.

    The result must be appended to the output of `index_ctes`.
    """
    return f""",
    queries AS ({queries}),
    asked AS (SELECT query_id, unnest({search_terms_sql("query_text")}) AS term FROM queries),
    vectors AS (
        SELECT query_id, term, sum(idf) AS weight,
               coalesce(sum(idf) / nullif(sqrt(sum(sum(idf) ** 2) OVER query), 0), 0) AS unit,
               CASE WHEN count(*) OVER query = 1 THEN 'term' ELSE 'cosine' END AS mode
        FROM asked JOIN dictionary USING (term)
        GROUP BY query_id, term WINDOW query AS (PARTITION BY query_id)),
    scores AS (
        SELECT query_id, mode, movie_id, sum(v.unit * p.unit) AS cosine,
               CASE WHEN mode = 'term' THEN sum(p.weight) ELSE cosine END AS score
        FROM vectors v JOIN postings p USING (term) GROUP BY query_id, mode, movie_id),
    hits AS (
        SELECT query_id, mode, movie_id, score,
               row_number() OVER (
                   PARTITION BY query_id
                   ORDER BY round(score, 6) DESC,
                            CASE WHEN mode = 'term' THEN movie_id::VARCHAR END DESC,
                            movie_id) AS rank
        FROM scores WHERE mode = 'term' OR score > 0 QUALIFY rank <= 10)"""


def _top_ten_sql(scores: str) -> str:
    return f"""
    SELECT query_id,
           row_number() OVER (
               PARTITION BY query_id ORDER BY round(score, 6) DESC, movie_id) AS rank,
           movie_id, score
    FROM ({scores}) QUALIFY rank <= 10"""


PLOTS = """
    SELECT movie_id, summary AS text FROM plot_summaries
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no) = 1"""

DESCRIPTIONS = """(
    SELECT * FROM movie_metadata
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no) = 1)"""

MERGE_SUMMARY_EDITS = f"""
    WITH latest AS (
        SELECT * FROM summary_edits
        WHERE movie_id IS NOT NULL AND edited_at IS NOT NULL AND change_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY edited_at DESC, edit_id DESC) = 1)
    SELECT movie_id, summary, edit_id FROM latest WHERE change_kind = 'upsert'
    UNION ALL
    SELECT movie_id, text, NULL FROM ({PLOTS}) ANTI JOIN latest USING (movie_id)"""

INDEX = index_ctes(PLOTS)
EDITED_INDEX = index_ctes(
    f"SELECT movie_id, summary AS text FROM ({MERGE_SUMMARY_EDITS})"
)
STANDING_HITS = INDEX + hit_ctes("SELECT * FROM search_queries")
LOGGED_HITS = INDEX + hit_ctes(
    "SELECT DISTINCT search_id AS query_id, query_text FROM search_log"
)

SEARCH = f"""{STANDING_HITS}
    SELECT query_id, query_text, coalesce(mode, 'none') AS mode, coalesce(rank, 0) AS rank,
           movie_id, title, score
    FROM queries LEFT JOIN hits USING (query_id) LEFT JOIN {DESCRIPTIONS} USING (movie_id)"""

EXPLAIN_HITS = f"""{STANDING_HITS}
    SELECT query_id, rank, movie_id, term, tf,
           if(hits.mode = 'term', p.weight, v.unit * p.unit) AS part
    FROM hits JOIN vectors v USING (query_id) JOIN postings p USING (term, movie_id)"""

SEARCH_SNIPPETS = rf"""{STANDING_HITS},
    texts AS (SELECT movie_id, regexp_extract_all(text, '[^ \t\r\n]+') AS words FROM docs),
    given AS (
        SELECT movie_id, place, unnest({search_terms_sql("spelling")}) AS term
        FROM (SELECT movie_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS spelling
              FROM texts)),
    matching AS (
        SELECT query_id, movie_id, place, term
        FROM hits JOIN asked USING (query_id) JOIN given USING (movie_id, term)),
    passages AS (
        SELECT query_id, movie_id, a.place AS first_word, count(DISTINCT b.term) AS n_terms,
               list_sort(list(DISTINCT (b.place - a.place)::INTEGER)) AS marked
        FROM matching a JOIN matching b USING (query_id, movie_id)
        WHERE b.place - a.place BETWEEN 0 AND 29 GROUP BY ALL)
    SELECT query_id, rank, movie_id, title, first_word, n_terms,
           array_to_string(words[first_word + 1 : first_word + 30], ' ') AS snippet, marked
    FROM hits JOIN passages USING (query_id, movie_id) JOIN texts USING (movie_id)
         LEFT JOIN {DESCRIPTIONS} USING (movie_id)
    QUALIFY row_number() OVER (
        PARTITION BY query_id, rank ORDER BY n_terms DESC, len(marked) DESC, first_word) = 1"""

ATTACH_TITLES = (
    f"SELECT query_id, query_text, rank, title FROM ({SEARCH}) WHERE rank > 0"
)

BUILD_SEARCH_INDEX = f"{INDEX} SELECT term, movie_id, tf, weight, unit FROM postings"

REFRESH_SEARCH_INDEX = f"{EDITED_INDEX} SELECT term, movie_id, tf, weight FROM postings"

AUDIT_CATALOG = f"""
    WITH counted AS (
        SELECT movie_id,
               (SELECT count(*) FROM plot_summaries WHERE movie_id = m.movie_id) AS n_summary_rows,
               (SELECT count(*) FROM movie_metadata WHERE movie_id = m.movie_id) AS n_metadata_rows
        FROM (SELECT movie_id FROM plot_summaries UNION SELECT movie_id FROM movie_metadata) m),
    problems(movie_id, problem) AS (
        SELECT movie_id, 'no_summary' FROM counted WHERE n_summary_rows = 0
        UNION ALL SELECT movie_id, 'no_metadata' FROM counted WHERE n_metadata_rows = 0
        UNION ALL SELECT movie_id, 'repeated_summary' FROM counted WHERE n_summary_rows > 1
        UNION ALL SELECT movie_id, 'repeated_metadata' FROM counted WHERE n_metadata_rows > 1
        UNION ALL SELECT movie_id, 'conflicting_summary' FROM plot_summaries
                  GROUP BY movie_id HAVING count(DISTINCT summary) > 1
        UNION ALL SELECT movie_id, 'conflicting_title' FROM movie_metadata
                  GROUP BY movie_id HAVING count(DISTINCT title) > 1
        UNION ALL SELECT movie_id, 'blank_summary' FROM ({PLOTS})
                  WHERE regexp_full_match(coalesce(text, ''), ' *')
        UNION ALL SELECT movie_id, 'blank_title' FROM {DESCRIPTIONS}
                  WHERE regexp_full_match(coalesce(title, ''), ' *'))
    SELECT * FROM problems JOIN counted USING (movie_id)"""

SUMMARY_LENGTHS = f"""
    SELECT coalesce(genre, '(none)') AS genre, len({search_terms_sql("text")}) AS n_terms
    FROM ({PLOTS}) LEFT JOIN {DESCRIPTIONS} USING (movie_id)"""

CORPUS_SIZE = "SELECT count(DISTINCT movie_id) AS n_docs FROM plot_summaries"

SEARCH_TERMS = f"SELECT movie_id, {search_terms_sql('text')} AS terms FROM ({PLOTS})"

TERM_FREQUENCY = f"{INDEX} SELECT * FROM frequencies"

DOCUMENT_FREQUENCY = f"{INDEX} SELECT term, df FROM dictionary"

INVERSE_DOCUMENT_FREQUENCY = f"{INDEX} SELECT * FROM dictionary"

TFIDF_WEIGHTS = f"{INDEX} SELECT term, movie_id, weight FROM postings"

L2_NORMALIZE = f"{INDEX} SELECT movie_id, term, unit FROM postings"

DOCUMENT_VECTORS = f"""{INDEX}
    SELECT movie_id, list(term ORDER BY term) AS terms, list(unit ORDER BY term) AS units,
           max(norm) AS norm
    FROM postings GROUP BY movie_id"""

MOVIE_KEYWORDS = f"""{INDEX}
    SELECT movie_id,
           row_number() OVER (PARTITION BY movie_id ORDER BY round(weight, 6) DESC, term) AS rank,
           title, term, weight
    FROM postings LEFT JOIN {DESCRIPTIONS} USING (movie_id) QUALIFY rank <= 10"""

QUERY_VECTORS = (
    f"{LOGGED_HITS} SELECT query_id AS search_id, term, weight, unit, mode FROM vectors"
)

ROUTE_QUERIES = (
    f"{STANDING_HITS} SELECT query_id, mode, count(*) n_terms FROM vectors GROUP BY ALL"
)

SINGLE_TERM_SCORES = f"""{STANDING_HITS}
    SELECT query_id, movie_id, score FROM scores WHERE mode = 'term'"""

COSINE_SCORES = f"""{STANDING_HITS}
    SELECT query_id, movie_id, score FROM scores WHERE mode = 'cosine' AND score > 0"""

TOP_SINGLE_TERM = f"""{INDEX}
    SELECT term,
           row_number() OVER (
               PARTITION BY term ORDER BY round(weight, 6) DESC, movie_id::VARCHAR DESC) AS rank,
           movie_id, weight
    FROM postings QUALIFY rank <= 10"""

TOP_COSINE = STANDING_HITS + _top_ten_sql("""
    SELECT query_id, movie_id, coalesce(score, 0) AS score
    FROM (SELECT DISTINCT query_id FROM vectors WHERE mode = 'cosine')
    CROSS JOIN (SELECT DISTINCT movie_id FROM postings)
    LEFT JOIN scores USING (query_id, movie_id)""")

BM25_SEARCH = STANDING_HITS + _top_ten_sql("""
    SELECT query_id, movie_id,
           sum(ln(1 + (n_docs - df + 0.5) / (df + 0.5))
               * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / (n_tokens / n_docs)))) AS score
    FROM (SELECT *, sum(tf) OVER (PARTITION BY movie_id)::DOUBLE AS length,
                 sum(tf) OVER ()::DOUBLE AS n_tokens, (SELECT count(*) FROM docs) AS n_docs
          FROM postings)
    JOIN vectors USING (term) GROUP BY ALL""")

SEARCH_LONG_QUERIES = (
    index_ctes("SELECT doc_id AS movie_id, text FROM documents")
    + hit_ctes("SELECT item_id AS query_id, text AS query_text FROM benchmark")
    + f"""
    SELECT query_id AS item_id, rank, movie_id AS doc_id, score
    FROM ({_top_ten_sql("SELECT query_id, movie_id, cosine AS score FROM scores WHERE cosine > 0")})"""
)

PHRASE_SEARCH = rf"""
    WITH docs AS (
        SELECT movie_id, regexp_extract_all(lower(text), '[\pL\pN_]+') AS words FROM ({PLOTS})),
    phrases AS (
        SELECT query_id, regexp_extract_all(lower(query_text), '[\pL\pN_]+') AS words
        FROM search_queries),
    starts AS (
        SELECT query_id, movie_id, d.pos - q.pos AS start
        FROM (SELECT movie_id, generate_subscripts(words, 1) pos, unnest(words) word FROM docs) d
        JOIN (SELECT query_id, len(words) n, generate_subscripts(words, 1) pos, unnest(words) word
              FROM phrases WHERE len(words) > 1) q USING (word)
        GROUP BY ALL HAVING count(*) = max(n))
    SELECT query_id, movie_id, count(*) AS n_matches, min(start) AS first_pos
    FROM starts GROUP BY ALL"""

SEARCH_FACETS = f"""{STANDING_HITS},
    wanted AS (
        SELECT *, count(*) OVER (PARTITION BY query_id) AS n FROM (SELECT DISTINCT * FROM asked)),
    matches AS (
        SELECT query_id, genre, release_date
        FROM (SELECT query_id, movie_id FROM wanted JOIN frequencies USING (term)
              GROUP BY ALL HAVING count(*) = max(n))
        LEFT JOIN {DESCRIPTIONS} USING (movie_id)),
    facets AS (
        SELECT query_id, 'genre' AS facet, genre AS label FROM matches
        UNION ALL
        SELECT query_id, 'decade',
               CASE WHEN regexp_matches(release_date, '^[0-9]{{4}}')
                    THEN left(release_date, 3) || '0' END
        FROM matches)
    SELECT query_id, facet, coalesce(label, '(none)') AS facet_value, count(*) AS n_movies
    FROM facets GROUP BY ALL"""

UNMATCHED_QUERIES = f"""{LOGGED_HITS}
    SELECT coalesce(query_text, '') AS query_text,
           CASE WHEN bool_or(search_id IN (SELECT query_id FROM asked))
                THEN 'unknown_terms' ELSE 'no_terms' END AS reason,
           count(DISTINCT search_id) AS n_searches, count(DISTINCT user_id) AS n_users
    FROM search_log WHERE search_id NOT IN (SELECT query_id FROM vectors) GROUP BY 1"""

SPELLING_SUGGESTIONS = f"""{LOGGED_HITS},
    unknown_terms AS (
        SELECT term, count(DISTINCT query_id) AS n_searches
        FROM asked ANTI JOIN dictionary USING (term) GROUP BY term),
    cuts AS (
        SELECT term, i, left(term, i - 1) || substr(term, i + 1) AS rest
        FROM (SELECT term, unnest(generate_series(1, length(term))) AS i
              FROM (SELECT term FROM unknown_terms UNION SELECT term FROM dictionary))),
    edits(term, suggestion) AS (
        SELECT term, rest FROM cuts
        UNION SELECT rest, term FROM cuts
        UNION SELECT a.term, b.term FROM cuts a JOIN cuts b USING (i, rest)),
    best AS (
        SELECT e.term, suggestion, df FROM edits e JOIN dictionary d ON d.term = suggestion
        QUALIFY row_number() OVER (PARTITION BY e.term ORDER BY df DESC, suggestion) = 1)
    SELECT * FROM unknown_terms LEFT JOIN best USING (term)"""

SEARCH_QUALITY = f"""{STANDING_HITS}
    SELECT query_id, count(*) AS n_relevant, count(rank) AS n_found,
           count(rank) / 10 AS precision_at_10, count(rank) / count(*) AS recall,
           coalesce(1 / min(rank), 0) AS reciprocal_rank
    FROM (SELECT DISTINCT query_id, opened_movie_id AS movie_id
          FROM queries JOIN search_log USING (query_text) WHERE opened_movie_id IS NOT NULL)
    LEFT JOIN hits USING (query_id, movie_id) GROUP BY query_id"""

ALL_COSINES = f"""{INDEX}
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, sum(a.unit * b.unit) AS score
    FROM postings a JOIN postings b USING (term)
    WHERE a.movie_id != b.movie_id GROUP BY ALL HAVING score > 0"""

SIMILAR_MOVIE_PAIRS = f"""
    SELECT * FROM ({ALL_COSINES}) WHERE movie_a < movie_b AND round(score, 6) >= 0.5"""

SIMILAR_MOVIE_GROUPS = f"""{INDEX},
    plots AS (
        SELECT movie_id, list((term, tf) ORDER BY term) AS terms
        FROM postings WHERE norm > 0 GROUP BY movie_id),
    members AS (
        SELECT movie_id, min(movie_id) OVER equals AS leader, count(*) OVER equals AS n
        FROM plots WINDOW equals AS (PARTITION BY terms))
    SELECT movie_a, movie_b, 'similar' AS kind, score, a.n AS n_a, b.n AS n_b
    FROM ({SIMILAR_MOVIE_PAIRS})
    JOIN members a ON a.movie_id = movie_a AND a.leader = movie_a
    JOIN members b ON b.movie_id = movie_b AND b.leader = movie_b
    UNION ALL
    SELECT leader, movie_id, 'copy', 1, n, n FROM members WHERE movie_id != leader"""

QUERY_COMPLETIONS = rf"""{INDEX},
    phrases AS (
        SELECT trim(regexp_replace(lower(query_text), '[ \t\r\n]+', ' ', 'g'), ' ') AS phrase,
               count(DISTINCT user_id) AS n_users, count(DISTINCT search_id) AS n_searches
        FROM search_log WHERE query_text IS NOT NULL GROUP BY ALL),
    answerable AS (
        SELECT phrase FROM (SELECT phrase, unnest({search_terms_sql("phrase")}) AS term FROM phrases)
        JOIN dictionary USING (term))
    SELECT left(phrase, size) AS typed,
           row_number() OVER (
               PARTITION BY typed ORDER BY n_users DESC, n_searches DESC, phrase) AS rank,
           phrase, n_users, n_searches
    FROM phrases, range(1, 21) sizes(size)
    WHERE size <= length(phrase) AND phrase IN (FROM answerable) QUALIFY rank <= 10"""

_WIDENED_SCORES = """
    SELECT query_id, movie_id, sum(share * unit) AS score
    FROM widened JOIN postings USING (term) GROUP BY ALL"""

EXPANDED_SEARCH = f"""{STANDING_HITS},
    firsts AS (
        SELECT query_id, movie_id, count(*) OVER (PARTITION BY query_id) AS n_hits
        FROM hits WHERE rank <= 5),
    means AS (
        SELECT query_id, term, sum(unit / n_hits) AS mean
        FROM firsts JOIN postings USING (movie_id) WHERE unit > 0 GROUP BY ALL),
    moved AS (
        SELECT query_id, term, unit + 0.75 * coalesce(mean, 0) AS weight
        FROM vectors LEFT JOIN means USING (query_id, term) WHERE unit > 0
        UNION ALL
        SELECT query_id, term, 0.75 * mean FROM means ANTI JOIN vectors USING (query_id, term)
        QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY round(mean, 6) DESC, term) <= 10),
    widened AS (
        SELECT query_id, term, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY query_id)) AS share
        FROM moved)
    SELECT best.*, hits.rank AS plain_rank
    FROM ({_top_ten_sql(_WIDENED_SCORES)}) best LEFT JOIN hits USING (query_id, movie_id)"""
