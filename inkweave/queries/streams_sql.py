"""DuckDB batch SQL for the expected results of `queries.streams` once all input is processed."""

from inkweave.queries.books_sql import mention_ctes
from inkweave.queries.feeds_sql import AUDIT_UPLOADS
from inkweave.queries.friends_sql import LINKS
from inkweave.queries.messages_sql import FULL_MODEL, MESSAGES
from inkweave.queries.search_sql import EDITED_INDEX, LOGGED_HITS, search_terms_sql

STREAM_SPAM_FILTER = (
    f"{FULL_MODEL} SELECT message_id, predicted_category FROM predictions"
)

STREAM_MODEL_COUNTS = f"""{MESSAGES},
    used AS (
        SELECT category, message_id, unnest(terms) AS term,
               count(*) OVER (PARTITION BY category) AS category_messages
        FROM messages WHERE category IS NOT NULL AND len(terms) > 0)
    SELECT category, term, count(*) AS n, count(DISTINCT message_id) AS n_messages,
           category_messages
    FROM used GROUP BY ALL"""

STREAM_SEARCH = f"""{LOGGED_HITS}
    SELECT query_id AS search_id, coalesce(mode, 'none') AS mode, movie_id, score
    FROM queries LEFT JOIN (SELECT * FROM hits WHERE rank = 1) USING (query_id)"""

STREAM_QUERY_ALERTS = f"""
    WITH standing AS MATERIALIZED (
        SELECT query_id, {search_terms_sql("query_text")} AS wanted FROM search_queries),
    upserts AS MATERIALIZED (
        SELECT DISTINCT edit_id, movie_id, edited_at, {search_terms_sql("summary")} AS held
        FROM summary_edits
        WHERE movie_id IS NOT NULL AND edited_at IS NOT NULL AND change_kind = 'upsert')
    SELECT query_id, edit_id, movie_id, edited_at
    FROM standing JOIN upserts ON len(wanted) > 0 AND list_has_all(held, wanted)"""

STREAM_DOCUMENT_FREQUENCY = f"{EDITED_INDEX} SELECT term, df, idf FROM dictionary"

STREAM_QUERY_TRENDS = f"""
    WITH used AS (
        SELECT search_id, floor(epoch(searched_at) / 21600)::BIGINT AS quarter_day,
               unnest({search_terms_sql("query_text")}) AS term
        FROM search_log WHERE searched_at IS NOT NULL),
    counted AS (
        SELECT to_timestamp((quarter_day - back) * 21600) AS window_start, term,
               count(DISTINCT search_id) AS n_searches
        FROM used, generate_series(0, 3) windows(back) GROUP BY ALL)
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY n_searches DESC, term) AS rank,
           term, n_searches
    FROM counted QUALIFY rank <= 10"""

STREAM_SEARCH_SESSIONS = """
    WITH searches AS (
        SELECT *, coalesce(epoch_us(searched_at) - epoch_us(lag(searched_at) OVER (
                      PARTITION BY user_id ORDER BY searched_at)) > 1800000000, true) AS is_start
        FROM (SELECT DISTINCT * FROM search_log)
        WHERE user_id IS NOT NULL AND searched_at IS NOT NULL)
    SELECT user_id, min(searched_at) AS session_start, max(searched_at) AS session_end,
           count(*) AS n_searches, count(DISTINCT query_text) AS n_texts,
           count(opened_movie_id) AS n_opened
    FROM (SELECT *, count_if(is_start) OVER (PARTITION BY user_id ORDER BY searched_at) AS visit
          FROM searches)
    GROUP BY user_id, visit"""

STREAM_ENTITY_COUNTS = (
    mention_ctes(r"""
    SELECT file_id AS book_id, regexp_replace(body, '^\x{FEFF}', '') AS body
    FROM upload_files WHERE feed = 'book'""")
    + "SELECT entity, count(*) AS n, count(DISTINCT book_id) AS n_books FROM mentions GROUP BY ALL"
)

STREAM_FRIEND_COUNTS = f"""{LINKS}
    SELECT user_id, count(*) FILTER (outgoing) AS n_friends,
           count(*) FILTER (NOT outgoing) AS n_listed_by
    FROM (SELECT user_id, true AS outgoing FROM links_after
          UNION ALL SELECT friend_id, false FROM links_after)
    GROUP BY user_id"""

STREAM_NEW_FRIEND_MESSAGES = f"""{LINKS}
    SELECT event_id, user_id, friend_id, count(DISTINCT message_id) AS n_messages,
           min(sent_at) AS first_sent_at
    FROM valid_events LEFT JOIN text_messages
      ON sender_id = user_id AND recipient_id = friend_id
     AND epoch_us(sent_at) - epoch_us(changed_at) BETWEEN 0 AND 3600000000
    WHERE change_kind = 'add' GROUP BY ALL"""

STREAM_UPLOADS = AUDIT_UPLOADS
