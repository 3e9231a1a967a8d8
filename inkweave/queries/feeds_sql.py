"""DuckDB reference SQL for `queries.feeds`, written for clarity rather than scale."""

from inkweave.queries.friends_sql import TOP_CANDIDATES
from inkweave.queries.search_sql import PLOTS

_CSV_FIELD = '("([^"]|"")*"|[^",][^,]*|)'

_JUDGED_LINES = rf"""
    WITH files AS (
        SELECT *, regexp_replace(coalesce(body, ''), '^\x{{FEFF}}', '') AS text FROM upload_files),
    lines AS (
        SELECT feed, file_id, generate_subscripts(parts, 1) - 1 AS line_no,
               rtrim(unnest(parts), chr(13) || chr(10)) AS line
        FROM (SELECT *, regexp_extract_all(text, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+') AS parts
              FROM files)),
    judged AS (
        SELECT *,
               feed NOT IN ('book', 'queries', 'summaries', 'titles', 'friends', 'messages')
                   OR (feed = 'messages' AND (line_no = 0 OR line = '')) AS is_skipped,
               len(string_split(line, chr(9))) AS n_fields,
               CASE WHEN is_skipped THEN NULL
                    WHEN feed IN ('summaries', 'friends') AND n_fields < 2
                    THEN 'fewer than 2 fields'
                    WHEN feed = 'titles' AND n_fields < 3 THEN 'fewer than 3 fields'
                    WHEN feed = 'messages'
                         AND NOT regexp_full_match(line, '{_CSV_FIELD},{_CSV_FIELD}')
                    THEN 'not two well-formed fields' END AS reason
        FROM lines)"""

REJECTED_UPLOADS = f"""{_JUDGED_LINES}
    SELECT feed, file_id, line_no, line, reason FROM judged WHERE reason IS NOT NULL"""

AUDIT_UPLOADS = rf"""{_JUDGED_LINES},
    counts AS (
        SELECT file_id, count(line) AS n_lines, count(reason) AS n_rejected,
               count(*) FILTER (is_skipped) AS n_skipped
        FROM files LEFT JOIN judged USING (file_id) GROUP BY file_id)
    SELECT file_id, feed, n_lines, n_lines - n_rejected - n_skipped AS n_accepted, n_rejected,
           n_skipped,
           concat_ws('+', if(regexp_matches(text, '\r([^\n]|$)'), 'CR', NULL),
                     if(regexp_matches(text, '\r\n'), 'CRLF', NULL),
                     if(regexp_matches(text, '(^|[^\r])\n'), 'LF', NULL)) AS line_ends,
           coalesce(body != text, false) AS has_byte_order_mark,
           if(body != '', nullif(min(file_id) OVER (PARTITION BY feed, body), file_id), NULL)
               AS copy_of
    FROM files JOIN counts USING (file_id)"""

EXPORT_SUMMARIES = rf"""
    SELECT movie_id, text AS summary FROM ({PLOTS})
    WHERE NOT regexp_matches(text, '[\t\r\n]|^\x{{FEFF}}')"""

EXPORT_RECOMMENDATIONS = rf"""
    SELECT * FROM ({TOP_CANDIDATES})
    WHERE NOT regexp_matches(user_id || ',' || array_to_string(candidate_ids, ','),
                             '[\t\r\n]|^\x{{FEFF}}')"""

EXPORT_MESSAGES = r"""
    SELECT category, message FROM (SELECT DISTINCT * FROM text_messages)
    WHERE regexp_full_match(category, '[^\r\n]+')
      AND (message IS NULL OR regexp_full_match(message, '[^\r\n]+'))"""
