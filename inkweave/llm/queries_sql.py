"""DuckDB reference queries for the `llm.queries` results that can be expressed in plain SQL.

These are written for clarity rather than scale.
"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, coalesce(list_sum(list_transform(
            list_zip(q.vector, c.vector), lambda pair: pair[1] * pair[2])), 0)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 20"""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)),
            lambda i: concat_ws(
                ' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4]))) AS shingle
        FROM texts WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n
        FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
    reached(doc_id, member) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION
        SELECT doc_id, other FROM reached JOIN links ON one = member)
    SELECT doc_id, n AS n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

ARCHIVE_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits
        FROM pages),
    stored AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS response FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ('0b' || substr(bits, 5 * i + 1, 5))::INTEGER]), '') AS payload_digest,
           if(page_id = response, 'response', 'revisit') AS record_type,
           nullif(response, page_id) AS refers_to
    FROM stored"""
