"""DuckDB reference SQL for `queries.friends`, written for clarity rather than scale."""


def hash_bucket_sql(key: str, n_buckets: int = 100) -> str:
    """Return a SQL expression for the seeded hash bucket of `key`."""
    return f"(('0x' || left(md5('1:' || {key}), 8))::BIGINT % {n_buckets})::INTEGER"


def _candidates_sql(links: str) -> str:
    return f"""(
        SELECT a.user_id, b.friend_id AS candidate_id, count(*) AS mutual,
               sum(1 / ln(1 + degree)) AS score, first(b.user_id ORDER BY degree, b.user_id) via_id
        FROM {links} a
        JOIN (SELECT *, count(*) OVER (PARTITION BY user_id) AS degree FROM {links}) b
          ON a.friend_id = b.user_id AND a.user_id != b.friend_id
        ANTI JOIN {links} known ON known.user_id = a.user_id AND known.friend_id = b.friend_id
        GROUP BY ALL)"""


def _recommendations_sql(links: str) -> str:
    return f"""(
        SELECT user_id,
               row_number() OVER (PARTITION BY user_id ORDER BY mutual DESC, candidate_id) AS rank,
               candidate_id, mutual
        FROM {_candidates_sql(links)} QUALIFY rank <= 10)"""


LINKS = f"""
    WITH entries AS (
        SELECT user_id, unnest(string_split(friend_ids, ',')) AS friend_id
        FROM friend_lists WHERE friend_ids != ''),
    links AS (SELECT DISTINCT * FROM entries WHERE friend_id != '' AND friend_id != user_id),
    members AS (SELECT user_id FROM friend_lists UNION SELECT friend_id FROM links),
    neighbours AS (SELECT * FROM links UNION SELECT friend_id, user_id FROM links),
    sampled AS (
        SELECT DISTINCT user_id FROM friend_lists WHERE {hash_bucket_sql("user_id")} < 10
        ORDER BY md5('1:' || user_id) LIMIT 10),
    valid_events AS (
        SELECT DISTINCT * FROM friend_events
        WHERE changed_at IS NOT NULL AND change_kind IN ('add', 'remove')
          AND user_id != '' AND friend_id != '' AND user_id != friend_id),
    links_after AS (
        (SELECT * FROM links EXCEPT SELECT user_id, friend_id FROM valid_events)
        UNION
        SELECT user_id, friend_id FROM valid_events GROUP BY ALL
        HAVING last(change_kind ORDER BY changed_at, event_id) = 'add')"""

TAIL_ROWS = "SELECT * FROM friend_lists ORDER BY line_no DESC LIMIT 10"

ADJACENCY_TO_EDGES = f"""{LINKS}
    SELECT a.*, b.user_id IS NOT NULL AS is_returned
    FROM links a LEFT JOIN links b ON b.user_id = a.friend_id AND b.friend_id = a.user_id"""

AUDIT_FRIEND_LISTS = f"""{LINKS},
    written AS (
        SELECT user_id, n_rows, count(friend_id) AS n_entries,
               count(*) FILTER (friend_id = '') AS n_empty,
               count(*) FILTER (friend_id != '' AND friend_id = user_id) AS n_own
        FROM (SELECT user_id, count(*) AS n_rows FROM friend_lists GROUP BY ALL)
        LEFT JOIN entries USING (user_id) GROUP BY user_id, n_rows),
    edges AS (
        SELECT *, friend_id IN (SELECT user_id FROM friend_lists) AS has_row
        FROM ({ADJACENCY_TO_EDGES}))
    SELECT written.*, n_entries - n_empty - n_own - count(friend_id) AS n_repeated,
           count(friend_id) AS n_friends, count(*) FILTER (NOT has_row) AS n_dangling,
           count(*) FILTER (has_row AND NOT is_returned) AS n_one_sided
    FROM written LEFT JOIN edges USING (user_id)
    GROUP BY written.user_id, n_rows, n_entries, n_empty, n_own"""

REVERSE_ADJACENCY = f"""{LINKS}
    SELECT friend_id, count(*) AS n_users, list(user_id ORDER BY user_id) AS user_ids
    FROM links GROUP BY friend_id"""

FOLLOWER_PAGES = f"""{LINKS}
    SELECT friend_id, place // 500 AS page, list(user_id ORDER BY user_id) AS user_ids
    FROM (SELECT *, row_number() OVER (PARTITION BY friend_id ORDER BY user_id) - 1 AS place
          FROM links)
    GROUP BY ALL"""

DEGREE_DISTRIBUTION = f"""{LINKS},
    degrees AS (
        SELECT 'out' AS direction, count(friend_id) AS degree
        FROM members LEFT JOIN links USING (user_id) GROUP BY user_id
        UNION ALL
        SELECT 'in', count(friend_id)
        FROM members m LEFT JOIN links ON friend_id = m.user_id GROUP BY m.user_id)
    SELECT direction, degree, count(*) AS n_members,
           sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
               / (SELECT count(*) FROM members) AS share_at_least
    FROM degrees GROUP BY direction, degree"""

MERGE_FRIEND_EVENTS = f"""{LINKS}
    SELECT user_id, count(friend_id) AS n_friends,
           coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS friend_ids
    FROM (SELECT user_id FROM friend_lists UNION SELECT user_id FROM valid_events)
    LEFT JOIN links_after USING (user_id) GROUP BY user_id"""

SAMPLE_USERS = f"{LINKS} SELECT * FROM sampled"

TWO_HOP_PATHS = f"""{LINKS}
    SELECT a.user_id, count(b.friend_id) AS n_paths
    FROM links a LEFT JOIN links b ON a.friend_id = b.user_id AND a.user_id != b.friend_id
    GROUP BY ALL"""

MUTUAL_COUNTS = f"""{LINKS}
    SELECT user_id, friend_id, is_returned, count(via_id) AS mutual
    FROM ({ADJACENCY_TO_EDGES})
    LEFT JOIN (SELECT a.user_id, a.friend_id AS via_id, b.friend_id
               FROM links a JOIN links b ON a.friend_id = b.user_id) USING (user_id, friend_id)
    GROUP BY ALL"""

EXCLUDE_FRIENDS = f"""{LINKS}
    SELECT user_id, coalesce(sum(mutual), 0)::BIGINT AS n_paths
    FROM (SELECT DISTINCT user_id FROM links) LEFT JOIN {_candidates_sql("links")} USING (user_id)
    GROUP BY user_id"""

TOP_CANDIDATES = f"""{LINKS}
    SELECT user_id, list(candidate_id ORDER BY rank) AS candidate_ids
    FROM {_recommendations_sql("links")} GROUP BY user_id"""

RECOMMEND_FRIENDS_ALL = f"{LINKS} SELECT * FROM {_recommendations_sql('links')}"

RECOMMEND_FRIENDS = f"{RECOMMEND_FRIENDS_ALL} SEMI JOIN sampled USING (user_id)"

RECOMMEND_FRIENDS_WEIGHTED = f"""{LINKS}
    SELECT user_id,
           row_number() OVER (
               PARTITION BY user_id ORDER BY round(score, 6) DESC, candidate_id) AS rank,
           candidate_id, mutual, score, via_id
    FROM {_candidates_sql("links")} QUALIFY rank <= 10"""

REFRESH_RECOMMENDATIONS = f"""{LINKS},
    earlier AS {_recommendations_sql("links")},
    later AS {_recommendations_sql("links_after")}
    SELECT user_id, rank, a.candidate_id AS old_candidate_id, a.mutual AS old_mutual,
           b.candidate_id AS new_candidate_id, b.mutual AS new_mutual
    FROM earlier a FULL JOIN later b USING (user_id, rank)
    WHERE a.candidate_id IS DISTINCT FROM b.candidate_id OR a.mutual IS DISTINCT FROM b.mutual"""

RECOMMENDATION_HIT_RATE = f"""{LINKS},
    new_links(user_id, candidate_id) AS (
        SELECT user_id, friend_id FROM valid_events WHERE change_kind = 'add'
        EXCEPT SELECT * FROM links),
    recommended AS {_recommendations_sql("links")}
    SELECT *, n_hits / nullif(n_recommended, 0) AS precision, n_hits / nullif(n_new, 0) AS recall
    FROM (SELECT k, (SELECT count(*) FROM recommended WHERE rank <= k) AS n_recommended,
                 (SELECT count(*) FROM recommended NATURAL JOIN new_links WHERE rank <= k)
                     AS n_hits,
                 (SELECT count(*) FROM new_links) AS n_new
          FROM generate_series(1, 10) cuts(k))"""

MUTUAL_FRIENDS = f"""{LINKS},
    lists AS (SELECT user_id, list(friend_id) AS friends FROM links GROUP BY ALL),
    pairs(user_a, user_b) AS (SELECT * FROM links INTERSECT SELECT friend_id, user_id FROM links)
    SELECT user_a, user_b, len(list_intersect(a.friends, b.friends)) AS n_mutual,
           list_sort(list_intersect(a.friends, b.friends)) AS mutual_ids
    FROM pairs JOIN lists a ON a.user_id = user_a JOIN lists b ON b.user_id = user_b
    WHERE user_a < user_b"""

TRIANGLE_CLUSTERING = f"""{LINKS},
    closed AS (
        SELECT a.user_id, count(*) AS n
        FROM neighbours a
        JOIN neighbours b ON b.user_id = a.user_id AND a.friend_id < b.friend_id
        JOIN neighbours c ON c.user_id = a.friend_id AND c.friend_id = b.friend_id
        GROUP BY ALL)
    SELECT user_id, count(friend_id) AS degree, coalesce(max(n), 0) AS triangles,
           CASE WHEN degree < 2 THEN 0 ELSE 2 * triangles / (degree * (degree - 1)) END clustering
    FROM members LEFT JOIN neighbours USING (user_id) LEFT JOIN closed USING (user_id)
    GROUP BY user_id"""

RECOMMENDATION_REASONS = f"""{LINKS},
    best AS {_recommendations_sql("links")},
    go_betweens AS (
        SELECT a.user_id, b.friend_id AS candidate_id,
               list(b.user_id ORDER BY degree, b.user_id)[:3] AS via_ids
        FROM links a
        JOIN (SELECT *, count(*) OVER (PARTITION BY user_id) AS degree FROM links) b
          ON a.friend_id = b.user_id
        GROUP BY a.user_id, b.friend_id)
    SELECT best.*, via_ids, listed.user_id IS NOT NULL AS lists_user,
           back.user_id IS NOT NULL AS is_reciprocal
    FROM best JOIN go_betweens USING (user_id, candidate_id)
    LEFT JOIN links listed ON listed.user_id = best.candidate_id AND listed.friend_id = best.user_id
    LEFT JOIN best back ON back.user_id = best.candidate_id AND back.candidate_id = best.user_id"""
