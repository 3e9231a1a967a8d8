"""DuckDB reference SQL for `queries.messages`, written for clarity rather than scale."""

from inkweave.queries.friends_sql import LINKS, hash_bucket_sql
from inkweave.queries.search_sql import (
    DESCRIPTIONS,
    PLOTS,
    search_terms_sql,
    remove_stop_words_sql,
)

_TOKENS = "regexp_extract_all(lower(coalesce(message, '')), '[a-z_]+')"

MESSAGES = f"""
    WITH messages AS (
        SELECT *, {remove_stop_words_sql(_TOKENS)} AS terms
        FROM (SELECT DISTINCT * FROM text_messages)),
    categories AS (
        SELECT category, count(*) AS n_messages,
               row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS label
        FROM messages WHERE category IS NOT NULL AND message IS NOT NULL GROUP BY category),
    examples AS (
        SELECT message_id AS id, category, label::INTEGER AS label, terms
        FROM messages JOIN categories USING (category) WHERE label < 2 AND len(terms) > 0)"""


def _naive_bayes_ctes(
    train_sql: str,
    test_sql: str,
    alpha: float = 1,
    total: str = "n_docs",
    ties: str = "DESC",
) -> str:
    """Build CTEs that fit Naive Bayes on `train_sql` and predict on `test_sql`.

    The result starts with a comma so that it can be appended to an existing WITH clause.
    """
    return f""",
    train AS ({train_sql}),
    test AS ({test_sql}),
    classes AS (
        SELECT label, category, count(*) AS n_docs, sum(len(terms))::BIGINT AS n_tokens,
               count(*) / (SELECT count(*) FROM train) AS prior
        FROM train GROUP BY label, category),
    counts AS (
        SELECT label, term, count(*) AS n FROM (SELECT label, unnest(terms) AS term FROM train)
        GROUP BY ALL),
    vocabulary AS (SELECT term, count(*) OVER () AS n_terms FROM counts GROUP BY term),
    model AS (
        SELECT label, term, category, coalesce(n, 0) AS n,
               (coalesce(n, 0) + {alpha}::DOUBLE) / ({total} + {alpha} * n_terms) AS p, prior
        FROM classes CROSS JOIN vocabulary LEFT JOIN counts USING (label, term)),
    evidence AS (
        SELECT id, term, label, count(*) AS tf, p
        FROM (SELECT id, unnest(terms) AS term FROM test) JOIN model USING (term) GROUP BY ALL),
    scores AS (
        SELECT id, label, category, ln(prior) + coalesce(sum(tf * ln(p)), 0) AS score
        FROM (SELECT id FROM test) CROSS JOIN classes LEFT JOIN evidence USING (id, label)
        GROUP BY id, label, category, prior),
    winners AS (
        SELECT id, label AS prediction, category AS predicted_category, score FROM scores
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY round(score, 6) DESC, label {ties}) = 1),
    both_scores AS (
        SELECT id, max(score) FILTER (label::VARCHAR = '0') AS score_0,
               max(score) FILTER (label::VARCHAR = '1') AS score_1
        FROM scores GROUP BY id),
    predictions AS (
        SELECT * FROM test LEFT JOIN both_scores USING (id) LEFT JOIN winners USING (id))"""


_TRAIN = f"SELECT * FROM examples WHERE {hash_bucket_sql('id')} < 70"
_TEST = f"SELECT * FROM examples WHERE {hash_bucket_sql('id')} >= 70"
_HELD_OUT = MESSAGES + _naive_bayes_ctes(_TRAIN, _TEST)
FULL_MODEL = MESSAGES + _naive_bayes_ctes(
    "FROM examples", "SELECT message_id AS id, * FROM messages"
)

CLASSIFY_TEXT = f"""{_HELD_OUT}
    SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
           (SELECT count(*) FROM vocabulary) AS n_terms,
           count(*) FILTER (prediction = label) AS n_correct,
           n_correct / nullif(n_test, 0) AS accuracy
    FROM predictions"""

TRAIN_SPAM_MODEL = f"{FULL_MODEL} SELECT * FROM model"

SCORE_UNLABELLED_MESSAGES = f"""{FULL_MODEL}
    SELECT message_id, score_0, score_1, predicted_category FROM predictions
    WHERE category IS NULL"""

BACKTEST_FILTER = f"""{MESSAGES},
    dated AS (
        SELECT id, label, e.terms, make_timestamp(epoch_us(sent_at))::DATE AS day
        FROM examples e JOIN messages ON id = message_id WHERE sent_at IS NOT NULL),
    train AS (
        SELECT days.day, label, terms
        FROM (SELECT DISTINCT day FROM dated) days JOIN dated ON dated.day < days.day),
    classes AS (
        SELECT day, label AS class, count(*) AS n_docs,
               sum(count(*)) OVER (PARTITION BY day)::BIGINT AS n_train
        FROM train GROUP BY day, label),
    counts AS (
        SELECT day, label AS class, term, count(*) AS n
        FROM (SELECT day, label, unnest(terms) AS term FROM train) GROUP BY ALL),
    vocabulary AS (
        SELECT day, term, count(*) OVER (PARTITION BY day) AS n_terms
        FROM counts GROUP BY day, term),
    scores AS (
        SELECT id, day, label, class, n_train, count(*) AS n_tokens, count(n_terms) AS n_known,
               ln(n_docs / n_train)
                   + coalesce(sum(ln((coalesce(n, 0) + 1) / (n_docs + n_terms))), 0) AS score
        FROM (SELECT id, day, label, unnest(terms) AS term FROM dated)
        LEFT JOIN classes USING (day) LEFT JOIN vocabulary USING (day, term)
        LEFT JOIN counts USING (day, class, term)
        GROUP BY id, day, label, class, n_docs, n_train),
    verdicts AS (
        SELECT * FROM scores
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, class DESC) = 1)
    SELECT day, coalesce(max(n_train), 0) AS n_train, coalesce(max(n_terms), 0) AS n_terms,
           count(*) AS n_messages, count(*) FILTER (class = label) AS n_correct,
           count(*) FILTER (class < label) AS n_missed,
           count(*) FILTER (class > label) AS n_blocked,
           count(class) FILTER (n_known = 0) AS n_by_prior,
           1 - sum(n_known) / sum(n_tokens) AS unknown_share
    FROM verdicts LEFT JOIN (SELECT DISTINCT day, n_terms FROM vocabulary) USING (day)
    GROUP BY day"""

TRAIN_TEST_SPLIT = f"""
    SELECT DISTINCT message_id, {hash_bucket_sql("message_id")} AS bucket,
           CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS split
    FROM text_messages"""

ASSIGN_ROW_IDS = """
    SELECT message_id, row_number() OVER (ORDER BY sent_at NULLS LAST, message_id) - 1 AS row_id
    FROM (SELECT DISTINCT * FROM text_messages)"""

REGEX_TOKENS = f"SELECT DISTINCT message_id, {_TOKENS} AS tokens FROM text_messages"

REMOVE_STOP_WORDS = f"{MESSAGES} SELECT message_id, terms FROM messages"

DROP_EMPTY_MESSAGES = f"{REMOVE_STOP_WORDS} WHERE len(terms) > 0"

INDEX_LABELS = f"{MESSAGES} SELECT * FROM categories"

KEEP_TOP_LABELS = f"""{MESSAGES}
    SELECT message_id, category, message FROM messages JOIN categories USING (category)
    WHERE label < 2 AND message IS NOT NULL"""

PREPARE_MESSAGES = (
    f"{MESSAGES} SELECT id AS message_id, category, label, terms FROM examples"
)

EXPLODE_TERMS = f"""{MESSAGES}
    SELECT id AS message_id, label, generate_subscripts(terms, 1) - 1 AS pos, unnest(terms) AS term
    FROM examples"""

MESSAGE_POSTINGS = (
    f"SELECT term, message_id, count(*) AS tf FROM ({EXPLODE_TERMS}) GROUP BY ALL"
)

CLASS_PRIORS = f"{_HELD_OUT} SELECT * FROM classes"

VOCABULARY = f"{_HELD_OUT} SELECT * FROM vocabulary"

CLASS_TERM_COUNTS = f"{_HELD_OUT} SELECT * FROM counts"

SMOOTHED_COUNTS = f"{_HELD_OUT} SELECT label, term, n + 1 AS smoothed FROM model"

TERM_LIKELIHOODS = f"{_HELD_OUT} SELECT label, term, p FROM model"

TOKEN_LIKELIHOODS = (
    f"{_HELD_OUT} SELECT id AS message_id, term, label, tf, p FROM evidence"
)

CLASS_SCORES = f"{_HELD_OUT} SELECT id AS message_id, label, score FROM scores"

SCORE_MATRIX = f"""{_HELD_OUT}
    SELECT id AS message_id, label, score_0, score_1, prediction FROM predictions"""

PRIOR_FALLBACK = f"{SCORE_MATRIX} ANTI JOIN evidence USING (id)"

PREDICT_LABELS = (
    f"{_HELD_OUT} SELECT id AS message_id, label, prediction FROM predictions"
)

ACCURACY = " UNION ALL ".join(
    f"""({MESSAGES}{_naive_bayes_ctes(_TRAIN, _TEST, total=total)}
    SELECT '{denominator}' AS denominator, count(*) AS n_test,
           count(*) FILTER (prediction = label) AS n_correct,
           n_correct / nullif(n_test, 0) AS accuracy
    FROM predictions)"""
    for denominator, total in (("documents", "n_docs"), ("tokens", "n_tokens"))
)

CLASSIFIER_REPORT = f"""{_HELD_OUT}
    SELECT wanted AS label, count(*) FILTER (p.label = wanted) AS n_true,
           count(*) FILTER (prediction = wanted) AS n_predicted,
           count(*) FILTER (p.label = wanted AND prediction = wanted) AS n_correct,
           n_correct / nullif(n_predicted, 0) AS precision, n_correct / nullif(n_true, 0) AS recall
    FROM (VALUES (0), (1)) sides(wanted) LEFT JOIN predictions p ON true GROUP BY wanted"""

THRESHOLD_CURVE = f"""{_HELD_OUT},
    verdicts AS (
        SELECT threshold::INTEGER AS threshold, label,
               round(score_1 - score_0, 6) >= threshold AS flagged
        FROM generate_series(-20, 20) cuts(threshold) LEFT JOIN predictions ON true
        WHERE (SELECT count(*) FROM classes) = 2)
    SELECT threshold,
           count(*) FILTER (label = 1 AND flagged) AS tp,
           count(*) FILTER (label = 1 AND NOT flagged) AS fn,
           count(*) FILTER (label = 0 AND flagged) AS fp,
           count(*) FILTER (label = 0 AND NOT flagged) AS tn
    FROM verdicts GROUP BY threshold"""


def _fold_accuracy_sql(denominator: str, alpha: float, fold: int) -> str:
    ctes = _naive_bayes_ctes(
        f"SELECT * FROM examples WHERE {hash_bucket_sql('id', 5)} != {fold}",
        f"SELECT * FROM examples WHERE {hash_bucket_sql('id', 5)} = {fold}",
        alpha,
        "n_docs" if denominator == "documents" else "n_tokens",
    )
    return f"""(
        WITH {ctes.lstrip(",")}
        SELECT '{denominator}' AS denominator, {alpha}::DOUBLE AS alpha, {fold} AS fold,
               count(*) AS n_test, count(*) FILTER (prediction = label) AS n_correct,
               n_correct / n_test AS accuracy
        FROM predictions HAVING count(*) > 0)"""


CROSS_VALIDATE_SMOOTHING = MESSAGES + " UNION ALL ".join(
    _fold_accuracy_sql(denominator, alpha, fold)
    for denominator in ("documents", "tokens")
    for alpha in (0.25, 0.5, 1, 2)
    for fold in range(5)
)

INDICATIVE_TERMS = f"""{FULL_MODEL}
    SELECT a.label,
           row_number() OVER (
               PARTITION BY a.label ORDER BY round(ln(a.p / b.p), 6) DESC, term) AS rank,
           term, a.n, ln(a.p / b.p) AS log_ratio
    FROM model a JOIN model b USING (term) WHERE a.label != b.label QUALIFY rank <= 50"""

SPAM_SENDER_REPORT = f"""{FULL_MODEL}
    SELECT sender_id, count(*) AS n_messages,
           count(*) FILTER (coalesce(category, predicted_category) = 'spam') AS n_spam,
           n_spam / count(*) AS spam_share, count(DISTINCT recipient_id) AS n_recipients,
           count(*) FILTER (recipient_id IS NOT NULL AND user_id IS NULL) AS n_to_strangers
    FROM predictions
    LEFT JOIN ({LINKS} SELECT * FROM links) ON user_id = recipient_id AND friend_id = sender_id
    WHERE sender_id IS NOT NULL GROUP BY sender_id"""

CLASSIFY_GENRES = f"""
    WITH examples AS (
        SELECT * FROM (
            SELECT movie_id AS id, genre AS category, genre AS label, {search_terms_sql("text")} AS terms
            FROM ({PLOTS}) JOIN {DESCRIPTIONS} USING (movie_id))
        WHERE category IS NOT NULL AND len(terms) > 0)
    {_naive_bayes_ctes(_TRAIN, _TEST, total="n_tokens", ties="ASC")}
    SELECT id AS movie_id, category AS genre, predicted_category AS predicted_genre, score
    FROM predictions"""

AUDIT_LABELS = f"""{MESSAGES},
    uses AS (
        SELECT id, label, term, count(*) AS tf
        FROM (SELECT id, label, unnest(terms) AS term FROM examples) GROUP BY ALL),
    counts AS (SELECT label, term, sum(tf) AS n FROM uses GROUP BY ALL),
    users AS (SELECT term, count(*) AS n_users FROM uses GROUP BY term),
    vocabularies AS (
        SELECT id, (SELECT count(*) FROM users) - count(*) FILTER (n_users = 1) AS n_terms
        FROM uses JOIN users USING (term) GROUP BY id),
    others AS (
        SELECT id, c.label, c.category, c.label = e.label AS is_own,
               size - is_own::INTEGER AS n_docs
        FROM examples e, (SELECT label, category, count(*) AS size FROM examples GROUP BY ALL) c
        WHERE n_docs > 0),
    scores AS (
        SELECT id, is_own, category,
               ln(n_docs / (SELECT count(*) - 1 FROM examples)) + coalesce(sum(
                   tf * ln((coalesce(n, 0) - if(is_own, tf, 0) + 1) / (n_docs + n_terms))),
                   0) AS score
        FROM others JOIN vocabularies USING (id)
             LEFT JOIN (SELECT id, term, tf FROM uses JOIN users USING (term) WHERE n_users > 1)
                 USING (id)
             LEFT JOIN counts USING (label, term)
        GROUP BY id, is_own, category, n_docs)
    SELECT id AS message_id, own.category, other.category AS suggested_category,
           other.score - own.score AS margin,
           row_number() OVER (ORDER BY round(margin, 6) DESC, id) AS rank
    FROM scores own JOIN scores other USING (id)
    WHERE own.is_own AND NOT other.is_own AND round(margin, 6) > 0"""
