"""DuckDB reference SQL for the queries in ``feed``."""

from tagtide.plans import shared_sql
from tagtide.plans.shared_sql import (
    FEED,
    FEED_POSTS,
    IN_NORTH_AMERICA,
    IN_WIDE_BOX,
    TRANSMITTED_LINES,
    with_sentiment,
)

_IS_BLANK = r"regexp_full_match(raw_line, '[ \t\r\n]*')"
_POST_FIELDS = "id, ts, lang, lon, lat, text, user_id"

CLASSIFY_MESSAGES = f"""
    SELECT msg_id,
           CASE WHEN {_IS_BLANK} THEN 'blank'
                WHEN NOT json_valid(raw_line) THEN 'malformed'
                WHEN text IS NOT NULL THEN 'ok'
                WHEN list_contains(keys, 'text') THEN 'bad_text'
                ELSE 'no_text' END AS status,
           CASE WHEN list_contains(keys, 'text') THEN NULL
                WHEN list_contains(keys, 'delete') THEN 'delete'
                WHEN list_contains(keys, 'limit') THEN 'limit'
                WHEN list_contains(keys, 'warning') THEN 'warning' END AS notice
    FROM {FEED}"""

INGEST_FEED = f"SELECT msg_id, received_at, {_POST_FIELDS} FROM {FEED_POSTS}"

RELAY_FEED_LINES = f"""
    SELECT msg_id, CAST(generate_subscripts(lines, 1) AS INT) AS line_no, unnest(lines) AS line
    FROM (SELECT msg_id, {TRANSMITTED_LINES} AS lines FROM {FEED_POSTS}
          WHERE lang = 'en' AND (contains(text, '#') OR {IN_WIDE_BOX}))"""

NEGATIVE_POST_AUDIT = f"""
    SELECT msg_id, text, polarity, subjectivity FROM {with_sentiment(FEED_POSTS)}
    WHERE lang = 'en' AND (contains(text, '#') OR {IN_NORTH_AMERICA}) AND polarity < 0"""

MERGE_FEED_INTO_ARCHIVE = f"""
    WITH feed AS {FEED},
    versions AS (
        SELECT {_POST_FIELDS}, received_at, 'archive' AS origin, NULL AS msg_id FROM posts
        UNION ALL
        SELECT {_POST_FIELDS}, received_at, 'feed', msg_id
        FROM feed WHERE text IS NOT NULL AND id IS NOT NULL)
    SELECT * EXCLUDE (msg_id) FROM versions
    WHERE id NOT IN (SELECT deleted_id FROM feed WHERE deleted_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY received_at DESC, origin = 'feed' DESC, msg_id DESC) = 1"""

FIRST_DELIVERIES = f"SELECT * FROM {shared_sql.FIRST_DELIVERIES}"

CONNECTION_HEALTH = f"""
    SELECT *, post_count / nullif(post_count + withheld, 0) AS coverage
    FROM (SELECT connection_id, min(received_at) AS opened_at, max(received_at) AS closed_at,
                 count(*) AS line_count,
                 count(*) FILTER ({_IS_BLANK}) AS keep_alives,
                 count(*) FILTER (object IS NULL AND NOT {_IS_BLANK}) AS unreadable,
                 count(text) AS post_count,
                 count(*) FILTER (list_contains(keys, 'warning')) AS warning_count,
                 coalesce(max(withheld), 0) AS withheld
          FROM {FEED} GROUP BY connection_id)"""

FEED_STALLS = f"""
    WITH feed AS {FEED},
    gaps AS (
        SELECT msg_id, connection_id, received_at AS stalled_at,
               epoch_us(lead(received_at) OVER arrival) - epoch_us(received_at) AS gap_us
        FROM feed WINDOW arrival AS (PARTITION BY connection_id ORDER BY received_at, msg_id))
    SELECT *, EXISTS (
        SELECT 1 FROM feed
        WHERE feed.connection_id = gaps.connection_id AND list_contains(keys, 'warning')
          AND (received_at, feed.msg_id) <= (stalled_at, gaps.msg_id)
          AND received_at >= stalled_at - INTERVAL 5 MINUTE) AS warned
    FROM gaps WHERE gap_us > 90000000"""
