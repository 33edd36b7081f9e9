"""DuckDB reference SQL for the queries in ``copies``."""

from tagtide.plans.shared_sql import FIRST_DELIVERIES, LINES

_RELAYED_TEXTS = (
    "(SELECT *, line AS tweet FROM relay_lines WHERE port = 9008 AND line <> '')"
)
_DISTINCT_POSTS = """(
    SELECT DISTINCT text, user_id, ts FROM posts
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND text <> '')"""

REPEATED_LINE_COUNTS = f"""
    SELECT tweet, count(*) AS tweet_count, count(DISTINCT id) AS post_count
    FROM (SELECT id, unnest({LINES}) AS tweet FROM posts) GROUP BY tweet HAVING count(*) > 2"""

REPEAT_ALERTS = f"""
    SELECT tweet, min(received_at) OVER arrival AS first_seen, line_id, received_at AS alerted_at
    FROM {_RELAYED_TEXTS} WINDOW arrival AS (PARTITION BY tweet ORDER BY received_at, line_id)
    QUALIFY row_number() OVER arrival = 3"""

EXPIRING_LINE_COUNTS = f"""
    WITH marked AS (
        SELECT *, received_at - INTERVAL 10 MINUTE
                  > lag(received_at) OVER (PARTITION BY tweet ORDER BY received_at) AS opens
        FROM {_RELAYED_TEXTS}),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tweet ORDER BY received_at) AS run
        FROM marked)
    SELECT tweet, count(*) AS tweet_count, min(received_at) AS first_seen,
           max(received_at) AS last_seen,
           max(received_at) + INTERVAL 10 MINUTE
               < (SELECT max(received_at) FROM relay_lines WHERE port = 9008) AS expired
    FROM numbered GROUP BY tweet, run HAVING count(*) > 2"""

REPOST_SPREAD = rf"""
    WITH cores AS (
        SELECT *, array_to_string(list_filter(
                      regexp_split_to_array(
                          regexp_replace(text, '^(RT @[A-Za-z0-9_]+: )+', ''), '[ \t\r\n]'),
                      lambda piece: NOT regexp_matches(piece, '^(https?://|$)')), ' ') AS core_text
        FROM {FIRST_DELIVERIES} WHERE ts IS NOT NULL)
    SELECT core_text, count(*) AS post_count, count(DISTINCT text) AS wording_count,
           count(DISTINCT user_id) AS author_count, first(id ORDER BY ts, id) AS first_id,
           min(ts) AS first_ts, list(ts ORDER BY ts)[3] AS third_ts, max(ts) AS last_ts
    FROM cores WHERE core_text <> '' GROUP BY core_text HAVING count(*) > 2"""

COORDINATED_COPIES = f"""
    WITH crowds AS (
        SELECT this.text, this.ts, count(DISTINCT other.user_id) AS crowd
        FROM {_DISTINCT_POSTS} AS this JOIN {_DISTINCT_POSTS} AS other
          ON other.text = this.text AND other.ts BETWEEN this.ts - INTERVAL 10 MINUTE AND this.ts
        GROUP BY ALL)
    SELECT text, max(crowd) AS peak_authors, first(ts ORDER BY crowd DESC, ts) AS peak_at,
           min(ts) AS flagged_at
    FROM crowds WHERE crowd >= 3 GROUP BY text"""

ACCOUNT_COPY_SHARES = f"""
    WITH marked AS (
        SELECT user_id, first_value(user_id) OVER arrival = user_id AS is_own,
               count(*) OVER (PARTITION BY text) > 2 AND row_number() OVER arrival > 1 AS is_copy
        FROM {FIRST_DELIVERIES} WHERE user_id IS NOT NULL AND text <> ''
        WINDOW arrival AS (PARTITION BY text ORDER BY received_at, id))
    SELECT user_id, count(*) AS post_count, count(*) FILTER (is_copy AND is_own) AS own_copies,
           count(*) FILTER (is_copy AND NOT is_own) AS foreign_copies,
           count(*) FILTER (is_copy) / count(*) AS copy_share
    FROM marked GROUP BY user_id HAVING bool_or(is_copy)"""

COPY_RINGS = f"""
    WITH RECURSIVE links AS (
        SELECT this.user_id, other.user_id AS partner
        FROM {_DISTINCT_POSTS} AS this JOIN {_DISTINCT_POSTS} AS other
          ON other.text = this.text AND other.user_id <> this.user_id
         AND abs(epoch_us(other.ts) - epoch_us(this.ts)) <= 60000000
        GROUP BY ALL HAVING count(DISTINCT this.text) >= 2),
    reached(user_id, member) AS (
        SELECT user_id, user_id FROM links
        UNION
        SELECT reached.user_id, partner FROM reached JOIN links ON links.user_id = member)
    SELECT user_id, min(member) AS ring_id, count(*) AS ring_size FROM reached GROUP BY user_id"""
