"""DuckDB reference queries for the ``totals`` plans."""

from tagtide.plans.shared_sql import (
    FEED,
    POST_TAGS,
    RELAY_TAGS,
    TAGS,
    interval_start,
    utc_date,
)

RUNNING_HASHTAG_COUNTS = (
    f"SELECT hashtag, count(*) AS hashtag_count FROM {POST_TAGS} GROUP BY ALL"
)

FOLD_HASHTAG_STATE = f"""
    SELECT hashtag, coalesce(max(saved_totals.hashtag_count), 0) + count(*) AS hashtag_count,
           min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM {RELAY_TAGS} LEFT JOIN saved_totals USING (hashtag) GROUP BY hashtag"""

HASHTAGS_AFTER_DELETES = f"""
    WITH feed AS {FEED},
    counted AS (
        SELECT text, id IN (SELECT deleted_id FROM feed WHERE deleted_id IS NOT NULL) AS deleted
        FROM feed WHERE text IS NOT NULL AND id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, msg_id) = 1)
    SELECT hashtag, count(*) FILTER (NOT deleted) AS hashtag_count,
           count(*) FILTER (deleted) AS deleted_count
    FROM (SELECT unnest({TAGS}) AS hashtag, deleted FROM counted) GROUP BY hashtag"""

HASHTAG_COUNT_UPDATES = f"""
    SELECT batch_start, hashtag, count(*) AS added,
           CAST(sum(count(*)) OVER (PARTITION BY hashtag ORDER BY batch_start) AS BIGINT)
               AS hashtag_count
    FROM (SELECT {interval_start("received_at", 2)} AS batch_start, hashtag FROM {RELAY_TAGS})
    GROUP BY batch_start, hashtag"""

SQL_OVER_COUNTS = f"""
    WITH totals AS (
        SELECT 'hashtags' AS table_name, count(*) AS times_seen FROM {RELAY_TAGS} GROUP BY hashtag
        UNION ALL
        SELECT 'tweet', count(*) FROM relay_lines WHERE port = 9008 GROUP BY line)
    SELECT *, (SELECT count(*) FROM totals
               WHERE totals.table_name = seen.table_name AND totals.times_seen >= seen.times_seen)
              AS keys_at_least
    FROM (SELECT table_name, times_seen, count(*) AS key_count FROM totals GROUP BY ALL) AS seen"""

UPSERT_HASHTAG_TOTALS = f"""
    SELECT hashtag, coalesce(hashtag_count, 0) + coalesce(added, 0) AS hashtag_count, last_load
    FROM saved_totals FULL JOIN (
        SELECT hashtag, count(*) AS added, max({utc_date("received_at")}) AS last_load
        FROM {POST_TAGS} GROUP BY hashtag) USING (hashtag)"""

DAILY_HASHTAG_TABLE = f"""
    SELECT post_day, lang, hashtag, count(*) AS hashtag_count,
           count(*) FILTER (load_day > post_day) AS late_count
    FROM (SELECT {utc_date("coalesce(ts, received_at)")} AS post_day,
                 {utc_date("received_at")} AS load_day, coalesce(lang, 'und') AS lang, hashtag
          FROM {POST_TAGS})
    GROUP BY ALL"""
