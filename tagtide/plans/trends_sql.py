"""DuckDB reference queries for the ``trends`` plans that DuckDB SQL can express."""

from tagtide.plans.shared_sql import DATED_TAGS, POST_TAGS, interval_start, utc_date

SLIDING_HASHTAG_COUNTS = f"""
    SELECT {interval_start("ts", 600)} - to_minutes(10 * back) AS window_start, hashtag,
           count(*) AS hashtag_count
    FROM (SELECT ts, hashtag, unnest(range(6)) AS back FROM {DATED_TAGS}) GROUP BY ALL"""

ON_TIME_HASHTAG_COUNTS = f"""
    SELECT {interval_start("ts", 600)} AS window_start, hashtag, count(*) AS hashtag_count
    FROM {DATED_TAGS} WHERE received_at < window_start + INTERVAL 20 MINUTE GROUP BY ALL"""

HASHTAG_EPISODES = f"""
    WITH marked AS (
        SELECT hashtag, ts,
               ts > lag(ts) OVER (PARTITION BY hashtag ORDER BY ts) + INTERVAL 30 MINUTE AS opens
        FROM {DATED_TAGS}),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hashtag ORDER BY ts) AS episode
        FROM marked)
    SELECT hashtag, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hashtag_count
    FROM numbered GROUP BY hashtag, episode"""

DECAYED_HASHTAGS = f"""
    SELECT hashtag,
           sum(pow(0.5, ((SELECT epoch_us(max(ts)) FROM posts) - epoch_us(ts)) / 21600e6)) AS score,
           count(*) AS hashtag_count, max(ts) AS last_ts
    FROM {DATED_TAGS} GROUP BY hashtag"""

HASHTAG_BURSTS = f"""
    WITH hourly AS (
        SELECT hashtag, {interval_start("ts", 3600)} AS hour_start, count(*) AS hashtag_count
        FROM {DATED_TAGS} GROUP BY ALL),
    compared AS (
        SELECT this.*, CAST(coalesce(sum(prior.hashtag_count), 0) AS BIGINT) AS prior_count
        FROM hourly AS this LEFT JOIN hourly AS prior
          ON prior.hashtag = this.hashtag AND prior.hour_start < this.hour_start
         AND prior.hour_start >= this.hour_start - INTERVAL 24 HOUR
        GROUP BY ALL)
    SELECT *, 24 * hashtag_count / (prior_count + 24) AS ratio FROM compared
    WHERE 24 * hashtag_count >= 5 * (prior_count + 24)
      AND hour_start >= (SELECT {interval_start("min(ts)", 3600)} FROM posts) + INTERVAL 24 HOUR"""

DAILY_RANK_MOVES = f"""
    WITH ranked AS (
        SELECT post_day, hashtag, count(*) AS hashtag_count,
               row_number() OVER (PARTITION BY post_day ORDER BY count(*) DESC, hashtag) AS place
        FROM (SELECT {utc_date("ts")} AS post_day, hashtag FROM {DATED_TAGS})
        GROUP BY post_day, hashtag),
    leaders AS (
        SELECT today.*, yesterday.place AS previous_place
        FROM ranked AS today LEFT JOIN ranked AS yesterday
          ON yesterday.hashtag = today.hashtag AND yesterday.post_day = today.post_day - 1
        WHERE today.place <= 10)
    SELECT post_day, CAST(place AS INT) AS place, hashtag, hashtag_count, previous_place,
           CAST(1 + post_day - max(post_day) FILTER (coalesce(previous_place, 11) > 10)
                OVER (PARTITION BY hashtag ORDER BY post_day) AS INT) AS days_on_board
    FROM leaders"""

HASHTAG_REACH = f"""
    SELECT hashtag, hashtag_count, post_count, text_count, author_count, top_user_id,
           top_uses / hashtag_count AS top_user_share
    FROM (SELECT hashtag, count(*) AS hashtag_count, count(DISTINCT id) AS post_count,
                 count(DISTINCT text) AS text_count, count(DISTINCT user_id) AS author_count
          FROM {POST_TAGS} GROUP BY hashtag)
    LEFT JOIN (
        SELECT hashtag, user_id AS top_user_id, count(*) AS top_uses
        FROM {POST_TAGS} WHERE user_id IS NOT NULL GROUP BY hashtag, user_id
        QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY count(*) DESC, user_id) = 1
    ) USING (hashtag)"""
