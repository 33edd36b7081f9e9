"""DuckDB reference SQL for the queries in ``sentiment``."""

from tagtide.plans.shared_sql import (
    FIRST_DELIVERIES,
    TAGS,
    TERM_MATCHES,
    board,
    with_sentiment,
    tokens,
    utc_date,
    word_scores,
)

_SCORED_ENGLISH_POSTS = with_sentiment(
    "(SELECT * FROM posts WHERE lang = 'en' AND text IS NOT NULL)"
)

POST_SENTIMENT = f"""
    SELECT id, received_at, polarity, subjectivity, polarity < 0 AS is_negative
    FROM {with_sentiment("posts")}"""

HASHTAG_SENTIMENT = f"""
    SELECT hashtag, count(*) AS row_count,
           count(*) FILTER (polarity < 0) AS negative_count,
           count(*) FILTER (polarity > 0) AS positive_count,
           avg(polarity) FILTER (polarity < 0) AS mean_negative
    FROM (SELECT unnest(list_distinct({TAGS})) AS hashtag, polarity FROM {_SCORED_ENGLISH_POSTS})
    GROUP BY hashtag"""

AREA_SENTIMENT = f"""
    SELECT area_id, {utc_date("ts")} AS post_day, count(*) AS row_count,
           count(*) FILTER (polarity < 0) AS negative_count,
           negative_count / row_count AS negative_share
    FROM {_SCORED_ENGLISH_POSTS} JOIN areas ON lon BETWEEN west AND east AND lat BETWEEN south AND north
    WHERE ts IS NOT NULL GROUP BY area_id, post_day"""

WATCH_TERM_NEGATIVITY = f"""
    SELECT term, {utc_date("ts")} AS post_day, count(*) AS match_count,
           count(*) FILTER (polarity < 0) AS negative_count
    FROM (SELECT *, {tokens("text")} AS offered FROM {_SCORED_ENGLISH_POSTS} WHERE ts IS NOT NULL)
    JOIN (SELECT DISTINCT unnest(track) AS term FROM subscriptions) ON {TERM_MATCHES}
    GROUP BY term, post_day"""

NEGATIVE_WORD_DRIVERS = f"""
    WITH negative AS (SELECT text, {TAGS} AS tags FROM {_SCORED_ENGLISH_POSTS} WHERE polarity < 0),
    leaders AS ({board("(SELECT unnest(tags) AS hashtag FROM negative)", "hashtag")})
    SELECT hashtag,
           CAST(row_number() OVER (PARTITION BY hashtag ORDER BY sum(score), word) AS INT) AS place,
           word, count(*) AS word_count, CAST(sum(score) AS DOUBLE) AS score_sum
    FROM (SELECT text, unnest(list_distinct(tags)) AS hashtag FROM negative)
    JOIN leaders USING (hashtag) JOIN {word_scores("negative")} USING (text)
    GROUP BY hashtag, word QUALIFY place <= 5"""

LEXICON_AGREEMENT = f"""
    SELECT rating, CAST(sign(polarity) AS INT) AS predicted, count(*) AS post_count,
           count(*) / sum(count(*)) OVER (PARTITION BY rating) AS share
    FROM {with_sentiment(FIRST_DELIVERIES)} JOIN sentiment_labels ON post_id = id
    WHERE lang = 'en' AND text IS NOT NULL GROUP BY rating, predicted"""
