"""DuckDB reference SQL for the queries in ``steps``."""

from tagtide.plans.shared_sql import (
    FEED_POSTS,
    IN_NORTH_AMERICA,
    IN_WIDE_BOX,
    LINES,
    POST_TAGS,
    RELAY_TAGS,
    TRANSMITTED_LINES,
    board,
    chart,
    payload,
    with_sentiment,
    tokens,
)

SELECT_POSTS = f"""
    SELECT msg_id, connection_id, received_at, id, ts, lang, lon, lat, text, user_id
    FROM {FEED_POSTS}"""

FILTER_LANGUAGE = "SELECT * FROM posts WHERE lang IN ('en', 'es')"

FILTER_BBOX = f"SELECT * FROM posts WHERE {IN_NORTH_AMERICA}"

FILTER_TRACK = f"""
    SELECT * EXCLUDE (offered) FROM (SELECT *, {tokens("text")} AS offered FROM posts)
    WHERE list_contains(offered, 'bad') OR list_has_all(offered, ['not', 'good'])
       OR list_has_all(offered, ['very', 'good'])"""

FILTER_SUBSCRIPTION = f"""
    SELECT * FROM posts WHERE lang = 'en' AND (contains(text, '#') OR {IN_WIDE_BOX})"""

FILTER_NEGATIVE = f"""
    SELECT id, received_at, text, polarity, subjectivity
    FROM {with_sentiment("posts")} WHERE polarity < 0"""

SPLIT_LINES = f"""
    SELECT id, received_at, CAST(generate_subscripts(lines, 1) AS INT) AS line_no,
           unnest(lines) AS line
    FROM (SELECT *, {TRANSMITTED_LINES} AS lines FROM posts)"""

TOKENIZE = "SELECT line_id, unnest(string_split(line, ' ')) AS token FROM relay_lines"

FILTER_HASHTAGS = (
    f"SELECT line_id, token AS hashtag FROM ({TOKENIZE}) WHERE contains(token, '#')"
)

COUNT_HASHTAGS = (
    f"SELECT hashtag, count(*) AS hashtag_count FROM {POST_TAGS} GROUP BY hashtag"
)

COUNT_TEXTS = f"""
    SELECT tweet, count(*) AS tweet_count
    FROM (SELECT unnest({LINES}) AS tweet FROM posts) GROUP BY tweet"""

FILTER_REPEATED = f"{COUNT_TEXTS} HAVING count(*) > 2"

TOP_K = board(POST_TAGS, "hashtag")

CHART_PAYLOAD = payload(TOP_K)

SNAPSHOT_SINK = f"""
    SELECT labels AS "sLabel", counts AS "sData" FROM {chart(board(RELAY_TAGS, "hashtag"))}"""
