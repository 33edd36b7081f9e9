"""DuckDB reference SQL for the queries in ``boards``."""

from tagtide.plans.shared_sql import (
    DATED_TAGS,
    FEED_POSTS,
    IN_NORTH_AMERICA,
    IN_WIDE_BOX,
    LINES,
    POST_TAGS,
    RELAY_TAGS,
    TAGS,
    board,
    boards,
    interval_start,
    payload,
    with_sentiment,
)


def _english_board_queries(posts: str) -> dict[str, str]:
    def hashtag_board_sql(source: str, condition: str) -> str:
        occurrences = f"(SELECT unnest({TAGS}) AS hashtag FROM {source} WHERE lang = 'en' AND {condition})"
        return board(occurrences, "hashtag")

    lines = f"""(
        SELECT unnest({LINES}) AS tweet FROM {posts} WHERE lang = 'en' AND {IN_NORTH_AMERICA})"""
    return {
        "trending": hashtag_board_sql(posts, IN_WIDE_BOX),
        "negative": hashtag_board_sql(with_sentiment(posts), "polarity < 0"),
        "repeated": board(lines, "tweet", more_than=2),
        "language": hashtag_board_sql(posts, "true"),
    }


TRENDING_HASHTAGS = _english_board_queries(FEED_POSTS)["trending"]
NEGATIVE_HASHTAGS = _english_board_queries(FEED_POSTS)["negative"]
REPEATED_TEXTS = _english_board_queries(FEED_POSTS)["repeated"]
LANGUAGE_HASHTAGS = _english_board_queries(FEED_POSTS)["language"]

RELAY_HASHTAG_BOARD = board(RELAY_TAGS, "hashtag")

SOCKET_HASHTAG_BOARD = RELAY_HASHTAG_BOARD

RELAY_REPEATED_BOARD = board(
    "(SELECT line AS tweet FROM relay_lines WHERE port = 9008 AND line <> '')",
    "tweet",
    more_than=2,
)

PUBLISH_LEADERBOARD = payload(RELAY_HASHTAG_BOARD)

REBUILD_ALL_BOARDS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS board,
           CAST(row_number() OVER (ORDER BY label_count DESC, label) AS INT) AS place, *
    FROM ({board_sql}) AS leaders(label, label_count)"""
    for name, board_sql in _english_board_queries("posts").items()
)

LEADERBOARD_HISTORY = f"""
    WITH batches AS (
        SELECT DISTINCT {interval_start("received_at", 2)} AS batch_start
        FROM relay_lines WHERE port = 9009),
    totals AS (
        SELECT hashtag, since, lead(since) OVER history AS until,
               CAST(sum(count(*)) OVER history AS BIGINT) AS hashtag_count
        FROM (SELECT hashtag, {interval_start("received_at", 2)} AS since FROM {RELAY_TAGS})
        GROUP BY hashtag, since WINDOW history AS (PARTITION BY hashtag ORDER BY since))
    SELECT batch_start,
           CAST(row_number() OVER (PARTITION BY batch_start ORDER BY hashtag_count DESC, hashtag)
                AS INT) AS place,
           hashtag, hashtag_count
    FROM batches JOIN totals ON since <= batch_start AND batch_start < coalesce(until, 'infinity')
    QUALIFY place <= 10"""

HOURLY_TOP_HASHTAGS = boards(
    f"(SELECT {interval_start('ts', 3600)} AS hour_start, hashtag FROM {DATED_TAGS})",
    "hour_start",
    "hashtag",
)

TOP_HASHTAGS_BY_LANGUAGE = f"""
    WITH uses AS (SELECT coalesce(lang, 'und') AS lang, hashtag FROM {POST_TAGS})
    SELECT *, hashtag_count / (SELECT count(*) FROM uses WHERE uses.lang = leaders.lang) AS share
    FROM ({boards("uses", "lang", "hashtag")}) AS leaders"""

TOP_HASHTAGS_BY_AREA = boards(
    f"{POST_TAGS} JOIN areas ON lon BETWEEN west AND east AND lat BETWEEN south AND north",
    "area_id, area_name",
    "hashtag",
)
