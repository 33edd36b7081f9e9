"""DuckDB reference SQL for the queries in ``live``."""

from tagtide.plans.shared_sql import (
    FEED_POSTS,
    FIRST_DELIVERIES,
    RELAY_TAGS,
    TAGS,
    board,
    chart,
)

PLUGIN_NEGATIVE_BOARD = f"""
    WITH english AS (SELECT text FROM {FEED_POSTS} WHERE lang = 'en'),
    uses AS (
        SELECT unnest({TAGS}) AS hashtag FROM english
        WHERE length(text) <= 280
          AND len(regexp_extract_all(text, '[🙂👍]')) < len(regexp_extract_all(text, '[😡🌧]')))
    SELECT *, (SELECT count(*) FROM english WHERE length(text) > 280) AS failed_posts
    FROM ({board("uses", "hashtag")})"""

LIVE_SQL_BOARDS = f"""
    WITH totals AS (
        SELECT table_name, label, count(*) AS label_count,
               count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
        FROM (SELECT 'hashtags' AS table_name, hashtag AS label FROM {RELAY_TAGS}
              UNION ALL
              SELECT 'tweet', line FROM relay_lines WHERE port = 9008)
        GROUP BY table_name, label)
    SELECT table_name,
           CAST(row_number() OVER (PARTITION BY table_name ORDER BY label_count DESC, label) AS INT)
               AS place,
           label, label_count, share
    FROM totals WHERE table_name = 'hashtags' OR (label <> '' AND label_count > 2)
    QUALIFY place <= 10"""

_RELAY_TEXTS = """(
    SELECT line AS hashtag, received_at FROM relay_lines WHERE port = 9008 AND line <> '')"""
_IN_FIRST_HALF = """2 * epoch_us(received_at) < (
    SELECT epoch_us(min(received_at)) + epoch_us(max(received_at)) FROM relay_lines)"""


def _chart_snapshots_sql(
    chart_name: str, relation: str, more_than: int, after_reset: str
) -> str:
    stage_filters = {
        "start": "false",
        "first": _IN_FIRST_HALF,
        "reset": after_reset,
        "end": "true",
    }
    return " UNION ALL ".join(
        f"""
        SELECT '{chart_name}' AS chart, '{stage}' AS moment, labels AS s_label, counts AS s_data
        FROM {chart(board(f"{relation} WHERE {condition}", "hashtag", more_than))}"""
        for stage, condition in stage_filters.items()
    )


LIVE_CHART_RESET = f"""
    {_chart_snapshots_sql("hashtags", RELAY_TAGS, 0, after_reset="false")}
    UNION ALL
    {_chart_snapshots_sql("tweet", _RELAY_TEXTS, 2, after_reset=_IN_FIRST_HALF)}"""

BACKFILL_THEN_FOLLOW = f"""
    WITH counted AS (
        SELECT text, true AS archived FROM {FIRST_DELIVERIES}
        UNION ALL
        SELECT text, false FROM {FEED_POSTS}
        WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM posts)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, msg_id) = 1)
    SELECT hashtag, count(*) FILTER (archived) AS archive_count,
           count(*) FILTER (NOT archived) AS feed_count, count(*) AS hashtag_count
    FROM (SELECT unnest({TAGS}) AS hashtag, archived FROM counted) GROUP BY hashtag"""
