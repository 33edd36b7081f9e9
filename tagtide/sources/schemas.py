"""DDL schemas for the input tables."""

POSTS_SCHEMA = (
    "id BIGINT, ts TIMESTAMP, lang STRING, lon DOUBLE, lat DOUBLE, text STRING, "
    "user_id BIGINT, received_at TIMESTAMP"
)
FEED_MESSAGES_SCHEMA = (
    "msg_id BIGINT, connection_id BIGINT, received_at TIMESTAMP, raw_line STRING"
)
RELAY_LINES_SCHEMA = "line_id BIGINT, port INT, received_at TIMESTAMP, line STRING"

TABLE_SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "feed_messages": FEED_MESSAGES_SCHEMA,
    "relay_lines": RELAY_LINES_SCHEMA,
    "dashboard_requests": (
        "request_id BIGINT, board_id BIGINT, received_at TIMESTAMP, route STRING, "
        "form_label STRING, form_data STRING"
    ),
    "saved_totals": "hashtag STRING, hashtag_count BIGINT",
    "sentiment_labels": "post_id BIGINT, rating INT, held_out BOOLEAN",
    "lexicon": "word STRING, polarity DECIMAL(3,2), subjectivity DECIMAL(3,2)",
    "intensifiers": "word STRING, factor DECIMAL(3,2)",
    "subscriptions": (
        "subscription_id BIGINT, languages ARRAY<STRING>, "
        "box STRUCT<west: DOUBLE, south: DOUBLE, east: DOUBLE, north: DOUBLE>, "
        "track ARRAY<STRING>"
    ),
    "areas": (
        "area_id BIGINT, area_name STRING, west DOUBLE, south DOUBLE, east DOUBLE, north DOUBLE"
    ),
}
