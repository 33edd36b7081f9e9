"""DuckDB reference SQL for the queries in ``subscriptions``."""

from tagtide.plans.shared_sql import LINES, TAGS, TERM_MATCHES, boards, tokens

_LANGUAGE_MATCHES = """(
    SELECT * FROM posts JOIN subscriptions
      ON coalesce(len(languages), 0) = 0 OR list_contains(languages, lang))"""

_TERMS = (
    "(SELECT subscription_id, unnest(list_distinct(track)) AS term FROM subscriptions)"
)

_MATCHED_TEXTS = f"""(
    SELECT subscription_id, text, list(term) AS matched
    FROM (SELECT DISTINCT text, {tokens("text")} AS offered FROM posts) JOIN {_TERMS}
      ON {TERM_MATCHES}
    GROUP BY subscription_id, text)"""

_ROUTED_POSTS = f"""(
    SELECT *, matched IS NOT NULL AS by_track,
           (lon BETWEEN box.west AND box.east AND lat BETWEEN box.south AND box.north) IS TRUE
               AS by_box
    FROM {_LANGUAGE_MATCHES} LEFT JOIN {_MATCHED_TEXTS} USING (subscription_id, text)
    WHERE by_track OR by_box OR (box IS NULL AND coalesce(len(track), 0) = 0))"""

ROUTE_SUBSCRIPTIONS = (
    f"SELECT subscription_id, id, received_at, by_track, by_box FROM {_ROUTED_POSTS}"
)

TOP_HASHTAGS_BY_SUBSCRIPTION = boards(
    f"(SELECT subscription_id, unnest({TAGS}) AS hashtag FROM {_ROUTED_POSTS})",
    "subscription_id",
    "hashtag",
)

REPEATED_TEXTS_BY_SUBSCRIPTION = boards(
    f"(SELECT subscription_id, unnest({LINES}) AS tweet FROM {_ROUTED_POSTS})",
    "subscription_id",
    "tweet",
    more_than=2,
)

TRACK_TERM_YIELD = f"""
    SELECT subscription_id, term, count(matched) AS match_count,
           count(*) FILTER (len(matched) = 1) AS sole_count
    FROM {_TERMS} LEFT JOIN (
        SELECT subscription_id, matched, unnest(matched) AS term
        FROM {_LANGUAGE_MATCHES} JOIN {_MATCHED_TEXTS} USING (subscription_id, text)
    ) USING (subscription_id, term)
    GROUP BY subscription_id, term"""
