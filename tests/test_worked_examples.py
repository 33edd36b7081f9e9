"""Boundary-case tests for reports, using small synthetic inputs and hand-computed results."""

import json
from datetime import date

import pytest

from tagtide.plans import boards, copies, feed, sentiment, subscriptions, totals, trends
from tests.building import START, at, make_message_rows, write_tables
from tests.comparing import rows
from tests.odd_tables import INTENSIFIERS, LEXICON

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
THURSDAY = date(2024, 3, 7)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        data_dir = write_tables(
            tmp_path, dict(tables, lexicon=LEXICON, intensifiers=INTENSIFIERS)
        )
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows(query(spark, data_dir))
        ]

    return run_query


def _posts(*posts):
    """Build post rows from text strings or dicts of column overrides.

    By default, posts are in English and have sequential ids starting at 0.
    """
    overrides = ({"text": post} if isinstance(post, str) else post for post in posts)
    defaults = {"ts": START, "received_at": START, "lang": "en"}
    return [
        {"id": post_id, **defaults, **post} for post_id, post in enumerate(overrides)
    ]


def _make_message_rows(*timed_messages):
    return [
        {
            "msg_id": n,
            "connection_id": connection_id,
            "received_at": at(seconds=s),
            "raw_line": line,
        }
        for n, (connection_id, s, line) in enumerate(timed_messages)
    ]


def _make_request_rows(*timed_requests):
    columns = (
        "request_id",
        "board_id",
        "received_at",
        "route",
        "form_label",
        "form_data",
    )
    return [
        dict(zip(columns, (n, board_id, at(seconds=s), *rest)))
        for n, (board_id, s, *rest) in enumerate(timed_requests)
    ]


_RELAY_LINES = [
    {"line_id": n, "port": port, "received_at": at(seconds=seconds), "line": line}
    for n, (port, seconds, line) in enumerate(
        [
            (9009, 0, "#b #a"),
            (9009, 1.999999, "#b"),
            (9009, 2, "#a  #a"),
            (9008, 4, "#elsewhere"),
            (9009, 7, "no tags"),
        ]
    )
]


def test_hashtag_count_updates(run):
    assert run(totals.hashtag_count_updates, relay_lines=_RELAY_LINES) == [
        (at(), "#a", 1, 1),
        (at(), "#b", 2, 2),
        (at(seconds=2), "#a", 2, 3),
    ]


def test_leaderboard_history(run):
    assert run(boards.leaderboard_history, relay_lines=_RELAY_LINES) == [
        (at(), 1, "#b", 2),
        (at(), 2, "#a", 1),
        (at(seconds=2), 1, "#a", 3),
        (at(seconds=2), 2, "#b", 2),
        (at(seconds=6), 1, "#a", 3),
        (at(seconds=6), 2, "#b", 2),
    ]


def test_hashtag_bursts(run):
    posts = _posts(
        {
            "ts": at(minutes=59),
            "text": "#exact " * 24 + "#under " * 25 + "#faded " * 99,
        },
        {"ts": at(hours=23, minutes=59), "text": "#early " * 50},
        {"ts": at(hours=24), "text": "#exact #under " * 10 + "#few " * 4},
        {"ts": at(hours=25), "text": "#faded " * 5},
    )
    assert run(trends.hashtag_bursts, posts=posts) == [
        ("#exact", at(hours=24), 10, 24, 5.0),
        ("#faded", at(hours=25), 5, 0, 5.0),
    ]


def test_daily_rank_moves(run):
    posts = _posts(
        {
            "ts": at(days=1, microseconds=-1),
            "text": " ".join(f"#{c}" for c in "abcdefghijk"),
        },
        {"ts": at(days=1), "text": "#k #k #j #new"},
        {"ts": at(days=3), "text": "#j"},
    )
    assert run(trends.daily_rank_moves, posts=posts)[9:] == [
        (MONDAY, 10, "#j", 1, None, 1),
        (TUESDAY, 1, "#k", 2, 11, 1),
        (TUESDAY, 2, "#j", 1, 10, 2),
        (TUESDAY, 3, "#new", 1, None, 1),
        (THURSDAY, 1, "#j", 1, None, 1),
    ]


def test_hashtag_reach(run):
    posts = _posts(
        {"id": 1, "user_id": 9, "text": "#a"},
        {"id": 1, "user_id": 9, "text": "#a"},
        {"id": 2, "user_id": 7, "text": "#a #a"},
        {"id": 3, "text": "#a"},
        {"id": 4, "text": "#nobody"},
    )
    assert run(trends.hashtag_reach, posts=posts) == [
        ("#a", 5, 3, 2, 2, 7, 0.4),
        ("#nobody", 1, 1, 1, 0, None, None),
    ]


def test_repost_spread(run):
    posts = _posts(
        {"id": 5, "user_id": 1, "text": "big news"},
        {"id": 4, "user_id": 1, "text": "RT @a: RT @b_2: big\tnews https://x.example"},
        {"id": 6, "ts": at(hours=1), "text": "big news"},
        {"id": 7, "user_id": 2, "ts": at(hours=2), "text": " big  news"},
        {
            "id": 7,
            "user_id": 3,
            "ts": at(hours=9),
            "received_at": at(hours=9),
            "text": "big news",
        },
        {"id": 8, "text": "Big news"},
        {"id": 9, "text": "Big news"},
    )
    assert run(copies.repost_spread, posts=posts) == [
        ("big news", 4, 3, 2, 4, at(), at(hours=1), at(hours=2))
    ]


def test_coordinated_copies(run):
    postings_by_text = {
        "edge": [(1, 0), (2, 300), (3, 600), (3, 601), (4, 700), (5, 900), (6, 901)],
        "late": [(1, 0), (2, 300), (3, 600.000001), (None, 400)],
    }
    posts = [
        {"text": text, "user_id": user_id, "ts": at(seconds=seconds)}
        for text, postings in postings_by_text.items()
        for user_id, seconds in postings
    ]
    assert run(copies.coordinated_copies, posts=_posts(*posts)) == [
        ("edge", 4, at(seconds=900), at(seconds=600))
    ]


def test_account_copy_shares(run):
    included = [
        (1, "thrice"),
        (1, "thrice"),
        (2, "thrice"),
        (1, "twice"),
        (3, "twice"),
        (1, "once"),
    ]
    excluded = [(None, "twice"), (2, "")]
    posts = _posts(
        *({"user_id": user_id, "text": text} for user_id, text in included + excluded)
    )
    assert run(copies.account_copy_shares, posts=posts + posts[4:5]) == [
        (1, 4, 1, 0, 0.25),
        (2, 1, 0, 1, 1.0),
    ]


_REQUESTS = _make_request_rows(
    (1, 0, "/refreshData"),
    (1, 0, "/updateData", '["#a"]', "[3,2]"),
    (1, 1, "/updateData", '["#b"]', '["1"]'),
    (1, 2, "/refreshData"),
    (1, 3, "/"),
    (1, 3, "/refreshData"),
    (2, 4, "/updateData", None, "[1"),
    (2, 5, "/refreshData"),
    (2, 6, "/updateData", "[]", " [] "),
)


def test_feed_stalls(run):
    messages = _make_message_rows(
        (1, 0, '{"warning":{}}'),
        (1, 90, ""),
        (1, 300, "{cut"),
        (1, 390.000001, '{"text":"warning"}'),
        (2, 400, '{"warning":{}}'),
        (1, 500, ""),
    )
    assert run(feed.feed_stalls, feed_messages=messages) == [
        (1, 1, at(seconds=90), 210_000_000, True),
        (2, 1, at(seconds=300), 90_000_001, True),
        (3, 1, at(seconds=390.000001), 109_999_999, False),
    ]


def test_connection_health(run):
    lines = [
        '{"text":"a"}',
        '{"limit":{"track":3}}',
        '{"limit":{"track":2}}',
        '{"warning":1}',
    ]
    lines += [" \t", "[1]", '{"text":"a"}{}', '{"text":5,"limit":{"track":"9"}}']
    messages = _make_message_rows(
        *((1, n, line) for n, line in enumerate(lines)), (2, 9, "")
    )
    assert run(feed.connection_health, feed_messages=messages) == [
        (1, at(), at(seconds=7), 8, 1, 2, 1, 1, 3, 0.25),
        (2, at(seconds=9), at(seconds=9), 1, 1, 0, 0, 0, 0, None),
    ]


def test_negative_post_audit(run):
    corner, outside = (
        {"coordinates": point} for point in ([-166.7, 72.2], [-166.71, 72.2])
    )
    posts = [
        {"lang": "en", "text": "very bad #day"},
        {"lang": "en", "text": "not good", "coordinates": corner},
        {"lang": "en", "text": "not good", "coordinates": outside},
        {"lang": "en", "text": "good bad #even"},
        {"lang": "EN", "text": "bad #day"},
    ]
    messages = make_message_rows([json.dumps(post) for post in posts])
    assert run(feed.negative_post_audit, feed_messages=messages) == [
        (1, "very bad #day", -0.9, 0.7),
        (2, "not good", -0.3, 0.6),
    ]


_TRACK_SUBSCRIPTIONS = [
    {
        "subscription_id": 1,
        "languages": ["en"],
        "track": ["rain", "Rain", "rain", None, "#", "!"],
    },
    {"subscription_id": 2, "languages": [], "track": ["heavy-rain", "rain"]},
]
_WEATHER_POSTS = _posts(
    "RAIN, heavy and bad",
    "rainy #day",
    {"text": "#rain", "ts": at(days=1)},
    {"text": "bad rain", "lang": "es"},
)


def test_track_term_yield(run):
    assert run(
        subscriptions.track_term_yield,
        posts=_WEATHER_POSTS,
        subscriptions=_TRACK_SUBSCRIPTIONS,
    ) == [
        (1, "!", 0, 0),
        (1, "#", 2, 1),
        (1, "Rain", 2, 0),
        (1, "rain", 2, 0),
        (2, "heavy-rain", 1, 0),
        (2, "rain", 3, 2),
    ]


def test_watch_term_negativity(run):
    assert run(
        sentiment.watch_term_negativity,
        posts=_WEATHER_POSTS,
        subscriptions=_TRACK_SUBSCRIPTIONS,
    ) == [
        ("#", MONDAY, 1, 0),
        ("#", TUESDAY, 1, 0),
        ("Rain", MONDAY, 1, 1),
        ("Rain", TUESDAY, 1, 0),
        ("heavy-rain", MONDAY, 1, 1),
        ("rain", MONDAY, 1, 1),
        ("rain", TUESDAY, 1, 0),
    ]


_SENTIMENT_POSTS = _posts(
    "bad #a #a",
    "very awful but fine #a",
    "good bad #a",
    "not bad #a #b",
    {"text": "bad #b", "lang": None},
)


def test_hashtag_sentiment(run):
    assert run(sentiment.hashtag_sentiment, posts=_SENTIMENT_POSTS) == [
        ("#a", 4, 2, 1, -0.475),
        ("#b", 1, 0, 1, None),
    ]


def test_negative_word_drivers(run):
    posts = [*_SENTIMENT_POSTS, *_posts("not good, don't don't, flat #a")]
    assert run(sentiment.negative_word_drivers, posts=posts) == [
        ("#a", 1, "awful", 1, -1.0),
        ("#a", 2, "bad", 1, -0.6),
        ("#a", 3, "don't", 2, -0.3),
        ("#a", 4, "good", 1, -0.3),
        ("#a", 5, "flat", 1, 0.0),
    ]


def test_lexicon_agreement(run):
    ratings = {0: -1, 1: -1, 2: -1, 3: 0, 4: 1, 99: 1}
    labels = [
        {"post_id": n, "rating": rating, "held_out": n == 1}
        for n, rating in ratings.items()
    ]
    edited_post = {**_SENTIMENT_POSTS[0], "received_at": at(hours=1), "text": "good"}
    assert run(
        sentiment.lexicon_agreement,
        posts=[*_SENTIMENT_POSTS, edited_post],
        sentiment_labels=labels,
    ) == [
        (-1, -1, 2, 0.666666667),
        (-1, 0, 1, 0.333333333),
        (0, 1, 1, 1.0),
    ]
