"""Small synthetic tables covering edge cases. All texts, accounts and malformed lines are made up.

Timestamps use coarse intervals with up to one microsecond of jitter, so ties and gaps exactly
equal to a threshold occur frequently.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.building import at

_FIRST_ID = 2**60

_WORDS = [
    *("good", "GOOD!", "bad", "Bad,", "awful", "fine", "don't", "flat", "pretty"),
    *(
        "very",
        "hardly",
        "not",
        "no",
        "never",
        "rain",
        "sun",
        "Rain-sun",
        "ДОЖДЬ",
        "42",
        "🙂",
    ),
]
_TAGS = [
    *("#a", "#a", "#a", "#A", "#a,", "#b", "#b", "#c", "#d", "#e", "#rain", "#bad"),
    *(
        "#",
        "C#",
        "#a#b",
        '#"q"',
        "#back\\slash",
        "#é",
        "#e\u0301",
        "#\uffee",
        "#😀",
        "＃wide",
    ),
]
_SEPARATORS = [*[" "] * 12, "  ", "\t", "\n", "\r", "\r\n", "\n\n", "\u00a0", "\u2028"]
_DUPLICATE_TEXTS = [
    "same",
    "same\nsame\n",
    "same\r",
    " ",
    "very bad #b #c",
    "RT @someone: very bad  #b #c https://link.example/1",
    "RT @a_1: RT @b: very\tbad #b #c http://link.example/2",
    "RT @only: https://link.example/3",
    "#p #q",
    "#q #r",
    "#r #s\n-- footer",
    " ".join(f"#many{n}" for n in range(20)),
]
_COORDINATES = [
    *[(None, None)] * 4,
    *(
        (-74.0, 40.7),
        (-74.0, 40.7),
        (-130.0, 50.0),
        (100.0, -20.0),
        (-166.7, 72.2),
        (-49.2, 9.1),
    ),
    *(
        (-130.0000001, 50.0),
        (0.0, 0.0),
        (2.17, 41.39),
        (200.0, 95.0),
        (-74.0, None),
        (180.0, 90.0),
    ),
]
_LAGS = [
    *[timedelta(seconds=1)] * 6,
    *(timedelta(minutes=n) for n in (-45, 10, 19, 20, 1500)),
]


def _random_text(rng: random.Random) -> str:
    if rng.random() < 0.35:
        return rng.choice([*_DUPLICATE_TEXTS, ""])
    tokens = [
        rng.choice(_TAGS if rng.random() < 0.3 else _WORDS)
        for _ in range(rng.randint(1, 9))
    ]
    return "".join(token + rng.choice(_SEPARATORS) for token in tokens).rstrip(" ")


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.05 else value


def _jitter(rng: random.Random) -> timedelta:
    return timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))


def _posts(rng: random.Random) -> list[dict]:
    posts = []
    for offset in range(700):
        hour = rng.choice([0, 1, 23, 24, 25, 49, 97])
        minute = rng.choice([0, 1, 2, 10, 20, 30, 40])
        ts = at(hours=hour, minutes=minute) + _jitter(rng)
        lon, lat = rng.choice(_COORDINATES)
        post = {
            "id": _FIRST_ID + offset,
            "ts": _maybe_null(rng, ts),
            "lang": rng.choice([*["en"] * 7, "es", "EN", "und", None]),
            "lon": lon,
            "lat": lat,
            "text": _maybe_null(rng, _random_text(rng)),
            "user_id": _maybe_null(rng, rng.randint(1, 16)),
            "received_at": ts + rng.choice(_LAGS),
        }
        posts.append(post)
        if rng.random() < 0.06:
            posts.append(post)
        if rng.random() < 0.08:
            redelivered_at = post["received_at"] + timedelta(hours=rng.choice([1, 60]))
            posts.append(
                {
                    **post,
                    "received_at": redelivered_at,
                    "lang": "en",
                    "text": _random_text(rng),
                }
            )
    rng.shuffle(posts)
    return posts


def _random_feed_line(rng: random.Random) -> str:
    post_id = _FIRST_ID + rng.randint(620, 800)
    lon, lat = rng.choice(_COORDINATES)
    post = {
        "id": rng.choice([*[post_id] * 12, None, str(post_id), 1.5, 2**64]),
        "ts": rng.choice([*["2024-03-04T10:00:00.123Z"] * 5, "unknown", 5]),
        "quoted_status": {"id": 1, "text": "#quoted", "lang": "en"},
        "text": _random_text(rng),
        "user": rng.choice([{"id": 7, "lang": "es"}, "unknown", {"id": "7"}]),
        "coordinates": {
            "coordinates": rng.choice([*[[lon, lat]] * 6, ["-74", 40], [-74, 40]])
        },
        "lang": rng.choice([*["en"] * 6, "es", None, 0]),
    }
    line = json.dumps(post, ensure_ascii=rng.random() < 0.5)
    edge_cases = [
        *(
            "",
            " \t\r",
            "null",
            "[]",
            '"text"',
            "Service unavailable",
            "{'text': '#single'}",
        ),
        *(line[: len(line) // 2], line + line, f"{line}]", f"[{line}]", f" {line}\r\n"),
        '{"text":"#draft",' + line[1:],
        line[:-1] + ',"text":5}',
        json.dumps({**post, "text": None}),
        *[json.dumps({"delete": {"status": {"id": post_id}}})] * 5,
        *[json.dumps({"limit": {"track": rng.choice([3, 9, 27, "many"])}})] * 2,
        *['{"warning":{"message":"slow"}}'] * 2,
        '{"w\\u0061rning":null,"limit":1}',
    ]
    return line if rng.random() < 0.6 else rng.choice(edge_cases)


def _make_feed_messages(rng: random.Random, posts: list[dict]) -> list[dict]:
    messages, last_received_at = [], {}
    for msg_id in rng.sample(range(1, 1000), 420):
        connection_id = rng.choice([1, 1, 1, 2, 3])
        gap = timedelta(seconds=rng.choice([0, 0, 30, 30, 60, 90, 90, 120]))
        last_received_at[connection_id] = (
            last_received_at.get(connection_id, at(hours=1)) + gap
        )
        messages.append(
            (
                msg_id,
                connection_id,
                last_received_at[connection_id] + _jitter(rng),
                _random_feed_line(rng),
            )
        )
    messages.append((1000, 4, at(hours=1), ""))
    # Add two edits with the same received_at as an archived post to exercise tie-breaking.
    archive_only_posts = (post for post in posts if post["id"] < _FIRST_ID + 600)
    latest_post = max(archive_only_posts, key=lambda post: post["received_at"])
    for msg_id in (1002, 1001):
        edit = json.dumps({"id": latest_post["id"], "text": f"#edit{msg_id}"})
        messages.append((msg_id, 5, latest_post["received_at"], edit))
    return [
        dict(zip(("msg_id", "connection_id", "received_at", "raw_line"), m))
        for m in messages
    ]


def _make_relay_lines(rng: random.Random) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "port": rng.choice([9009, 9009, 9008, 9008, 9008, 9007]),
            "received_at": _jitter(rng)
            + at(minutes=rng.choice([0, 10, 20, 40, 50, 200, 210]))
            + timedelta(seconds=rng.choice([0, 0, 0, 2, 3])),
            "line": _random_text(rng).replace("\r", "\n").split("\n")[0],
        }
        for line_id in rng.sample(range(5000), 900)
    ]


def _make_dashboard_requests(rng: random.Random) -> list[dict]:
    labels = [
        *['["#a","#b"]', '["\\u00e9"]', " [ ] "] * 5,
        None,
        '["#a"',
        '["#a",null]',
        "[1]",
    ]
    labels += ['["#a"]["#b"]', '"#a"', "['#a']", "", "null", '[["#a"]]']
    counts = [
        *["[3,2]", "[9223372036854775807]", "[-1]", "[]"] * 4,
        None,
        '["3"]',
        "[1.0]",
    ]
    counts += ["[null]", "[9223372036854775808]", "[1e2]", "[3] x", "{}", "[true]"]
    routes = [*["/updateData", "/refreshData"] * 4, "/", "/updatedata"]
    return [
        {
            "request_id": request_id,
            "board_id": rng.choice([1, 1, 1, 2, 3, rng.randint(4, 40)]),
            "received_at": at(minutes=rng.randrange(0, 120, 5)),
            "route": rng.choice(routes),
            "form_label": rng.choice(labels),
            "form_data": rng.choice(counts),
        }
        for request_id in rng.sample(range(5000), 400)
    ]


def _make_bounding_box(west, south, east, north) -> dict:
    return {"west": west, "south": south, "east": east, "north": north}


def _make_subscriptions() -> list[dict]:
    filters = [
        (None, None, None),
        ([], None, []),
        (["en", "en", None], None, None),
        ([None], None, None),
        (["en"], _make_bounding_box(-130.0, -20.0, 100.0, 50.0), ["#"]),
        (["es", "EN"], _make_bounding_box(-74.0, 40.7, -74.0, 40.7), None),
        (
            None,
            _make_bounding_box(-75.0, 40.0, -73.0, None),
            ["RAIN", "rain", " rain", "#rain", "rain"],
        ),
        (None, _make_bounding_box(10.0, 5.0, -10.0, -5.0), None),
        (None, _make_bounding_box(None, None, None, None), []),
        (None, _make_bounding_box(170.0, 80.0, 400.0, 100.0), None),
        (["en"], None, ["", "!!", None, " #"]),
        (["en"], None, [None]),
        (
            None,
            _make_bounding_box(-1.0, -1.0, 3.0, 42.0),
            ["sun rain", "rain-sun", "дождь", "c#", "don't", "42"],
        ),
        (["zz"], None, ["#", "good"]),
    ]
    return [
        {
            "subscription_id": subscription_id,
            "languages": languages,
            "box": box,
            "track": track,
        }
        for subscription_id, (languages, box, track) in enumerate(filters, 1)
    ]


def _make_areas() -> list[dict]:
    boxes = [
        ("globe", _make_bounding_box(-180.0, -90.0, 180.0, 90.0)),
        ("town", _make_bounding_box(-74.1, 40.6, -74.0, 40.7)),
        ("town", _make_bounding_box(-74.0, 40.7, -73.0, 41.0)),
        ("region", _make_bounding_box(-135.0, 30.0, -130.0, 50.0)),
        ("tile", _make_bounding_box(0.0, 0.0, 60.0, 45.0)),
        ("beyond", _make_bounding_box(190.0, 91.0, 210.0, 99.0)),
        ("swapped", _make_bounding_box(10.0, 5.0, -10.0, -5.0)),
        ("desert", _make_bounding_box(20.0, 20.0, 21.0, 21.0)),
    ]
    return [
        {"area_id": n, "area_name": name, **box}
        for n, (name, box) in enumerate(boxes, 1)
    ]


LEXICON = [
    {"word": word, "polarity": Decimal(polarity), "subjectivity": Decimal(subjectivity)}
    for word, polarity, subjectivity in [
        ("good", "0.60", "0.60"),
        ("bad", "-0.60", "0.70"),
        ("awful", "-0.90", "1.00"),
        ("fine", "0.30", "0.10"),
        ("don't", "-0.15", "0.00"),
        ("flat", "0.00", "0.20"),
        ("pretty", "0.25", "1.00"),
        ("no", "-0.05", "0.05"),
    ]
]
INTENSIFIERS = [
    {"word": word, "factor": Decimal(factor)}
    for word, factor in [("very", "1.50"), ("hardly", "0.50"), ("pretty", "1.25")]
]


def build(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows for all ten tables, keyed by table name."""
    rng = random.Random(seed)
    posts = _posts(rng)
    return {
        "posts": posts,
        "feed_messages": _make_feed_messages(rng, posts),
        "relay_lines": _make_relay_lines(rng),
        "dashboard_requests": _make_dashboard_requests(rng),
        "saved_totals": [
            {"hashtag": tag, "hashtag_count": count}
            for tag, count in [("#a", 2**53 + 1), ("#A", 2), ("#gone", 5), ("#", 0)]
        ],
        "sentiment_labels": [
            {
                "post_id": _FIRST_ID + n,
                "rating": rng.choice([-1, 0, 1]),
                "held_out": n % 5 == 0,
            }
            for n in rng.sample(range(750), 60)
        ],
        "lexicon": LEXICON,
        "intensifiers": INTENSIFIERS,
        "subscriptions": _make_subscriptions(),
        "areas": _make_areas(),
    }
