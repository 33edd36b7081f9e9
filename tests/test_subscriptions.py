"""Tests for subscription filters, the subscription index and the point-in-box spatial join."""

import random

import pytest

from tagtide.operators.distribution import BROADCAST_LIMIT_SETTING
from tagtide.operators.filters import (
    PRESETS,
    WIDE_BOX,
    Box,
    Subscription,
    filter_subscription,
)
from tagtide.operators.spatial import AreaIndex
from tagtide.plans import subscriptions, subscriptions_sql
from tagtide.session import default_settings
from tests.building import make_df
from tests.comparing import assert_matches_sql, get_physical_plan, rows

_POSTS = [
    {"id": 1, "lang": "en", "text": "Heavy RAIN, then sun #weather"},
    {"id": 2, "lang": "en", "text": "rainbow C#", "lon": -74.0, "lat": 40.7},
    {"id": 3, "lang": "es", "text": "sol #tiempo", "lon": 2.17, "lat": 41.39},
    {"id": 4, "lang": "en", "text": "corner", "lon": -130.0, "lat": 50.0},
    {"id": 5, "lang": "en", "text": None, "lon": -150.0, "lat": 61.2},
    {"id": 6, "lang": None, "text": "sun", "lon": -74.0},
]


@pytest.mark.parametrize(
    ("subscription", "ids"),
    [
        (PRESETS["everything"], [1, 2, 3, 4, 5, 6]),
        (PRESETS["english"], [1, 2, 4, 5]),
        (PRESETS["wide"], [1, 2, 4]),
        (PRESETS["north_america"], [2, 4, 5]),
        (Subscription(("en",), WIDE_BOX, ("#",), match="all"), [2]),
        (Subscription(box=WIDE_BOX), [2, 3, 4]),
        (Subscription(track=("rain",)), [1]),
        (Subscription(track=("sun-heavy", "!!", "", "#tiempo")), [1, 3]),
        (Subscription(track=("#", "SUN")), [1, 2, 3, 6]),
    ],
)
def test_filter_subscription_returns_matching_posts(spark, subscription, ids):
    matched_df = filter_subscription(make_df(spark, "posts", _POSTS), subscription)
    assert sorted(post.id for post in matched_df.collect()) == ids


def test_rejects_unknown_match_mode():
    with pytest.raises(ValueError, match="match"):
        Subscription(match="some")


def test_index_over_broadcast_limit_uses_shuffle_join(spark, odd_dir):
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        routed_df = subscriptions.route_subscriptions(spark, odd_dir)
    assert "Broadcast" not in get_physical_plan(routed_df)
    assert_matches_sql(routed_df, odd_dir, subscriptions_sql.ROUTE_SUBSCRIPTIONS)


def test_spatial_join_matches_points_to_exactly_their_containing_boxes(spark):
    rng = random.Random(2)
    boxes = [Box(float("-inf"), -1e300, float("inf"), 1e300)]
    for _ in range(200):
        west = rng.randint(-800, 800) / 4
        south = rng.randint(-400, 400) / 4
        size = rng.choice([0, 0.1, 1, 8, 8.01, 64, 300])
        boxes.append(Box(west, south, west + size, south + size / 2))
    points = [corner for box in boxes for corner in (box[:2], box[2:])]
    points += [(rng.uniform(-200, 200), rng.uniform(-100, 100)) for _ in range(300)]
    points.append((float("nan"), 0.0))

    areas_df = make_df(
        spark, "areas", [{"area_id": n, **box._asdict()} for n, box in enumerate(boxes)]
    )
    post_rows = [
        {"id": n, "lon": lon, "lat": lat} for n, (lon, lat) in enumerate(points)
    ]
    posts_df = make_df(spark, "posts", post_rows)
    assert rows(AreaIndex(areas_df).locate(posts_df).select("area_id", "id")) == [
        (area_id, post_id)
        for area_id, box in enumerate(boxes)
        for post_id, (lon, lat) in enumerate(points)
        if box.west <= lon <= box.east and box.south <= lat <= box.north
    ]
