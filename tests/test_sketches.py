"""Tests that approximate results stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql.functions import col, floor, lit, timestamp_add

from tagtide.operators.sketches import (
    CountMin,
    estimate_authors_between,
    daily_author_sketches,
)
from tagtide.plans import sketches, steps_sql
from tagtide.plans.feed import delivery_lag_quantiles
from tagtide.plans.shared_sql import DATED_TAGS, utc_date
from tagtide.streaming.heavy_hitters import start_leading_lines
from tests.building import START, LandingDirectory, read_rows
from tests.comparing import rows, fetch_sql_rows


def test_small_heavy_hitter_summary_stays_within_bounds_across_batches(
    spark, tmp_path, options
):
    rng = random.Random(4)
    capacity = 12
    exact_counts = Counter()
    landing = LandingDirectory(spark, tmp_path, "posts")
    for batch_id in range(4):
        # The most frequent lines change between batches, so entries are evicted and reinserted.
        lines = [
            f"line {(int(rng.paretovariate(0.7)) + 7 * batch_id) % 20}"
            for _ in range(300)
        ]
        exact_counts.update(lines)
        landing.add([{"text": line} for line in [*lines, None, ""]])
        job = start_leading_lines(landing.stream(), options, capacity)

    summary = rows(spark.read.parquet(job.path_of("summary/version=3")))
    max_error = exact_counts.total() / capacity
    assert len(summary) == capacity
    assert any(low < high for _, low, high, _ in summary)
    for line, low, high, total in summary:
        assert (
            low <= exact_counts.pop(line) <= high <= low + max_error and total == 1200
        )
    assert max(exact_counts.values()) <= max_error


def test_approx_top_hashtags(spark, medium_dir):
    exact_counts = dict(fetch_sql_rows(medium_dir, steps_sql.COUNT_HASHTAGS))
    total = sum(exact_counts.values())
    estimates = rows(sketches.approx_top_hashtags(spark, medium_dir))
    assert {tag for tag in exact_counts if exact_counts[tag] > total / 500} <= {
        tag for tag, *_ in estimates
    }
    for tag, estimate, total_count in estimates:
        assert (
            exact_counts[tag] >= total / 1000 >= abs(estimate - exact_counts[tag])
            and total_count == total
        )


def test_approx_repeated_lines(spark, medium_dir):
    exact_counts = dict(fetch_sql_rows(medium_dir, steps_sql.COUNT_TEXTS))
    max_error = sum(exact_counts.values()) / 2000
    top_lines = rows(sketches.approx_repeated_lines(spark, medium_dir))
    assert len(top_lines) == 10
    assert all(
        3 <= low <= exact_counts[line] <= high <= low + max_error
        for line, low, high in top_lines
    )
    min_top_count = min(exact_counts.pop(line) for line, *_ in top_lines)
    assert max(exact_counts.values()) <= min_top_count + max_error


def test_approx_hashtag_lookup(spark, medium_dir):
    exact_counts = Counter(dict(fetch_sql_rows(medium_dir, steps_sql.COUNT_HASHTAGS)))
    estimates = rows(sketches.approx_hashtag_lookup(spark, medium_dir))
    errors = [estimate - exact_counts[tag] for tag, estimate in estimates]
    assert (
        len(errors) == len(read_rows(medium_dir, "saved_totals")) and min(errors) >= 0
    )
    assert sum(
        error <= exact_counts.total() / 10_000 for error in errors
    ) >= 0.99 * len(errors)


def test_count_min_sketch_never_underestimates_with_collisions(spark):
    count_min = CountMin(width=16, depth=3)
    items = spark.range(1000).select((col("id") % 100).cast("string").alias("item"))
    sketch = count_min.build(items, "item")
    assert sketch.count() <= 48
    estimates = rows(count_min.estimate(sketch, items.distinct(), "item"))
    assert len(estimates) == 100 and all(
        10 <= estimate <= 1000 for _, estimate in estimates
    )


def test_daily_and_cumulative_distinct_authors(spark, medium_dir):
    exact_rows = fetch_sql_rows(
        medium_dir,
        f"""SELECT DISTINCT hashtag, {utc_date("ts")} AS post_day,
                   count(DISTINCT user_id) OVER (PARTITION BY hashtag, post_day),
                   count(DISTINCT user_id) OVER (PARTITION BY hashtag ORDER BY post_day)
            FROM {DATED_TAGS} WHERE user_id IS NOT NULL""",
    )
    estimates = rows(sketches.approx_hashtag_reach(spark, medium_dir))
    for estimated, exact in zip(estimates, sorted(exact_rows), strict=True):
        assert estimated[:2] == exact[:2]
        assert all(
            abs(estimated[n] - exact[n]) <= max(1, 0.05 * exact[n]) for n in (2, 3)
        )


def test_distinct_authors_over_date_range(spark):
    day = col("id") % 3
    posts = spark.range(150_000).select(
        timestamp_add("HOUR", day * 24, lit(START)).alias("ts"),
        (floor(col("id") / 3) + day * 20_000).alias("user_id"),
        lit("#a").alias("text"),
    )
    start_date, end_date = (START.date() + timedelta(days=days) for days in (1, 2))
    [(_, author_count)] = rows(
        estimate_authors_between(daily_author_sketches(posts), start_date, end_date)
    )
    assert abs(author_count - 70_000) < 0.05 * 70_000


def test_delivery_lag_quantiles(spark, odd_dir):
    lags_by_hour = defaultdict(list)
    for post in read_rows(odd_dir, "posts"):
        if post["ts"]:
            hour = post["received_at"].replace(minute=0, second=0, microsecond=0)
            lags_by_hour[hour].append(
                (post["received_at"] - post["ts"]) // timedelta(microseconds=1)
            )
    for hour, count, *quantiles, max_lag in rows(
        delivery_lag_quantiles(spark, odd_dir)
    ):
        sorted_lags = sorted(lags_by_hour.pop(hour))
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for prob, lag in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(sorted_lags, lag) + 1
            max_rank = bisect_right(sorted_lags, lag)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= prob * count <= max_rank + tolerance
            )
    assert not lags_by_hour
