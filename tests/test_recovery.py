"""Tests that streaming jobs match their batch results after restarts, a crash and, where
supported, out-of-order input."""

import random
from dataclasses import replace
from functools import partial
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from tagtide.operators.boards import REPEATED_LINES, STANDARD_BOARDS
from tagtide.operators.filters import PRESETS
from tagtide.plans import (
    boards_sql,
    copies_sql,
    dashboards_sql,
    feed_sql,
    live_sql,
    sentiment_sql,
    subscriptions_sql,
    totals_sql,
    trends_sql,
)
from tagtide.plans.inputs import read_lexicon
from tagtide.plans.live import emoji_balance
from tagtide.sources.feeds import HASHTAG_PORT, REPEATS_PORT
from tagtide.sources.tables import read_table
from tagtide.streaming import (
    backfill,
    boards,
    dashboards,
    deletions,
    feed,
    heavy_hitters,
    repeats,
    sentiment,
    totals,
    windows,
)
from tagtide.streaming.runner import StreamingJob
from tests.building import LandingDirectory, read_rows
from tests.comparing import assert_matches_sql


@pytest.fixture
def check(spark, odd_dir, options, tmp_path, monkeypatch):
    """Return a function that streams a table through a job in three micro-batches and compares
    the result with reference SQL. The second batch crashes after its output is written and
    compacted, but before it is committed to the checkpoint."""
    original_run_batches = StreamingJob.run_batches
    crashed_steps = set()

    def crash_once(job, step, stream, handler, **kwargs):
        def handle_batch(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1 and step not in crashed_steps:
                crashed_steps.add(step)
                raise RuntimeError("planned crash")

        original_run_batches(job, step, stream, handle_batch, **kwargs)

    monkeypatch.setattr(StreamingJob, "run_batches", crash_once)

    def run_with_restart(start, landing):
        try:
            return start(landing.stream(), replace(options, compact_every=2))
        except StreamingQueryException as error:
            assert "planned crash" in str(error)
            return run_with_restart(start, landing)

    def check_job(start, table, sql, order_by=None, port=None, drop_columns=()):
        rows = [row for row in read_rows(odd_dir, table) if row.get("port") == port]
        random.Random(3).shuffle(rows)
        if order_by:
            rows.sort(key=itemgetter(*order_by))
        landing = LandingDirectory(spark, tmp_path, table)
        for index in range(3):
            batch = rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]
            landing.add(batch[::-1])
            job = run_with_restart(start, landing)
        assert crashed_steps
        assert_matches_sql(job.result().drop(*drop_columns), odd_dir, sql)

    return check_job


def test_ingest(check):
    check(feed.start_ingest, "feed_messages", feed_sql.INGEST_FEED)


def test_line_relay(check):
    start = partial(feed.start_line_relay, subscription=PRESETS["wide"])
    check(
        start,
        "feed_messages",
        feed_sql.RELAY_FEED_LINES,
        drop_columns=["port", "received_at"],
    )


def test_negative_audit(check, spark, odd_dir):
    subscription = PRESETS["north_america_tags"]
    scorer = read_lexicon(spark, odd_dir)
    start = partial(feed.start_negative_audit, subscription=subscription, scorer=scorer)
    extra_columns = ["received_at", "scorer_error"]
    check(
        start, "feed_messages", feed_sql.NEGATIVE_POST_AUDIT, drop_columns=extra_columns
    )


def test_heavy_hitter_hashtags_are_exact_within_capacity(check):
    exact_sql = f"""
        SELECT hashtag, hashtag_count AS estimate, sum(hashtag_count) OVER ()::BIGINT AS total_count
        FROM ({totals_sql.RUNNING_HASHTAG_COUNTS}) QUALIFY 1000 * estimate >= total_count
    """
    check(heavy_hitters.start_leading_hashtags, "posts", exact_sql)


def test_feed_board(check):
    start = partial(boards.start_feed_board, board=STANDARD_BOARDS["language"])
    check(start, "feed_messages", boards_sql.LANGUAGE_HASHTAGS)


def test_scored_board(check):
    english = PRESETS["english"]
    start = partial(
        boards.start_scored_board, subscription=english, score_text=emoji_balance
    )
    check(start, "feed_messages", live_sql.PLUGIN_NEGATIVE_BOARD)


def test_backfilled_board(check, spark, odd_dir):
    start = partial(
        backfill.start_backfilled_board, archive=read_table(spark, odd_dir, "posts")
    )
    check(
        start, "feed_messages", live_sql.BACKFILL_THEN_FOLLOW, ["received_at", "msg_id"]
    )


def test_repeated_line_board(check):
    start = partial(boards.start_line_board, ranking=REPEATED_LINES)
    check(start, "relay_lines", boards_sql.RELAY_REPEATED_BOARD, port=REPEATS_PORT)


def test_subscription_boards(check, spark, odd_dir):
    subscriptions_df = read_table(spark, odd_dir, "subscriptions")
    start = partial(boards.start_subscription_boards, subscriptions=subscriptions_df)
    check(start, "posts", subscriptions_sql.TOP_HASHTAGS_BY_SUBSCRIPTION)


def test_hourly_boards(check):
    check(boards.start_hourly_boards, "posts", boards_sql.HOURLY_TOP_HASHTAGS)


def test_running_counts(check):
    check(totals.start_running_counts, "posts", totals_sql.RUNNING_HASHTAG_COUNTS)


def test_hashtag_fold(check, spark, odd_dir):
    saved_totals = read_table(spark, odd_dir, "saved_totals")
    start = partial(totals.start_hashtag_fold, saved_totals=saved_totals)
    check(start, "relay_lines", totals_sql.FOLD_HASHTAG_STATE, port=HASHTAG_PORT)


def test_totals_after_deletes(check):
    check(
        deletions.start_totals_after_deletes,
        "feed_messages",
        totals_sql.HASHTAGS_AFTER_DELETES,
    )


def test_dashboard_state(check):
    check(
        dashboards.start_dashboard_state,
        "dashboard_requests",
        dashboards_sql.DASHBOARD_STATE,
    )


def test_sliding_counts(check):
    check(windows.start_sliding_counts, "posts", trends_sql.SLIDING_HASHTAG_COUNTS)


def test_episodes(check):
    check(windows.start_episodes, "posts", trends_sql.HASHTAG_EPISODES)


def test_decayed_scores(check):
    check(windows.start_fading_scores, "posts", trends_sql.DECAYED_HASHTAGS)


def test_area_sentiment(check, spark, odd_dir):
    areas = read_table(spark, odd_dir, "areas")
    lexicon = read_lexicon(spark, odd_dir)
    start = partial(sentiment.start_area_sentiment, areas=areas, scorer=lexicon)
    check(start, "posts", sentiment_sql.AREA_SENTIMENT)


def test_on_time_counts(check):
    check(
        windows.start_on_time_counts,
        "posts",
        trends_sql.ON_TIME_HASHTAG_COUNTS,
        ["received_at"],
    )


def test_first_deliveries(check):
    check(
        repeats.start_first_deliveries,
        "posts",
        feed_sql.FIRST_DELIVERIES,
        ["received_at"],
    )


def test_repeat_alerts(check):
    order_by = ["received_at", "line_id"]
    check(
        repeats.start_repeat_alerts,
        "relay_lines",
        copies_sql.REPEAT_ALERTS,
        order_by,
        REPEATS_PORT,
    )


def test_expiring_counts(check):
    sql = copies_sql.EXPIRING_LINE_COUNTS
    check(
        repeats.start_expiring_counts, "relay_lines", sql, ["received_at"], REPEATS_PORT
    )
