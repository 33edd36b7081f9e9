"""Queries that evaluate many stored subscriptions against one table or stream of posts."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.boards import REPEATED_LINES
from tagtide.operators.routing import SubscriptionIndex
from tagtide.plans.inputs import read_repartitioned, stream_repartitioned
from tagtide.reports.subscriptions import boards_by_subscription, term_match_counts
from tagtide.sources.tables import read_table
from tagtide.streaming.boards import start_subscription_boards
from tagtide.streaming.runner import StreamingJobOptions


def route_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post delivery and matching subscription, with the match reasons."""
    index = SubscriptionIndex(read_table(spark, data_dir, "subscriptions"))
    routed = index.route(read_repartitioned(spark, data_dir, "posts"))
    return routed.select("subscription_id", "id", "received_at", "by_track", "by_box")


def top_hashtags_by_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a streaming hashtag leaderboard for each subscription."""
    posts = stream_repartitioned(spark, data_dir, "posts")
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return start_subscription_boards(
        posts, StreamingJobOptions.one_off(spark), subscriptions
    ).result()


def repeated_texts_by_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most repeated lines for each subscription."""
    posts = read_repartitioned(spark, data_dir, "posts")
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return boards_by_subscription(posts, subscriptions, REPEATED_LINES)


def track_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and exclusive post matches for each track term within its subscription."""
    posts = read_repartitioned(spark, data_dir, "posts")
    return term_match_counts(posts, read_table(spark, data_dir, "subscriptions"))
