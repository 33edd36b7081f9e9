"""Plans for hashtag trends: windowed counts, bursts, normalization and reach."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.reports import hashtags, trends
from tagtide.sources.tables import read_table, stream_table
from tagtide.streaming import windows
from tagtide.streaming.replay import replay
from tagtide.streaming.runner import StreamingJobOptions


def sliding_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags in one-hour windows that slide every ten minutes."""
    posts = stream_table(spark, data_dir, "posts")
    return windows.start_sliding_counts(
        posts, StreamingJobOptions.one_off(spark)
    ).result()


def on_time_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags in ten-minute tumbling windows with ten minutes of allowed lateness."""
    return replay(
        read_table(spark, data_dir, "posts"), windows.start_on_time_counts
    ).result()


def hashtag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hashtag's occurrences into session windows with a 30-minute inactivity gap."""
    posts = stream_table(spark, data_dir, "posts")
    return windows.start_episodes(posts, StreamingJobOptions.one_off(spark)).result()


def decayed_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hashtag using exponential decay with a six-hour half-life."""
    posts = stream_table(spark, data_dir, "posts")
    return windows.start_fading_scores(
        posts, StreamingJobOptions.one_off(spark)
    ).result()


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a hashtag's count spikes relative to the previous 24 hours."""
    return trends.detect_bursts(read_table(spark, data_dir, "posts"))


def daily_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hashtags with their previous rank and days in the top ten."""
    return trends.daily_rank_changes(read_table(spark, data_dir, "posts"))


def normalized_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags after normalizing case, punctuation and Unicode form."""
    return hashtags.count_normalized_hashtags(read_table(spark, data_dir, "posts"))


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's distinct post, text and author counts and its top author's share."""
    return hashtags.hashtag_reach_stats(read_table(spark, data_dir, "posts"))
