"""Approximate heavy hitters of an unbounded stream, using a fixed-size frequent-items sketch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagtide.operators.boards import HASHTAGS, REPEATED_LINES, Ranking
from tagtide.operators.counting import count_by, top_k
from tagtide.operators.sketches import FREQUENT_ITEMS_SCHEMA, update_frequent_items
from tagtide.storage.tables import SnapshotTable
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions


def _start_summary_sink(
    job: StreamingJob, posts: DataFrame, ranking: Ranking, capacity: int
) -> SnapshotTable:
    summary = job.snapshot_table("summary", FREQUENT_ITEMS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = count_by(ranking.in_posts(batch_df), ranking.key)
        previous = summary.read(before=batch_id)
        summary.replace(update_frequent_items(previous, counts, capacity), batch_id)

    job.run_batches("summarize", posts.select("text"), process_batch)
    return summary


def start_leading_hashtags(
    posts: DataFrame, options: StreamingJobOptions, one_in: int = 1000
) -> StreamingJob:
    """Report hashtags that account for at least ``1 / one_in`` of all hashtag occurrences.

    There are no false positives, and every hashtag above twice that threshold is reported.
    Estimates never overcount, and undercount by at most half the threshold.
    """
    job = StreamingJob(posts.sparkSession, "leading_hashtags", options)
    summary = _start_summary_sink(job, posts, HASHTAGS, capacity=2 * one_in)

    def read_heavy_hitters() -> DataFrame:
        frequent = summary.read().filter(
            col("count_low") * one_in >= col("total_count")
        )
        return frequent.drop("count_high").toDF("hashtag", "estimate", "total_count")

    return job.returning(read_heavy_hitters)


def start_leading_lines(
    posts: DataFrame, options: StreamingJobOptions, capacity: int = 4000
) -> StreamingJob:
    """Maintain a leaderboard of repeated lines with guaranteed lower and upper count bounds."""
    job = StreamingJob(posts.sparkSession, "leading_lines", options)
    summary = _start_summary_sink(job, posts, REPEATED_LINES, capacity)

    def read_heavy_hitters() -> DataFrame:
        repeated = summary.read().filter(col("count_low") > REPEATED_LINES.more_than)
        board = top_k(repeated, "item", "count_low", REPEATED_LINES.size)
        return board.select(col("item").alias("tweet"), "count_low", "count_high")

    return job.returning(read_heavy_hitters)
