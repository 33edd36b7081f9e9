"""Plans for all-time hashtag totals: streaming aggregation, daily loads and ad hoc SQL."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.maintenance.loads import DailyHashtags, HashtagTotals, split_loads
from tagtide.operators.counting import query_counts
from tagtide.plans.inputs import read_feed
from tagtide.reports import history
from tagtide.sources.feeds import HASHTAG_PORT, filter_by_port
from tagtide.sources.tables import read_table, stream_table
from tagtide.storage.workspace import new_scratch_dir
from tagtide.streaming.deletions import start_totals_after_deletes
from tagtide.streaming.runner import StreamingJobOptions
from tagtide.streaming.totals import add_up, start_hashtag_fold, start_running_counts

# The unbounded window stays small: N occurrences yield fewer than sqrt(2N) distinct counts.
KEYS_PER_COUNT = """
    SELECT table_name, times_seen, count(*) AS key_count,
           sum(count(*)) OVER (PARTITION BY table_name ORDER BY times_seen DESC) AS keys_at_least
    FROM (SELECT 'hashtags' AS table_name, hashtag_count AS times_seen FROM hashtags
          UNION ALL
          SELECT 'tweet', tweet_count FROM tweet)
    GROUP BY table_name, times_seen
"""


def running_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time count of each hashtag from the post stream."""
    posts = stream_table(spark, data_dir, "posts")
    return start_running_counts(posts, StreamingJobOptions.one_off(spark)).result()


def fold_hashtag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge relayed hashtags into the saved totals, using a sum as the state update function."""
    lines = filter_by_port(stream_table(spark, data_dir, "relay_lines"), HASHTAG_PORT)
    saved_totals = read_table(spark, data_dir, "saved_totals")
    return start_hashtag_fold(
        lines, StreamingJobOptions.one_off(spark), saved_totals, add_up
    ).result()


def hashtags_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's hashtag totals, deduplicating posts and retracting deleted ones."""
    messages = read_feed(spark, data_dir, streaming=True)
    return start_totals_after_deletes(
        messages, StreamingJobOptions.one_off(spark)
    ).result()


def hashtag_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of the relay's hashtag totals per 2-second batch."""
    return history.count_updates(
        filter_by_port(read_table(spark, data_dir, "relay_lines"), HASHTAG_PORT)
    )


def sql_over_counts(
    spark: SparkSession, data_dir: str, sql: str = KEYS_PER_COUNT
) -> DataFrame:
    """Run ``sql`` on the ``hashtags`` and ``tweet`` tables; defaults to a histogram of counts."""
    return query_counts(
        history.count_tables(read_table(spark, data_dir, "relay_lines")), sql
    )


def upsert_hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily load into the saved totals, retrying the last to exercise idempotency."""
    totals = HashtagTotals(spark, new_scratch_dir(spark, "totals"))
    totals.start_from(read_table(spark, data_dir, "saved_totals"))
    loads = list(split_loads(totals.count(read_table(spark, data_dir, "posts"))))
    for load_day, counts in loads + loads[-1:]:
        totals.apply(load_day, counts)
    return totals.read()


def daily_hashtag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all daily loads and return hashtag counts per posting day and language."""
    table = DailyHashtags(spark, new_scratch_dir(spark, "daily"))
    for load_day, counts in split_loads(
        table.count(read_table(spark, data_dir, "posts"))
    ):
        table.apply(load_day, counts)
    return table.read()
