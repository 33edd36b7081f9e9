"""Individual steps of the leaderboard jobs, run in isolation to inspect intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import counting, decoding, filters, payloads, sentiment
from tagtide.operators.boards import HASHTAGS
from tagtide.plans.inputs import read_feed, read_lexicon, read_repartitioned
from tagtide.sinks.latest import LatestBoard
from tagtide.sources.feeds import HASHTAG_PORT, filter_by_port, read_lines
from tagtide.sources.tables import read_table, table_path
from tagtide.streaming.boards import start_line_board
from tagtide.streaming.runner import StreamingJobOptions

EXAMPLE_TERMS = ("bad", "not good", "Very-Good")

_DELIVERY = ("id", "received_at")


def select_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw feed in batch mode and return its posts."""
    messages = read_feed(spark, data_dir)
    return decoding.select_posts(decoding.classify_messages(messages))


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English and Spanish posts."""
    return filters.filter_language(read_table(spark, data_dir, "posts"), ["en", "es"])


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts inside the North America bounding box."""
    return filters.filter_bbox(
        read_table(spark, data_dir, "posts"), filters.NORTH_AMERICA_BOX
    )


def filter_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts matching any of ``EXAMPLE_TERMS``: a word, a phrase or a hyphenated term."""
    return filters.filter_track(read_table(spark, data_dir, "posts"), EXAMPLE_TERMS)


def filter_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ``wide`` subscription: English posts with a hashtag or inside its bounding box."""
    posts = read_table(spark, data_dir, "posts")
    return filters.filter_subscription(posts, filters.PRESETS["wide"])


def filter_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts with negative polarity, along with their sentiment scores."""
    scored = read_lexicon(spark, data_dir)(read_repartitioned(spark, data_dir, "posts"))
    return sentiment.filter_negative(scored).select(
        *_DELIVERY, "text", "polarity", "subjectivity"
    )


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post into numbered lines, as the relay does."""
    lines = counting.split_lines(read_table(spark, data_dir, "posts"))
    return lines.select(*_DELIVERY, "line_no", "line")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the relayed lines into one row per token."""
    return counting.tokenize(read_table(spark, data_dir, "relay_lines")).select(
        "line_id", "token"
    )


def filter_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag occurrence in the relayed lines."""
    return counting.filter_hashtags(tokenize(spark, data_dir))


def count_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each hashtag in the archive."""
    return counting.count_hashtags(read_table(spark, data_dir, "posts"))


def count_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each non-empty line in the archive."""
    return counting.count_texts(read_table(spark, data_dir, "posts"))


def filter_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that occur more than twice in the archive."""
    return counting.filter_repeated(count_texts(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags in the archive."""
    return counting.top_k(count_hashtags(spark, data_dir), "hashtag", "hashtag_count")


def chart_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the archive's hashtag leaderboard into the dashboard's form fields."""
    return payloads.chart_payload(top_k(spark, data_dir))


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relay's hashtag job and return the stored labels and counts a dashboard polls."""
    lines = filter_by_port(
        read_lines(spark, table_path(data_dir, "relay_lines")), HASHTAG_PORT
    )
    job = start_line_board(
        lines, StreamingJobOptions.one_off(spark), HASHTAGS, publishers=()
    )
    return LatestBoard(spark, job.path_of("board"), HASHTAGS).chart()
