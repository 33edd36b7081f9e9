"""Leaderboard queries: streaming from the feed or relay, rebuilt from the archive, and historical."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagtide.maintenance.boards import rebuild_boards
from tagtide.operators.boards import HASHTAGS, REPEATED_LINES, STANDARD_BOARDS, Ranking
from tagtide.plans.inputs import read_feed, read_lexicon, read_repartitioned
from tagtide.reports import hashtags, history
from tagtide.sinks.publishers import Publisher, RecordingSender, console_sink, http_sink
from tagtide.sources.feeds import HASHTAG_PORT, REPEATS_PORT, filter_by_port
from tagtide.sources.tables import read_table, stream_table
from tagtide.storage.workspace import new_scratch_dir
from tagtide.streaming.boards import (
    start_feed_board,
    start_hourly_boards,
    start_line_board,
)
from tagtide.streaming.replay import replay
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions


def _dry_run_publishers(sender: RecordingSender) -> list[Publisher]:
    """Return publishers that print each leaderboard and record its payload without sending it."""
    return [console_sink, http_sink("dry-run", sender=sender)]


def _feed_board(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    board = STANDARD_BOARDS[name]
    return start_feed_board(
        read_feed(spark, data_dir, streaming=True),
        StreamingJobOptions.one_off(spark),
        board,
        scorer=read_lexicon(spark, data_dir) if board.negative_only else None,
        publishers=_dry_run_publishers(RecordingSender()),
    ).result()


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags in the raw feed's English posts within the wide bounding box."""
    return _feed_board(spark, data_dir, "trending")


def negative_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags in the raw feed's negative English posts."""
    return _feed_board(spark, data_dir, "negative")


def repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most repeated lines in the raw feed's English posts from North America."""
    return _feed_board(spark, data_dir, "repeated")


def language_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags in the raw feed's English posts, regardless of location."""
    return _feed_board(spark, data_dir, "language")


def _replay_relay_board(
    lines: DataFrame, ranking: Ranking, sender: RecordingSender
) -> StreamingJob:
    start_job = partial(
        start_line_board, ranking=ranking, publishers=_dry_run_publishers(sender)
    )
    return replay(lines, start_job, restart_halfway=True)


def relay_hashtag_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtag leaderboard of the relay lines, restarting the job halfway through."""
    lines = filter_by_port(read_table(spark, data_dir, "relay_lines"), HASHTAG_PORT)
    return _replay_relay_board(lines, HASHTAGS, RecordingSender()).result()


def relay_repeated_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard of repeated relay lines, restarting the job halfway through."""
    lines = filter_by_port(read_table(spark, data_dir, "relay_lines"), REPEATS_PORT)
    return _replay_relay_board(lines, REPEATED_LINES, RecordingSender()).result()


def socket_hashtag_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the socket job's leaderboard, using recorded relay lines instead of a live connection.

    To read from a TCP endpoint, run ``tagtide line-board hashtags --input tcp://HOST:PORT``.
    """
    lines = filter_by_port(stream_table(spark, data_dir, "relay_lines"), HASHTAG_PORT)
    publishers = _dry_run_publishers(RecordingSender())
    return start_line_board(
        lines, StreamingJobOptions.one_off(spark), HASHTAGS, publishers
    ).result()


def publish_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last payload a dashboard receives after a simulated outage on the first send."""
    sender = RecordingSender(outages=1)
    lines = filter_by_port(read_table(spark, data_dir, "relay_lines"), HASHTAG_PORT)
    _replay_relay_board(lines, HASHTAGS, sender)
    return spark.sql("SELECT :label AS label, :data AS data", args=sender.payloads[-1])


def rebuild_all_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four standard leaderboards from the archive in one batch run."""
    posts = read_repartitioned(spark, data_dir, "posts")
    return rebuild_boards(
        posts, new_scratch_dir(spark, "boards"), read_lexicon(spark, data_dir)
    )


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the all-time hashtag leaderboard after each 2-second relay batch."""
    return history.board_history(
        filter_by_port(read_table(spark, data_dir, "relay_lines"), HASHTAG_PORT)
    )


def hourly_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtag leaderboard for each event-time hour, updated as late posts arrive."""
    posts = stream_table(spark, data_dir, "posts")
    return start_hourly_boards(posts, StreamingJobOptions.one_off(spark)).result()


def top_hashtags_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtag leaderboard for each language."""
    return hashtags.boards_by_language(read_table(spark, data_dir, "posts"))


def top_hashtags_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtag leaderboard for each named area."""
    posts = read_table(spark, data_dir, "posts")
    return hashtags.boards_by_area(posts, read_table(spark, data_dir, "areas"))
