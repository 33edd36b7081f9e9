"""A live hashtag leaderboard that is backfilled from the archive, then updated from the raw feed.

The archive is read once, when the job first starts. Its ids are loaded into the state store with
the first batch, so later batches deduplicate with a state lookup instead of joining the archive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from tagtide.functions.text import hashtags
from tagtide.operators.boards import HASHTAGS, Ranking
from tagtide.operators.counting import count_by, sum_by
from tagtide.operators.decoding import classify_messages, is_post, with_post_fields
from tagtide.operators.deliveries import earliest_deliveries
from tagtide.sinks.latest import LatestBoard
from tagtide.sinks.publishers import Publisher, console_sink
from tagtide.streaming.feed import REJECTS_SCHEMA
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions, reused
from tagtide.streaming.shortlist import TopKCandidates

TOTALS_SCHEMA = (
    "hashtag STRING, archive_count BIGINT, feed_count BIGINT, hashtag_count BIGINT"
)
REASON_NO_ID = "no_id"


def start_backfilled_board(
    messages: DataFrame,
    options: StreamingJobOptions,
    archive: DataFrame,
    ranking: Ranking = HASHTAGS,
    publishers: Sequence[Publisher] = (console_sink,),
) -> StreamingJob:
    """Maintain hashtag counts across the archive and feed in ``totals``, ranked in ``board``.

    Posts are deduplicated by id, keeping the earliest archive row or, if there is none, the first
    feed message. The feed should be ingested in arrival order. Both tables are backfilled before
    the feed is read. Non-post messages and posts without an id go to ``rejects``.
    """
    job = StreamingJob(messages.sparkSession, "backfilled_board", options)
    archived_table = job.append_table("archived", "id BIGINT, tags ARRAY<STRING>")
    rejects = job.append_table("rejects", REJECTS_SCHEMA)
    totals = job.merge_table(
        "totals", TOTALS_SCHEMA, lambda counts: sum_by(counts, ["hashtag"])
    )
    candidates = TopKCandidates(job, ranking)
    latest_board = LatestBoard(job.spark, job.path_of("board"), ranking)

    def apply_counts(counts: DataFrame, version: int) -> DataFrame:
        totals.upsert(counts, version)
        board = candidates.advance(totals.changes(version), totals.read, version)
        latest_board.replace(board, version)
        return board

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            rejects.append(batch_df.dropna(subset=["reason"]), batch_id)
            # Version 0 is reserved for the archive backfill.
            board = apply_counts(
                _count_tags(_filter_new_posts(batch_df), "feed_count"), batch_id + 1
            )
        for publish in publishers:
            publish(board, job.batch_time("follow", batch_id))

    if options.mode != "inspect" and latest_board.version() is None:
        if not archived_table.numbers():
            tagged_posts = archive.select(
                "id", "received_at", hashtags("text").alias("tags")
            )
            archived_table.append(earliest_deliveries(tagged_posts), 0)
        apply_counts(_count_tags(archived_table.read(), "archive_count"), 0)
    stream = _with_delivery_counts(
        _parse_messages(messages), archived_table.stream(split_backlog=False)
    )
    job.run_batches("follow", stream, process_batch)
    return job.returning(totals.read)


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract ``id`` and ``tags``, setting ``reason`` and ``raw_line`` on rejected messages."""
    reason = when(~is_post(), col("status")).when(col("id").isNull(), REASON_NO_ID)
    return with_post_fields(classify_messages(messages)).select(
        "msg_id",
        "connection_id",
        "received_at",
        "notice",
        "id",
        reason.alias("reason"),
        when(reason.isNotNull(), col("raw_line")).alias("raw_line"),
        hashtags("text").alias("tags"),
    )


def _with_delivery_counts(parsed_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    """Union the messages with a running ``deliveries`` count for each id not in the archive."""
    feed_ids = parsed_df.filter(col("reason").isNull()).select(
        "id", lit(False).alias("archived")
    )
    delivery_counts = (
        feed_ids.union(archived_df.select("id", lit(True)))
        .groupBy("id")
        .agg(count("*").alias("deliveries"), bool_or("archived").alias("archived"))
    )
    unarchived_counts = delivery_counts.filter(~col("archived")).drop("archived")
    return parsed_df.unionByName(unarchived_counts, allowMissingColumns=True)


def _filter_new_posts(batch_df: DataFrame) -> DataFrame:
    """Return posts first seen in this batch, with the ``tags`` of their earliest delivery."""
    is_message = col("deliveries").isNull()
    arrival_order = when(is_message, struct("received_at", "msg_id"))
    is_new = (F.max("deliveries") == count_if(is_message)).alias("is_new")
    grouped_by_id = batch_df.filter(col("reason").isNull()).groupBy("id")
    return grouped_by_id.agg(
        is_new, min_by("tags", arrival_order).alias("tags")
    ).filter("is_new")


def _count_tags(posts: DataFrame, source_col: str) -> DataFrame:
    """Count ``tags`` as ``TOTALS_SCHEMA`` rows, attributing every occurrence to ``source_col``."""
    counts = count_by(posts.select(explode("tags").alias("hashtag")), "hashtag")
    zero = lit(0).cast("bigint")
    source_counts = {
        "archive_count": zero,
        "feed_count": zero,
        source_col: col("hashtag_count"),
    }
    return counts.withColumns(source_counts)
