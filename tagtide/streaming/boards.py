"""Live leaderboards over all-time totals.

Totals are kept in Spark's state store, which emits only updated rows. Each batch computes its
board incrementally from the previous board and those updates, avoiding a full scan of the totals.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tagtide.functions.clock import HOUR, floor_to_interval
from tagtide.operators.boards import HASHTAGS, Board, Ranking
from tagtide.operators.counting import (
    count_by,
    count_hashtags,
    line_hashtags,
    query_counts,
)
from tagtide.operators.decoding import classify_messages, select_posts
from tagtide.operators.filters import Subscription, filter_subscription
from tagtide.operators.routing import SubscriptionIndex
from tagtide.operators.sentiment import Scorer, filter_negative, function_scorer
from tagtide.sinks.latest import LatestBoard
from tagtide.sinks.publishers import Publisher, console_sink
from tagtide.storage.tables import empty_dataframe
from tagtide.streaming.feed import start_audit_sink, unscored, start_negative_audit_sink
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions

# Extracts the items to count for each table exposed to user SQL. Unlike boards, keeps empty lines.
_SQL_TABLE_EXTRACTORS = {
    "hashtags": line_hashtags,
    "tweet": lambda lines: lines.withColumnRenamed("line", "tweet"),
}


def start_board_sink(
    job: StreamingJob,
    occurrences: DataFrame,
    ranking: Ranking,
    publishers: Sequence[Publisher],
) -> LatestBoard:
    """Start the query that counts occurrences, overwrites the stored ``board`` and publishes it."""
    latest_board = LatestBoard(job.spark, job.path_of("board"), ranking)

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        batch_time = job.batch_time("count", batch_id)
        # The board is small, so collect it once to keep consumers from recomputing the batch.
        arrow_table = ranking.advance(
            latest_board.read(before=batch_id), updated_totals
        ).toArrow()
        board = job.spark.createDataFrame(arrow_table).coalesce(1)
        latest_board.replace(board, batch_id)
        for publish in publishers:
            publish(board, batch_time)

    job.run_batches("count", count_by(occurrences, ranking.key), process_batch)
    return latest_board


def start_line_board(
    lines: DataFrame,
    options: StreamingJobOptions,
    ranking: Ranking = HASHTAGS,
    publishers: Sequence[Publisher] = (console_sink,),
) -> StreamingJob:
    """Maintain a leaderboard of relayed lines from a file or socket source."""
    job = StreamingJob(lines.sparkSession, f"{ranking.key}_board", options)
    return job.returning(
        start_board_sink(job, ranking.in_lines(lines), ranking, publishers).read
    )


def start_live_sql(
    lines: DataFrame,
    options: StreamingJobOptions,
    sql: str,
    ranking: Ranking = HASHTAGS,
    publishers: Sequence[Publisher] = (console_sink,),
) -> StreamingJob:
    """Run user SQL over the running totals of relayed lines, storing the result in ``answer``.

    The totals are exposed as ``ranking.table``, and the ranking's limits as the named parameters
    ``:size`` and ``:more_than``. Because the query is arbitrary, every batch scans all totals,
    unlike a leaderboard. Publishers receive the full result.

    SQL that fails analysis is rejected at startup. If it fails on a batch's data, the error is
    logged, the previous result is retained and counting continues.
    """
    job = StreamingJob(lines.sparkSession, f"{ranking.key}_sql", options)
    totals = count_by(_SQL_TABLE_EXTRACTORS[ranking.table](lines), ranking.key)

    def run_query(counts: DataFrame) -> DataFrame:
        params = {"size": ranking.size, "more_than": ranking.more_than}
        return query_counts({ranking.table: counts}, sql, params)

    result_table = job.snapshot_table(
        "answer", run_query(empty_dataframe(job.spark, totals.schema)).schema
    )

    def process_batch(current_totals: DataFrame, batch_id: int) -> None:
        result_table.replace(run_query(current_totals), batch_id)
        for publish in publishers:
            publish(result_table.read(), job.batch_time("count", batch_id))

    job.run_batches(
        "count", totals, process_batch, output_mode="complete", on_error="log"
    )
    return job.returning(result_table.read)


def start_feed_board(
    messages: DataFrame,
    options: StreamingJobOptions,
    board: Board,
    scorer: Scorer | None = None,
    publishers: Sequence[Publisher] = (console_sink,),
) -> StreamingJob:
    """Maintain a leaderboard from the raw feed, along with the ``rejects`` and ``audit`` tables.

    Two queries consume the feed concurrently: one writes the two tables and the other counts. The
    board therefore never blocks on those tables or reads them, however large they grow.
    """
    if board.negative_only and scorer is None:
        raise ValueError("a board of negative posts needs a scorer")
    name_prefix = (
        f"negative_{board.ranking.key}" if board.negative_only else board.ranking.key
    )
    job = StreamingJob(messages.sparkSession, f"{name_prefix}_feed_board", options)
    posts = filter_subscription(
        select_posts(classify_messages(messages)), board.subscription
    )
    if board.negative_only:
        posts = filter_negative(scorer(posts))
    with job.side_by_side():
        latest_board = start_board_sink(
            job, board.ranking.in_posts(posts), board.ranking, publishers
        )
        start_audit_sink(job, messages, board.subscription, scorer or unscored)
    return job.returning(latest_board.read)


def start_scored_board(
    messages: DataFrame,
    options: StreamingJobOptions,
    subscription: Subscription,
    score_text: Callable[[str], float | tuple[float, float]],
    ranking: Ranking = HASHTAGS,
    publishers: Sequence[Publisher] = (console_sink,),
) -> StreamingJob:
    """Maintain a leaderboard of the subscribed posts that ``score_text`` scores below zero.

    Those posts are appended to ``audit`` and non-post messages to ``rejects``. If the function
    raises, the post is excluded from the counts and written to ``failures`` with its error; every
    result row reports the failure count as ``failed_posts``. The board and the tables are written
    by separate concurrent queries, so the function should be deterministic.
    """
    job = StreamingJob(messages.sparkSession, f"scored_{ranking.key}_board", options)
    scorer = function_scorer(score_text)
    posts = filter_subscription(select_posts(classify_messages(messages)), subscription)
    occurrences = ranking.in_posts(filter_negative(scorer(posts)))
    with job.side_by_side():
        latest_board = start_board_sink(job, occurrences, ranking, publishers)
        failures = start_negative_audit_sink(job, messages, subscription, scorer)

    def read_board_with_failure_count() -> DataFrame:
        return latest_board.read().withColumn(
            "failed_posts", failures.read().agg(count("*")).scalar()
        )

    return job.returning(read_board_with_failure_count)


def start_subscription_boards(
    posts: DataFrame,
    options: StreamingJobOptions,
    subscriptions: DataFrame,
    ranking: Ranking = HASHTAGS,
) -> StreamingJob:
    """Maintain a ``boards`` table with one leaderboard per stored subscription."""
    totals = SubscriptionIndex(subscriptions).count_items(posts, ranking)
    job = StreamingJob(posts.sparkSession, "subscription_boards", options)
    group_cols = ["subscription_id"]
    boards = job.snapshot_table("boards", ranking.leaders(totals, group_cols).schema)

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        boards.replace(
            ranking.advance(boards.read(before=batch_id), updated_totals, group_cols),
            batch_id,
        )

    job.run_batches("count", totals, process_batch)
    return job.returning(boards.read)


def start_hourly_boards(posts: DataFrame, options: StreamingJobOptions) -> StreamingJob:
    """Maintain a ``boards`` table with one hashtag leaderboard per UTC hour of event time.

    There is no watermark, so arbitrarily late posts still update their hour. Each batch upserts
    only the top-k candidates for the hours it affects.
    """
    hour = floor_to_interval("ts", HOUR).alias("hour_start")
    totals = count_hashtags(posts.dropna(subset=["ts"]), per=[hour])
    job = StreamingJob(posts.sparkSession, "hourly_boards", options)
    group_cols = ["hour_start"]
    schema = HASHTAGS.leaders(totals, group_cols).schema
    boards = job.merge_table(
        "boards", schema, lambda candidates: HASHTAGS.best_of(candidates, group_cols)
    )

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        boards.upsert(HASHTAGS.leaders(updated_totals, group_cols), batch_id)

    job.run_batches("count", totals, process_batch)
    return job.returning(boards.read)
