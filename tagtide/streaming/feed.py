"""Jobs that decode the raw feed and write its posts to downstream tables.

Each job writes non-post messages, unchanged and with a reason, to the ``rejects`` dead-letter
table, so every message is accounted for and bad records never fail the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tagtide.operators.counting import split_lines
from tagtide.operators.decoding import classify_messages, is_post, with_post_fields
from tagtide.operators.distribution import repartition_if_few_splits
from tagtide.operators.filters import Subscription, filter_subscription
from tagtide.operators.sentiment import Scorer, filter_negative
from tagtide.sources.feeds import HASHTAG_PORT
from tagtide.storage.tables import AppendTable
from tagtide.streaming.runner import (
    BatchHandler,
    StreamingJob,
    StreamingJobOptions,
    reused,
)

REJECTS_SCHEMA = (
    "msg_id BIGINT, connection_id BIGINT, received_at TIMESTAMP, raw_line STRING, "
    "reason STRING, notice STRING"
)
INGESTED_POSTS_SCHEMA = (
    "msg_id BIGINT, received_at TIMESTAMP, id BIGINT, ts TIMESTAMP, lang STRING, "
    "lon DOUBLE, lat DOUBLE, text STRING, user_id BIGINT"
)
AUDIT_SCHEMA = (
    "msg_id BIGINT, received_at TIMESTAMP, text STRING, polarity DOUBLE, subjectivity DOUBLE, "
    "scorer_error STRING"
)
FAILURES_SCHEMA = "msg_id BIGINT, received_at TIMESTAMP, text STRING, scorer_error STRING, scorer_message STRING"
RELAYED_LINES_SCHEMA = (
    "msg_id BIGINT, line_no INT, port INT, received_at TIMESTAMP, line STRING"
)

_SUBSCRIPTION_FIELDS = ("lang", "lon", "lat", "text")
_ALL_FIELDS = ("id", "ts", "user_id", *_SUBSCRIPTION_FIELDS)


def _make_decode_handler(
    rejects: AppendTable,
    write_posts: BatchHandler,
    fields: Sequence[str] = _SUBSCRIPTION_FIELDS,
) -> BatchHandler:
    """Build a handler that decodes each message once and routes it to posts or ``rejects``."""

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        decoded_df = with_post_fields(
            classify_messages(repartition_if_few_splits(messages))
        ).select(
            "msg_id",
            "connection_id",
            "received_at",
            "status",
            "notice",
            when(~is_post(), col("raw_line")).alias("raw_line"),
            *fields,
        )
        with reused(decoded_df):
            write_posts(decoded_df.filter(is_post()), batch_id)
            rejects.append(
                decoded_df.filter(~is_post()).withColumnRenamed("status", "reason"),
                batch_id,
            )

    return process_batch


def start_ingest(messages: DataFrame, options: StreamingJobOptions) -> StreamingJob:
    """Ingest a stream of feed messages into a typed ``posts`` table."""
    job = StreamingJob(messages.sparkSession, "ingest", options)
    posts = job.append_table("posts", INGESTED_POSTS_SCHEMA)
    handler = _make_decode_handler(
        job.append_table("rejects", REJECTS_SCHEMA), posts.append, _ALL_FIELDS
    )
    job.run_batches("decode", messages, handler)
    return job.returning(posts.read)


def ingest_batch(messages: DataFrame, output_dir: str, load_id: int = 0) -> DataFrame:
    """Run the batch equivalent of ``start_ingest``. Idempotent for a given ``load_id``."""
    posts = AppendTable(
        messages.sparkSession, f"{output_dir}/posts", INGESTED_POSTS_SCHEMA
    )
    rejects = AppendTable(
        messages.sparkSession, f"{output_dir}/rejects", REJECTS_SCHEMA
    )
    _make_decode_handler(rejects, posts.append, _ALL_FIELDS)(messages, load_id)
    return posts.read()


def start_line_relay(
    messages: DataFrame,
    options: StreamingJobOptions,
    subscription: Subscription,
    port: int = HASHTAG_PORT,
) -> StreamingJob:
    """Split the subscribed posts into a ``lines`` table that the counting jobs can stream from."""
    job = StreamingJob(messages.sparkSession, "line_relay", options)
    lines = job.append_table("lines", RELAYED_LINES_SCHEMA)

    def write_lines(posts: DataFrame, batch_id: int) -> None:
        subscribed = filter_subscription(posts, subscription)
        lines.append(split_lines(subscribed).withColumn("port", lit(port)), batch_id)

    job.run_batches(
        "decode",
        messages,
        _make_decode_handler(job.append_table("rejects", REJECTS_SCHEMA), write_lines),
    )
    return job.returning(lines.read)


def unscored(posts: DataFrame) -> DataFrame:
    """Set both scores to null. This is the no-op scorer for jobs that need no sentiment."""
    null_score = lit(None).cast("double")
    return posts.withColumns({"polarity": null_score, "subjectivity": null_score})


def start_audit_sink(
    job: StreamingJob,
    messages: DataFrame,
    subscription: Subscription,
    scorer: Scorer = unscored,
    condition: Column | None = None,
) -> AppendTable:
    """Start the query that appends the text and scores of subscribed posts to ``audit``."""
    audit = job.append_table("audit", AUDIT_SCHEMA)

    def write_audit(posts: DataFrame, batch_id: int) -> None:
        scored = scorer(filter_subscription(posts, subscription)).to(audit.schema)
        audit.append(
            scored if condition is None else scored.filter(condition), batch_id
        )

    job.run_batches(
        "decode",
        messages,
        _make_decode_handler(job.append_table("rejects", REJECTS_SCHEMA), write_audit),
    )
    return audit


def start_negative_audit_sink(
    job: StreamingJob, messages: DataFrame, subscription: Subscription, scorer: Scorer
) -> AppendTable:
    """Start the query that routes subscribed posts by the result of a ``function_scorer``.

    Negative posts are appended to ``audit``, and posts that fail scoring to the returned
    ``failures`` table.
    """
    audit = job.append_table("audit", AUDIT_SCHEMA)
    failures = job.append_table("failures", FAILURES_SCHEMA)

    def route_posts(posts: DataFrame, batch_id: int) -> None:
        with reused(scorer(filter_subscription(posts, subscription))) as scored:
            audit.append(filter_negative(scored), batch_id)
            failures.append(scored.dropna(subset=["scorer_error"]), batch_id)

    job.run_batches(
        "decode",
        messages,
        _make_decode_handler(job.append_table("rejects", REJECTS_SCHEMA), route_posts),
    )
    return failures


def start_negative_audit(
    messages: DataFrame,
    options: StreamingJobOptions,
    subscription: Subscription,
    scorer: Scorer,
) -> StreamingJob:
    """Maintain an ``audit`` table of the negative subscribed posts and their scores.

    Posts on which a user-supplied scorer fails are also recorded, with their ``scorer_error``.
    """
    job = StreamingJob(messages.sparkSession, "negative_audit", options)
    is_negative_or_failed = (col("polarity") < 0) | col("scorer_error").isNotNull()
    return job.returning(
        start_audit_sink(
            job, messages, subscription, scorer, is_negative_or_failed
        ).read
    )
