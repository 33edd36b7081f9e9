"""Jobs that detect duplicates: redelivered posts and repeated lines.

All of them require their input to be ingested in arrival order.

Spark's stateful operators emit a key's state after a batch, but not the input row that caused
the change. Where that row is needed, the operator's output is unioned with the batch's input
rows and the two are compared in the batch handler.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    min_by,
    session_window,
    struct,
)

from tagtide.functions.clock import MINUTE, micros_between
from tagtide.operators.counting import (
    REPEAT_THRESHOLD,
    filter_repeated,
    first_per_group,
    relayed_texts,
)
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions, reused

ALERTS_SCHEMA = (
    "tweet STRING, first_seen TIMESTAMP, line_id BIGINT, alerted_at TIMESTAMP"
)
RUNS_SCHEMA = (
    "tweet STRING, tweet_count BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP"
)


def start_first_deliveries(
    posts: DataFrame, options: StreamingJobOptions
) -> StreamingJob:
    """Deduplicate by id, appending each first delivery to ``posts``. State holds only the ids."""
    job = StreamingJob(posts.sparkSession, "first_deliveries", options)
    table = job.append_table("posts", posts.schema)
    new_ids = posts.select("id").dropDuplicates().withColumn("is_new", lit(True))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest = batch_df.groupBy("id").agg(
            bool_or("is_new").alias("is_new"),
            min_by(struct(*posts.columns), "received_at").alias("post"),
        )
        table.append(earliest.filter("is_new").select("post.*"), batch_id)

    job.run_batches(
        "deduplicate",
        posts.unionByName(new_ids, allowMissingColumns=True),
        process_batch,
    )
    return job.returning(table.read)


def start_repeat_alerts(
    lines: DataFrame, options: StreamingJobOptions, more_than: int = REPEAT_THRESHOLD
) -> StreamingJob:
    """Append one row to ``alerts`` when a line's count first exceeds ``more_than``."""
    job = StreamingJob(lines.sparkSession, "repeat_alerts", options)
    alerts = job.append_table("alerts", ALERTS_SCHEMA)
    texts = relayed_texts(lines).select("tweet", "line_id", "received_at")
    totals = texts.groupBy("tweet").agg(
        count("*").alias("total"), F.min("received_at").alias("first_seen")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_count = F.max("total") - count("received_at")
        threshold_crossings = batch_df.groupBy("tweet").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("total").alias("total"),
            (more_than + 1 - previous_count).alias("place"),
        )
        threshold_crossings = threshold_crossings.filter(
            (col("total") > more_than) & (col("place") >= 1)
        )
        occurrences = batch_df.filter(col("total").isNull()).select(*texts.columns)
        first_occurrences = first_per_group(
            occurrences, ["tweet"], ["received_at", "line_id"], more_than + 1
        )
        new_alerts = first_occurrences.join(threshold_crossings, ["tweet", "place"])
        with reused(batch_df):
            alerts.append(
                new_alerts.withColumnRenamed("received_at", "alerted_at"), batch_id
            )

    job.run_batches(
        "count", texts.unionByName(totals, allowMissingColumns=True), process_batch
    )
    return job.returning(alerts.read)


def start_expiring_counts(
    lines: DataFrame,
    options: StreamingJobOptions,
    quiet: int = 10 * MINUTE,
    disorder: int = 0,
) -> StreamingJob:
    """Count repeated lines in session windows with an inactivity gap of ``quiet`` microseconds.

    Expired sessions are appended to ``runs`` and evicted, so state holds only recent lines.
    The result also includes sessions still in state; the ``expired`` column marks the closed ones.
    ``disorder`` is the allowed lateness of ``received_at`` across batches, in microseconds.
    """
    job = StreamingJob(lines.sparkSession, "expiring_counts", options)
    closed_sessions = job.append_table("runs", RUNS_SCHEMA)
    # The extra millisecond keeps a session open for a line that arrives exactly at its end.
    # Empty lines are dropped only on output, so that they still advance the watermark.
    sessions = (
        lines.select(col("line").alias("tweet"), "received_at")
        .withWatermark("received_at", f"{disorder} microseconds 1 millisecond")
        .groupBy("tweet", session_window("received_at", f"{quiet} microseconds"))
        .agg(
            count("*").alias("tweet_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )

    def process_batch(expired_df: DataFrame, batch_id: int) -> None:
        closed_sessions.append(filter_repeated(expired_df), batch_id)

    def read_all_sessions() -> DataFrame:
        completed_batches = job.batches_done("count")
        emitted_df = closed_sessions.read(before=completed_batches).withColumn(
            "expired", lit(True)
        )
        if not completed_batches:
            return emitted_df
        state_df = job.read_state("count", completed_batches)
        pending_df = state_df.select(
            "key.tweet", "value.count", "value.min", "value.max"
        )
        pending_df = pending_df.toDF(*closed_sessions.schema.names)
        idle_micros = micros_between(
            "last_seen", pending_df.agg(F.max("last_seen")).scalar()
        )
        return emitted_df.union(
            filter_repeated(pending_df).withColumn("expired", idle_micros > quiet)
        )

    job.run_batches("count", sessions, process_batch, output_mode="append")
    return job.returning(read_all_sessions)
