"""Event-time hashtag aggregations: sliding, tumbling and session windows, and decayed scores.

Jobs that must count all late data cannot use a watermark, so their state would never be evicted.
They are stateless instead: each batch is reduced to partial aggregates that the table merges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, least, when

from tagtide.functions.clock import DAY, HOUR, MINUTE, micros_between, floor_to_interval
from tagtide.functions.text import hashtags
from tagtide.operators.counting import count_by, count_hashtags, post_hashtags, sum_by
from tagtide.operators.sequences import sessionize, merge_sessions
from tagtide.streaming.partials import start_upsert_sink
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions


def start_sliding_counts(
    posts: DataFrame,
    options: StreamingJobOptions,
    length: int = HOUR,
    slide: int = 10 * MINUTE,
) -> StreamingJob:
    """Count hashtags in sliding windows of ``length`` microseconds that start every ``slide``.

    The ``panes`` table stores counts per ``slide`` interval; the result sums them into windows.
    """
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    job = StreamingJob(posts.sparkSession, "sliding_counts", options)
    pane_start = floor_to_interval("ts", slide).alias("pane_start")
    panes_table = start_upsert_sink(
        job,
        "panes",
        posts.dropna(subset=["ts"]).select("ts", "text"),
        reduce=lambda batch: count_hashtags(batch, per=[pane_start]),
        merge=lambda df: sum_by(df, ["pane_start", "hashtag"]),
    )

    def read_window_counts() -> DataFrame:
        window = F.window(
            "pane_start", f"{length} microseconds", f"{slide} microseconds"
        )
        partial_counts = panes_table.read().select(
            window.start.alias("window_start"), "hashtag", "hashtag_count"
        )
        return sum_by(partial_counts, ["window_start", "hashtag"])

    return job.returning(read_window_counts)


def start_on_time_counts(
    posts: DataFrame,
    options: StreamingJobOptions,
    length: int = 10 * MINUTE,
    grace: int = 10 * MINUTE,
    disorder: int = 0,
) -> StreamingJob:
    """Count hashtags in tumbling event-time windows, closing each one ``grace`` after its end.

    Closed windows are appended to ``windows`` once and never updated. Posts that arrive after
    their window closes, or have a null ``ts``, go to the dead-letter table ``set_aside``. The
    result also includes open windows. Input must not be out of order across batches by more
    than ``disorder`` microseconds of ``received_at``.
    """
    job = StreamingJob(posts.sparkSession, "on_time_counts", options)
    is_late = (
        micros_between(floor_to_interval("ts", length), "received_at") >= length + grace
    )
    reject_reason = when(col("ts").isNull(), "no_ts").when(is_late, "late")
    rejected_posts = posts.withColumn("reason", reject_reason).dropna(subset=["reason"])
    dead_letter_table = job.append_table("set_aside", rejected_posts.schema)
    job.run_batches("set_aside", rejected_posts, dead_letter_table.append)

    # A future-dated post must not close windows early. Spark uses the minimum of two watermarks,
    # so add a second input that is watermarked on arrival time and contributes no rows.
    watermark_delay = f"{grace + disorder} microseconds"
    tags = (
        post_hashtags(posts.filter(~is_late))
        .select("ts", "hashtag")
        .withWatermark("ts", watermark_delay)
    )
    arrival_times = posts.select(col("received_at").alias("ts")).withWatermark(
        "ts", watermark_delay
    )
    watermarked_tags = tags.unionByName(
        arrival_times.filter(col("ts").isNull()), allowMissingColumns=True
    )
    counts = count_by(
        watermarked_tags, "hashtag", per=[F.window("ts", f"{length} microseconds")]
    ).select(col("window.start").alias("window_start"), "hashtag", "hashtag_count")
    windows_table = job.append_table("windows", counts.schema)
    job.run_batches("count", counts, windows_table.append, output_mode="append")

    def read_all_windows() -> DataFrame:
        num_committed = job.batches_done("count")
        closed_windows = windows_table.read(before=num_committed)
        if not num_committed:
            return closed_windows
        state_df = job.read_state("count", num_committed)
        return closed_windows.union(
            state_df.select("key.window.start", "key.hashtag", "value.count")
        )

    return job.returning(read_all_windows)


def start_episodes(
    posts: DataFrame, options: StreamingJobOptions, silence: int = 30 * MINUTE
) -> StreamingJob:
    """Maintain the ``episodes`` table: per-hashtag sessions, split at gaps over ``silence``.

    A late post that bridges the gap between two sessions merges them.
    """
    job = StreamingJob(posts.sparkSession, "episodes", options)
    sessions_table = start_upsert_sink(
        job,
        "episodes",
        posts.dropna(subset=["ts"]).select("ts", "text"),
        reduce=lambda batch: sessionize(post_hashtags(batch), ["hashtag"], silence),
        merge=lambda df: merge_sessions(df, ["hashtag"], silence),
    )
    return job.returning(
        lambda: sessions_table.read().withColumnRenamed("row_count", "hashtag_count")
    )


def start_fading_scores(
    posts: DataFrame, options: StreamingJobOptions, half_life: int = 6 * HOUR
) -> StreamingJob:
    """Maintain a time-decayed score per hashtag, halving each weight every ``half_life``.

    The ``scores`` table stores each score as of the hashtag's last occurrence, so a row changes
    only when its hashtag occurs. The result decays all scores to the time of the latest post;
    the row with a null hashtag tracks that time for posts without hashtags.
    """
    job = StreamingJob(posts.sparkSession, "fading_scores", options)

    def decay_factor(start_ts: Column | str, end_ts: Column | str) -> Column:
        return F.pow(0.5, micros_between(start_ts, end_ts) / half_life)

    def merge_scores(partial_scores: DataFrame, as_of: str = "last_ts") -> DataFrame:
        latest_ts = F.max("last_ts").over(Window.partitionBy("hashtag"))
        return (
            partial_scores.withColumn(
                "score", col("score") * decay_factor(as_of, latest_ts)
            )
            .groupBy("hashtag")
            .agg(
                F.sum("score").alias("score"),
                F.sum("hashtag_count").alias("hashtag_count"),
                F.max("last_ts").alias("last_ts"),
            )
        )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        # Compute weights relative to the start of a short period first, to avoid overflow.
        period_start = floor_to_interval("ts", min(DAY, 16 * half_life)).alias("period")
        partial_scores = (
            batch.select(
                "ts", period_start, explode_outer(hashtags("text")).alias("hashtag")
            )
            .groupBy("hashtag", "period")
            .agg(
                F.sum(decay_factor("ts", "period")).alias("score"),
                count("*").alias("hashtag_count"),
                F.max("ts").alias("last_ts"),
            )
        )
        return merge_scores(partial_scores, as_of="period")

    timestamped_posts = posts.dropna(subset=["ts"]).select("ts", "text")
    scores_table = start_upsert_sink(
        job, "scores", timestamped_posts, aggregate_batch, merge_scores
    )

    def read_current_scores() -> DataFrame:
        stored_scores = scores_table.read()
        decayed_score = col("score") * decay_factor(
            "last_ts", stored_scores.agg(F.max("last_ts")).scalar()
        )
        capped_score = least(decayed_score, col("hashtag_count").cast("double"))
        return stored_scores.dropna(subset=["hashtag"]).withColumn(
            "score", capped_score
        )

    return job.returning(read_current_scores)
