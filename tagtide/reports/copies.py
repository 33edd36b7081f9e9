"""Duplicate text reports: repeated lines, repost spread and copying accounts.

The data can be heavily skewed toward one text, so no step sends all of a text's rows to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tagtide.functions.clock import MINUTE, SECOND, floor_div
from tagtide.functions.text import core_text, fingerprint
from tagtide.operators.counting import (
    REPEAT_THRESHOLD,
    count_texts,
    filter_repeated,
    first_per_group,
    sum_by,
)
from tagtide.operators.deliveries import earliest_deliveries
from tagtide.operators.distribution import join_group_summary
from tagtide.operators.sequences import sessionize, with_running_aggregate
from tagtide.storage.workspace import materialize


def repeated_lines(posts: DataFrame, threshold: int = REPEAT_THRESHOLD) -> DataFrame:
    """Return lines that occur more than ``threshold`` times, with their distinct post counts."""
    totals = (
        count_texts(posts, per=["id"])
        .groupBy("tweet")
        .agg(F.sum("tweet_count").alias("tweet_count"), count("id").alias("post_count"))
    )
    return filter_repeated(totals, threshold)


def summarize_reposts(posts: DataFrame) -> DataFrame:
    """Summarize the spread of each text with 3+ posts, including reposts and link variants."""
    normalized = posts.select(
        "id",
        "received_at",
        "ts",
        "user_id",
        core_text("text").alias("core_text"),
        fingerprint("text").alias("wording"),
    )
    deduplicated = materialize(
        earliest_deliveries(normalized).filter(
            col("ts").isNotNull() & (col("core_text") != "")
        )
    )
    first_post_stats = materialize(
        first_per_group(deduplicated, ["core_text"], ["ts", "id"], 3)
        .groupBy("core_text")
        .agg(
            min_by("id", "place").alias("first_id"),
            F.min("ts").alias("first_ts"),
            F.max(when(col("place") == 3, col("ts"))).alias("third_ts"),
        )
        .dropna(subset=["third_ts"])
    )
    # Compute distinct counts only for shared texts, each keyed by the ID of its first post.
    shared_posts = deduplicated.join(
        first_post_stats.select("core_text", "first_id"), "core_text"
    )
    totals = shared_posts.groupBy("first_id").agg(
        count("*").alias("post_count"),
        count_distinct("wording").alias("wording_count"),
        count_distinct("user_id").alias("author_count"),
        F.max("ts").alias("last_ts"),
    )
    return first_post_stats.join(totals, "first_id").select(
        "core_text",
        "post_count",
        "wording_count",
        "author_count",
        "first_id",
        "first_ts",
        "third_ts",
        "last_ts",
    )


def find_shared_texts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return texts posted by multiple accounts as ``(text_id, text)`` and their posts as
    ``(text_id, user_id, ts)``. Most texts are unique, so this filters out most of the input.
    """
    valid_posts = (
        posts.select("text", "user_id", "ts").dropna().filter(col("text") != "")
    )
    texts = materialize(
        valid_posts.groupBy("text")
        .agg((F.min("user_id") != F.max("user_id")).alias("is_shared"))
        .filter("is_shared")
        .select(monotonically_increasing_id().alias("text_id"), "text")
    )
    # Deduplicate before the join; Spark splits any partitions that remain skewed by a hot text.
    return texts, valid_posts.distinct().join(texts, "text").select(
        "text_id", "user_id", "ts"
    )


def find_coordinated_texts(
    posts: DataFrame, window_us: int = 10 * MINUTE, min_authors: int = 3
) -> DataFrame:
    """Find texts posted by at least ``min_authors`` accounts within ``window_us`` microseconds.

    An account is active for a text from when it posts it until its last post leaves the window.
    The active count is a running sum of +1 and -1 events, which avoids a self-join on posts.
    """
    texts, shared_posts = find_shared_texts(posts)
    start_event = struct(unix_micros("first_ts").alias("at"), lit(1).alias("change"))
    expires_at = unix_micros("last_ts") + window_us + 1
    end_event = struct(expires_at.alias("at"), lit(-1).alias("change"))
    events = sessionize(shared_posts, ["text_id", "user_id"], window_us).select(
        "text_id", inline(array(start_event, end_event))
    )
    active_counts = with_running_aggregate(
        sum_by(events, ["text_id", "at"]),
        "crowd",
        "sum",
        col("change"),
        keys=["text_id"],
        order=["at"],
        slice_no=floor_div(col("at"), 10 * SECOND),
    )
    peaks = (
        active_counts.filter(col("crowd") >= min_authors)
        .groupBy("text_id")
        .agg(
            F.max("crowd").alias("peak_authors"),
            timestamp_micros(F.min(struct(-col("crowd"), "at")).at).alias("peak_at"),
            timestamp_micros(F.min("at")).alias("flagged_at"),
        )
    )
    return texts.join(peaks, "text_id").drop("text_id")


def account_copy_stats(
    posts: DataFrame, threshold: int = REPEAT_THRESHOLD
) -> DataFrame:
    """Measure how many of each account's posts copy its own or other accounts' posts.

    When a text has more than ``threshold`` posts, all but the first to arrive count as copies.
    """
    text_key = fingerprint(nullif("text", lit(""))).alias("text_key")
    deduplicated = earliest_deliveries(
        posts.select("id", "received_at", "user_id", text_key)
    ).dropna()
    arrival_order = struct("received_at", "id", "user_id")
    with_original = join_group_summary(
        deduplicated,
        "text_key",
        spread_by=["id"],
        summary={"text_posts": (F.sum, lit(1)), "original": (F.min, arrival_order)},
        only_if=col("text_posts") > threshold,
    )
    is_copy = col("original.id") != col("id")
    is_same_author = col("original.user_id") == col("user_id")
    return (
        with_original.groupBy("user_id")
        .agg(
            count("*").alias("post_count"),
            count_if(is_copy & is_same_author).alias("own_copies"),
            count_if(is_copy & ~is_same_author).alias("foreign_copies"),
            (count_if(is_copy) / count("*")).alias("copy_share"),
        )
        .filter(col("copy_share") > 0)
    )
