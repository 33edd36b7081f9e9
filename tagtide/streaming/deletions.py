"""Hashtag totals that deduplicate posts and apply the feed's delete notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tagtide.functions.text import hashtags
from tagtide.operators.counting import sum_by
from tagtide.operators.decoding import decode_messages, deleted_id, with_post_fields
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions, reused

# Versions of a post sort by arrival order, so the minimum is the one that gets counted.
_VERSION_TYPE = "STRUCT<received_at: TIMESTAMP, msg_id: BIGINT, tags: ARRAY<STRING>>"
_EVENTS_SCHEMA = f"id BIGINT, version {_VERSION_TYPE}"
TOTALS_SCHEMA = "hashtag STRING, hashtag_count BIGINT, deleted_count BIGINT"


def _extract_events(messages: DataFrame) -> DataFrame:
    """Return ``(id, version)`` for each post and ``(id, null)`` for each delete notice."""
    version = struct("received_at", "msg_id", hashtags("text").alias("tags"))
    post_event = when(col("text").isNotNull(), struct("id", version.alias("version")))
    delete_event = struct(
        deleted_id().alias("id"), lit(None).cast(_VERSION_TYPE).alias("version")
    )
    decoded_df = with_post_fields(decode_messages(messages))
    return decoded_df.select(inline(array(post_event, delete_event))).dropna(
        subset=["id"]
    )


def _with_post_state(events: DataFrame) -> DataFrame:
    """Union each updated post's state after the batch with the batch's events, counts negated.

    Summing a post's rows therefore gives its counts before the batch.
    """
    is_delete = col("version").isNull()
    state = events.groupBy("id").agg(
        F.min("version").alias("version"),
        count("version").alias("posts"),
        count_if(is_delete).alias("deletes"),
    )
    negated_events = events.select(
        "id",
        col("version").alias("arrived"),
        (-(~is_delete).cast("bigint")).alias("posts"),
        (-is_delete.cast("bigint")).alias("deletes"),
    )
    return state.unionByName(negated_events, allowMissingColumns=True)


def _changes(batch_df: DataFrame) -> DataFrame:
    """Return the posts whose counted version or deletion status changed in the batch."""
    posts = batch_df.groupBy("id").agg(
        F.min("version").alias("version"),
        F.min("arrived").eqNullSafe(F.min("version")).alias("is_new"),
        (F.sum("posts") > 0).alias("was_counted"),
        (F.sum("deletes") > 0).alias("was_deleted"),
        (F.max("deletes") > 0).alias("is_deleted"),
    )
    has_changed = col("is_new") | (col("is_deleted") != col("was_deleted"))
    return posts.filter(col("version").isNotNull() & has_changed)


def _entries(posts: DataFrame, is_deleted: Column, sign: int) -> DataFrame:
    return posts.select(
        explode("version.tags").alias("hashtag"),
        when(is_deleted, 0).otherwise(sign).alias("hashtag_count"),
        when(is_deleted, sign).otherwise(0).alias("deleted_count"),
    )


def _net_totals(entries: DataFrame) -> DataFrame:
    totals = sum_by(entries, ["hashtag"])
    return totals.filter((col("hashtag_count") != 0) | (col("deleted_count") != 0))


def start_totals_after_deletes(
    messages: DataFrame, options: StreamingJobOptions
) -> StreamingJob:
    """Maintain a ``totals`` table with each hashtag's counts in active and in deleted posts.

    A delete notice may precede or follow its post, and messages may be ingested out of order. For
    every post a batch changes, the previous counts are retracted and the new ones added.
    """
    job = StreamingJob(messages.sparkSession, "totals_after_deletes", options)
    version_log = job.append_table("booked", _EVENTS_SCHEMA)
    totals = job.merge_table("totals", TOTALS_SCHEMA, _net_totals)

    def get_previous_versions(changes: DataFrame, batch_id: int) -> DataFrame:
        counted = changes.filter("was_counted")
        same_version = counted.filter(~col("is_new")).select("version", "was_deleted")
        superseded = counted.filter("is_new").select("id", "was_deleted")
        # Read the version log only in the rare case that a batch has an earlier copy of a post.
        if superseded.isEmpty():
            return same_version
        previous = version_log.read(before=batch_id).join(superseded, "id")
        previous = previous.groupBy("id", "was_deleted").agg(
            F.min("version").alias("version")
        )
        return same_version.unionByName(previous.drop("id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(_changes(batch_df)) as changes:
            version_log.append(changes.filter("is_new"), batch_id)
            retractions = _entries(
                get_previous_versions(changes, batch_id), col("was_deleted"), -1
            )
            additions = _entries(changes, col("is_deleted"), 1)
            totals.upsert(_net_totals(additions.union(retractions)), batch_id)

    job.run_batches("book", _with_post_state(_extract_events(messages)), process_batch)
    return job.returning(totals.read)
