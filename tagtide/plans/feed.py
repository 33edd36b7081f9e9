"""Queries that decode, relay, archive and monitor the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.maintenance.archive import Archive
from tagtide.operators import decoding
from tagtide.operators.filters import PRESETS
from tagtide.plans.inputs import read_feed, read_lexicon
from tagtide.reports import feed_health
from tagtide.sources.tables import read_table
from tagtide.storage.workspace import new_scratch_dir
from tagtide.streaming.feed import start_ingest, start_line_relay, start_negative_audit
from tagtide.streaming.repeats import start_first_deliveries
from tagtide.streaming.replay import replay
from tagtide.streaming.runner import StreamingJobOptions


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed message's parse status and, for service notices, the notice type."""
    classified = decoding.classify_messages(read_feed(spark, data_dir))
    return classified.select("msg_id", "status", "notice")


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a typed posts table."""
    messages = read_feed(spark, data_dir, streaming=True)
    return start_ingest(messages, StreamingJobOptions.one_off(spark)).result()


def relay_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text lines that the ``wide`` subscription relays to the counting jobs."""
    messages = read_feed(spark, data_dir, streaming=True)
    job = start_line_relay(
        messages, StreamingJobOptions.one_off(spark), PRESETS["wide"]
    )
    return job.result().select("msg_id", "line_no", "line")


def negative_post_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of negative English posts with a hashtag or from North America."""
    job = start_negative_audit(
        read_feed(spark, data_dir, streaming=True),
        StreamingJobOptions.one_off(spark),
        PRESETS["north_america_tags"],
        read_lexicon(spark, data_dir),
    )
    return job.result().drop("received_at", "scorer_error")


def merge_feed_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive after upserting the feed's posts and applying its delete notices."""
    archive = Archive(spark, new_scratch_dir(spark, "archive"))
    messages = read_feed(spark, data_dir)
    archive.merge(messages, archived=read_table(spark, data_dir, "posts"))
    return archive.read()


def first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the post stream, keeping the first delivery of each post."""
    return replay(read_table(spark, data_dir, "posts"), start_first_deliveries).result()


def connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered, malformed and withheld messages for each feed connection."""
    return feed_health.connection_summary(read_feed(spark, data_dir))


def feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over 90 seconds in each connection and flag those preceded by a warning."""
    return feed_health.detect_stalls(read_feed(spark, data_dir))


def delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quantiles of post delivery lag."""
    return feed_health.delivery_lag_stats(read_table(spark, data_dir, "posts"))
