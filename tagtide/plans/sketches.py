"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.counting import post_hashtags
from tagtide.operators.sketches import (
    CountMin,
    estimate_authors_by_day,
    daily_author_sketches,
)
from tagtide.sources.tables import read_table, stream_table
from tagtide.storage.tables import SnapshotTable
from tagtide.storage.workspace import new_scratch_dir
from tagtide.streaming.heavy_hitters import start_leading_hashtags, start_leading_lines
from tagtide.streaming.runner import StreamingJobOptions


def _write_and_reload(summary: DataFrame) -> DataFrame:
    spark = summary.sparkSession
    table = SnapshotTable(spark, new_scratch_dir(spark, "summary"), summary.schema)
    table.replace(summary)
    return table.read()


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stream's most frequent hashtags using fixed-size state."""
    posts = stream_table(spark, data_dir, "posts")
    return start_leading_hashtags(posts, StreamingJobOptions.one_off(spark)).result()


def approx_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most repeated lines, with guaranteed count bounds, using fixed-size state."""
    posts = stream_table(spark, data_dir, "posts")
    return start_leading_lines(posts, StreamingJobOptions.one_off(spark)).result()


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct authors per hashtag from stored daily sketches."""
    return estimate_authors_by_day(
        _write_and_reload(daily_author_sketches(read_table(spark, data_dir, "posts")))
    )


def approx_hashtag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each saved hashtag's count in the archive from a stored Count-Min sketch."""
    count_min = CountMin()
    occurrences = post_hashtags(read_table(spark, data_dir, "posts"))
    sketch = _write_and_reload(count_min.build(occurrences, "hashtag"))
    lookup_keys = read_table(spark, data_dir, "saved_totals").select("hashtag")
    return count_min.estimate(sketch, lookup_keys, "hashtag")
