"""Order-dependent operators that stay parallel under heavy key skew.

A plain window sends all rows of a key to one task. These operators split each key's history into
buckets, compute within each bucket, and combine the results using one summary row per bucket.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    spark_partition_id,
    zeroifnull,
)

from tagtide.functions.clock import micros_between, slot
from tagtide.operators.distribution import get_shuffle_partitions
from tagtide.storage.workspace import materialize

_AGGREGATES = {
    "sum": (F.sum, lambda prefix, partial: zeroifnull(prefix) + zeroifnull(partial)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def with_range_buckets(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``slice`` bucket ID by range-partitioning on ``order`` into roughly equal buckets.

    Unlike time buckets, these also split bursts. The boundaries are sampled, so the result is
    materialized to keep them consistent for every consumer.
    """
    partitioned = df.repartitionByRange(get_shuffle_partitions(df), *order)
    return materialize(partitioned.withColumn("slice", spark_partition_id()))


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_name: Literal["sum", "min", "max"],
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_no: Column,
) -> DataFrame:
    """Add a running aggregate of ``value`` per key in ``order``, including the current row.

    The bucket ID ``slice_no`` must be non-decreasing along ``order``. Keys must not be null.
    """
    aggregate, combine = _AGGREGATES[agg_name]
    bucket_keys = [*keys, "_slice"]
    bucketed = df.withColumn("_slice", slice_no)
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        bucketed.groupBy(*bucket_keys)
        .agg(aggregate(value).alias("_carried"))
        .withColumn("_carried", aggregate("_carried").over(preceding_buckets))
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed.withColumn("_within", aggregate(value).over(running_window))
        .join(prefix_aggregates, bucket_keys)
        .select(*df.columns, combine(col("_carried"), col("_within")).alias(output_col))
    )


def merge_sessions(sessions: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge each key's ``(first_ts, last_ts, row_count)`` sessions that are at most ``gap``
    microseconds apart."""
    window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_after_gap", micros_between(max_previous_end, "first_ts") > gap
        )
        .withColumn("_span", count_if("_after_gap").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("_span")
    )


def sessionize(df: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Group each key's rows into sessions by ``ts``, splitting on inactivity longer than ``gap``.

    A time bucket of ``gap`` microseconds cannot contain a session boundary, so each bucket is
    pre-aggregated to one row.
    """
    buckets = df.groupBy(*keys, slot("ts", gap)).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("row_count"),
    )
    return merge_sessions(buckets, keys, gap)
