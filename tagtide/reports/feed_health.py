"""Feed health reports: data loss per connection, stalls and delivery lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tagtide.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    slot,
    floor_to_interval,
)
from tagtide.functions.json_fields import has_field, get_integer_field
from tagtide.operators.decoding import (
    BLANK,
    classify_messages,
    is_object,
    is_post,
    with_json,
)

# A line with a "warning" key must contain that word or a Unicode-escaped lowercase letter.
_WARNING_PREFILTER_PATTERN = r"warning|\\u00[67]"


def connection_summary(messages: DataFrame) -> DataFrame:
    """Count delivered, unreadable and rate-limited messages per connection.

    Limit notices carry a cumulative count and may arrive out of order, so the maximum is used.
    """
    withheld_count = zeroifnull(F.max(get_integer_field("message", "$.limit.track")))
    post_count = count_if(is_post())
    return (
        classify_messages(messages)
        .groupBy("connection_id")
        .agg(
            F.min("received_at").alias("opened_at"),
            F.max("received_at").alias("closed_at"),
            count("*").alias("line_count"),
            count_if(col("status") == BLANK).alias("keep_alives"),
            count_if((col("status") != BLANK) & ~is_object()).alias("unreadable"),
            post_count.alias("post_count"),
            count_if(has_field("message", "$.warning")).alias("warning_count"),
            withheld_count.alias("withheld"),
            try_divide(post_count, post_count.cast("double") + withheld_count).alias(
                "coverage"
            ),
        )
    )


def detect_stalls(
    messages: DataFrame,
    max_gap_us: int = 90 * SECOND,
    warning_lookback_us: int = 5 * MINUTE,
) -> DataFrame:
    """Find gaps longer than ``max_gap_us`` per connection, flagging those with a recent warning.

    No such gap fits inside a time bucket of that length. Each bucket is aggregated to one row
    before the shuffle, so by default the window sees at most about 1,000 rows per connection a day.
    """
    line = col("raw_line")
    decoded = with_json(
        messages, "message", when(line.rlike(_WARNING_PREFILTER_PATTERN), line)
    )
    buckets = decoded.groupBy(
        "connection_id", slot("received_at", max_gap_us).alias("slice")
    ).agg(
        F.min("received_at").alias("first_at"),
        F.max(struct("received_at", "msg_id")).alias("last"),
        F.max(when(has_field("message", "$.warning"), col("received_at"))).alias(
            "warned_at"
        ),
    )
    connection_window = Window.partitionBy("connection_id").orderBy("slice")
    warning_age_us = micros_between(
        F.max("warned_at").over(connection_window), "last.received_at"
    )
    return buckets.select(
        "last.msg_id",
        "connection_id",
        col("last.received_at").alias("stalled_at"),
        micros_between(
            "last.received_at", lead("first_at").over(connection_window)
        ).alias("gap_us"),
        coalesce(warning_age_us <= warning_lookback_us, lit(False)).alias("warned"),
    ).filter(col("gap_us") > max_gap_us)


def delivery_lag_stats(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate quantiles of delivery lag (arrival minus event time) per arrival hour.

    The rank error of each quantile is at most ``row_count / accuracy``.
    """
    lag = micros_between("ts", "received_at")
    quantiles = percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (
        posts.dropna(subset=["ts"])
        .groupBy(floor_to_interval("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            quantiles[0].alias("p50_us"),
            quantiles[1].alias("p95_us"),
            quantiles[2].alias("p99_us"),
            F.max(lag).alias("max_lag_us"),
        )
    )
