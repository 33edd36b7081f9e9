"""Hashtag trend reports: hourly bursts and daily rank changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    row_number,
    timestamp_micros,
    zeroifnull,
)

from tagtide.functions.clock import HOUR, slot, utc_date
from tagtide.operators.counting import count_hashtags, top_k_per_group
from tagtide.operators.distribution import broadcast_if_small
from tagtide.storage.workspace import materialize


def detect_bursts(
    posts: DataFrame, min_ratio: int = 5, history_hours: int = 24
) -> DataFrame:
    """Return the hours in which a hashtag's count is at least ``min_ratio`` times its baseline.

    The baseline is the trailing hourly mean plus one. The archive's first ``history_hours`` are
    excluded because their lookback window is incomplete.
    """
    hourly_counts = count_hashtags(
        posts.dropna(subset=["ts"]), per=[slot("ts", HOUR).alias("hour")]
    )
    lookback_window = (
        Window.partitionBy("hashtag").orderBy("hour").rangeBetween(-history_hours, -1)
    )
    first_hour = posts.agg(slot(F.min("ts"), HOUR)).scalar()
    # Scale both sides of the ratio to integers so that the threshold comparison is exact.
    observed = col("hashtag_count") * history_hours
    expected = col("prior_count") + history_hours
    return (
        hourly_counts.withColumn(
            "prior_count", zeroifnull(F.sum("hashtag_count").over(lookback_window))
        )
        .filter(
            (observed >= expected * min_ratio)
            & (col("hour") >= first_hour + history_hours)
        )
        .select(
            "hashtag",
            timestamp_micros(col("hour") * HOUR).alias("hour_start"),
            "hashtag_count",
            "prior_count",
            (observed / expected).alias("ratio"),
        )
    )


def daily_rank_changes(posts: DataFrame) -> DataFrame:
    """Return the daily leaderboards with each tag's previous-day rank and streak length.

    Ranking a whole day would sort all its tags in one task. Previous ranks are instead computed
    by counting higher-ranked tags, which is only needed for the next day's top-k tags.
    """
    post_day = utc_date("ts").alias("post_day")
    daily_counts = materialize(
        count_hashtags(posts.dropna(subset=["ts"]), per=[post_day])
    )
    previous_day = daily_counts.select(
        date_add("post_day", 1).alias("post_day"),
        col("hashtag").alias("rival"),
        col("hashtag_count").alias("rival_count"),
    )
    top_tags = top_k_per_group(daily_counts, ["post_day"], "hashtag", "hashtag_count")
    previous_counts = previous_day.toDF("post_day", "hashtag", "previous_count")
    leaderboard = materialize(
        top_tags.join(previous_counts, ["post_day", "hashtag"], "left")
    )
    recurring_tags = leaderboard.dropna().select(
        "post_day", "hashtag", "previous_count"
    )
    ranks_higher = (col("rival_count") > col("previous_count")) | (
        (col("rival_count") == col("previous_count")) & (col("rival") < col("hashtag"))
    )
    previous_ranks = (
        previous_day.join(broadcast_if_small(recurring_tags), "post_day")
        .groupBy("post_day", "hashtag")
        .agg((count_if(ranks_higher) + 1).alias("previous_place"))
    )
    appearance_number = row_number().over(
        Window.partitionBy("hashtag").orderBy("post_day")
    )
    streak_length = row_number().over(
        Window.partitionBy("hashtag", "run").orderBy("post_day")
    )
    return (
        leaderboard.withColumn("run", date_sub("post_day", appearance_number))
        .withColumn("days_on_board", streak_length)
        .join(previous_ranks, ["post_day", "hashtag"], "left")
        .select(
            "post_day",
            "place",
            "hashtag",
            "hashtag_count",
            "previous_place",
            "days_on_board",
        )
    )
