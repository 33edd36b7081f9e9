"""One-hour-ahead count forecasts for the top hashtags."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    timestamp_micros,
    zeroifnull,
)

from tagtide.functions.clock import DAY, HOUR, slot
from tagtide.operators.counting import count_hashtags, sum_by, top_k
from tagtide.storage.workspace import materialize

_HOURS_PER_DAY = DAY // HOUR

# Surge ratio parameters: the hourly exponential decay, the lookback in hours, and the pseudocount
# that shrinks the ratio toward 1 when counts are low.
_DECAY_FACTOR = 0.5
_RECENT_HOURS = 6
_SMOOTHING_PRIOR = 8.0


def _decayed_sum(column: str, window: Window) -> Column:
    lagged_values = (
        zeroifnull(F.lag(column, lag).over(window))
        for lag in range(1, _RECENT_HOURS + 1)
    )
    return sum(value * _DECAY_FACTOR**age for age, value in enumerate(lagged_values))


def forecast_hourly(series: DataFrame) -> DataFrame:
    """Add ``predicted`` to ``(hashtag, hour, actual)`` rows, using only earlier hours.

    Every tag must have a row for each observed hour. A tag's baseline is its running mean times
    an hour-of-day seasonality factor pooled over all tags. The baseline is then scaled by the
    ratio of actual to baseline counts over the last few hours.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    tag_window = Window.partitionBy("hashtag").orderBy("hour")
    seasonal_window = Window.partitionBy(
        "hashtag", pmod("hour", lit(_HOURS_PER_DAY))
    ).orderBy("hour")
    hour_window = Window.partitionBy("hour")
    level = zeroifnull(avg("actual").over(tag_window.rowsBetween(*preceding_rows)))
    seasonal_mean = coalesce(
        avg("actual").over(seasonal_window.rowsBetween(*preceding_rows)), "level"
    )
    seasonality = (F.sum("at_this_time").over(hour_window) + 1) / (
        F.sum("level").over(hour_window) + 1
    )
    surge_ratio = (_decayed_sum("actual", tag_window) + _SMOOTHING_PRIOR) / (
        _decayed_sum("usual", tag_window) + _SMOOTHING_PRIOR
    )
    return (
        series.withColumn("level", level)
        .withColumn("at_this_time", seasonal_mean)
        .withColumn("usual", col("level") * seasonality)
        .select(*series.columns, (col("usual") * surge_ratio).alias("predicted"))
    )


def backtest_last_day(posts: DataFrame, num_tags: int = 100) -> DataFrame:
    """Return predicted and actual hourly counts on the last UTC day for the top ``num_tags``
    hashtags, ranked on the data before that day.

    The full history is used. An earlier hour with no hashtags at all is treated as an outage
    rather than a zero count, so a very old outlier timestamp adds one hour, not years of zeros.
    """
    dated_posts = posts.dropna(subset=["ts"])
    test_start = (
        dated_posts.agg(zeroifnull(slot(F.max("ts"), DAY))).first()[0] * _HOURS_PER_DAY
    )
    test_hours = posts.sparkSession.range(
        test_start, test_start + _HOURS_PER_DAY, numPartitions=1
    )

    hourly_counts = materialize(
        count_hashtags(dated_posts, per=[slot("ts", HOUR).alias("hour")])
    )
    train_totals = sum_by(
        hourly_counts.filter(col("hour") < test_start).drop("hour"), ["hashtag"]
    )
    top_tags = [
        row.hashtag
        for row in top_k(train_totals, "hashtag", "hashtag_count", num_tags).collect()
    ]
    exploded_tags = explode(lit(top_tags).cast("array<string>")).alias("hashtag")
    observed_hours = hourly_counts.select("hour").union(test_hours).distinct()
    zero_counts = observed_hours.select("hour", exploded_tags, lit(0).alias("actual"))
    top_tag_counts = hourly_counts.filter(col("hashtag").isin(top_tags))
    series = sum_by(
        zero_counts.unionByName(
            top_tag_counts.withColumnRenamed("hashtag_count", "actual")
        ),
        ["hashtag", "hour"],
    )
    return (
        forecast_hourly(series)
        .filter(col("hour") >= test_start)
        .withColumn("hour_start", timestamp_micros(col("hour") * HOUR))
        .select("hashtag", "hour_start", "actual", "predicted")
    )
