"""Bounded-size sketches for approximate frequency and distinct counts.

Each sketch is an ordinary DataFrame, so it can be stored, inspected and merged like any table.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.functions.clock import utc_date
from tagtide.operators.counting import post_hashtags

FREQUENT_ITEMS_SCHEMA = (
    "item STRING, count_low BIGINT, count_high BIGINT, total_count BIGINT"
)

_MAX_BROADCAST_CELLS = 1 << 20


def update_frequent_items(
    summary: DataFrame, counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge a batch's exact ``(item, count)`` rows into a summary of at most ``capacity`` items.

    This is the mergeable form of Space-Saving (Agarwal et al., "Mergeable Summaries", 2012). An
    item's true count lies between ``count_low`` and ``count_high``. Neither the width of that
    range nor the count of any omitted item exceeds ``total_count / capacity``.
    """
    counts = counts.toDF("item", "count_low")
    # An item missing from a full summary may have been evicted with up to the minimum count.
    max_evicted_count, previous_total = summary.agg(
        when(count("*") >= capacity, F.min("count_high")).otherwise(0),
        zeroifnull(F.max("total_count")),
    ).first()
    existing = summary.select(
        "item", "count_low", (col("count_high") - col("count_low")).alias("doubt")
    )
    upper_bound = F.sum("count_low") + coalesce(F.max("doubt"), lit(max_evicted_count))
    return (
        existing.unionByName(counts, allowMissingColumns=True)
        .groupBy("item")
        .agg(F.sum("count_low").alias("count_low"), upper_bound.alias("count_high"))
        .orderBy(desc("count_high"), "item")
        .limit(capacity)
        .withColumn(
            "total_count",
            zeroifnull(counts.agg(F.sum("count_low")).scalar()) + previous_total,
        )
    )


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as ``(cell, cell_count)`` rows.

    It never underestimates. Given N occurrences, an estimate is too high by more than ``e * N``
    with probability at most ``(1 / (e * width)) ** depth``: by default 0.06% for ``e`` = 1/10000.
    """

    width: int = 1 << 16
    depth: int = 4

    def _cell(self, item_col: str, row: int) -> Column:
        return pmod(xxhash64(lit(row), item_col), lit(self.width)) + row * self.width

    def build(self, occurrences: DataFrame, item_col: str) -> DataFrame:
        """Build a sketch of ``item_col``. Sketches can be merged by summing their cell counts."""
        cells = array(*(self._cell(item_col, row) for row in range(self.depth)))
        exploded = occurrences.select(explode(cells).alias("cell"))
        return exploded.groupBy("cell").agg(count("*").alias("cell_count"))

    def estimate(self, sketch: DataFrame, items: DataFrame, item_col: str) -> DataFrame:
        """Add each item's count ``estimate``. Small sketches are broadcast to avoid a shuffle."""
        if self.width * self.depth <= _MAX_BROADCAST_CELLS:
            sketch = broadcast(sketch)
        estimates = items.withColumn("estimate", lit(None).cast("bigint"))
        for row in range(self.depth):
            joined = estimates.withColumn("cell", self._cell(item_col, row)).join(
                sketch, "cell", "left"
            )
            min_count = least("estimate", zeroifnull("cell_count"))
            estimates = joined.select(*items.columns, min_count.alias("estimate"))
        return estimates


def daily_author_sketches(posts: DataFrame, precision: int = 13) -> DataFrame:
    """Build one HyperLogLog sketch of ``authors`` per hashtag and UTC day, each at most about
    ``2 ** precision`` bytes."""
    occurrences = post_hashtags(posts.dropna(subset=["ts", "user_id"]))
    return occurrences.groupBy("hashtag", utc_date("ts").alias("post_day")).agg(
        hll_sketch_agg("user_id", precision).alias("authors")
    )


def estimate_authors_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct authors of each hashtag."""
    cumulative = hll_union_agg("authors").over(
        Window.partitionBy("hashtag").orderBy("post_day")
    )
    return sketches.select(
        "hashtag",
        "post_day",
        hll_sketch_estimate("authors").alias("day_authors"),
        hll_sketch_estimate(cumulative).alias("authors_so_far"),
    )


def estimate_authors_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct authors of each hashtag over an inclusive date range."""
    return (
        sketches.filter(col("post_day").between(start_date, end_date))
        .groupBy("hashtag")
        .agg(hll_sketch_estimate(hll_union_agg("authors")).alias("author_count"))
    )
