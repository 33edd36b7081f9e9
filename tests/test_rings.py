"""Tests that both account-linking strategies find the same rings as a full pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, timestamp_add, when, xxhash64

from tagtide.plans.copies_sql import COPY_RINGS
from tagtide.reports import rings
from tagtide.sources.tables import read_table
from tests.building import START, at, write_tables
from tests.comparing import assert_matches_sql, rows


def _make_sparse_cooccurrences(rng: random.Random) -> list[dict]:
    """Generate posts for disjoint account groups where about half the pairs narrowly fail to link."""
    return [
        {
            "text": f"text {group} {rng.randrange(3)}",
            "user_id": 10 * group + member,
            "ts": at(
                seconds=rng.randrange(0, 260, 20), microseconds=rng.choice([0, 0, 1])
            ),
        }
        for group in range(150)
        for member in range(rng.randint(2, 6))
        for _ in range(rng.randint(1, 5))
    ]


@pytest.mark.parametrize(
    ("point_cost", "costly"),
    [(0, 64), (2, 64), (10**9, 64), (2, 0)],
    ids=["plotted", "mixed", "searched", "grouped first"],
)
def test_rings_are_independent_of_linking_strategy(
    spark, tmp_path, monkeypatch, point_cost, costly
):
    monkeypatch.setattr(rings, "_COSTLY", costly)
    monkeypatch.setattr(rings, "_GROUPING_POINTS", 1)
    monkeypatch.setattr(rings, "_ROWS_PER_POINT", point_cost)
    data_dir = write_tables(
        tmp_path, {"posts": _make_sparse_cooccurrences(random.Random(6))}
    )
    assert_matches_sql(
        rings.find_account_rings(read_table(spark, data_dir, "posts")),
        data_dir,
        COPY_RINGS,
    )


def test_many_accounts_on_two_viral_texts_avoid_pairwise_comparison(spark):
    num_accounts = 50_000
    posts = spark.range(2 * num_accounts).select(
        floor(col("id") / 2).alias("user_id"),
        (col("id") % 2).cast("string").alias("text"),
        timestamp_add("SECOND", pmod(xxhash64("id"), lit(150)), lit(START)).alias("ts"),
    )
    result = rings.find_account_rings(posts).groupBy("ring_id", "ring_size").count()
    assert rows(result) == [(0, num_accounts, num_accounts)]


def test_detects_bot_farm_with_thousand_accounts_and_thousand_texts(spark):
    text_id = floor(col("id") / 1000)
    offset_seconds = 3600 * text_id + pmod(xxhash64("id"), lit(90))
    bot_posts = spark.range(1_000_000).select(
        (col("id") % 1000).alias("user_id"),
        text_id.cast("string").alias("text"),
        timestamp_add("SECOND", offset_seconds, lit(START)).alias("ts"),
    )
    other_posts = [
        (2000, "1", at(hours=1)),
        (2000, "2", at(hours=2)),
        (2001, "1", at(hours=1)),
    ]
    posts = bot_posts.union(spark.createDataFrame(other_posts))
    result = (
        rings.find_account_rings(posts)
        .groupBy("ring_id", "ring_size")
        .agg(F.max("user_id"))
    )
    assert rows(result) == [(0, 1001, 2000)]


def test_links_accounts_posting_same_text_every_minute_for_weeks(spark, monkeypatch):
    monkeypatch.setattr(rings, "_ROWS_PER_POINT", 0)
    minute = floor(col("id") / 2)
    posts = spark.range(100_000).select(
        (col("id") % 2).alias("user_id"),
        when(minute == 0, "once").otherwise("always").alias("text"),
        timestamp_add("MINUTE", minute, lit(START)).alias("ts"),
    )
    assert rows(rings.find_account_rings(posts)) == [(0, 0, 2), (1, 0, 2)]
