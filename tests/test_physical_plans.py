"""Physical plan checks for performance problems that timing small inputs would not reveal."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tagtide.operators.decoding import classify_messages, select_posts
from tagtide.operators.distribution import (
    BROADCAST_LIMIT_SETTING,
    find_hot_keys,
    join_salted,
    join_with_adaptive_skew,
    make_lookup_joiner,
)
from tagtide.operators.filters import PRESETS, filter_subscription
from tagtide.operators.routing import SubscriptionIndex
from tagtide.operators.sentiment import filter_negative
from tagtide.operators.sequences import with_range_buckets
from tagtide.plans import boards, feed, sentiment, steps, subscriptions, trends
from tagtide.plans.inputs import read_lexicon
from tagtide.session import default_settings
from tagtide.sources.tables import read_table
from tests.comparing import get_physical_plan

_SHUFFLE_PATTERN = re.compile(r"\bExchange ")


def test_top_k_pushes_down_filter_prunes_columns_and_shuffles_once(spark, odd_dir):
    plan = get_physical_plan(steps.top_k(spark, odd_dir))
    assert (
        "StringContains(text,#)" in plan and "ReadSchema: struct<text:string>" in plan
    )
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
    assert len(_SHUFFLE_PATTERN.findall(plan)) == 1


def test_messages_are_parsed_and_scored_once_without_shuffle(spark, odd_dir):
    posts = select_posts(classify_messages(read_table(spark, odd_dir, "feed_messages")))
    scored = read_lexicon(spark, odd_dir)(filter_subscription(posts, PRESETS["wide"]))
    plan = get_physical_plan(filter_negative(scored))
    assert plan.count("parseJson") == 1 and plan.count("regexp_extract_all") == 1
    assert not _SHUFFLE_PATTERN.search(plan) and "Python" not in plan


def test_routing_does_not_shuffle_posts(spark, odd_dir):
    index = SubscriptionIndex(read_table(spark, odd_dir, "subscriptions"))
    assert not _SHUFFLE_PATTERN.search(
        get_physical_plan(index.route(read_table(spark, odd_dir, "posts")))
    )


def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(boards.top_hashtags_by_language(spark, odd_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def _make_skewed_df(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    return spark.range(100_000, numPartitions=8).select("id", key.alias("key"))


def test_adaptive_skew_join_splits_hot_key_when_joining_own_aggregate(spark):
    skewed_df = _make_skewed_df(spark)
    small_cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with default_settings(spark, small_cluster_conf):
        joined = join_with_adaptive_skew(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        )
        assert len(joined.collect()) == 100_000
    assert "skew=true" in get_physical_plan(joined)


def test_salted_joins_split_hot_key_that_aqe_does_not(spark):
    skewed_df = _make_skewed_df(spark)
    lookup_df = spark.range(100_000).toDF("key")
    streaming_like_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_LIMIT_SETTING: "0",
    }
    with default_settings(spark, streaming_like_conf):
        assert find_hot_keys(skewed_df, "key") == [0]
        for joined in (
            join_salted(skewed_df, lookup_df, "key", [0]),
            make_lookup_joiner(lookup_df, "key")(skewed_df),
        ):
            partition_counts = (
                joined.withColumn("task", spark_partition_id()).groupBy("task").count()
            )
            sizes = [size for _, size in partition_counts.collect()]
            assert sum(sizes) == 100_000 and max(sizes) < 35_000


def test_range_buckets_split_hot_key(spark):
    bucket_sizes = (
        with_range_buckets(_make_skewed_df(spark), ["key", "id"])
        .groupBy("key", "slice")
        .count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] < 25_000


@pytest.mark.parametrize(
    "query",
    [
        boards.top_hashtags_by_area,
        feed.feed_stalls,
        sentiment.watch_term_negativity,
        subscriptions.route_subscriptions,
        subscriptions.track_term_yield,
        trends.hashtag_bursts,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(spark, odd_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_physical_plan(query(spark, odd_dir))
    )
