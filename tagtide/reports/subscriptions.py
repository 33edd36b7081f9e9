"""Reports on the posts that match stored subscriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from tagtide.operators.boards import Ranking
from tagtide.operators.routing import SubscriptionIndex, tracked_terms


def boards_by_subscription(
    posts: DataFrame, subscriptions: DataFrame, ranking: Ranking
) -> DataFrame:
    """Return a leaderboard for each subscription, computed from the posts that match it."""
    counts = SubscriptionIndex(subscriptions).count_items(posts, ranking)
    return ranking.leaders(counts, per=["subscription_id"])


def term_match_counts(posts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count each tracked term's matching posts, in total and exclusive within its subscription.

    A term with no matches is unused; one with no exclusive matches (``sole_count``) is redundant.
    """
    matches = SubscriptionIndex(subscriptions).term_matches(posts)
    return (
        tracked_terms(subscriptions)
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("subscription_id", "term")
        .agg(
            count("is_sole").alias("match_count"),
            count_if("is_sole").alias("sole_count"),
        )
    )
