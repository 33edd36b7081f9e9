"""Hashtag co-occurrence graph queries: pairs, clusters, centrality, propagation and communities."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.reports.tag_graph import TagGraph
from tagtide.sources.tables import read_table


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs and their lift."""
    return TagGraph(read_table(spark, data_dir, "posts")).pairs()


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into connected components over strong co-occurrence edges."""
    return TagGraph(read_table(spark, data_dir, "posts")).clusters()


def hashtag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hashtags by weighted PageRank on the co-occurrence graph."""
    return TagGraph(read_table(spark, data_dir, "posts")).centrality()


def watchlist_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest hashtags to track based on their graph distance from those already tracked."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return TagGraph(read_table(spark, data_dir, "posts")).near_tracked(subscriptions)


def hashtag_negativity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the negativity of unrated hashtags by propagating human ratings over the graph."""
    posts = read_table(spark, data_dir, "posts")
    return TagGraph(posts).negativity(
        posts, read_table(spark, data_dir, "sentiment_labels")
    )


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected topic communities of hashtags."""
    return TagGraph(read_table(spark, data_dir, "posts")).communities()
