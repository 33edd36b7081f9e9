"""Reports on the hashtag co-occurrence graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tagtide.functions.text import HASH, fingerprint, has_hash, hashtags
from tagtide.operators import graph
from tagtide.operators.communities import find_communities
from tagtide.operators.counting import count_by, sum_by
from tagtide.operators.distribution import (
    find_hot_keys,
    join_salted,
    get_shuffle_partitions,
)
from tagtide.operators.routing import tracked_terms
from tagtide.storage.workspace import materialize

DAMPING = 0.85
NEUTRAL_NEGATIVITY = 0.5

_TOLERANCE = 0.009
_SMALL_TAG_SET_SIZE = 16


def _distinct_hashtags() -> Column:
    return sort_array(array_distinct(hashtags("text")))


class TagGraph:
    """Undirected graph of hashtags that co-occur in at least ``min_support`` posts.

    Edge weights are co-occurrence counts. The graph is built in one scan of the posts and
    materialized, so all reports can reuse it.
    """

    def __init__(self, posts: DataFrame, min_support: int = 3):
        tagged_posts = posts.filter(has_hash("text"))
        tag_sets = materialize(
            tagged_posts.groupBy(_distinct_hashtags().alias("tags")).agg(
                count("*").alias("rows")
            )
        )
        exploded_tags = tag_sets.select(explode("tags").alias("node"), "rows")
        self._tagged_rows = tag_sets.agg(F.sum("rows"))
        self._tag_rows = materialize(
            sum_by(exploded_tags, ["node"]).filter(col("rows") >= min_support)
        )
        self.links = materialize(
            self._count_pairs(tag_sets).filter(col("weight") >= min_support)
        )
        self.edges = graph.to_bidirectional_edges(self.links)

    def _count_pairs(self, tag_sets: DataFrame) -> DataFrame:
        """Count co-occurring tag pairs, generating them once per distinct tag set.

        Large tag sets are first pruned of tags below the minimum support. They take few bytes but
        are expensive to expand, so they are spread over all shuffle partitions regardless of size.
        """
        is_large_set = size("tags") > _SMALL_TAG_SET_SIZE
        set_key = fingerprint(array_join("tags", " ")).alias("set_key")
        pruned_sets = (
            tag_sets.filter(is_large_set)
            .select(set_key, "rows", "tags")
            .withColumn("node", explode("tags"))
            .join(self._tag_rows, "node", "left_semi")
            .repartition(get_shuffle_partitions(tag_sets), "set_key")
            .groupBy("set_key", "rows")
            .agg(sort_array(collect_list("node")).alias("tags"))
        )
        subsequent_tags = F.slice("tags", col("position") + 2, size("tags"))
        pairs = (
            tag_sets.filter(~is_large_set)
            .unionByName(pruned_sets.drop("set_key"))
            .select("tags", "rows", posexplode("tags").alias("position", "src"))
            .select(
                "src",
                explode(subsequent_tags).alias("dst"),
                col("rows").alias("weight"),
            )
        )
        return sum_by(pairs, ["src", "dst"])

    def _links_with_rows(self) -> DataFrame:
        with_src_counts = self.links.join(self._tag_rows.toDF("src", "src_rows"), "src")
        return with_src_counts.join(self._tag_rows.toDF("dst", "dst_rows"), "dst")

    def pairs(self) -> DataFrame:
        """Return each tag pair with its ``lift``, the ratio of observed to expected count."""
        count_product = col("src_rows").cast("double") * col("dst_rows")
        lift = col("weight").cast("double") * self._tagged_rows.scalar() / count_product
        pairs = self._links_with_rows().select("src", "dst", "weight", lift)
        return pairs.toDF("hashtag_a", "hashtag_b", "pair_count", "lift")

    def clusters(self, inverse_min_jaccard: int = 20) -> DataFrame:
        """Cluster tags into connected components, using only edges whose Jaccard similarity
        is at least ``1 / inverse_min_jaccard``."""
        union_count = col("src_rows") + col("dst_rows") - col("weight")
        is_strong = col("weight") * inverse_min_jaccard >= union_count
        strong_edges = self._links_with_rows().filter(is_strong).select("src", "dst")
        degrees = count_by(
            strong_edges.select(explode(array("src", "dst")).alias("node")), "node"
        )
        return (
            graph.connected_components(strong_edges)
            .join(degrees, "node")
            .toDF("hashtag", "cluster_tag", "cluster_size", "link_count")
        )

    def centrality(self, damping: float = DAMPING) -> DataFrame:
        """Return each node's weighted degree (``strength``) and weighted PageRank ``score``.

        In an undirected graph, score divided by strength is a damped mean over the neighbours.
        """
        nodes = materialize(graph.weighted_degrees(self.edges))
        base = (1 - damping) / max(nodes.count(), 1) / col("strength")
        equations = nodes.select(
            "node", base.alias("base"), lit(False).alias("is_fixed")
        )
        return (
            graph.propagate_values(self.edges, equations, damping, _TOLERANCE)
            .join(nodes, "node")
            .select("node", "strength", col("value") * col("strength"))
            .toDF("hashtag", "strength", "score")
        )

    def near_tracked(self, subscriptions: DataFrame) -> DataFrame:
        """Return the tags reachable from a tracked tag, with their hop count and nearest seed."""
        tracked_tags = tracked_terms(subscriptions).filter(col("term") != HASH)
        nodes = self.edges.select(col("src").alias("node")).distinct()
        seeds = nodes.join(tracked_tags, col("node") == col("term"))
        return graph.find_nearest_seeds(self.edges, seeds).toDF(
            "hashtag", "hops", "nearest_seed"
        )

    def negativity(
        self,
        posts: DataFrame,
        labels: DataFrame,
        min_rated: int = 3,
        damping: float = DAMPING,
    ) -> DataFrame:
        """Estimate each node's language-independent ``negativity`` by label propagation.

        Tags in at least ``min_rated`` rated posts are seeds, fixed at their share of negative
        ratings. Other tags get a damped blend of the neutral prior and their neighbours' mean.
        """
        # Pre-aggregate duplicate deliveries of a post so they do not inflate the join.
        post_tags = (
            posts.filter(has_hash("text"))
            .groupBy("id", _distinct_hashtags().alias("tags"))
            .count()
        )
        negative_count = when(col("rating") == -1, col("count")).otherwise(0)
        seeds = (
            post_tags.join(labels, col("id") == col("post_id"))
            .withColumn("node", explode_outer("tags"))
            .groupBy("node")
            .agg(F.sum("count").alias("rated"), F.sum(negative_count).alias("negative"))
            .filter(col("rated") >= min_rated)
        )
        negative_ratio = col("negative") / col("rated")
        equations = materialize(
            graph.weighted_degrees(self.edges)
            .join(seeds, "node", "left")
            .select(
                "node",
                coalesce(negative_ratio, lit((1 - damping) * NEUTRAL_NEGATIVITY)).alias(
                    "base"
                ),
                negative_ratio.isNotNull().alias("is_fixed"),
            )
        )
        return (
            graph.propagate_values(self.edges, equations, damping, _TOLERANCE)
            .join(equations, "node")
            .select("node", "is_fixed", "value")
            .toDF("hashtag", "is_seed", "negativity")
        )

    def communities(self, resolution: float = 1.0) -> DataFrame:
        """Assign each node to a topic community, labelled with its most frequent hashtag."""
        members = find_communities(self.edges, resolution).join(self._tag_rows, "node")
        community_stats = materialize(
            members.groupBy("community").agg(
                F.min(struct(-col("rows"), "node")).node.alias("community_tag"),
                count("*").alias("community_size"),
            )
        )
        return (
            join_salted(
                members,
                community_stats,
                "community",
                find_hot_keys(members, "community"),
            )
            .select("node", "community_tag", "community_size", "rows")
            .withColumnsRenamed({"node": "hashtag", "rows": "row_count"})
        )
