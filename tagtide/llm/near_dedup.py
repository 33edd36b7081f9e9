"""Cluster near-duplicates using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents with identical shingle sets are first collapsed into one node. Nodes that share an LSH
bucket are candidates. Clustering only needs a spanning forest, so the full set of candidate pairs
is never enumerated:

1. Each node is compared with the pivot (most central node) of each of its buckets. This takes
   linear time and resolves nearly all candidates, regardless of cluster size.
2. ``open_buckets`` handles the buckets whose remaining nodes still span multiple components.

Candidate pairs are filtered by signature first, then verified on their full shingle sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    least,
    lit,
    min_by,
    nullif,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tagtide.llm.corpus import MAX_DOC_ID, with_row_key, utf8_bytes
from tagtide.llm.joins import join_with_prefilter
from tagtide.llm.minhash import SKETCH_TYPE, SimilarityConfig, signature_matrix
from tagtide.llm.open_buckets import remaining_links
from tagtide.operators.distribution import join_with_adaptive_skew, with_computed
from tagtide.operators.graph import min_reachable_nodes
from tagtide.storage.workspace import materialize, stored_result


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` per row, ignoring other input columns.

    ``component_id`` is the smallest id in the row's connected component of similar documents, and
    ``kept`` is true if it equals the row's own id. Texts that are null or have no words never
    match. Null ids sort last.
    """
    min_doc_id = least("doc_id", nullif(col("component.id"), lit(MAX_DOC_ID)))
    return _assign_components(
        with_row_key(docs), similarity or SimilarityConfig()
    ).select(
        "doc_id",
        "n_shingles",
        min_doc_id.alias("component_id"),
        min_doc_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster, plus all rows without words.

    If several rows in a cluster share that id, only one is kept.
    """
    rows = with_row_key(docs)
    clustered = _assign_components(rows, similarity or SimilarityConfig()).where(
        col("n_shingles") > 0
    )
    is_canonical = col("key") == col("component")
    duplicate_keys = materialize(
        clustered.groupBy("key", "component")
        .count()
        .where(~is_canonical | (col("count") > 1))
    )
    deduplicated_rows = (
        join_with_prefilter(rows, duplicate_keys.where(is_canonical), "key", "semi")
        .groupBy("key")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    remaining_rows = join_with_prefilter(rows, duplicate_keys, "key", "anti")
    return remaining_rows.select("row.*").union(deduplicated_rows.select("row.*"))


@stored_result
def _assign_components(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(key, doc_id, n_shingles, component)`` per row.

    Each component is identified by its smallest key.
    """

    @arrow_udf(from_arrow_type(SKETCH_TYPE))
    def minhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (similarity.sketch(text.as_py()) for text in texts), SKETCH_TYPE
        )

    texts = rows.select("key", "doc_id", utf8_bytes("text").alias("text"))
    sketches = materialize(
        texts.withColumn("sketch", minhash("text")).select("key", "doc_id", "sketch.*")
    )
    duplicate_fingerprints = materialize(
        sketches.where(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("key").alias("node"), count("*").alias("rows"))
        .where(col("rows") > 1)
        .drop("rows")
    )
    with_node = join_with_prefilter(
        sketches, duplicate_fingerprints, "fingerprint", "left"
    ).withColumn("node", coalesce("node", "key"))
    nodes = with_node.where((col("node") == col("key")) & (col("n_shingles") > 0))
    components = _cluster_candidates(
        _find_candidates(nodes, texts.withColumnRenamed("key", "node")), similarity
    )
    return with_node.join(components, "node", "left").select(
        "key", "doc_id", "n_shingles", coalesce("component", "node").alias("component")
    )


@stored_result
def _find_candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(node, n_shingles, signature, buckets, centrality, text)`` for candidate nodes.

    A candidate shares at least one bucket with another node. Centrality is the total size of a
    node's shared buckets. The original of many edited copies scores highest because it matches
    most of them in every band.
    """
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        memberships.groupBy("bucket").count().where(col("count") > 1)
    )
    candidates = materialize(
        join_with_prefilter(memberships, bucket_sizes, "bucket")
        .groupBy("node")
        .agg(collect_set("bucket").alias("buckets"), F.sum("count").alias("centrality"))
        .join(nodes.select("node", "n_shingles", "signature").distinct(), "node")
    )
    return join_with_prefilter(
        texts.select("node", "text"), candidates, "node"
    ).dropDuplicates(["node"])


def _cluster_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster the candidates into connected components and return ``(node, component)``."""
    rank = struct((-col("centrality")).alias("order"), "node")
    memberships = candidates.select(
        "node", "centrality", explode("buckets").alias("bucket")
    )
    pivots = memberships.groupBy("bucket").agg(F.min(rank).alias("pivot"))
    is_non_pivot = col("node") != col("pivot.node")
    node_pivots = materialize(
        join_with_adaptive_skew(memberships, pivots, "bucket")
        .groupBy("node")
        .agg(
            collect_set(when(is_non_pivot, col("pivot.node"))).alias("pivots"),
            collect_list(when(is_non_pivot, col("bucket"))).alias("buckets"),
            xxhash64(F.min("pivot")).alias("home"),
        )
    )
    pairs = node_pivots.select("node", explode("pivots").alias("pivot"))
    initial_components = min_reachable_nodes(
        _verify_pairs(pairs, candidates, similarity)
    )
    members = materialize(
        node_pivots.drop("pivots")
        .join(candidates.select("node", "n_shingles", "signature"), "node")
        .join(initial_components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    edges = remaining_links(members, candidates.select("node", "text"), similarity)
    merged = min_reachable_nodes(edges).toDF("component", "merged")
    return members.join(merged, "component", "left").select(
        "node", coalesce("merged", "component").alias("component")
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``(node, pivot)`` pairs that pass the signature and exact similarity checks."""

    @arrow_udf("boolean")
    def passes_signature_filter(left: pa.Array, right: pa.Array) -> pa.Array:
        rows = np.arange(len(left))
        passing_rows, _ = similarity.survivors(
            signature_matrix(left), signature_matrix(right), rows, rows
        )
        return pa.array(np.isin(rows, passing_rows))

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        shingle_sets = (
            [similarity.shingles(text.as_py()) for text in pair]
            for pair in zip(left, right)
        )
        pair_sizes = (
            (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            for a, b in shingle_sets
        )
        return pa.array(
            (similarity.are_alike(*sizes) for sizes in pair_sizes), pa.bool_()
        )

    for column, predicate in (
        ("signature", passes_signature_filter),
        ("text", is_similar),
    ):
        values = candidates.select("node", column)
        joined = pairs.join(values.toDF("pivot", "right"), "pivot").join(values, "node")
        evaluated = with_computed(joined, "passes", predicate(column, "right"))
        pairs = evaluated.where("passes").select("node", "pivot")
    return pairs
