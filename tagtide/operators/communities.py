"""Community detection in a weighted graph by greedy modularity optimization (Louvain).

Follows Blondel et al., "Fast Unfolding of Communities in Large Networks" (2008): move nodes to
better communities, collapse each community into a node, and repeat. Here all nodes move
synchronously, using a join and two aggregations. While the node labels fit within the broadcast
limit, they are broadcast on each sweep and the edges are not reshuffled.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tagtide.operators.counting import sum_by
from tagtide.operators.distribution import (
    broadcast_limit,
    find_hot_keys,
    join_group_summary,
    join_salted,
    join_with_adaptive_skew,
)
from tagtide.operators.graph import weighted_degrees
from tagtide.storage.workspace import IterationCheckpointer, materialize

# Modularity gains below this are treated as rounding error.
_TOLERANCE = 1e-12
# A label consists of a numeric node ID and a numeric community ID.
_LABEL_BYTES = 16
_LEAST_TIES_PER_TASK = 50_000
_MOST_TIES_PER_TASK = 2_000_000


def find_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return ``(node, community)`` for a symmetric ``(src, dst, weight)`` edge list.

    A higher ``resolution`` gives smaller communities. Local moves and graph coarsening repeat
    until modularity stops improving. Joins on hubs and on very large communities are salted.
    """
    spark = edges.sparkSession
    membership = edges.select("src", "src").toDF("node", "community").distinct()
    total_weight = edges.agg(F.sum("weight")).first()[0]
    edge_checkpointer = IterationCheckpointer(spark)
    membership_checkpointer = IterationCheckpointer(spark)
    while total_weight:
        hubs = find_hot_keys(edges, "src")
        labels = _move_nodes(edges, hubs, resolution, total_weight)
        if labels is None:
            break
        edges = edge_checkpointer.save(_coarsen_graph(edges, labels, hubs))
        hot_communities = find_hot_keys(membership, "community")
        merged = join_salted(
            membership, labels.toDF("community", "merged"), "community", hot_communities
        )
        membership = membership_checkpointer.save(
            merged.select("node", col("merged").alias("community"))
        )
    return membership


def _coarsen_graph(edges: DataFrame, labels: DataFrame, hubs: list) -> DataFrame:
    relabelled = join_salted(edges, labels.toDF("src", "from"), "src", hubs)
    relabelled = join_salted(relabelled, labels.toDF("dst", "to"), "dst", hubs)
    return sum_by(
        relabelled.select("from", "to", "weight").toDF(*edges.columns), ["src", "dst"]
    )


def _move_nodes(
    edges: DataFrame, hubs: list, resolution: float, total_weight: int
) -> DataFrame | None:
    """Return the best ``(node, community)`` from local moves, or None if singletons are as good.

    The sweeps use numeric node IDs, assigned in node name order.
    """
    sorted_degrees = weighted_degrees(edges).orderBy("node")
    nodes = materialize(
        sorted_degrees.withColumn("number", monotonically_increasing_id())
    )
    ties = materialize(_index_edges(edges, nodes, hubs))
    singletons = nodes.select("number", "strength", "number", xxhash64("node"))
    singletons = singletons.toDF("src", "strength", "community", "scrambled")
    if nodes.count() * _LABEL_BYTES <= broadcast_limit(nodes):
        # A hub has at most one edge per node, so the broadcast limit also bounds its task size.
        ties = _partition_by_source(ties).persist()
        get_candidates = partial(_neighbour_communities_by_broadcast, ties)
    else:
        hub_rows = nodes.filter(col("node").isin(hubs)).collect()
        get_candidates = partial(
            _neighbour_communities_by_shuffle, ties, [hub.number for hub in hub_rows]
        )
    try:
        labels = _run_sweeps(singletons, get_candidates, resolution, total_weight)
    finally:
        ties.unpersist()
    if labels is None:
        return None
    node_names = nodes.select("number", "node")
    members = labels.join(node_names.toDF("src", "node"), "src")
    named_members = join_with_adaptive_skew(
        members, node_names.toDF("community", "name"), "community"
    )
    return materialize(named_members.select("node", col("name").alias("community")))


def _index_edges(edges: DataFrame, nodes: DataFrame, hubs: list) -> DataFrame:
    """Return ``(src, dst, weight, strength)`` with numeric IDs and ``src``'s weighted degree."""
    out_edges = edges.filter(col("src") != col("dst"))
    out_edges = join_salted(
        out_edges, nodes.toDF("src", "strength", "from"), "src", hubs
    )
    out_edges = join_salted(
        out_edges, nodes.drop("strength").toDF("dst", "to"), "dst", hubs
    )
    # A zero-weight self-loop ensures that each node's current community is always a candidate.
    self_loops = nodes.select("number", col("number").alias("to"), lit(0), "strength")
    ties = out_edges.select("from", "to", "weight", "strength").union(self_loops)
    return ties.toDF("src", "dst", "weight", "strength")


def _partition_by_source(ties: DataFrame) -> DataFrame:
    """Partition the edges by ``src`` so that per-node aggregations need no shuffle."""
    n_rows = ties.count()
    cores = ties.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1, min(cores, n_rows // _LEAST_TIES_PER_TASK), n_rows // _MOST_TIES_PER_TASK
    )
    return ties.repartition(n_partitions, "src").sortWithinPartitions("src")


def _neighbour_communities_by_broadcast(
    ties: DataFrame, labels: DataFrame
) -> DataFrame:
    """Join each edge to its destination's ``community`` and that community's ``volume``."""
    neighbours = labels.select(col("src").alias("dst"), "community")
    volumes = labels.groupBy("community", "scrambled").agg(
        F.sum("strength").alias("volume")
    )
    return ties.join(broadcast(neighbours), "dst").join(broadcast(volumes), "community")


def _neighbour_communities_by_shuffle(
    ties: DataFrame, hubs: list, labels: DataFrame
) -> DataFrame:
    """Shuffle-join equivalent of ``_neighbour_communities_by_broadcast``, for any graph size."""
    volume_agg = {"volume": (F.sum, col("strength"))}
    with_volume = join_group_summary(
        labels, "community", ["src"], volume_agg, only_if=lit(True)
    )
    return join_salted(
        ties, with_volume.drop("strength").withColumnRenamed("src", "dst"), "dst", hubs
    )


def _run_sweeps(
    labels: DataFrame,
    get_candidates: Callable[[DataFrame], DataFrame],
    resolution: float,
    total_weight: int,
) -> DataFrame | None:
    """Run local-move sweeps and return the best labels, or None if none improve on the input.

    Sweeps alternate between moving nodes only down and only up a hash ordering of the communities,
    so that two nodes never swap communities and a chain of nodes does not merely shift by one.
    Iteration stops when neither direction improves modularity.
    """
    is_current = bool_or(col("src") == col("dst"))
    other_volume = col("volume") - when(is_current, col("strength")).otherwise(0)
    gain = (
        F.sum("weight") - resolution / total_weight * col("strength") * other_volume
    ) / total_weight
    best = F.max(struct("gain", "is_home", "community", "scrambled"))
    current = F.max(
        when(col("is_home"), struct("gain", "is_home", "community", "scrambled"))
    )
    is_upward = col("best.scrambled") > col("home.scrambled")
    next_by_direction = [
        when(can_move, col("best")).otherwise(col("home")).alias("next")
        for can_move in (~is_upward, is_upward)
    ]

    checkpointer = IterationCheckpointer(labels.sparkSession, keep=4)
    best_gain, best_sweep, best_labels = 0.0, 0, None
    for sweep in count():
        # The nodes' gains in their current communities sum to the modularity gain of ``labels``.
        observation = Observation()
        next_labels = checkpointer.save(
            get_candidates(labels)
            .groupBy("src", "strength", "community", "scrambled", "volume")
            .agg(gain.alias("gain"), is_current.alias("is_home"))
            .groupBy("src", "strength")
            .agg(best.alias("best"), current.alias("home"))
            .observe(observation, F.sum("home.gain").alias("won"))
            .select("src", "strength", next_by_direction[sweep % 2])
            .select("src", "strength", "next.community", "next.scrambled")
        )
        if (total_gain := observation.get["won"]) > best_gain + _TOLERANCE:
            best_gain = total_gain
            best_sweep = sweep
            best_labels = labels
        elif sweep >= best_sweep + 2:
            return best_labels
        labels = next_labels
