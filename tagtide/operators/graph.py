"""Iterative algorithms on undirected graphs stored as DataFrames.

``links`` are ``(src, dst, ...)`` rows with one row per undirected edge; ``edges`` hold both
directions. Every algorithm runs to convergence and checkpoints its state to the shared workspace.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tagtide.operators.distribution import (
    find_hot_keys,
    join_salted,
    join_with_adaptive_skew,
)
from tagtide.storage.tables import AppendTable
from tagtide.storage.workspace import (
    IterationCheckpointer,
    materialize,
    new_scratch_dir,
)

_CHECKPOINT_INTERVAL = 6
_MAX_CHECKPOINTS = 200
_MAX_HOPS_PER_CHECKPOINT = 12


def to_bidirectional_edges(links: DataFrame) -> DataFrame:
    """Expand each undirected link into two directed edges."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    return links.select(
        inline(array(forward, backward)), *links.drop("src", "dst").columns
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` per linked node; ``component`` is the minimum node ID."""
    non_roots = min_reachable_nodes(links)
    sizes = non_roots.groupBy("component").agg((F.count("*") + 1).alias("size"))
    members = join_with_adaptive_skew(non_roots, sizes, "component")
    return members.select("node", "component", "size").union(
        sizes.select("component", "component", "size")
    )


def min_reachable_nodes(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` with each node's minimum reachable node, omitting the roots.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The number of links never grows, and a long chain needs a
    logarithmic number of iterations.
    """
    checkpointer = IterationCheckpointer(links.sparkSession)
    pairs = links.toDF("src", "dst").filter(col("src") != col("dst"))
    stars = checkpointer.save(
        pairs.select(
            greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
        )
    )
    while not _is_star_forest(stars):
        stars = checkpointer.save(_small_star(_large_star(stars)))
    return stars.toDF("node", "component")


def _min_neighbours(stars: DataFrame) -> DataFrame:
    return stars.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(stars: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(stars).toDF("low", "least")
    joined = join_with_adaptive_skew(stars, min_neighbours, "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(stars: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    other_endpoint = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = join_with_adaptive_skew(stars, _min_neighbours(stars), "high")
    return joined.select(
        other_endpoint.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(stars: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one link."""
    endpoints = stars.select(posexplode(array("low", "high")).alias("is_high", "node"))
    has_extra_links = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_links.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(node, hops, seed)`` for each node reachable from a ``node`` in ``seeds``.

    Runs a multi-source breadth-first search, breaking ties by the smallest seed. Each query plan
    covers several hops, more in later iterations, and those hops share one shuffle of the edges.
    """
    initial = seeds.select(
        "node", lit(0).alias("hops"), col("node").alias("seed")
    ).distinct()
    visited = AppendTable(
        edges.sparkSession, new_scratch_dir(edges.sparkSession, "hops"), initial.schema
    )
    visited.append(initial, 0)
    # Zero-length self-loops preserve each node's current state through the aggregation.
    self_loops = edges.select(
        "src", col("src").alias("dst"), lit(0).alias("length")
    ).distinct()
    search_edges = materialize(self_loops.union(edges.select("src", "dst", lit(1))))
    hot_keys = find_hot_keys(search_edges, "src")
    depth = 0
    nearest = F.min(struct((col("hops") + col("length")).alias("hops"), "seed"))
    for iteration in count(1):
        # The frontier's neighbours are at most one level back, so that level prevents revisits.
        state = visited.read_pieces([iteration - 1]).filter(col("hops") >= depth - 1)
        if state.filter(col("hops") == depth).isEmpty():
            return visited.read()
        num_hops = min(4 * iteration, _MAX_HOPS_PER_CHECKPOINT)
        for _ in range(num_hops):
            messages = join_salted(
                search_edges, state.withColumnRenamed("node", "src"), "src", hot_keys
            )
            candidates = messages.filter((col("hops") >= depth) | (col("length") == 0))
            aggregated = candidates.groupBy(col("dst").alias("node")).agg(
                nearest.alias("nearest")
            )
            state = aggregated.select("node", "nearest.*")
        visited.append(state.filter(col("hops") > depth), iteration)
        depth += num_hops


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(node, strength)`` with the total ``weight`` of each node's edges."""
    return edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )


def propagate_values(
    edges: DataFrame, nodes: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve ``value = base + damping * (weighted mean of the neighbours' values)``.

    ``nodes`` holds ``(node, base, is_fixed)`` with a positive ``base``; a fixed node's value is
    just its base, which may be 0. Returns ``(node, value)``.

    Uses momentum (second-order Richardson iteration), which saves about two thirds of the
    iterations. The relative error of every returned value is at most ``tolerance``.
    """
    # Self-loops preserve each node's own data through the aggregation, so an iteration reads
    # the state only once and several iterations can be chained into one query plan.
    self_loops = nodes.select(
        col("node").alias("src"), col("node").alias("dst"), "base", "is_fixed"
    )
    all_edges = materialize(edges.unionByName(self_loops, allowMissingColumns=True))
    is_self_loop = col("base").isNotNull()
    value = col("value")
    previous = col("previous")
    mean = try_divide(F.sum(col("weight") * value), F.sum("weight"))
    target = F.max("base") + zeroifnull(when(~bool_or("is_fixed"), damping * mean))
    node_value = F.max(when(is_self_loop, value))
    node_previous = F.max(when(is_self_loop, previous))
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    next_state = [
        (node_previous + momentum * (target - node_previous)).alias("value"),
        node_value.alias("previous"),
        F.abs(target - node_value).alias("previous_error"),
        F.max("base").alias("own_base"),
    ]

    initial_value = col("base") / when(col("is_fixed"), 1).otherwise(1 - damping)
    state = nodes.select("node", initial_value, initial_value).toDF(
        "src", "value", "previous"
    )
    checkpointer = IterationCheckpointer(edges.sparkSession)
    for _ in range(_MAX_CHECKPOINTS):
        for _ in range(_CHECKPOINT_INTERVAL):
            messages = join_with_adaptive_skew(all_edges, state, "src")
            state = messages.groupBy(col("dst").alias("src")).agg(*next_state)
        state = checkpointer.save(state)
        if _has_converged(state, damping, tolerance):
            return state.select("src", "previous").toDF("node", "value")
    raise RuntimeError(
        f"values did not settle to within {tolerance} at damping {damping}"
    )


def _has_converged(state: DataFrame, damping: float, tolerance: float) -> bool:
    """Return whether the ``previous`` values are provably within ``tolerance`` of the solution.

    The equations are linear. Residuals of ``e * base`` in all of them change each value by at most
    ``e`` times itself, and residuals of ``e * (1 - damping) * c`` change it by at most ``e * c``.
    """
    min_value = greatest(state.agg(F.min("previous")).scalar(), lit(0.0))
    max_residual = tolerance / 2 * (col("own_base") + (1 - damping) * min_value)
    return state.filter(col("previous_error") > max_residual).isEmpty()
