"""Compute the preorder position and depth of messages in reply trees of any size.

Conversations up to a size limit are ordered in memory. Larger ones are never collected into one
task and use Tarjan and Vishkin's Euler tour technique instead. The tour enters and exits each
message once, and each step's predecessor depends only on the message's parent, siblings and
children. The tour is therefore a linked list, which pointer jumping ranks in a logarithmic number
of joins. These joins have no hot keys, even when one message has millions of replies.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from tagtide.operators.distribution import join_with_adaptive_skew
from tagtide.operators.sequences import with_range_buckets
from tagtide.storage.workspace import materialize

MESSAGES_IN_ONE_PIECE = 1000

_PLACES = pa.list_(pa.struct([("position", pa.int64()), ("depth", pa.int64())]))


def compute_thread_order(tree: DataFrame) -> DataFrame:
    """Return ``(message, parent, position, depth)`` for each message, numbered in preorder.

    ``tree`` must contain distinct ``(conversation, message, parent)`` rows. Replies directly follow
    their parent, and siblings, including root messages, are ordered by ``message``. Position and
    depth start at 0 in each conversation.
    """
    tour_lengths = tree.groupBy("conversation").agg(
        (2 * count("*")).alias("walk_length")
    )
    large_conversations = materialize(
        tour_lengths.where(col("walk_length") > 2 * MESSAGES_IN_ONE_PIECE)
    )
    max_tour_length = large_conversations.agg(F.max("walk_length")).first()[0]
    if max_tour_length is None:
        return _order_in_memory(tree)
    with_length = join_with_adaptive_skew(
        tree, large_conversations, "conversation", "left"
    )
    is_large = col("walk_length").isNotNull()
    return _order_in_memory(with_length.where(~is_large)).union(
        _order_by_euler_tour(with_length.where(is_large), max_tour_length)
    )


def _order_in_memory(tree: DataFrame) -> DataFrame:
    @arrow_udf(from_arrow_type(_PLACES))
    def compute_positions(parents: pa.Array) -> pa.Array:
        return pa.array(map(_compute_preorder_positions, parents.to_pylist()), _PLACES)

    edges = sort_array(collect_list(struct("message", "parent"))).alias("links")
    conversations = (
        tree.groupBy("conversation").agg(edges).select("links.message", "links.parent")
    )
    parents = transform("parent", lambda parent: array_position("message", parent))
    with_positions = arrays_zip(
        "message", "parent", compute_positions(parents).alias("place")
    )
    return conversations.select(inline(with_positions)).select(
        "message", "parent", "place.*"
    )


def _compute_preorder_positions(parents: list[int | None]) -> list[tuple[int, int]]:
    """Return ``(position, depth)`` for each message, given its parent's 1-based index.

    Every message must come after its parent in the list.
    """
    subtree_sizes = [1] * (len(parents) + 1)
    for node in range(len(parents), 0, -1):
        subtree_sizes[parents[node - 1] or 0] += subtree_sizes[node]
    positions, next_child_position = [(-1, -1)], [0]
    for node, parent in enumerate((parent or 0 for parent in parents), 1):
        positions.append((next_child_position[parent], positions[parent][1] + 1))
        next_child_position.append(next_child_position[parent] + 1)
        next_child_position[parent] += subtree_sizes[node]
    return positions[1:]


def _order_by_euler_tour(tree: DataFrame, max_tour_length: int) -> DataFrame:
    steps = materialize(_build_euler_tour(tree))
    finished = []
    jump_distance = 1
    while jump_distance < max_tour_length:
        finished.append(steps.where(col("walk_length") <= jump_distance))
        steps = materialize(
            _jump_pointers(steps.where(col("walk_length") > jump_distance))
        )
        jump_distance *= 2
    ranked = reduce(DataFrame.unionByName, finished, steps).where(col("stop.enters"))
    return ranked.select(
        "stop.message",
        "parent",
        (col("entered") - 1).alias("position"),
        (col("entered") - col("left") - 1).alias("depth"),
    )


def _tour_step(message_col: str, is_entry: bool) -> Column:
    """Return the tour step that enters or exits a message, or null if the message is null."""
    step = struct(col(message_col).alias("message"), lit(is_entry).alias("enters"))
    return when(col(message_col).isNotNull(), step)


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Return one row per tour step, with its ``previous`` step and initial entry/exit counts."""
    last_replies = (
        tree.groupBy("parent").agg(F.max("message")).toDF("message", "last_reply")
    )
    with_neighbours = _with_previous_sibling(tree).join(last_replies, "message", "left")

    def build_step(is_entry: bool, *predecessors: Column) -> Column:
        return struct(
            _tour_step("message", is_entry).alias("stop"),
            coalesce(*predecessors).alias("previous"),
            lit(is_entry).cast("long").alias("entered"),
            lit(not is_entry).cast("long").alias("left"),
        )

    entry_step = build_step(
        True, _tour_step("elder", False), _tour_step("parent", True)
    )
    exit_step = build_step(
        False, _tour_step("last_reply", False), _tour_step("message", True)
    )
    return with_neighbours.select(
        "parent", "walk_length", inline(array(entry_step, exit_step))
    )


def _with_previous_sibling(tree: DataFrame) -> DataFrame:
    """Add ``elder``, the previous message with the same parent.

    Large sibling groups are split into range buckets to avoid skewed window partitions.
    """
    siblings = tree.withColumn("family", struct("conversation", "parent"))
    bucketed = with_range_buckets(siblings, ["family", "message"])
    across_buckets = Window.partitionBy("family").orderBy("slice")
    previous_bucket_max = (
        bucketed.groupBy("family", "slice")
        .agg(F.max("message").alias("youngest"))
        .select(
            "family", "slice", lag("youngest").over(across_buckets).alias("carried")
        )
    )
    within_bucket = Window.partitionBy("family", "slice").orderBy("message")
    previous_sibling = coalesce(lag("message").over(within_bucket), "carried")
    return bucketed.join(previous_bucket_max, ["family", "slice"]).select(
        *tree.columns, previous_sibling.alias("elder")
    )


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Run one pointer-jumping round: each step adds its predecessor's counts and skips past it."""
    predecessors = steps.select(
        col("stop").alias("previous"),
        struct("previous", "entered", "left").alias("behind"),
    )
    # Steps that have reached the start of the tour join to themselves to avoid skew on null keys.
    is_done = col("previous").isNull()
    with_join_key = steps.withColumns(
        {"is_done": is_done, "previous": coalesce("previous", "stop")}
    )
    predecessor = when(~col("is_done"), col("behind"))
    return with_join_key.join(predecessors, "previous").select(
        "parent",
        "walk_length",
        "stop",
        predecessor["previous"].alias("previous"),
        *(
            (col(name) + zeroifnull(predecessor[name])).alias(name)
            for name in ("entered", "left")
        ),
    )
