"""Detect rings of accounts that repeatedly post the same texts at nearly the same time.

Two accounts are linked when their posts co-occur on two different texts. A self-join over all
accounts that post a viral text would be quadratic, so each account uses the cheaper of two
exact strategies:

* *Neighbor search*: an account with few co-occurring posts is compared directly with their authors.
* *Grid index*: for an account with many co-occurring posts, each pair of its posts with different
  texts becomes a 2D point of the two posting times. Linked accounts have nearby points, and a
  grid connects nearby points with a number of links that is linear in the number of points.

Both strategies are expensive for a bot farm, where many accounts post many texts together. Such
accounts are first merged into *groups* using a few of their points, then search only other groups.

Neighbor search finds every link from its accounts to another group, and the grid connects all
linked grid accounts. Some links are omitted, but the connected components match the full graph's.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from tagtide.functions.clock import MINUTE, floor_div, slot
from tagtide.operators.distribution import join_group_summary, repartition_if_few_splits
from tagtide.operators.graph import connected_components, min_reachable_nodes
from tagtide.operators.sequences import with_running_aggregate
from tagtide.reports.copies import find_shared_texts
from tagtide.storage.workspace import materialize

# Offsets to four of a grid cell's neighbors; the other four are covered by symmetry.
_STEPS = ((1, 0), (0, 1), (1, 1), (1, -1))
_ROWS_PER_POINT = 2 * len(_STEPS)
_SLICES_PER_CELL = 64
# An account is pre-grouped if its cheaper strategy would produce more rows than this per visit.
_COSTLY = 64
_GROUPING_POINTS = 8


def find_account_rings(posts: DataFrame, window_us: int = MINUTE) -> DataFrame:
    """Return ``(user_id, ring_id, ring_size)`` for each linked account; see the module docstring."""
    visits = _filter_cooccurring_visits(
        _aggregate_visits(posts, window_us).withColumn("group", col("user_id")), lit(1)
    )
    accounts = _classify_accounts(visits)
    groups = _initial_groups(visits, accounts.filter("is_costly"))
    if groups is not None:
        visits = _cross_group_visits(visits, groups)
        accounts = _classify_accounts(visits)
    visits = materialize(visits.join(accounts, "user_id").drop("nearby", "is_costly"))
    links = _links_by_search(visits, window_us).union(_links_by_grid(visits, window_us))
    rings = connected_components(links if groups is None else links.union(groups))
    return rings.toDF("user_id", "ring_id", "ring_size")


def _aggregate_visits(posts: DataFrame, window_us: int) -> DataFrame:
    """Aggregate posts into visits: the first and last post time per text, time slot and account.

    Visits in the same slot always co-occur, those in adjacent slots may, and others never do.
    """
    _, shared_posts = find_shared_texts(posts)
    ts_us = unix_micros("ts")
    return materialize(
        shared_posts.groupBy(
            "text_id", slot("ts", window_us).alias("slot"), "user_id"
        ).agg(F.min(ts_us).alias("first"), F.max(ts_us).alias("last"))
    )


def _count_nearby_visits(visits: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Count the visits with the same ``keys`` in each slot and its adjacent slots."""
    adjacent_window = Window.partitionBy(*keys).orderBy("slot").rangeBetween(-1, 1)
    counts = visits.groupBy(*keys, "slot").count()
    return counts.select(
        *keys, "slot", F.sum("count").over(adjacent_window).alias(name)
    )


def _filter_cooccurring_visits(visits: DataFrame, excluded_count: Column) -> DataFrame:
    """Keep visits whose ``nearby`` count is positive after subtracting ``excluded_count``."""
    nearby_counts = materialize(
        _count_nearby_visits(visits, ["text_id"], "nearby").filter(col("nearby") > 1)
    )
    joined = visits.join(nearby_counts, ["text_id", "slot"])
    return joined.withColumn("nearby", col("nearby") - excluded_count).filter(
        col("nearby") > 0
    )


def _classify_accounts(visits: DataFrame) -> DataFrame:
    """Return ``(user_id, searches, is_costly)`` for accounts with at least two texts."""
    per_text = visits.groupBy("user_id", "text_id").agg(
        count("*").cast("double").alias("visits"), F.sum("nearby").alias("nearby")
    )
    search_cost = F.sum("nearby")
    grid_cost = (F.sum("visits") ** 2 - F.sum(col("visits") ** 2)) / 2 * _ROWS_PER_POINT
    return materialize(
        per_text.groupBy("user_id")
        .agg(
            count("*").alias("texts"),
            (search_cost <= grid_cost).alias("searches"),
            (least(search_cost, grid_cost) > F.sum("visits") * _COSTLY).alias(
                "is_costly"
            ),
        )
        .filter(col("texts") >= 2)
        .drop("texts")
    )


def _initial_groups(visits: DataFrame, accounts: DataFrame) -> DataFrame | None:
    """Return ``(user_id, group)`` links from a few points per account, or None without accounts.

    Each point pairs the minimum and maximum visit within one hash bucket of texts, so accounts
    with similar posts are likely to select the same points.
    """
    if accounts.isEmpty():
        return None
    visit = struct("text_id", "slot")
    points = (
        visits.join(accounts, "user_id", "left_semi")
        .groupBy("user_id", pmod(F.hash("text_id"), lit(_GROUPING_POINTS)))
        .agg(F.min(visit).alias("a"), F.max(visit).alias("b"))
        .filter(col("a.text_id") != col("b.text_id"))
    )
    return min_reachable_nodes(_intra_cell_links(points)).toDF("user_id", "group")


def _cross_group_visits(visits: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each visit its ``group`` and keep those with visits from other groups ``nearby``."""
    with_group = visits.drop("group", "nearby").join(groups, "user_id", "left")
    with_group = materialize(
        with_group.withColumn("group", coalesce("group", "user_id"))
    )
    same_group_counts = _count_nearby_visits(with_group, ["text_id", "group"], "own")
    with_counts = with_group.join(same_group_counts, ["text_id", "group", "slot"])
    return _filter_cooccurring_visits(with_counts, col("own")).drop("own")


def _links_by_search(visits: DataFrame, window_us: int) -> DataFrame:
    """Return every cross-group link in which at least one account uses neighbor search."""
    expanded = repartition_if_few_splits(visits.filter("searches")).withColumn(
        "slot", explode(sequence(col("slot") - 1, col("slot") + 1))
    )
    # Join to the distinct groups first so a visit is never paired with members of its own group.
    probes = (
        expanded.withColumnRenamed("group", "home")
        .join(visits.select("text_id", "slot", "group").distinct(), ["text_id", "slot"])
        .filter(col("group") != col("home"))
    )
    # If both accounts use neighbor search, only the smaller user ID needs to emit the link.
    is_canonical_pair = ~col("other.searches") | (
        col("own.user_id") < col("other.user_id")
    )
    is_in_window = (
        greatest("own.first", "other.first") - least("own.last", "other.last")
        <= window_us
    )
    return (
        probes.alias("own")
        .join(visits.alias("other"), ["text_id", "slot", "group"])
        .filter(is_canonical_pair & is_in_window)
        .groupBy(col("own.user_id").alias("src"), col("other.user_id").alias("dst"))
        .agg((F.min("text_id") != F.max("text_id")).alias("is_linked"))
        .filter("is_linked")
        .drop("is_linked")
    )


def _links_by_grid(visits: DataFrame, window_us: int) -> DataFrame:
    """Return enough links among grid accounts to preserve their connected components."""
    visit = struct("text_id", "slot", "first", "last")
    grid_visits = visits.filter(~col("searches"))
    # Join to the distinct texts first so an account's visits to the same text are never paired.
    points = (
        grid_visits.select("user_id", visit.alias("a"))
        .join(grid_visits.select("user_id", "text_id").distinct(), "user_id")
        .filter(col("a.text_id") < col("text_id"))
        .join(
            grid_visits.select("user_id", "text_id", visit.alias("b")),
            ["user_id", "text_id"],
        )
    )
    return _intra_cell_links(points).union(_inter_cell_links(points, window_us))


def _intra_cell_links(points: DataFrame) -> DataFrame:
    """Link each account to its cell's smallest user ID; a cell is a clique, so this is enough."""
    cell = array("a.text_id", "a.slot", "b.text_id", "b.slot").alias("cell")
    members = join_group_summary(
        points.select(cell, "user_id"),
        "cell",
        spread_by=["user_id"],
        summary={
            "smallest": (F.min, col("user_id")),
            "largest": (F.max, col("user_id")),
        },
        only_if=col("smallest") < col("largest"),
    )
    return members.select("user_id", "smallest").dropna()


def _inter_cell_links(points: DataFrame, window_us: int) -> DataFrame:
    """Return at least one link for each pair of adjacent cells that contain linked accounts.

    At a cell border, a point in the near cell is linked to a point in the far cell if it dominates
    it on both axes: ``far.x <= near.x`` and ``far.y <= near.y``. A sweep along x that tracks the
    running minimum of far y finds such a pair if one exists.
    """

    def border_coordinate(visit: Column, offset: int, is_near: bool) -> Column:
        if offset == 0:
            return lit(0).cast("bigint")
        endpoint = visit["last"] if (offset > 0) == is_near else visit["first"]
        return endpoint * offset + (window_us if is_near else 0)

    def project_to_border(offsets: tuple[int, int], is_near: bool) -> Column:
        a, b = col("a"), col("b")
        offset_a, offset_b = (0, 0) if is_near else offsets
        near_cell = [a.text_id, a.slot - offset_a, b.text_id, b.slot - offset_b]
        return struct(
            array(*near_cell, lit(_STEPS.index(offsets))).alias("border"),
            lit(is_near).alias("is_near"),
            border_coordinate(a, offsets[0], is_near).alias("x"),
            border_coordinate(b, offsets[1], is_near).alias("y"),
        )

    projections = array(
        *(
            project_to_border(offsets, is_near)
            for offsets in _STEPS
            for is_near in (True, False)
        )
    )
    point = struct("y", "user_id")
    is_near = col("is_near")
    extremes_by_x = (
        points.select("user_id", inline(projections))
        .groupBy("border", "x")
        .agg(
            F.max(when(is_near, point)).alias("near"),
            F.min(when(~is_near, point)).alias("far"),
        )
    )
    with_running_min = with_running_aggregate(
        extremes_by_x,
        "lowest",
        "min",
        col("far"),
        keys=["border"],
        order=["x"],
        slice_no=floor_div(col("x"), max(1, window_us // _SLICES_PER_CELL)),
    )
    linked_pairs = with_running_min.filter(col("lowest.y") <= col("near.y"))
    return linked_pairs.select("near.user_id", "lowest.user_id")
