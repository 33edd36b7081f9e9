"""Rebuild leaderboards from the archive, for example after state loss or a lexicon change."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from tagtide.operators.boards import STANDARD_BOARDS, Board
from tagtide.operators.counting import count_by, top_k_per_group
from tagtide.operators.distribution import with_computed
from tagtide.operators.filters import matches_subscription
from tagtide.operators.sentiment import Scorer
from tagtide.storage.tables import SnapshotTable

BOARDS_SCHEMA = "board STRING, place INT, label STRING, label_count BIGINT"


def _value_for_board(values: Mapping[str, int]) -> Column:
    return coalesce(
        *(when(col("board") == name, value) for name, value in values.items())
    )


def compute_all_boards(
    posts: DataFrame, scorer: Scorer, boards: Mapping[str, Board] = STANDARD_BOARDS
) -> DataFrame:
    """Compute the top labels of every board with one scan of the posts and one aggregation."""
    df = posts.filter(
        reduce(or_, (matches_subscription(b.subscription) for b in boards.values()))
    )
    for ranking in {
        board.ranking.key: board.ranking for board in boards.values()
    }.values():
        df = with_computed(df, ranking.key, ranking.items("text"))
    df = df.withColumns(
        {
            f"_{name}": when(
                matches_subscription(board.subscription), col(board.ranking.key)
            )
            for name, board in boards.items()
        }
    )
    # Only texts with items for a negative-only board need a sentiment score.
    needs_scoring = [
        size(f"_{name}") > 0 for name, board in boards.items() if board.negative_only
    ]
    df = scorer(
        df.withColumn("text", when(reduce(or_, needs_scoring, lit(False)), col("text")))
    )

    def build_entry(name: str, board: Board) -> Column:
        is_included = col("polarity") < 0 if board.negative_only else lit(True)
        items = when(is_included, col(f"_{name}"))
        return struct(lit(name).alias("board"), items.alias("items"))

    entries = df.select(inline(array(*(build_entry(*item) for item in boards.items()))))
    counts = count_by(
        entries.withColumn("label", explode("items")), "label", per=["board"]
    )
    thresholds = {name: board.ranking.more_than for name, board in boards.items()}
    sizes = {name: board.ranking.size for name, board in boards.items()}
    eligible = counts.filter(col("label_count") > _value_for_board(thresholds))
    top_labels = top_k_per_group(
        eligible, ["board"], "label", "label_count", max(sizes.values())
    )
    return top_labels.filter(col("place") <= _value_for_board(sizes))


def rebuild_boards(
    posts: DataFrame,
    output: str,
    scorer: Scorer,
    boards: Mapping[str, Board] = STANDARD_BOARDS,
) -> DataFrame:
    """Atomically replace the boards stored at ``output`` and return them."""
    table = SnapshotTable(posts.sparkSession, output, BOARDS_SCHEMA)
    table.replace(compute_all_boards(posts, scorer, boards))
    return table.read()
