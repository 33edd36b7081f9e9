"""Leaderboard definitions and ranking logic shared by batch and streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtide.functions import text
from tagtide.operators import counting
from tagtide.operators.filters import PRESETS, Subscription


@dataclass(frozen=True)
class Ranking:
    """A ranking of the top ``size`` items that occur more than ``more_than`` times.

    ``items`` extracts the items from a text. ``in_posts`` and ``in_lines`` return one row per
    occurrence in posts and in relayed lines, with the item in the column ``key``. ``table`` is
    the view name under which the totals are exposed to user SQL.
    """

    key: str
    table: str
    items: Callable[[Column | str], Column]
    in_posts: Callable[[DataFrame], DataFrame]
    in_lines: Callable[[DataFrame], DataFrame]
    more_than: int = 0
    size: int = counting.BOARD_SIZE

    @property
    def count(self) -> str:
        """The name of the count column."""
        return f"{self.key}_count"

    def leaders(self, counts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Return the overall leaderboard, or one per ``per`` group with a 1-based ``place``."""
        eligible = counts.filter(col(self.count) > self.more_than)
        if per:
            return counting.top_k_per_group(
                eligible, per, self.key, self.count, self.size
            )
        return counting.top_k(eligible, self.key, self.count, self.size)

    def advance(
        self, board: DataFrame, updated_counts: DataFrame, per: Sequence[str] = ()
    ) -> DataFrame:
        """Incrementally update the leaderboard with the totals in ``updated_counts``.

        Totals never decrease, so the new top items are among the previous ones and the updated
        totals. The cost scales with the batch size, not with the number of items seen so far.
        """
        top_updates = self.leaders(updated_counts, per)
        candidates = board.unionByName(top_updates)
        if not per:
            # Avoid a shuffle: the two leaderboards have at most ``size`` rows each.
            candidates = candidates.coalesce(1)
        return self.best_of(candidates, per)

    def best_of(self, candidates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Build a leaderboard from snapshots of running totals, using each item's maximum."""
        latest = candidates.groupBy(*per, self.key).agg(
            F.max(self.count).alias(self.count)
        )
        return self.leaders(latest, per)


HASHTAGS = Ranking(
    "hashtag", "hashtags", text.hashtags, counting.post_hashtags, counting.line_hashtags
)
REPEATED_LINES = Ranking(
    "tweet",
    "tweet",
    text.lines,
    counting.post_lines,
    counting.relayed_texts,
    more_than=counting.REPEAT_THRESHOLD,
)


@dataclass(frozen=True)
class Board:
    """A ranking over one subscription's posts, optionally limited to negative sentiment."""

    ranking: Ranking
    subscription: Subscription
    negative_only: bool = False


STANDARD_BOARDS = {
    "trending": Board(HASHTAGS, PRESETS["wide_box"]),
    "negative": Board(HASHTAGS, PRESETS["english"], negative_only=True),
    "repeated": Board(REPEATED_LINES, PRESETS["north_america"]),
    "language": Board(HASHTAGS, PRESETS["english"]),
}
