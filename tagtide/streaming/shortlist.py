"""Exact top-k over a table of totals, maintained incrementally from per-batch increments."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtide.operators.boards import Ranking
from tagtide.operators.counting import sum_by, top_k
from tagtide.streaming.runner import StreamingJob, reused


class TopKCandidates:
    """Exact totals for ``length`` top-k candidates, plus an upper bound on all other totals.

    Each batch raises the bound by the largest increment of any non-candidate. As long as at
    least k candidates exceed it, they contain the top k. Only otherwise are all totals rescanned.
    """

    def __init__(self, job: StreamingJob, ranking: Ranking, length: int = 1000):
        schema = f"{ranking.key} STRING, {ranking.count} BIGINT"
        self._table = job.snapshot_table("shortlist", schema)
        self._ranking = ranking
        self._length = max(length, 2 * ranking.size)

    def advance(
        self, increments: DataFrame, read_totals: Callable[[], DataFrame], version: int
    ) -> DataFrame:
        """Return the top k after ``increments``, which ``read_totals`` must already include."""
        columns = self._table.schema.names
        if not self._carry_on(increments.select(*columns), version):
            self._draw_up(read_totals().select(*columns), version)
        return self._ranking.leaders(self._table.read_pieces([version]))

    def _carry_on(self, increments: DataFrame, version: int) -> bool:
        """Update the stored candidates, or return False if they might not contain the top k."""
        key_col = self._ranking.key
        count_col = self._ranking.count
        candidates, metadata = self._table.read_with_notes(before=version)
        if not metadata:
            return False
        max_increment = (
            increments.join(candidates, key_col, "anti")
            .agg(F.max(count_col))
            .first()[0]
            or 0
        )
        upper_bound = metadata["ceiling"] + max_increment
        with reused(
            sum_by(
                candidates.union(increments.join(candidates, key_col, "semi")),
                [key_col],
            )
        ) as updated_candidates:
            if (
                updated_candidates.filter(col(count_col) > upper_bound).count()
                < self._ranking.size
            ):
                return False
            self._table.replace(
                updated_candidates.coalesce(1), version, {"ceiling": upper_bound}
            )
        return True

    def _draw_up(self, totals: DataFrame, version: int) -> None:
        key_col = self._ranking.key
        count_col = self._ranking.count
        with reused(top_k(totals, key_col, count_col, self._length)) as candidates:
            upper_bound = candidates.agg(F.min(count_col)).first()[0] or 0
            self._table.replace(candidates, version, {"ceiling": upper_bound})
