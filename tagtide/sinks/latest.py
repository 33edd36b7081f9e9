"""Snapshot of the latest leaderboard, polled by the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.boards import Ranking
from tagtide.operators.payloads import chart_lists
from tagtide.storage.tables import SnapshotTable

_CLEARED_MARKER = "_cleared"


class LatestBoard(SnapshotTable):
    """Leaderboard from a job's latest batch. Any process can open it given its path and ranking."""

    def __init__(self, spark: SparkSession, path: str, ranking: Ranking):
        super().__init__(spark, path, f"{ranking.key} STRING, {ranking.count} BIGINT")

    def _mark(self, version: int) -> str:
        return f"{self.piece(version)}/{_CLEARED_MARKER}"

    def _shown_version(self) -> int | None:
        version = self.version()
        return (
            None
            if version is None or self.folder.exists(self._mark(version))
            else version
        )

    def chart(self) -> DataFrame:
        """Return one row of parallel arrays ``sLabel`` and ``sData``, empty without a snapshot."""
        version = self._shown_version()
        leaderboard = self.read_pieces([] if version is None else [version])
        return chart_lists(leaderboard).toDF("sLabel", "sData")

    def clear(self) -> None:
        """Clear the chart until the next batch, as on a page load. Counts are preserved."""
        version = self._shown_version()
        if version is not None:
            self.folder.write_text(self._mark(version), "")
