"""Backfill a streaming job from an archived table, in arrival order."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit, unix_micros, zeroifnull

from tagtide.functions.clock import floor_div
from tagtide.storage.tables import AppendTable
from tagtide.storage.workspace import new_scratch_dir
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions

_BATCH_ROWS_PER_CORE = 2_000_000


class TableReplay:
    """Partitions a table into equal-length ``received_at`` periods to replay one at a time.

    There are at least two periods, or enough to average about ``batch_rows`` rows each. A row on
    a period boundary belongs to the later period.
    """

    def __init__(self, table: DataFrame, batch_rows: int | None = None):
        spark = table.sparkSession
        arrival_micros = unix_micros("received_at")
        min_micros, max_micros, row_count = table.agg(
            zeroifnull(F.min(arrival_micros)),
            zeroifnull(F.max(arrival_micros)),
            count("*"),
        ).first()
        self.periods = range(max(2, row_count // batch_rows) if batch_rows else 2)
        period_micros = -((min_micros - max_micros) // len(self.periods))
        period = lit(self.periods[-1])
        if period_micros:
            period = least(
                floor_div(arrival_micros - min_micros, period_micros), period
            )
        self.landing = AppendTable(
            spark, new_scratch_dir(spark, "replay"), table.schema
        )
        self._staged = self.landing.folder.stage(
            table.withColumn("period", period), ["period"]
        )

    def land(self, period: int) -> None:
        """Atomically commit a period to the landing table, as an empty batch if it has no rows."""
        partition_path = f"{self._staged}/period={period}"
        if self.landing.folder.exists(partition_path):
            self.landing.folder.promote(partition_path, self.landing.piece(period))
        else:
            self.landing.append(self.landing.read_pieces([]), period)


def replay_options(spark: SparkSession) -> StreamingJobOptions:
    """Return job options that use new directories and process each period as soon as it lands."""
    return replace(
        StreamingJobOptions.one_off(spark), interval="0 seconds", mode="live"
    )


def replay(
    table: DataFrame,
    start_job: Callable[[DataFrame, StreamingJobOptions], StreamingJob],
    restart_halfway: bool = False,
    batch_rows: int | None = None,
) -> StreamingJob:
    """Replay the table through the job created by ``start_job`` and return the stopped job.

    The job receives two or more batches of about ``batch_rows`` rows in ``received_at`` order; the
    default batch size scales with the cluster. ``restart_halfway`` simulates a recovery: the job
    is stopped after half of the batches and resumed from its checkpoint.
    """
    spark = table.sparkSession
    source = TableReplay(
        table,
        batch_rows or spark.sparkContext.defaultParallelism * _BATCH_ROWS_PER_CORE,
    )
    options = replay_options(spark)
    midpoint = len(source.periods) // 2
    for run_periods in (
        [source.periods[:midpoint], source.periods[midpoint:]]
        if restart_halfway
        else [source.periods]
    ):
        job = start_job(source.landing.stream(split_backlog=False), options)
        try:
            for period in run_periods:
                source.land(period)
                job.catch_up()
                # A restart may reread the last batch, but never an earlier one.
                source.landing.discard([period - 1])
        finally:
            job.stop()
    source.landing.discard(source.periods)
    return job
