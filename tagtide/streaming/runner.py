"""Lifecycle of a streaming job: startup, triggers, checkpointing and shutdown."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from threading import Event
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tagtide.session import default_settings, is_local
from tagtide.storage.files import HadoopDirectory
from tagtide.storage.tables import AppendTable, MergeOnReadTable, SnapshotTable
from tagtide.storage.workspace import scratch_scope, new_scratch_dir

_log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# All-time totals outgrow the heap, so state is stored in RocksDB. Session windows are merged
# before the shuffle so that a hot key does not send all of its rows to a single task.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a local disk, Spark's default checkpoint file manager forks a process for every rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
_JOB_ID_FILE = "_job"
_POLL_SECONDS = 0.02


@dataclass(frozen=True)
class StreamingJobOptions:
    """Output location, checkpoint location and trigger settings for a job.

    * ``live``: run a micro-batch every ``interval`` until the job is stopped.
    * ``drain``: process all available input before the job's start function returns.
    * ``inspect``: start no queries; ``StreamingJob.result`` reads another process's output.

    Merge-on-read tables are compacted every ``compact_every`` batches. A higher value means
    fewer compactions, but more deltas to merge at read time.
    """

    output: str
    checkpoint: str
    interval: str = "2 seconds"
    mode: Literal["live", "drain", "inspect"] = "live"
    compact_every: int = 100

    @classmethod
    def one_off(cls, spark: SparkSession) -> Self:
        """Create options for a single ``drain`` run in a new shared scratch directory."""
        job_dir = new_scratch_dir(spark, "job")
        return cls(f"{job_dir}/output", f"{job_dir}/checkpoint", mode="drain")


class StreamingJob:
    """One or more streaming queries that share an output directory and a checkpoint directory."""

    def __init__(self, spark: SparkSession, name: str, options: StreamingJobOptions):
        self.spark = spark
        self.name = name
        self.options = options
        self.queries: list[StreamingQuery] = []
        self._checkpoint = HadoopDirectory(spark, f"{options.checkpoint}/{name}")
        self._stopped: set[str] = set()
        self._side_by_side = False
        self._read_result: Callable[[], DataFrame] | None = None
        self._identity = name if options.mode == "inspect" else self._pair_folders()

    def _pair_folders(self) -> str:
        """Return the job ID shared by the checkpoint and output, creating it on the first run.

        Mismatched directories are rejected: tables skip batch IDs they have already committed,
        so resuming from a different checkpoint would silently lose rows.
        """
        output_dir = HadoopDirectory(self.spark, self.options.output)
        checkpoint_job_id = self._checkpoint.read_text(_JOB_ID_FILE)
        output_job_id = output_dir.read_text(_JOB_ID_FILE)
        if output_job_id is None and set(self._checkpoint.names()) <= {_JOB_ID_FILE}:
            if checkpoint_job_id is None:
                checkpoint_job_id = f"{self.name}_{uuid.uuid4().hex}"
                self._checkpoint.write_text(_JOB_ID_FILE, checkpoint_job_id)
            output_dir.write_text(_JOB_ID_FILE, checkpoint_job_id)
        elif checkpoint_job_id is None or checkpoint_job_id != output_job_id:
            raise ValueError(
                f"checkpoint {self._checkpoint.path} and output {output_dir.path} "
                "do not belong to the same job"
            )
        return checkpoint_job_id

    def path_of(self, table_name: str) -> str:
        """Return the path of one of the job's output tables."""
        return f"{self.options.output}/{table_name}"

    def append_table(self, name: str, schema: StructType | str) -> AppendTable:
        """Return an output table that each batch appends to."""
        return AppendTable(self.spark, self.path_of(name), schema)

    def snapshot_table(self, name: str, schema: StructType | str) -> SnapshotTable:
        """Return an output table that each batch overwrites."""
        return SnapshotTable(self.spark, self.path_of(name), schema)

    def merge_table(
        self,
        name: str,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> MergeOnReadTable:
        """Return an output table that each batch upserts into."""
        return MergeOnReadTable(
            self.spark, self.path_of(name), schema, merge_fn, self.options.compact_every
        )

    def run_batches(
        self,
        step: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "update",
        on_error: Literal["raise", "log"] = "raise",
    ) -> None:
        """Start a checkpointed query that calls ``handler`` on each batch of ``stream_df``.

        A handler error fails the query, and the batch is retried on restart. With
        ``on_error="log"`` the batch is skipped instead, so use it only for best-effort output.
        """
        if self.options.mode == "inspect":
            return
        is_drain_mode = self.options.mode == "drain"
        trigger = (
            {"availableNow": True}
            if is_drain_mode
            else {"processingTime": self.options.interval}
        )
        query_name = f"{self._identity}_{step}"
        handler = _with_error_logging(handler) if on_error == "log" else handler
        writer = (
            stream_df.writeStream.queryName(query_name)
            .outputMode(output_mode)
            .trigger(**trigger)
            .option("checkpointLocation", self._checkpoint.path_of(step))
            .foreachBatch(self._guarded(query_name, handler))
        )
        with default_settings(self.spark, self._stream_defaults()):
            query = writer.start()
        self.queries.append(query)
        if is_drain_mode and not self._side_by_side:
            query.awaitTermination()

    @contextmanager
    def side_by_side(self) -> Iterator[None]:
        """Drain the queries started in this block concurrently instead of sequentially."""
        self._side_by_side = True
        try:
            yield
            if self.options.mode == "drain":
                for query in self.queries:
                    query.awaitTermination()
        except BaseException:
            self.stop()
            raise
        finally:
            self._side_by_side = False

    def _guarded(self, name: str, handler: BatchHandler) -> BatchHandler:
        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            try:
                with scratch_scope():
                    handler(batch, batch_id)
            except Exception:
                if name not in self._stopped:
                    raise
                # Spark matches an interrupted handler's error against a recursive regex, which
                # would overflow the stack on a long traceback.
                raise InterruptedError(
                    "stopped; a restart runs this batch again"
                ) from None

        return handle_batch

    def _stream_defaults(self) -> dict[str, str]:
        defaults = dict(_STATE_DEFAULTS)
        if is_local(self.spark):
            # State partitions are never coalesced, and the default 200 is too many for one machine.
            num_cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(num_cores)
            if self._checkpoint.is_on_local_disk():
                defaults.update(_LOCAL_DISK_DEFAULTS)
        return defaults

    def batches_done(self, step: str) -> int:
        """Return the number of batches that a step has committed."""
        commits = HadoopDirectory(
            self.spark, self._checkpoint.path_of(f"{step}/commits")
        ).names()
        return max((int(name) + 1 for name in commits if name.isdigit()), default=0)

    def batch_time(self, step: str, batch_id: int) -> datetime:
        """Return a running batch's timestamp from the offset log. It is stable across replays."""
        metadata_json = self._checkpoint.read_text(
            f"{step}/offsets/{batch_id}"
        ).splitlines()[1]
        return datetime.fromtimestamp(
            json.loads(metadata_json)["batchTimestampMs"] / 1000, UTC
        )

    def read_state(self, step: str, num_batches: int) -> DataFrame:
        """Read a step's state after ``num_batches`` (>= 1) as ``key`` and ``value`` structs."""
        checkpoint_path = self._checkpoint.path_of(step)
        return self.spark.read.load(
            checkpoint_path, format="statestore", batchId=num_batches - 1
        )

    def returning(self, read_result: Callable[[], DataFrame]) -> Self:
        """Register the function that reads the job's main table."""
        self._read_result = read_result
        return self

    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""
        return self._read_result()

    def catch_up(self) -> None:
        """Block until the job has processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self, stop_event: Event | None = None) -> None:
        """Block until a query terminates or ``stop_event`` is set, then stop the whole job.

        If a query failed, its exception is raised.
        """
        stop_event = stop_event or Event()
        while self.queries and all(query.isActive for query in self.queries):
            if stop_event.wait(timeout=0.5):
                break
        self.stop()
        for query in self.queries:
            if query.name not in self._stopped:
                query.awaitTermination()

    def stop(self, timeout: float = 60.0) -> None:
        """Stop all queries, waiting up to ``timeout`` seconds for in-flight batches to finish.

        Restarting the job with the same options resumes from the checkpoint.
        """
        deadline = time.monotonic() + timeout
        for query in self.queries:
            _wait_for_current_batch(query, deadline)
            if query.isActive:
                self._stopped.add(query.name)
            query.stop()


def _wait_for_current_batch(query: StreamingQuery, deadline: float) -> None:
    last_batch_ts = _get_last_batch_timestamp(query)
    while (
        query.isActive
        and _get_last_batch_timestamp(query) == last_batch_ts
        and time.monotonic() < deadline
    ):
        status = query.status
        if not (status["isTriggerActive"] and status["isDataAvailable"]):
            return
        time.sleep(_POLL_SECONDS)


def _get_last_batch_timestamp(query: StreamingQuery) -> str | None:
    """Return the timestamp of the query's last completed batch."""
    progress = query.lastProgress
    return progress and progress.timestamp


def _with_error_logging(handler: BatchHandler) -> BatchHandler:
    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with reused(batch):
            # Materialize the batch first so that state is updated even if the handler fails.
            batch.count()
            try:
                handler(batch, batch_id)
            except Exception:
                _log.exception("batch %d was not handled", batch_id)

    return handle_batch


@contextmanager
def reused(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse by multiple actions, and unpersist it on exit."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
