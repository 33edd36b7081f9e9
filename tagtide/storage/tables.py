"""Result tables for ``foreachBatch`` sinks and idempotent batch jobs.

``foreachBatch`` may replay a batch after a failure. Each write is a numbered directory of plain
Parquet that is atomically renamed into place, so readers never see a partial write and writing
the same number again is a no-op.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tagtide.sources.tables import max_batch_bytes, stream_files
from tagtide.storage.files import HadoopDirectory, AtomicParquetDirectory

_METADATA_FILE = "_notes.json"
_RUNS_FILE = "_runs.json"
_BATCHES_PER_PARTITION = 1000


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from a query plan."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in schema.toNullable()
    ]
    return spark.range(1).select(*null_columns).limit(0)


def read_parquet_dirs(
    spark: SparkSession, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    """Read zero or more Parquet directories into one DataFrame."""
    paths = list(paths)
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


class _NumberedTable:
    """Base table of partitions named ``<label>=<partition_id>`` that share one schema."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, label: str
    ):
        self.spark = spark
        self.folder = AtomicParquetDirectory(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._label = label

    def piece(self, partition_id: int) -> str:
        """Return a partition's path relative to the table directory."""
        return f"{self._label}={partition_id}"

    def numbers(self) -> list[int]:
        """Return the ids of the stored partitions in ascending order."""
        return sorted(map(int, self.folder.values_of(self._label)))

    def write(
        self, df: DataFrame, partition_id: int, sidecars: dict[str, str] | None = None
    ) -> None:
        """Write a partition and any sidecar text files, unless the partition already exists."""
        self.folder.publish(
            df.select(*self.schema.names), self.piece(partition_id), sidecars
        )

    def read_pieces(self, partition_ids: Iterable[int]) -> DataFrame:
        """Read the given partitions."""
        paths = (
            self.folder.path_of(self.piece(partition_id))
            for partition_id in partition_ids
        )
        return read_parquet_dirs(self.spark, self.schema, paths)

    def discard(self, partition_ids: Iterable[int]) -> None:
        """Delete the given partitions, skipping any that this process did not write."""
        for partition_id in partition_ids:
            self.folder.discard(self.piece(partition_id))


class AppendTable(_NumberedTable):
    """An append-only table with one partition per batch and 1,000 batches per ``period``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema, "batch")

    def piece(self, partition_id: int) -> str:
        return f"period={partition_id // _BATCHES_PER_PARTITION}/{super().piece(partition_id)}"

    def numbers(self) -> list[int]:
        periods = (
            HadoopDirectory(self.spark, path)
            for path in self.folder.matching("period=*")
        )
        return sorted(
            int(batch_id)
            for period in periods
            for batch_id in period.values_of("batch")
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it has already been written."""
        self.write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an id below ``before``."""
        self.folder.create()
        partitioned_schema = (
            StructType([*self.schema]).add("period", "long").add("batch", "long")
        )
        df = self.spark.read.schema(partitioned_schema).parquet(self.folder.path)
        if before is not None:
            df = df.filter(col("batch") < before)
        return df.drop("period", "batch")

    def stream(self, split_backlog: bool = True) -> DataFrame:
        """Stream existing and newly appended rows. Every trigger lists all partitions."""
        self.folder.create()
        return stream_files(
            self.spark, self.folder.path, self.schema, split_backlog=split_backlog
        )


class SnapshotTable(_NumberedTable):
    """A table of full snapshots. The last ``keep`` versions are retained for slow readers."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, keep: int = 10
    ):
        super().__init__(spark, path, schema, "version")
        self._keep = keep

    def version(self, before: int | None = None) -> int | None:
        """Return the latest version (below ``before``, if given), or None if there is none."""
        return max(
            (n for n in self.numbers() if before is None or n < before), default=None
        )

    def replace(
        self, df: DataFrame, version: int | None = None, notes: dict | None = None
    ) -> None:
        """Write ``df`` as ``version`` (by default the next), with ``notes`` as JSON metadata."""
        existing_versions = self.numbers()
        if version is None:
            version = max(existing_versions, default=-1) + 1
        self.write(df, version, {_METADATA_FILE: json.dumps(notes)} if notes else None)
        self.discard(sorted({*existing_versions, version})[: -self._keep])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot. Pass ``before=batch_id`` for the state before that batch."""
        version = self.version(before)
        return self.read_pieces([] if version is None else [version])

    def read_with_notes(self, before: int | None = None) -> tuple[DataFrame, dict]:
        """Like ``read``, but also return the metadata of the same version."""
        version = self.version(before)
        if version is None:
            return self.read_pieces([]), {}
        metadata_json = self.folder.read_text(f"{self.piece(version)}/{_METADATA_FILE}")
        return self.read_pieces([version]), json.loads(metadata_json or "{}")


class MergeOnReadTable:
    """A keyed table whose upsert cost scales with the batch size rather than the table size.

    Each batch is appended, and ``merge`` combines rows with the same key at read time. ``merge``
    must be associative and preserve the schema. Every ``compact_every`` batches, the new rows are
    compacted into a run. To limit write amplification, an older run is included only if the new
    data is at least half its size and the combined size fits within ``max_batch_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int,
    ):
        self._changes = _NumberedTable(spark, f"{path}/changes", schema, "batch")
        self._runs = _NumberedTable(
            spark, f"{path}/runs", self._changes.schema, "through"
        )
        self._merge = merge
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Rows with the same key in ``df`` must already be merged."""
        self._changes.write(df, batch_id)
        if (
            batch_id + 1
        ) % self._compact_every == 0 and batch_id not in self._runs.numbers():
            self._compact(batch_id)

    def read(self) -> DataFrame:
        """Read the current merged state of the table."""
        return self._merged(*self._current())

    def changes(self, batch_id: int) -> DataFrame:
        """Read the rows upserted by a recent batch."""
        return self._changes.read_pieces([batch_id])

    def _current(self) -> tuple[list[int], list[int]]:
        """Return the ids of the active runs in the latest manifest and of uncompacted batches."""
        latest_run_id = max(self._runs.numbers(), default=-1)
        manifest = self._runs.folder.read_text(
            f"{self._runs.piece(latest_run_id)}/{_RUNS_FILE}"
        )
        return json.loads(manifest or "[]"), [
            n for n in self._changes.numbers() if n > latest_run_id
        ]

    def _merged(self, run_ids: list[int], batch_ids: list[int]) -> DataFrame:
        df = self._runs.read_pieces(run_ids).unionByName(
            self._changes.read_pieces(batch_ids)
        )
        return (
            self._merge(df).select(*df.columns)
            if len(run_ids) + len(batch_ids) > 1
            else df
        )

    def _compact(self, batch_id: int) -> None:
        run_ids, batch_ids = self._current()
        # Delete files superseded by the last compaction, retained until now for in-flight readers.
        self._runs.discard({*self._runs.numbers()} - {*run_ids})
        self._changes.discard({*self._changes.numbers()} - {*batch_ids})
        total_bytes = sum(
            self._changes.folder.size_of(self._changes.piece(n)) for n in batch_ids
        )
        runs_to_rewrite = []
        while run_ids:
            run_bytes = self._runs.folder.size_of(self._runs.piece(run_ids[-1]))
            if (
                run_bytes > 2 * total_bytes
                or run_bytes + total_bytes > max_batch_bytes(self._runs.spark)
            ):
                break
            total_bytes += run_bytes
            runs_to_rewrite.append(run_ids.pop())
        manifest = {_RUNS_FILE: json.dumps([*run_ids, batch_id])}
        self._runs.write(self._merged(runs_to_rewrite, batch_ids), batch_id, manifest)
