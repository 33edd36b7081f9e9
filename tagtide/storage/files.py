"""File operations for the result tables, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. All entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path_class(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._path_class(self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def is_on_local_disk(self) -> bool:
        """Return whether the directory is on the local file system."""
        return self._fs.getUri().getScheme() == "file"

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._at(name))

    def names(self) -> list[str]:
        """List the entry names, or return an empty list if the directory does not exist."""
        if not self.exists(""):
            return []
        return [
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(""))
        ]

    def values_of(self, column: str) -> list[str]:
        """Return the partition values of ``<column>=<value>`` entries, sorted lexicographically."""
        parts = (name.partition("=") for name in self.names())
        return sorted(value for key, sep, value in parts if (key, sep) == (column, "="))

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths of the entries, at any depth, that match a glob pattern."""
        entries = self._fs.globStatus(self._at(pattern)) or []
        return [entry.getPath().toString() for entry in entries]

    def size_of(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._at(""))

    def rename(self, name: str, new_name: str) -> None:
        """Move an entry. Relies on atomic renames, as streaming checkpoints do."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._at(name), target):
            raise OSError(f"could not rename {self.path_of(name)} to {new_name}")

    def read_text(self, name: str) -> str | None:
        """Read a small UTF-8 file, or return None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file. Fails if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class AtomicParquetDirectory(HadoopDirectory):
    """A directory of Parquet datasets, each published atomically.

    Paths written by this process are tracked, and only those are ever deleted.
    """

    _written: ClassVar[set[str]] = set()

    def fresh_name(self, prefix: str) -> str:
        """Generate a unique entry name and register it as owned by this process."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._written.add(self.path_of(name))
        return name

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Write a new dataset without staging. Only safe when there are no concurrent readers."""
        df.write.partitionBy(*partition_by).parquet(self.path_of(name))
        self._written.add(self.path_of(name))

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a unique staging directory that Spark ignores, and return its name."""
        name = self.fresh_name("_staging/")
        try:
            self.write(df, name, partition_by)
        except Exception:
            self.discard(name)
            raise
        return name

    def publish(
        self, df: DataFrame, name: str, sidecars: Mapping[str, str] | None = None
    ) -> None:
        """Atomically write ``df`` and any sidecar text files to ``name``, unless it exists.

        ``df`` is always computed, so that a replayed micro-batch still updates its state.
        """
        staging_dir = self.stage(df)
        for file_name, text in (sidecars or {}).items():
            self.write_text(f"{staging_dir}/{file_name}", text)
        self.promote(staging_dir, name)
        self.discard(staging_dir)

    def promote(self, staging_dir: str, name: str) -> None:
        """Rename a staged dataset, or one of its partitions, to ``name`` unless that exists."""
        if not self.exists(name):
            self.rename(staging_dir, name)
            self._written.add(self.path_of(name))

    def discard(self, name: str) -> None:
        """Delete a dataset if this process wrote it."""
        if self.path_of(name) in self._written:
            self._fs.delete(self._at(name), True)
            self._written.remove(self.path_of(name))
