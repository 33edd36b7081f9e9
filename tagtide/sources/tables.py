"""Batch and streaming readers for file-based tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagtide.sources import schemas

_BATCH_BYTES_PER_CORE = 256 << 20
# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "100000d"


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size per micro-batch, scaled to the cluster's parallelism."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    split_backlog: bool = True,
) -> DataFrame:
    """Stream files from ``path`` recursively, regardless of file age.

    A backlog is split into micro-batches sized to the cluster. Jobs that depend on arrival order
    should pass ``split_backlog=False``, because files that arrive together are unordered.
    """
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    if split_backlog:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes(spark))
    return reader.option("recursiveFileLookup", True).load(path)


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, ``<data_dir>/<name>.parquet``, which is a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``schemas.TABLE_SCHEMAS`` as a batch DataFrame."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``schemas.TABLE_SCHEMAS`` as a file stream."""
    return stream_files(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])
