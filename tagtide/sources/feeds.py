"""Readers for the two live inputs: the raw JSON Lines feed and the relay's plain text lines."""

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from tagtide.sources import schemas
from tagtide.sources.tables import stream_files

# Relay ports for the hashtag job and the repeated-text job.
HASHTAG_PORT = 9009
REPEATS_PORT = 9008

FILE_FORMATS = ("parquet", "json", "text")

_LINE_COLUMNS = {"feed_messages": "raw_line", "relay_lines": "line"}
_ID_COLUMNS = {"feed_messages": "msg_id", "relay_lines": "line_id"}


def read_landing_files(
    spark: SparkSession,
    path: str,
    table: str,
    streaming: bool = True,
    file_format: str = "parquet",
    split_backlog: bool = True,
) -> DataFrame:
    """Read landing files for one of the tables in ``schemas.TABLE_SCHEMAS``.

    Parquet and JSON files contain the table's columns. ``feed_messages`` and ``relay_lines`` also
    support plain text, in which case ``received_at`` is the file modification time and the id is
    derived from the file path and the line's position.
    """
    is_text = file_format == "text"
    if file_format not in FILE_FORMATS or (is_text and table not in _LINE_COLUMNS):
        raise ValueError(f"{table} cannot be read from {file_format} files")
    schema = (
        f"{_LINE_COLUMNS[table]} STRING" if is_text else schemas.TABLE_SCHEMAS[table]
    )
    if streaming:
        df = stream_files(spark, path, schema, file_format, split_backlog)
    else:
        df = spark.read.load(path, file_format, schema, recursiveFileLookup=True)
    if not is_text:
        return df
    timestamped_df = df.withColumn(
        "received_at", col("_metadata.file_modification_time")
    )
    keyed_df = _with_line_ids(timestamped_df).withColumnRenamed(
        "id", _ID_COLUMNS[table]
    )
    return keyed_df.to(StructType.fromDDL(schemas.TABLE_SCHEMAS[table]))


def _with_line_ids(lines: DataFrame) -> DataFrame:
    """Add an ``id`` that increases within each text file and is stable across batch replays.

    The id is the sum of the file path hash, the split's byte offset and the line's index within
    the split. A split has no more lines than bytes, so a file's splits get disjoint id ranges.
    """

    def assign_line_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines_per_split = Counter()
        for batch in batches:
            split_ids = batch["id"]
            yield batch.assign(
                id=split_ids
                + split_ids.map(lines_per_split)
                + batch.groupby("id").cumcount()
            )
            lines_per_split.update(split_ids.value_counts().to_dict())

    file_base_id = shiftrightunsigned(xxhash64("_metadata.file_path"), 2)
    with_split_ids = lines.withColumn(
        "id", file_base_id + col("_metadata.file_block_start")
    )
    return with_split_ids.mapInPandas(assign_line_ids, with_split_ids.schema)


def read_messages(
    spark: SparkSession, path: str, streaming: bool = True, file_format: str = "parquet"
) -> DataFrame:
    """Read feed landing files as ``(msg_id, connection_id, received_at, raw_line)``."""
    return read_landing_files(spark, path, "feed_messages", streaming, file_format)


def read_lines(
    spark: SparkSession, path: str, streaming: bool = True, file_format: str = "parquet"
) -> DataFrame:
    """Read relay landing files as ``(line_id, port, received_at, line)``."""
    return read_landing_files(spark, path, "relay_lines", streaming, file_format)


def filter_by_port(lines: DataFrame, port: int) -> DataFrame:
    """Return the relay lines received on ``port``."""
    return lines.where(col("port") == port)
