"""Build small test inputs from dictionaries. Columns omitted from a row are null."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.sources.schemas import TABLE_SCHEMAS
from tagtide.sources.tables import stream_files, table_path

START = datetime(2024, 3, 4, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return ``START`` plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_posts_df(
    spark: SparkSession, texts: Sequence[str | None], **overrides
) -> DataFrame:
    """Create a DataFrame of English posts with sequential IDs starting at 0."""
    defaults = {"ts": START, "received_at": START, "lang": "en", **overrides}
    posts = [
        {"id": post_id, "text": text, **defaults} for post_id, text in enumerate(texts)
    ]
    return make_df(spark, "posts", posts)


def make_messages_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    return make_df(spark, "feed_messages", make_message_rows(lines))


def make_message_rows(lines: Sequence[str], first_id: int = 1) -> list[dict]:
    return [
        {
            "msg_id": msg_id,
            "connection_id": 1,
            "received_at": at(seconds=msg_id),
            "raw_line": line,
        }
        for msg_id, line in enumerate(lines, first_id)
    ]


def write_tables(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every table as Parquet; those missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


class LandingDirectory:
    """A file stream source directory to which tests add one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, name: str):
        self._spark = spark
        self._name = name
        self.folder = folder / f"landing-{name}"
        self.folder.mkdir(parents=True)

    def add(self, rows: Sequence[dict]) -> None:
        temp_path = self.folder / "_writing"
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(make_arrow_table(self._name, rows), temp_path)
        temp_path.rename(self.folder / f"{file_index}.parquet")

    def stream(self) -> DataFrame:
        return stream_files(self._spark, str(self.folder), TABLE_SCHEMAS[self._name])
