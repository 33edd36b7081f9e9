"""Hashtag count tables updated by daily incremental loads, one per UTC date of ``received_at``.

A partial day can be loaded. Reloading it adds only the delta, and is a no-op if nothing changed.
A reload in which any count has decreased is rejected, since its input must be incomplete.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tagtide.functions.clock import utc_date
from tagtide.operators.counting import count_hashtags, post_hashtags, sum_by
from tagtide.operators.filters import language_or_undetermined
from tagtide.storage.files import HadoopDirectory, AtomicParquetDirectory
from tagtide.storage.tables import SnapshotTable, read_parquet_dirs
from tagtide.storage.workspace import new_scratch_dir


def _load_day() -> Column:
    return utc_date("received_at").alias("load_day")


def _compute_load_delta(
    load_day: date, counts: DataFrame, previous_counts: DataFrame, keys: list[str]
) -> DataFrame:
    """Subtract ``previous_counts`` from ``counts``. Raise if any ``hashtag_count`` decreased."""
    value_columns = [name for name in counts.columns if name not in keys]
    negated_counts = previous_counts.select(
        *keys, *((-col(name)).alias(name) for name in value_columns)
    )
    delta = sum_by(counts.unionByName(negated_counts), keys).filter(
        col("hashtag_count") != 0
    )
    if not delta.filter(col("hashtag_count") < 0).isEmpty():
        raise ValueError(
            f"the load of {load_day} lacks posts that were loaded for it before"
        )
    return delta


def split_loads(counts: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each ``load_day`` and its rows, oldest first.

    The counts are staged by day so that a backfill scans the archive only once.
    """
    spark = counts.sparkSession
    scratch_dir = AtomicParquetDirectory(spark, new_scratch_dir(spark, "loads"))
    scratch_dir.write(
        counts.hint("rebalance", "load_day"), "counts", partition_by=["load_day"]
    )
    counts_dir = HadoopDirectory(spark, scratch_dir.path_of("counts"))
    reader = spark.read.schema(counts.drop("load_day").schema)
    for day in counts_dir.values_of("load_day"):
        yield date.fromisoformat(day), reader.parquet(
            counts_dir.path_of(f"load_day={day}")
        )


class HashtagTotals:
    """All-time totals per hashtag.

    Each load commits a new table version atomically with the list of applied loads. An
    interrupted load therefore leaves the previous totals intact and can be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "hashtag STRING, hashtag_count BIGINT, last_load DATE"
        self._table = SnapshotTable(spark, path, schema, keep=2)

    @staticmethod
    def count(posts: DataFrame) -> DataFrame:
        """Count hashtags per ``load_day``."""
        return count_hashtags(posts, per=[_load_day()])

    def start_from(self, saved_totals: DataFrame) -> None:
        """Seed the table with the totals of an earlier run, unless it already exists."""
        if self._table.version() is None:
            self._table.replace(
                saved_totals.withColumn("last_load", lit(None).cast("date"))
            )

    def applied_loads(self) -> list[date]:
        """Return the sorted dates of the loads included in the totals."""
        _, metadata = self._table.read_with_notes()
        return sorted(map(date.fromisoformat, metadata.get("loads", {})))

    def apply(self, load_day: date, counts: DataFrame) -> None:
        """Merge a load into the totals, adding only counts that have not been applied yet."""
        totals, metadata = self._table.read_with_notes()
        applied_loads = metadata.get("loads", {})
        table_dir = self._table.folder
        delta = counts = counts.select("hashtag", "hashtag_count")
        if previous_snapshot := applied_loads.get(load_day.isoformat()):
            previous_counts = read_parquet_dirs(
                counts.sparkSession,
                counts.schema,
                [table_dir.path_of(previous_snapshot)],
            )
            delta = _compute_load_delta(load_day, counts, previous_counts, ["hashtag"])
            if delta.isEmpty():
                return
        snapshot_name = table_dir.fresh_name(f"_loads/{load_day}-")
        table_dir.write(counts, snapshot_name)
        increments = delta.withColumn("last_load", lit(load_day))
        merged = (
            totals.union(increments)
            .groupBy("hashtag")
            .agg(
                F.sum("hashtag_count").alias("hashtag_count"),
                F.max("last_load").alias("last_load"),
            )
        )
        self._table.replace(
            merged,
            notes={"loads": applied_loads | {load_day.isoformat(): snapshot_name}},
        )
        if previous_snapshot:
            table_dir.discard(previous_snapshot)

    def read(self) -> DataFrame:
        """Return the current ``(hashtag, hashtag_count, last_load)`` rows."""
        return self._table.read()


class DailyHashtags:
    """Hashtag counts per posting day and language, partitioned by ``post_day``.

    The table is append-only: a load adds a ``post_day=<day>/load_day=<load>/part=<n>`` partition
    for each day with new posts, so late-arriving posts only require writing the delta.
    """

    _KEYS = ("post_day", "lang", "hashtag")
    _SCHEMA = (
        "lang STRING, hashtag STRING, hashtag_count BIGINT, late_count BIGINT, "
        "post_day DATE, load_day DATE, part INT"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = AtomicParquetDirectory(spark, path)

    @staticmethod
    def count(posts: DataFrame) -> DataFrame:
        """Count total and late hashtag occurrences per ``load_day``, ``post_day`` and language."""
        occurrences = post_hashtags(posts).select(
            _load_day(),
            utc_date(coalesce("ts", "received_at")).alias("post_day"),
            language_or_undetermined(),
            "hashtag",
        )
        return occurrences.groupBy(*occurrences.columns).agg(
            F.count("*").alias("hashtag_count"),
            count_if(col("load_day") > col("post_day")).alias("late_count"),
        )

    def apply(self, load_day: date, counts: DataFrame) -> None:
        """Append a load to the table, writing only counts that have not been applied yet."""
        delta = counts.drop("load_day")
        if existing_paths := self._folder.matching(
            f"post_day=*/load_day={load_day}/part=*"
        ):
            reader = self._spark.read.schema(self._SCHEMA).option(
                "basePath", self._folder.path
            )
            delta = _compute_load_delta(
                load_day, delta, reader.parquet(*existing_paths), list(self._KEYS)
            )
        staging_dir = self._folder.stage(
            delta.hint("rebalance", "post_day"), partition_by=["post_day"]
        )
        for day in HadoopDirectory(
            self._spark, self._folder.path_of(staging_dir)
        ).values_of("post_day"):
            partition_path = (
                f"post_day={day}/load_day={load_day}/part={len(existing_paths)}"
            )
            self._folder.promote(f"{staging_dir}/post_day={day}", partition_path)
        self._folder.discard(staging_dir)

    def read(self) -> DataFrame:
        """Return one row per day, language and hashtag. Filters on ``post_day`` prune partitions."""
        self._folder.create()
        deltas = self._spark.read.schema(self._SCHEMA).parquet(self._folder.path)
        return sum_by(deltas.drop("load_day", "part"), self._KEYS)
