"""A table range-partitioned by id, where an update rewrites only the affected partitions."""

import math
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    count,
    explode,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.types import StructType

from tagtide.storage.files import HadoopDirectory, AtomicParquetDirectory
from tagtide.storage.tables import SnapshotTable, read_parquet_dirs

_MIN_ID = -(2**63)


class RangePartitionedTable:
    """A copy-on-write Parquet table with one directory per ``id`` range.

    Each range holds about ``rows_per_range`` rows, and each table version is a manifest of
    directories. An update writes its data before the new manifest, so an interrupted update
    leaves the previous version readable.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, rows_per_range: int
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._rows = AtomicParquetDirectory(spark, f"{path}/rows")
        self._lists = SnapshotTable(
            spark, f"{path}/ranges", "low BIGINT, folder STRING", keep=2
        )
        self._rows_per_range = rows_per_range

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read(self._ranges().values())

    def update(
        self, updates_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``updates_df``, applying ``merge`` to its union with the affected ranges."""
        current_ranges = self._ranges()
        previous_ranges = self._ranges(before=self._lists.version() or 0)
        update_counts = _count_rows_per_range(updates_df, current_ranges)
        existing_df = self._read(
            folder for low, folder in current_ranges.items() if low in update_counts
        )
        combined_df = existing_df.unionByName(updates_df)
        split_points = self._cuts(
            combined_df,
            update_counts + _count_rows_per_range(existing_df, update_counts),
        )
        merged_df = merge(combined_df).withColumn(
            "low", _range_lower_bound([*current_ranges, *split_points])
        )
        rewritten = self._write(merged_df.hint("rebalance", "low"))
        unchanged = {
            low: folder
            for low, folder in current_ranges.items()
            if low not in update_counts
        }
        lower_bounds = pa.array([*unchanged, *rewritten], pa.int64())
        folders = [*unchanged.values(), *rewritten.values()]
        manifest = pa.table(
            {"low": lower_bounds, "folder": pa.array(folders, pa.string())}
        )
        self._lists.replace(self._spark.createDataFrame(manifest).coalesce(1))
        for folder in {*previous_ranges.values()} - {*current_ranges.values()}:
            self._rows.discard(folder)

    def _ranges(self, before: int | None = None) -> dict[int, str]:
        return dict(self._lists.read(before).collect())

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return read_parquet_dirs(
            self._spark, self._schema, map(self._rows.path_of, folders)
        )

    def _cuts(self, df: DataFrame, row_counts: Counter[int]) -> list[int]:
        """Return the ids at which to split ranges that exceed ``rows_per_range``."""
        max_count = max(row_counts.values(), default=0)
        if max_count <= self._rows_per_range:
            return []
        by_range = df.groupBy(_range_lower_bound(row_counts))
        num_splits = math.ceil(2 * max_count / self._rows_per_range)
        quantiles = percentile_approx(
            "id", [i / num_splits for i in range(1, num_splits)]
        )
        splits_df = by_range.agg(
            when(count("*") > self._rows_per_range, quantiles).alias("cuts")
        )
        return [
            split_point
            for (split_point,) in splits_df.select(explode("cuts")).collect()
        ]

    def _write(self, df: DataFrame) -> dict[int, str]:
        staging_dir = self._rows.stage(df, ["low"])
        range_dirs = {}
        for low in HadoopDirectory(
            self._spark, self._rows.path_of(staging_dir)
        ).values_of("low"):
            range_dirs[int(low)] = self._rows.fresh_name(f"from-{low}-")
            self._rows.promote(f"{staging_dir}/low={low}", range_dirs[int(low)])
        self._rows.discard(staging_dir)
        return range_dirs


def _count_rows_per_range(df: DataFrame, lower_bounds: Iterable[int]) -> Counter[int]:
    """Count the rows in each non-empty range, keyed by the range's lower bound."""
    return Counter(dict(df.groupBy(_range_lower_bound(lower_bounds)).count().collect()))


def _range_lower_bound(lower_bounds: Iterable[int]) -> Column:
    """Return the greatest lower bound at or below each row's id. Null ids sort first."""
    bounds = np.array(sorted({_MIN_ID, *lower_bounds}), np.int64)
    if len(bounds) == 1:
        return lit(_MIN_ID)

    @arrow_udf("bigint")
    def find_lower_bound(ids: pa.Array) -> pa.Array:
        indices = bounds.searchsorted(ids.fill_null(_MIN_ID).to_numpy(), side="right")
        return pa.array(bounds[indices - 1])

    return find_lower_bound("id")
