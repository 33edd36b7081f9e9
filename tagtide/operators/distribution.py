"""Helpers for broadcast joins, skewed joins and repartitioning small inputs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

BROADCAST_LIMIT_SETTING = "spark.tagtide.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 16 << 20
_MAX_PARTS_PER_SPLIT = 8
_MAX_LOOKUP_COPIES = 128


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's size limit, in bytes, for the broadcast side of a join."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it fits within the broadcast limit."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size of ``df`` allows it, else a sort-merge join.

    Spark's own size estimate is unreliable for a join side that was exploded from a small file.
    """
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def make_lookup_joiner(lookup: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a skew-tolerant function that joins a batch or streaming DataFrame to ``lookup``.

    A ``lookup`` within the broadcast limit is broadcast. A larger one is replicated per salt, and
    input rows are salted by partition ID, because AQE cannot split a skewed key in a stream.
    """
    if is_broadcastable(lookup):
        return lambda df: df.join(broadcast(lookup), key)
    n_salts = min(get_shuffle_partitions(lookup), _MAX_LOOKUP_COPIES)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), lit(n_salts - 1))))

    def join(df: DataFrame) -> DataFrame:
        salted = df.withColumn("_salt", spark_partition_id() % n_salts)
        return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")

    return join


def repartition_if_few_splits(
    df: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan with too few splits to use the cores, before expensive per-row work.

    A large input already has enough splits and is unchanged, so any shuffle is small. A stream
    has no splits to count, so pass a batch table of similar size as ``reference_df``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = (df if reference_df is None else reference_df).rdd.getNumPartitions()
    n_partitions = min(cores, n_splits * _MAX_PARTS_PER_SPLIT)
    return df.repartition(n_partitions) if 0 < 2 * n_splits <= cores else df


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``value`` once per row regardless of downstream use.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. For a JSON parse or a lexicon lookup that multiplies the work. A generator blocks
    this pushdown, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, explode_outer(array(value)))


def join_with_adaptive_skew(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on ``key`` so that AQE can always split the skewed partitions of ``df``.

    Spark skips skew join optimization if the join shares its shuffle with an aggregation by
    ``key`` just before or after it. A second join key gives the join a shuffle of its own.
    """
    left, right = (side.withColumn("_hash", xxhash64(key)) for side in (df, lookup))
    return left.join(right, ["_hash", key], how).drop("_hash")


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return keys with more rows than the average shuffle partition (fewer keys than partitions)."""
    counts = df.groupBy(key).count()
    is_hot = (
        col("count") * get_shuffle_partitions(df) > counts.agg(F.sum("count")).scalar()
    )
    return [value for value, _ in counts.filter(is_hot).collect()]


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys: list
) -> DataFrame:
    """Equi-join on ``key``, salting ``hot_keys`` to spread their rows across all partitions."""
    if not hot_keys:
        return df.join(lookup, key)
    n_salts = when(col(key).isin(hot_keys), get_shuffle_partitions(df)).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), n_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def join_group_summary(
    df: DataFrame,
    key: str,
    spread_by: list[str],
    summary: dict[str, tuple[Callable[[Column], Column], Column]],
    only_if: Column,
) -> DataFrame:
    """Add per-``key`` aggregates to each row without shuffling a whole group to one partition.

    ``summary`` maps new column names to ``(aggregate, value)``; the aggregate must be able to merge
    its own partial results, like ``F.sum`` or ``F.min``. The new columns are null unless they
    satisfy ``only_if``. Rows are salted by ``spread_by``, and aggregates are joined back only to
    the salts present in their group, so hot groups are split while small ones are not replicated.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(get_shuffle_partitions(df)))
    )
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *(aggregate(value).alias(name) for name, (aggregate, value) in summary.items())
    )
    final_aggs = partial_aggs.groupBy(key).agg(
        collect_list("_salt").alias("_salt"),
        *(aggregate(col(name)).alias(name) for name, (aggregate, _) in summary.items()),
    )
    replicated = final_aggs.filter(only_if).withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")
