"""Reconstruct the output of the streaming count jobs from the archived line stream."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    collect_list,
    concat,
    count,
    flatten,
    posexplode,
    size,
    sort_array,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from tagtide.functions.clock import SECOND, floor_div, slot, floor_to_interval
from tagtide.operators.counting import (
    BOARD_SIZE,
    count_by,
    line_hashtags,
    top_k_per_group,
)
from tagtide.sources.feeds import HASHTAG_PORT, REPEATS_PORT, filter_by_port
from tagtide.storage.workspace import materialize

BATCH_INTERVAL = 2 * SECOND

_BLOCK_SIZE = 64


def count_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Return both jobs' all-time totals, keyed by the table names exposed to user SQL."""
    return {
        "hashtags": count_by(
            line_hashtags(filter_by_port(lines, HASHTAG_PORT)), "hashtag"
        ),
        "tweet": count_by(
            filter_by_port(lines, REPEATS_PORT).withColumnRenamed("line", "tweet"),
            "tweet",
        ),
    }


def count_updates(
    lines: DataFrame, batch_interval_us: int = BATCH_INTERVAL
) -> DataFrame:
    """Return the occurrences ``added`` and the running total for each hashtag in each batch.

    The window sees one row per hashtag and batch, so it scales with time rather than traffic.
    """
    batch_start = floor_to_interval("received_at", batch_interval_us).alias(
        "batch_start"
    )
    batch_counts = (
        line_hashtags(lines)
        .groupBy(batch_start, "hashtag")
        .agg(count("*").alias("added"))
    )
    running_window = Window.partitionBy("hashtag").orderBy("batch_start")
    return batch_counts.withColumn("hashtag_count", F.sum("added").over(running_window))


def board_history(
    lines: DataFrame, batch_interval_us: int = BATCH_INTERVAL, k: int = BOARD_SIZE
) -> DataFrame:
    """Return the all-time top ``k`` hashtags as of each non-empty batch.

    Totals never decrease, so each leaderboard is the top k of the previous leaderboard and the
    batch's highest updated totals. Merging top-k lists is associative, so all batches can be
    computed in parallel with a prefix scan rather than sequentially.
    """
    top_updates = top_k_per_group(
        count_updates(lines, batch_interval_us),
        ["batch_start"],
        "hashtag",
        "hashtag_count",
        k,
    )
    entry = struct((-col("hashtag_count")).alias("negated"), "hashtag").alias("entry")
    active_batches = lines.select(
        slot("received_at", batch_interval_us).alias("batch")
    ).distinct()
    batches = materialize(
        top_updates.select(slot("batch_start", batch_interval_us).alias("batch"), entry)
        .unionByName(active_batches, allowMissingColumns=True)
        .groupBy("batch")
        .agg(collect_list("entry").alias("entries"))
    )
    first_batch, last_batch = batches.agg(
        zeroifnull(F.min("batch")), zeroifnull(F.max("batch"))
    ).first()
    indexed = batches.select((col("batch") - first_batch).alias("index"), "entries")
    leaderboards = _with_prefix_top_k(indexed, last_batch - first_batch + 1, k).select(
        timestamp_micros((col("index") + first_batch) * batch_interval_us).alias(
            "batch_start"
        ),
        posexplode(_top_k_entries(concat("earlier", "entries"), k)).alias(
            "position", "entry"
        ),
    )
    return leaderboards.select(
        "batch_start",
        (col("position") + 1).alias("place"),
        "entry.hashtag",
        (-col("entry.negated")).alias("hashtag_count"),
    )


def _top_k_entries(entries: Column, k: int) -> Column:
    """Return the top ``k`` of the ``(negated, hashtag)`` entries, deduplicated by hashtag."""

    def append_entry(acc: Column, entry: Column) -> Column:
        should_skip = (size(acc) >= k) | array_contains(acc.hashtag, entry.hashtag)
        return when(should_skip, acc).otherwise(concat(acc, array(entry)))

    empty = array().cast("array<struct<negated: bigint, hashtag: string>>")
    return aggregate(sort_array(entries), empty, append_entry)


def _with_prefix_top_k(df: DataFrame, num_indexes: int, k: int) -> DataFrame:
    """Add ``earlier``, the top ``k`` entries over all lower indexes, to ``(index, entries)`` rows.

    Indexes must be below ``num_indexes``. A window scans each block of indexes, and the
    per-block top-k lists are scanned recursively.
    """
    with_block = df.withColumn("block", floor_div(col("index"), _BLOCK_SIZE))
    prefix_window = (
        Window.partitionBy("block")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = with_block.withColumn(
        "earlier", flatten(collect_list("entries").over(prefix_window))
    )
    if num_indexes > _BLOCK_SIZE:
        block_top_k = with_block.groupBy(col("block").alias("index")).agg(
            _top_k_entries(flatten(collect_list("entries")), k).alias("entries")
        )
        block_prefixes = _with_prefix_top_k(
            block_top_k, -(-num_indexes // _BLOCK_SIZE), k
        ).select(col("index").alias("block"), col("earlier").alias("carried"))
        scanned = scanned.join(block_prefixes, "block").withColumn(
            "earlier", concat("carried", "earlier")
        )
    return scanned.select(
        "index", "entries", _top_k_entries(col("earlier"), k).alias("earlier")
    )
