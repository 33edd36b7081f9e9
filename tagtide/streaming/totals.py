"""Running totals for all hashtags, not just the top k."""

from collections.abc import Callable, Collection, Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    ifnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tagtide.operators.counting import count_hashtags, line_hashtags
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions

_VALUE_COUNTS_SCHEMA = (
    "key STRING, value BIGINT, times BIGINT, first_us BIGINT, last_us BIGINT"
)
_STATE_SCHEMA = "state BIGINT, first_us BIGINT, last_us BIGINT"
_OUTPUT_COLUMNS = pd.Index(["key", "state", "first_us", "last_us"])
_MAX_INT64 = 2**63 - 1


def start_running_counts(
    posts: DataFrame, options: StreamingJobOptions
) -> StreamingJob:
    """Maintain the ``totals`` table: each hashtag's count since the job first started."""
    job = StreamingJob(posts.sparkSession, "running_counts", options)
    counts = count_hashtags(posts)

    def get_max_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("hashtag").agg(F.max("hashtag_count").alias("hashtag_count"))

    totals_table = job.merge_table("totals", counts.schema, get_max_counts)
    job.run_batches("count", counts, totals_table.upsert)
    return job.returning(totals_table.read)


class BatchValues(Collection):
    """An unordered multiset of one key's values in a batch, stored as values and their counts."""

    def __init__(self, values: list[int], counts: list[int]):
        self._values = values
        self._times = counts

    def __iter__(self) -> Iterator[int]:
        return chain.from_iterable(map(repeat, self._values, self._times))

    def __len__(self) -> int:
        return sum(self._times)

    def __contains__(self, value: object) -> bool:
        return value in self._values

    def total(self) -> int:
        """Return ``sum(self)`` without iterating over duplicates."""
        return sum(value * count for value, count in zip(self._values, self._times))


# Takes a key's new values and its previous state, and returns the new state.
StateUpdateFunction = Callable[[BatchValues, int], int]


def add_up(new_values: BatchValues, prior: int) -> int:
    """Add the new values to the running total."""
    return prior + new_values.total()


def _preaggregate_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate rows by ``(key, value)`` before the shuffle.

    Spark does not allow an aggregation before an arbitrary stateful operator, and without this
    map-side combine every row of a hot key would be shuffled to a single task.
    """
    for batch in batches:
        value_counts = pa.table(batch).group_by(["key", "value"], use_threads=False)
        value_counts = value_counts.aggregate(
            [([], "count_all"), ("us", "min"), ("us", "max")]
        )
        value_counts = value_counts.select(
            ["key", "value", "count_all", "us_min", "us_max"]
        )
        value_counts = value_counts.rename_columns(
            ["key", "value", "times", "first_us", "last_us"]
        )
        yield from value_counts.to_batches()


def fold_by_key(
    values: DataFrame, initial_state: DataFrame, update: StateUpdateFunction
) -> DataFrame:
    """Fold a stream of ``(key, value, received_at)`` into one integer ``state`` per key.

    Each key starts at 0, or at its ``state`` in ``initial_state``, a stream that must deliver all
    its rows in the first batch. Each batch emits only the keys that received values, as
    ``(key, state, first_seen, last_seen)``.
    """

    def update_group(
        key: tuple, pdfs: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        rows = [packed.tolist() for pdf in pdfs for _, packed in pdf.to_numpy()]
        initial_value = sum(value for value, count, *_ in rows if not count)
        state, first_us, last_us = group_state.getOption or (
            initial_value,
            _MAX_INT64,
            -_MAX_INT64,
        )
        if value_rows := [row for row in rows if row[1]]:
            new_values, counts, first_timestamps, last_timestamps = map(
                list, zip(*value_rows)
            )
            # A null value arrives as NaN, which upcasts the rest of its array to float.
            state = update(BatchValues(new_values, list(map(int, counts))), state)
            first_us = int(min(first_us, *first_timestamps))
            last_us = int(max(last_us, *last_timestamps))
            output_row = np.array([(*key, state, first_us, last_us)], object)
            yield pd.DataFrame(output_row, columns=_OUTPUT_COLUMNS, dtype=object)
        group_state.update((state, first_us, last_us))

    events = values.select(
        "key", col("value").cast("bigint"), unix_micros("received_at").alias("us")
    )
    # Encode each initial state as a value with a count of zero.
    seeds = initial_state.select("key", zeroifnull("state"), lit(0), lit(0), lit(0))
    # Spark converts each column to pandas separately for every key, which costs far more than the
    # fold itself, so pack the numeric fields into a single array column.
    packed_col = array(
        "value",
        "times",
        ifnull("first_us", lit(_MAX_INT64)),
        ifnull("last_us", lit(-_MAX_INT64)),
    )
    return (
        events.mapInArrow(_preaggregate_values, _VALUE_COUNTS_SCHEMA)
        .union(seeds)
        .select("key", packed_col.alias("run"))
        .groupBy("key")
        .applyInPandasWithState(
            update_group,
            f"key STRING, {_STATE_SCHEMA}",
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            "key",
            "state",
            timestamp_micros("first_us").alias("first_seen"),
            timestamp_micros("last_us").alias("last_seen"),
        )
    )


def start_hashtag_fold(
    lines: DataFrame,
    options: StreamingJobOptions,
    saved_totals: DataFrame,
    update: StateUpdateFunction = add_up,
) -> StreamingJob:
    """Maintain the ``states`` table: per-hashtag state, initialized from an earlier run's totals.
    Each occurrence is passed to ``update`` as a value of 1.

    ``saved_totals`` is read once, when the job first starts, and is part of the state thereafter.
    """
    job = StreamingJob(lines.sparkSession, "hashtag_fold", options)
    values = line_hashtags(lines).select(
        col("hashtag").alias("key"), lit(1).alias("value"), "received_at"
    )
    seeds_table = job.append_table("seeds", "key STRING, state BIGINT")
    if options.mode != "inspect" and not seeds_table.numbers():
        seeds_table.append(
            saved_totals.select("hashtag", "hashtag_count").toDF("key", "state"), 0
        )
    state_updates = fold_by_key(
        values, seeds_table.stream(split_backlog=False), update
    ).toDF("hashtag", "hashtag_count", "first_seen", "last_seen")

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("bigint"))

    def get_latest_states(df: DataFrame) -> DataFrame:
        latest_state = max_by(struct(*df.columns), "batch_id").alias("state")
        return df.groupBy("hashtag").agg(latest_state).select("state.*")

    states_table = job.merge_table(
        "states", with_batch_id(state_updates, 0).schema, get_latest_states
    )
    job.run_batches(
        "fold",
        state_updates,
        lambda batch, batch_id: states_table.upsert(
            with_batch_id(batch, batch_id), batch_id
        ),
    )
    return job.returning(lambda: states_table.read().drop("batch_id"))
