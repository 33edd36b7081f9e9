"""Sharded counts of how often each byte follows each context. The table grows with the corpus.

An event is a 64-bit value: a 56-bit context hash followed by the next byte. Each event is counted
separately. The table has one row per shard (a range of context hashes), holding sorted, compressed
arrays. A bounded number of the most frequent events are broadcast; the rest are resolved by
sending lookup requests to their shard.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagtide.llm.batches import expand_ranges

COUNTS = "shard int, events binary, counts binary"
QUESTIONS = "shard int, events binary, chunk long"

# Each event's eight log odds are quantized to int8 with a step size of 1/12.
ODDS_SCALE = 12
_PSEUDO_COUNT = 0.4

_EVENTS_PER_MERGE = 1 << 20
_EVENTS_PER_HAND_IN = 1 << 21


class FrequentEventTable:
    """A direct-mapped hash table of log odds. Each slot stores its event to detect collisions."""

    def __init__(self, shards: list[tuple[bytes, bytes]], place_bits: int):
        self._place_bits = place_bits
        self._table = np.zeros((1 << place_bits, 2), np.uint64)
        # An empty slot must hold an event that hashes to another slot, to avoid false hits.
        self._table[0, 0] = 1
        for shard in shards:
            events, odds = map(_decompress_array, shard)
            self._table[_hash_slots(events, place_bits)] = np.column_stack(
                [events, odds]
            )

    def look_up(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds stored in each event's slot, and the indices of the misses."""
        entries = self._table.take(_hash_slots(events, self._place_bits), axis=0)
        return entries[:, 1], np.flatnonzero(entries[:, 0] != events)


def count_events(
    event_counts: Iterable[tuple[np.ndarray, np.ndarray | None]], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield one task's partial counts in the ``COUNTS`` schema, flushing when the buffer is full.

    Each input is an ``(events, counts)`` pair, where ``None`` means that each event counts once.
    """
    buffer, n_unmerged = [], 0
    for sorted_counts in _iter_sorted_counts(event_counts):
        buffer.append(sorted_counts)
        n_unmerged += len(buffer[-1][0])
        if n_unmerged >= _EVENTS_PER_MERGE:
            buffer, n_unmerged = [_merge_counts(buffer)], 0
            if len(buffer[0][0]) >= _EVENTS_PER_HAND_IN:
                yield _partition_by_shard(n_shards, *buffer.pop())
    if buffer:
        yield _partition_by_shard(n_shards, *_merge_counts(buffer))


def merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Aggregate the partial counts of all tasks into one ``COUNTS`` row per shard."""
    return partial_counts.groupBy("shard").applyInArrow(_aggregate_shard, COUNTS)


def select_frequent_events(
    counts: DataFrame, n_shards: int, place_bits: int
) -> list[tuple[bytes, bytes]]:
    """Collect the events and log odds for a ``FrequentEventTable``, at most one event per slot."""
    selector = partial(
        _select_frequent_in_shard,
        place_bits=place_bits,
        most=(1 << place_bits) // n_shards,
    )
    return [
        tuple(row)
        for row in counts.mapInArrow(selector, "events binary, odds binary").collect()
    ]


def build_lookup_requests(
    chunk: pa.Scalar, batches: Iterable[np.ndarray], n_shards: int
) -> pa.RecordBatch:
    """Build a chunk's requests in the ``QUESTIONS`` schema: one row per shard, in batch order.

    Events are deduplicated within each batch to avoid hot keys.
    """
    events = np.concatenate([_runs(_concat_and_sort([batch]))[0] for batch in batches])
    events = events.take(_assign_shards(events, n_shards).argsort(kind="stable"))
    requests = _partition_by_shard(n_shards, events)
    return requests.append_column("chunk", pa.repeat(chunk, len(requests)))


def answer(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Resolve lookup requests to ``(chunk, shard, odds)``, with the odds in request order.

    Rows are sorted so that each shard's counts are read immediately before its requests.
    """
    combined = counts.unionByName(requests, allowMissingColumns=True)
    sorted_by_shard = combined.repartition("shard").sortWithinPartitions(
        "shard", "chunk"
    )
    return sorted_by_shard.mapInArrow(
        _process_lookup_requests, "chunk long, shard int, odds binary"
    )


def read_lookup_responses(
    responses: pa.Table, n_shards: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that reads the log odds for each of a chunk's event batches.

    Batches must be passed in the same order as to ``build_lookup_requests``. Responses are matched
    by position, so the events do not need to be shuffled back with their odds.
    """
    odds_by_shard = list(map(_decompress_array, responses["odds"].to_pylist()))
    odds = np.concatenate([np.empty(0, np.uint64), *odds_by_shard])
    read_offsets = np.zeros(n_shards, np.int64)
    read_offsets[responses["shard"].to_numpy()] = np.cumsum(
        [0, *map(len, odds_by_shard)]
    )[:-1]

    def read_next_odds(batch: np.ndarray) -> np.ndarray:
        unique_events, inverse = np.unique(batch, return_inverse=True)
        shards, sizes = np.unique(
            _assign_shards(unique_events, n_shards), return_counts=True
        )
        _, response_indices = expand_ranges(read_offsets[shards], sizes)
        read_offsets[shards] += sizes
        return odds[response_indices][inverse]

    return read_next_odds


def _compute_log_odds(
    asked: np.ndarray, events: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute the log odds of each requested event's eight bits, conditioned on the preceding bits.

    Events with a common prefix are contiguous in sorted order, so each bit splits their range.
    """
    prefix_sums = np.insert(counts.cumsum(dtype=np.int64), 0, 0)
    low = prefix_sums.take(events.searchsorted(asked & ~np.uint64(0xFF)))
    high = prefix_sums.take(events.searchsorted(asked | np.uint64(0xFF), "right"))
    odds = np.empty((len(asked), 8), np.int8)
    for bit in range(8):
        bit_mask = np.uint64(0x80 >> bit)
        total_count = high - low
        with_bit_set = asked | bit_mask
        middle = prefix_sums.take(
            events.searchsorted(with_bit_set & ~(bit_mask - np.uint64(1)))
        )
        is_one = with_bit_set == asked
        low = low + (middle - low) * is_one
        high = middle + (high - middle) * is_one
        match_count = high - low
        ratio = (match_count + _PSEUDO_COUNT) / (
            total_count - match_count + _PSEUDO_COUNT
        )
        odds[:, bit] = np.clip(np.rint(np.log(ratio) * ODDS_SCALE), -127, 127)
    return odds.view(np.uint64).ravel()


def _hash_slots(events: np.ndarray, place_bits: int) -> np.ndarray:
    slots = events >> np.uint64(64 - place_bits)
    slots ^= events & np.uint64(0xFF)
    return slots.view(np.int64)


def _compress_array(values: np.ndarray) -> bytes:
    compressed = pa.compress(values.tobytes(), "zstd", asbytes=True)
    return values.nbytes.to_bytes(8, "little") + compressed


def _decompress_array(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(
        pa.decompress(packed[8:], size, "zstd", asbytes=True), np.uint64
    )


def _iter_sorted_counts(
    event_counts: Iterable[tuple[np.ndarray, np.ndarray | None]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted events and their counts.

    Unweighted events are buffered, because sorting them together is faster than merging.
    """
    unweighted, n_buffered = [], 0
    for events, counts in event_counts:
        if counts is None:
            unweighted.append(events)
            n_buffered += len(events)
        elif len(events):
            yield _merge_counts([(events, counts)], kind="quicksort")
        if n_buffered >= 3 * _EVENTS_PER_MERGE:
            n_buffered = 0
            yield _runs(_concat_and_sort(unweighted))
    if n_buffered:
        yield _runs(_concat_and_sort(unweighted))


def _concat_and_sort(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate and sort event arrays. Clears ``parts`` to free its memory."""
    events = np.concatenate(parts)
    parts.clear()
    events.sort()
    return events


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = _find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values)).astype(
        np.uint64
    )


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]], kind: str = "stable"
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(events, counts)`` pairs, summing per event. Clears ``parts`` to free its memory."""
    events, counts = map(np.concatenate, zip(*parts))
    parts.clear()
    order = events.argsort(kind=kind)
    events = events.take(order)
    counts = counts.take(order)
    del order
    run_ends = np.flatnonzero(np.append(events[1:] != events[:-1], True))
    events = events.take(run_ends)
    counts = counts.cumsum(out=counts).take(run_ends)
    counts[1:] = np.diff(counts)
    return events, counts


def _assign_shards(events: np.ndarray, n_shards: int) -> np.ndarray:
    return (events >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)


def _partition_by_shard(
    n_shards: int, events: np.ndarray, *counts: np.ndarray
) -> pa.RecordBatch:
    shards = _assign_shards(events, n_shards)
    starts = _find_run_starts(shards)
    spans = list(pairwise([*starts, len(events)]))
    columns = {
        name: pa.array(
            [_compress_array(values[start:end]) for start, end in spans], pa.binary()
        )
        for name, values in zip(("events", "counts"), (events, *counts))
    }
    return pa.record_batch({"shard": shards[starts].astype(np.int32), **columns})


def _deserialize_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for events, counts in zip(batch["events"], batch["counts"]):
            yield _decompress_array(events.as_py()), _decompress_array(counts.as_py())


def _aggregate_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged = []
    for batch in batches:
        merged = [_merge_counts([*merged, *_deserialize_counts([batch])])]
    columns = [
        pa.repeat(key[0], 1),
        *([_compress_array(values)] for values in merged[0]),
    ]
    yield pa.record_batch(columns, ["shard", "events", "counts"])


def _select_frequent_in_shard(
    batches: Iterator[pa.RecordBatch], place_bits: int, most: int
) -> Iterator[pa.RecordBatch]:
    for events, counts in _deserialize_counts(batches):
        ranked_events = events[counts.argsort()[::-1]]
        _, first_per_slot = np.unique(
            _hash_slots(ranked_events, place_bits), return_index=True
        )
        selected = np.sort(ranked_events[np.sort(first_per_slot)[:most]])
        odds = _compute_log_odds(selected, events, counts)
        yield pa.record_batch(
            {"events": [_compress_array(selected)], "odds": [_compress_array(odds)]}
        )


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard_cache = {}
    empty_counts = [np.empty(0, np.uint64)] * 2
    for batch in batches:
        for shard, group in groupby(batch.to_pylist(), itemgetter("shard")):
            rows = list(group)
            if rows[0]["chunk"] is None:
                stored = rows.pop(0)
                shard_cache = {
                    shard: (
                        _decompress_array(stored["events"]),
                        _decompress_array(stored["counts"]),
                    )
                }
            if not rows:
                continue
            requested = [_decompress_array(row["events"]) for row in rows]
            unique_events, inverse = np.unique(
                np.concatenate(requested), return_inverse=True
            )
            odds = _compute_log_odds(
                unique_events, *shard_cache.get(shard, empty_counts)
            )[inverse]
            odds_by_row = np.split(
                odds, np.cumsum([len(events) for events in requested])[:-1]
            )
            yield pa.record_batch(
                {
                    "chunk": [row["chunk"] for row in rows],
                    "shard": np.full(len(rows), shard, np.int32),
                    "odds": [_compress_array(row_odds) for row_odds in odds_by_row],
                }
            )
