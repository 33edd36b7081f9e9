"""Helpers for the NumPy and Arrow code that runs inside tasks."""

import gc
from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Settings that limit an executor's off-heap buffers. Vectored reads use a thread pool in which
# each thread retains a native buffer the size of the largest column chunk it has read.
SMALL_BUFFER_CONFIG = {
    _BATCH_BYTES_SETTING: str(1 << 20),
    "parquet.hadoop.vectored.io.enabled": "false",
}


def configure_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless a limit is already set.

    The JVM and the Python worker each hold several copies of a batch, which by default can be up
    to 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def get_small_buffer_config(spark: SparkSession) -> dict[str, str]:
    """Return the ``SMALL_BUFFER_CONFIG`` entries that are not already set in the session."""
    return {
        key: value
        for key, value in SMALL_BUFFER_CONFIG.items()
        if all(
            spark.conf.get(name, None) is None for name in (key, f"spark.hadoop.{key}")
        )
    }


def configure_small_buffers(spark: SparkSession) -> None:
    """Apply ``get_small_buffer_config`` to limit the combined buffer size of chained operators."""
    for key, value in get_small_buffer_config(spark).items():
        spark.conf.set(key, value)


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each up to ``target_bytes`` plus one text."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // target_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )


def collect_lists_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Group by ``keys`` and return the distinct keys, followed by one list array per column."""
    order = pc.sort_indices(keys).to_numpy().astype(np.intp)
    runs = pc.run_end_encode(pa.array(keys[order]))
    offsets = np.insert(runs.run_ends.to_numpy(), 0, 0)
    return [
        runs.values,
        *(pa.ListArray.from_arrays(offsets, values[order]) for values in columns),
    ]


def broadcast_with_worker_cache(
    spark: SparkSession, data: Any, build: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast plain ``data`` and return a getter that tasks call to obtain ``build(data)``.

    Python workers reuse broadcast values across tasks, so the built object is cached inside the
    broadcast value.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            # Objects the worker built for an earlier job are in reference cycles; free them first.
            gc.collect()
            pa.default_memory_pool().release_unused()
            cache["built"] = build(cache["data"])
            del cache["data"]
        return cache["built"]

    return get_or_build
