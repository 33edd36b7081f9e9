"""Remove passages that already occur in an earlier document.

Every fixed-length window of words gets a Rabin-Karp hash. Spark shuffles the hashes into
bounded-size buckets, where the earliest document for each hash is identified. Duplicate hashes are
then joined back to the later documents, and their windows are merged into maximal intervals.

Hashes are shuffled as one list per document block and bucket, which costs about nine bytes per
window. Each block sends a hash to its bucket only once, so even a passage found in a third of the
corpus causes no skew. A second hash selects the bucket, so random collisions grow only linearly
with corpus size: about one window in 10^13.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, coalesce, col, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_type

from tagtide.llm.batches import collect_lists_by_key, slice_by_bytes
from tagtide.llm.corpus import with_row_key, utf8_bytes
from tagtide.llm.hashing import SECOND_BASE, RollingHash, hash_words
from tagtide.llm.joins import join_with_prefilter
from tagtide.operators.distribution import get_shuffle_partitions
from tagtide.storage.workspace import materialize

_BLOCK_BYTES = 2 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20

_PACKED = "bucket int, hashes array<long>, doc_ids array<long>"
_INTERVAL = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_CUT = pa.struct(
    [("text", pa.binary()), ("n_words", pa.int64()), ("removed", pa.list_(_INTERVAL))]
)


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Return ``(doc_id, text, n_words, n_removed, removed)`` per row, ignoring other input columns.

    Text is split on ASCII whitespace and words are compared verbatim. A word is removed if it is
    part of ``window`` consecutive words that also occur in the original text of a document with a
    smaller id. ``removed`` lists the maximal half-open ``(start, end)`` intervals as zero-based
    word offsets, and ``text`` is the remaining text with its spacing and line breaks preserved.

    Null text is treated as empty. Repeats within one text or between rows with the same id do not
    count as duplicates. Rows with a null id are neither deduplicated nor matched against.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    rows = with_row_key(docs).select("doc_id", utf8_bytes("text").alias("text"))
    repeated_windows = materialize(
        _find_repeated_windows(rows.where(col("doc_id").isNotNull()), window)
    )

    @arrow_udf(from_arrow_type(_CUT))
    def remove_repeats(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        hasher = RollingHash()
        for texts, repeated in batches:
            for block_slice in slice_by_bytes(texts, _BLOCK_BYTES):
                pairs = zip(texts[block_slice], repeated[block_slice])
                yield pa.array(
                    [
                        _remove_windows(t.as_py(), r.values, window, hasher)
                        for t, r in pairs
                    ],
                    _CUT,
                )

    with_repeats = join_with_prefilter(rows, repeated_windows, "doc_id", "left")
    n_removed = aggregate(
        "cut.removed",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return with_repeats.withColumn("cut", remove_repeats("text", "hashes")).select(
        "doc_id",
        coalesce("cut.text", "text").cast("string").alias("text"),
        "cut.n_words",
        n_removed.alias("n_removed"),
        "cut.removed",
    )


def _find_repeated_windows(rows: DataFrame, window: int) -> DataFrame:
    """Return ``(doc_id, hashes)`` for the windows that also occur in an earlier document."""
    text_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        2 * get_shuffle_partitions(rows), text_bytes // _TEXT_BYTES_PER_BUCKET
    )

    def find_later_occurrences(bucket: pa.Table) -> pa.Table:
        hashes, doc_ids = _unpack_bucket(bucket)
        if bucket["bucket"][0].as_py() >= 0:
            is_duplicate = doc_ids > _min_per_hash(hashes, doc_ids)
            hashes = hashes[is_duplicate]
            doc_ids = doc_ids[is_duplicate]
        return pa.table(
            _pack_buckets(_document_bucket(doc_ids, buckets), hashes, doc_ids)
        )

    def group_by_document(bucket: pa.Table) -> pa.Table:
        hashes, doc_ids = _unpack_bucket(bucket)
        return pa.table(collect_lists_by_key(doc_ids, hashes), ["doc_id", "hashes"])

    # Sorting also makes block boundaries, and so window routing, deterministic across task retries.
    return (
        rows.sortWithinPartitions("doc_id", "text")
        .mapInArrow(partial(_bucket_windows, window=window, buckets=buckets), _PACKED)
        .repartitionById(get_shuffle_partitions(rows), "bucket")
        .groupBy("bucket")
        .applyInArrow(find_later_occurrences, _PACKED)
        .groupBy("bucket")
        .applyInArrow(group_by_document, "doc_id long, hashes array<long>")
    )


def _bucket_windows(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Route the first occurrence of each window in a block to that window's bucket.

    Rows must be sorted by ascending id. Occurrences in later documents of the block are known
    duplicates and go directly to their document's bucket.
    """
    window_hasher = RollingHash()
    bucket_hasher = RollingHash(SECOND_BASE)
    for batch in batches:
        for block_slice in slice_by_bytes(batch["text"], _BLOCK_BYTES):
            block = batch[block_slice]
            word_hashes = [
                hash_words(text.split()) for text in block["text"].to_pylist()
            ]
            window_hashes = [
                window_hasher.windows(values, window) for values in word_hashes
            ]
            hashes = np.concatenate(window_hashes)
            doc_ids = np.repeat(
                block["doc_id"].to_numpy(), list(map(len, window_hashes))
            )
            bucket_hashes = (
                np.concatenate(
                    [bucket_hasher.windows(values, window) for values in word_hashes]
                )
                >> 16
            )
            positions = np.arange(len(hashes))
            first_positions = _min_per_hash(hashes, positions)
            is_duplicate = doc_ids > doc_ids[first_positions]
            bucket_ids = np.where(
                is_duplicate,
                _document_bucket(doc_ids, buckets),
                bucket_hashes % buckets,
            )
            should_emit = is_duplicate | (positions == first_positions)
            yield _pack_buckets(
                bucket_ids[should_emit], hashes[should_emit], doc_ids[should_emit]
            )


def _document_bucket(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    """Return the bucket id for each document's duplicates. Document bucket ids are negative."""
    return -1 - pd.util.hash_array(doc_ids).view(np.int64) % buckets


def _pack_buckets(
    buckets: np.ndarray, hashes: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    columns = collect_lists_by_key(buckets.astype(np.int32), hashes, doc_ids)
    return pa.record_batch(columns, ["bucket", "hashes", "doc_ids"])


def _unpack_bucket(bucket: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(bucket[name]).to_numpy() for name in ("hashes", "doc_ids")]


def _min_per_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value among elements with the same hash."""
    group_ids, unique_hashes = pd.factorize(hashes)
    min_values = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values[group_ids]


def _remove_windows(
    text: bytes, repeated: pa.Array | None, window: int, hasher: RollingHash
) -> tuple:
    """Remove the ``repeated`` windows from a text, including each word's trailing whitespace.

    Returns ``(text, n_words, removed)``. The text is ``None`` when there are no repeats to remove,
    which avoids serialising it back to the JVM.
    """
    words = text.split()
    if repeated is None or len(words) < window:
        return None, len(words), []
    is_repeated = np.isin(
        hasher.windows(hash_words(words), window), repeated.to_numpy()
    )
    is_covered = np.convolve(is_repeated, np.ones(window)) > 0
    interval_bounds = np.flatnonzero(np.diff(is_covered, prepend=False, append=False))
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    byte_offsets = [0, *word_starts[interval_bounds].tolist(), len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    return (
        remaining_text,
        len(words),
        list(map(tuple, interval_bounds.reshape(-1, 2).tolist())),
    )
