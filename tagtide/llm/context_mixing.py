"""A bit-level language model based on online logistic context mixing.

It follows Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005),
using the logistic mixing of its successors:

1. Four predictors look up how often each bit was 0 or 1 in a context: the last byte, the last
   four bytes, the current word prefix, and the start of a word combined with the previous word.
   Spark aggregates these counts over the whole training corpus, separately for every context.
2. A mixer computes a weighted sum of the predictors' log odds, using one of eight weight sets
   selected by the bit's position in its byte.
3. An adaptive map calibrates the mixed odds from the recent accuracy at that confidence level.

The weights and the map are updated online every 64 bytes and reset every 8 KB. Each bit is scored
before it is used for an update, so the result is a true code length. It depends only on the text,
not on which other texts are in the same task.

Input is normalized by lowercasing A-Z, collapsing whitespace and appending a trailing newline.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from tagtide.llm import context_counts
from tagtide.llm.batches import broadcast_with_worker_cache
from tagtide.llm.context_counts import (
    ODDS_SCALE,
    FrequentEventTable,
    build_lookup_requests,
    count_events,
    read_lookup_responses,
)
from tagtide.llm.context_events import (
    PREDICTORS,
    ROW_BYTES,
    SegmentMatrix,
    extract_intra_word_events,
    normalize_text,
    iter_event_counts,
)
from tagtide.llm.corpus import with_row_key, utf8_bytes
from tagtide.session import default_settings
from tagtide.storage.workspace import materialize

# Initial predictor weights: last byte, last four bytes, word prefix, word pair.
_FIRST_WEIGHTS = np.array([0.15, 0.3, 0.4, 0.15], np.float32)
_WEIGHT_RATE, _GAIN_RATE = 0.007, 0.001
_CONFIDENCE_LEVELS = 8
_SUREST = np.float32(16)

_STEP = ROW_BYTES
_SEGMENT_BYTES = 8 << 10
# Repeated words are processed once per block. Counting can fit several blocks in memory at once.
_BLOCK_BYTES, _BLOCKS_PER_TALLY = 9 << 19, 3
_SEGMENTS_PER_SHEET = 64

_SLOT_BITS = range(12, 25)
# Target bytes of text per count shard and per scoring chunk.
_SHARD_BYTES, _CHUNK_BYTES = 8 << 20, 4 << 20
_LEAST_SHARDS = 256
_CHUNKS_PER_TASK = 4
# Maximum number of scoring passes. Each pass frees its shuffle files before the next one starts.
_MOST_WAVES = 2
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCORES = (
    "key struct<id: long not null, tag: long not null>, doc_id long, "
    "n_bytes long, bits double, bits_per_byte double, log10_probability double"
)


class MixingModel:
    """A trained model holding the predictors' counts. Create one with ``train_mixing_model``."""

    def __init__(self, counts: DataFrame, n_shards: int, place_bits: int):
        self._counts, self._n_shards = counts, n_shards
        self._common = broadcast_with_worker_cache(
            counts.sparkSession,
            context_counts.select_frequent_events(counts, n_shards, place_bits),
            partial(FrequentEventTable, place_bits=place_bits),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(key, doc_id, n_bytes, bits, bits_per_byte, log10_probability)`` per document.

        The result is materialized. ``key`` comes from ``with_row_key``, and duplicate rows are
        scored once. A score depends only on the text. Null or blank text is scored as just the
        trailing newline.
        """
        get_frequent_table = self._common
        n_shards = self._n_shards

        def request_rare_events(chunk: pa.Table) -> pa.Table:
            _, blocks = _build_blocks_in_key_order(chunk)
            event_batches = (
                batch for block in blocks for batch in block.needed_events()
            )
            rare_batches = (
                batch[get_frequent_table().look_up(batch)[1]] for batch in event_batches
            )
            return pa.table(
                build_lookup_requests(chunk["chunk"][0], rare_batches, n_shards)
            )

        def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            read_next_odds = read_lookup_responses(responses, n_shards)

            def get_log_odds(events: np.ndarray) -> np.ndarray:
                odds, missing = get_frequent_table().look_up(events)
                odds[missing] = read_next_odds(events[missing])
                return odds

            n_bytes = np.zeros(len(chunk), np.int64)
            bits = np.zeros(len(chunk))
            row_indices, blocks = _build_blocks_in_key_order(chunk)
            for block in blocks:
                np.add.at(n_bytes, row_indices[block.owners], block.lengths)
                np.add.at(
                    bits, row_indices[block.owners], _score_block(block, get_log_odds)
                )
            metrics = [n_bytes, bits, bits / n_bytes, -bits * math.log10(2)]
            return pa.table(
                [chunk["key"], chunk["doc_id"], *metrics],
                [
                    "key",
                    "doc_id",
                    "n_bytes",
                    "bits",
                    "bits_per_byte",
                    "log10_probability",
                ],
            )

        def score_pass(pass_df: DataFrame) -> DataFrame:
            chunks = pass_df.groupBy("chunk")
            requests = chunks.applyInArrow(
                request_rare_events, context_counts.QUESTIONS
            )
            responses = context_counts.answer(requests, self._counts).groupBy("chunk")
            return _materialize_and_free_shuffle(
                chunks.cogroup(responses).applyInArrow(score_chunk, _SCORES)
            )

        return reduce(DataFrame.union, map(score_pass, _split_into_passes(docs)))


def train_mixing_model(docs: DataFrame, slot_bits: int = 20) -> MixingModel:
    """Train a model by counting each byte of ``text`` in its contexts. Rows are not deduplicated.

    The counts are materialized for the lifetime of the enclosing ``scratch_scope``. The most
    frequent events are also broadcast, in ``2 ** slot_bits`` slots of 64 bytes; this size affects
    performance but not the scores. A model trained on empty input scores eight bits per byte.
    """
    if slot_bits not in _SLOT_BITS:
        raise ValueError(f"slot_bits must be from {_SLOT_BITS[0]} to {_SLOT_BITS[-1]}")
    n_shards = max(_LEAST_SHARDS, _total_text_bytes(docs) // _SHARD_BYTES)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_texts = (text for batch in batches for text in batch["text"])
        blocks = _split_into_blocks(partition_texts, _BLOCKS_PER_TALLY * _BLOCK_BYTES)
        event_counts = (
            pair for block in blocks for pair in iter_event_counts(block.sheets())
        )
        return count_events(event_counts, n_shards)

    texts = docs.select(utf8_bytes("text").alias("text"))
    counts = context_counts.merge_partial_counts(
        texts.mapInArrow(count_partition, context_counts.COUNTS)
    )
    # Every 64 bytes hold four hash table entries (an event and its log odds), hence two more bits.
    return MixingModel(_materialize_and_free_shuffle(counts), n_shards, slot_bits + 2)


def _materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and free its shuffle files without waiting for garbage collection."""
    with default_settings(df.sparkSession, _FREE_SHUFFLE_FILES):
        return materialize(df)


def _total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, including one leading context row per text."""
    return docs.agg(F.sum(length(utf8_bytes("text")) + _STEP)).first()[0] or 0


def _split_into_passes(docs: DataFrame) -> Iterator[DataFrame]:
    """Yield deduplicated ``(chunk, key, doc_id, text)`` rows for each pass, split by key hash."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    total_tasks = max(
        n_cores, -(-_total_text_bytes(docs) // (_CHUNK_BYTES * _CHUNKS_PER_TASK))
    )
    n_passes = min(_MOST_WAVES, total_tasks // n_cores)
    tasks_per_pass = -(-total_tasks // n_passes)
    chunk = pmod(
        xxhash64("key"), lit(n_passes * tasks_per_pass * _CHUNKS_PER_TASK)
    ).alias("chunk")
    keyed_docs = with_row_key(docs).select(
        chunk, "key", "doc_id", utf8_bytes("text").alias("text")
    )
    for pass_index in range(n_passes):
        pass_df = keyed_docs.filter(col("chunk") % n_passes == pass_index)
        yield pass_df.repartition(tasks_per_pass, "chunk").dropDuplicates(
            ["chunk", "key"]
        )


class _Block:
    """Text segments sorted longest first, each prefixed with ``_STEP`` bytes of preceding context."""

    def __init__(self, segments: list[tuple[int, bytes]]):
        segments.sort(key=lambda segment: -len(segment[1]))
        self.owners = np.array([text_index for text_index, _ in segments])
        self.lengths = np.array([len(data) - _STEP for _, data in segments])
        self._segments = [data for _, data in segments]

    def sheets(self) -> Iterator[SegmentMatrix]:
        for start in range(0, len(self._segments), _SEGMENTS_PER_SHEET):
            yield SegmentMatrix(self._segments[start : start + _SEGMENTS_PER_SHEET])

    def needed_events(self) -> Iterator[np.ndarray]:
        """Yield the events that ``_score_block`` looks up, in the same batches and order."""
        unique_words = pa.chunked_array(
            [matrix.words for matrix in self.sheets()]
        ).unique()
        yield from (events for _, _, events in extract_intra_word_events(unique_words))
        for matrix in self.sheets():
            yield from (events for _, _, events in matrix.events_across_words())


def _build_blocks_in_key_order(chunk: pa.Table) -> tuple[np.ndarray, Iterator[_Block]]:
    """Return a chunk's row indices sorted by key, and the blocks of its texts in that order.

    The request and scoring stages must see identical blocks regardless of Spark's row order.
    """
    ids, text_hashes = chunk["key"].flatten()
    row_indices = np.lexsort([text_hashes.to_numpy(), ids.to_numpy()])
    return row_indices, _split_into_blocks(
        (chunk["text"][i] for i in row_indices), _BLOCK_BYTES
    )


def _split_into_blocks(
    texts: Iterable[pa.Scalar], block_bytes: int
) -> Iterator[_Block]:
    """Split texts of any length into blocks of bounded size."""
    segments, size = [], 0
    for text_index, text in enumerate(texts):
        padded = b" " * _STEP + normalize_text(text.as_py()) + b"\n"
        for start in range(_STEP, len(padded), _SEGMENT_BYTES):
            segments.append(
                (text_index, padded[start - _STEP : start + _SEGMENT_BYTES])
            )
            size += len(segments[-1][1])
            if size >= block_bytes:
                yield _Block(segments)
                segments, size = [], 0
    if segments:
        yield _Block(segments)


def _score_block(
    block: _Block, get_log_odds: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return each segment's code length in bits, looking up intra-word events once per block."""
    matrices = list(block.sheets())
    encoded_words = (
        pa.chunked_array([matrix.words for matrix in matrices])
        .dictionary_encode()
        .chunks
    )
    unique_words = encoded_words[-1].dictionary
    lengths = pc.binary_length(unique_words).to_numpy()
    word_offsets = lengths.cumsum() - lengths
    intra_word_odds = np.zeros((lengths.sum(), len(PREDICTORS)), np.uint64)
    for predictor, positions, events in extract_intra_word_events(unique_words):
        intra_word_odds[:, predictor][positions] = get_log_odds(events)
    bits = []
    for matrix, words in zip(matrices, encoded_words, strict=True):
        predictions = intra_word_odds.take(
            matrix.spelled_out(word_offsets.take(words.indices)), axis=0
        )
        for predictor, positions, events in matrix.events_across_words():
            predictions[:, predictor][positions] = get_log_odds(events)
        bits.append(_compute_code_lengths(matrix, predictions))
    return np.concatenate(bits)


def _compute_code_lengths(matrix: SegmentMatrix, predictions: np.ndarray) -> np.ndarray:
    """Return each segment's code length in bits, processing all segments in lockstep, row by row.

    Log odds refer to the observed bit, so a positive mixed value is a correct prediction.
    """
    n_segments = len(matrix.first_rows)
    predictions = predictions.view(np.int8).reshape(-1, _STEP, len(PREDICTORS), 8)
    weights = np.tile(_FIRST_WEIGHTS / ODDS_SCALE, (n_segments, 8, 1, 1))
    # Gains are stored negated, which converts log odds for a bit into log odds against it.
    gains = np.full(n_segments * _CONFIDENCE_LEVELS, -1, np.float32)
    # Expanded to one value per bit, because NumPy is slower when it has to broadcast operands.
    gain_offsets = np.arange(0, len(gains), _CONFIDENCE_LEVELS).repeat(8 * _STEP)
    max_levels = np.full(len(gain_offsets), _CONFIDENCE_LEVELS - 1, np.float32)
    losses = np.zeros(matrix.is_text.shape, np.float32)
    for step in range(matrix.row_counts[0]):
        n_active = np.count_nonzero(matrix.row_counts > step)
        rows = matrix.first_rows[:n_active] + step
        inputs = (
            predictions.take(rows, axis=0).swapaxes(1, 3).astype(np.float32, order="C")
        )
        mixed = (weights[:n_active] @ inputs).ravel()
        scratch = np.abs(mixed)
        levels = np.minimum(scratch, max_levels[: len(mixed)], out=scratch).astype(
            np.intp
        )
        levels += gain_offsets[: len(mixed)]
        calibrated = gains.take(levels, mode="wrap")
        calibrated *= mixed
        odds_against = np.exp(
            calibrated.clip(-_SUREST, _SUREST, out=calibrated), out=calibrated
        )
        inverse_prob = np.add(odds_against, 1, out=scratch)
        errors = np.divide(odds_against, inverse_prob, out=odds_against)
        losses[rows] = (
            np.log(inverse_prob, out=inverse_prob)
            .reshape(n_active, 8, _STEP)
            .sum(axis=1)
        )
        gradients = errors.reshape(n_active, 8, 1, _STEP) @ inputs.swapaxes(2, 3)
        weights[:n_active] += _WEIGHT_RATE / ODDS_SCALE**2 * gradients
        errors *= -_GAIN_RATE
        errors *= mixed
        np.add.at(gains, levels, errors)
    row_losses = (losses * matrix.is_text).sum(axis=1)
    return np.add.reduceat(row_losses, matrix.first_rows, dtype=np.float64) / math.log(
        2
    )
