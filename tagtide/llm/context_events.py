"""Extract events from text: one (context hash, byte) pair per byte for each of four predictors.

Most contexts lie within a single word, so their events are computed once per distinct word. Only
the first few bytes of a word have contexts that extend into the previous word. Each word includes
its trailing space.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtide.llm.batches import expand_ranges, slice_by_bytes
from tagtide.llm.hashing import BASE, SECOND_BASE

ROW_BYTES = 64
PREDICTORS = _LAST_BYTE, _LAST_FOUR, _WORD, _WORD_PAIR = range(4)

# (predictor, byte positions, the predictor's events at those positions)
Events = tuple[int, np.ndarray | slice, np.ndarray]

# Number of leading bytes in a word whose context extends past the preceding space.
_CONTEXT_LOOKBACK = {_LAST_FOUR: 3, _WORD_PAIR: 2}
_BITS_BEFORE_WORD = np.array([64, 56, 48, 40, 32, 24, 16, 8, 0], np.uint64)
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()
_SPACE = ord(" ")
# Sized so that the working arrays for one chunk of words fit in the CPU cache.
_CHUNK_BYTES = 1 << 15


def normalize_text(text: bytes) -> bytes:
    """Lowercase A-Z, trim the text and collapse each run of whitespace to a single space."""
    codes = np.frombuffer(text.translate(_NORMALIZATION_TABLE).strip(), np.uint8)
    keep_mask = codes != _SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    return codes[keep_mask].tobytes()


class SegmentMatrix:
    """Text segments packed into rows of ``ROW_BYTES`` and tokenized into ``words``.

    Each segment starts with one row of preceding context and is padded to a whole number of rows.
    """

    def __init__(self, segments: list[bytes]):
        lengths = np.array([len(segment) - ROW_BYTES for segment in segments])
        self.row_counts = -(-lengths // ROW_BYTES)
        self.first_rows = np.cumsum(self.row_counts + 1) - self.row_counts
        data = b"".join(
            [
                bytes(8),
                *(segment + b" " * (-len(segment) % ROW_BYTES) for segment in segments),
            ]
        )
        row_lengths = np.full(len(data) // ROW_BYTES, ROW_BYTES, np.uint8)
        row_lengths[self.first_rows - 1] = 0
        row_lengths[self.first_rows + self.row_counts - 1] = (
            lengths - 1
        ) % ROW_BYTES + 1
        self.is_text = np.arange(ROW_BYTES, dtype=np.uint8) < row_lengths[:, None]
        text_starts = self.first_rows * ROW_BYTES
        self._edges = np.concatenate([text_starts, text_starts + lengths - 1])

        self._codes = np.frombuffer(data, np.uint8, offset=8)
        self._last_eight = _last_eight(data)
        is_boundary = np.frombuffer(data, np.uint8, offset=7) == _SPACE
        is_boundary[text_starts - ROW_BYTES] = is_boundary[-1] = True
        offsets = np.flatnonzero(is_boundary)
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self._codes),
        ]
        self.words = pa.Array.from_buffers(pa.binary(), len(self._starts), buffers)

    def spelled_out(self, word_offsets: np.ndarray) -> np.ndarray:
        """Map each byte to its position in a word list, given each word's offset in that list."""
        positions = (word_offsets - self._starts).repeat(self._lengths)
        positions += np.arange(len(positions))
        return positions

    def events_across_words(self) -> Iterator[Events]:
        """Yield the cross-word events, which ``extract_intra_word_events`` does not cover."""
        starts = self._starts
        lengths = self._lengths
        is_text = self.is_text.ravel()
        # The previous word best predicts the start of a word; after that, the last three bytes do.
        prev_word_hash = _word_prefix_context(
            self._last_eight[starts - 1], np.roll(lengths, 1) - 1
        )
        prev_word_hash = (prev_word_hash + np.uint64(1)) * np.uint64(SECOND_BASE)
        for prefix_len in range(_CONTEXT_LOOKBACK[_LAST_FOUR]):
            positions = starts + prefix_len
            word_indices = np.flatnonzero(
                (lengths > prefix_len) & is_text.take(positions, mode="clip")
            )
            positions = positions.take(word_indices)
            history = self._last_eight[positions]
            codes = self._codes.take(positions)
            yield _encode_events(_LAST_FOUR, positions, history >> np.uint64(32), codes)
            if prefix_len < _CONTEXT_LOOKBACK[_WORD_PAIR]:
                pair = _word_prefix_context(
                    history, np.int64(prefix_len)
                ) + prev_word_hash.take(word_indices)
                yield _encode_events(_WORD_PAIR, positions, pair, codes)

    def split_at_edges(self) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return the interior words, the words at segment edges, and a text mask for edge bytes."""
        is_text = self.is_text.ravel()
        edge_indices = np.unique(self._starts.searchsorted(self._edges, "right") - 1)
        is_interior = is_text.take(self._starts)
        is_interior[edge_indices] = False
        _, positions = expand_ranges(
            self._starts[edge_indices], self._lengths[edge_indices]
        )
        return (
            self.words.filter(is_interior),
            self.words.take(edge_indices),
            is_text[positions],
        )


def extract_intra_word_events(words: pa.Array) -> Iterator[Events]:
    """Yield the events that depend only on their own word. Positions index the concatenated words."""
    base_offset = 0
    for chunk_slice in slice_by_bytes(words, _CHUNK_BYTES):
        chunk = words[chunk_slice]
        offsets = np.frombuffer(
            chunk.buffers()[1], np.int32, len(chunk) + 1, 4 * chunk.offset
        )
        codes = np.frombuffer(chunk.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        starts = offsets[:-1] - np.int64(offsets[0])
        prefix_lens = np.arange(len(codes)) - starts.repeat(np.diff(offsets))
        padded = np.concatenate([np.zeros(8, np.uint8), codes])
        padded[starts + 7] = _SPACE
        history = _last_eight(padded).copy()
        all_positions = slice(base_offset, base_offset + len(codes))
        yield _encode_events(_LAST_BYTE, all_positions, history >> np.uint64(56), codes)
        yield _encode_events(
            _WORD, all_positions, _word_prefix_context(history, prefix_lens), codes
        )
        for predictor, n_bytes in ((_LAST_FOUR, 4), (_WORD_PAIR, 3)):
            positions = np.flatnonzero(prefix_lens >= _CONTEXT_LOOKBACK[predictor])
            contexts = history.take(positions) >> np.uint64(64 - 8 * n_bytes)
            yield _encode_events(
                predictor, base_offset + positions, contexts, codes.take(positions)
            )
        base_offset += len(codes)


def iter_event_counts(
    matrices: Iterable[SegmentMatrix],
) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Yield ``(events, counts)`` for all text in the matrices; ``None`` means a count of 1 each."""
    interior_words = []
    for matrix in matrices:
        words, edge_words, is_text = matrix.split_at_edges()
        interior_words.append(words)
        for _, positions, events in extract_intra_word_events(edge_words):
            yield events[is_text[positions]], None
        for _, _, events in matrix.events_across_words():
            yield events, None
    words, counts = (
        pa.chunked_array(interior_words, pa.binary()).value_counts().flatten()
    )
    interior_words.clear()
    counts = counts.to_numpy().astype(np.uint64)
    for _, _, events in extract_intra_word_events(words.filter(counts == 1)):
        yield events, None
    repeated_words = words.filter(counts > 1)
    counts = counts[counts > 1].repeat(pc.binary_length(repeated_words))
    for _, positions, events in extract_intra_word_events(repeated_words):
        yield events, counts[positions]


def _last_eight(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view of the preceding eight bytes as a uint64, for each byte after the first eight."""
    return np.ndarray(len(data) - 8, "<u8", data, strides=(1,))


def _word_prefix_context(history: np.ndarray, prefix_len: np.ndarray) -> np.ndarray:
    """Hash each word prefix from its length and up to its last eight bytes."""
    hashes = history >> _BITS_BEFORE_WORD.take(prefix_len, mode="clip")
    hashes *= np.uint64(BASE)
    hashes ^= hashes >> np.uint64(32)
    hashes += prefix_len.view(np.uint64)
    return hashes


def _encode_events(
    predictor: int,
    positions: np.ndarray | slice,
    contexts: np.ndarray,
    codes: np.ndarray,
) -> Events:
    """Encode ``contexts`` and their next bytes as events, modifying ``contexts`` in place."""
    contexts += np.uint64(predictor + 1)
    contexts *= np.uint64(pow(BASE, predictor + 1, 2**64))
    contexts.view(np.uint8)[::8] = codes
    return predictor, positions, contexts
