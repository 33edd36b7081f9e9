"""Test context events, deduplicated across repeated words, against a byte-by-byte reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tagtide.llm import context_counts, context_mixing
from tagtide.llm.context_events import (
    ROW_BYTES,
    SegmentMatrix,
    normalize_text,
    iter_event_counts,
)
from tagtide.llm.hashing import BASE, SECOND_BASE


def _reference_context_events(segment):
    start, prev_word_hash = 0, 0
    for pos, byte in enumerate(segment):
        word_hash = (
            int.from_bytes(segment[max(start, pos - 8) : pos], "little") * BASE % 2**64
        )
        word_hash = (word_hash ^ word_hash >> 32) + pos - start
        last_four = int.from_bytes(segment[pos - 4 : pos], "little")
        pair = word_hash + prev_word_hash if pos - start < 2 else last_four >> 8
        if pos >= ROW_BYTES:
            for context_id, context in enumerate(
                [last_four >> 24, last_four, word_hash, pair], 1
            ):
                yield (context + context_id) * BASE**context_id % 2**64 & ~0xFF | byte
        if byte == ord(" "):
            start = pos + 1
            prev_word_hash = (word_hash + 1) * SECOND_BASE


def _segments():
    # The words are synthetic, and segment boundaries can fall in the middle of a word.
    rng = random.Random(5)
    words = [
        bytes(rng.choices(b"ab\x00\xff", k=size))
        for size in (1, 1, 2, 3, 4, 9, 70, 200)
    ]
    text = b" " * ROW_BYTES + b" ".join(rng.choices(words, k=100)) + b"\n"
    starts = [0, *rng.sample(range(1000), 30)]
    return [
        text,
        *(
            text[pos : pos + ROW_BYTES + size]
            for pos in starts
            for size in (1, 64, 150)
        ),
    ]


def test_event_counts_match_reference_for_any_segment_boundary():
    segments = _segments()
    partial_counts = iter_event_counts(
        [SegmentMatrix(segments[:9]), SegmentMatrix(segments[9:])]
    )
    shards = context_counts._deserialize_counts(
        context_counts.count_events(partial_counts, 3)
    )
    events, counts = context_counts._merge_counts(list(shards))
    expected = Counter(
        event for segment in segments for event in _reference_context_events(segment)
    )
    assert dict(zip(events.tolist(), counts.tolist())) == expected


def test_each_byte_is_scored_from_its_own_events():
    block = context_mixing._Block(list(enumerate(_segments())))
    requested = np.concatenate(list(block.needed_events()))
    # Stub the lookup so that each requested event's value is used as its log odds.
    actual = context_mixing._score_block(
        block, lambda events: events * np.isin(events, requested)
    )
    for segment, bits in zip(_segments(), actual[block.owners.argsort()]):
        matrix = SegmentMatrix([segment])
        predicted = np.zeros((matrix.is_text.size, 4), np.uint64)
        predicted[ROW_BYTES : len(segment)] = np.fromiter(
            _reference_context_events(segment), np.uint64
        ).reshape(-1, 4)
        np.testing.assert_allclose(
            context_mixing._compute_code_lengths(matrix, predicted), bits, rtol=1e-6
        )


def test_events_are_looked_up_in_request_order(monkeypatch):
    monkeypatch.setattr(context_mixing, "_BLOCK_BYTES", 5000)
    monkeypatch.setattr(context_mixing, "_SEGMENTS_PER_SHEET", 4)
    texts, lookups = _segments(), []
    keys = [{"id": n % 3, "tag": -n} for n in range(len(texts))]
    chunk = pa.table({"key": keys, "text": texts})
    reordered = pa.concat_tables([chunk[40:], chunk[:40][::-1]])

    def log_odds(events):
        lookups.append(events.tolist())
        return np.zeros_like(events)

    for block in context_mixing._build_blocks_in_key_order(reordered)[1]:
        context_mixing._score_block(block, log_odds)
    _, blocks = context_mixing._build_blocks_in_key_order(chunk)
    assert lookups == [
        batch.tolist() for block in blocks for batch in block.needed_events()
    ]


def test_repeated_words_are_deduplicated_for_lookup_and_counting():
    text = b"green apples taste sour " * 300
    lookup_sizes = []

    def log_odds(events):
        lookup_sizes.append(len(events))
        return np.zeros_like(events)

    (block,) = context_mixing._split_into_blocks(pa.array([text]), 1 << 20)
    context_mixing._score_block(block, log_odds)
    assert sum(lookup_sizes) < len(text)
    assert sum(len(events) for events, _ in iter_event_counts(block.sheets())) < len(
        text
    )


def test_words_are_split_on_ascii_whitespace_only():
    for text in (b"", b" \n", b"\tA \r\n\x0b b\x0c", bytes(range(256))):
        assert normalize_text(text) == b" ".join(text.lower().split())
