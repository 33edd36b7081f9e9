"""Tests for secret scanning and guess cost estimation. All credentials are fake."""

import hashlib
import random
import re
from functools import cache

import pytest

from tagtide.llm import guess_cost, queries
from tagtide.llm.guess_cost import find_min_cost_segments, total_cost
from tests.comparing import rows
from tests.llm.corpora import write_corpus

_WORD_COSTS = {"summer": 3.0, "sum": 4.0, "river": 3.5}


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("Summ3r2019", ["word", "date"]),
        ("P@ssw0rd31.12.1999", ["word", "date"]),
        ("riverriverriver", ["word", "repeat"]),
        ("qwertyuiop", ["walk"]),
        ("xxxxxxxxxxxxxxxx", ["brute", "repeat"]),
        ("k9Vq2riverB7#m", ["brute", "word", "brute"]),
        ("", []),
    ],
)
def test_segments_have_expected_patterns(value, patterns):
    assert [
        segment.pattern for segment in find_min_cost_segments(value, _WORD_COSTS)
    ] == patterns


def _brute_force_min_cost(value):
    pattern_segments = list(guess_cost.find_pattern_segments(value, _WORD_COSTS))

    @cache
    def min_cost_from(start):
        candidates = [(s.end, s.cost) for s in pattern_segments if s.start == start] + [
            (end, sum(map(guess_cost.character_cost, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        totals = (
            cost + guess_cost.SEGMENT_COST + min_cost_from(end)
            for end, cost in candidates
        )
        return min(totals, default=0)

    return min_cost_from(0)


def test_segmentation_cost_matches_brute_force_minimum():
    rng = random.Random(7)
    fragments = ["sum", "mer", "R1ver", "1984", "12", "asdf", "x", "xx", "7", "!", "é"]
    for _ in range(300):
        value = "".join(rng.choices(fragments, k=rng.randint(1, 6)))
        segments = find_min_cost_segments(value, _WORD_COSTS)
        assert "".join(value[start:end] for start, end, *_ in segments) == value
        assert total_cost(segments) == pytest.approx(_brute_force_min_cost(value))


def _reference_pattern_spans(text):
    key_names = "password|passwd|secret|token|api_?key"
    assignment = rf"""({key_names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment, re.ASCII | re.IGNORECASE), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda s: s[1])
    ]
