"""Estimate the guesses needed to crack a password, given knowledge of common patterns.

A value is split into the segments with the lowest total guessing cost, following Wheeler,
"zxcvbn: Low-Budget Password Strength Estimation" (2016). All costs are log10 guess counts, so
they are additive. Runtime is linear in the length of the value.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, chain, groupby, pairwise
from math import inf, log10
from operator import eq
from typing import NamedTuple

SHORTEST_WORD, LONGEST_WORD = 3, 20
# Uppercase and leetspeak characters, and the lowercase letters they map to.
OBFUSCATED_CHARS = string.ascii_uppercase + "013457@$!"
PLAIN_CHARS = string.ascii_lowercase + "oieastasi"

# Well-known passwords and placeholders, most common first.
COMMON_PASSWORDS = """
    password admin secret changeme example test token key your here none null default welcome
    letmein login root master placeholder redacted dummy sample required iloveyou monkey dragon
    football baseball sunshine princess shadow superman hunter
""".split()

# The rows of a US keyboard: keys, shifted keys, and the first key's offset in half key widths.
_KEYBOARD_LAYOUT = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
_KEY_POSITIONS = {
    key: (row, offset + 2 * column)
    for row, (keys, shifted, offset) in enumerate(_KEYBOARD_LAYOUT)
    for column, pair in enumerate(zip(keys, shifted))
    for key in pair
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_ORDERS = ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR))
_DATE_PATTERN = re.compile("|".join("[-/._]?".join(order) for order in _DATE_ORDERS))
_FULL_YEAR_PATTERN = re.compile("(?:19|20)[0-9]{2}")
_YEARS, _DAYS, _DATE_SEPARATORS = 200, 366, 4

_DEOBFUSCATION_TABLE = str.maketrans(OBFUSCATED_CHARS, PLAIN_CHARS)
_COMMON_PASSWORD_COSTS = {
    word: log10(rank) for rank, word in enumerate(COMMON_PASSWORDS, 1)
}
# Per-segment overhead for choosing one of the five pattern types.
SEGMENT_COST = log10(5)


class Segment(NamedTuple):
    """A ``[start, end)`` span of a value, with its pattern type and guessing cost."""

    start: int
    end: int
    pattern: str
    cost: float


def find_min_cost_segments(
    value: str, word_costs: Mapping[str, float]
) -> list[Segment]:
    """Split ``value`` into words, dates, repeats, keyboard walks and brute force at lowest cost."""
    segments_by_end = defaultdict(list)
    for segment in find_pattern_segments(value, word_costs):
        segments_by_end[segment.end].append(segment)
    brute_costs = list(accumulate(map(character_cost, value), initial=0.0))
    min_costs = [0.0]
    last_segments = []
    brute_start = 0
    for end in range(1, len(value) + 1):
        brute_segment = Segment(
            brute_start, end, "brute", brute_costs[end] - brute_costs[brute_start]
        )
        best = min(
            [brute_segment, *segments_by_end.pop(end, ())],
            key=lambda s: min_costs[s.start] + s.cost,
        )
        last_segments.append(best)
        min_costs.append(min_costs[best.start] + best.cost + SEGMENT_COST)
        # Per-character brute-force cost is independent of the start, so track only the best start.
        if (
            min_costs[end] - brute_costs[end]
            < min_costs[brute_start] - brute_costs[brute_start]
        ):
            brute_start = end
    segments, end = [], len(value)
    while end:
        segments.append(last_segments[end - 1])
        end = segments[-1].start
    return segments[::-1]


def total_cost(segments: Iterable[Segment]) -> float:
    """Return the combined cost of the segments, in log10 guesses."""
    return sum(segment.cost + SEGMENT_COST for segment in segments)


def character_cost(character: str) -> float:
    """Return the brute-force cost of a character based on its class: digit, letter or symbol."""
    return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def find_pattern_segments(
    value: str, word_costs: Mapping[str, float]
) -> Iterator[Segment]:
    """Yield every segment of ``value`` that matches a pattern."""
    return chain(
        _words(value, word_costs),
        _match_dates(value),
        _match_repeats(value),
        _match_keyboard_walks(value),
    )


def _words(value: str, word_costs: Mapping[str, float]) -> Iterator[Segment]:
    """Yield dictionary matches. Each uppercase or leetspeak substitution doubles the guesses."""
    normalized = value.translate(_DEOBFUSCATION_TABLE)
    for start in range(len(value)):
        for end in range(
            start + SHORTEST_WORD, min(start + LONGEST_WORD, len(value)) + 1
        ):
            word = normalized[start:end]
            if word in word_costs or word in _COMMON_PASSWORD_COSTS:
                cost = min(
                    word_costs.get(word, inf), _COMMON_PASSWORD_COSTS.get(word, inf)
                )
                token = value[start:end]
                substitutions = (
                    1
                    if token == word.upper()
                    else len(word) - sum(map(eq, token, word))
                )
                yield Segment(start, end, "word", cost + substitutions * log10(2))


def _match_dates(value: str) -> Iterator[Segment]:
    for match in re.finditer("(?=([0-9][-/._0-9]{3,9}))", value):
        for length in range(4, len(match[1]) + 1):
            token, start = match[1][:length], match.start()
            if _FULL_YEAR_PATTERN.fullmatch(token):
                yield Segment(start, start + length, "date", log10(_YEARS))
            elif _DATE_PATTERN.fullmatch(token):
                n_formats = 1 if token.isdigit() else _DATE_SEPARATORS
                yield Segment(
                    start, start + length, "date", log10(_YEARS * _DAYS * n_formats)
                )


def _match_repeats(value: str) -> Iterator[Segment]:
    """Yield segments that repeat the preceding characters, scored by period and length."""
    for period in range(1, min(LONGEST_WORD, len(value) // 2) + 1):
        for run_start, run_end in _runs(map(eq, value, value[period:])):
            unit = value[run_start : run_start + period]
            if unit not in (unit + unit)[1:-1]:
                for end in range(run_start + 2 * period, run_end + period + 1):
                    yield Segment(
                        run_start + period, end, "repeat", log10(end - run_start)
                    )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield prefixes and suffixes of adjacent-key runs, scored by start key, length and turns."""
    positions = (_KEY_POSITIONS.get(key, (inf, inf)) for key in value)
    moves = [(b[0] - a[0], b[1] - a[1]) for a, b in pairwise(positions)]
    turns = list(accumulate((a != b for a, b in pairwise(moves)), initial=0))
    for run_start, run_end in _runs(move in _ADJACENT_KEY_OFFSETS for move in moves):
        prefixes = ((run_start, end) for end in range(run_start + 2, run_end + 1))
        suffixes = ((start, run_end) for start in range(run_start + 1, run_end - 1))
        for start, end in chain(prefixes, suffixes):
            direction_cost = (1 + turns[end - 1] - turns[start]) * log10(
                len(_ADJACENT_KEY_OFFSETS)
            )
            base_guesses = len(_KEY_POSITIONS) // 2 * (end + 1 - start)
            yield Segment(start, end + 1, "walk", log10(base_guesses) + direction_cost)


def _runs(flags: Iterable[bool]) -> Iterator[tuple[int, int]]:
    """Yield the ``[start, end)`` bounds of each maximal run of true values."""
    start = 0
    for flag, run in groupby(flags):
        end = start + sum(1 for _ in run)
        if flag:
            yield start, end
        start = end
