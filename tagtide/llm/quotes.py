"""Separate a message's original text from its quoted text, and hash both for matching.

A quoted line starts with one ``>`` per level. Quoting often re-wraps or trims the original, so
both lines and sentences count as passages. Passages are compared on their words only, after case
folding and Unicode normalisation.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import xxhash

_LINE_BREAK_PATTERN = re.compile(r"\r\n|\r|\n")
_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*+>)*+")
_ATTRIBUTION_PATTERN = re.compile(r"\b(?:wrote|writes|schrieb|a écrit|escribió) ?:\s*$")
_SENTENCE_BREAK_PATTERN = re.compile(r"(?<=[.!?])\s|[。！？]|\n[ \t]*\n")
_WORD_PATTERN = re.compile(r"\w+")


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return ``(level, content)`` per line, with the quote prefix stripped. Level 0 is unquoted.

    Attribution lines such as "Ann wrote:" that introduce a deeper quote are dropped.
    """
    lines, next_level = [], 0
    for line in reversed(_LINE_BREAK_PATTERN.split(text)):
        prefix = _QUOTE_PREFIX_PATTERN.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :]
        if not (level < next_level and _ATTRIBUTION_PATTERN.search(content)):
            lines.append((level, content))
        if content.strip():
            next_level = level
    return lines[::-1]


def strip_quoted_lines(text: str) -> str:
    """Return the text without quoted lines or their attribution lines."""
    return "\n".join(
        line for level, line in parse_quote_levels(text) if level == 0
    ).strip("\n")


def passages(text: str) -> list[tuple[int, int, int]]:
    """Return the distinct ``(level, hash, length)`` tuples of a message's normalised passages."""
    fingerprints = set()
    for level, lines in groupby(parse_quote_levels(text), itemgetter(0)):
        for passage in _iter_normalised_passages([line for _, line in lines]):
            fingerprints.add(
                (level, xxhash.xxh3_64_intdigest(passage) >> 1, len(passage))
            )
    return sorted(fingerprints)


def _iter_normalised_passages(lines: list[str]) -> Iterator[str]:
    for passage in {*lines, *_SENTENCE_BREAK_PATTERN.split("\n".join(lines))}:
        if words := _WORD_PATTERN.findall(
            unicodedata.normalize("NFKC", passage).casefold()
        ):
            yield " ".join(words)
