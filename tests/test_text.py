"""Tests for line splitting, tokenization, and hashtag extraction and normalization."""

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import takewhile

from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.functions import text
from tagtide.operators.counting import count_hashtags, top_k
from tagtide.plans.trends import normalized_hashtags
from tagtide.reports.hashtags import count_normalized_hashtags
from tests.building import make_posts_df, read_rows
from tests.comparing import rows

_EDGE_CASE_CHARS = (
    "#aB1_ \t\r\né＃ﬁ𝐀𠀀😀Σİ\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\N{KELVIN SIGN}"
)
edge_case_texts = st.lists(st.text(_EDGE_CASE_CHARS, max_size=12), min_size=40)


def _apply_to_texts(spark, column_fn, texts):
    return [
        row[0]
        for row in make_posts_df(spark, texts).select(column_fn("text")).collect()
    ]


def test_transmitted_lines(spark):
    expected = {
        "a\nb": ["a", "b"],
        "a\r\nb": ["a", "b"],
        "a\rb": ["a", "b"],
        "a\n\nb": ["a", "", "b"],
        "a\n": ["a", ""],
        "a\r": ["a"],
        "a\r\r": ["a", ""],
        "a\r\n": ["a", ""],
        "a\N{LINE SEPARATOR}b": ["a\N{LINE SEPARATOR}b"],
        "": [""],
        None: None,
    }
    assert _apply_to_texts(spark, text.transmitted_lines, list(expected)) == list(
        expected.values()
    )


def test_core_text(spark):
    expected = {
        "RT @a: RT @b_1: hello\t there https://x.example/1\n": "hello there",
        " RT @a: kept": "RT @a: kept",
        "seehttps://x.example HTTP://X": "seehttps://x.example HTTP://X",
        "http://x.example": "",
        "RT @a: " * 5000 + "deep": "deep",
    }
    assert _apply_to_texts(spark, text.core_text, list(expected)) == list(
        expected.values()
    )


@settings(max_examples=8, deadline=None, database=None)
@given(edge_case_texts)
def test_tokenization_matches_python_string_splitting(spark, texts):
    tokenizers = (text.tokens, text.hashtags, text.lines)
    tokenized_df = make_posts_df(spark, texts).select(
        *(tokenize("text") for tokenize in tokenizers)
    )
    for original, (tokens, tags, lines) in zip(texts, tokenized_df.collect()):
        assert tokens == original.split(" ")
        assert tags == [
            token for token in re.split("[ \r\n]", original) if "#" in token
        ]
        assert lines == [line for line in re.split("[\r\n]", original) if line]


def test_top_k_breaks_ties_by_code_point_not_utf16_code_unit(spark):
    counts_df = count_hashtags(make_posts_df(spark, ["#😀 #\uffee #a #B #z #z"]))
    leaderboard_df = top_k(counts_df, "hashtag", "hashtag_count", 4)
    assert [row.hashtag for row in leaderboard_df.collect()] == [
        "#z",
        "#B",
        "#a",
        "#\uffee",
    ]


def _reference_hashtag_stats(texts):
    def is_hashtag_char(char):
        category = unicodedata.category(char)
        return category[0] in "LM" or category == "Nd" or char == "_"

    spelling_counts = defaultdict(Counter)
    for normalized in (
        unicodedata.normalize("NFKC", raw_text) for raw_text in texts if raw_text
    ):
        for position in (match.start() for match in re.finditer("#", normalized)):
            tag_body = "".join(takewhile(is_hashtag_char, normalized[position + 1 :]))
            if any(map(str.isalpha, tag_body)) and not (
                position and is_hashtag_char(normalized[position - 1])
            ):
                spelling_counts[f"#{tag_body}".lower()][f"#{tag_body}"] += 1
    return sorted(
        (
            tag,
            counts.total(),
            len(counts),
            min(counts, key=lambda spelling: (-counts[spelling], spelling)),
        )
        for tag, counts in spelling_counts.items()
    )


@settings(max_examples=5, deadline=None, database=None)
@given(edge_case_texts)
def test_normalized_hashtags_match_reference_implementation(spark, texts):
    known_edge_cases = (
        "C# # #1 #a#b a##b 𠀀#no ﹟small #ΟΔΟΣ #É #E\N{COMBINING ACUTE ACCENT} (#a),#b"
    )
    texts = [*texts, known_edge_cases, None]
    assert rows(
        count_normalized_hashtags(make_posts_df(spark, texts))
    ) == _reference_hashtag_stats(texts)


def test_normalized_hashtags_match_reference_on_sample_archive(spark, medium_dir):
    texts = [post["text"] for post in read_rows(medium_dir, "posts")]
    assert rows(normalized_hashtags(spark, medium_dir)) == _reference_hashtag_stats(
        texts
    )
