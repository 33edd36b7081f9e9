"""Test substring deduplication against a dictionary-based sliding-window reference."""

import random

from tagtide.llm import substring_dedup
from tagtide.llm.substring_dedup import remove_repeated_passages
from tests.comparing import rows
from tests.llm.corpora import make_docs_df, make_df


def test_merges_windows_into_intervals_and_preserves_remaining_whitespace(spark):
    texts = [
        "a b c d",
        "x y z",
        " new\na b\tc d x y z\n\nend  of x y z",
        "a b",
        "q q q q q q",
    ]
    deduped_df = remove_repeated_passages(make_docs_df(spark, texts), window=3)
    assert rows(deduped_df) == [
        (0, "a b c d", 4, 0, []),
        (1, "x y z", 3, 0, []),
        (
            2,
            " new\nend  of ",
            13,
            10,
            [{"start": 1, "end": 8}, {"start": 10, "end": 13}],
        ),
        (3, "a b", 2, 0, []),
        (4, "q q q q q q", 6, 0, []),
    ]


def test_random_texts_with_duplicate_ids_match_reference_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_BLOCK_BYTES", 400)
    rng = random.Random(2)
    docs = [
        (rng.randint(-60, 60), rng.choices("abcdE", k=rng.randrange(40)))
        for _ in range(150)
    ]
    min_id_by_window = {}
    for doc_id, words in sorted(docs):
        for i in range(len(words) - 4):
            min_id_by_window.setdefault(tuple(words[i : i + 5]), doc_id)

    def get_expected_words(doc_id, words):
        starts = [
            i
            for i in range(len(words) - 4)
            if min_id_by_window[*words[i : i + 5]] < doc_id
        ]
        return [
            w for i, w in enumerate(words) if not any(0 <= i - s < 5 for s in starts)
        ]

    docs_df = make_df(
        spark, "documents", [(doc_id, " ".join(words)) for doc_id, words in docs]
    )
    actual = rows(remove_repeated_passages(docs_df, window=5).select("doc_id", "text"))
    assert sorted((doc_id, text.split()) for doc_id, text in actual) == sorted(
        (doc_id, get_expected_words(doc_id, words)) for doc_id, words in docs
    )
