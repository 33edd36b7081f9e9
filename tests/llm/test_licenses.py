"""Tests for license name and notice detection. All documents and their edits are synthetic."""

import random
import re

import pytest

from tagtide.llm import queries
from tagtide.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from tagtide.llm.licenses import _alignment_score, scan_licenses
from tagtide.operators.distribution import BROADCAST_LIMIT_SETTING
from tagtide.session import default_settings
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_docs_df,
    make_numbered_words,
    write_corpus,
)


def _reference_license_matches(doc_id, text):
    lowercased = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (pos, label)
        for name, label in LICENSE_NAMES.items()
        for phrase in [name.lower().split()]
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    start_range = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_range, ",".join(labels)


def test_license_names_match_reference_on_random_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(9)
    tokens = "GNU General-Public general public License license, CC by BY: MIT apache mité".split()
    docs = [(n % 150, " ".join(rng.choices(tokens, k=40))) for n in range(200)]
    docs += [
        *docs[:5],
        (None, "cc by cc by cc"),
        *(doc[:2] for doc in EDGE_CASE_DOCUMENTS),
    ]
    actual = rows(
        queries.document_licenses(spark, write_corpus(tmp_path, documents=docs))
    )
    expected = [_reference_license_matches(*doc) for doc in docs]
    assert sorted((row[:6] for row in actual), key=str) == sorted(expected, key=str)
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {
            "",
            *labels.split(","),
        } and score == bool(labels)


def test_detects_edited_notices_and_distinguishes_similar_licenses(spark):
    texts = [
        f"Some code. {LICENSE_NOTICES['mit']}".replace(
            "any person", "any and every single person"
        ),
        LICENSE_NOTICES["bsd"].replace("\n", "\n # ").replace("binary", "compiled") * 2,
        LICENSE_NOTICES["lgpl"],
        LICENSE_NOTICES["isc"][:100],
        " ".join(reversed(LICENSE_NOTICES["isc"].split(","))),
    ]
    actual = [
        [
            (match.template, match.start)
            for match in matches
            if "notice" in match.template
        ]
        for _, _, matches in sorted(scan_licenses(make_docs_df(spark, texts)).collect())
    ]
    assert actual == [
        [("mit notice", 2)],
        [("bsd notice", 0), ("bsd notice", 39)],
        [("lgpl notice", 0)],
        [],
        [],
    ]


def test_merges_diagonals_within_max_drift_without_broadcast(spark):
    templates = spark.createDataFrame(
        [("own", "own", make_numbered_words("t", 50))]
    ).toDF("template", "label", "text")
    texts = [
        f"x {make_numbered_words('t', 25)} {'gap ' * gap} {make_numbered_words('t', 25, 25)}"
        for gap in (8, 9)
    ]
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        actual = sorted(
            scan_licenses(make_docs_df(spark, texts), templates.coalesce(1)).collect()
        )
    assert [row.matches for row in actual] == [[(1, 59, "own", "own", 50 / 58)], []]


def test_alignment_score_matches_reference_lcs():
    rng = random.Random(1)
    for _ in range(200):
        left, right = (rng.choices("abc", k=rng.randint(1, 80)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for word in left:
            prev_row = row[:]
            for i, other in enumerate(right):
                row[i + 1] = (
                    prev_row[i] + 1 if word == other else max(row[i], prev_row[i + 1])
                )
        assert _alignment_score(left, right) == pytest.approx(
            row[-1] / max(len(left), len(right))
        )
