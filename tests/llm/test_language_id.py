"""Tests for language identification on held-out documents and synthetic languages."""

import math
import zlib

import pytest

from tagtide.llm import language_id, queries
from tagtide.llm.language_id import drop_unidentified, train_language_model
from tests.building import read_rows
from tests.comparing import rows
from tests.llm.corpora import make_docs_df, make_df


def _identify_languages(spark, model, texts):
    predictions_df = make_docs_df(spark, texts).select(
        "doc_id", model.identify("text").alias("found")
    )
    return [row[1:] for row in rows(predictions_df.select("doc_id", "found.*"))]


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(medium_dir, "documents")}
    predictions = rows(queries.document_languages(spark, medium_dir))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert sum(correct) >= 0.98 * len(correct) and all(
        0 <= score <= 1 for *_, score in predictions
    )


def test_backs_off_from_words_to_shorter_ngrams(spark):
    labelled = [(0, "kalo kalo kalo mimi", "aa"), (1, "mimimi imim mimis kalo", "bb")]
    model = train_language_model(make_df(spark, "documents", labelled))
    texts = ["MIMI!", "mimimis", "zsz", "kalo", "жж", "42 ?", None]
    predictions = _identify_languages(spark, model, texts)
    assert [lang for lang, _ in predictions] == [
        "aa",
        "bb",
        "bb",
        "aa",
        "aa",
        "und",
        "und",
    ]
    # Out of 4 words per language, "mimi" has count 1 vs. the unseen pseudocount of 0.1; "kalo" has 3 vs. 1.
    assert [predictions[i][1] for i in (0, 3, 4, 5)] == pytest.approx(
        [10 / 11, 0.75, 0.5, 0]
    )


@pytest.mark.parametrize("n_learned", [1, 4])
def test_drops_unknown_languages_and_keeps_clean_held_out_documents(
    spark, medium_dir, n_learned
):
    labelled = [
        (d["doc_id"], d["text"], d["lang"]) for d in read_rows(medium_dir, "documents")
    ]
    train_langs = sorted({lang for *_, lang in labelled})[:n_learned]
    labelled = [doc for doc in labelled if doc[2] in train_langs]
    model = train_language_model(make_df(spark, "documents", labelled[::2]))
    # Synthetic texts in languages that are not in the training data.
    foreign = [
        "Hyvää huomenta, tänään menemme järvelle uimaan koska aurinko paistaa kirkkaasti ja "
        "lapset haluavat leikkiä rannalla ennen kuin illalla lämmitämme saunan yhdessä",
        "Сегодня мы идём на озеро",
    ]
    clean = [text for _, text, _ in labelled[1::2] if text.count(". ") >= 5]
    identified_df = drop_unidentified(make_docs_df(spark, [*foreign, *clean]), model)
    assert len(clean) > 20 and [text for _, text, _ in rows(identified_df)] == clean
    # A single word may match several languages, but even a rare one must not be rejected as foreign.
    words = [
        max(text.split(), key=lambda word: sum(map(str.isalpha, word)))
        for text in clean
    ]
    assert drop_unidentified(
        make_docs_df(spark, words), model, min_score=0
    ).count() == len(words)


def test_training_sample_is_bounded_and_keeps_rare_languages(spark):
    labelled = [(n, f"common{n:04}", "aa") for n in range(2000)] + [
        (0, "rare", "bb")
    ] * 500
    docs = make_df(spark, "documents", [*labelled, (1, "x", None), (2, "y", "und")])
    for limits, expected in [((20, 10_000), 20), ((20, 100), 5)]:
        sample_counts = (
            language_id._sample_training_texts(docs, *limits).groupBy("lang").count()
        )
        assert rows(sample_counts) == [("aa", expected), ("bb", 1)]


def test_model_without_labels_predicts_und_and_drops_only_letterless_texts(spark):
    docs = make_docs_df(spark, ["words", "123", None])
    model = train_language_model(docs)
    assert _identify_languages(spark, model, ["words"]) == [("und", 0.0)]
    assert rows(drop_unidentified(docs, model)) == [(0, "words", None)]


def test_handles_edge_case_rows(spark, odd_corpus):
    predictions = rows(queries.document_languages(spark, odd_corpus))
    assert len(predictions) == 14 and all(
        math.isfinite(score) for *_, score in predictions
    )
    assert [doc_id for doc_id, _, lang, _ in predictions if lang == "und"] == [
        1,
        2,
        3,
        7,
    ]
    assert [held_out for doc_id, held_out, *_ in predictions if doc_id is None] == [
        False,
        False,
    ]
