"""Tests for the context-mixing model and the unigram baseline."""

import math
import random
import string
import time
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tagtide.llm import context_counts, context_mixing, queries
from tagtide.llm.context_mixing import train_mixing_model
from tagtide.llm.unigram import count_tokens, score_tokens
from tests.building import read_rows
from tests.comparing import rows
from tests.llm.corpora import make_docs_df
from tests.measuring import get_shuffle_file_sizes


def _compute_bits_per_byte(spark, model, texts, parts=1):
    scored = model.score(make_docs_df(spark, texts, parts)).select(
        "doc_id", "bits_per_byte"
    )
    return [bits for _, bits in rows(scored)]


def _make_reference_log_odds_fn(model):
    shards = context_counts._deserialize_counts(model._counts.toArrow().to_batches())
    events, counts = context_counts._merge_counts(list(shards))
    return partial(context_counts._compute_log_odds, events=events, counts=counts)


@pytest.fixture(scope="module")
def texts(small_dir):
    return [doc["text"] for doc in read_rows(small_dir, "documents")]


@pytest.fixture(scope="module")
def model(spark, texts):
    return train_mixing_model(make_docs_df(spark, texts[:170]), slot_bits=18)


def test_held_out_prose_has_fewer_bits_per_byte_than_shuffled_text(spark, model, texts):
    rng = random.Random(1)
    prose = [text for text in texts[170:] if len(text) > 500]
    # Generate synthetic low-quality text by shuffling the characters of the prose.
    shuffled = ["".join(rng.sample(text, len(text))) for text in prose]
    prose_bits, shuffled_bits = (
        np.array(_compute_bits_per_byte(spark, model, corpus))
        for corpus in (prose, shuffled)
    )
    assert np.median(prose_bits) < 3 and (shuffled_bits > prose_bits).all()


def test_next_byte_probabilities_sum_to_one(model, texts):
    prefix = b" " * context_mixing._STEP + texts[175].encode()[:300]
    segments = [(256, prefix), *((byte, prefix + bytes([byte])) for byte in range(256))]
    block = context_mixing._Block(segments)
    shards = context_counts._deserialize_counts(model._counts.toArrow().to_batches())
    events, counts = context_counts._merge_counts(list(shards))
    log_odds = partial(context_counts._compute_log_odds, events=events, counts=counts)
    bits = dict(zip(block.owners, context_mixing._score_block(block, log_odds)))
    assert sum(2 ** (bits[256] - bits[byte]) for byte in range(256)) == pytest.approx(
        1, abs=1e-4
    )


def test_scores_depend_on_word_order(spark):
    ordered = "green apples taste sour "
    reversed_ = "sour taste apples green "
    model = train_mixing_model(make_docs_df(spark, [ordered * 20]), slot_bits=12)
    ordered_bits, reversed_bits = _compute_bits_per_byte(
        spark, model, [ordered * 3, reversed_ * 3]
    )
    assert ordered_bits < reversed_bits / 2


def test_scores_do_not_depend_on_partitioning_or_row_order(
    spark, model, texts, monkeypatch
):
    expected = _compute_bits_per_byte(spark, model, texts[170:])
    monkeypatch.setattr(context_mixing, "_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(context_mixing, "_LEAST_SHARDS", 7)
    monkeypatch.setattr(context_counts, "_EVENTS_PER_MERGE", 30_000)
    monkeypatch.setattr(context_counts, "_EVENTS_PER_HAND_IN", 40_000)
    retrained_model = train_mixing_model(
        make_docs_df(spark, texts[:170][::-1], parts=3), slot_bits=18
    )
    actual = _compute_bits_per_byte(spark, retrained_model, texts[170:][::-1], parts=3)[
        ::-1
    ]
    assert actual == pytest.approx(expected, rel=1e-6)


def test_scores_do_not_depend_on_broadcast_size(spark, model, texts):
    small_broadcast_model = train_mixing_model(
        make_docs_df(spark, texts[:170]), slot_bits=12
    )
    expected = _compute_bits_per_byte(spark, model, texts[160:])
    assert _compute_bits_per_byte(
        spark, small_broadcast_model, texts[160:]
    ) == pytest.approx(expected, rel=1e-6)


def test_scores_do_not_depend_on_number_of_passes(spark, model, texts, monkeypatch):
    expected = _compute_bits_per_byte(spark, model, texts[170:])
    docs = make_docs_df(spark, texts[170:])
    n_cores = spark.sparkContext.defaultParallelism
    n_chunks = 2 * n_cores * context_mixing._CHUNKS_PER_TASK
    monkeypatch.setattr(
        context_mixing,
        "_CHUNK_BYTES",
        context_mixing._total_text_bytes(docs) // n_chunks,
    )
    assert [
        pass_df.isEmpty() for pass_df in context_mixing._split_into_passes(docs)
    ] == [False, False]
    assert _compute_bits_per_byte(spark, model, texts[170:]) == pytest.approx(
        expected, rel=1e-6
    )


def test_lookup_responses_contain_log_odds_without_event_keys(spark, model, texts):
    (block,) = context_mixing._split_into_blocks(
        pa.array(texts[168:172], pa.binary()), 1 << 20
    )
    batches = [np.empty(0, np.uint64), *block.needed_events()] * 2
    n_shards = model._n_shards
    requests = pa.table(
        context_counts.build_lookup_requests(pa.scalar(0), batches, n_shards)
    )
    responses = context_counts.answer(spark.createDataFrame(requests), model._counts)
    assert responses.columns == ["chunk", "shard", "odds"]
    next_log_odds = context_counts.read_lookup_responses(responses.toArrow(), n_shards)
    reference_log_odds = _make_reference_log_odds_fn(model)
    assert all(
        np.array_equal(next_log_odds(batch), reference_log_odds(batch))
        for batch in batches
    )


def test_rows_with_null_or_duplicate_ids_are_scored_independently(spark, texts):
    model = train_mixing_model(make_docs_df(spark, texts[:30]), slot_bits=12)
    docs = [(None, texts[0]), (None, None), (1, ""), (1, " \n"), (1, "new " * 5000)]
    docs += [(n % 7, text) for n, text in enumerate(sorted({*texts[20:100]}))]
    scored = model.score(spark.createDataFrame(docs * 2, "doc_id long, text string"))
    log_odds = _make_reference_log_odds_fn(model)
    expected = []
    for doc_id, text in docs:
        (block,) = context_mixing._split_into_blocks(
            pa.array([text or ""], pa.binary()), 1 << 20
        )
        bits = context_mixing._score_block(block, log_odds).sum()
        expected.append((str(doc_id), block.lengths.sum(), bits))
    actual = sorted(
        (str(row.doc_id), row.n_bytes, row.bits) for row in scored.collect()
    )
    assert actual == [
        (*exact_fields, pytest.approx(bits)) for *exact_fields, bits in sorted(expected)
    ]


def test_training_and_scoring_clean_up_shuffle_files(spark, texts):
    existing_files = get_shuffle_file_sizes(spark)
    docs = make_docs_df(spark, texts[:50])
    scored = train_mixing_model(docs, slot_bits=12).score(docs)

    def remaining_shuffle_bytes():
        return sum(
            size
            for path, size in get_shuffle_file_sizes(spark).items()
            if path not in existing_files
        )

    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while remaining_shuffle_bytes() >= 10_000 and time.monotonic() < deadline:
        time.sleep(0.2)
    assert remaining_shuffle_bytes() < 10_000 and scored.count() == 50


def test_rare_word_score_is_unaffected_by_unrelated_training_data(spark):
    # The words are synthetic. The noise shares no letters with the rare word.
    rng = random.Random(3)
    rare_word = "жираф" * 12
    noise = ["".join(rng.choices(string.ascii_lowercase, k=200_000))]
    baseline_bits, noisy_bits = (
        _compute_bits_per_byte(
            spark,
            train_mixing_model(make_docs_df(spark, corpus), slot_bits=12),
            [rare_word],
        )
        for corpus in ([rare_word, noise[0][0]], [rare_word, *noise])
    )
    assert noisy_bits == pytest.approx(baseline_bits, rel=1e-6)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    model = train_mixing_model(make_docs_df(spark, []), slot_bits=12)
    docs = make_docs_df(spark, [None, " \n", "A  é", "x" * 20_000])
    scored = model.score(docs).drop("key")
    assert [row[1:] for row in rows(scored)] == [
        pytest.approx((size, 8 * size, 8, -size * math.log10(256)))
        for size in (1, 1, 5, 20_001)
    ]


@pytest.mark.parametrize("broadcast_words", [0, 3, 1000])
def test_unigram_scores_match_hand_computed_values(spark, broadcast_words):
    vocabulary = count_tokens(make_docs_df(spark, ["a A a b", None]))
    scored = score_tokens(
        make_docs_df(spark, ["A b new", None]), vocabulary, broadcast_words
    )
    assert rows(scored.drop("lang")) == [
        (0, 4, 3, 6, pytest.approx(math.log10(0.4 * 0.2 * 0.1 * 0.3))),
        (1, 1, 1, 6, pytest.approx(math.log10(0.3))),
    ]


@pytest.mark.parametrize("broadcast_words", [0, 1, 1000])
def test_unigram_scores_preserve_null_ids_duplicate_rows_and_long_words(
    spark, broadcast_words
):
    long_word = "x" * 100
    vocabulary = count_tokens(make_docs_df(spark, [f"a a {long_word}"]))
    docs = spark.createDataFrame(
        [(None, f"a {long_word} new"), (1, "")] * 2, "doc_id long, text string"
    )
    scored = score_tokens(docs, vocabulary, broadcast_words).orderBy("doc_id")
    assert list(map(tuple, scored.collect())) == [
        *[(None, 4, 3, 4, pytest.approx(math.log10(3 * 2 * 1 * 2 / 8**4)))] * 2,
        *[(1, 1, 1, 4, pytest.approx(math.log10(2 / 8)))] * 2,
    ]


def test_unigram_join_excludes_token_arrays(spark):
    docs = make_docs_df(spark, ["a b"])
    plan = score_tokens(docs, count_tokens(docs))._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.child()
    assert "array" not in plan.schema().catalogString()


def test_edge_case_rows_have_finite_scores(spark, odd_corpus):
    scores = rows(queries.language_model_scores(spark, odd_corpus).select("score"))
    assert len(scores) == 14 and all(-math.inf < score < 0 for (score,) in scores)
