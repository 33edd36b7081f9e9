"""Tests for the lexicon scorer and plugin scorers."""

import pytest

from tagtide.operators.distribution import BROADCAST_LIMIT_SETTING
from tagtide.operators.sentiment import Lexicon, filter_negative, function_scorer
from tagtide.plans.sentiment import emoji_polarity, plugin_scorer_sentiment
from tagtide.session import default_settings
from tagtide.streaming.runner import StreamingJob
from tests.building import LandingDirectory, make_df, make_posts_df, read_rows
from tests.comparing import rows
from tests.odd_tables import INTENSIFIERS, LEXICON

_EXPECTED_SCORES = {
    "good": (0.6, 0.6),
    "BAD!": (-0.6, 0.7),
    "very bad": (-0.9, 0.7),
    "very awful": (-1.0, 1.0),
    "not good": (-0.3, 0.6),
    "never\n#bad": (0.3, 0.7),
    "not very good": (-0.45, 0.6),
    "not very awful": (0.5, 1.0),
    "not so good": (0.6, 0.6),
    "not very very good": (0.9, 0.6),
    "pretty good": (0.5, 0.8),
    "no good": (-0.175, 0.325),
    "Don't": (-0.15, 0.0),
    "fine fine bad": (0.0, 0.3),
    "flat bad": (-0.3, 0.45),
    "hello": (0.0, 0.0),
    "": (0.0, 0.0),
    None: (None, None),
}


def _make_lexicon(spark, num_extra_words=0):
    extra_rows = [{**LEXICON[0], "word": f"unused{n}"} for n in range(num_extra_words)]
    polarities = make_df(spark, "lexicon", extra_rows + LEXICON)
    return Lexicon(polarities, make_df(spark, "intensifiers", INTENSIFIERS))


def _collect_scores_by_text(scored_df):
    return {row.text: (row.polarity, row.subjectivity) for row in scored_df.collect()}


def test_lexicon_scores(spark):
    assert (
        _collect_scores_by_text(
            _make_lexicon(spark)(make_posts_df(spark, list(_EXPECTED_SCORES)))
        )
        == _EXPECTED_SCORES
    )


def test_large_lexicon_scores_match_in_streaming_and_batch(spark, tmp_path, options):
    lexicon = _make_lexicon(spark, 60_000)
    landing = LandingDirectory(spark, tmp_path, "posts")
    stream_scores = {}
    landing.add([{"text": text} for text in _EXPECTED_SCORES])
    job = StreamingJob(spark, "scores", options)
    job.run_batches(
        "score",
        lexicon(landing.stream()),
        lambda df, _: stream_scores.update(_collect_scores_by_text(df)),
    )
    assert (
        stream_scores
        == _collect_scores_by_text(
            lexicon(make_posts_df(spark, list(_EXPECTED_SCORES)))
        )
        == _EXPECTED_SCORES
    )


def test_rejects_lexicon_over_broadcast_limit(spark):
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "100"}):
        with pytest.raises(ValueError, match=BROADCAST_LIMIT_SETTING):
            _make_lexicon(spark)


def test_long_text_is_scored_without_truncation(spark):
    scored_df = _make_lexicon(spark)(
        make_posts_df(spark, ["good " * 200_000 + "bad " * 200_001])
    )
    assert filter_negative(scored_df).count() == 1


def test_plugin_error_is_recorded_per_post_without_failing_job(spark):
    def score(text):
        return (-1 / len(text), 0.5) if text != "plain" else 1

    scored_df = function_scorer(score)(
        make_posts_df(spark, ["ab", "", None, "plain", "ab"])
    )
    assert rows(scored_df.select("id", "polarity", "subjectivity", "scorer_error")) == [
        (0, -0.5, 0.5, None),
        (1, None, None, "ZeroDivisionError"),
        (2, None, None, None),
        (3, 1.0, None, None),
        (4, -0.5, 0.5, None),
    ]


def test_plugin_query_returns_posts_with_negative_polarity(spark, small_dir):
    posts = [post for post in read_rows(small_dir, "posts") if post["text"]]
    scores = [
        (p["id"], p["received_at"], p["text"], emoji_polarity(p["text"])) for p in posts
    ]
    expected = sorted(score for score in scores if score[-1] < 0)
    assert expected and rows(plugin_scorer_sentiment(spark, small_dir)) == expected
