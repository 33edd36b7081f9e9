"""Tests for trained models, evaluated on held-out data."""

import json
import random
import re
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tagtide.maintenance.learning import extend_lexicon, train_and_rate
from tagtide.models import suggestions
from tagtide.models.forecast import backtest_last_day, forecast_hourly
from tagtide.models.hotspots import find_hotspots
from tagtide.models.sentiment import SentimentModel, select_training_posts
from tagtide.models.suggestions import TagSuggester
from tagtide.sources.tables import read_table, stream_table
from tagtide.streaming.sentiment import start_learned_negative_board
from tests.building import at, make_df, make_posts_df, read_rows
from tests.comparing import rows
from tests.measuring import measure_shuffled_rows


def _extract_hashtags(text):
    return [token for token in re.split("[ \r\n]", text or "") if "#" in token]


def _read_deduplicated_posts(data_dir):
    latest_first = sorted(
        read_rows(data_dir, "posts"), key=itemgetter("received_at"), reverse=True
    )
    return {post["id"]: post for post in latest_first}


def _read_labels(data_dir):
    return {
        label["post_id"]: label for label in read_rows(data_dir, "sentiment_labels")
    }


def _is_english(post):
    return post["lang"] == "en" and post["text"] is not None


def _top_k(counts, k):
    return sorted(counts, key=lambda item: (-counts[item], item))[:k]


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    posts, labels = (
        read_table(spark, medium_dir, name) for name in ("posts", "sentiment_labels")
    )
    return output_dir, rows(train_and_rate(posts, labels, str(output_dir)))


def test_classifier_beats_majority_class_baseline(trained, medium_dir):
    output_dir, predictions = trained
    english_ids = [
        key
        for key, post in _read_deduplicated_posts(medium_dir).items()
        if _is_english(post)
    ]
    assert [row[0] for row in predictions] == sorted(english_ids)
    assert all(
        predicted in (-1, 0, 1) and 0 <= prob <= 1
        for *_, predicted, prob in predictions
    )
    held_out = [
        (rating, predicted)
        for _, rating, is_held_out, predicted, _ in predictions
        if is_held_out
    ]
    accuracy = np.mean([rating == predicted for rating, predicted in held_out])
    baseline = max(Counter(rating for rating, _ in held_out).values()) / len(held_out)
    assert accuracy >= baseline + 0.1
    assert json.loads((output_dir / "accuracy.json").read_text()) == pytest.approx(
        {
            "held_out_posts": len(held_out),
            "accuracy": accuracy,
            "commonest_share": baseline,
        }
    )


def test_predictions_are_independent_of_held_out_labels(
    spark, trained, medium_dir, tmp_path
):
    posts, labels = (
        read_table(spark, medium_dir, name) for name in ("posts", "sentiment_labels")
    )
    masked_labels = labels.withColumn(
        "rating", when(col("held_out"), 0).otherwise(col("rating"))
    )
    rerun_df = train_and_rate(posts.repartition(3), masked_labels, str(tmp_path))
    assert rows(rerun_df.select("id", "predicted")) == [
        (row[0], row[3]) for row in trained[1]
    ]


def test_training_set_excludes_held_out_labels(spark, odd_dir):
    posts, labels = (
        read_table(spark, odd_dir, name) for name in ("posts", "sentiment_labels")
    )
    train_ids = {
        key for key, label in _read_labels(odd_dir).items() if not label["held_out"]
    }
    english_ids = {
        key
        for key, post in _read_deduplicated_posts(odd_dir).items()
        if _is_english(post)
    }
    training_rows = rows(select_training_posts(posts, labels).select("id"))
    assert [key for (key,) in training_rows] == sorted(train_ids & english_ids)


def test_stream_scores_with_saved_model_and_rejects_different_model_on_restart(
    spark, trained, odd_dir, options, tmp_path
):
    posts = stream_table(spark, odd_dir, "posts")
    job = start_learned_negative_board(posts, options, str(trained[0] / "model"))
    predictions = rows(job.result())
    tagged_posts = [
        p for p in read_rows(odd_dir, "posts") if _is_english(p) and "#" in p["text"]
    ]
    assert [row[:3] for row in predictions] == sorted(
        (post["id"], post["received_at"], _extract_hashtags(post["text"]))
        for post in tagged_posts
    )
    counts = Counter(
        tag for *_, tags, is_negative in predictions if is_negative for tag in tags
    )
    board = spark.read.parquet(job.path_of("board")).drop("version")
    assert dict(rows(board)) == {tag: counts[tag] for tag in _top_k(counts, 10)}

    resumed_job = start_learned_negative_board(
        posts, options, str(trained[0] / "model")
    )
    assert rows(resumed_job.result()) == predictions
    single_class_df = make_posts_df(spark, ["bad"]).withColumn("rating", lit(-1))
    SentimentModel.train(single_class_df).save(str(tmp_path / "other"))
    with pytest.raises(ValueError, match="another model"):
        start_learned_negative_board(posts, options, str(tmp_path / "other"))


def test_learned_polarity_signs_match_lexicon(spark, medium_dir, tmp_path):
    table_names = ("posts", "sentiment_labels", "lexicon")
    inputs = [read_table(spark, medium_dir, name) for name in table_names]
    learned = rows(extend_lexicon(*inputs, str(tmp_path)))
    labels = _read_labels(medium_dir)
    counts = Counter(
        word
        for key, post in _read_deduplicated_posts(medium_dir).items()
        if _is_english(post) and key in labels and not labels[key]["held_out"]
        for word in set(re.findall("[a-z]+(?:'[a-z]+)?", post["text"].lower()))
    )
    assert [row[:2] for row in learned] == sorted(
        item for item in counts.items() if item[1] >= 5
    )
    assert all(-1 <= polarity <= 1 for *_, polarity in learned)
    sign_matches = [known * polarity > 0 for *_, known, polarity in learned if known]
    assert len(sign_matches) >= 30 and np.mean(sign_matches) >= 0.75
    new_words = rows(spark.read.parquet(str(tmp_path)).select("word"))
    assert new_words == [(word,) for word, _, known, _ in learned if known is None]


def test_suggestions_match_brute_force_top_k(spark):
    rng = random.Random(3)

    def sample_tokens(prefix, count):
        return {f"{prefix}{int(rng.paretovariate(0.5)) % 60}" for _ in range(count)}

    texts = [
        " ".join(sorted(sample_tokens("w", 6) | sample_tokens("#t", 2) | {f"u{n}"}))
        for n in range(800)
    ]
    suggester = TagSuggester(make_posts_df(spark, texts))
    queries = [sample_tokens("w", 9) for _ in range(100)]
    query_scores = [Counter() for _ in queries]
    for word, tag, evidence in suggester.evidence.collect():
        for words, scores in zip(queries, query_scores):
            scores[tag] += evidence * (word in words or word == "*")
    actual = rows(
        suggester.suggest(
            make_posts_df(spark, [" ".join(words) for words in queries]), k=8
        )
    )
    top_scores = [
        value for scores in query_scores for _, value in scores.most_common(8)
    ]
    assert [query_scores[key][tag] for key, _, tag in actual] == pytest.approx(
        top_scores
    )


def _random_texts(rng, count, words, tags):
    """Generate `count` texts, each sampling `words` of 300 words and `tags` of 200 hashtags."""
    return [
        " ".join(f"w{n}" for n in rng.sample(range(300), words))
        + "".join(f" #t{n}" for n in rng.sample(range(200), tags))
        for _ in range(count)
    ]


def test_frequent_word_tag_pairs_are_not_shuffled(spark):
    posts = make_posts_df(spark, _random_texts(random.Random(4), 400, words=40, tags=5))
    suggester, shuffled_rows = measure_shuffled_rows(spark, lambda: TagSuggester(posts))
    assert 0 < shuffled_rows < suggester.evidence.count() / 2


def test_suggestions_are_exact_with_low_depth_and_broadcast_limits(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "_FIRST_DEPTH", 4)
    monkeypatch.setattr(suggestions, "_BROADCAST_WORDS", 50)
    monkeypatch.setattr(suggestions, "_BROADCAST_LEADERS", 100)
    rng = random.Random(6)
    hot_tag_texts = [
        f"{text} #hot" for text in _random_texts(rng, 300, words=5, tags=0)
    ]
    suggester = TagSuggester(
        make_posts_df(spark, hot_tag_texts + _random_texts(rng, 400, words=10, tags=3))
    )
    queries = _random_texts(rng, 40, words=8, tags=0) + _random_texts(
        rng, 2, words=250, tags=0
    )
    evidence = suggester.evidence.collect()
    expected = []
    for text in queries:
        words, scores = {"*", *text.split()}, Counter()
        for word, tag, value in evidence:
            scores[tag] += value * (word in words)
        expected += sorted(scores, key=lambda tag: (-round(scores[tag], 10), tag))[:3]
    assert [
        tag for *_, tag in rows(suggester.suggest(make_posts_df(spark, queries)))
    ] == expected


def test_suggestions_use_words_and_ignore_existing_tags(spark):
    suggester = TagSuggester(
        make_posts_df(spark, ["goal #sport"] * 20 + ["vote #news"] * 30 + [None])
    )
    suggested = suggester.suggest(
        make_posts_df(spark, ["a goal #news", "#goal #sport", ""])
    )
    assert [tag for *_, tag in rows(suggested)] == [
        "#sport",
        "#news",
        *["#news", "#sport"] * 2,
    ]


def test_viral_text_gets_its_tag_without_biasing_other_suggestions(spark):
    other_texts = [f"the goal {n} #sport" for n in range(40)] + [
        f"a vote {n} #news" for n in range(30)
    ]
    suggester = TagSuggester(
        make_posts_df(spark, ["a goal #viral"] * 2000 + other_texts)
    )
    suggested = suggester.suggest(
        make_posts_df(spark, ["a goal", "what goal", "vote"]), k=1
    )
    assert [tag for *_, tag in rows(suggested)] == ["#viral", "#sport", "#news"]


def test_forecast_does_not_leak_current_or_future_hours(spark):
    def run_forecast(count_from_hour_50):
        series = [
            (tag, hour, hour % 7 if hour < 50 else count_from_hour_50)
            for tag in "ab"
            for hour in range(60)
        ]
        forecast_df = forecast_hourly(
            spark.createDataFrame(series, ["hashtag", "hour", "actual"])
        )
        return rows(forecast_df.filter("hour <= 50").drop("actual"))

    assert run_forecast(0) == run_forecast(1000)


def test_decades_old_post_counts_as_one_hour_of_history(spark):
    posts = make_df(
        spark, "posts", [{"ts": at(days=-19_000), "text": "#a " * 50}, {"ts": at()}]
    )
    forecasts = rows(backtest_last_day(posts))
    assert len(forecasts) == 24 and forecasts[0][3] >= 50


def _assert_hotspots(hotspots, coords):
    points = np.array(
        [p for p in coords if None not in p and abs(p[0]) <= 180 and abs(p[1]) <= 90]
    )
    centroids = [row[1:3] for row in hotspots]
    assert len(centroids) == min(
        20, len(np.unique(points, axis=0))
    ) and centroids == sorted(centroids)
    sq_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(2)
    for index, (hotspot_id, lon, lat, count, *bbox) in enumerate(hotspots):
        members = points[sq_distances.argmin(1) == index]
        assert (hotspot_id, count, bbox) == (
            index + 1,
            len(members),
            [*members.min(0), *members.max(0)],
        )
        assert np.linalg.norm(members.mean(0) - (lon, lat)) <= 0.5
    assert (
        sq_distances.min(1).sum()
        <= 0.03 * ((points - points.mean(0)) ** 2).sum() + 1e-20
    )


@pytest.mark.parametrize("seed", range(10))
def test_hotspots_recover_twenty_clusters_on_grid(spark, seed):
    rng = np.random.default_rng(seed)
    true_centroids = [(30 * x - 60, 30 * y - 45) for x in range(5) for y in range(4)]
    cluster_sizes = rng.integers(20, 900, len(true_centroids)) if seed % 2 == 0 else 300
    coords = rng.normal(np.repeat(true_centroids, cluster_sizes, axis=0), 5.5).tolist()
    posts = make_df(spark, "posts", [{"lon": lon, "lat": lat} for lon, lat in coords])
    _assert_hotspots(rows(find_hotspots(posts)), coords)


@pytest.mark.parametrize(
    "places",
    [
        [(0.01, 0.02)] * 3 + [(None, 1.0), (181.0, 0.0)],
        [(n * 1e-6, 0.0) for n in range(25)] + [(180.0, -90.0)] * 2,
    ],
    ids=["one place", "nearly equal places"],
)
def test_hotspots_with_few_distinct_locations(spark, places):
    posts = make_df(spark, "posts", [{"lon": lon, "lat": lat} for lon, lat in places])
    _assert_hotspots(rows(find_hotspots(posts)), places)
