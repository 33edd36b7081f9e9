"""Sentiment queries for posts, hashtags, areas and tracked terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.operators.sentiment import (
    filter_negative,
    function_scorer,
    score_sentiment,
)
from tagtide.plans.inputs import read_lexicon, read_repartitioned
from tagtide.reports import sentiment
from tagtide.sources.tables import read_table, stream_table
from tagtide.streaming.runner import StreamingJobOptions
from tagtide.streaming.sentiment import start_area_sentiment

# Polarities of common emoji, used by the example custom scorer.
EMOJI_POLARITIES = {
    "😡": -0.9,
    "💔": -0.8,
    "😢": -0.7,
    "👎": -0.6,
    "🌧": -0.3,
    "💤": -0.2,
    "🔥": 0.4,
    "🙂": 0.5,
    "👍": 0.6,
    "🎉": 0.8,
    "❤": 0.9,
}


def emoji_polarity(text: str) -> float:
    """Return the mean polarity of a text's emoji (example language-independent custom scorer)."""
    polarities = [EMOJI_POLARITIES[char] for char in text if char in EMOJI_POLARITIES]
    return round(sum(polarities) / len(polarities), 6) if polarities else 0.0


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the polarity and subjectivity of every archived post."""
    scored = score_sentiment(
        read_repartitioned(spark, data_dir, "posts"), read_lexicon(spark, data_dir)
    )
    is_negative = (col("polarity") < 0).alias("is_negative")
    return scored.select("id", "received_at", "polarity", "subjectivity", is_negative)


def plugin_scorer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts scored as negative by a custom scorer, here ``emoji_polarity``."""
    scored = score_sentiment(
        read_table(spark, data_dir, "posts"), function_scorer(emoji_polarity)
    )
    return filter_negative(scored).select("id", "received_at", "text", "polarity")


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of English posts by hashtag."""
    posts = read_repartitioned(spark, data_dir, "posts")
    return sentiment.sentiment_by_hashtag(posts, read_lexicon(spark, data_dir))


def area_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of negative posts per area and day."""
    return start_area_sentiment(
        stream_table(spark, data_dir, "posts"),
        StreamingJobOptions.one_off(spark),
        read_table(spark, data_dir, "areas"),
        read_lexicon(spark, data_dir),
    ).result()


def watch_term_negativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and negative mentions per tracked term and day."""
    return sentiment.term_negativity(
        read_repartitioned(spark, data_dir, "posts"),
        read_table(spark, data_dir, "subscriptions"),
        read_lexicon(spark, data_dir),
    )


def negative_word_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words with the lowest total score for each top negative hashtag."""
    posts = read_repartitioned(spark, data_dir, "posts")
    return sentiment.most_negative_words(posts, read_lexicon(spark, data_dir))


def lexicon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of lexicon predictions against human ratings."""
    return sentiment.rating_confusion_matrix(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "sentiment_labels"),
        read_lexicon(spark, data_dir),
    )
