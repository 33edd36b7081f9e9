"""Sentiment reports: negativity by hashtag, term and word, and scorer evaluation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    signum,
    when,
)

from tagtide.functions.clock import utc_date
from tagtide.functions.text import has_hash, hashtags
from tagtide.operators.boards import HASHTAGS
from tagtide.operators.counting import count_by, first_per_group
from tagtide.operators.deliveries import rated_posts
from tagtide.operators.filters import english_texts
from tagtide.operators.routing import match_terms, tracked_terms
from tagtide.operators.sentiment import SCORE_SCALE, Lexicon, Scorer, polarity
from tagtide.storage.workspace import materialize


def _english_posts_with_hashtags(posts: DataFrame) -> DataFrame:
    return english_texts(posts).filter(has_hash("text"))


def sentiment_by_hashtag(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Count the total, negative and positive English posts for each hashtag."""
    score = col("polarity")
    return (
        scorer(_english_posts_with_hashtags(posts))
        .withColumn("hashtag", explode(array_distinct(hashtags("text"))))
        .groupBy("hashtag")
        .agg(
            count("*").alias("row_count"),
            count_if(score < 0).alias("negative_count"),
            count_if(score > 0).alias("positive_count"),
            avg(when(score < 0, score)).alias("mean_negative"),
        )
    )


def term_negativity(
    posts: DataFrame, subscriptions: DataFrame, scorer: Scorer
) -> DataFrame:
    """Count the total and negative English posts that match each tracked term per day."""
    terms = tracked_terms(subscriptions).select("term").distinct()
    return (
        match_terms(scorer(english_texts(posts).dropna(subset=["ts"])), terms)
        .groupBy("term", utc_date("ts").alias("post_day"))
        .agg(
            count("*").alias("match_count"),
            count_if(col("polarity") < 0).alias("negative_count"),
        )
    )


def most_negative_words(
    posts: DataFrame, lexicon: Lexicon, words_per_tag: int = 5
) -> DataFrame:
    """Return the words with the lowest total score for each top hashtag in negative posts."""
    negative_posts = materialize(
        lexicon.with_word_scores(_english_posts_with_hashtags(posts))
        .filter(polarity() < 0)
        .select(hashtags("text").alias("tags"), "word_scores")
    )
    top_hashtags = HASHTAGS.leaders(
        count_by(negative_posts.withColumn("hashtag", explode("tags")), "hashtag")
    )
    word_totals = (
        negative_posts.withColumn("hashtag", explode(array_distinct("tags")))
        .join(broadcast(top_hashtags), "hashtag", "left_semi")
        .select("hashtag", inline("word_scores"))
        .groupBy("hashtag", "word")
        .agg(count("*").alias("word_count"), F.sum("score").alias("units"))
    )
    return first_per_group(
        word_totals, ["hashtag"], ["units", "word"], words_per_tag
    ).select(
        "hashtag",
        "place",
        "word",
        "word_count",
        (col("units") / SCORE_SCALE).alias("score_sum"),
    )


def rating_confusion_matrix(
    posts: DataFrame, labels: DataFrame, scorer: Scorer
) -> DataFrame:
    """Compute the confusion matrix of human ratings against the sign of the scorer's polarity."""
    counts = (
        scorer(english_texts(rated_posts(posts, labels)))
        .groupBy("rating", signum("polarity").cast("int").alias("predicted"))
        .agg(count("*").alias("post_count"))
    )
    rating_total = F.sum("post_count").over(Window.partitionBy("rating"))
    return counts.withColumn("share", col("post_count") / rating_total)
