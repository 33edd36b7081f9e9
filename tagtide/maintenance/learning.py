"""Training jobs that learn from rated posts and save artifacts for downstream jobs."""

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagtide.models.sentiment import (
    SentimentModel,
    held_out_accuracy,
    learn_polarities,
    select_training_posts,
    with_ratings,
)
from tagtide.storage.files import HadoopDirectory
from tagtide.storage.tables import SnapshotTable
from tagtide.storage.workspace import materialize

_log = logging.getLogger(__name__)

RATED_ARCHIVE_SCHEMA = (
    "id BIGINT, rating INT, held_out BOOLEAN, predicted INT, p_negative DOUBLE"
)
NEW_WORDS_SCHEMA = "word STRING, polarity DECIMAL(3,2), post_count BIGINT"


def train_and_rate(posts: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Train a sentiment model and predict a rating for every English post.

    Writes ``model``, ``ratings`` and ``accuracy.json`` (metrics on the held-out posts) to
    ``output``, which must be a new directory.
    """
    output_dir = HadoopDirectory(posts.sparkSession, output)
    model = SentimentModel.train(select_training_posts(posts, labels))
    model.save(output_dir.path_of("model"))
    ratings_table = SnapshotTable(
        posts.sparkSession, output_dir.path_of("ratings"), RATED_ARCHIVE_SCHEMA
    )
    ratings_table.replace(model.predict(with_ratings(posts, labels)))
    metrics_json = json.dumps(held_out_accuracy(ratings_table.read()))
    output_dir.write_text("accuracy.json", metrics_json)
    _log.info("sentiment model at %s: %s", output, metrics_json)
    return ratings_table.read()


def extend_lexicon(
    posts: DataFrame, labels: DataFrame, lexicon: DataFrame, output: str
) -> DataFrame:
    """Learn word polarities and write the words missing from the lexicon to ``output``.

    Returns all learned words, with the lexicon's ``known_polarity`` for comparison.
    """
    known_words = lexicon.select(
        "word", col("polarity").cast("double").alias("known_polarity")
    )
    learned_words = materialize(
        learn_polarities(select_training_posts(posts, labels))
        .join(known_words, "word", "left")
        .select("word", "post_count", "known_polarity", "learned_polarity")
    )
    new_words = learned_words.filter(col("known_polarity").isNull())
    polarity = col("learned_polarity").cast("decimal(3,2)")
    new_words_table = SnapshotTable(posts.sparkSession, output, NEW_WORDS_SCHEMA)
    new_words_table.replace(new_words.withColumn("polarity", polarity))
    return learned_words
