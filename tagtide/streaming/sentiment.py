"""Streaming sentiment analysis of posts: lexicon-based by area and model-based by hashtag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode

from tagtide.functions.clock import utc_date
from tagtide.functions.text import has_hash, hashtags
from tagtide.models.sentiment import SentimentModel
from tagtide.operators.boards import HASHTAGS
from tagtide.operators.counting import sum_by
from tagtide.operators.distribution import repartition_if_few_splits
from tagtide.operators.filters import english_texts
from tagtide.operators.sentiment import Scorer
from tagtide.operators.spatial import AreaIndex
from tagtide.sinks.publishers import Publisher, console_sink
from tagtide.storage.files import HadoopDirectory
from tagtide.streaming.boards import start_board_sink
from tagtide.streaming.partials import start_upsert_sink
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions

PREDICTIONS_SCHEMA = (
    "id BIGINT, received_at TIMESTAMP, hashtags ARRAY<STRING>, is_negative BOOLEAN"
)

_MODEL_ID_FILE = "_model"


def start_area_sentiment(
    posts: DataFrame, options: StreamingJobOptions, areas: DataFrame, scorer: Scorer
) -> StreamingJob:
    """Maintain ``area_days``: total and negative English post counts per area and UTC day."""
    job = StreamingJob(posts.sparkSession, "area_sentiment", options)
    area_index = AreaIndex(areas)
    geotagged_posts = english_texts(posts).dropna(subset=["ts", "lon", "lat"])

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return (
            area_index.locate(scorer(repartition_if_few_splits(batch)))
            .groupBy("area_id", utc_date("ts").alias("post_day"))
            .agg(
                count("*").alias("row_count"),
                count_if(col("polarity") < 0).alias("negative_count"),
            )
        )

    area_days_table = start_upsert_sink(
        job,
        "area_days",
        geotagged_posts.select("ts", "lon", "lat", "text"),
        aggregate_batch,
        merge=lambda df: sum_by(df, ["area_id", "post_day"]),
    )
    negative_share = col("negative_count") / col("row_count")
    return job.returning(
        lambda: area_days_table.read().withColumn("negative_share", negative_share)
    )


def _ensure_same_model(job: StreamingJob, model: SentimentModel) -> None:
    output_dir = HadoopDirectory(job.spark, job.options.output)
    stored_model_id = output_dir.read_text(_MODEL_ID_FILE)
    if stored_model_id is None:
        output_dir.write_text(_MODEL_ID_FILE, model.identity)
    elif stored_model_id != model.identity:
        raise ValueError(
            f"the verdicts in {output_dir.path} were made by another model"
        )


def start_learned_negative_board(
    posts: DataFrame,
    options: StreamingJobOptions,
    model_path: str,
    publishers: Sequence[Publisher] = (console_sink,),
) -> StreamingJob:
    """Maintain ``board``: the top hashtags in posts that a saved model classifies as negative.

    Predictions for all English posts containing a ``#`` are appended to ``verdicts``, which is
    the job's result. Resuming with a different model fails, as its scores are not comparable.
    """
    job = StreamingJob(posts.sparkSession, "learned_negative_board", options)
    model = SentimentModel.load(model_path)
    _ensure_same_model(job, model)
    predictions_table = job.append_table("verdicts", PREDICTIONS_SCHEMA)

    def classify(df: DataFrame) -> DataFrame:
        return model.predict(df).withColumns(
            {"hashtags": hashtags("text"), "is_negative": col("predicted") < 0}
        )

    tagged_posts = (
        english_texts(posts)
        .filter(has_hash("text"))
        .select("id", "received_at", "text")
    )
    negative_tags = (
        classify(tagged_posts)
        .filter("is_negative")
        .select(explode("hashtags").alias("hashtag"))
    )
    with job.side_by_side():
        job.run_batches(
            "rate",
            tagged_posts,
            lambda batch, batch_id: predictions_table.append(
                classify(repartition_if_few_splits(batch)), batch_id
            ),
        )
        start_board_sink(job, negative_tags, HASHTAGS, publishers)
    return job.returning(predictions_table.read)
