"""Sentiment classifier and word polarities, both learned from human ratings."""

from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    replace,
    transform,
    when,
    zeroifnull,
)

from tagtide.functions.text import words
from tagtide.models.features import hashed_term_stages
from tagtide.operators.deliveries import rated_posts
from tagtide.operators.distribution import with_computed
from tagtide.operators.filters import english_texts
from tagtide.operators.sentiment import NEGATORS
from tagtide.storage.workspace import materialize

RATINGS = (-1, 0, 1)

_NEGATION_MARKER = "!"
_NEGATED_WEIGHT = -0.5
_MAX_ITERATIONS = 1000


def with_ratings(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return deduplicated English posts with ``rating`` and ``held_out``, both null if unrated."""
    return english_texts(rated_posts(posts, labels, "left"))


def select_training_posts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return deduplicated, rated English posts, excluding the held-out set."""
    return english_texts(rated_posts(posts, labels.filter(~col("held_out"))))


def _with_terms(df: DataFrame) -> DataFrame:
    """Add ``terms``: the text's distinct words, marked if a negator is one or two words earlier."""

    def mark_negation(word: Column, position: Column) -> Column:
        prev_word, second_prev_word = (
            get("_words", position - offset) for offset in (1, 2)
        )
        is_negated = prev_word.isin(*NEGATORS) | second_prev_word.isin(*NEGATORS)
        return when(is_negated, concat(lit(_NEGATION_MARKER), word)).otherwise(word)

    tokenized = with_computed(df, "_words", coalesce(words("text"), array()))
    return tokenized.withColumn(
        "terms", array_distinct(transform("_words", mark_negation))
    ).drop("_words")


class SentimentModel:
    """Multinomial logistic regression over negation-aware bag-of-words features."""

    def __init__(self, pipeline_model: PipelineModel):
        self._fitted = pipeline_model

    @classmethod
    def train(
        cls,
        labeled_posts: DataFrame,
        l2_penalty: float = 2.0,
        num_features: int = 1 << 18,
        tolerance: float = 1e-3,
    ) -> Self:
        """Train a model on the ``text`` and ``rating`` columns.

        ``l2_penalty`` applies to the total loss, so its effect weakens as the training set grows.
        All terms are used, hashed into ``num_features`` buckets. Training runs until the loss
        converges to within ``tolerance``.
        """
        # Add one synthetic example per rating, with a term that no real text contains, so all
        # three classes are present however small or imbalanced the training set is.
        synthetic_examples = labeled_posts.sparkSession.range(
            len(RATINGS), numPartitions=1
        ).select(array(lit(_NEGATION_MARKER)).alias("terms"), col("id").alias("label"))
        real_examples = _with_terms(labeled_posts.filter(col("rating").isin(*RATINGS)))
        examples = materialize(
            synthetic_examples.union(
                real_examples.select("terms", col("rating") - RATINGS[0])
            )
        )
        classifier = LogisticRegression(
            family="multinomial",
            regParam=l2_penalty / examples.count(),
            standardization=False,
            tol=tolerance,
            maxIter=_MAX_ITERATIONS,
        )
        pipeline_model = Pipeline(
            stages=[*hashed_term_stages("terms", num_features), classifier]
        ).fit(examples)
        if pipeline_model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
            raise RuntimeError(f"the model did not settle to within {tolerance}")
        return cls(pipeline_model)

    @property
    def identity(self) -> str:
        """Unique ID of this training run, preserved across save and load."""
        return self._fitted.uid

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self._fitted.save(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` rating of ``text`` and ``p_negative``, the probability of -1."""
        scored = self._fitted.transform(_with_terms(df))
        probabilities = col("_chances")
        argmax_position = array_position(probabilities, array_max(probabilities)).cast(
            "int"
        )
        return with_computed(scored, "_chances", vector_to_array("probability")).select(
            *df.columns,
            element_at(lit(list(RATINGS)), argmax_position).alias("predicted"),
            probabilities[0].alias("p_negative"),
        )


def held_out_accuracy(predictions: DataFrame) -> dict:
    """Return the post count, accuracy and majority-class baseline for the held-out set."""
    counts_by_rating = (
        predictions.filter("held_out")
        .groupBy("rating")
        .agg(
            count("*").alias("posts"),
            count_if(col("predicted") == col("rating")).alias("right"),
        )
    )
    metrics = counts_by_rating.agg(
        zeroifnull(F.sum("posts")).alias("held_out_posts"),
        (F.sum("right") / F.sum("posts")).alias("accuracy"),
        (F.max("posts") / F.sum("posts")).alias("commonest_share"),
    )
    return metrics.first().asDict()


def learn_polarities(
    labeled_posts: DataFrame, min_posts: int = 5, shrinkage: float = 2.0
) -> DataFrame:
    """Return ``(word, post_count, learned_polarity)`` for words in at least ``min_posts`` posts.

    A word's polarity is the mean deviation of its posts' ratings from the global mean, shrunk
    toward 0 by a prior equivalent to ``shrinkage`` average posts. A negated occurrence has half
    the weight and the opposite sign.
    """
    examples = materialize(_with_terms(labeled_posts).select("terms", "rating"))
    residual = col("rating") - lit(examples.agg(avg("rating")).first()[0])
    non_negated_terms = F.filter(
        "terms", lambda term: ~term.startswith(_NEGATION_MARKER)
    )
    # A word that appears in a post both with and without negation counts once, as non-negated.
    negated_duplicates = transform(
        non_negated_terms, lambda word: concat(lit(_NEGATION_MARKER), word)
    )
    weight = when(col("term").startswith(_NEGATION_MARKER), _NEGATED_WEIGHT).otherwise(
        1.0
    )
    slope = F.sum(weight * residual) / (F.sum(weight * weight) + shrinkage)
    return (
        examples.withColumn("term", explode(array_except("terms", negated_duplicates)))
        .groupBy(replace("term", lit(_NEGATION_MARKER)).alias("word"))
        .agg(
            count("*").alias("post_count"),
            least(greatest(slope, lit(-1.0)), lit(1.0)).alias("learned_polarity"),
        )
        .filter(col("post_count") >= min_posts)
    )
