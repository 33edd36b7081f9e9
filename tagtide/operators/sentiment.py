"""Sentiment scoring for posts, using a lexicon or a user-defined function.

Lexicon scoring follows Taboada et al., "Lexicon-Based Methods for Sentiment Analysis" (2011):

* a lexicon word's score is its polarity;
* an intensifier directly before it multiplies the score, which is clamped to [-1, 1];
* a negator directly before the word, or before its intensifier, multiplies the score by -0.5;
* a text's polarity is the mean score and its subjectivity the mean subjectivity of those words.

Scores are summed as integers and divided once, so scores that cancel out give exactly 0.
"""

import json
import zlib
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    crc32,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    pandas_udf,
    struct,
    transform,
    when,
)

from tagtide.functions.text import words
from tagtide.operators.distribution import (
    BROADCAST_LIMIT_SETTING,
    is_broadcastable,
    with_computed,
)

# A scorer adds ``polarity`` and ``subjectivity`` to a DataFrame with a ``text`` column.
Scorer = Callable[[DataFrame], DataFrame]

NEGATORS = ("not", "no", "never")

# Lexicon values are stored as fixed-point hundredths. A word's score is a product of two of them
# and may be halved, so ``SCORE_SCALE`` represents a score of 1.
_FIXED_POINT_SCALE = 100
SCORE_SCALE = 2 * _FIXED_POINT_SCALE * _FIXED_POINT_SCALE

_ENTRY_FIELDS = ("polarity", "subjectivity", "factor", "negates")
_ENTRY_TYPE = "STRUCT<polarity: INT, subjectivity: INT, factor: INT, negates: BOOLEAN>"


def _to_fixed_point(col_name: str) -> Column:
    return F.round(col(col_name) * _FIXED_POINT_SCALE).cast("int").alias(col_name)


class Lexicon:
    """A lookup of sentiment words and intensifiers, built once and reused across batches.

    The lexicon is embedded in the query plan, so scoring is a shuffle-free projection on a table
    or a stream. Its size is checked first, and it is rejected if it exceeds the broadcast limit.
    """

    def __init__(
        self,
        polarities: DataFrame,
        intensifiers: DataFrame,
        negators: Sequence[str] = NEGATORS,
    ):
        negators_df = polarities.sparkSession.range(1, numPartitions=1).select(
            explode(lit(list(negators)).cast("array<string>")).alias("word"),
            lit(True).alias("negates"),
        )
        entries = (
            polarities.select(
                "word", _to_fixed_point("polarity"), _to_fixed_point("subjectivity")
            )
            .unionByName(intensifiers.select("word", _to_fixed_point("factor")), True)
            .unionByName(negators_df, True)
            .dropna(subset=["word"])
            .coalesce(1)
        )
        if not is_broadcastable(entries):
            raise ValueError(
                f"the lexicon is larger than {BROADCAST_LIMIT_SETTING} allows"
            )
        self._entry_of = _build_lookup(entries.collect())

    def with_word_scores(self, df: DataFrame) -> DataFrame:
        """Add ``word_scores``: a ``(word, score, subjectivity)`` for every occurrence of a lexicon
        word in ``text``. ``score`` is scaled by ``SCORE_SCALE`` and ``subjectivity`` by 100.
        """
        tokenized = df.withColumn("_words", words("text"))
        with_entries = tokenized.withColumn(
            "_entries", transform("_words", self._entry_of)
        )
        scores = array_compact(transform("_entries", _word_score))
        return with_computed(with_entries, "word_scores", scores).select(
            *df.columns, "word_scores"
        )

    def __call__(self, df: DataFrame) -> DataFrame:
        """Add ``polarity`` and ``subjectivity``: 0 without lexicon words, null for null text."""
        scored = self.with_word_scores(df)
        return scored.withColumns(
            {
                "polarity": polarity(),
                "subjectivity": _mean("subjectivity", _FIXED_POINT_SCALE),
            }
        ).drop("word_scores")


def _build_lookup(rows: list) -> Callable[[Column], Column]:
    # Spark scans a map literal linearly, so hash the words into many small buckets.
    buckets = [{} for _ in range(len(rows) // 2 + 1)]
    for row in rows:
        entry = buckets[zlib.crc32(row.word.encode()) % len(buckets)].setdefault(
            row.word, {}
        )
        entry.update(
            {name: row[name] for name in _ENTRY_FIELDS if row[name] is not None}
        )
    hash_table = from_json(
        lit(json.dumps(buckets)), f"ARRAY<MAP<STRING, {_ENTRY_TYPE}>>"
    )

    def lookup_entry(word: Column) -> Column:
        return get(hash_table, (crc32(word.cast("binary")) % len(buckets)).cast("int"))[
            word
        ]

    return lookup_entry


def _word_score(entry: Column, position: Column) -> Column:
    prev = get("_entries", position - 1)
    prev2 = get("_entries", position - 2)
    limit = lit(_FIXED_POINT_SCALE * _FIXED_POINT_SCALE)
    intensified = entry.polarity * coalesce(prev.factor, lit(_FIXED_POINT_SCALE))
    is_negated = prev.negates | (prev.factor.isNotNull() & prev2.negates)
    score = least(greatest(intensified, -limit), limit) * when(
        is_negated, -1
    ).otherwise(2)
    return when(
        entry.polarity.isNotNull(),
        struct(
            get("_words", position).alias("word"),
            score.alias("score"),
            entry.subjectivity.alias("subjectivity"),
        ),
    )


def _mean(field: str, scale: int) -> Column:
    values = col("word_scores")[field]
    total = aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
    return total / (greatest(array_size(values), lit(1)).cast("bigint") * scale)


def polarity() -> Column:
    """Compute a row's polarity from its ``word_scores``."""
    return _mean("score", SCORE_SCALE)


def function_scorer(score_text: Callable[[str], float | tuple[float, float]]) -> Scorer:
    """Build a scorer that calls ``score_text`` on the executors, once per distinct text in a batch.

    The function returns a polarity, or a polarity and a subjectivity. If it raises, the text gets
    null scores, the exception's class name in ``scorer_error`` and its ``repr`` in
    ``scorer_message``, and the job continues.
    """

    def try_score(text: str) -> tuple:
        try:
            scores = score_text(text)
            if isinstance(scores, tuple):
                return float(scores[0]), float(scores[1]), None, None
            return float(scores), None, None, None
        except Exception as error:
            return None, None, type(error).__name__, repr(error)

    fields = {
        "polarity": "DOUBLE",
        "subjectivity": "DOUBLE",
        "scorer_error": "STRING",
        "scorer_message": "STRING",
    }

    @pandas_udf(", ".join(map(" ".join, fields.items())))
    def score_udf(texts: pd.Series) -> pd.DataFrame:
        results_by_text = {text: try_score(text) for text in texts.dropna().unique()}
        rows = [results_by_text.get(text, (None,) * len(fields)) for text in texts]
        return pd.DataFrame(rows, columns=list(fields))

    return lambda df: with_computed(df, "_verdict", score_udf("text")).select(
        *df.columns, "_verdict.*"
    )


def score_sentiment(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``polarity`` and ``subjectivity`` using a ``Lexicon`` or any other scorer."""
    return scorer(posts)


def filter_negative(scored: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Return the scored posts whose polarity is strictly below ``threshold``."""
    return scored.where(col("polarity") < threshold)
