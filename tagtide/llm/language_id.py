"""Word-based language identification with backoff to character n-grams.

A word seen in the training data of any language is scored by its log frequency in each language.
An out-of-vocabulary word gets the mean score of its known character 5-grams, backing off to
4-grams and so on down to unigrams if none are known. This follows Jauhiainen et al., "HeLI, a
Word-Based Backoff Method for Language Identification" (2016).

Words are lowercased runs of letters and combining marks.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from tagtide.llm.batches import (
    broadcast_with_worker_cache,
    expand_ranges,
    slice_by_bytes,
)
from tagtide.llm.corpus import sanitize_utf8
from tagtide.llm.hashing import RollingHash
from tagtide.llm.joins import join_with_prefilter
from tagtide.storage.workspace import materialize, scratch_scope

UNDETERMINED = "und"

_WHOLE_WORD_LEVEL = 0
_BACKOFF_LEVELS = (_WHOLE_WORD_LEVEL, 5, 4, 3, 2, 1)
# Pseudocount for features unseen in a language, relative to the largest training set.
_SMOOTHING_COUNT = 0.1
# Minimum vocabulary coverage of a text, as a fraction of the expected coverage for its language.
_MIN_FIT = 0.5
_BLOCK_BYTES = 1 << 19
_SPACE = ord(" ")


class LanguageModel:
    """Word and n-gram frequencies per language. Create with ``train_language_model``."""

    def __init__(self, spark: SparkSession, counts: pd.DataFrame):
        codes, names = pd.factorize(counts["lang"], sort=True)
        self.languages: list[str] = list(names)
        encoded = counts.assign(lang=codes)
        arrays = {
            level: _build_level_arrays(encoded[encoded["level"] == level])
            for level in _BACKOFF_LEVELS
        }
        self._levels = broadcast_with_worker_cache(spark, arrays, _index_levels)
        # Good-Turing estimate: the out-of-vocabulary rate equals the singleton rate in training.
        word_counts = encoded[encoded["level"] == _WHOLE_WORD_LEVEL]
        singletons = np.bincount(word_counts["lang"], word_counts["n"] == 1, len(names))
        self._usual_shares = 1 - singletons / np.bincount(
            word_counts["lang"], word_counts["n"], len(names)
        )

    def identify(self, text: Column | str) -> Column:
        """Predict ``struct(lang, score)`` for an entire text, using only the text itself.

        ``score`` is the confidence in ``lang``, from 0 to 1. Ties are broken by language name in
        ascending order. Returns ``und`` with a score of 0 if the text is null or has no letters,
        or if the model has no languages.
        """
        levels, languages = self._levels, self.languages

        @arrow_udf("lang string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            hasher = RollingHash()
            blocks = (
                _TokenizedBlock(texts[chunk], hasher)
                for chunk in slice_by_bytes(texts, _BLOCK_BYTES)
            )
            return pa.concat_arrays(
                [_predict_languages(block, levels(), languages) for block in blocks]
            )

        if not languages:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        return identify_language(sanitize_utf8(text))

    def recognises(self, text: Column | str, min_score: float) -> Column:
        """Check that a text's best language scores at least ``min_score`` and covers its words.

        The score only ranks the trained languages, so coverage is checked separately. A text fails
        if most of its words contain no known letter, or if its vocabulary coverage is significantly
        below half the expected coverage for its language.
        """
        levels = self._levels
        expected_coverage = self._usual_shares

        @arrow_udf("boolean")
        def recognise_language(texts: pa.Array) -> pa.Array:
            hasher = RollingHash()
            blocks = (
                _TokenizedBlock(texts[chunk], hasher)
                for chunk in slice_by_bytes(texts, _BLOCK_BYTES)
            )
            return pa.concat_arrays(
                [
                    _is_known_language(block, levels(), expected_coverage, min_score)
                    for block in blocks
                ]
            )

        return recognise_language(sanitize_utf8(text)) if self.languages else lit(False)


def train_language_model(
    labelled: DataFrame, rows_per_language: int = 2000, sample_bytes: int = 32 << 20
) -> LanguageModel:
    """Train a model on a bounded sample of the rows that have both ``text`` and ``lang``.

    Distinct, untruncated texts are sampled by hash: at most ``rows_per_language`` per language
    and ``sample_bytes`` in total, split evenly across languages. These limits also bound the size
    of the broadcast model. Rows labelled ``und`` are excluded.
    """
    with scratch_scope():
        sample = _sample_training_texts(labelled, rows_per_language, sample_bytes)
        counts = sample.mapInArrow(
            _count_features, "lang string, level int, feature long, n long"
        )
        totals = counts.groupBy("level", "feature", "lang").agg(F.sum("n").alias("n"))
        return LanguageModel(labelled.sparkSession, totals.toArrow().to_pandas())


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows recognised as a trained language with a score of at least ``min_score``.

    A model with no languages cannot classify, so only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return docs.where(model.recognises("text", min_score))


def _sample_training_texts(
    labelled: DataFrame, rows_per_language: int, sample_bytes: int
) -> DataFrame:
    is_usable = (col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}")
    rows = labelled.where(is_usable).select(
        col("lang").cast("string"), "text", xxhash64("text", "lang").alias("draw")
    )
    size = octet_length("text").alias("size")
    candidates = materialize(rows.select("lang", "draw", size).distinct())
    language_counts = materialize(candidates.groupBy("lang").count())
    bytes_per_language = sample_bytes // max(1, language_counts.count())
    # Downsample first so the task that ranks a language sees only about twice the target rows.
    quantile = col("draw") / 2.0**64 + 0.5
    downsampled = candidates.join(language_counts, "lang").where(
        (quantile * col("count") <= 2 * rows_per_language + 32)
        & (col("size") <= bytes_per_language)
    )
    window = Window.partitionBy("lang").orderBy("draw")
    within_limits = (row_number().over(window) <= rows_per_language) & (
        F.sum("size").over(window) <= bytes_per_language
    )
    sampled_keys = materialize(
        downsampled.withColumn("fits", within_limits).where("fits").select("draw")
    )
    texts = join_with_prefilter(rows, sampled_keys, "draw", "semi").dropDuplicates(
        ["draw"]
    )
    return texts.select("lang", sanitize_utf8("text").alias("text"))


class _TokenizedBlock:
    """A block of texts tokenized into words. Each word span includes one space on either side."""

    def __init__(self, texts: pa.Array, hasher: RollingHash):
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        lowercase_table, is_letter = _build_character_tables(code_points)
        normalized = lowercase_table[code_points]
        boundaries = np.flatnonzero(np.diff(normalized != _SPACE))
        text_starts = np.cumsum([0, *(len(string) + 1 for string in strings[:-1])])
        self._rolling = hasher
        self._sums = hasher.running_sums(normalized)
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2] + 2
        self.per_text = np.diff(
            self._starts.searchsorted(text_starts), append=len(self._starts)
        )
        self.text_of = np.repeat(np.arange(len(strings)), self.per_text)
        self.has_letter = np.logical_or.reduceat(is_letter[code_points], text_starts)

    def features(
        self, word_ids: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word's position in ``word_ids`` and the hash for each feature at ``level``."""
        starts = self._starts[word_ids]
        ends = self._ends[word_ids]
        if level == _WHOLE_WORD_LEVEL:
            return np.arange(len(word_ids)), self._rolling.between(
                self._sums, starts, ends
            )
        if level == 1:
            starts, ends = starts + 1, ends - 1
        positions, ngram_starts = expand_ranges(
            starts, np.maximum(ends - starts - level + 1, 0)
        )
        return positions, self._rolling.between(
            self._sums, ngram_starts, ngram_starts + level
        )


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and is-letter tables by code point. Non-word characters map to a space."""
    counts = np.bincount(code_points)
    lowercase_table = np.full(len(counts), _SPACE, np.uint64)
    is_letter = np.zeros(len(counts), bool)
    for code in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            lowercase_table[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )
    return lowercase_table, is_letter


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = RollingHash()
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in slice_by_bytes(texts, _BLOCK_BYTES):
                block = _TokenizedBlock(texts[chunk], hasher)
                for level in _BACKOFF_LEVELS:
                    _, hashes = block.features(np.arange(len(block.text_of)), level)
                    features, counts = np.unique(hashes, return_counts=True)
                    columns = [
                        pa.repeat(lang, len(counts)),
                        np.full(len(counts), level, np.int32),
                    ]
                    yield pa.record_batch(
                        [*columns, features, counts], ["lang", "level", "feature", "n"]
                    )


class _FeatureIndex(NamedTuple):
    """Inverted index from the features of one backoff level to the languages that contain them.

    Each feature has ``widths`` entries in ``languages`` and ``gains``, starting at ``firsts``. A
    gain is the feature's log frequency minus the smoothed log frequency of an unseen feature.
    """

    features: pd.Index
    firsts: np.ndarray
    widths: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


def _build_level_arrays(counts: pd.DataFrame) -> tuple[np.ndarray, ...]:
    counts = counts.sort_values(["feature", "lang"])
    totals = counts.groupby("lang")["n"].transform("sum")
    gains = np.log(counts["n"] / totals * totals.max() / _SMOOTHING_COUNT).to_numpy(
        np.float32
    )
    features, *spans = np.unique(
        counts["feature"], return_index=True, return_counts=True
    )
    return (
        features,
        *np.array(spans, np.int32),
        counts["lang"].to_numpy(np.int32),
        gains,
    )


def _index_levels(
    arrays: dict[int, tuple[np.ndarray, ...]],
) -> dict[int, _FeatureIndex]:
    return {
        level: _FeatureIndex(pd.Index(keys), *rest)
        for level, (keys, *rest) in arrays.items()
    }


def _compute_log_likelihoods(
    block: _TokenizedBlock, levels: dict[int, _FeatureIndex], n_languages: int
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return summed word scores per text and language, and the words unknown after each level."""
    unknown_by_level = {}
    totals = np.zeros(len(block.per_text) * n_languages)
    unscored = np.arange(len(block.text_of))
    for level, index in levels.items():
        positions, hashes = block.features(unscored, level)
        feature_ids = index.features.get_indexer(hashes)
        positions = positions[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        hits_per_word = np.bincount(positions, minlength=len(unscored))
        hits, entries = expand_ranges(
            index.firsts[feature_ids], index.widths[feature_ids]
        )
        flat_indices = (
            block.text_of[unscored[positions]][hits] * n_languages
            + index.languages[entries]
        )
        gains = index.gains[entries] / hits_per_word[positions][hits]
        totals += np.bincount(flat_indices, gains, len(totals))
        unknown_by_level[level] = unscored = unscored[hits_per_word == 0]
    return totals.reshape(-1, n_languages), unknown_by_level


def _select_best_language(
    block: _TokenizedBlock, log_likelihoods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most likely language and its confidence for each text."""
    # Words in a text are strongly correlated, so divide by the square root of the word count.
    logits = log_likelihoods / np.sqrt(np.maximum(block.per_text, 1))[:, None]
    confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    return logits.argmax(axis=1), confidence


def _predict_languages(
    block: _TokenizedBlock, levels: dict[int, _FeatureIndex], languages: list[str]
) -> pa.Array:
    best, confidence = _select_best_language(
        block, _compute_log_likelihoods(block, levels, len(languages))[0]
    )
    best = np.where(block.has_letter, best, len(languages))
    return pa.StructArray.from_arrays(
        [
            pa.array([*languages, UNDETERMINED]).take(best),
            confidence * block.has_letter,
        ],
        ["lang", "score"],
    )


def _is_known_language(
    block: _TokenizedBlock,
    levels: dict[int, _FeatureIndex],
    expected_coverage: np.ndarray,
    min_score: float,
) -> pa.Array:
    log_likelihoods, unknown_by_level = _compute_log_likelihoods(
        block, levels, len(expected_coverage)
    )
    best, confidence = _select_best_language(block, log_likelihoods)
    n_words = np.maximum(block.per_text, 1)
    vocab_coverage, alphabet_coverage = (
        1
        - np.bincount(block.text_of[unknown_by_level[level]], minlength=len(n_words))
        / n_words
        for level in (_WHOLE_WORD_LEVEL, 1)
    )
    coverage_gap = _MIN_FIT * expected_coverage[best] - vocab_coverage
    ends = block.per_text.cumsum()
    # A short text may contain only rare words by chance, so allow two standard errors.
    for i in np.flatnonzero(coverage_gap > 0):
        _, hashes = block.features(
            np.arange(ends[i] - n_words[i], ends[i]), _WHOLE_WORD_LEVEL
        )
        coverage_gap[i] -= len(np.unique(hashes)) ** -0.5
    has_coverage = (coverage_gap <= 0) & (alphabet_coverage >= _MIN_FIT)
    return pa.array(block.has_letter & has_coverage & (confidence >= min_score))
