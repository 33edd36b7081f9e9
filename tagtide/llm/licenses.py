"""Detect license names and notices in documents using diagonal voting.

Each document's word n-gram hashes are joined to an index of template n-gram positions. Each match
votes for a diagonal: its position in the document minus its position in the template. An exact
copy puts all its votes on one diagonal. Each inserted or deleted word shifts the remaining votes
to an adjacent diagonal, so nearby diagonals are merged. The span of each merged group is then
aligned with the template word by word.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
"""

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from tagtide.llm.corpus import sanitize_utf8, with_row_key
from tagtide.llm.joins import join_with_prefilter
from tagtide.llm.license_texts import (
    ADDITIONAL_LICENSE_NAMES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
)
from tagtide.operators.distribution import broadcast_if_small, with_computed
from tagtide.storage.workspace import materialize, stored_result

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Shorter templates must match exactly, because license names can differ by a single word.
_MIN_NOTICE_WORDS = 10


def default_templates(spark: SparkSession) -> DataFrame:
    """Return ``(template, label, text)`` for the names and notices in ``license_texts``."""
    names = [
        (name, label, name)
        for name, label in (LICENSE_NAMES | ADDITIONAL_LICENSE_NAMES).items()
    ]
    notices = [
        (f"{label} notice", label, text) for label, text in LICENSE_NOTICES.items()
    ]
    columns = list(map(pa.array, zip(*names, *notices)))
    return spark.createDataFrame(pa.table(columns, ["template", "label", "text"]))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    gram_words: int = 3,
    max_drift: int = 8,
    min_score: float = 0.8,
) -> DataFrame:
    """Return ``(doc_id, n_words, matches)`` for each row, ignoring other columns.

    ``matches`` is a sorted array of ``(start, end, template, label, score)``, with zero-based word
    offsets and an exclusive end. ``score`` is the length of the longest common word subsequence
    of the span and template, divided by the length of the longer one. It must be at least
    ``min_score``, or 1 for templates under ten words. Up to ``max_drift`` words may be inserted or
    deleted at any one position. When similar templates match the same words, only the
    highest-scoring matches are kept, including ties.

    A null or empty text has no words and no matches. Templates without words match nothing.
    """
    rows = with_row_key(docs).drop("row")
    if templates is None:
        templates = default_templates(docs.sparkSession)
    matches = _find_matches(rows, templates, gram_words, max_drift, min_score)
    n_words = regexp_count("text", lit(_WORD_PATTERN)).cast("long")
    word_counts = rows.select("key", "doc_id", n_words.alias("n_words"))
    return word_counts.join(matches, "key", "left").select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


@stored_result
def _find_matches(
    rows: DataFrame,
    templates: DataFrame,
    gram_words: int,
    max_drift: int,
    min_score: float,
) -> DataFrame:
    """Return ``(key, matches)`` for documents with at least one match."""
    length = size("words")
    is_notice = length >= _MIN_NOTICE_WORDS
    patterns = materialize(
        _with_words(templates.select("template", "label", "text").distinct())
        .filter(length > 0)
        .select(
            xxhash64("template", "label", "text").alias("pattern"),
            "template",
            "label",
            "words",
            length.alias("length"),
            least(length, lit(gram_words)).alias("width"),
            when(is_notice, max_drift).otherwise(0).alias("drift"),
            when(is_notice, min_score).otherwise(1.0).alias("min_score"),
        )
    )
    spans = _merge_diagonals(_count_diagonal_votes(rows, patterns))
    verified = _verify_spans(rows, materialize(spans), patterns)
    return _resolve_overlapping_matches(verified)


def _with_words(df: DataFrame) -> DataFrame:
    lowercased = translate(
        sanitize_utf8("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    return with_computed(
        df, "words", regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)
    )


def _explode_ngrams(df: DataFrame, position_col: str) -> DataFrame:
    """Explode ``words`` into one row per n-gram of size ``width``, with position and ``hash``."""
    last_start = size("words") - col("width")
    exploded = df.filter(last_start >= 0).withColumn(
        position_col, explode(sequence(lit(0), last_start))
    )
    ngram = F.slice("words", col(position_col) + 1, col("width"))
    return exploded.withColumn("hash", xxhash64(ngram)).drop("words")


def _count_diagonal_votes(rows: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the vote count and word span for each document, pattern and diagonal."""
    widths = patterns.agg(collect_set("width")).first()[0]
    exploded_widths = explode(lit(sorted(widths)).cast("array<int>"))
    doc_ngrams = _explode_ngrams(
        _with_words(rows).withColumn("width", exploded_widths), "at"
    )
    pattern_ngrams = _explode_ngrams(patterns.drop("template", "label"), "position")
    diagonal = (col("at") - col("position")).alias("diagonal")
    return (
        doc_ngrams.select("key", "at", "hash")
        .join(broadcast_if_small(pattern_ngrams), "hash")
        .groupBy("key", "pattern", "length", "width", "drift", "min_score", diagonal)
        .agg(
            count("*").alias("votes"),
            F.min("at").alias("start"),
            F.max(col("at") + col("width")).alias("end"),
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals and return the alignment candidates as ``(key, spans)``."""
    window = Window.partitionBy("key", "pattern").orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(window) > col("drift")
    min_matched_words = floor(col("length") * col("min_score"))
    # Each inserted or deleted word invalidates the votes of at most ``width`` n-grams.
    max_lost_votes = 2 * (col("length") - min_matched_words) * col("width")
    return (
        diagonals.withColumn("is_apart", starts_new_band)
        .withColumn("band", count_if("is_apart").over(window))
        .groupBy("key", "pattern", "band", "length", "width", "min_score")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .filter(col("end") - col("start") >= min_matched_words)
        .filter(col("votes") >= col("length") - col("width") + 1 - max_lost_votes)
        .groupBy("key")
        .agg(collect_list(struct("pattern", "start", "end")).alias("spans"))
    )


def _verify_spans(rows: DataFrame, spans: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return ``(key, start, end, template, label, score)`` for spans that meet ``min_score``."""

    @arrow_udf("double")
    def alignment_score(found: pa.Array, expected: pa.Array) -> pa.Array:
        scores = map(_alignment_score, found.to_pylist(), expected.to_pylist())
        return pa.array(scores, pa.float64())

    span_words = F.slice("words", col("start") + 1, col("end") - col("start"))
    candidates = (
        _with_words(join_with_prefilter(rows, spans, "key").dropDuplicates(["key"]))
        .select("key", "words", inline("spans"))
        .select("key", "pattern", "start", "end", span_words.alias("found"))
        .join(broadcast_if_small(patterns), "pattern")
    )
    scored = with_computed(candidates, "score", alignment_score("found", "words"))
    return scored.filter(col("score") >= col("min_score"))


def _alignment_score(found: list[str], expected: list[str]) -> float:
    """Return the longest common subsequence length (bit-parallel) divided by the longer length."""
    position_masks: dict[str, int] = {}
    for position, word in enumerate(expected):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(expected)) - 1
    for word in found:
        hits = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + hits) | (unmatched - hits)) & full_mask
    return (len(expected) - unmatched.bit_count()) / max(len(found), len(expected))


def _resolve_overlapping_matches(verified: DataFrame) -> DataFrame:
    """Return ``(key, matches)``, dropping matches that mostly overlap a higher-scoring match."""

    def suppresses(other: Column, match: Column) -> Column:
        intersection = least(other.end, match.end) - greatest(other.start, match.start)
        union = greatest(other.end, match.end) - least(other.start, match.start)
        return (other.score > match.score) & (2 * intersection > union)

    def should_keep(match: Column) -> Column:
        return (match.score == 1) | ~exists(
            "matches", lambda other: suppresses(other, match)
        )

    match = struct("start", "end", "template", "label", "score")
    grouped = verified.groupBy("key").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    return grouped.select("key", F.filter("matches", should_keep).alias("matches"))
