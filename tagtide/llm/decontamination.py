"""Detect benchmark items in documents using only built-in DataFrame functions.

A document contains an item if it has at least a given fraction of the item's word shingles. Words
are lowercased runs of letters, marks and digits, so matching ignores case and punctuation.

The Jaccard similarity of a short item and a long document is near 0 even when the item is fully
contained, so fixed-length MinHash signatures would miss it. Both sides are therefore bucketed by
set size, in powers of two, and each bucket has its own bottom-k signature length:

- An item keeps enough of its smallest hashes that a containing document has at least two of them.
- A document keeps enough of its smallest hashes to cover the largest hash in any item signature.

Candidate pairs that share enough signature values are verified against the full shingle sets.
Items shorter than one shingle need no signature: documents are also shingled at those widths.
"""

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tagtide.llm.corpus import with_row_key, text_or_empty
from tagtide.llm.joins import join_with_prefilter
from tagtide.operators.distribution import broadcast_if_small, with_computed
from tagtide.storage.workspace import materialize, stored_result

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_MIN_SIGNATURE_MATCHES = 2


@stored_result
def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    miss_probability: float = 1e-9,
) -> DataFrame:
    """Return ``(key, doc_id, item_id, containment)`` for each item contained in a document.

    ``items`` has the columns ``(item_id, text)``. ``containment`` is exact and at least
    ``threshold``; the false negative probability per pair is at most ``miss_probability``. An item
    shorter than one shingle matches wherever all its words appear consecutively. Texts that are
    null or have no words never match. Duplicate rows on either side produce a single pair.
    """
    if not 0 < threshold <= 1 or not 0 < miss_probability < 1:
        raise ValueError("threshold must be in (0, 1] and miss_probability in (0, 1)")
    keyed_docs = with_row_key(docs).drop("row")
    sketches = materialize(
        _sketch_items(items, threshold, shingle_words, miss_probability / 2)
    )
    is_short = col("width") < shingle_words
    long_items = sketches.filter(~is_short)
    short_items = sketches.filter(is_short)
    candidates = _find_candidate_pairs(
        keyed_docs, long_items, threshold, shingle_words, miss_probability / 2
    )
    candidates_by_doc = materialize(
        candidates.join(sketches, "item")
        .groupBy("key")
        .agg(collect_list(struct("item.item_id", "shingles")).alias("items"))
    )
    tokenized = _with_words(
        join_with_prefilter(keyed_docs, candidates_by_doc, "key").dropDuplicates(
            ["key"]
        )
    )
    shingled = with_computed(
        tokenized, "own", _build_shingles(shingle_words, _join_words)
    )
    containment = size(array_intersect("own", "shingles")) / size("shingles")
    matches = (
        shingled.select("key", "doc_id", "own", inline("items"))
        .select("key", "doc_id", "item_id", containment.alias("containment"))
        .filter(col("containment") >= threshold)
    )
    widths = [width for (width,) in short_items.select("width").distinct().collect()]
    return (
        matches.unionByName(_find_short_items(keyed_docs, short_items, widths))
        if widths
        else matches
    )


def report_contamination(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, containment)`` for every row of ``docs``.

    ``item_ids`` is sorted, and ``containment`` is the maximum over those items, or 0 for a clean
    document. Other columns are ignored. ``options`` are passed to ``find_contained_items``.
    """
    matches_by_doc = (
        find_contained_items(docs, items, **options)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    joined = with_row_key(docs).join(matches_by_doc, "key", "left")
    return joined.select(
        "doc_id",
        col("containment").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("containment").alias("containment"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the uncontaminated rows, unchanged. See ``find_contained_items`` for ``options``."""
    contaminated_keys = find_contained_items(docs, items, **options).select("key")
    return join_with_prefilter(
        with_row_key(docs), contaminated_keys, "key", "anti"
    ).select("row.*")


def _sketch_items(
    items: DataFrame, threshold: float, width: int, miss_probability: float
) -> DataFrame:
    """Return ``(item, width, shingles, signature)`` for each distinct item that has words."""

    # Small buckets can guarantee a match by keeping more hashes than a containing document may lack.
    def signature_length(max_set_size: Column) -> Column:
        max_missing = max_set_size - floor(threshold * max_set_size)
        return least(
            max_missing + _MIN_SIGNATURE_MATCHES,
            lit(_required_sample_size(threshold, miss_probability)),
        )

    distinct_items = items.select(
        "item_id", text_or_empty("text").alias("text")
    ).distinct()
    return _with_signature(_with_words(distinct_items), width, signature_length).select(
        struct("item_id", xxhash64("text").alias("tag")).alias("item"),
        least(size("words"), lit(width)).alias("width"),
        _build_shingles(width, _join_words).alias("shingles"),
        "signature",
    )


def _required_sample_size(threshold: float, miss_probability: float) -> int:
    """Return how many shingles of a contained item to sample for ``_MIN_SIGNATURE_MATCHES`` hits."""

    def false_negative_rate(n: int) -> float:
        return sum(
            math.comb(n, hits) * threshold**hits * (1 - threshold) ** (n - hits)
            for hits in range(_MIN_SIGNATURE_MATCHES)
        )

    return next(
        n
        for n in count(_MIN_SIGNATURE_MATCHES)
        if false_negative_rate(n) <= miss_probability
    )


def _find_candidate_pairs(
    docs: DataFrame,
    sketches: DataFrame,
    threshold: float,
    width: int,
    miss_probability: float,
) -> DataFrame:
    """Return the ``(key, item)`` pairs whose signatures share enough values."""
    max_hash = sketches.agg(F.max(array_max("signature"))).first()[0]
    hash_fraction = 0.0 if max_hash is None else max_hash / 2**64 + 0.5

    # Hoeffding upper bound on the number of a document's hashes that are at most max_hash.
    def signature_length(max_set_size: Column) -> Column:
        return ceil(
            hash_fraction * max_set_size
            + sqrt(max_set_size * -math.log(miss_probability) / 2)
        )

    min_matches = least(
        lit(_MIN_SIGNATURE_MATCHES), floor(threshold * size("shingles"))
    )
    index = sketches.select(
        "item", min_matches.alias("needed"), explode("signature").alias("hash")
    )
    doc_signatures = _with_signature(_with_words(docs), width, signature_length)
    return (
        doc_signatures.select("key", explode("signature").alias("hash"))
        .join(broadcast_if_small(index), "hash")
        .groupBy("key", "item", "needed")
        .count()
        .filter(col("count") >= col("needed"))
        .select("key", "item")
    )


def _find_short_items(
    docs: DataFrame, sketches: DataFrame, widths: list[int]
) -> DataFrame:
    """Return exact matches for items that consist of a single shingle of one of the ``widths``."""
    index = sketches.select("item", explode("shingles").alias("shingle"))
    shingles = concat(*(_build_shingles(width, _join_words) for width in widths))
    return (
        _with_words(docs)
        .select("key", "doc_id", explode(shingles).alias("shingle"))
        .join(broadcast_if_small(index), "shingle")
        .dropDuplicates(["key", "item"])
        .select("key", "doc_id", "item.item_id", lit(1.0).alias("containment"))
    )


def _with_words(df: DataFrame) -> DataFrame:
    """Tokenize ``text`` into a ``words`` column and drop rows that have no words."""
    words = array_remove(split(lower("text"), _WORD_SEPARATOR_PATTERN), "")
    return with_computed(df, "words", words).filter(size("words") > 0)


def _with_signature(
    df: DataFrame, width: int, signature_length: Callable[[Column], Column]
) -> DataFrame:
    """Add a bottom-k ``signature``, where ``signature_length`` gives k for the row's size bucket."""
    hashed = with_computed(df, "hashes", sort_array(_build_shingles(width, xxhash64)))
    max_set_size = F.pow(2, ceil(log2(size("hashes"))))
    bottom_k = F.slice("hashes", 1, signature_length(max_set_size).cast("int"))
    return with_computed(hashed, "signature", bottom_k)


def _build_shingles(width: int, encode: Callable[[Column], Column]) -> Column:
    """Return the distinct shingles of the ``words`` column, each transformed by ``encode``."""
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    return array_distinct(
        transform(starts, lambda start: encode(F.slice("words", start, width)))
    )


def _join_words(words: Column) -> Column:
    return array_join(words, " ")
