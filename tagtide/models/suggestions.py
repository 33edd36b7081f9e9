"""Suggest hashtags for a text based on historical word-hashtag co-occurrence."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    inline_outer,
    lead,
    lit,
    log2,
    size,
    struct,
    when,
    xxhash64,
)

from tagtide.functions.clock import utc_date
from tagtide.functions.text import (
    has_hash,
    hashtags,
    alphanumeric_tokens,
    replace_line_breaks,
    tokens,
)
from tagtide.operators.counting import first_per_group, sum_by, top_k
from tagtide.operators.deliveries import earliest_deliveries
from tagtide.operators.distribution import is_broadcastable, find_hot_keys
from tagtide.storage.workspace import materialize

# Bias token added to every post. Its evidence for a tag is the tag's prior (overall share).
_EVERY_POST = "*"
# Fixed-point scale. Evidence is summed as integers so that results are independent of row order.
_UNITS = 1 << 40
# Initial number of top tags read per word, and the factor it grows by on each iteration.
_FIRST_DEPTH, _DEEPER = 32, 8
# Size limits for broadcasting the most frequent words. All other words use a shuffle join.
_BROADCAST_WORDS = 1 << 17
_BROADCAST_LEADERS = 1 << 19
_LEAST_PAIRS_PER_TASK = 100_000
_MOST_PAIRS_PER_TASK = 2_000_000


def _extract_word_features(text: str) -> Column:
    """Return the text's non-hashtag words plus a fingerprint of the untagged text.

    The fingerprint lets the model recognize a duplicate text even if all its words are common.
    Features are space-delimited, which takes far less space in a shuffle than an array does.
    """
    untagged_tokens = F.filter(
        tokens(replace_line_breaks(text)), lambda token: ~has_hash(token)
    )
    untagged_text = array_join(untagged_tokens, " ")
    fingerprint = concat(lit("="), xxhash64(untagged_text))
    return array_join(
        array_append(alphanumeric_tokens(untagged_text), fingerprint), " "
    )


def _explode_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("word", explode(tokens("words"))).drop("words")


class TagSuggester:
    """Score each tag as its prior (overall share of posts) plus the evidence of the text's words.

    A word's evidence for a tag is how much likelier the tag is with the word than in general. It
    is shrunk toward 0 by a pseudo-count of ``shrinkage`` posts, and gets half weight when backed
    by ``half_weight_support`` posts. All positive evidence is retained, however small.
    """

    def __init__(
        self,
        posts: DataFrame,
        shrinkage: float = 10.0,
        half_weight_support: float = 1.0,
    ):
        # Log-scale duplicate texts (each doubling counts as one more post) so that a single viral
        # text does not dominate the suggestions.
        weight = 1 + log2(count("*"))
        texts = (
            posts.filter(has_hash("text")).groupBy("text").agg(weight.alias("posts"))
        )
        examples = materialize(
            texts.select(
                _extract_word_features("text").alias("words"),
                array_distinct(hashtags("text")).alias("tags"),
                "posts",
            )
        )
        pair_count = F.sum(size(tokens("words")).cast("long") * size("tags"))
        total, n_pairs = (
            value or 1 for value in examples.agg(F.sum("posts"), pair_count).first()
        )
        by_tag = examples.select(explode("tags").alias("hashtag"), "words", "posts")
        shares = materialize(
            by_tag.groupBy("hashtag").agg((F.sum("posts") / total).alias("share"))
        )
        word_counts = sum_by(_explode_words(examples.drop("tags")), ["word"])
        cooccurrences = _with_word_post_counts(
            _count_cooccurrences(by_tag, shares, n_pairs), materialize(word_counts)
        )
        excess = col("together") - col("posts") * col("share")
        confidence = col("together") / (col("together") + half_weight_support)
        word_evidence = cooccurrences.select(
            "word",
            "hashtag",
            (confidence * excess / (col("posts") + shrinkage)).alias("evidence"),
        )
        priors = shares.select(lit(_EVERY_POST), "hashtag", "share")
        self.evidence = materialize(
            word_evidence.filter(col("evidence") > 0).union(priors)
        )
        self._shares = shares

    def suggest(self, posts: DataFrame, k: int = 3) -> DataFrame:
        """Return the top ``k`` tags per post as ``(id, place, hashtag)``, ignoring the post's
        existing tags.

        A common word has weak evidence for nearly every tag, so scoring every tag for every post
        is too expensive. Each word's top tags give a lower and an upper bound on every score, as
        in Fagin et al., "Optimal Aggregation Algorithms for Middleware" (2003). The full score
        is computed wherever those bounds leave a tag's rank ambiguous, so the result is exact.
        """
        words = concat_ws(" ", _extract_word_features("text"), lit(_EVERY_POST)).alias(
            "words"
        )
        queries = materialize(posts.dropna(subset=["id", "text"]).select("id", words))
        evidence = self.evidence.withColumn("evidence", _to_fixed_point("evidence"))
        top_priors = top_k(self._shares, "hashtag", "share", k)
        min_score = top_priors.agg(F.min(_to_fixed_point("share"))).first()[0] or 1
        candidates = _find_top_k_candidates(queries, evidence, k, min_score)
        ambiguous = candidates.filter("in_doubt")
        relevant_evidence = _prefilter_evidence(
            evidence, ambiguous.select("hashtag").distinct()
        )
        terms = _explode_words(ambiguous.join(queries, "id")).join(
            relevant_evidence, ["word", "hashtag"]
        )
        resolved = candidates.filter(~col("in_doubt")).select(
            "id", "hashtag", "at_least"
        )
        by_post = (
            terms.select("id", "hashtag", "evidence").union(resolved).repartition("id")
        )
        scores = sum_by(by_post, ["id", "hashtag"])
        top_tags = first_per_group(scores, ["id"], [desc("evidence"), "hashtag"], k)
        return top_tags.select("id", "place", "hashtag")


def _to_fixed_point(name: str) -> Column:
    return ceil(col(name) * _UNITS)


def _repartition_for_pairs(df: DataFrame, key: str, n_pairs: int) -> DataFrame:
    """Repartition by ``key``, sized for the exploded pairs so that they need no further shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1, min(cores, n_pairs // _LEAST_PAIRS_PER_TASK), n_pairs // _MOST_PAIRS_PER_TASK
    )
    return df.repartition(n_partitions, key)


def _prefilter_evidence(evidence: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join the evidence to ``keys`` if they can be broadcast; else return it unfiltered."""
    if not is_broadcastable(keys):
        return evidence
    return evidence.join(broadcast(keys), keys.columns, "left_semi")


def _count_cooccurrences(
    by_tag: DataFrame, shares: DataFrame, n_pairs: int
) -> DataFrame:
    """Count the posts containing each word-tag pair, as ``(word, hashtag, share, together)``.

    Texts are partitioned by tag, except for hot tags, which are aggregated map-side to avoid skew.
    """
    is_hot = col("hashtag").isin(find_hot_keys(by_tag, "hashtag"))
    hot = by_tag.join(broadcast(shares.filter(is_hot)), "hashtag")
    non_hot = _repartition_for_pairs(by_tag.filter(~is_hot), "hashtag", n_pairs)
    non_hot = non_hot.join(
        _repartition_for_pairs(shares, "hashtag", n_pairs).hint("merge"), "hashtag"
    )
    hot, non_hot = (
        _explode_words(texts)
        .groupBy("word", "hashtag", "share")
        .agg(F.sum("posts").alias("together"))
        for texts in (hot, non_hot)
    )
    return hot.union(non_hot)


def _with_word_post_counts(pairs: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Add each word's ``posts`` count. Only pairs with rare words are shuffled, avoiding skew."""
    common = broadcast(
        materialize(top_k(word_counts, "word", "posts", _BROADCAST_WORDS))
    )
    rare = pairs.join(common, "word", "left_anti").join(
        word_counts.hint("merge"), "word"
    )
    return pairs.join(common, "word").unionByName(rare)


def _find_top_k_candidates(
    queries: DataFrame, evidence: DataFrame, k: int, min_score: int
) -> DataFrame:
    """Return ``(id, hashtag, at_least, in_doubt)`` for tags that may be in their post's top ``k``.

    Every post has ``k`` tags that reach ``min_score``. A post is reprocessed with more tags per
    word until no unseen tag could enter its top ``k``.
    """
    results, depth = [], max(k, _FIRST_DEPTH)
    while True:
        top_tags = materialize(
            _top_tags_per_word(queries, evidence, depth, least=min_score // (4 * depth))
        )
        candidates = materialize(
            _with_rank_ambiguity(
                _compute_candidate_bounds(queries, top_tags, depth, k, min_score)
            )
        )
        results.append(candidates.filter("is_complete"))
        incomplete = candidates.filter(~col("is_complete"))
        if incomplete.isEmpty():
            return reduce(DataFrame.union, results)
        queries = materialize(queries.join(incomplete, "id", "left_semi"))
        depth = depth * _DEEPER


def _top_tags_per_word(
    queries: DataFrame, evidence: DataFrame, depth: int, least: int
) -> DataFrame:
    """Return ``(word, count, leaders, rest)``: each query word's top ``depth`` tags with evidence
    of at least ``least``. ``rest`` is an upper bound on the word's evidence for any other tag.
    """
    words = materialize(_explode_words(queries).groupBy("word").count())
    strong_evidence = _prefilter_evidence(
        evidence.filter(col("evidence") >= least), words.select("word")
    )
    within_depth = col("place") <= depth
    tag_lists = (
        first_per_group(
            strong_evidence, ["word"], [desc("evidence"), "hashtag"], depth + 1
        )
        .groupBy("word")
        .agg(
            collect_list(when(within_depth, struct("hashtag", "evidence"))).alias(
                "leaders"
            ),
            F.max(when(~within_depth, col("evidence"))).alias("rest"),
        )
    )
    return words.join(tag_lists, "word", "left").withColumn(
        "rest", coalesce("rest", lit(least))
    )


def _compute_candidate_bounds(
    queries: DataFrame, top_tags: DataFrame, depth: int, k: int, min_score: int
) -> DataFrame:
    """Return ``(id, hashtag, at_least, at_most, is_complete)`` for each post's top-``k`` candidates
    among its words' top tags. The candidates are complete if no unseen tag could qualify.

    The top tags of common words are broadcast, so only those of rare words are shuffled.
    """
    common = materialize(top_k(top_tags, "word", "count", _BROADCAST_LEADERS // depth))
    common_bc = queries.sparkSession.sparkContext.broadcast(common.toArrow())

    @arrow_udf(
        "array<struct<hashtag string, at_least long, at_most long, is_complete boolean>>"
    )
    def compute_bounds(words: pa.Array, rare: pa.Array) -> pa.Array:
        lookup_indices = pc.index_in(words.flatten(), common_bc.value["word"])
        post_indices = words.value_parent_indices().filter(lookup_indices.is_valid())
        common_matches = (
            post_indices,
            common_bc.value.take(lookup_indices.drop_null()),
        )
        rare_matches = (
            rare.value_parent_indices(),
            pa.Table.from_struct_array(rare.flatten()),
        )
        return _aggregate_candidates(
            [common_matches, rare_matches], len(words), k, min_score
        )

    post_words = _explode_words(queries)
    rare = (
        post_words.join(broadcast(common), "word", "left_anti")
        .join(top_tags.hint("merge"), "word")
        .select("id", struct("leaders", "rest").alias("rare"))
    )
    rows = _repartition_for_pairs(
        queries.unionByName(rare, allowMissingColumns=True),
        "id",
        post_words.count() * depth,
    )
    words = tokens(array_join(collect_list("words"), " "))
    by_post = rows.groupBy("id").agg(
        words.alias("words"), collect_list("rare").alias("rare")
    )
    return by_post.select("id", inline_outer(compute_bounds("words", "rare")))


def _aggregate_candidates(
    matches: list[tuple[pa.Array, pa.Table]], n_posts: int, k: int, min_score: int
) -> pa.Array:
    """Build each post's candidate list from post indices and their words' ``leaders, rest``."""
    unseen_bound = np.zeros(n_posts, np.int64)
    terms = []
    for posts, words in matches:
        top_tags, rest = (words[name].combine_chunks() for name in ("leaders", "rest"))
        np.add.at(unseen_bound, posts.to_numpy(), rest.to_numpy())
        word_idx = top_tags.value_parent_indices()
        columns = [
            posts.take(word_idx),
            rest.take(word_idx),
            *top_tags.flatten().flatten(),
        ]
        terms.append(pa.table(columns, ["post", "rest", "hashtag", "evidence"]))
    by_tag = pa.concat_tables(terms).group_by(["post", "hashtag"], use_threads=False)
    sums = by_tag.aggregate([("evidence", "sum"), ("rest", "sum")])
    post_idx, lower_bound, rest = (
        sums[name].to_numpy() for name in ("post", "evidence_sum", "rest_sum")
    )
    upper_bound = lower_bound + unseen_bound[post_idx] - rest
    meets_min = lower_bound >= min_score
    threshold = _top_k_thresholds(
        post_idx[meets_min], lower_bound[meets_min], n_posts, k
    )[post_idx]
    is_complete = unseen_bound[post_idx] < threshold
    # An incomplete post is reprocessed, so it only needs a few rows to carry the flag.
    selected = np.flatnonzero(
        np.where(is_complete, upper_bound, lower_bound) >= threshold
    )
    selected = selected[post_idx[selected].argsort()]
    tags = sums["hashtag"].take(selected).combine_chunks()
    candidates = pa.StructArray.from_arrays(
        [tags, lower_bound[selected], upper_bound[selected], is_complete[selected]],
        ["hashtag", "at_least", "at_most", "is_complete"],
    )
    return pa.ListArray.from_arrays(
        post_idx[selected].searchsorted(np.arange(n_posts + 1)), candidates
    )


def _top_k_thresholds(
    posts: np.ndarray, scores: np.ndarray, n_posts: int, k: int
) -> np.ndarray:
    """Return the minimum of each post's top ``k`` scores."""
    order = np.lexsort((-scores, posts))
    top_indices = order[
        np.arange(len(order)) - posts[order].searchsorted(posts[order]) < k
    ]
    thresholds = np.full(n_posts, np.iinfo(np.int64).max)
    np.minimum.at(thresholds, posts[top_indices], scores[top_indices])
    return thresholds


def _with_rank_ambiguity(candidates: DataFrame) -> DataFrame:
    """Flag a tag as ``in_doubt`` if its score bounds overlap another tag's for the same post."""
    lower_bound = col("at_least")
    upper_bound = col("at_most")
    window = Window.partitionBy("id").orderBy("at_least", "hashtag")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (upper_bound >= lead(lower_bound).over(window)) | (
        F.max(upper_bound).over(preceding) >= lower_bound
    )
    return candidates.withColumn("in_doubt", overlaps.eqNullSafe(True)).drop("at_most")


def suggest_for_last_day(posts: DataFrame, k: int = 3) -> DataFrame:
    """Train on posts received before the last UTC date and suggest tags for that date's posts."""
    last_day = lit(posts.agg(utc_date(F.max("received_at"))).first()[0])

    def deduplicate_and_filter(condition: Column) -> DataFrame:
        # Any delivery may be the earliest, but only matching rows need their text in the shuffle.
        projected = posts.select(
            "id", "received_at", when(condition, col("text")).alias("text")
        )
        return earliest_deliveries(projected).dropna(subset=["text"])

    day = utc_date("received_at")
    suggester = TagSuggester(
        deduplicate_and_filter((day < last_day) & has_hash("text"))
    )
    return suggester.suggest(deduplicate_and_filter(day == last_day), k)
