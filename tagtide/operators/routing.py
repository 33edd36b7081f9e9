"""Match posts against a table of subscriptions.

Subscriptions are stored in an inverted index, keyed by what a post needs in order to match: a
token, a grid cell or a language. Posts are equi-joined to that index, so the cost scales with the
number of matches rather than posts times subscriptions. Matching is stateless and needs no
aggregation, so it also works on streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    explode_outer,
    get,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tagtide.functions.text import has_all_tokens, search_tokens, term_tokens
from tagtide.operators.boards import Ranking
from tagtide.operators.counting import count_by
from tagtide.operators.distribution import make_lookup_joiner, with_computed
from tagtide.operators.filters import in_box
from tagtide.operators.spatial import point_cells, with_box_cells

# Tokens never contain a colon, so these join keys cannot collide with them.
_ANY_LANGUAGE_KEY = "any:"


def _cell_key(cell: Column) -> Column:
    return concat(lit("cell:"), cell)


def _language_key(language: Column) -> Column:
    return concat(lit("lang:"), language)


def _index_token(wanted: Column) -> Column:
    """Return a term's index key: its longest token, which tends to be the most selective."""
    by_length = transform(
        wanted, lambda token: struct(length(token), token.alias("token"))
    )
    return array_max(by_length).token


def _is_null_or_empty(array_col: str) -> Column:
    return coalesce(array_size(array_col), lit(0)) == 0


def _matches_language() -> Column:
    return _is_null_or_empty("languages") | array_contains("languages", col("lang"))


def _explode_join_keys(posts: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return one row per post and join ``_key``: each token in ``_offered``, plus ``extra_keys``."""
    tokenized = posts.withColumn("_offered", coalesce(search_tokens("text"), array()))
    # With a plain explode, Spark would infer a filter that tokenizes every text a second time.
    return tokenized.withColumn(
        "_key", explode_outer(concat("_offered", array(*extra_keys)))
    )


def _post_has_tokens(wanted: Column) -> Column:
    return has_all_tokens(col("_offered"), wanted)


def _term_index() -> Column:
    return col("_term_no") - 1


def _term_matches() -> Column:
    return _post_has_tokens(get("_wanted", _term_index()))


def _distinct_terms() -> Column:
    # Sorting puts '#', which matches most often, ahead of the words.
    return sort_array(array_distinct(array_compact(coalesce("track", array()))))


def tracked_terms(subscriptions: DataFrame) -> DataFrame:
    """Return one row per ``subscription_id`` and distinct tracked ``term``."""
    return subscriptions.select(
        "subscription_id", explode(_distinct_terms()).alias("term")
    )


def match_terms(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each post to the rows of ``terms`` whose ``term`` matches the post's text."""
    tokenized = terms.withColumn("_wanted", term_tokens(col("term")))
    join_terms = make_lookup_joiner(
        tokenized.withColumn("_key", _index_token(col("_wanted"))), "_key"
    )
    return (
        join_terms(_explode_join_keys(posts))
        .filter(size(array_except("_wanted", "_offered")) == 0)
        .select(*terms.columns, *posts.columns)
    )


class SubscriptionIndex:
    """An inverted index of subscriptions, built once and reused across tables or batches."""

    def __init__(self, subscriptions: DataFrame):
        rules = subscriptions.withColumn("_terms", _distinct_terms()).withColumns(
            {
                "_wanted": transform("_terms", term_tokens),
                "_language_only": col("box").isNull() & _is_null_or_empty("track"),
            }
        )
        self._with_entries = make_lookup_joiner(self._index_keys(rules), "_key")
        self._with_rules = make_lookup_joiner(rules.drop("track"), "subscription_id")

    @staticmethod
    def _index_keys(rules: DataFrame) -> DataFrame:
        """Return ``(subscription_id, _term_no, _key)``; ``_term_no`` is 0 for cells and languages."""
        by_term = rules.select(
            "subscription_id", posexplode("_wanted").alias("position", "wanted")
        ).select("subscription_id", col("position") + 1, _index_token(col("wanted")))
        by_cell = with_box_cells(rules).select(
            "subscription_id", lit(0), _cell_key(col("cell"))
        )
        language_keys = when(
            _is_null_or_empty("languages"), array(lit(_ANY_LANGUAGE_KEY))
        ).otherwise(array_distinct(transform("languages", _language_key)))
        by_language = rules.filter("_language_only").select(
            "subscription_id", lit(0), explode(language_keys)
        )
        return (
            by_term.union(by_cell)
            .union(by_language)
            .toDF("subscription_id", "_term_no", "_key")
        )

    def _hits(self, posts: DataFrame, *extra_keys: Column) -> DataFrame:
        """Join posts to the matching index entries and their rules, then filter by language."""
        candidates = self._with_entries(_explode_join_keys(posts, *extra_keys))
        return self._with_rules(candidates).filter(_matches_language())

    def route(self, posts: DataFrame) -> DataFrame:
        """Return one row per post and matching subscription, with ``by_track`` and ``by_box``.

        A post can match one subscription through several join keys. Only the row for the first
        matching term is kept, or the cell or language row if no term matches, so deduplication
        needs no shuffle.
        """
        keys = [
            *map(_cell_key, point_cells()),
            _language_key(col("lang")),
            lit(_ANY_LANGUAGE_KEY),
        ]
        by_track = col("_term_no") > 0
        by_box = coalesce(in_box(col("box")), lit(False))
        earlier_terms = when(by_track, F.slice("_wanted", 1, _term_index()))
        is_duplicate = exists(earlier_terms.otherwise(col("_wanted")), _post_has_tokens)
        return (
            self._hits(posts, *keys)
            .filter(
                when(by_track, _term_matches()).otherwise(
                    by_box | col("_language_only")
                )
            )
            .filter(~is_duplicate)
            .withColumns({"by_track": by_track, "by_box": by_box})
            .select("subscription_id", *posts.columns, "by_track", "by_box")
        )

    def count_items(self, posts: DataFrame, ranking: Ranking) -> DataFrame:
        """Count the occurrences of each of the ranking's items per ``subscription_id``."""
        with_items = with_computed(posts, "_items", ranking.items("text")).filter(
            size("_items") > 0
        )
        occurrences = self.route(with_items).withColumn(ranking.key, explode("_items"))
        return count_by(occurrences, ranking.key, per=["subscription_id"])

    def term_matches(self, posts: DataFrame) -> DataFrame:
        """Return one row per post and matching tracked ``term``, within the subscription's
        languages. ``is_sole`` is true if no other term of that subscription matches."""
        return (
            self._hits(posts)
            .filter(_term_matches())
            .select(
                "subscription_id",
                get("_terms", _term_index()).alias("term"),
                (size(F.filter("_wanted", _post_has_tokens)) == 1).alias("is_sole"),
            )
        )
