"""Hashtag reports by language, area, normalized spelling and author."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    explode,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tagtide.functions.text import fingerprint, has_hash, replace_line_breaks
from tagtide.operators.counting import (
    count_by,
    count_hashtags,
    post_hashtags,
    sum_by,
    tokenize,
    top_k_per_group,
)
from tagtide.operators.filters import language_or_undetermined
from tagtide.operators.spatial import AreaIndex

# Characters that NFKC normalizes to '#': the ASCII, small and full-width number signs.
_HASH_SIGN_PATTERN = "[#﹟＃]"
_TAG_CHAR_PATTERN = r"[\p{L}\p{M}\p{Nd}_]"


def boards_by_language(posts: DataFrame) -> DataFrame:
    """Return the top hashtags per language, with their ``share`` of its hashtag occurrences."""
    counts = count_hashtags(posts, per=[language_or_undetermined()])
    totals = counts.groupBy("lang").agg(F.sum("hashtag_count").alias("total"))
    top_hashtags = top_k_per_group(counts, ["lang"], "hashtag", "hashtag_count")
    share = col("hashtag_count") / col("total")
    return top_hashtags.join(totals, "lang").select(
        *top_hashtags.columns, share.alias("share")
    )


def boards_by_area(posts: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the top hashtags per area. A post counts toward every area that contains it."""
    area_hashtags = AreaIndex(areas).locate(post_hashtags(posts))
    counts = count_by(area_hashtags, "hashtag", per=["area_id"])
    return (
        top_k_per_group(counts, ["area_id"], "hashtag", "hashtag_count")
        .join(areas, "area_id")
        .select("area_id", "area_name", "place", "hashtag", "hashtag_count")
    )


def _normalize_nfkc(text: Column) -> Column:
    """Apply NFKC, which Spark lacks, via a UDF. ASCII is already NFKC and is not sent to Python."""

    @pandas_udf(StringType())
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.astype("string").str.normalize("NFKC")

    return coalesce(normalize(when(octet_length(text) > length(text), text)), text)


def count_normalized_hashtags(posts: DataFrame) -> DataFrame:
    """Count hashtags after stripping punctuation and normalizing case and Unicode form.

    A tag is a '#' not preceded by a tag character, followed by letters, marks, digits or
    underscores; it must contain at least one letter. Normalization never crosses a space,
    so tokens are counted first and only the distinct ones are normalized.
    """
    tokens = tokenize(
        posts.where(col("text").rlike(_HASH_SIGN_PATTERN)), replace_line_breaks("text")
    )
    counts = count_by(tokens.where(col("token").rlike(_HASH_SIGN_PATTERN)), "token")
    cleaned_token = regexp_replace(
        _normalize_nfkc(col("token")), f"({_TAG_CHAR_PATTERN})#", "$1 "
    )
    matches = regexp_extract_all(cleaned_token, lit(f"#{_TAG_CHAR_PATTERN}+"), 0)
    spellings = counts.select(explode(matches).alias("spelling"), "token_count")
    spellings = sum_by(spellings.where(col("spelling").rlike(r"\p{L}")), ["spelling"])
    # The UNICODE collation makes lowercasing locale-independent.
    hashtag = lower(collate("spelling", "UNICODE")).cast("binary").cast("string")
    return spellings.groupBy(hashtag.alias("hashtag")).agg(
        F.sum("token_count").alias("hashtag_count"),
        count("*").alias("spelling_count"),
        F.min(struct(-col("token_count"), "spelling")).spelling.alias("top_spelling"),
    )


def hashtag_reach_stats(posts: DataFrame) -> DataFrame:
    """Return each hashtag's distinct post, text and author counts and its top author's share.

    An organic trend has many of each; a manipulated one has few texts or one dominant author.
    """
    tagged_posts = posts.where(has_hash("text")).withColumn(
        "text_key", fingerprint("text")
    )
    dimensions = ["id", "text_key", "user_id"]
    dimension_counts = (
        post_hashtags(tagged_posts)
        .groupingSets(
            [["hashtag", dimension] for dimension in dimensions], "hashtag", *dimensions
        )
        .agg(count("*").alias("uses"))
    )
    author_sort_key = when(
        col("user_id").isNotNull(), struct(-col("uses"), "user_id", "uses")
    )
    total = F.sum(when(col("text_key").isNotNull(), col("uses")))
    return dimension_counts.groupBy("hashtag").agg(
        total.alias("hashtag_count"),
        count("id").alias("post_count"),
        count("text_key").alias("text_count"),
        count("user_id").alias("author_count"),
        F.min(author_sort_key).user_id.alias("top_user_id"),
        (F.min(author_sort_key).uses / total).alias("top_user_share"),
    )
