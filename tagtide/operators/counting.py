"""Split posts into lines, tokens and hashtags, and compute counts and top-k rankings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, posexplode, row_number

from tagtide.functions import text

BOARD_SIZE = 10
REPEAT_THRESHOLD = 2


def split_lines(posts: DataFrame) -> DataFrame:
    """Explode each post into one row per transmitted ``line``, with a 1-based ``line_no``."""
    exploded_lines = posexplode(text.transmitted_lines("text"))
    numbered = posts.select("*", exploded_lines.alias("line_no", "line"))
    return numbered.withColumn("line_no", col("line_no") + 1)


def tokenize(df: DataFrame, line: Column | str = "line") -> DataFrame:
    """Explode each line into one row per space-separated ``token``."""
    return df.withColumn("token", explode(text.tokens(line)))


def filter_hashtags(tokens: DataFrame) -> DataFrame:
    """Keep tokens that contain a '#' anywhere, renaming the column to ``hashtag``."""
    return tokens.filter(text.has_hash("token")).withColumnRenamed("token", "hashtag")


def line_hashtags(lines: DataFrame) -> DataFrame:
    """Return one row per ``hashtag`` occurrence in a relayed ``line``."""
    return filter_hashtags(tokenize(lines.filter(text.has_hash("line"))))


def post_hashtags(posts: DataFrame) -> DataFrame:
    """Return one row per ``hashtag`` occurrence in a post's ``text``."""
    return filter_hashtags(
        tokenize(posts.filter(text.has_hash("text")), text.replace_line_breaks("text"))
    )


def post_lines(posts: DataFrame) -> DataFrame:
    """Return one row per non-empty line of a post's ``text``, as ``tweet``."""
    return posts.withColumn("tweet", explode(text.lines("text")))


def relayed_texts(lines: DataFrame) -> DataFrame:
    """Keep non-empty relayed lines, renaming the column to ``tweet``."""
    return lines.filter(col("line") != "").withColumnRenamed("line", "tweet")


def count_by(df: DataFrame, key: str, per: Sequence[Column | str] = ()) -> DataFrame:
    """Count rows per ``key``, as ``<key>_count``. On a stream these are running totals."""
    return df.groupBy(*per, key).agg(count("*").alias(f"{key}_count"))


def count_hashtags(posts: DataFrame, per: Sequence[Column | str] = ()) -> DataFrame:
    """Count the occurrences of each ``hashtag`` in the posts, as ``hashtag_count``."""
    return count_by(post_hashtags(posts), "hashtag", per)


def count_texts(posts: DataFrame, per: Sequence[Column | str] = ()) -> DataFrame:
    """Count the occurrences of each non-empty line (``tweet``) in the posts, as ``tweet_count``."""
    return count_by(post_lines(posts), "tweet", per)


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def filter_repeated(counts: DataFrame, threshold: int = REPEAT_THRESHOLD) -> DataFrame:
    """Keep non-empty lines whose count exceeds ``threshold``."""
    return counts.filter((col("tweet_count") > threshold) & (col("tweet") != ""))


def top_k(
    counts: DataFrame, key: str, count_col: str, k: int = BOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` rows by descending count, breaking ties by ascending key."""
    return counts.orderBy(desc(count_col), key).limit(k)


def first_per_group(
    df: DataFrame, per: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark limits every group to ``k`` rows in each input partition before the shuffle (for ``k``
    up to 1000), so a group of any size is safe.
    """
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def top_k_per_group(
    counts: DataFrame, per: Sequence[str], key: str, count_col: str, k: int = BOARD_SIZE
) -> DataFrame:
    """Return each group's ``top_k`` as ``(*per, place, key, count_col)``."""
    return first_per_group(counts, per, [desc(count_col), key], k).select(
        *per, "place", key, count_col
    )


def query_counts(
    views: Mapping[str, DataFrame], sql: str, parameters: dict[str, int] | None = None
) -> DataFrame:
    """Register count tables as temp views under the given names and run ``sql`` against them.

    The SQL may reference any of the ``parameters`` as ``:name``.
    """
    for name, counts in views.items():
        counts.createOrReplaceTempView(name)
    return next(iter(views.values())).sparkSession.sql(sql, parameters)
