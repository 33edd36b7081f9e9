"""Exact deduplication using a 128-bit content hash with byte-for-byte verification.

Only the hashes are shuffled for the full corpus. Texts with a duplicate hash are then grouped by
content, so a hash collision never causes different texts to be treated as duplicates.

Null and empty texts are duplicates of each other. Identical rows are handled like any other
duplicate. A row with a null id is kept only if every id in its group is null. Empty input
produces empty output.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    md5,
    min_by,
    pmod,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tagtide.llm.corpus import with_row_key
from tagtide.llm.joins import split_by_key
from tagtide.operators.distribution import get_shuffle_partitions
from tagtide.storage.workspace import materialize

KeepStrategy = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]


def md5_bytes(text: Column) -> Column:
    """Return the default content hash. Collisions are safe because texts are also compared."""
    return unhex(md5(text))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Return ``(doc_id, text, keep_id, group_size, kept)`` for each row, ignoring other columns.

    ``keep_id`` is the smallest or largest id among rows with the same text, ``group_size`` is
    the number of such rows, and ``kept`` indicates whether this row's id equals ``keep_id``.
    """
    candidates, unique = _split_by_duplicate_hash(docs, content_hash)
    salted = candidates.withColumn(
        "salt", pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(docs)))
    )
    # Replicate each group's aggregates only for the salt values that occur in that group.
    duplicate_groups = (
        salted.groupBy("hash", "text")
        .agg(
            min_by("doc_id", _id_sort_key(keep)).alias("keep_id"),
            count("*").alias("group_size"),
            collect_set("salt").alias("salt"),
        )
        .filter(col("group_size") > 1)
        .withColumn("salt", explode("salt"))
    )
    joined = salted.join(duplicate_groups, ["hash", "salt", "text"], "left")
    keep_id = coalesce("keep_id", "doc_id")
    return joined.unionByName(unique, allowMissingColumns=True).select(
        "doc_id",
        "text",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Keep exactly one full row per distinct text, breaking id ties deterministically."""
    candidates, unique = _split_by_duplicate_hash(docs, content_hash)
    sort_key = struct(
        col("doc_id").isNull(), _id_sort_key(keep), xxhash64(to_json("row"))
    )
    deduplicated = candidates.groupBy("hash", "text").agg(
        min_by("row", sort_key).alias("row")
    )
    return deduplicated.select("row.*").union(unique.select("row.*"))


def _id_sort_key(keep: KeepStrategy) -> Column:
    """Return a sort key that orders the id to keep first."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return col("doc_id") if keep == "smallest" else bitwise_not("doc_id")


def _split_by_duplicate_hash(
    docs: DataFrame, content_hash: ContentHash
) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates and rows whose hash is definitely unique."""
    hashed = with_row_key(docs).withColumn("hash", content_hash(col("text")))
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    return split_by_key(hashed, materialize(duplicate_hashes), "hash")
