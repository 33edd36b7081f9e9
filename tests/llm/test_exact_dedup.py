"""Tests for exact deduplication, including hash collisions."""

import pytest
from pyspark.sql.functions import col, length, lit, nullif

from tagtide.llm import joins
from tagtide.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.comparing import rows
from tests.llm.corpora import make_docs_df, make_df


@pytest.mark.parametrize("content_hash", [md5_bytes, length], ids=["md5", "colliding"])
def test_only_byte_identical_texts_are_duplicates(spark, content_hash):
    docs = make_docs_df(spark, ["ab", "aB", "ab", None, "", "ab ", "aB", "ba"])
    assert rows(
        find_exact_duplicates(docs, content_hash=content_hash).drop("text")
    ) == [
        (0, 0, 2, True),
        (1, 1, 2, True),
        (2, 0, 2, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 5, 1, True),
        (6, 1, 2, False),
        (7, 7, 1, True),
    ]
    deduped_df = drop_exact_duplicates(docs, content_hash=content_hash)
    assert [row[0] for row in rows(deduped_df)] == [0, 1, 3, 5, 7]


@pytest.mark.parametrize(("keep", "stays"), [("smallest", -(2**63)), ("largest", 3)])
def test_keeps_one_row_per_text_with_tied_and_null_ids(spark, keep, stays):
    input_rows = [
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (-(2**63), "a"),
        (None, "b"),
        (None, "b"),
    ]
    deduped_df = drop_exact_duplicates(make_df(spark, "documents", input_rows), keep)
    assert rows(deduped_df.drop("lang")) == [(None, "b"), (stays, "a")]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_saturated_bloom_filter_does_not_change_join_result(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 2)
    df = spark.range(300, numPartitions=2).select(nullif("id", lit(3)).alias("k"), "id")
    lookup_df = spark.range(0, 300, 5, 2).select(
        col("id").alias("k"), lit("x").alias("found")
    )
    assert rows(joins.join_with_prefilter(df, lookup_df, "k", how)) == rows(
        df.join(lookup_df, "k", how)
    )
