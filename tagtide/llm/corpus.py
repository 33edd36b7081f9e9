"""Helpers for reading corpus tables and converting documents to the schema the operators expect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from tagtide.sources.tables import table_path

MAX_DOC_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty."""
    return text_or_empty(text).cast("binary")


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 with U+FFFD so that Python can decode it, treating null as empty."""
    return make_valid_utf8(text_or_empty(text))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``(key, doc_id, text, row)``, where ``row`` is the whole input row as a struct.

    ``key`` is a join key that lets results be shuffled without their text. It is never null,
    distinguishes texts that share an id, and sorts by id with null ids last.
    """
    doc_id = col("doc_id").cast("long")
    text = text_or_empty("text")
    key = struct(
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("id"), xxhash64(text).alias("tag")
    )
    return docs.select(
        key.alias("key"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        struct("*").alias("row"),
    )
