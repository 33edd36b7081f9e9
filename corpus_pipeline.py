"""Standard pipeline from raw documents to token ids, built on the ``tagtide.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the full output of the previous stage. All stages but the last filter ``docs`` and preserve its
schema. The first stage drops null and empty texts, and the second drops duplicate rows. Rows with
a null id are retained, but deduplication prefers a duplicate with a non-null id. Empty input
produces empty output.

All stages share the same executors, so they configure the session to use small buffers. A stage
called directly leaves those settings in place because its result is lazy; ``run`` reverts them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tagtide.llm.batches import configure_small_buffers, get_small_buffer_config
from tagtide.llm.bpe import Tokenizer, read_ranks
from tagtide.llm.corpus import read_corpus_table
from tagtide.llm.decontamination import drop_contaminated
from tagtide.llm.exact_dedup import drop_exact_duplicates
from tagtide.llm.language_id import drop_unidentified, train_language_model
from tagtide.llm.near_dedup import drop_near_duplicates
from tagtide.session import default_settings
from tagtide.storage.workspace import IterationCheckpointer, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the languages present in the ``lang`` column."""
    configure_small_buffers(spark)
    return drop_unidentified(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the smallest id."""
    configure_small_buffers(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    configure_small_buffers(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    configure_small_buffers(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with the 50k byte-level vocabulary in ``TOKENIZER_DIR``.

    Returns ``(doc_id, token_ids, n_tokens)``.
    """
    configure_small_buffers(spark)
    token_ids = Tokenizer(spark, read_ranks()).encode("text")
    encoded_df = docs.select("doc_id", token_ids.alias("token_ids"))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark, keep=1)
    for _, stage in STAGES:
        with default_settings(spark, get_small_buffer_config(spark)), scratch_scope():
            docs = checkpointer.save(stage(spark, docs, sf_dir))
    return docs
