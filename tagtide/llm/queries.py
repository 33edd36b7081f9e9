"""Predefined reports that run each corpus operator over a full table in ``data_dir``.

Where an operator returns texts or long lists, the report outputs their SHA-256 digests, so runs
can be compared without storing another copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    zeroifnull,
)

from tagtide.llm.batches import configure_small_batches
from tagtide.llm.bpe import Tokenizer, read_ranks
from tagtide.llm.chat import format_transcripts, thread_messages
from tagtide.llm.context_mixing import train_mixing_model
from tagtide.llm.corpus import with_row_key, read_corpus_table
from tagtide.llm.decontamination import report_contamination
from tagtide.llm.exact_dedup import find_exact_duplicates
from tagtide.llm.language_id import train_language_model
from tagtide.llm.license_texts import LICENSE_NAMES
from tagtide.llm.licenses import scan_licenses
from tagtide.llm.near_dedup import find_near_duplicates
from tagtide.llm.substring_dedup import remove_repeated_passages
from tagtide.llm.unigram import count_tokens, score_tokens
from tagtide.operators.distribution import repartition_if_few_splits


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a context-mixing model and a unigram baseline.

    Both models train on six sevenths of the documents. High bits per byte suggest low-quality text.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", _is_held_out(7), "text")
    train_docs = docs.filter(~col("held_out"))
    mixing_scores = train_mixing_model(train_docs).score(docs).drop("doc_id")
    unigram_scores = score_tokens(
        with_row_key(docs).select("key", "row.*"), count_tokens(train_docs)
    )
    return unigram_scores.join(mixing_scores, "key").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a transcript in reply order, with quoted text removed."""
    return format_transcripts(
        thread_messages(read_corpus_table(spark, data_dir, "conversations"))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, marking the largest id as kept."""
    duplicates = find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2("text", 256).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (Jaccard >= 0.75 on five-word shingles)."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", _is_held_out(4), "text", "lang"
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return docs.withColumn("found", model.identify("text")).select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's BPE token count and digests of its token ids and decoded text."""
    round_trip = Tokenizer(spark, read_ranks()).round_trip("text")
    tokenized = _read_documents(spark, data_dir).withColumn("coded", round_trip)
    token_ids = col("coded.ids")
    return tokenized.select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's removed word count and a digest of the remaining text.

    Words are removed if they belong to a 13-word passage that occurs in an earlier document.
    """
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 75% of a benchmark item's five-word shingles."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return report_contamination(docs, items).select(
        "doc_id",
        "contaminated",
        size("item_ids").cast("long").alias("n_items"),
        "containment",
        array_join(col("item_ids").cast("array<string>"), ",").alias("items"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels.

    The baseline columns only count matches of the four most common license names.
    """

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    name_matches = F.filter(
        "matches", lambda match: match.template.isin(*LICENSE_NAMES)
    )
    scanned = scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "named", name_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("named").cast("long").alias("n_base"),
        array_min("named.start").cast("long").alias("first_word"),
        array_max("named.start").cast("long").alias("last_word"),
        format_labels("named").alias("base_labels"),
        format_labels("matches").alias("labels"),
        zeroifnull(array_max("matches.score")).alias("score"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with batching and partitioning tuned for Python UDFs."""
    configure_small_batches(spark)
    return repartition_if_few_splits(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out test fold. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )
