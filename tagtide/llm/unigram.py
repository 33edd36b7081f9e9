"""Unigram language model with add-one smoothing, used as a baseline for other language models.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The vocabulary
is exact and stays in a DataFrame. A bounded number of the most frequent words is broadcast for a
map-side lookup and the rest are joined, so frequent words never become skewed join keys.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    size,
    struct,
    zeroifnull,
)

from tagtide.llm.batches import BATCH_BYTES, slice_by_bytes
from tagtide.llm.corpus import utf8_bytes
from tagtide.storage.workspace import materialize

# Words are lowercased, so an uppercase end token cannot collide with one.
_END_TOKEN = "E"
_MAX_BROADCAST_WORD_LENGTH = 64


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return materialized ``(token, count)`` rows for ``text``. Null text yields one end token."""
    texts = docs.select(utf8_bytes("text").alias("text"))
    partial_counts = texts.mapInArrow(
        _count_partition_tokens, "token binary, count long"
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def score_tokens(
    docs: DataFrame, vocabulary: DataFrame, broadcast_words: int = 1 << 19
) -> DataFrame:
    """Score each row, replacing ``text`` with ``n_tokens, n_known, train_tokens, base_score``.

    ``base_score`` is the sum of log10((c + 1) / (N + V + 1)) over the tokens, where c is the
    token's count in ``vocabulary``, N the total token count and V the vocabulary size. Existing
    columns with those four names are overwritten. Null text is treated as empty.
    ``broadcast_words`` affects the query plan but not the result.
    """
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    count_histogram = sorted(
        vocabulary.groupBy("count").count().collect(), reverse=True
    )
    total_tokens = 0
    vocab_size = 0
    min_common_count = math.inf
    for count, num_words in count_histogram:
        total_tokens = total_tokens + count * num_words
        vocab_size = vocab_size + num_words
        min_common_count = count if vocab_size <= broadcast_words else min_common_count
    is_common = (col("count") >= min_common_count) & (
        length("token") <= _MAX_BROADCAST_WORD_LENGTH
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        vocabulary.filter(is_common).toArrow()
    )

    @arrow_udf("n_tokens long, log_counts double, rest array<binary>")
    def lookup_common_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _lookup_common_tokens(*block, broadcast_vocab.value)
                for block in _iter_token_blocks(texts)
            ]
        )

    lookup_results = materialize(
        docs.select(
            monotonically_increasing_id().alias("row_id"),
            struct("*").withField("text", lit("")).alias("row"),
            lookup_common_udf(utf8_bytes("text")).alias("common"),
        )
    )
    rare_stats = (
        lookup_results.select("row_id", explode("common.rest").alias("token"))
        .join(vocabulary.filter(~is_common), "token")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("known"),
            F.sum(log10(col("count") + 1)).alias("log_counts"),
        )
    )
    # The rare-token arrays dominate the row size, and only their length is needed after the join.
    doc_stats = lookup_results.select(
        "row_id",
        "row",
        "common.n_tokens",
        col("common.log_counts").alias("common_log_counts"),
        size("common.rest").alias("n_rare"),
    )
    n_tokens = col("n_tokens")
    log_numerator = col("common_log_counts") + zeroifnull("log_counts")
    scored_row = (
        col("row")
        .withField("n_tokens", n_tokens)
        .withField("n_known", n_tokens - col("n_rare") + zeroifnull("known"))
        .withField("train_tokens", lit(total_tokens).cast("long"))
        .withField(
            "base_score",
            log_numerator - n_tokens * math.log10(total_tokens + vocab_size + 1),
        )
        .dropFields("text")
    )
    return (
        doc_stats.join(rare_stats, "row_id", "left")
        .select(scored_row.alias("row"))
        .select("row.*")
    )


def _iter_token_blocks(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Tokenize texts in blocks, yielding each block's flattened tokens and per-text offsets."""
    for block_slice in slice_by_bytes(texts, BATCH_BYTES):
        block = pc.ascii_lower(texts[block_slice].cast(pa.string(), safe=False))
        block = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(block, _END_TOKEN, " ")
        )
        block = pc.ascii_split_whitespace(block)
        yield block.values.cast(pa.binary()), block.offsets.to_numpy().astype(np.int64)


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens, _ in _iter_token_blocks(batch["text"]):
            yield pa.record_batch(tokens.value_counts().flatten(), ["token", "count"])


def _lookup_common_tokens(
    tokens: pa.Array, offsets: np.ndarray, common_vocab: pa.Table
) -> pa.Array:
    """Return each text's token count, summed log counts of common tokens, and remaining tokens."""
    vocab_indices = pc.index_in(tokens, common_vocab["token"])
    log_counts = (
        pc.log10(pc.add(common_vocab["count"], 1))
        .take(vocab_indices)
        .fill_null(0)
        .to_numpy()
    )
    rare_indices = np.flatnonzero(vocab_indices.is_null())
    rare_tokens = pa.ListArray.from_arrays(
        rare_indices.searchsorted(offsets), tokens.take(rare_indices)
    )
    columns = [np.diff(offsets), np.add.reduceat(log_counts, offsets[:-1]), rare_tokens]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "log_counts", "rest"])
