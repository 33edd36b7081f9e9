"""Reconstruct reply threads from messages that quote each other, and strip the quoted text.

Quoted passages are hashed and joined to the earliest message in the same conversation that
contains them unquoted. Each quote level of a message is attributed to the source of most of its
text. A message's parent is the source of its outermost quote level. Nested levels identify that
source's own parent, which links messages that contain no quotes themselves.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    format_string,
    inline,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tagtide.llm import quotes
from tagtide.llm.corpus import sanitize_utf8
from tagtide.llm.joins import split_by_key
from tagtide.llm.reply_order import compute_thread_order
from tagtide.operators.distribution import join_with_adaptive_skew
from tagtide.storage.workspace import materialize, stored_result

_PASSAGES_TYPE = pa.list_(
    pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("size", pa.int32())])
)


def thread_messages(messages: DataFrame) -> DataFrame:
    """Return ``(conv_id, position, turn, role, reply_to, depth, text)`` for each distinct message.

    The input needs ``conv_id``, ``turn`` (chronological order), ``role`` and ``text``; other
    columns are ignored. ``reply_to`` is the parent message's turn, and ``text`` has its quotes
    stripped. ``position`` is a zero-based depth-first order, so each message is directly followed
    by its replies. A message that cannot be linked to an earlier one is a root with ``depth`` 0.

    Duplicate rows are dropped. Distinct messages with the same turn are all kept, in a
    deterministic order. Null text is treated as empty, null turns sort first, and all rows with a
    null ``conv_id`` form one conversation.
    """

    @arrow_udf("string")
    def strip_quotes(texts: pa.Array) -> pa.Array:
        return pa.array(
            (quotes.strip_quoted_lines(text.as_py()) for text in texts), pa.string()
        )

    text = sanitize_utf8("text")
    conversation_key = struct("conv_id")
    message_key = struct("conv_id", "turn", xxhash64("role", text).alias("tag"))
    rows = messages.select(
        conversation_key.alias("conversation"),
        message_key.alias("message"),
        "role",
        text.alias("text"),
    )
    unquoted = rows.select("message", "role", strip_quotes("text").alias("text"))
    threaded = unquoted.dropDuplicates(["message"]).join(
        _compute_thread_positions(rows), "message"
    )
    return threaded.select(
        "message.conv_id",
        "position",
        "message.turn",
        "role",
        col("parent.turn").alias("reply_to"),
        "depth",
        "text",
    )


def format_transcripts(threads: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Format ``thread_messages`` output as ``(conv_id, part, turns, reply_to, transcript)``.

    Each message is rendered as ``<|role|>``, a newline, its text and ``<|end|>``; a null role
    becomes ``unknown``. The ``turns`` and ``reply_to`` arrays are aligned with those messages.
    Long conversations are split into parts, numbered from 0, to bound the row size.
    """
    formatted = format_string(
        "<|%s|>\n%s<|end|>", coalesce("role", lit("unknown")), "text"
    )
    entry = struct("position", "turn", "reply_to", formatted.alias("block"))
    part = floor(col("position") / messages_per_part).alias("part")
    parts = threads.groupBy("conv_id", part).agg(
        sort_array(collect_list(entry)).alias("said")
    )
    return parts.select(
        "conv_id",
        "part",
        col("said.turn").alias("turns"),
        "said.reply_to",
        array_join("said.block", "\n").alias("transcript"),
    )


@stored_result
def _compute_thread_positions(rows: DataFrame) -> DataFrame:
    """Return ``(message, parent, position, depth)`` for each distinct message."""

    @arrow_udf(from_arrow_type(_PASSAGES_TYPE))
    def hash_passages(texts: pa.Array) -> pa.Array:
        return pa.array(
            (quotes.passages(text.as_py()) for text in texts), _PASSAGES_TYPE
        )

    hashed = materialize(
        rows.select("conversation", "message", hash_passages("text").alias("all"))
    )
    passages = hashed.select("conversation", "message", inline("all")).select(
        "message", "level", "size", struct("conversation", "hash").alias("passage")
    )
    messages = hashed.select("conversation", "message").distinct()
    return compute_thread_order(
        materialize(messages.join(_infer_parents(passages), "message", "left"))
    )


def _infer_parents(passages: DataFrame) -> DataFrame:
    """Return ``(message, parent)`` for each message that quotes link to an earlier message."""
    quoted = passages.where(col("level") > 0)
    source_candidates, _ = split_by_key(
        passages.where(col("level") == 0), quoted, "passage"
    )
    originals = source_candidates.groupBy("passage").agg(
        F.min("message").alias("source")
    )
    sources = (
        join_with_adaptive_skew(quoted, originals, "passage")
        .where(col("source") < col("message"))
        .groupBy("message", "level", "source")
        .agg(F.sum("size").alias("size"))
        .groupBy("message", "level")
        .agg(F.max(struct("size", "source"))["source"].alias("source"))
    )
    level_window = Window.partitionBy("message").orderBy("level")
    candidate_edges = sources.select(
        coalesce(lag("source").over(level_window), "message").alias("reply"),
        row_number().over(level_window).alias("hands"),
        "source",
    )
    # A message's own quotes take precedence over links inferred from nested quotes elsewhere.
    return (
        candidate_edges.where(col("source") < col("reply"))
        .groupBy(col("reply").alias("message"))
        .agg(F.min(struct("hands", "source"))["source"].alias("parent"))
    )
