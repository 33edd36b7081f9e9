"""Parse raw feed lines into typed posts. Malformed lines never fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tagtide.functions import json_fields as json
from tagtide.operators.distribution import with_computed
from tagtide.session import ALLOW_DUPLICATE_JSON_KEYS_CONF

OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"
NO_TEXT = "no_text"
BAD_TEXT = "bad_text"

# Top-level keys of the feed's service notices, in order of precedence.
NOTICES = ("delete", "limit", "warning")

_JSON_WHITESPACE = " \t\r\n"


def with_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add ``text`` parsed as a VARIANT, or null unless it is exactly one standard JSON value.

    For duplicate keys the last value is used, which requires a session setting. Spark's parser
    ignores trailing content after the first value, so the text is parsed as
    ``[<text>,<its hash>]`` and accepted only if the second element is the hash.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_JSON_KEYS_CONF) != "true":
        raise ValueError(
            f"decoding needs {ALLOW_DUPLICATE_JSON_KEYS_CONF}=true, which build_session sets"
        )
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    value = when(is_single_value, try_variant_get("_sealed", "$[0]", "variant"))
    return with_computed(df.withColumn("_sealed", wrapped), name, value).drop("_sealed")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into ``message``, which is null unless the line is one JSON value."""
    return with_json(messages, "message", col("raw_line"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode each line and add its ``status`` and, for a service notice, its ``notice`` type."""
    status = (
        when(json.is_string("message", "$.text"), OK)
        .when(json.has_field("message", "$.text"), BAD_TEXT)
        .when(col("message").isNotNull(), NO_TEXT)
        .when(btrim("raw_line", lit(_JSON_WHITESPACE)) == "", BLANK)
        .otherwise(MALFORMED)
    )
    notice = coalesce(
        *(when(json.has_field("message", f"$.{key}"), key) for key in NOTICES)
    )
    return with_computed(decode_messages(messages), "status", status).withColumn(
        "notice", when(col("status") == NO_TEXT, notice)
    )


def is_post() -> Column:
    """Return whether a classified line is a post."""
    return col("status") == OK


def is_object() -> Column:
    """Return whether a decoded line is exactly one JSON object."""
    return col("message").isNotNull() & btrim(
        "raw_line", lit(_JSON_WHITESPACE)
    ).startswith("{")


def deleted_id() -> Column:
    """Return the post ID from a decoded delete notice, or null if there is none."""
    return json.get_integer_field("message", "$.delete.status.id")


def with_post_fields(decoded: DataFrame) -> DataFrame:
    """Add the typed fields of a post. Column pruning skips extraction of unused fields."""
    return decoded.withColumns(
        {
            "id": json.get_integer_field("message", "$.id"),
            "ts": json.get_timestamp_field("message", "$.ts"),
            "lang": json.get_string_field("message", "$.lang"),
            "lon": json.get_number_field("message", "$.coordinates.coordinates[0]"),
            "lat": json.get_number_field("message", "$.coordinates.coordinates[1]"),
            "text": json.get_string_field("message", "$.text"),
            "user_id": json.get_integer_field("message", "$.user.id"),
        }
    )


def select_posts(classified: DataFrame) -> DataFrame:
    """Filter classified lines to posts and extract their typed fields."""
    posts = with_post_fields(classified.filter(is_post()))
    return posts.drop("raw_line", "message", "status", "notice")
