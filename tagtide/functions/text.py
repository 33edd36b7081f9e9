"""Tokenization of post text into lines, hashtags, search tokens and sentiment words.

Every function returns null for null text, for which ``explode`` produces no rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_remove,
    concat,
    contains,
    forall,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    trim,
    unhex,
    when,
)

HASH = "#"

_WORD_PATTERN = "[a-z]+(?:'[a-z]+)?"
_SEARCH_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_REPOST_PREFIX_PATTERN = r"\A(?:RT @[A-Za-z0-9_]+: )++"
_URL_PATTERN = r"(?<![^ \t\r\n])https?://[^ \t\r\n]*"


def has_hash(text: Column | str) -> Column:
    """Return whether the text contains '#'. Supports predicate pushdown into Parquet scans."""
    return contains(text, lit(HASH))


def tokens(text: Column | str) -> Column:
    """Split the text on single spaces, keeping empty tokens. Tabs are not delimiters."""
    return split(text, " ")


def replace_line_breaks(text: Column | str) -> Column:
    """Replace each CR and LF with a space."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def hashtags(text: Column | str) -> Column:
    """Extract hashtags (tokens containing '#') in order of appearance, without normalization."""
    return F.filter(tokens(replace_line_breaks(text)), has_hash)


def transmitted_lines(text: Column | str) -> Column:
    """Return the lines received when the text is sent with a trailing LF, including empty ones.

    A trailing CR combines with that LF into a single CRLF, so it does not add a line.
    """
    return split(regexp_replace(text, r"\r\z", ""), r"\r\n|\r|\n")


def lines(text: Column | str) -> Column:
    """Split the text into non-empty lines. Nothing is trimmed, so lines of spaces are kept."""
    return array_remove(split(replace(text, lit("\r"), lit("\n")), "\n"), "")


def words(text: Column | str) -> Column:
    """Extract lowercased English words for sentiment scoring, in order of appearance."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def alphanumeric_tokens(text: Column | str) -> Column:
    """Extract the distinct lowercased sequences of Unicode letters and digits."""
    joined_tokens = array_join(
        regexp_extract_all(text, lit(_SEARCH_TOKEN_PATTERN), 0), " "
    )
    return array_except(tokens(lower(joined_tokens)), array(lit("")))


def search_tokens(text: Column | str) -> Column:
    """Return the tokens to match track terms against: alphanumeric tokens, plus '#' if present."""
    hash_token = when(has_hash(text), array(lit(HASH))).otherwise(array())
    return concat(alphanumeric_tokens(text), hash_token)


def term_tokens(term: Column) -> Column:
    """Return the tokens a track term requires. Only the bare term '#' requires the '#' token."""
    return when(term == HASH, array(lit(HASH))).otherwise(alphanumeric_tokens(term))


def has_all_tokens(text_tokens: Column, required_tokens: Column) -> Column:
    """Return whether ``required_tokens`` is a non-empty subset of ``text_tokens``."""
    return (size(required_tokens) > 0) & forall(
        required_tokens, lambda token: array_contains(text_tokens, token)
    )


def core_text(text: Column | str) -> Column:
    """Normalize the text: strip leading repost prefixes, remove URLs and collapse whitespace."""
    stripped = regexp_replace(
        regexp_replace(text, _REPOST_PREFIX_PATTERN, ""), _URL_PATTERN, ""
    )
    return trim(regexp_replace(stripped, r"[ \t\r\n]+", " "))


def fingerprint(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the full text, for use as a compact shuffle key."""
    return unhex(sha2(text, 256))
