"""Join documents to a sparse lookup table without shuffling the text of unmatched documents.

The lookup keys are added to a fixed-size Bloom filter, which is broadcast. Only rows that pass the
filter enter the exact join. The false positive rate rises as the keys saturate the filter, so the
cost approaches that of a regular shuffle join, but the result is unaffected. The lookup table is
read twice and should be materialized.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of filter rows (two longs each). Effective for up to five million keys.
_FILTER_WORDS = 1 << 19
_BIT_OFFSETS = (32, 40, 48)


def with_candidate_flag(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Add ``maybe_listed``, which is false only if ``key`` is definitely not in ``lookup_df``."""
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    one = lit(1).cast("long")
    # Shifting a long uses only the low six bits of the shift amount.
    bits = (
        call_function("shiftleft", one, shiftright(key_hash, offset).cast("int"))
        for offset in _BIT_OFFSETS
    )
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_candidate = col("_bits").isNotNull() & (col("_bits").bitwiseAND(mask) == mask)
    return joined.select(*df.columns, is_candidate.alias("maybe_listed"))


def split_by_key(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup_df`` and definite non-matches."""
    flagged = with_candidate_flag(df, lookup_df, key)
    is_candidate = col("maybe_listed")
    return flagged.filter(is_candidate).select(*df.columns), flagged.filter(
        ~is_candidate
    ).select(*df.columns)


def join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Return the same rows as ``df.join(lookup_df, key, how)`` for inner/left/semi/anti joins."""
    candidates, unmatched = split_by_key(df, lookup_df, key)
    joined = candidates.join(lookup_df, key, how)
    if how in ("left", "anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined
