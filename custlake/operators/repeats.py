"""Separate rows with unique keys from potential duplicates, without shuffling full rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from custlake.operators.naming import make_unique_column_name

# Size of the duplicate-key bitmap in 64-bit words, which caps its broadcast at 8 MB of values.
BITMAP_WORDS = 2**19


def split_duplicate_candidates(
    df: DataFrame, key: str, num_words: int = BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique ``key`` and duplicate candidates. Null counts as a key.

    Only the key is shuffled. Each duplicate key is hashed to one bit of a bitmap, so the candidates include false
    positives: 3% of the unique rows at a million duplicate keys. ``df`` is scanned once for the keys and again for
    each output, so it should be materialized.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    word_col = make_unique_column_name(df, "_word_no")
    bits_col = make_unique_column_name(df, "_bits")

    duplicate_keys = (
        df.groupBy(key)
        .agg(when(count("*") > 1, bit_mask).alias(bits_col))
        .filter(isnotnull(bits_col))
    )
    bitmap = duplicate_keys.groupBy(word_index.alias(word_col)).agg(
        bit_or(bits_col).alias(bits_col)
    )
    joined = df.join(broadcast(bitmap), word_index == col(word_col), "left")
    is_unique = zeroifnull(bits_col).bitwiseAND(bit_mask) == 0
    return joined.filter(is_unique).drop(word_col, bits_col), joined.filter(
        ~is_unique
    ).drop(word_col, bits_col)
