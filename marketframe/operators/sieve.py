"""Bitmap prefilters that let rows unaffected by a keyed join or aggregation skip the shuffle.

A key consists of a series and a timestamp. The relevant hours are broadcast as a bitmap, with 64
hours of a series per word. Words are hashed into a fixed number of slots to bound the broadcast
size. Slot collisions and timestamps in the same hour only cause false positives, which the exact
join or aggregation resolves afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from marketframe.functions.times import epoch_hour

SLOTS = 2**22


def split_possible_matches(
    df: DataFrame, other: DataFrame, key: Sequence[str], time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely not in ``other`` and possible matches.

    ``time_col`` must be part of ``key``.
    """
    word, bit = _hour_bitmap_position(key, time_col)
    return _split_by_bitmap(
        df, other.select(word.alias("word"), bit.alias("bits")), word, bit
    )


def split_possible_duplicates(
    df: DataFrame, key: Sequence[str], time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely unique and possible duplicates.

    ``time_col`` must be part of ``key``. Hours with an even row count cancel out of a word's XOR.
    If two rows for each such hour plus one for every other hour equals the word's row count, only
    the even-count hours can hold duplicates. Otherwise any hour in the word can.
    """
    word, bit = _hour_bitmap_position(key, time_col)
    present_bits = bit_or(bit)
    even_count_bits = present_bits.bitwiseXOR(bit_xor(bit))
    count_matches = count("*") == bit_count(present_bits) + bit_count(even_count_bits)
    duplicate_bits = (
        when(count_matches, even_count_bits).otherwise(present_bits).alias("bits")
    )
    return _split_by_bitmap(
        df,
        df.groupBy(word.alias("word")).agg(duplicate_bits).filter("bits != 0"),
        word,
        bit,
    )


def bitmap_position(
    series_cols: Sequence[str], number: Column
) -> tuple[Column, Column]:
    """Return the word key and bit mask for an integer in a series. Null gets its own word."""
    word = struct(*series_cols, shiftright(number, 6).alias("span"))
    bit_index = coalesce(pmod(number, lit(64)).cast("int"), lit(0))
    return word, call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def _hour_bitmap_position(key: Sequence[str], time_col: str) -> tuple[Column, Column]:
    return bitmap_position(
        [name for name in key if name != time_col], epoch_hour(time_col)
    )


def _split_by_bitmap(
    df: DataFrame, bitmap: DataFrame, word: Column, bit: Column
) -> tuple[DataFrame, DataFrame]:
    slots = bitmap.groupBy(_hash_slot(col("word")).alias("slot")).agg(
        bit_or("bits").alias("bits")
    )
    joined = df.join(broadcast(slots), _hash_slot(word) == col("slot"), "left")
    is_unset = coalesce("bits", lit(0)).bitwiseAND(bit) == 0
    return joined.filter(is_unset).select(df.columns), joined.filter(~is_unset).select(
        df.columns
    )


def _hash_slot(word: Column) -> Column:
    return xxhash64(word).bitwiseAND(SLOTS - 1)
