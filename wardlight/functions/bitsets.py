"""Bitsets of small non-negative integers, such as the days or months a patient was active.

Unlike `collect_set` and `count_distinct`, a bitset has a fixed width and is combined map-side
within the enclosing aggregation, so it gives exact results without an extra shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS_PER_WORD = 64


def bitset(value: Column, size: int) -> Column:
    """Aggregate the values in the range [0, `size`) into a bitset."""
    return F.array(*_bitset_words(value, size))


def count_members(value: Column, size: int) -> Column:
    """Return an aggregate that counts the distinct values in the range [0, `size`)."""
    return sum(F.bit_count(word).cast("long") for word in _bitset_words(value, size))


def has_member(bits: Column, value: Column) -> Column:
    word = F.get(bits, (value / _BITS_PER_WORD).cast("int"))
    return F.getbit(word, value % _BITS_PER_WORD) == 1


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only bit `bit_index` modulo 64 set."""
    bit_offset = bit_index.bitwiseAND(_BITS_PER_WORD - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)


def _bitset_words(value: Column, size: int) -> list[Column]:
    mask = bit_mask(value)
    words = []
    for word_start in range(0, size, _BITS_PER_WORD):
        in_word = value.between(word_start, min(word_start + _BITS_PER_WORD, size) - 1)
        words.append(F.bit_or(F.when(in_word, mask).otherwise(0)))
    return words
