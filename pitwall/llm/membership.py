"""A small filter for the rows of a large table that a join with few keys can match."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the filter. More let fewer other rows pass; any power of two from 64 gives the same join.
BITS = 1 << 22


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS)).cast("int")


def key_filter(keys: DataFrame, name: str) -> Callable[[Column], Column]:
    """A condition that is true for every key in the column ``name`` of ``keys``, null
    included, and false for most others. Rows that it drops before a join need no shuffle."""
    bit = _bit(F.col(name))
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)))
    words = ["0"] * (BITS // 64)
    for word, bits in keys.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(mark)).collect():
        words[word] = str(bits)
    held = F.split(F.lit(",".join(words)), ",").cast("array<bigint>")

    def may_hold(key: Column) -> Column:
        at = _bit(key)
        return F.getbit(F.get(held, F.shiftright(at, 6)), at.bitwiseAND(F.lit(63))) == 1

    return may_hold
