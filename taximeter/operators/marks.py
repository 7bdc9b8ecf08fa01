"""Marks: a small summary of a set of keys, to find the few rows that need a join or a sort.

Deduplication and keyed writes concern the rows whose key occurs elsewhere. To
find those by a join or a window, all rows would be shuffled whole. Here only
the hashes of keys are: the set is reduced to one bit for each hash, 64 bits to
a row, and sent to every task. A row without a mark has a key outside the set;
a row with one may be there by chance, so an exact step must follow. There are
at most ``BITS`` marks, whatever the size of the set; the more keys it has, the
more rows are left for the exact step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def _place(hashed: Column) -> tuple[Column, Column]:
    """The word that holds a hash's bit, and the bit's number in it."""
    bit = F.pmod(hashed, F.lit(BITS))
    return F.shiftright(bit, 6), (bit % 64).cast("int")


def marks(keys: DataFrame, hashed: Column) -> DataFrame:
    """The marks of some keys, given the hash of each."""
    word, bit = _place(hashed)
    return keys.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))


def split(rows: DataFrame, hashed: Column, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows without a mark, whose keys are not in the set, and the others, whose keys may be."""
    word, bit = _place(hashed)
    found = rows.withColumn("_place", word).join(F.broadcast(marked), F.col("_place") == F.col("_word"), "left")
    is_set = F.coalesce(F.call_function("getbit", F.col("_bits"), bit) == 1, F.lit(False))
    return found.where(~is_set).select(*rows.columns), found.where(is_set).select(*rows.columns)


__all__ = ["marks", "split"]
