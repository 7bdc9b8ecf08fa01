"""Ids in half their size while they are shuffled.

The feed's ids are long texts of hexadecimal digits. They make up most of a
trip's bytes, and fast compression hardly shrinks them. Two digits fit one byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDS = ["trip_id", "taxi_id"]
# The last byte tells how the others are to be read.
DIGITS, AS_SENT = b"\x01", b"\x00"


def packed(text: Column) -> Column:
    """Text as bytes, two hexadecimal digits to a byte where that loses nothing; different texts stay different."""
    digits = F.unhex(text)
    whole = F.concat(text.cast("binary"), F.lit(AS_SENT))
    return F.when(F.lower(F.hex(digits)) == text, F.concat(digits, F.lit(DIGITS))).otherwise(whole)


def unpacked(data: Column) -> Column:
    """The text that ``packed`` was given."""
    body = F.substring(data, F.lit(1), F.length(data) - 1)
    return F.when(F.endswith(data, F.lit(DIGITS)), F.lower(F.hex(body))).otherwise(body.cast("string"))


def rebalanced(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows with equal values of ``by`` brought together, in partitions of a good size; the ids travel packed."""
    ids = [c for c, kind in rows.dtypes if c in IDS and kind == "string" and c not in by]
    if not ids:
        return rows.hint("rebalance", *by)
    sent = rows.withColumns({c: packed(F.col(c)) for c in ids}).hint("rebalance", *by)
    return sent.withColumns({c: unpacked(F.col(c)) for c in ids})


__all__ = ["packed", "rebalanced", "unpacked"]
