"""Column expressions that type feed text, JVM-side and null-safe.

The feed sends numbers and times as text. Text that is not a plain number or
an ISO date-time becomes NULL instead of failing the job (ANSI casts throw) or
slipping through as NaN, infinity or a Java literal such as ``1d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taximeter.schemas import MONEY

# A plain decimal number: optional spaces, sign, digits with an optional point
# and fraction (or a point and fraction), optional exponent, optional spaces.
NUMERIC_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# An ISO date and time with 'T' or a space between them and an optional fraction.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number."""
    return _col(c).rlike(NUMERIC_PATTERN)


def parse_double(c: str | Column) -> Column:
    """Text to double; anything but a finite plain number is NULL."""
    text = _col(c)
    value = text.try_cast("double")
    return F.when(
        is_numeric_text(text) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))),
        value,
    )


def parse_money(c: str | Column) -> Column:
    """Text to decimal(10,2), rounding half up; non-numbers and overflow are NULL."""
    text = _col(c)
    return F.when(is_numeric_text(text), F.trim(text).try_cast(MONEY))


def parse_whole(c: str | Column) -> Column:
    """Text to int when it holds a whole number ('12' or '12.0'); else NULL."""
    value = parse_double(c)
    return F.when(value == F.floor(value), value.try_cast("int"))


def parse_time(c: str | Column) -> Column:
    """ISO date-time text to a zone-less timestamp; anything else is NULL."""
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def round4(c: Column) -> Column:
    """Round a double to 4 places, half up: floor(x * 10000 + 0.5) / 10000.

    Beyond 1e14 a double has no such places, and the value is returned as it is.
    """
    return F.when(F.abs(c) < 1e14, F.floor(c * F.lit(10000.0) + F.lit(0.5)) / F.lit(10000.0)).otherwise(c)
