"""Lenient number parsing and guarded casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatekit.functions.text import WHITE_SPACE

# A plain decimal number: optional sign, digits with optional point and
# fraction (or a point and digits), optional exponent. Anything else, such
# as '1,200', '$5', '1d', '0x1p3', 'inf' or 'NaN', is not a number.
NUMBER_CORE = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_TEXT = f"^{WHITE_SPACE}*({NUMBER_CORE}){WHITE_SPACE}*$"

_INF = float("inf")


PLAIN_NUMBER = f"^{NUMBER_CORE}$"


def number_core(col: Column | str) -> Column:
    """The plain-number text inside optional white space, or '' when none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, NUMBER_TEXT, 1)


def parse_plain_number(trimmed: Column | str) -> Column:
    """A double from text already stripped of white space; null unless the
    text is a plain number (the value may still be infinite)."""
    c = F.col(trimmed) if isinstance(trimmed, str) else trimmed
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def finite(col: Column | str) -> Column:
    """The value when it is finite, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(c) < F.lit(_INF), c)


def lenient_double(col: Column | str) -> Column:
    """Parse text as a double; null when it is not a plain finite number.

    As one expression the parsed value is referenced twice; bulk cleaning
    strips, parses (``parse_plain_number``) and guards (``finite``) in
    separate projections instead, so each step runs once per value.
    """
    return finite(number_core(col).try_cast("double"))


def above(col: Column | str, floor: float) -> Column:
    """The value when it is above ``floor``, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > F.lit(floor), c)


def int_above(col: Column | str, floor: float) -> Column:
    """Integer part of a double when it is above ``floor``, else null."""
    return above(col, floor).try_cast("int")


def positive(col: Column | str) -> Column:
    """The value when it is above 0, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > 0, c)


def to_cents(col: Column | str, precision: int = 12) -> Column:
    """Round to cents, halves away from zero, as DECIMAL(precision, 2).

    Values that do not fit the declared precision become null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(f"decimal({precision},2)")


def integer_digits(col: Column | str) -> Column:
    """Number of digits left of the decimal point (0 counts as one digit)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.floor(F.abs(c)).cast("string"))
