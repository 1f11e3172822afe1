"""Scalar column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number with an optional exponent, e.g. "-12",
# "1000.5", ".5", "1.234e+03". Text such as "1.234,50", "x" or "N/A" does not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed integer written with digits only, no spaces.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_flag(c: Column | str) -> Column:
    """1 where the value is null, else 0."""
    return F.when(_col(c).isNull(), F.lit(1)).otherwise(F.lit(0))


def double_text(c: Column | str) -> Column:
    """A number as Spark prints it: shortest round-trip digits, at least one
    decimal for doubles, E notation from 1e7 up and below 1e-3."""
    return _col(c).cast("string")


def labelled_text(label: str, c: Column | str) -> tuple[Column, Column]:
    """A constant label paired with a value rendered as text."""
    return F.lit(label), double_text(c)


def range_label(lo: Column | str, hi: Column | str, close: str = "]") -> Column:
    """``[lo - hi]`` or ``[lo - hi)`` from two columns rendered as text."""
    return F.concat(F.lit("["), double_text(lo), F.lit(" - "), double_text(hi), F.lit(close))


def truncate_to_int(c: Column | str) -> Column:
    """Truncate toward zero to a 32-bit integer; NaN or out of range gives null."""
    return _col(c).try_cast("int")


def round_half_even(c: Column | str, scale: int = 1) -> Column:
    """Round to ``scale`` decimals with ties to even, judged on the shortest
    decimal text of the double (0.25 -> 0.2, 0.35 -> 0.4)."""
    return F.bround(_col(c), scale)


def parse_number(c: Column | str) -> Column:
    """Text read as a double when, surrounding spaces aside, it is a signed
    decimal with optional exponent; anything else is null, never an error."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_int32_exact(c: Column | str) -> Column:
    """Text read as a 32-bit integer only when it is exactly a signed integer
    with no spaces and within range; otherwise null."""
    v = _col(c)
    return F.when(v.rlike(INTEGER_TEXT), v.try_cast("int"))
