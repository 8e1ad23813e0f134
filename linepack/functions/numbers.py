"""Number parsing for the lenient and strict profiles.

``try_cast`` alone accepts texts such as ``1d``, ``0x1p3`` and ``NaN``, so each
cast is guarded by a pattern that states which texts count as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType

# A plain decimal number with optional sign, fraction and exponent (lenient rule).
_LENIENT_BODY = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
LENIENT_NUMBER = rf"^{_LENIENT_BODY}\z"
# The same number with surrounding spaces allowed (the text is trimmed before the cast).
LENIENT_NUMBER_PADDED = rf"^ *{_LENIENT_BODY} *\z"
# Numbers the strict rules accept: optional minus, digits, optional fraction.
SIGNED_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
# Unsigned form used to null out bad shape lengths and years.
UNSIGNED_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"


def parse_double(c: Column) -> Column:
    """Lenient number: the space-trimmed text as a double, else null.

    The pattern admits no NaN or infinity text; a value that overflows to
    infinity (such as ``1e400``) becomes null. Spark orders NaN above
    infinity, so one comparison rejects both.
    """
    v = F.when(c.rlike(LENIENT_NUMBER_PADDED), F.trim(c).try_cast(DoubleType()))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def is_strict_number(c: Column) -> Column:
    return F.trim(c).rlike(SIGNED_NUMBER)


def to_decimal(c: Column, precision: int, scale: int = 2) -> Column:
    """Strict number: trimmed text to decimal(p, s), rounded half away from zero.

    Null when the text is not a plain number or does not fit; callers compare
    with the input to tell a bad value from a missing one.
    """
    t = F.trim(c)
    return F.when(t.rlike(SIGNED_NUMBER), t.try_cast(DecimalType(precision, scale)))


def to_rounded_int(c: Column) -> Column:
    """Strict whole number: rounds half away from zero, null if not a number or too big."""
    t = F.trim(c)
    return F.when(t.rlike(SIGNED_NUMBER),
                  t.try_cast(DecimalType(38, 0)).try_cast(IntegerType()))
