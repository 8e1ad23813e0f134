"""Date parsing for permit dates and well dates.

Spark reads ``yy`` as 20yy, so two-digit years are widened with an explicit
pivot before parsing, and impossible dates (``2/30/1998``, ``31-Feb-98``) give
null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit-year permit dates.
SLASH_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Day-monthname-two-digit-year well dates.
MONTH_NAME_DATE = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z"
# Year-month-day dates.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Spreadsheet day serials.
SERIAL_DAY = r"^[0-9]+\z"

# English month abbreviations, January first.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

LENIENT_PIVOT = 69   # yy 69..99 -> 19yy, 00..68 -> 20yy
STRICT_PIVOT = 70    # yy 70..99 -> 19yy, 00..69 -> 20yy


def parse_slash_date(c: Column) -> Column:
    """``M/d/yyyy`` with one- or two-digit month and day; other text or impossible dates give null."""
    return F.when(c.rlike(SLASH_DATE), F.try_to_date(c, "M/d/yyyy"))


def parse_iso_date(c: Column) -> Column:
    """``yyyy-MM-dd``; other text or impossible dates give null."""
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_month_name_date(c: Column, pivot: int = LENIENT_PIVOT) -> Column:
    """``d-MMM-yy`` in any letter case; ``yy >= pivot`` is 19yy, else 20yy."""
    pattern = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})\z"
    day = F.regexp_extract(c, pattern, 1).try_cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]),
                             F.lower(F.regexp_extract(c, pattern, 2))).cast("int")
    yy = F.regexp_extract(c, pattern, 3).try_cast("int")
    year = yy + F.when(yy >= pivot, F.lit(1900)).otherwise(F.lit(2000))
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(c.rlike(pattern) & (month > 0), F.try_to_date(iso, "yyyy-MM-dd"))


def serial_to_date(c: Column, epoch: str = "1899-12-31") -> Column:
    """All-digit text n becomes ``epoch`` plus n days; other text gives null.

    The default makes 1 read as 1900-01-01; ``epoch='1899-12-30'`` follows the
    spreadsheet convention, where 36526 is 2000-01-01.
    """
    n = c.try_cast("int")
    return F.when(c.rlike(SERIAL_DAY) & n.isNotNull(), F.date_add(F.lit(epoch).cast("date"), n))


def parse_date(c: Column, formats: list[str], pivot: int = LENIENT_PIVOT) -> Column:
    """Text to date with the first format that reads it; null when none does.

    Supported formats: ``M/d/yyyy``, ``yyyy-MM-dd``, ``d-MMM-yy`` (two-digit
    years widened with ``pivot``) and ``serial`` (day numbers from 1900-01-01).
    """
    readers = {
        "M/d/yyyy": parse_slash_date,
        "yyyy-MM-dd": parse_iso_date,
        "d-MMM-yy": lambda x: parse_month_name_date(x, pivot),
        "serial": serial_to_date,
    }
    unknown = [f for f in formats if f not in readers]
    if unknown:
        raise ValueError(f"unsupported date formats: {unknown}")
    return F.coalesce(*[readers[f](c) for f in formats])
