"""Typing text columns in bulk, either leniently (bad text becomes null) or
strictly (bad text fails the job, naming the columns)."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepack.functions.dates import parse_month_name_date, parse_slash_date, ISO_DATE
from linepack.functions.numbers import parse_double, to_decimal, to_rounded_int
from linepack.functions.text import col


class CastError(ValueError):
    def __init__(self, columns: list[str]):
        self.columns = columns
        super().__init__(f"values that do not cast in column(s) {', '.join(columns)}")


def cast_expr(c: Column, target: str) -> Column:
    """One column's cast: ``double``, ``int``, ``decimal(p,s)``, ``date:M/d/yyyy``,
    ``date:d-MMM-yy`` (pivot 69), ``date:d-MMM-yy/70`` or ``date:yyyy-MM-dd``."""
    if target == "double":
        return parse_double(c)
    if target == "int":
        return to_rounded_int(c)
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", target)
    if m:
        return to_decimal(c, int(m.group(1)), int(m.group(2)))
    if target == "date:M/d/yyyy":
        return parse_slash_date(c)
    if target.startswith("date:d-MMM-yy"):
        pivot = int(target.split("/")[1]) if "/" in target else 69
        return parse_month_name_date(c, pivot)
    if target == "date:yyyy-MM-dd":
        return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
    raise ValueError(f"unknown cast target {target!r}")


def cast_columns(df: DataFrame, types: dict[str, str], on_error: str = "null") -> DataFrame:
    """Cast the listed text columns in one projection.

    ``on_error='null'`` turns text that does not cast into null. ``'raise'``
    runs one aggregate over the inputs first and raises :class:`CastError`
    naming every column holding a non-null value that does not cast.
    """
    casts = {c: cast_expr(col(c), t) for c, t in types.items()}
    if on_error == "raise":
        flags = [F.max((col(c).isNotNull() & e.isNull()).cast("int")).alias(c)
                 for c, e in casts.items()]
        row = df.agg(*flags).first()
        bad = [c for c in casts if row[c]]
        if bad:
            raise CastError(bad)
    elif on_error != "null":
        raise ValueError("on_error is 'null' or 'raise'")
    return df.withColumns(casts)
