"""Row filters with SQL ``DELETE`` semantics: a row goes only when the
predicate is true, never when it is null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepack.functions.text import col


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows for which ``predicate`` is true; null keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def drop_blank(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove rows where any listed column is NULL or exactly ''."""
    for c in cols:
        df = df.filter(col(c).isNotNull() & (col(c) != ""))
    return df


def drop_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove rows where any listed column is NULL."""
    return df.dropna(subset=cols)


def drop_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Remove rows whose text matches a SQL ``LIKE`` pattern; NULL stays."""
    return delete_where(df, col(column).like(pattern))


def keep_matching(df: DataFrame, column: str, regex: str) -> DataFrame:
    """Remove rows whose text fails ``regex``; NULL stays."""
    return df.filter(col(column).isNull() | col(column).rlike(regex))


def audit_rows(df: DataFrame, column: str, like: str | None = None,
               not_regex: str | None = None) -> DataFrame:
    """The rows that :func:`drop_like` or :func:`keep_matching` would remove."""
    if like is not None:
        return df.filter(col(column).like(like))
    if not_regex is not None:
        return df.filter(~col(column).rlike(not_regex))
    raise ValueError("give like or not_regex")
