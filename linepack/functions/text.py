"""Text rules shared by the cleaning profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts the lenient profile reads as missing (pandas' default NA strings plus "n/a").
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)


def col(name: str) -> Column:
    """A column by name, quoted so that names with dots or brackets resolve."""
    return F.col(f"`{name}`")


def null_na_tokens(c: Column, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Null when the untrimmed text is exactly one of ``tokens``."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def is_blank(c: Column) -> Column:
    """True for NULL or exactly ''; text of spaces is not blank."""
    return c.isNull() | (c == "")


def replace_blank(c: Column, value: str | None) -> Column:
    """Exactly '' becomes ``value``; NULL stays NULL; other text is kept."""
    return F.when(c == "", F.lit(value).cast("string")).otherwise(c)


def null_invalid(c: Column, regex: str) -> Column:
    """NULL unless the trimmed text is non-empty and the untrimmed text matches."""
    return F.when((F.trim(c) != "") & c.rlike(regex), c)


def first_token(c: Column, sep: str = " ") -> Column:
    """Text before the first ``sep``; a leading separator gives ''."""
    return F.substring_index(c.cast("string"), sep, 1)
