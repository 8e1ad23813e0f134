"""Building blocks for the DuckDB statements that state independently what some
jobs return. They mirror the rules of :mod:`linepack.functions` in DuckDB's
dialect and are only used by tests; the jobs themselves never run DuckDB."""

from __future__ import annotations

from linepack.functions.dates import MONTHS
from linepack.functions.text import NA_TOKENS


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def na(c: str, tokens: tuple[str, ...] = NA_TOKENS) -> str:
    """NULL when ``c`` is exactly an NA token."""
    return f"CASE WHEN {c} IN ({', '.join(quote(t) for t in tokens)}) THEN NULL ELSE {c} END"


def is_token(c: str, tokens: tuple[str, ...] = NA_TOKENS) -> str:
    return f"({c} IN ({', '.join(quote(t) for t in tokens)}))"


LENIENT_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
SIGNED_NUMBER_RE = r"-?[0-9]+(\.[0-9]+)?"
UNSIGNED_NUMBER_RE = r"[0-9]+(\.[0-9]+)?"
SLASH_RE = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
MONTH_NAME_RE = r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}"
ISO_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
SERIAL_RE = r"[0-9]+"


def matches(c: str, regex: str) -> str:
    return f"regexp_full_match({c}, {quote(regex)})"


def num(c: str) -> str:
    """Lenient number: trimmed text as DOUBLE when it is a plain number and finite."""
    t = f"trim({c}, ' ')"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN {matches(t, LENIENT_NUMBER_RE)} AND isfinite({v}) THEN {v} END)"


def dec(c: str, p: int, s: int = 2) -> str:
    t = f"trim({c}, ' ')"
    return f"(CASE WHEN {matches(t, SIGNED_NUMBER_RE)} THEN TRY_CAST({t} AS DECIMAL({p},{s})) END)"


def slash_date(c: str) -> str:
    return f"(CASE WHEN {matches(c, SLASH_RE)} THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END)"


def iso_date(c: str) -> str:
    return f"(CASE WHEN {matches(c, ISO_RE)} THEN TRY_CAST({c} AS DATE) END)"


def month_date(c: str, pivot: int) -> str:
    pat = quote(r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})")
    day = f"TRY_CAST(regexp_extract({c}, {pat}, 1) AS INTEGER)"
    mon = f"list_position([{', '.join(quote(m) for m in MONTHS)}], lower(regexp_extract({c}, {pat}, 2)))"
    yy = f"TRY_CAST(regexp_extract({c}, {pat}, 3) AS INTEGER)"
    year = f"({yy} + CASE WHEN {yy} >= {pivot} THEN 1900 ELSE 2000 END)"
    iso = f"printf('%04d-%02d-%02d', {year}, {mon}, {day})"
    return f"(CASE WHEN {matches(c, MONTH_NAME_RE)} AND {mon} > 0 THEN TRY_CAST({iso} AS DATE) END)"


def first_token(c: str) -> str:
    return f"split_part({c}, ' ', 1)"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"(2 * 6371.0088 * asin(sqrt(least(1.0, {a}))))"


def usable(lat: str, lon: str) -> str:
    return (f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND abs({lat}) <= 60 "
            f"AND abs({lon}) <= 180)")
