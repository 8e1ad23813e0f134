"""DuckDB statements stating what the raw-table profiles return."""

from linepack.plans.duckdb_sql import (ISO_RE, MONTH_NAME_RE, SIGNED_NUMBER_RE, SLASH_RE,
                                       is_token, matches, na, num, quote)
from linepack.plans.profiles import DATE_COLUMNS, NUMERIC_COLUMNS
from linepack.sources.tables import SEGMENTS_RAW_COLUMNS, WELL_FAILURES_RAW_COLUMNS

# Rows and stored columns per raw table.
RAW_TABLE_SHAPES_SQL = """
SELECT 'segments_raw' AS "table", count(*) AS rows,
       (SELECT count(*) FROM (DESCRIBE segments_raw))::INTEGER AS columns FROM segments_raw
UNION ALL
SELECT 'well_failures_raw', count(*), (SELECT count(*) FROM (DESCRIBE well_failures_raw))::INTEGER
FROM well_failures_raw
UNION ALL
SELECT 'segment_updates', count(*), (SELECT count(*) FROM (DESCRIBE segment_updates))::INTEGER
FROM segment_updates
UNION ALL
SELECT 'licensees', count(*), (SELECT count(*) FROM (DESCRIBE licensees))::INTEGER FROM licensees
"""

# Segment ids seen more than once, with count and first load position.
DUPLICATE_SEGMENT_IDS_SQL = """
SELECT Pipeline_Licence_Segment_Id, count(*) AS count_dup, min(load_seq) AS first_load_seq
FROM segments_raw GROUP BY Pipeline_Licence_Segment_Id HAVING count(*) > 1
"""

# Licence texts (NULL one group) seen more than once.
DUPLICATE_WELL_LICENCES_SQL = """
SELECT Licence_Number, count(*) AS count_dup, min(load_seq) AS first_load_seq
FROM well_failures_raw GROUP BY Licence_Number HAVING count(*) > 1
"""

# First and last five registry rows in load order.
PREVIEW_LOAD_ORDER_SQL = """
WITH h AS (
  SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY load_seq) AS INTEGER) AS rank,
         load_seq, Pipeline_Licence_Segment_Id, Licence_Number, Permit_Approval_Date
  FROM segments_raw ORDER BY load_seq LIMIT 5
), t AS (
  SELECT 'tail' AS "end", CAST(row_number() OVER (ORDER BY load_seq DESC) AS INTEGER) AS rank,
         load_seq, Pipeline_Licence_Segment_Id, Licence_Number, Permit_Approval_Date
  FROM segments_raw ORDER BY load_seq DESC LIMIT 5
)
SELECT * FROM h UNION ALL SELECT * FROM t WHERE load_seq NOT IN (SELECT load_seq FROM h)
"""


def _class(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN trim({c}, ' ') = '' THEN 'blank' "
            f"WHEN {matches(c, SLASH_RE)} THEN 'slash' "
            f"WHEN regexp_matches({c}, '(?s)^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} .') THEN 'slash_time' "
            f"WHEN {matches(c, '[0-9]+')} THEN 'serial' WHEN {matches(c, ISO_RE)} THEN 'iso' "
            f"WHEN {matches(c, MONTH_NAME_RE)} THEN 'month_name' ELSE 'other' END")


# Raw date texts per column and format class.
DATE_FORMAT_PROFILE_SQL = "SELECT \"column\", class, count(*) AS rows FROM (" + " UNION ALL ".join(
    f"SELECT {quote(c)} AS \"column\", {_class(c)} AS class FROM {t}"
    for t, cols in DATE_COLUMNS.items() for c in cols) + ") x GROUP BY \"column\", class"

# Distinct non-numeric texts in the raw numeric columns.
INVALID_NUMERIC_VALUES_SQL = "SELECT \"table\", \"column\", value, count(*) AS rows FROM (" + \
    " UNION ALL ".join(
        f"SELECT {quote(t)} AS \"table\", {quote(c)} AS \"column\", {c} AS value FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} <> '' AND NOT {matches(f'trim({c}, chr(32))', SIGNED_NUMBER_RE)}"
        for t, cols in NUMERIC_COLUMNS.items() for c in cols) + \
    ") x GROUP BY \"table\", \"column\", value"

# Failure rows whose parsed bottom depth is shallower than the top depth.
INVALID_DEPTH_INTERVALS_SQL = f"""
SELECT * FROM (
  SELECT load_seq, Licence_Number, {num(na('Failure_Top_Depth_mKB'))} AS top_mkb,
         {num(na('Failure_Bottom_Depth_mKB'))} AS bottom_mkb
  FROM well_failures_raw) x
WHERE bottom_mkb < top_mkb
"""

# Raw registry rows removed by first-in-load-order dedup on segment id.
REMOVED_SEGMENT_DUPLICATES_SQL = """
SELECT * FROM (
  SELECT load_seq, Pipeline_Licence_Segment_Id,
         CAST(row_number() OVER (PARTITION BY Pipeline_Licence_Segment_Id ORDER BY load_seq) AS INTEGER) AS rank
  FROM segments_raw) r
WHERE rank > 1
"""

# Raw failure rows removed by first-in-load-order dedup on licence text.
REMOVED_WELL_DUPLICATES_SQL = """
SELECT * FROM (
  SELECT load_seq, Licence_Number,
         CAST(row_number() OVER (PARTITION BY Licence_Number ORDER BY load_seq) AS INTEGER) AS rank
  FROM well_failures_raw) r
WHERE rank > 1
"""

# Dense row ids in load order.
ASSIGN_ROW_IDS_SQL = """
SELECT load_seq, Pipeline_Licence_Segment_Id, row_number() OVER (ORDER BY load_seq) AS Row_ID
FROM segments_raw
"""


def _null_profile(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for c, is_text in columns:
        blank = f"count_if({c} = '')" if is_text else "0"
        tok = f"count_if({c} IS NULL OR {is_token(c)})" if is_text else f"count_if({c} IS NULL)"
        parts.append(f"SELECT {quote(table)} AS \"table\", {quote(c)} AS \"column\", "
                     f"count_if({c} IS NULL) AS nulls, CAST({blank} AS BIGINT) AS blanks, "
                     f"{tok} AS na_tokens FROM {table}")
    return " UNION ALL ".join(parts)


def raw_null_counts_sql(segment_columns: list[tuple[str, bool]],
                        well_columns: list[tuple[str, bool]]) -> str:
    """Missing values per column; the column lists come from the stored schemas."""
    return (_null_profile("segments_raw", segment_columns) + " UNION ALL "
            + _null_profile("well_failures_raw", well_columns))


# Missing values per column of both raw tables.
RAW_NULL_COUNTS_SQL = raw_null_counts_sql(
    [(c, c != "load_seq") for c in SEGMENTS_RAW_COLUMNS],
    [(c, c not in ("load_seq", "Received_At")) for c in WELL_FAILURES_RAW_COLUMNS])

# How each raw column name normalises, and whether two names of a table collide.
NORMALIZED_HEADERS_SQL = """
SELECT table_name AS "table", CAST(ordinal_position AS INTEGER) AS position,
       column_name AS original, normalized,
       count(*) OVER (PARTITION BY table_name, normalized) > 1 AS collides
FROM (SELECT table_name, ordinal_position, column_name,
             replace(lower(trim(column_name, ' ')), ' ', '_') AS normalized
      FROM information_schema.columns
      WHERE table_name IN ('segments_raw', 'well_failures_raw')) c
"""

# Rows written to each working table: all raw rows.
WORKING_TABLE_ROWS_SQL = """
SELECT 'pipelines_mod' AS "table", count(*) AS rows FROM segments_raw
UNION ALL
SELECT 'well_failures_mod', count(*) FROM well_failures_raw
"""
