"""DuckDB statements stating what the strict cleaning jobs return."""

from linepack.plans.duckdb_sql import (MONTH_NAME_RE, SIGNED_NUMBER_RE, SLASH_RE,
                                       UNSIGNED_NUMBER_RE, dec, matches, month_date, quote,
                                       slash_date)

_BLANK = "({c} IS NULL OR {c} = '')"


def _blank(c: str) -> str:
    return _BLANK.format(c=c)


def _null_invalid(c: str) -> str:
    return f"CASE WHEN trim({c}, ' ') <> '' AND {matches(c, UNSIGNED_NUMBER_RE)} THEN {c} END"


# Registry rows after row ids, dedup by segment id and blank-licence deletion.
_SEGMENTS_EXAMINED = """
WITH ids AS (
  SELECT *, row_number() OVER (ORDER BY load_seq) AS Row_ID FROM segments_raw
), firsts AS (
  SELECT * FROM ids
  QUALIFY row_number() OVER (PARTITION BY Pipeline_Licence_Segment_Id ORDER BY load_seq) = 1
)
SELECT * FROM firsts WHERE NOT (Licence_Number IS NULL OR Licence_Number = '')
"""

# Strict registry rows that reach the casts, still text.
_SEGMENTS_PREPARED = f"""
SELECT Pipeline_Licence_Segment_Id,
       Segment_Length AS Segment_Length_km,
       Pipe_Outside_Diameter AS Pipe_Outside_Diameter_mm,
       CASE WHEN Pipe_Wall_Thickness = '' THEN '0' ELSE Pipe_Wall_Thickness END AS Pipe_Wall_Thickness_mm,
       Pipe_Max_Operating_Pressure AS Pipe_Max_Operating_Pressure_kPa,
       CASE WHEN Pipe_Stress_Level = '' THEN '0' ELSE Pipe_Stress_Level END AS Pipe_Stress_Level_Yield_Strength,
       CASE WHEN H2S_Content = '' THEN '0' ELSE H2S_Content END AS H2S_Content_mol_percentage,
       Approx_Lat AS Approx_Lat_degrees, Approx_Lon AS Approx_Lon_degrees,
       {_null_invalid('Shape_Length')} AS Shape_Length_meters,
       {_null_invalid('Last_Occurrence_Year')} AS Last_Occurrence_Year,
       Permit_Approval_Date, Pipe_Material, Substance_1, Segment_Status, Row_ID
FROM ({_SEGMENTS_EXAMINED}) e
WHERE Permit_Approval_Date IS NOT NULL AND {matches('Permit_Approval_Date', SLASH_RE)}
"""

_SEG_DEC = [("Segment_Length_km", 9), ("Pipe_Outside_Diameter_mm", 8),
            ("Pipe_Wall_Thickness_mm", 8), ("Pipe_Max_Operating_Pressure_kPa", 10),
            ("Pipe_Stress_Level_Yield_Strength", 6), ("H2S_Content_mol_percentage", 8),
            ("Approx_Lat_degrees", 9), ("Approx_Lon_degrees", 9), ("Shape_Length_meters", 14)]
_YEAR = ("(CASE WHEN " + matches("trim(Last_Occurrence_Year, ' ')", SIGNED_NUMBER_RE) +
         " THEN TRY_CAST(TRY_CAST(trim(Last_Occurrence_Year, ' ') AS DECIMAL(38,0)) AS INTEGER) END)")

# Strict registry: typed columns in output order.
CLEAN_SEGMENTS_STRICT_SQL = f"""
SELECT Pipeline_Licence_Segment_Id,
       {', '.join(f"{dec(c, p)} AS {c}" for c, p in _SEG_DEC)},
       {_YEAR} AS Last_Occurrence_Year,
       {slash_date('Permit_Approval_Date')} AS Permit_Approval_Date,
       Pipe_Material, Substance_1, Segment_Status, CAST(Row_ID AS BIGINT) AS Row_ID
FROM ({_SEGMENTS_PREPARED}) p
"""

# Failure rows after row ids, dedup by licence, blank-licence and blank-depth deletion.
_WELLS_EXAMINED = """
WITH ids AS (
  SELECT *, row_number() OVER (ORDER BY load_seq) AS Row_ID FROM well_failures_raw
), firsts AS (
  SELECT * FROM ids
  QUALIFY row_number() OVER (PARTITION BY Licence_Number ORDER BY load_seq) = 1
)
SELECT * FROM firsts
WHERE NOT (Licence_Number IS NULL OR Licence_Number = '')
  AND NOT (Failure_Top_Depth_mKB IS NULL OR Failure_Top_Depth_mKB = '')
  AND NOT (Failure_Bottom_Depth_mKB IS NULL OR Failure_Bottom_Depth_mKB = '')
"""

_DATES = ["Detection_Date", "Report_Date", "Final_Drill_Date"]


def _date_bad(c: str) -> str:
    return f"({_blank(c)} OR NOT {matches(c, MONTH_NAME_RE)})"


_WELLS_PREPARED = f"""
SELECT * FROM ({_WELLS_EXAMINED}) e
WHERE {' AND '.join(f'NOT {_date_bad(c)}' for c in _DATES)}
"""

# Strict failures: typed columns in output order.
CLEAN_WELLS_STRICT_SQL = f"""
SELECT Licence_Number, Licensee_Name AS Company_Name,
       {', '.join(f"{month_date(c, 70)} AS {c}" for c in _DATES)},
       {dec('Approx_Lat', 9)} AS Approx_Lat_degrees, {dec('Approx_Lon', 9)} AS Approx_Lon_degrees,
       CAST(Row_ID AS BIGINT) AS Row_ID,
       {dec('Failure_Top_Depth_mKB', 10)} AS Failure_Top_Depth_mKB,
       {dec('Failure_Bottom_Depth_mKB', 10)} AS Failure_Bottom_Depth_mKB
FROM ({_WELLS_PREPARED}) p
"""

_PERMIT_RULE = (
    "CASE WHEN Permit_Approval_Date IS NULL OR Permit_Approval_Date = '' THEN 'missing' "
    f"WHEN {matches('Permit_Approval_Date', '[0-9]+')} OR Permit_Approval_Date LIKE '%-%' THEN 'dash' "
    f"WHEN NOT {matches('Permit_Approval_Date', SLASH_RE)} THEN 'shape' END")

# Registry rows deleted by the strict permit-date rules, with the rule.
AUDIT_PERMIT_DATES_SQL = f"""
SELECT * FROM (
  SELECT Pipeline_Licence_Segment_Id, load_seq, Permit_Approval_Date, {_PERMIT_RULE} AS rule
  FROM ({_SEGMENTS_EXAMINED}) e) a
WHERE rule IS NOT NULL
"""

_FIRST_BAD_DATE = ("CASE " + " ".join(f"WHEN {_date_bad(c)} THEN {quote(c)}" for c in _DATES)
                   + " END")
_FIRST_BAD_VALUE = ("CASE " + " ".join(f"WHEN {_date_bad(c)} THEN {c}" for c in _DATES) + " END")

# Failure rows deleted by the strict date rules, with the first failing column.
AUDIT_WELL_DATES_SQL = f"""
SELECT Licence_Number, load_seq, {_FIRST_BAD_DATE} AS "column", {_FIRST_BAD_VALUE} AS value
FROM ({_WELLS_EXAMINED}) e
WHERE {' OR '.join(_date_bad(c) for c in _DATES)}
"""

# Raw registry rows the strict job drops, with the first reason.
STRICT_REJECTED_SEGMENTS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Pipeline_Licence_Segment_Id ORDER BY load_seq) AS rn
  FROM segments_raw
), why AS (
  SELECT load_seq, Pipeline_Licence_Segment_Id,
         CASE WHEN rn > 1 THEN 'duplicate'
              WHEN Licence_Number IS NULL OR Licence_Number = '' THEN 'licence'
              ELSE 'permit_' || ({_PERMIT_RULE}) END AS reason
  FROM ranked
)
SELECT * FROM why WHERE reason IS NOT NULL
"""

# Raw failure rows the strict job drops, with the first reason.
STRICT_REJECTED_WELLS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Licence_Number ORDER BY load_seq) AS rn
  FROM well_failures_raw
), why AS (
  SELECT load_seq, Licence_Number,
         CASE WHEN rn > 1 THEN 'duplicate'
              WHEN {_blank('Licence_Number')} THEN 'licence'
              WHEN {_blank('Failure_Top_Depth_mKB')} THEN 'top_depth'
              WHEN {_blank('Failure_Bottom_Depth_mKB')} THEN 'bottom_depth'
              {' '.join(f"WHEN {_date_bad(c)} THEN {quote(c.lower())}" for c in _DATES)}
         END AS reason
  FROM ranked
)
SELECT * FROM why WHERE reason IS NOT NULL
"""

# Distinct non-numeric wall thickness texts the strict job audits before its casts.
INVALID_WALL_THICKNESS_SQL = f"""
SELECT DISTINCT Pipe_Wall_Thickness_mm FROM (
  SELECT CASE WHEN Pipe_Wall_Thickness = '' THEN '0' ELSE Pipe_Wall_Thickness END
         AS Pipe_Wall_Thickness_mm
  FROM ({_SEGMENTS_EXAMINED}) e) t
WHERE Pipe_Wall_Thickness_mm IS NOT NULL
  AND NOT {matches("trim(Pipe_Wall_Thickness_mm, ' ')", SIGNED_NUMBER_RE)}
"""


def _cast_error_rows(table: str, source: str, casts: list[tuple[str, str]]) -> str:
    parts = [f"SELECT {quote(table)} AS \"table\", {quote(c)} AS \"column\", {c} AS value "
             f"FROM ({source}) s WHERE {c} IS NOT NULL AND ({expr}) IS NULL"
             for c, expr in casts]
    return " UNION ALL ".join(parts)


_SEG_CASTS = [(c, dec(c, p)) for c, p in _SEG_DEC] + [
    ("Last_Occurrence_Year", _YEAR), ("Permit_Approval_Date", slash_date("Permit_Approval_Date"))]
_WELL_PREPARED_NAMED = f"""
SELECT Approx_Lat AS Approx_Lat_degrees, Approx_Lon AS Approx_Lon_degrees,
       Failure_Top_Depth_mKB, Failure_Bottom_Depth_mKB, {', '.join(_DATES)}
FROM ({_WELLS_PREPARED}) w
"""
_WELL_CASTS = [("Approx_Lat_degrees", dec("Approx_Lat_degrees", 9)),
               ("Approx_Lon_degrees", dec("Approx_Lon_degrees", 9)),
               ("Failure_Top_Depth_mKB", dec("Failure_Top_Depth_mKB", 10)),
               ("Failure_Bottom_Depth_mKB", dec("Failure_Bottom_Depth_mKB", 10))] + [
    (c, month_date(c, 70)) for c in _DATES]

# Values that would make the strict casts fail, by table, column and value.
STRICT_CAST_ERRORS_SQL = f"""
SELECT "table", "column", value, count(*) AS rows FROM (
  {_cast_error_rows('pipelines', _SEGMENTS_PREPARED, _SEG_CASTS)}
  UNION ALL
  {_cast_error_rows('wells', _WELL_PREPARED_NAMED, _WELL_CASTS)}
) e
GROUP BY "table", "column", value
"""

# Every raw failure row judged alone (no dedup) that the strict rules would reject, with the reason.
QUARANTINE_WELLS_SQL = f"""
SELECT load_seq,
       CASE WHEN {_blank('Licence_Number')} THEN 'licence'
            WHEN {_blank('Failure_Top_Depth_mKB')} THEN 'top_depth'
            WHEN {_blank('Failure_Bottom_Depth_mKB')} THEN 'bottom_depth'
            {' '.join(f"WHEN {_date_bad(c)} THEN {quote(c.lower())}" for c in _DATES)}
       END AS reason
FROM well_failures_raw
WHERE {_blank('Licence_Number')} OR {_blank('Failure_Top_Depth_mKB')}
   OR {_blank('Failure_Bottom_Depth_mKB')} OR {' OR '.join(_date_bad(c) for c in _DATES)}
"""

# One row per table of the strict run: raw rows, keys seen more than once, clean rows.
STRICT_CLEANING_RUN_SQL = f"""
SELECT 'pipelines' AS "table", (SELECT count(*) FROM segments_raw) AS raw_rows,
       (SELECT count(*) FROM (SELECT Pipeline_Licence_Segment_Id FROM segments_raw
                               GROUP BY 1 HAVING count(*) > 1) d) AS duplicate_keys,
       (SELECT count(*) FROM ({CLEAN_SEGMENTS_STRICT_SQL}) c) AS clean_rows
UNION ALL
SELECT 'wells', (SELECT count(*) FROM well_failures_raw),
       (SELECT count(*) FROM (SELECT Licence_Number FROM well_failures_raw
                               GROUP BY 1 HAVING count(*) > 1) d),
       (SELECT count(*) FROM ({CLEAN_WELLS_STRICT_SQL}) c)
"""
