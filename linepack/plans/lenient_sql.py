"""DuckDB statements stating what the lenient cleaning jobs return."""

from linepack.plans.duckdb_sql import first_token, month_date, na, num, slash_date

_SEG_NUM = [
    ("Segment_Length", "segment_length_km"),
    ("Pipe_Outside_Diameter", "pipe_outside_diameter_mm"),
    ("Pipe_Wall_Thickness", "pipe_wall_thickness_mm"),
    ("Pipe_Max_Operating_Pressure", "pipe_max_operating_pressure_kpa"),
    ("Pipe_Stress_Level", "pipe_stress_level_yield_strength"),
    ("H2S_Content", "h2s_content_mol_percentage"),
    ("Approx_Lat", "lat"),
    ("Approx_Lon", "lon"),
]
_WELL_NUM = [
    ("Failure_Top_Depth_mKB", "failure_top_depth_mkb"),
    ("Failure_Bottom_Depth_mKB", "failure_bottom_depth_mkb"),
    ("Approx_Lat", "lat"),
    ("Approx_Lon", "lon"),
]
_WELL_DATES = [("Detection_Date", "detection_date"), ("Report_Date", "report_date"),
               ("Final_Drill_Date", "final_drill_date")]

def clean_segments_sql(extra: tuple[str, ...] = ()) -> str:
    """Lenient registry rows, with ``extra`` raw columns of the first row carried along."""
    carried = "".join(f", {c}" for c in extra)
    return f"""
WITH tok AS (
  SELECT load_seq, {na('Pipeline_Licence_Segment_Id')} AS pipeline_id,
         {', '.join(f"{na(r)} AS {r}" for r, _ in _SEG_NUM)},
         {na('Permit_Approval_Date')} AS Permit_Approval_Date{carried}
  FROM segments_raw
), firsts AS (
  SELECT * FROM tok
  QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY load_seq) = 1
)
SELECT pipeline_id, {', '.join(f"{num(r)} AS {c}" for r, c in _SEG_NUM)},
       {slash_date(first_token('Permit_Approval_Date'))} AS permit_approval_date{carried}
FROM firsts
"""


# Lenient registry rows: first row per NA-nulled segment id, ten typed columns.
CLEAN_SEGMENTS_LENIENT_SQL = clean_segments_sql()

# Every raw failure row with the lenient NA-token and parsing rules (no dedup).
PARSED_WELL_ROWS_SQL = f"""
SELECT load_seq, licence_number, company_name,
       {', '.join(f"{num(r)} AS {c}" for r, c in _WELL_NUM)},
       {', '.join(f"{month_date(r, 69)} AS {c}" for r, c in _WELL_DATES)}
FROM (
  SELECT load_seq, {na('Licence_Number')} AS licence_number,
         {na('Licensee_Name')} AS company_name,
         {', '.join(f"{na(r)} AS {r}" for r, _ in _WELL_NUM)},
         {', '.join(f"{na(r)} AS {r}" for r, _ in _WELL_DATES)}
  FROM well_failures_raw) t
"""

# Lenient failure rows: first row per NA-nulled licence text, nine typed columns.
CLEAN_WELLS_LENIENT_SQL = f"""
WITH tok AS (
  SELECT load_seq, {na('Licence_Number')} AS licence_number,
         {na('Licensee_Name')} AS company_name,
         {', '.join(f"{na(r)} AS {r}" for r, _ in _WELL_NUM)},
         {', '.join(f"{na(r)} AS {r}" for r, _ in _WELL_DATES)}
  FROM well_failures_raw
), firsts AS (
  SELECT * FROM tok
  QUALIFY row_number() OVER (PARTITION BY licence_number ORDER BY load_seq) = 1
)
SELECT licence_number, company_name,
       {', '.join(f"{num(r)} AS {c}" for r, c in _WELL_NUM)},
       {', '.join(f"{month_date(r, 69)} AS {c}" for r, c in _WELL_DATES)}
FROM firsts
"""

# Failure count and mean top depth per exact company name over the lenient wells.
FAILURES_BY_COMPANY_SQL = f"""
SELECT company_name, count(*) AS failure_count, avg(failure_top_depth_mkb) AS avg_top_depth
FROM ({CLEAN_WELLS_LENIENT_SQL}) w
WHERE company_name IS NOT NULL
GROUP BY company_name
"""

# The same summary over every raw failure row (no licence dedup).
FAILURES_BY_COMPANY_ALL_ROWS_SQL = f"""
SELECT company_name, count(*) AS failure_count, avg(top) AS avg_top_depth
FROM (SELECT {na('Licensee_Name')} AS company_name,
             {num(na('Failure_Top_Depth_mKB'))} AS top
      FROM well_failures_raw) w
WHERE company_name IS NOT NULL
GROUP BY company_name
"""

# Failure rows received per UTC day, distinct licences, and reports older than 365 days.
FAILURES_PER_DAY_SQL = f"""
SELECT CAST(to_timestamp(floor(epoch(Received_At) / 86400) * 86400) AS TIMESTAMP) AS day_start,
       count(*) AS received,
       count(DISTINCT CASE WHEN Licence_Number <> '' THEN Licence_Number END) AS distinct_licences,
       count_if(coalesce(CAST(to_timestamp(floor(epoch(Received_At) / 86400) * 86400) AS DATE)
                         - rd > 365, false)) AS backfilled
FROM (SELECT *, {month_date(na('Report_Date'), 69)} AS rd FROM well_failures_raw) w
GROUP BY 1
"""
