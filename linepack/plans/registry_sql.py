"""DuckDB statements stating what the change-feed jobs return."""

from linepack.plans.duckdb_sql import first_token, na, num, slash_date
from linepack.plans.lenient_sql import CLEAN_SEGMENTS_LENIENT_SQL

_CHANGES = """
SELECT * FROM (SELECT *, upper(trim(Change_Type)) AS kind FROM segment_updates) u
WHERE kind IN ('ADD', 'UPDATE', 'DELETE')
QUALIFY row_number() OVER (PARTITION BY change_seq) = 1
"""

_VALUES = [("Segment_Length", "segment_length_km"),
           ("Pipe_Outside_Diameter", "pipe_outside_diameter_mm"),
           ("Pipe_Wall_Thickness", "pipe_wall_thickness_mm"),
           ("Pipe_Max_Operating_Pressure", "pipe_max_operating_pressure_kpa"),
           ("Pipe_Stress_Level", "pipe_stress_level_yield_strength"),
           ("H2S_Content", "h2s_content_mol_percentage"),
           ("Approx_Lat", "lat"), ("Approx_Lon", "lon")]

# The clean registry after applying the change feed.
REGISTRY_UPSERT_SQL = f"""
WITH w AS (
  SELECT * FROM ({_CHANGES}) c
  QUALIFY row_number() OVER (PARTITION BY Pipeline_Licence_Segment_Id
                             ORDER BY Extract_Time DESC, change_seq DESC) = 1
), changed AS (
  SELECT Pipeline_Licence_Segment_Id AS pipeline_id,
         {', '.join(f"{num(na(r))} AS {c}" for r, c in _VALUES)},
         {slash_date(first_token(na('Permit_Approval_Date')))} AS permit_approval_date,
         change_seq AS last_change_seq
  FROM w WHERE kind <> 'DELETE'
)
SELECT * FROM changed
UNION ALL
SELECT b.*, CAST(NULL AS BIGINT) AS last_change_seq FROM ({CLEAN_SEGMENTS_LENIENT_SQL}) b
WHERE b.pipeline_id IS NULL
   OR b.pipeline_id NOT IN (SELECT Pipeline_Licence_Segment_Id FROM w)
"""

# Validity intervals of each changed segment's versions.
SEGMENT_VERSION_HISTORY_SQL = f"""
SELECT Pipeline_Licence_Segment_Id, change_seq, kind,
       CAST(row_number() OVER p AS INTEGER) AS version,
       Extract_Time AS valid_from, lead(Extract_Time) OVER p AS valid_to,
       lead(change_seq) OVER p IS NULL AS is_current
FROM ({_CHANGES}) c
WINDOW p AS (PARTITION BY Pipeline_Licence_Segment_Id ORDER BY Extract_Time, change_seq)
"""

# Per extract: changes by kind, redeliveries and changes for unknown segments.
CHANGE_FEED_SUMMARY_SQL = """
WITH per AS (
  SELECT change_seq, any_value(Extract_Time) AS Extract_Time,
         any_value(upper(trim(Change_Type))) AS kind,
         any_value(Pipeline_Licence_Segment_Id) AS pid, count(*) AS copies
  FROM segment_updates GROUP BY change_seq
)
SELECT Extract_Time, count_if(kind = 'ADD') AS adds, count_if(kind = 'UPDATE') AS updates,
       count_if(kind = 'DELETE') AS deletes, CAST(sum(copies - 1) AS BIGINT) AS redelivered,
       count_if(kind IN ('UPDATE', 'DELETE')
                AND pid NOT IN (SELECT Pipeline_Licence_Segment_Id FROM segments_raw))
         AS unknown_segment
FROM per GROUP BY Extract_Time
"""
