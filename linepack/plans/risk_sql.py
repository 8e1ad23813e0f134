"""DuckDB statements stating what the risk analyses return. Distances are
checked by comparing every segment with every well (no grid)."""

from linepack.plans.duckdb_sql import haversine, usable
from linepack.plans.lenient_sql import (CLEAN_WELLS_LENIENT_SQL, PARSED_WELL_ROWS_SQL,
                                        clean_segments_sql)

_SEGS = clean_segments_sql(("Pipe_Material", "BA_Code"))

_PAIRS = f"""
SELECT s.pipeline_id, w.licence_number, {haversine('s.lat', 's.lon', 'w.lat', 'w.lon')} AS distance_km
FROM ({_SEGS}) s, ({CLEAN_WELLS_LENIENT_SQL}) w
WHERE {usable('s.lat', 's.lon')} AND {usable('w.lat', 'w.lon')}
"""

# Every clean segment / clean well pair within 10 km.
SEGMENT_WELL_PAIRS_SQL = f"SELECT * FROM ({_PAIRS}) p WHERE distance_km <= 10"

_LINKED = f"""
SELECT s.*, CASE WHEN {usable('s.lat', 's.lon')} THEN coalesce(a.n, 0) END AS nearby_failures,
       CASE WHEN {usable('s.lat', 's.lon')} THEN a.d END AS nearest_km,
       CASE WHEN s.h2s_content_mol_percentage > 0 THEN 'sour' ELSE 'sweet' END AS environment,
       s.Pipe_Material AS material
FROM ({_SEGS}) s LEFT JOIN (
  SELECT pipeline_id, count(*) AS n, min(distance_km) AS d
  FROM ({SEGMENT_WELL_PAIRS_SQL}) p GROUP BY pipeline_id) a
ON s.pipeline_id IS NOT DISTINCT FROM a.pipeline_id
"""

# Per clean segment: wells within 10 km and the nearest distance.
LINK_FAILURES_SQL = f"SELECT pipeline_id, lat, lon, nearby_failures, nearest_km FROM ({_LINKED}) l"

# Per raw failure row: clean segments within 10 km and the nearest (ties: smallest id).
NEAREST_SEGMENT_PER_FAILURE_SQL = f"""
WITH w AS ({PARSED_WELL_ROWS_SQL}),
p AS (
  SELECT w.load_seq, s.pipeline_id, {haversine('s.lat', 's.lon', 'w.lat', 'w.lon')} AS d
  FROM w, ({_SEGS}) s
  WHERE {usable('s.lat', 's.lon')} AND {usable('w.lat', 'w.lon')}
), near AS (SELECT * FROM p WHERE d <= 10),
best AS (
  SELECT load_seq, count(*) OVER (PARTITION BY load_seq) AS n, pipeline_id, d,
         row_number() OVER (PARTITION BY load_seq ORDER BY d, pipeline_id NULLS LAST) AS rn
  FROM near
)
SELECT w.load_seq,
       CASE WHEN {usable('w.lat', 'w.lon')} THEN coalesce(b.n, 0) END AS nearby_segments,
       CASE WHEN {usable('w.lat', 'w.lon')} THEN b.pipeline_id END AS nearest_pipeline_id,
       CASE WHEN {usable('w.lat', 'w.lon')} THEN b.d END AS nearest_km
FROM w LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON w.load_seq = b.load_seq
"""

# Failures, segments and km per half-degree cell.
FAILURE_HOTSPOTS_SQL = f"""
WITH w AS (
  SELECT CAST(floor(lat / 0.5) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.5) AS BIGINT) AS cell_lon,
         count(*) AS failures
  FROM ({CLEAN_WELLS_LENIENT_SQL}) x WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
), s AS (
  SELECT CAST(floor(lat / 0.5) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.5) AS BIGINT) AS cell_lon,
         count(*) AS segments, sum(segment_length_km) AS km
  FROM ({_SEGS}) x WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
)
SELECT coalesce(w.cell_lat, s.cell_lat) AS cell_lat, coalesce(w.cell_lon, s.cell_lon) AS cell_lon,
       coalesce(w.failures, 0) AS failures, coalesce(s.segments, 0) AS segments,
       coalesce(s.km, 0.0) AS total_km,
       CASE WHEN coalesce(s.km, 0.0) <> 0 THEN coalesce(w.failures, 0) * 100.0 / s.km END
         AS failures_per_100km
FROM w FULL OUTER JOIN s ON w.cell_lat = s.cell_lat AND w.cell_lon = s.cell_lon
"""

# The 20 cells with the most failures per 100 km.
TOP_HOTSPOT_CELLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY failures_per_100km DESC, failures DESC, cell_lat, cell_lon)
            AS INTEGER) AS rank,
       cell_lat, cell_lon, failures, total_km, failures_per_100km
FROM ({FAILURE_HOTSPOTS_SQL}) h WHERE failures_per_100km IS NOT NULL
ORDER BY failures_per_100km DESC, failures DESC, cell_lat, cell_lon LIMIT 20
"""

# Exposure per material and sour or sweet service.
RISK_BY_MATERIAL_ENVIRONMENT_SQL = f"""
SELECT material, environment, count(*) AS segments,
       coalesce(sum(segment_length_km), 0.0) AS total_km,
       CASE WHEN count(nearby_failures) > 0
            THEN count_if(coalesce(nearby_failures > 0, false)) / count(nearby_failures) END AS share_with_failure,
       avg(nearby_failures) AS mean_nearby_failures
FROM ({_LINKED}) l GROUP BY material, environment
"""

# Exposure rolled up over material, environment and diameter.
RISK_CUBE_SQL = f"""
SELECT CAST(3 - bit_count(grouping(material, environment, pipe_outside_diameter_mm)) AS INTEGER) AS level,
       material, environment, pipe_outside_diameter_mm AS diameter_mm, count(*) AS segments,
       coalesce(sum(segment_length_km), 0.0) AS total_km, count_if(coalesce(nearby_failures > 0, false)) AS exposed
FROM ({_LINKED}) l GROUP BY ROLLUP (material, environment, pipe_outside_diameter_mm)
"""

# The 100 segments to inspect first.
INSPECTION_PRIORITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY nearby_failures DESC NULLS LAST,
         h2s_content_mol_percentage DESC NULLS LAST,
         pipe_stress_level_yield_strength DESC NULLS LAST, pipeline_id) AS INTEGER) AS rank,
       pipeline_id, nearby_failures, nearest_km, h2s_content_mol_percentage,
       pipe_stress_level_yield_strength
FROM ({_LINKED}) l
ORDER BY nearby_failures DESC NULLS LAST, h2s_content_mol_percentage DESC NULLS LAST,
         pipe_stress_level_yield_strength DESC NULLS LAST, pipeline_id
LIMIT 100
"""

_FACTORS = ["segment_length_km", "pipe_outside_diameter_mm", "pipe_wall_thickness_mm",
            "pipe_max_operating_pressure_kpa", "pipe_stress_level_yield_strength",
            "h2s_content_mol_percentage"]

# Correlation of nearby failure counts with each numeric attribute.
RISK_FACTOR_CORRELATION_SQL = "SELECT factor, count(*) AS n, CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation FROM (" + " UNION ALL ".join(
    f"SELECT '{f}' AS factor, {f} AS x, CAST(nearby_failures AS DOUBLE) AS y FROM ({_LINKED}) l "
    f"WHERE {f} IS NOT NULL AND nearby_failures IS NOT NULL" for f in _FACTORS) + ") u GROUP BY factor"

# Exposure per registry operator code, with its registered name.
RISK_BY_OPERATOR_SQL = f"""
SELECT l.BA_Code, n.Licensee_Name, count(*) AS segments,
       coalesce(sum(segment_length_km), 0.0) AS total_km,
       count_if(coalesce(nearby_failures > 0, false)) AS exposed_segments
FROM ({_LINKED}) l LEFT JOIN licensees n ON l.BA_Code = n.BA_Code
GROUP BY l.BA_Code, n.Licensee_Name
"""

# Cleaned failures per detection year with the change from the previous year.
FAILURE_TREND_BY_YEAR_SQL = f"""
SELECT CAST(year(detection_date) AS INTEGER) AS year, count(*) AS failures,
       count(*) - lag(count(*)) OVER (ORDER BY year(detection_date)) AS change
FROM ({CLEAN_WELLS_LENIENT_SQL}) w WHERE detection_date IS NOT NULL GROUP BY year(detection_date)
"""

# Cleaned failures per detection decade with the change from the previous decade.
FAILURE_TREND_BY_DECADE_SQL = f"""
SELECT CAST(d AS INTEGER) AS decade, count(*) AS failures,
       count(*) - lag(count(*)) OVER (ORDER BY d) AS change
FROM (SELECT year(detection_date) - year(detection_date) % 10 AS d
      FROM ({CLEAN_WELLS_LENIENT_SQL}) w WHERE detection_date IS NOT NULL) x
GROUP BY d
"""

# Segments and km permitted per year with the running total.
PERMIT_TREND_SQL = f"""
SELECT CAST(y AS INTEGER) AS year, count(*) AS segments, coalesce(sum(segment_length_km), 0.0) AS km,
       sum(coalesce(sum(segment_length_km), 0.0)) OVER (ORDER BY y) AS cumulative_km
FROM (SELECT year(permit_approval_date) AS y, segment_length_km FROM ({_SEGS}) s
      WHERE permit_approval_date IS NOT NULL) x
GROUP BY y
"""

# Detection-to-report lag per detection year.
REPORT_LAG_BY_YEAR_SQL = f"""
SELECT CAST(year(detection_date) AS INTEGER) AS year, count(*) AS failures,
       avg(report_date - detection_date) AS mean_lag_days,
       CAST(max(report_date - detection_date) AS INTEGER) AS max_lag_days,
       count_if(coalesce(report_date - detection_date < 0, false)) AS negative_lags
FROM ({CLEAN_WELLS_LENIENT_SQL}) w
WHERE detection_date IS NOT NULL AND report_date IS NOT NULL
GROUP BY year(detection_date)
"""

# Well age at detection per drilling decade.
WELL_AGE_AT_FAILURE_SQL = f"""
SELECT CAST(year(final_drill_date) - year(final_drill_date) % 10 AS INTEGER) AS drill_decade,
       count(*) AS failures, avg(age) AS mean_age_years, min(age) AS min_age_years,
       max(age) AS max_age_years
FROM (SELECT final_drill_date, (detection_date - final_drill_date) / 365.25 AS age
      FROM ({CLEAN_WELLS_LENIENT_SQL}) w
      WHERE final_drill_date IS NOT NULL AND detection_date IS NOT NULL) x
GROUP BY 1
"""

# Failure links within 10 km per pipe material and detection decade.
EXPOSURE_BY_MATERIAL_DECADE_SQL = f"""
WITH s AS ({_SEGS}),
w AS (SELECT * FROM ({CLEAN_WELLS_LENIENT_SQL}) x WHERE detection_date IS NOT NULL),
links AS (
  SELECT s.Pipe_Material AS material,
         CAST(year(w.detection_date) - year(w.detection_date) % 10 AS INTEGER) AS decade,
         s.pipeline_id
  FROM s, w
  WHERE {usable('s.lat', 's.lon')} AND {usable('w.lat', 'w.lon')}
    AND {haversine('s.lat', 's.lon', 'w.lat', 'w.lon')} <= 10
), located AS (
  SELECT Pipe_Material AS material, count(*) AS segments FROM s
  WHERE {usable('lat', 'lon')} GROUP BY Pipe_Material
)
SELECT l.material, l.decade, located.segments, count(DISTINCT l.pipeline_id) AS exposed_segments,
       count(*) AS failure_links, count(DISTINCT l.pipeline_id) / located.segments AS exposed_share
FROM links l JOIN located ON l.material IS NOT DISTINCT FROM located.material
GROUP BY l.material, l.decade, located.segments
"""

# Failure links per 100 km of pipe for every registry operator code.
OPERATOR_SCORECARD_SQL = f"""
SELECT l.BA_Code, n.Licensee_Name,
       array_to_string(list_transform(string_split(lower(trim(n.Licensee_Status)), ' '),
                                      lambda x: upper(x[1]) || x[2:]), ' ') AS licensee_status,
       count(*) AS segments, coalesce(sum(segment_length_km), 0.0) AS total_km,
       CAST(coalesce(sum(nearby_failures), 0) AS BIGINT) AS failure_links,
       CASE WHEN coalesce(sum(segment_length_km), 0.0) <> 0
            THEN coalesce(sum(nearby_failures), 0) * 100.0 / sum(segment_length_km) END
         AS links_per_100km
FROM ({_LINKED}) l LEFT JOIN licensees n ON l.BA_Code = n.BA_Code
GROUP BY l.BA_Code, n.Licensee_Name, n.Licensee_Status
"""
