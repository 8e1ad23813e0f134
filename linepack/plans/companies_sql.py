"""DuckDB statements stating what the exact company and operator summaries return."""

from linepack.plans.duckdb_sql import na

# Raw failure rows, distinct wells and registered name per operator code.
FAILURES_BY_OPERATOR_SQL = """
SELECT w.Orig_BA_Code, n.Licensee_Name, count(*) AS failures,
       count(DISTINCT CASE WHEN w.Licence_Number IS NOT NULL AND w.Licence_Number <> ''
                           THEN w.Licence_Number END) AS wells
FROM well_failures_raw w LEFT JOIN licensees n ON w.Orig_BA_Code = n.BA_Code
GROUP BY w.Orig_BA_Code, n.Licensee_Name
"""

# Operator codes missing from the licensee list.
LICENSEE_ORPHANS_SQL = """
SELECT source, code, count(*) AS rows FROM (
  SELECT 'pipelines' AS source, BA_Code AS code FROM segments_raw WHERE BA_Code IS NOT NULL
  UNION ALL
  SELECT 'wells', Orig_BA_Code FROM well_failures_raw WHERE Orig_BA_Code IS NOT NULL) c
WHERE code NOT IN (SELECT BA_Code FROM licensees)
GROUP BY source, code
"""

# Exact distinct licences per operator code (the estimates are checked against it).
EXACT_DISTINCT_LICENCES_SQL = """
SELECT BA_Code, count(*) AS segments,
       count(DISTINCT CASE WHEN Licence_Number <> '' THEN Licence_Number END) AS licences
FROM segments_raw GROUP BY BA_Code
"""

# Company names as the lenient profile reads them, every raw row.
RAW_COMPANY_NAMES_SQL = f"SELECT {na('Licensee_Name')} AS company_name FROM well_failures_raw"
