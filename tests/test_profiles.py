"""Raw-table profiles compared with independent DuckDB statements."""

import pytest

from linepack.plans import profiles


def test_normalized_headers(spark, sf001):
    rows = profiles.normalized_headers(spark, sf001).collect()
    by = {(r.table, r.original): r for r in rows}
    assert by[("segments_raw", "Pipeline_Licence_Segment_Id")].normalized == "pipeline_licence_segment_id"
    assert not any(r.collides for r in rows)
    assert [r.position for r in rows if r.table == "well_failures_raw"] == list(range(1, 14))


def test_header_collisions_flagged():
    rows = profiles.header_rows("t", [" 01.Licence Number ", "01.licence_number", "Approx Lat"])
    assert [r[3] for r in rows] == ["01.licence_number", "01.licence_number", "approx_lat"]
    assert [r[4] for r in rows] == [True, True, False]


def test_describe_clean_schema(spark, sf001):
    rows = profiles.describe_clean_schema(spark, sf001).collect()
    assert [(r.name, r.type) for r in rows] == [
        ("Licence_Number", "string"), ("Company_Name", "string"), ("Detection_Date", "date"),
        ("Report_Date", "date"), ("Final_Drill_Date", "date"),
        ("Approx_Lat_degrees", "decimal(9,2)"), ("Approx_Lon_degrees", "decimal(9,2)"),
        ("Row_ID", "bigint"), ("Failure_Top_Depth_mKB", "decimal(10,2)"),
        ("Failure_Bottom_Depth_mKB", "decimal(10,2)")]
    assert [r.position for r in rows] == list(range(1, 11))
