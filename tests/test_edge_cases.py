"""Edge cases of both cleaning profiles on raw rows built here.

All rows are made up for the tests; unnamed fields get valid values.
"""

import datetime as dt
from decimal import Decimal

import pytest

from linepack.plans import lenient, strict
from linepack.sources.tables import RAW_SCHEMAS

SEGMENT_DEFAULTS = {
    "Licence_Number": "100", "Segment_Length": "1.00", "Pipe_Outside_Diameter": "60.3",
    "Pipe_Wall_Thickness": "3.2", "Pipe_Max_Operating_Pressure": "4000", "Pipe_Stress_Level": "20.5",
    "H2S_Content": "0.000", "Approx_Lat": "53.5", "Approx_Lon": "-113.5", "Shape_Length": "10.5",
    "Last_Occurrence_Year": "1999", "Permit_Approval_Date": "3/5/1998", "Pipe_Material": "Steel",
    "Substance_1": "Natural Gas", "Segment_Status": "Operating",
}
WELL_DEFAULTS = {
    "Licence_Number": "0000001", "Licensee_Name": "Acme Ltd", "Orig_BA_Code": "X0001",
    "Detection_Date": "5-Mar-98", "Report_Date": "6-Mar-98", "Failure_Top_Depth_mKB": "100.0",
    "Failure_Bottom_Depth_mKB": "110.0", "Final_Drill_Date": "1-Jan-80", "Approx_Lat": "53.5",
    "Approx_Lon": "-113.5", "Steam_Scheme_Type": "",
}


def raw(spark, table, defaults, rows):
    schema = RAW_SCHEMAS[table]
    out = []
    for i, r in enumerate(rows):
        full = {"load_seq": i + 1, "Received_At": dt.datetime(2024, 1, 1),
                "Pipeline_Licence_Segment_Id": f"S{i}-001", **defaults, **r}
        out.append(tuple(full.get(f.name, "x") for f in schema.fields))
    return spark.createDataFrame(out, schema)


def segs(spark, rows):
    return raw(spark, "segments_raw", SEGMENT_DEFAULTS, rows)


def wells(spark, rows):
    return raw(spark, "well_failures_raw", WELL_DEFAULTS, rows)


def test_first_row_wins_and_strict_loses_key_with_bad_first_row(spark):
    df = segs(spark, [{"Pipeline_Licence_Segment_Id": "P1", "Licence_Number": ""},
                      {"Pipeline_Licence_Segment_Id": "P1", "Segment_Length": "9.00"},
                      {"Pipeline_Licence_Segment_Id": "P2"},
                      {"Pipeline_Licence_Segment_Id": "P2", "Segment_Length": "9.00"}])
    len_rows = {r.pipeline_id: r.segment_length_km for r in lenient.clean_segments(df).collect()}
    assert len_rows == {"P1": 1.0, "P2": 1.0}
    strict_rows = strict.clean_segments(df).collect()
    assert [(r.Pipeline_Licence_Segment_Id, r.Row_ID) for r in strict_rows] == [("P2", 3)]


def test_well_licence_groups(spark):
    df = wells(spark, [{"Licence_Number": None}, {"Licence_Number": ""}, {"Licence_Number": None},
                       {"Licence_Number": "007"}, {"Licence_Number": "7"}])
    keys = sorted((r.licence_number or "~") for r in lenient.clean_wells(df).collect())
    assert keys == ["007", "7", "~"]
    assert sorted(r.Licence_Number for r in strict.clean_wells(df).collect()) == ["007", "7"]


def test_segment_values_lenient_and_strict(spark):
    df = segs(spark, [
        {"H2S_Content": "", "Approx_Lon": "-113.495", "Shape_Length": " ", "Last_Occurrence_Year": "1998.5"},
        {"H2S_Content": None, "Shape_Length": "-5", "Permit_Approval_Date": "03/05/1998"},
        {"H2S_Content": "1.005", "Shape_Length": " 7"},
        {"Shape_Length": "1e3", "Pipe_Wall_Thickness": ""}])
    lr = lenient.clean_segments(df).orderBy("pipeline_id").collect()
    assert [r.h2s_content_mol_percentage for r in lr] == [None, None, 1.005, 0.0]
    assert lr[0].lon == -113.495 and lr[3].pipe_wall_thickness_mm is None
    assert all(r.permit_approval_date == dt.date(1998, 3, 5) for r in lr)
    sr = strict.clean_segments(df).orderBy("Row_ID").collect()
    assert [r.H2S_Content_mol_percentage for r in sr] == [Decimal("0.00"), None, Decimal("1.01"),
                                                          Decimal("0.00")]
    assert sr[0].Approx_Lon_degrees == Decimal("-113.50") and sr[0].Last_Occurrence_Year == 1999
    assert [r.Shape_Length_meters for r in sr] == [None, None, None, None]
    assert sr[3].Pipe_Wall_Thickness_mm == Decimal("0.00")


def test_permit_dates_across_profiles(spark):
    texts = ["3/5/1998 0:00", "36526", "1998-03-05", "pending", "", None, "3/5/1998"]
    df = segs(spark, [{"Permit_Approval_Date": t} for t in texts])
    lr = [r.permit_approval_date for r in lenient.clean_segments(df).orderBy("pipeline_id").collect()]
    assert lr == [dt.date(1998, 3, 5), None, None, None, None, None, dt.date(1998, 3, 5)]
    assert [r.Row_ID for r in strict.clean_segments(df).collect()] == [7]
    rescued = {r.Row_ID: r.Permit_Approval_Date
               for r in strict.clean_segments(df, rescue_dates=True).collect()}
    assert rescued == {1: dt.date(1998, 3, 5), 2: dt.date(2000, 1, 2), 3: dt.date(1998, 3, 5),
                       7: dt.date(1998, 3, 5)}
    rules = {r.load_seq: r.rule for r in strict.audit_permit_dates(df).collect()}
    assert rules == {1: "shape", 2: "dash", 3: "dash", 4: "shape", 5: "missing", 6: "missing"}


@pytest.mark.parametrize("field,value,column", [
    ("Pipe_Wall_Thickness", "abc", "Pipe_Wall_Thickness_mm"),
    ("Pipe_Stress_Level", "9999.995", "Pipe_Stress_Level_Yield_Strength"),
    ("Permit_Approval_Date", "2/30/1998", "Permit_Approval_Date"),
])
def test_strict_fails_naming_the_column(spark, field, value, column):
    df = segs(spark, [{field: value}, {}])
    with pytest.raises(strict.StrictCastError) as err:
        strict.clean_segments(df)
    assert err.value.columns == [column]
    assert lenient.clean_segments(df).count() == 2


def test_wall_thickness_audit_lists_untrimmed_values(spark):
    df = segs(spark, [{"Pipe_Wall_Thickness": " 1d"}, {"Pipe_Wall_Thickness": ""},
                      {"Pipe_Wall_Thickness": "4,8", "Licence_Number": ""}])
    assert [r[0] for r in strict.invalid_wall_thickness(df).collect()] == [" 1d"]


def test_well_dates_across_profiles(spark):
    df = wells(spark, [
        {"Licence_Number": "1", "Detection_Date": "05-MAR-98"},
        {"Licence_Number": "2", "Final_Drill_Date": "1-Jan-69"},
        {"Licence_Number": "3", "Report_Date": "5-Mar-1998"},
        {"Licence_Number": "4", "Detection_Date": ""},
        {"Licence_Number": "5", "Failure_Top_Depth_mKB": ""},
        {"Licence_Number": "6", "Licensee_Name": None}])
    lr = {r.licence_number: r for r in lenient.clean_wells(df).collect()}
    assert lr["1"].detection_date == dt.date(1998, 3, 5)
    assert lr["2"].final_drill_date == dt.date(1969, 1, 1)
    assert lr["3"].report_date is None and lr["4"].detection_date is None
    sr = {r.Licence_Number: r for r in strict.clean_wells(df).collect()}
    assert sorted(sr) == ["1", "2", "6"]
    assert sr["2"].Final_Drill_Date == dt.date(2069, 1, 1)
    assert sr["6"].Company_Name is None
    summary = {r.company_name: r.failure_count
               for r in lenient.failures_by_company(lenient.clean_wells(df)).collect()}
    assert summary == {"Acme Ltd": 5}
    reasons = {r.load_seq: r.reason for r in strict.rejected_wells(df).collect()}
    assert reasons == {3: "report_date", 4: "detection_date", 5: "top_depth"}


@pytest.mark.parametrize("value", ["31-Feb-98", "5-Xyz-98"])
def test_impossible_well_dates_fail_strict(spark, value):
    df = wells(spark, [{"Detection_Date": value}])
    with pytest.raises(strict.StrictCastError) as err:
        strict.clean_wells(df)
    assert err.value.columns == ["Detection_Date"]
    assert lenient.clean_wells(df).first().detection_date is None
