"""Whole runs, working tables and the CSV round trip."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linepack.plans import jobs, lenient, lenient_sql
from linepack.sources.sinks import clone_table, write_csv
from linepack.sources.tables import read_csv, read_table
from tests.helpers import assert_same_rows


def test_lenient_run_returns_company_summary(spark, sf001):
    assert_same_rows(jobs.lenient_cleaning_run(spark, sf001), lenient_sql.FAILURES_BY_COMPANY_SQL, sf001)
    again = jobs.lenient_cleaning_run(spark, sf001)
    assert_same_rows(again, lenient_sql.FAILURES_BY_COMPANY_SQL, sf001)


def test_strict_run_summary(spark, sf001):
    rows = {r.table: r for r in jobs.strict_cleaning_run(spark, sf001).collect()}
    assert rows["pipelines"].raw_rows == read_table(spark, sf001, "segments_raw").count()
    assert rows["pipelines"].clean_rows == 10792
    assert rows["wells"].clean_rows == 595
    assert rows["pipelines"].duplicate_keys > 0 and rows["wells"].duplicate_keys > 0
    rerun = {r.table: r for r in jobs.strict_cleaning_run(spark, sf001).collect()}
    assert rerun == rows


def test_clone_refuses_existing_target(spark, sf001):
    out = tempfile.mkdtemp(prefix="clone-")
    src = read_table(spark, sf001, "licensees")
    assert clone_table(spark, src, os.path.join(out, "t")) == src.count()
    with pytest.raises(AnalysisException):
        clone_table(spark, src, os.path.join(out, "t"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_round_trip_is_exact(spark, folder, request):
    d = request.getfixturevalue(folder)
    back = jobs.clean_csv_round_trip(spark, d)
    assert_same_rows(back, lenient_sql.CLEAN_SEGMENTS_LENIENT_SQL, d)
    direct = lenient.clean_segments(read_table(spark, d, "segments_raw"))
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_csv_keeps_awkward_text(spark):
    # Made-up texts for the test: commas, quotes, spaces, accents, newlines, '' and NULL.
    rows = [("1", "a,b"), ("2", 'say "hi"'), ("3", "  padded  "), ("4", "Énergie"), ("5", "two\nlines"),
            ("6", ""), ("7", None)]
    df = spark.createDataFrame(rows, "k string, v string")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    write_csv(df, out)
    back = read_csv(spark, out, columns=["k", "v"], na_values=None)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_csv_export_with_spreadsheet_headers_cleans_like_the_table(spark, sf001):
    """A failure list delivered as several CSV files with spreadsheet-style headers
    (made up here from the test table) cleans to the same rows as the table."""
    headers = {"Licence_Number": "01.Licence Number", "Licensee_Name": "03.Licensee Name",
               "Failure_Top_Depth_mKB": "10.Failure Top Depth (mKB)",
               "Failure_Bottom_Depth_mKB": "11.Failure Depth Bottom (mKB)",
               "Detection_Date": "06.Detection Date", "Report_Date": "07.Report Date",
               "Final_Drill_Date": "16.Final Drill Date", "Approx_Lat": "Approx Lat",
               "Approx_Lon": "Approx Lon"}
    raw = read_table(spark, sf001, "well_failures_raw").orderBy("load_seq")
    folder = tempfile.mkdtemp(prefix="csv-feed-")
    for i, (lo, hi) in enumerate([(0, 300), (300, 650), (650, 10**9)]):
        part = (raw.filter((F.col("load_seq") > lo) & (F.col("load_seq") <= hi))
                   .select(*[F.col(c).alias(h) for c, h in headers.items()]))
        write_csv(part.coalesce(1), os.path.join(folder, f"part{i}"))
    df = read_csv(spark, os.path.join(folder, "*"), na_values=None, load_order="load_seq")
    assert sorted(r.load_seq for r in df.select("load_seq").collect()) == list(range(1, 801))
    got = lenient.clean_wells(df)
    assert_same_rows(got, lenient_sql.CLEAN_WELLS_LENIENT_SQL, sf001)


def test_row_ids_in_file_order_without_an_order_column(spark, sf001):
    from linepack.operators.dedup import with_row_id
    raw = spark.read.parquet(os.path.join(sf001, "segments_raw.parquet"))
    ids = with_row_id(raw, None).select("load_seq", "Row_ID")
    expected = read_table(spark, sf001, "segments_raw").select("load_seq").orderBy("load_seq")
    by_seq = [r.Row_ID for r in ids.orderBy("load_seq").collect()]
    assert by_seq == list(range(1, expected.count() + 1))


def test_clone_to_a_catalog_table(spark, sf001):
    import uuid
    name = f"clone_{uuid.uuid4().hex[:8]}"
    src = read_table(spark, sf001, "licensees")
    assert clone_table(spark, src, name) == src.count()
    with pytest.raises(AnalysisException):
        clone_table(spark, src, name)


def test_run_summaries_match_sql(spark, sf001):
    from linepack.plans import profiles_sql, strict_sql
    assert_same_rows(jobs.strict_cleaning_run(spark, sf001), strict_sql.STRICT_CLEANING_RUN_SQL, sf001)
    assert_same_rows(jobs.reload_working_tables(spark, sf001), profiles_sql.WORKING_TABLE_ROWS_SQL, sf001)


def test_failed_check_leaves_published_table_untouched(spark):
    from linepack.plans import strict
    from tests.test_edge_cases import segs
    out = os.path.join(tempfile.mkdtemp(prefix="stage-"), "pipelines_clean")
    good = strict.typed_segments(segs(spark, [{}, {}]))
    strict._write_checked(spark, good, "pipelines", out)
    bad = strict.typed_segments(segs(spark, [{"Pipe_Wall_Thickness": "abc"}]))
    with pytest.raises(strict.StrictCastError):
        strict._write_checked(spark, bad, "pipelines", out)
    assert spark.read.parquet(out).count() == 2
