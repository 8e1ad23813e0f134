"""Lenient and strict cleaning compared with independent DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from linepack.plans import lenient, lenient_sql, strict, strict_sql
from linepack.sources.tables import read_table
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_segments_lenient(spark, folder, request):
    d = request.getfixturevalue(folder)
    df = lenient.clean_segments_lenient(spark, d)
    assert_same_rows(df, lenient_sql.CLEAN_SEGMENTS_LENIENT_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_wells_lenient(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(lenient.clean_wells_lenient(spark, d), lenient_sql.CLEAN_WELLS_LENIENT_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_failures_by_company(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(lenient.failures_by_company_job(spark, d),
                     lenient_sql.FAILURES_BY_COMPANY_SQL, d)
    assert_same_rows(lenient.failures_by_company_all_rows(spark, d),
                     lenient_sql.FAILURES_BY_COMPANY_ALL_ROWS_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_segments_strict(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(strict.clean_segments_strict(spark, d), strict_sql.CLEAN_SEGMENTS_STRICT_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_wells_strict(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(strict.clean_wells_strict(spark, d), strict_sql.CLEAN_WELLS_STRICT_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_strict_audits(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(strict.audit_permit_dates_job(spark, d), strict_sql.AUDIT_PERMIT_DATES_SQL, d)
    assert_same_rows(strict.audit_well_dates_job(spark, d), strict_sql.AUDIT_WELL_DATES_SQL, d)
    assert_same_rows(strict.strict_rejected_segments(spark, d),
                     strict_sql.STRICT_REJECTED_SEGMENTS_SQL, d)
    assert_same_rows(strict.strict_rejected_wells(spark, d), strict_sql.STRICT_REJECTED_WELLS_SQL, d)
    assert_same_rows(strict.invalid_wall_thickness_job(spark, d),
                     strict_sql.INVALID_WALL_THICKNESS_SQL, d)
    assert_same_rows(strict.strict_cast_errors(spark, d), strict_sql.STRICT_CAST_ERRORS_SQL, d)


def test_rejected_plus_kept_equals_raw(spark, sf001):
    raw = read_table(spark, sf001, "segments_raw")
    kept = strict.clean_segments(raw).count()
    assert kept + strict.rejected_segments(raw).count() == raw.count()
    wraw = read_table(spark, sf001, "well_failures_raw")
    assert strict.clean_wells(wraw).count() + strict.rejected_wells(wraw).count() == wraw.count()


def test_rescued_rows_join_the_strict_ones(spark, sf001):
    raw = read_table(spark, sf001, "segments_raw")
    rescued = strict.clean_segments(raw, rescue_dates=True).cache()
    kept = strict.clean_segments(raw)
    assert rescued.columns == kept.columns and kept.exceptAll(rescued).isEmpty()
    more = rescued.join(kept.select("Row_ID"), "Row_ID", "left_anti")
    assert more.count() > 0 and more.filter("Segment_Length_km is null").count() > 0


def test_rescue_still_fails_on_bad_values_beside_slash_dates(spark, sf001):
    # Made-up junk in every row: only rows with a plain slash date may stop the job.
    raw = read_table(spark, sf001, "segments_raw").withColumn("Segment_Length", F.lit("junk"))
    with pytest.raises(strict.StrictCastError) as err:
        strict.clean_segments(raw, rescue_dates=True)
    assert err.value.columns == ["Segment_Length_km"]
