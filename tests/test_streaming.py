"""Streams fed in several files, later rows first, must end equal to the batch
jobs; a restart must neither lose nor repeat anything."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from linepack.plans import lenient, lenient_sql, registry_sql, risk_sql, strict_sql
from linepack.sources.tables import read_table
from linepack.streaming import common, linking, registry as sreg, wells
from tests.helpers import assert_same_rows, duckdb_rows


def _split_feed(src_dir: str, table: str, parts: int, order_col: str | None) -> str:
    """Copy ``table`` into several files, written newest first so arrival is disordered."""
    feed = tempfile.mkdtemp(prefix=f"feed-{table}-")
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if order_col:
        t = t.sort_by(order_col)
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in reversed(range(parts)):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       os.path.join(feed, f"{table}-{i}.parquet"))
        os.utime(os.path.join(feed, f"{table}-{i}.parquet"), (1000 + parts - i, 1000 + parts - i))
    return feed


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="stream-out-")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_clean_wells_equals_batch(spark, folder, out, request):
    d = request.getfixturevalue(folder)
    feed = _split_feed(d, "well_failures_raw", 4, "load_seq")
    ck = os.path.join(out, "ck")
    got = wells.clean_wells_stream(spark, feed, out, ck, max_files_per_trigger=1)
    assert_same_rows(got, lenient_sql.CLEAN_WELLS_LENIENT_SQL, d)
    again = wells.clean_wells_stream(spark, feed, out, ck, max_files_per_trigger=1)
    assert_same_rows(again, lenient_sql.CLEAN_WELLS_LENIENT_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_company_totals_equal_batch(spark, folder, out, request):
    sf001 = request.getfixturevalue(folder)
    feed = _split_feed(sf001, "well_failures_raw", 5, "load_seq")
    ck = os.path.join(out, "ck")
    got = wells.failures_by_company_stream(spark, feed, out, ck, max_files_per_trigger=1)
    assert_same_rows(got, lenient_sql.FAILURES_BY_COMPANY_SQL, sf001)
    # A replay of the last batch must not count it twice.
    rows = lenient.parsed_well_rows(read_table(spark, sf001, "well_failures_raw"))
    common.merge_batch(rows, os.path.join(out, "clean_wells"), 4, wells.earliest_rows)
    again = wells.failures_by_company_stream(spark, feed, out, ck, max_files_per_trigger=1)
    assert_same_rows(again, lenient_sql.FAILURES_BY_COMPANY_SQL, sf001)


PER_DAY_SQL = lenient_sql.FAILURES_PER_DAY_SQL


def test_stream_per_day_counts(spark, sf001, out):
    feed = _split_feed(sf001, "well_failures_raw", 3, None)
    got = wells.failures_per_day_stream(spark, feed, out, os.path.join(out, "ck"),
                                        max_files_per_trigger=1)
    assert_same_rows(got, PER_DAY_SQL, sf001)


QUARANTINE_SQL = strict_sql.QUARANTINE_WELLS_SQL


def test_stream_quarantine(spark, sf001, out):
    feed = _split_feed(sf001, "well_failures_raw", 3, "load_seq")
    got = wells.quarantine_stream(spark, feed, out, os.path.join(out, "ck"), max_files_per_trigger=1)
    assert_same_rows(got, QUARANTINE_SQL, sf001)
    accepted = spark.read.parquet(os.path.join(out, "accepted")).count()
    assert accepted + got.count() == 800


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_registry_equals_batch(spark, folder, out, request):
    sf001 = request.getfixturevalue(folder)
    feed = _split_feed(sf001, "segment_updates", 4, None)
    clean = lenient.clean_segments(read_table(spark, sf001, "segments_raw"))
    ck = os.path.join(out, "ck")
    got = sreg.registry_stream(spark, clean, feed, out, ck, max_files_per_trigger=1)
    assert_same_rows(got, registry_sql.REGISTRY_UPSERT_SQL, sf001)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_links_equal_batch(spark, folder, out, request):
    sf001 = request.getfixturevalue(folder)
    feed = _split_feed(sf001, "well_failures_raw", 3, "load_seq")
    segments = lenient.clean_segments(read_table(spark, sf001, "segments_raw"))
    ck = os.path.join(out, "ck")
    got = linking.link_stream(spark, segments, feed, out, ck, max_files_per_trigger=1)
    assert_same_rows(got, risk_sql.NEAREST_SEGMENT_PER_FAILURE_SQL, sf001)
    again = linking.link_stream(spark, segments, feed, out, ck, max_files_per_trigger=1)
    assert again.count() == got.count()


def test_registered_stream_jobs_run(spark, sf001):
    n = duckdb_rows("SELECT count(*) FROM well_failures_raw", sf001)[1][0][0]
    assert wells.stream_quarantine_wells(spark, sf001).count() < n


def test_per_day_counts_do_not_depend_on_session_time_zone(spark, sf001, out):
    feed = _split_feed(sf001, "well_failures_raw", 2, None)
    spark.conf.set("spark.sql.session.timeZone", "America/Edmonton")
    try:
        got = wells.failures_per_day_stream(spark, feed, out, os.path.join(out, "ck"))
        rows = {(r.day_start.timestamp(), r.received, r.distinct_licences, r.backfilled)
                for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    _, want = duckdb_rows(PER_DAY_SQL, sf001)
    import datetime as dt
    expected = {(w[0].replace(tzinfo=dt.timezone.utc).timestamp(), w[1], w[2], w[3]) for w in want}
    assert rows == expected
