"""Operators and column rules on small rows built here, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from linepack.functions.dates import parse_month_name_date, parse_slash_date, serial_to_date
from linepack.functions.numbers import parse_double, to_decimal, to_rounded_int
from linepack.functions.text import first_token, null_invalid, null_na_tokens, replace_blank
from linepack.operators import columns, filters, joins, profiling
from linepack.operators.casts import CastError, cast_columns
from linepack.operators.dedup import keep_first, rank_in_group, removed_duplicates, with_row_id


def one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_numbers(spark):
    got = one(spark, ["1e3", "-5", " 7", "1,250.50", "2.5km", "NaN", "inf", "1e400", ".5", "5.", None, ""],
              parse_double)
    assert got == [1000.0, -5.0, 7.0, None, None, None, None, None, 0.5, 5.0, None, None]


def test_strict_decimals_round_half_away_from_zero(spark):
    got = one(spark, ["1.005", "-113.495", "9999.995", "abc", " 7 ", None], lambda c: to_decimal(c, 6, 2))
    assert got == [Decimal("1.01"), Decimal("-113.50"), None, None, Decimal("7.00"), None]
    assert one(spark, ["1998.5", "1998.4", "x"], to_rounded_int) == [1999, 1998, None]


def test_slash_dates(spark):
    got = one(spark, ["3/5/1998", "03/05/1998", "2/30/1998", "13/1/2000", "1998-03-05", "3/5/98"],
              parse_slash_date)
    assert got == [dt.date(1998, 3, 5), dt.date(1998, 3, 5), None, None, None, None]
    assert one(spark, ["3/5/1998 0:00", " 3/5/1998"], lambda c: parse_slash_date(first_token(c))) == [
        dt.date(1998, 3, 5), None]


def test_month_name_dates_and_pivots(spark):
    vals = ["5-Mar-98", "05-MAR-98", "1-Jan-68", "1-Jan-69", "1-Jan-70", "5-Mar-1998", "",
            "31-Feb-98", "5-Xyz-98", " 5-Mar-98"]
    lenient = one(spark, vals, lambda c: parse_month_name_date(c, 69))
    assert lenient == [dt.date(1998, 3, 5), dt.date(1998, 3, 5), dt.date(2068, 1, 1),
                       dt.date(1969, 1, 1), dt.date(1970, 1, 1), None, None, None, None, None]
    strict = one(spark, vals[2:5], lambda c: parse_month_name_date(c, 70))
    assert strict == [dt.date(2068, 1, 1), dt.date(2069, 1, 1), dt.date(1970, 1, 1)]


def test_serial_days(spark):
    assert one(spark, ["36526", "1", "12a"], serial_to_date) == [dt.date(2000, 1, 2),
                                                                  dt.date(1900, 1, 1), None]
    assert one(spark, ["36526"], lambda c: serial_to_date(c, "1899-12-30")) == [dt.date(2000, 1, 1)]


def test_text_rules(spark):
    assert one(spark, ["", None, "x"], lambda c: replace_blank(c, "0")) == ["0", None, "x"]
    assert one(spark, [" ", "-5", " 7", "1e3", "12.5", None],
               lambda c: null_invalid(c, r"^[0-9]+(\.[0-9]+)?\z")) == [None, None, None, None, "12.5", None]
    assert one(spark, ["NA", "n/a", " NA", "#N/A N/A", "ok"], null_na_tokens) == [None, None, " NA", None, "ok"]


def test_column_operators(spark):
    # Made-up header names in the style of a hand-made spreadsheet export.
    df = spark.createDataFrame([("1", "a", "x")], ["01.Licence Number", " Approx Lat ", "Other"])
    norm = columns.normalize_columns(df)
    assert norm.columns == ["01.licence_number", "approx_lat", "other"]
    assert columns.select_columns(norm, ["approx_lat", "01.licence_number"]).columns == [
        "approx_lat", "01.licence_number"]
    with pytest.raises(ValueError):
        columns.drop_columns(norm, ["missing"])
    added = columns.add_columns(norm, {"depth": "string", "n": "int"})
    assert added.schema["n"].dataType.simpleString() == "int" and added.first()["depth"] is None
    renamed = columns.rename_columns(norm, {"other": "kept"})
    assert renamed.columns[-1] == "kept"
    with pytest.raises(ValueError):
        columns.normalize_columns(spark.createDataFrame([("1", "2")], ["A b", "a b"]))


def test_filters_keep_null_rows_like_sql_delete(spark):
    df = spark.createDataFrame([("1-2",), ("3/5/1998",), (None,), ("",)], "d string")
    assert filters.drop_like(df, "d", "%-%").count() == 3
    assert sorted(r.d or "~" for r in filters.keep_matching(df, "d", r"^[0-9]+/").collect()) == ["3/5/1998", "~"]
    assert filters.drop_blank(df, ["d"]).count() == 2
    assert filters.drop_null(df, ["d"]).count() == 3
    assert filters.audit_rows(df, "d", like="%-%").count() == 1
    assert filters.audit_rows(df, "d", not_regex=r"^[0-9]").count() == 1


def test_dedup_rank_and_row_ids(spark):
    rows = [(5, "a"), (1, "a"), (3, None), (2, None), (9, "b"), (4, "")]
    df = spark.createDataFrame(rows, "seq long, k string")
    assert {(r.k, r.seq) for r in keep_first(df, ["k"], "seq").collect()} == {
        ("a", 1), (None, 2), ("b", 9), ("", 4)}
    ranks = {r.seq: r.rank for r in rank_in_group(df, ["k"], "seq").collect()}
    assert ranks == {1: 1, 5: 2, 2: 1, 3: 2, 9: 1, 4: 1}
    assert {r.seq for r in removed_duplicates(df, ["k"], "seq").collect()} == {5, 3}
    ids = {r.seq: r.Row_ID for r in with_row_id(df, "seq").collect()}
    assert ids == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 9: 6}


def test_a_table_of_two_hundred_thousand_rows_is_numbered_by_several_tasks(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        ids = with_row_id(spark.range(200_000).select(F.col("id").alias("seq")), "seq")
        rows = ids.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(coalesce)
    assert all(r["Row_ID"] == r["seq"] + 1 for r in rows)
    assert len({r["task"] for r in rows}) > 1


def test_rank_with_one_hot_key_spanning_sub_buckets(spark):
    import linepack.operators.dedup as dedup
    df = spark.range(0, 3000).select((F.col("id") * 7).alias("seq"),
                                     F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
                                         F.col("id").cast("string")).alias("k"))
    saved = dedup.SUB_WIDTH
    dedup.SUB_WIDTH = 64
    try:
        ranked = {r.seq: r.rank for r in rank_in_group(df, ["k"], "seq").filter("k = 'hot'").collect()}
    finally:
        dedup.SUB_WIDTH = saved
    assert sorted(ranked.values()) == list(range(1, 1001))
    assert all(ranked[s] == s // 21 + 1 for s in ranked)


def test_joins(spark):
    df = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "k string, v string")
    other = spark.createDataFrame([("2",), ("2",)], "k string")
    assert sorted(r.k for r in joins.delete_matching(df, other, ["k"]).collect()) == ["1", "3"]
    src = spark.createDataFrame([("1", None, 2), ("1", "late", 3), ("3", "z", 1)],
                                "k string, v string, seq int")
    out = {r.k: r.v for r in joins.update_from(df, src, "k", ["v"], "seq").collect()}
    assert out == {"1": None, "2": "b", "3": "z"}


def test_profiles(spark):
    df = spark.createDataFrame([("a", ""), ("a", "NA"), (None, None), ("b", " x")], "k string, v string")
    shape = profiling.table_shape(df, "t").first()
    assert (shape.rows, shape.columns) == (4, 2)
    nc = {r.column: (r.nulls, r.blanks, r.na_tokens) for r in profiling.null_counts(df, "t").collect()}
    assert nc == {"k": (1, 0, 1), "v": (1, 1, 3)}
    dup = profiling.duplicate_keys(df, ["k"]).collect()
    assert [(r.k, r.count_dup) for r in dup] == [("a", 2)]
    assert sorted(r.v for r in profiling.invalid_values(df, "v", r"^[a-z]+\z").collect()) == ["", "NA"]


def test_cast_columns(spark):
    df = spark.createDataFrame([("1.005", "3/5/1998"), ("abc", "2/30/1998")], "n string, d string")
    lenient = cast_columns(df, {"n": "double", "d": "date:M/d/yyyy"}).collect()
    assert lenient[1].n is None and lenient[1].d is None and lenient[0].n == 1.005
    with pytest.raises(CastError) as err:
        cast_columns(df, {"n": "decimal(8,2)", "d": "date:M/d/yyyy"}, on_error="raise")
    assert err.value.columns == ["n", "d"]
    ok = cast_columns(df.limit(1), {"n": "decimal(8,2)"}, on_error="raise").first()
    assert ok.n == Decimal("1.01")


def test_parse_date_tries_formats_in_order(spark):
    from linepack.functions.dates import parse_date
    got = one(spark, ["3/5/1998", "1998-03-05", "5-Mar-69", "36526", "junk"],
              lambda c: parse_date(c, ["M/d/yyyy", "yyyy-MM-dd", "d-MMM-yy", "serial"], pivot=70))
    assert got == [dt.date(1998, 3, 5), dt.date(1998, 3, 5), dt.date(2069, 3, 5),
                   dt.date(2000, 1, 2), None]
    with pytest.raises(ValueError):
        parse_date(F.col("v"), ["dd.MM.yyyy"])


def test_dedup_keep_first_and_removed(spark):
    from linepack.operators.dedup import dedup_keep_first
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "seq long, k string")
    assert [r.seq for r in dedup_keep_first(df, ["k"], "seq").orderBy("seq").collect()] == [1, 3]
    removed = dedup_keep_first(df, ["k"], "seq", return_removed=True).collect()
    assert [(r.seq, r.rank) for r in removed] == [(2, 2)]
