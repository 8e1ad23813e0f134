"""Properties on generated rows: the number rule against a plain-Python version
of it, dedup idempotent and independent of partitioning, updates keep the row
count, row ids dense."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linepack.functions.numbers import parse_double
from linepack.operators.dedup import keep_first, rank_in_group, with_row_id
from linepack.operators.joins import update_from

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


texts = st.one_of(
    st.none(),
    st.from_regex(r"\A *[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})? *\Z"),
    st.text(alphabet=" 0123456789.,+-eEdfxn/aN", max_size=8))

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_number_rule_matches_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.x for r in df.select("i", parse_double(F.col("v")).alias("x")).collect()}
    for i, v in enumerate(values):
        want = python_number(v)
        assert (got[i] is None and want is None) or got[i] == want, (v, got[i], want)


rows = st.lists(st.tuples(st.sampled_from(["a", "b", "", None, "A", "a "]),
                          st.integers(min_value=-5, max_value=5)), min_size=1, max_size=60)


@SETTINGS
@given(rows, st.integers(min_value=1, max_value=7))
def test_dedup_is_idempotent_and_partition_independent(spark, data, parts):
    df = spark.createDataFrame([(k, v, i * 3 + 1) for i, (k, v) in enumerate(data)],
                               "k string, v int, seq long")
    once = keep_first(df, ["k"], "seq")
    twice = keep_first(once, ["k"], "seq")
    shuffled = keep_first(df.repartition(parts), ["k"], "seq")
    a = sorted(map(tuple, once.collect()), key=repr)
    assert a == sorted(map(tuple, twice.collect()), key=repr)
    assert a == sorted(map(tuple, shuffled.collect()), key=repr)
    expected = {}
    for i, (k, v) in enumerate(data):
        expected.setdefault(k, (k, v, i * 3 + 1))
    assert a == sorted(expected.values(), key=repr)
    ranks = rank_in_group(df.repartition(parts), ["k"], "seq").collect()
    assert sorted(r["rank"] for r in ranks if r.k == data[0][0]) == list(
        range(1, sum(1 for k, _ in data if k == data[0][0]) + 1))
    ids = sorted(r.Row_ID for r in with_row_id(df.repartition(parts), "seq").collect())
    assert ids == list(range(1, len(data) + 1))


@SETTINGS
@given(rows, rows)
def test_update_keeps_row_count(spark, left, right):
    df = spark.createDataFrame([(f"id{i % 7}", v) for i, (_, v) in enumerate(left)], "k string, v int")
    src = spark.createDataFrame([(f"id{i % 5}", k, i) for i, (k, _) in enumerate(right)],
                                "k string, w string, seq int")
    out = update_from(df.withColumn("w", F.lit("old")), src, "k", ["w"], "seq")
    assert out.count() == df.count()
