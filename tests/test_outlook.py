"""Cluster significance, delay correction, recurrences, coverage and lost values against plain Python."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from linepack.functions.geo import haversine_km
from linepack.operators import nearby
from linepack.operators.spatial import pairs_within
from linepack.sources.tables import read_table


def points(spark, n, seed, spread=0.4):
    """Made-up points, a third of them at one place, some across the date line and some unusable."""
    even = F.when(F.col("id") % 3 == 0, 0.5)
    df = spark.range(n).select(
        F.col("id").cast("string").alias("id"), (50 + spread * F.coalesce(even, F.rand(seed))).alias("lat"),
        (179.8 + spread * F.coalesce(even, F.rand(seed + 1))).alias("lon"))
    wrapped = F.when(F.col("lon") > 180, F.col("lon") - 360).otherwise(F.col("lon"))
    odd = spark.createDataFrame([("x", None, 1.0), ("y", 70.0, 179.9), ("z", 50.1, 200.0)], "id string, lat double, lon double")
    return df.withColumn("lon", wrapped).unionByName(odd)


@pytest.mark.parametrize("few", [(1_000, 10**8), (20, 0)], ids=["directly", "nested"])
def test_points_around_equal_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(nearby, "FEW_PAIRS", few[0])
    monkeypatch.setattr(nearby, "FEW_IN_ALL", few[1])
    base, near = points(spark, 120, 1).cache(), points(spark, 150, 7).cache()
    got = {(r.lat, r.lon): (r.hits, r.nearest_key, r.nearest_km) for r in
           nearby.around_points(base, near, 10.0, "id").collect()}
    want = collections.defaultdict(list)
    both = base.crossJoin(near.toDF("key", "nlat", "nlon")).filter(
        "abs(lat) < 60 AND abs(nlat) < 60 AND nlon <= 180")
    km = haversine_km(*[F.col(c) for c in ("lat", "lon", "nlat", "nlon")])
    for r in both.dropDuplicates(["lat", "lon", "key"]).withColumn("km", km).filter("km <= 10").collect():
        want[r.lat, r.lon].append((r.km, r.key))
    assert got == {at: (len(found), min(found)[1], min(found)[0]) for at, found in want.items()}
