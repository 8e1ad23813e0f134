"""Risk analyses compared with brute-force DuckDB statements."""

import pytest
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_salted_shuffle_join_equals_broadcast_join(spark, folder, request):
    from linepack.operators.spatial import pairs_within
    from linepack.plans import lenient
    from linepack.sources.tables import read_table
    d = request.getfixturevalue(folder)
    seg = lenient.clean_segments(read_table(spark, d, "segments_raw")).select("pipeline_id", "lat", "lon")
    wel = lenient.clean_wells(read_table(spark, d, "well_failures_raw")).select(
        "licence_number", F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"))
    a = pairs_within(seg, wel, 10.0)
    b = pairs_within(seg, wel, 10.0, broadcast_rows=0, max_cell_work=5_000)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


def test_pairs_across_the_antimeridian_and_cell_edges(spark):
    from linepack.operators.spatial import pairs_within
    # Made-up points: across the antimeridian, on cell edges, and too far north.
    base = spark.createDataFrame([("a", 10.0, 179.99), ("b", 0.0, 0.0), ("c", 59.9, 20.0),
                                  ("d", 61.0, 0.0)], "id string, lat double, lon double")
    near = spark.createDataFrame([("x", 10.0, -179.99), ("y", 0.0899, 0.0), ("z", 59.9, 20.179),
                                  ("w", 61.0, 0.0)], "nid string, n_lat double, n_lon double")
    for rows in (200_000, 0):
        got = {(r.id, r.nid) for r in pairs_within(base, near, 10.0, broadcast_rows=rows,
                                                    max_cell_work=1).collect()}
        assert got == {("a", "x"), ("b", "y"), ("c", "z")}
