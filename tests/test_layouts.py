"""Tables as single files or folders of parts, with their columns as stored."""

import pytest
from pyspark.sql import functions as F

from linepack.plans import risk
from linepack.plans.clusters import failure_clusters
from linepack.sources.tables import read_table
from linepack.streaming.wells import stream_failures_per_day


@pytest.fixture(scope="module")
def parts(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("segments_raw", "well_failures_raw"):
        read_table(spark, odd, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_folders_of_part_files(spark, odd, parts):
    rows = lambda d: sorted(map(tuple, stream_failures_per_day(spark, d).collect()))
    got = rows(parts)
    assert got and got == rows(odd)


def test_stored_columns_are_kept_and_missing_ones_named(spark, odd, tmp_path):
    raw = read_table(spark, odd, "segments_raw")
    raw.withColumn("Added", F.lit("x")).write.parquet(f"{tmp_path}/a/segments_raw.parquet")
    raw.withColumnRenamed("Pipe_Material", "Material").write.parquet(f"{tmp_path}/b/segments_raw.parquet")
    assert "Added" in read_table(spark, f"{tmp_path}/a", "segments_raw").columns
    with pytest.raises(ValueError, match="Pipe_Material"):
        read_table(spark, f"{tmp_path}/b", "segments_raw")


def test_correlation_has_every_factor(spark):
    rows = [(1, 2.0, None, 5.0), (2, 4.0, None, 5.0), (None, 1.0, None, 5.0)]
    linked = spark.createDataFrame(rows, "nearby_failures int, a double, b double, c double")
    for frame in (linked, linked.filter("false"), linked.withColumn("nearby_failures", F.lit(0))):
        got = {r["factor"]: r["correlation"] for r in risk.factor_correlation(frame, ["a", "b", "c"]).collect()}
        assert set(got) == {"a", "b", "c"} and got["b"] is None and got["c"] is None
    assert risk.factor_correlation(linked, ["a"]).first()["correlation"] == pytest.approx(1)


def test_equal_points_beyond_180_degrees_share_a_cluster(spark):
    rows = spark.createDataFrame([(1, 55.0, 200.0), (2, 55.0, 200.0), (3, 55.0, 10.0)],
                                 "load_seq long, lat double, lon double")
    got = {r["load_seq"]: r["cluster_id"] for r in failure_clusters(rows).collect()}
    assert got == {1: 1, 2: 1, 3: 3}
