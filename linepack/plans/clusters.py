"""Clusters of well failures: points chained within 1 km of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.operators.graph import connected_components
from linepack.operators.nearby import linked_squares
from linepack.plans import lenient
from linepack.session import stored
from linepack.sources.tables import read_table

LINK_KM = 1.0
MAX_ABS_LAT = 60.0


def failure_clusters(rows: DataFrame, link_km: float = LINK_KM,
                     max_abs_lat: float = MAX_ABS_LAT) -> DataFrame:
    """Per located failure row: the smallest ``load_seq`` of its cluster and the cluster size.

    Points are rows with parsed coordinates and ``|lat| <= max_abs_lat``; two
    points are linked when their haversine distance is at most ``link_km``. Points are put in
    small squares and these are chained, so the work grows with the points and not with their pairs.
    """
    pts = rows.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                      & (F.abs(F.col("lat")) <= max_abs_lat)).select("load_seq", "lat", "lon")
    placed, links = linked_squares(pts.filter("load_seq IS NOT NULL"), "load_seq", link_km, max_abs_lat)
    squares = placed.groupBy("square").agg(F.count(F.lit(1)).alias("n"))
    labels = stored(connected_components(squares.select(F.col("square").alias("id")), links)
                    .withColumnRenamed("id", "square"))
    sizes = (squares.join(labels, "square").groupBy("component")
             .agg(F.sum("n").alias("cluster_size")))
    return (placed.join(labels.join(sizes, "component"), "square")
                  .select("load_seq", F.col("component").alias("cluster_id"), "cluster_size"))


def failure_cluster_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of raw failure rows whose locations chain within 1 km."""
    rows = lenient.parsed_well_rows(read_table(spark, data_dir, "well_failures_raw"))
    return failure_clusters(rows)
