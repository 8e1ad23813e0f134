"""Link each arriving well failure to clean segments within 10 km.

The clean segments are stored once, partitioned by 0.1-degree latitude band.
Each micro-batch reads only the bands its failures can reach (a 10 km radius
spans less than a band, about 11 km), so a small batch never scans the whole
registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.functions.geo import usable_point
from linepack.plans import lenient, risk
from linepack.session import job_output_dir
from linepack.sources.sinks import write_table
from linepack.sources.snapshots import read_if_written
from linepack.sources.tables import read_table
from linepack.streaming.common import read_feed, run_until_idle, stream_checkpoint

LINK_COLUMNS = ["load_seq", "nearby_segments", "nearest_pipeline_id", "nearest_km"]


# Latitude bands per degree in the stored segment table.
BANDS_PER_DEGREE = 10


def lat_band(lat):
    return F.floor(lat * F.lit(BANDS_PER_DEGREE)).cast("int")


def store_segments_by_band(segments: DataFrame, path: str) -> None:
    band = lat_band(F.col("lat"))
    write_table(segments.select("pipeline_id", "lat", "lon").withColumn("lat_band", band), path,
                partition_by=["lat_band"])


def link_batch(batch_rows: DataFrame, batch_id: int, segments_path: str, out: str) -> None:
    """Nearest segments for one batch, written to the batch's own folder (replay-safe)."""
    spark = batch_rows.sparkSession
    usable = batch_rows.filter(usable_point(F.col("lat"), F.col("lon")))
    bands = sorted({b + d for (b,) in usable.select(lat_band(F.col("lat"))).distinct().collect()
                    for d in (-1, 0, 1)})
    stored = read_if_written(spark, segments_path)
    if stored is None or not bands:
        segments = spark.createDataFrame([], "pipeline_id string, lat double, lon double")
    else:
        segments = stored.filter(F.col("lat_band").isin(bands)).select("pipeline_id", "lat", "lon")
    links = risk.nearest_segments_of(batch_rows, segments)
    links.write.mode("overwrite").parquet(f"{out}/links/batch_id={batch_id}")


def link_stream(spark: SparkSession, segments: DataFrame, feed_dir: str, out: str,
                checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    segments_path = f"{out}/segments_by_band"
    store_segments_by_band(segments, segments_path)
    rows = lenient.parsed_well_rows(read_feed(spark, feed_dir, "well_failures_raw",
                                              max_files_per_trigger))
    writer = rows.writeStream.foreachBatch(
        lambda df, batch_id: link_batch(df, batch_id, segments_path, out))
    run_until_idle(writer, checkpoint)
    links = read_if_written(spark, f"{out}/links")
    if links is None:
        return spark.createDataFrame(
            [], "load_seq bigint, nearby_segments bigint, nearest_pipeline_id string, nearest_km double")
    return links.select(*LINK_COLUMNS)


def stream_link_new_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each arriving failure to clean segments within 10 km."""
    segments = lenient.clean_segments(read_table(spark, data_dir, "segments_raw"))
    out = job_output_dir(spark, "stream_link_new_failures", data_dir)
    return link_stream(spark, segments, data_dir, out,
                       stream_checkpoint(out))
