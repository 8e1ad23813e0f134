"""Continuous jobs over the well-failure feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.functions.dates import LENIENT_PIVOT, parse_month_name_date
from linepack.functions.text import col, is_blank, null_na_tokens
from linepack.operators.dedup import keep_first
from linepack.plans import lenient, strict
from linepack.session import job_output_dir
from linepack.sources.snapshots import read_if_written
from linepack.sources.tables import RAW_SCHEMAS
from linepack.streaming.common import merge_batch, merged, read_feed, run_until_idle, stream_checkpoint

FEED = "well_failures_raw"


def earliest_rows(rows: DataFrame) -> DataFrame:
    return keep_first(rows, ["licence_number"], "load_seq")


def clean_wells_stream(spark: SparkSession, feed_dir: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the lenient clean failure table up to date with the feed; return it."""
    rows = lenient.parsed_well_rows(read_feed(spark, feed_dir, FEED, max_files_per_trigger))
    table = f"{out}/clean_wells"
    writer = rows.writeStream.foreachBatch(
        lambda df, batch_id: merge_batch(df, table, batch_id, earliest_rows))
    run_until_idle(writer, checkpoint)
    wells = merged(spark, table, earliest_rows)
    if wells is None:
        wells = lenient.parsed_well_rows(spark.createDataFrame([], RAW_SCHEMAS[FEED]))
    return wells.select(*lenient.WELL_OUTPUT)


def failures_by_company_stream(spark: SparkSession, feed_dir: str, out: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Failure count and mean top depth per company over what the feed has brought so far.

    They are summed from the merged table, so a replayed batch can't count twice.
    """
    return lenient.failures_by_company(
        clean_wells_stream(spark, feed_dir, out, checkpoint, max_files_per_trigger))


# ---------------------------------------------------------------- per-day arrivals


def failures_per_day_stream(spark: SparkSession, feed_dir: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows received per UTC day, distinct licences and backfilled reports.

    Two streaming aggregations in complete mode (no watermark, so no late row
    is ever dropped); each trigger replaces its stored result.
    """
    feed = read_feed(spark, feed_dir, FEED, max_files_per_trigger)
    epoch_day = F.floor(F.unix_seconds("Received_At") / 86400)
    report = parse_month_name_date(null_na_tokens(col("Report_Date")), LENIENT_PIVOT)
    stamped = (feed.withColumn("day_start", F.timestamp_seconds(epoch_day * 86400))
                   .withColumn("report_date", report))
    # The UTC calendar date of the day, independent of the session time zone.
    day_date = F.date_from_unix_date(F.floor(F.unix_seconds("day_start") / 86400).cast("int"))
    backfilled = F.datediff(day_date, F.col("report_date")) > 365
    counts = stamped.groupBy("day_start").agg(
        F.count(F.lit(1)).alias("received"),
        F.sum(F.when(backfilled, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("backfilled"))
    licences = (stamped.filter(~is_blank(col("Licence_Number")))
                       .dropDuplicates(["day_start", "Licence_Number"])
                       .groupBy("day_start").agg(F.count(F.lit(1)).alias("distinct_licences")))
    for name, agg in (("counts", counts), ("licences", licences)):
        path = f"{out}/{name}"
        writer = agg.writeStream.outputMode("complete").foreachBatch(
            lambda df, _, p=path: df.write.mode("overwrite").parquet(p))
        run_until_idle(writer, f"{checkpoint}-{name}")
    c = spark.read.parquet(f"{out}/counts")
    lic = read_if_written(spark, f"{out}/licences")
    if lic is None:
        lic = spark.createDataFrame([], "day_start timestamp, distinct_licences bigint")
    return (c.join(lic, "day_start", "left")
             .select("day_start", "received",
                     F.coalesce(F.col("distinct_licences"), F.lit(0)).cast("bigint")
                     .alias("distinct_licences"), "backfilled"))


# ---------------------------------------------------------------- quarantine


def strict_reason(c=col):
    """First strict rule a single failure row breaks (no dedup), or NULL."""
    reason = F.when(is_blank(c("Licence_Number")), F.lit("licence"))
    reason = reason.when(is_blank(c("Failure_Top_Depth_mKB")), F.lit("top_depth"))
    reason = reason.when(is_blank(c("Failure_Bottom_Depth_mKB")), F.lit("bottom_depth"))
    for name in strict.WELL_DATES:
        reason = reason.when(strict.well_date_failure(c(name)), F.lit(name.lower()))
    return reason


def quarantine_stream(spark: SparkSession, feed_dir: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Split the feed into accepted rows and a quarantine with the reason.

    Both outputs are Structured Streaming file sinks, which commit each
    micro-batch exactly once.
    """
    judged = read_feed(spark, feed_dir, FEED, max_files_per_trigger).withColumn(
        "reason", strict_reason())
    accepted = judged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = judged.filter(F.col("reason").isNotNull())
    for name, df in (("accepted", accepted), ("quarantine", quarantined)):
        run_until_idle(df.writeStream.format("parquet").option("path", f"{out}/{name}"),
                       f"{checkpoint}-{name}")
    return spark.read.parquet(f"{out}/quarantine").select("load_seq", "reason")


# ---------------------------------------------------------------- jobs


def _run(spark, data_dir, job, fn):
    out = job_output_dir(spark, job, data_dir)
    return fn(spark, data_dir, out, stream_checkpoint(out))


def stream_clean_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the lenient clean failure table merged with the failure feed."""
    return _run(spark, data_dir, "stream_clean_wells", clean_wells_stream)


def stream_failures_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running failure count and mean top depth per company over the failure feed."""
    return _run(spark, data_dir, "stream_failures_by_company", failures_by_company_stream)


def stream_failures_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rows, distinct licences and backfilled reports per UTC day of arrival."""
    return _run(spark, data_dir, "stream_failures_per_day", failures_per_day_stream)


def stream_quarantine_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the failure feed into accepted rows and a quarantine with the reason."""
    return _run(spark, data_dir, "stream_quarantine_wells", quarantine_stream)
