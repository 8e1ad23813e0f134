"""What each delivery of the raw tables yields under both cleaning profiles.

A delivery names the ``load_seq`` ranges it brought. Every delivery is cleaned
as if its rows were the whole table; all of them are counted in one pass per
table and profile, with the delivery as a further key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.plans import lenient, strict
from linepack.sources.tables import read_table

# Load positions in one block; ranges meet rows by an equi-join on the block.
BLOCK_ROWS = 1 << 16
DELIVERY = "delivery_seq"


def delivered_rows(raw: DataFrame, deliveries: DataFrame, first: str, last: str) -> DataFrame:
    """The rows of ``raw`` with each delivery that brought them (ranges may overlap)."""
    def block(c: str):
        return F.floor(F.col(c) / F.lit(BLOCK_ROWS))

    spans = (deliveries.filter(F.col(first) <= F.col(last))
                       .select(DELIVERY, F.col(first).alias("_first"), F.col(last).alias("_last"),
                               F.explode(F.sequence(block(first), block(last))).alias("_block")))
    return (raw.withColumn("_block", block("load_seq")).join(spans, "_block")
               .filter(F.col("load_seq").between(F.col("_first"), F.col("_last")))
               .drop("_block", "_first", "_last"))


def run_report(deliveries: DataFrame, segments_raw: DataFrame, wells_raw: DataFrame) -> DataFrame:
    """One row per delivery and profile with input, kept, quarantined and failed-cast counts."""
    report = deliveries.select(DELIVERY, F.explode(F.array(F.lit("lenient"), F.lit("strict")))
                               .alias("profile"), F.col("Delivered_At").alias("delivered_at"))
    for table, raw, span, profiles in (
            ("segments", segments_raw, ("Segments_From", "Segments_To"),
             {"lenient": lenient.segment_cast_failures, "strict": strict.segment_cast_failures}),
            ("wells", wells_raw, ("Failures_From", "Failures_To"),
             {"lenient": lenient.well_cast_failures, "strict": strict.well_cast_failures})):
        rows = delivered_rows(raw, deliveries, *span)
        report = report.join(rows.groupBy(DELIVERY).agg(F.count(F.lit(1)).alias("_input")),
                             DELIVERY, "left")
        cleaned = None
        for profile, failures in profiles.items():
            counts = (failures(rows, [DELIVERY]).groupBy(DELIVERY)
                      .agg(F.count(F.lit(1)).alias("_kept"), F.sum("failed_casts").alias("_failed"))
                      .withColumn("profile", F.lit(profile)))
            cleaned = counts if cleaned is None else cleaned.unionByName(counts)
        report = report.join(cleaned, [DELIVERY, "profile"], "left")
        n = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("_input", "_kept", "_failed")}
        report = report.withColumns({
            f"{table}_input": n["_input"], f"{table}_kept": n["_kept"],
            f"{table}_quarantined": n["_input"] - n["_kept"],
            f"{table}_failed_casts": n["_failed"]}).drop("_input", "_kept", "_failed")
    return report


def cleaning_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of both cleaning profiles for every delivery of the raw tables."""
    return run_report(read_table(spark, data_dir, "deliveries"),
                      read_table(spark, data_dir, "segments_raw"),
                      read_table(spark, data_dir, "well_failures_raw"))
