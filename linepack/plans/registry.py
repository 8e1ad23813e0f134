"""Registry change feed: apply monthly ADD / UPDATE / DELETE extracts to the
clean registry, keep the history of segment versions and summarise each
extract.

Redeliveries (rows equal in ``change_seq``) collapse to one change. Per segment
the change with the largest ``(Extract_Time, change_seq)`` wins whatever the
arrival order, so applying the same changes twice, or in another order, gives
the same registry. The stored registry keeps deleted segments as tombstones
with their winning change, which is what makes a replay of old changes
harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.functions.text import col, null_na_tokens
from linepack.operators.dedup import SUB_WIDTH, rank_in_group
from linepack.plans import lenient
from linepack.session import job_output_dir
from linepack.sources.sinks import write_table
from linepack.sources.tables import read_table

KINDS = ("ADD", "UPDATE", "DELETE")

# Change-feed columns mapped to the lenient clean registry names.
CHANGE_VALUES = {
    "Segment_Length": "segment_length_km",
    "Pipe_Outside_Diameter": "pipe_outside_diameter_mm",
    "Pipe_Wall_Thickness": "pipe_wall_thickness_mm",
    "Pipe_Max_Operating_Pressure": "pipe_max_operating_pressure_kpa",
    "Pipe_Stress_Level": "pipe_stress_level_yield_strength",
    "H2S_Content": "h2s_content_mol_percentage",
    "Approx_Lat": "lat",
    "Approx_Lon": "lon",
    "Permit_Approval_Date": "permit_approval_date",
}
VALUE_COLUMNS = lenient.SEGMENT_OUTPUT[1:]
REGISTRY_OUTPUT = lenient.SEGMENT_OUTPUT + ["last_change_seq"]


def change_kind(c) -> "F.Column":
    return F.upper(F.trim(c))


def collapse_changes(updates: DataFrame) -> DataFrame:
    """One row per ``change_seq`` with a recognised kind (redelivered copies removed)."""
    kind = change_kind(col("Change_Type"))
    return (updates.withColumn("kind", kind).filter(F.col("kind").isin(list(KINDS)))
                   .dropDuplicates(["change_seq"]))


def parsed_changes(changes: DataFrame) -> DataFrame:
    """Change rows as registry candidates: id, change order, kind, lenient-parsed values."""
    df = changes.select(
        F.col("Pipeline_Licence_Segment_Id").alias("pipeline_id"),
        F.col("Extract_Time").alias("_time"), F.col("change_seq").alias("last_change_seq"),
        F.col("kind"),
        *[null_na_tokens(col(raw)).alias(clean) for raw, clean in CHANGE_VALUES.items()])
    return lenient.parse_segment_values(df)


def stored_form(clean: DataFrame) -> DataFrame:
    """The clean registry as merge candidates that lose to any change."""
    return clean.select(
        "pipeline_id", F.lit(None).cast("timestamp").alias("_time"),
        F.lit(None).cast("bigint").alias("last_change_seq"),
        F.lit("BASE").alias("kind"), *VALUE_COLUMNS)


def newest_rows(rows: DataFrame) -> DataFrame:
    """Per segment id the row with the largest (change time, change_seq), in stored form.

    One aggregation with partial combining on the map side, so a segment with
    many changes never gathers them in one task. Deleted segments stay as
    tombstones (kind ``DELETE``).
    """
    order = F.struct("_time", "last_change_seq",
                     F.struct(*[c for c in rows.columns if c != "pipeline_id"]).alias("row"))
    best = rows.groupBy("pipeline_id").agg(F.max(order).alias("_best"))
    return best.select("pipeline_id", "_best.row.*")


def visible_registry(stored: DataFrame) -> DataFrame:
    """The registry as users see it: tombstones removed, bookkeeping columns dropped."""
    return stored.filter(F.col("kind") != "DELETE").select(*REGISTRY_OUTPUT)


def upsert(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """The stored registry after applying every change in ``updates`` to ``clean``."""
    return newest_rows(stored_form(clean).unionByName(parsed_changes(collapse_changes(updates))))


def version_history(updates: DataFrame) -> DataFrame:
    """Validity intervals of each changed segment's versions.

    Versions are numbered without a window over a whole segment: rows are split
    by (extract time, change_seq bucket), numbered per piece and offset by the
    counts of earlier pieces; the next version comes from an equi-join on
    (segment, version + 1).
    """
    c = collapse_changes(updates).select("Pipeline_Licence_Segment_Id", "change_seq", "kind",
                                         "Extract_Time")
    sub = F.struct(F.col("Extract_Time"), F.floor(F.col("change_seq") / F.lit(SUB_WIDTH)))
    ranked = rank_in_group(c, ["Pipeline_Licence_Segment_Id"], ["Extract_Time", "change_seq"],
                           "version", sub_bucket=sub)
    nxt = ranked.select(F.col("Pipeline_Licence_Segment_Id").alias("_id"),
                        (F.col("version") - 1).alias("_prev"),
                        F.col("Extract_Time").alias("valid_to"))
    joined = ranked.join(nxt, (ranked["Pipeline_Licence_Segment_Id"] == nxt["_id"])
                         & (ranked["version"] == nxt["_prev"]), "left")
    return joined.select("Pipeline_Licence_Segment_Id", "change_seq", "kind",
                         F.col("version").cast("int").alias("version"),
                         F.col("Extract_Time").alias("valid_from"), "valid_to",
                         F.col("_id").isNull().alias("is_current"))


def feed_summary(updates: DataFrame, segments_raw: DataFrame) -> DataFrame:
    """Per extract: distinct changes by kind, redeliveries, changes for unknown segments."""
    per_change = (updates.withColumn("kind", change_kind(col("Change_Type")))
                         .groupBy("change_seq")
                         .agg(F.first("Extract_Time").alias("Extract_Time"),
                              F.first("kind").alias("kind"),
                              F.first("Pipeline_Licence_Segment_Id").alias("pid"),
                              F.count(F.lit(1)).alias("copies")))
    known = (segments_raw.select(F.col("Pipeline_Licence_Segment_Id").alias("pid")).distinct()
                         .withColumn("known", F.lit(True)))
    flagged = per_change.join(known, "pid", "left")

    def n(pred):
        return F.sum(F.when(pred, F.lit(1)).otherwise(F.lit(0))).cast("bigint")

    kind = F.col("kind")
    return flagged.groupBy("Extract_Time").agg(
        n(kind == "ADD").alias("adds"), n(kind == "UPDATE").alias("updates"),
        n(kind == "DELETE").alias("deletes"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("redelivered"),
        n(kind.isin("UPDATE", "DELETE") & F.col("known").isNull()).alias("unknown_segment"))


# ---------------------------------------------------------------- jobs


def segment_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every changed segment."""
    history = version_history(read_table(spark, data_dir, "segment_updates"))
    out = job_output_dir(spark, "segment_version_history", data_dir)
    write_table(history, out)
    return spark.read.parquet(out)


def change_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly extract: changes by kind, redeliveries and changes for unknown segments."""
    return feed_summary(read_table(spark, data_dir, "segment_updates"),
                        read_table(spark, data_dir, "segments_raw"))
