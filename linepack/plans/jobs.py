"""Whole cleaning runs and working-table maintenance.

* :func:`run_lenient` loads both raw tables, profiles them, cleans both,
  exports them as CSV and summarises failures per company from the export.
* :func:`run_strict` copies the raw tables to working tables, reports
  duplicates and bad wall thickness values, cleans both strictly and writes the
  typed tables only when both pass their cast checks.

Every output folder is replaced as a whole, so a run stopped half way is
repaired by running it again; raw tables are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linepack.operators.columns import describe_schema
from linepack.operators.profiling import null_counts, table_shape
from linepack.plans import lenient, strict
from linepack.plans.profiles import duplicate_keys
from linepack.session import job_output_dir
from linepack.sources.sinks import write_csv, write_table
from linepack.sources.snapshots import create_tables, read_current, replace_tables
from linepack.sources.tables import read_csv, read_table, with_load_order

COPY_SCHEMA = StructType([StructField("table", StringType(), False),
                          StructField("rows", LongType(), False)])
SUMMARY_SCHEMA = StructType([StructField("table", StringType(), False),
                             StructField("raw_rows", LongType(), False),
                             StructField("duplicate_keys", LongType(), False),
                             StructField("clean_rows", LongType(), False)])
# Working-table names for each raw table.
WORKING_TABLES = {"segments_raw": "pipelines_mod", "well_failures_raw": "well_failures_mod"}


def read_clean_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read an exported lenient table back with its column names and types."""
    if kind == "segments":
        names, numeric, dates = lenient.SEGMENT_OUTPUT, lenient.SEGMENT_NUMERIC, ["permit_approval_date"]
    else:
        names, numeric, dates = lenient.WELL_OUTPUT, lenient.WELL_NUMERIC, lenient.WELL_DATES
    df = read_csv(spark, path, columns=names, na_values=None)
    return df.select(*[
        F.col(c).try_cast("double").alias(c) if c in numeric
        else F.try_to_date(F.col(c), "yyyy-MM-dd").alias(c) if c in dates
        else F.col(c) for c in names])


def run_lenient(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The whole lenient job; returns the company summary read from the wells export."""
    seg_raw = read_table(spark, data_dir, "segments_raw")
    well_raw = read_table(spark, data_dir, "well_failures_raw")
    shapes = table_shape(seg_raw, "segments_raw").unionByName(table_shape(well_raw, "well_failures_raw"))
    nulls = null_counts(seg_raw, "segments_raw").unionByName(null_counts(well_raw, "well_failures_raw"))
    columns = (describe_schema(spark, seg_raw).withColumn("table", F.lit("segments_raw"))
               .unionByName(describe_schema(spark, well_raw).withColumn("table", F.lit("well_failures_raw"))))
    write_table(shapes, f"{out_dir}/profile_shapes")
    write_table(columns, f"{out_dir}/profile_columns")
    write_table(nulls, f"{out_dir}/profile_null_counts")
    write_csv(lenient.clean_segments(seg_raw), f"{out_dir}/pipelines_clean")
    write_csv(lenient.clean_wells(well_raw), f"{out_dir}/wells_clean")
    wells = read_clean_csv(spark, f"{out_dir}/wells_clean", "wells")
    return lenient.failures_by_company(wells)


def read_delivered_csv(spark: SparkSession, path: str) -> DataFrame:
    """A delivered CSV table as text, with its own load order or else that of the files."""
    df = read_csv(spark, path, na_values=None)
    if "load_seq" in df.columns:
        return df.withColumn("load_seq", F.col("load_seq").cast("bigint"))
    return with_load_order(df)


def run_lenient_csv(spark: SparkSession, segments_csv: str, wells_csv: str, out_dir: str) -> DataFrame:
    """The lenient job from CSV files to clean CSV files; returns the exported wells."""
    write_csv(lenient.clean_segments(read_delivered_csv(spark, segments_csv)),
              f"{out_dir}/pipelines_clean")
    write_csv(lenient.clean_wells(read_delivered_csv(spark, wells_csv)), f"{out_dir}/wells_clean")
    return read_clean_csv(spark, f"{out_dir}/wells_clean", "wells")


def run_strict_csv(spark: SparkSession, segments_csv: str, wells_csv: str, out_dir: str) -> DataFrame:
    """The strict job from CSV files to typed tables; returns the registry table.

    The files are parsed once, into working tables from which all outputs come.
    """
    replace_tables(spark, f"{out_dir}/work", {"pipelines_mod": read_delivered_csv(spark, segments_csv),
                                              "well_failures_mod": read_delivered_csv(spark, wells_csv)})
    clean_working_tables(spark, out_dir)
    return spark.read.parquet(f"{out_dir}/pipelines_clean")


def working_copies(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The raw rows for each working table."""
    return {target: read_table(spark, data_dir, raw) for raw, target in WORKING_TABLES.items()}


def run_strict(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The whole strict job; returns raw, duplicate and clean row counts per table."""
    replace_tables(spark, f"{out_dir}/work", working_copies(spark, data_dir))
    seg_mod, well_mod = clean_working_tables(spark, out_dir)
    rows = []
    for name, mod, key, clean in (("pipelines", seg_mod, "Pipeline_Licence_Segment_Id", "pipelines_clean"),
                                  ("wells", well_mod, "Licence_Number", "wells_clean")):
        rows.append((name, mod.count(), duplicate_keys(mod.select(key), [key]).count(),
                     spark.read.parquet(f"{out_dir}/{clean}").count()))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def clean_working_tables(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Report on, type and publish the working tables under ``out_dir``, and return them.

    Both typed tables are staged and checked before either is published, so
    a failing check leaves both earlier outputs in place.
    """
    seg_mod = read_current(spark, f"{out_dir}/work", "pipelines_mod")
    well_mod = read_current(spark, f"{out_dir}/work", "well_failures_mod")
    write_table(strict.invalid_wall_thickness(seg_mod), f"{out_dir}/audit_wall_thickness")
    write_table(duplicate_keys(seg_mod.select("Pipeline_Licence_Segment_Id", "load_seq"),
                               ["Pipeline_Licence_Segment_Id"], "load_seq"),
                f"{out_dir}/audit_duplicate_segments")
    write_table(duplicate_keys(well_mod.select("Licence_Number", "load_seq"), ["Licence_Number"],
                               "load_seq"), f"{out_dir}/audit_duplicate_licences")
    seg_staged = strict.stage(spark, strict.typed_segments(seg_mod), f"{out_dir}/pipelines_clean")
    well_staged = strict.stage(spark, strict.typed_wells(well_mod), f"{out_dir}/wells_clean")
    seg_checked = strict.check_casts(seg_staged, "pipelines")
    well_checked = strict.check_casts(well_staged, "wells")
    strict.publish(spark, seg_checked, f"{out_dir}/pipelines_clean")
    strict.publish(spark, well_checked, f"{out_dir}/wells_clean")
    write_table(strict.rejected_segments(seg_mod), f"{out_dir}/pipelines_rejected")
    write_table(strict.rejected_wells(well_mod), f"{out_dir}/wells_rejected")
    return seg_mod, well_mod


# ---------------------------------------------------------------- jobs


def lenient_cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole lenient job: profile, clean, export as CSV, summarise failures by company."""
    return run_lenient(spark, data_dir, job_output_dir(spark, "lenient_cleaning_run", data_dir))


def strict_cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole strict job: working copies, audits, checked typed tables, quarantines."""
    return run_strict(spark, data_dir, job_output_dir(spark, "strict_cleaning_run", data_dir))


def clone_working_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both raw tables to new working tables; fails and changes nothing if one exists."""
    copied = create_tables(spark, job_output_dir(spark, "clone_working_tables", data_dir),
                           working_copies(spark, data_dir))
    return spark.createDataFrame(list(copied.items()), COPY_SCHEMA)


def reload_working_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the content of both working tables with the raw rows, in one step."""
    copied = replace_tables(spark, job_output_dir(spark, "reload_working_tables", data_dir),
                            working_copies(spark, data_dir))
    return spark.createDataFrame(list(copied.items()), COPY_SCHEMA)


def clean_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lenient clean registry as CSV and read it back unchanged."""
    out = job_output_dir(spark, "clean_csv_round_trip", data_dir) + "/pipelines_clean"
    write_csv(lenient.clean_segments(read_table(spark, data_dir, "segments_raw")), out)
    return read_clean_csv(spark, out, "segments")
