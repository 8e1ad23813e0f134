"""Profiles of the raw tables: what a cleaning run looks at before it changes
anything. Each is one aggregate pass (or a schema read) over the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from linepack.functions.dates import ISO_DATE, MONTH_NAME_DATE, SERIAL_DAY, SLASH_DATE
from linepack.functions.numbers import SIGNED_NUMBER, parse_double
from linepack.functions.text import col, null_na_tokens
from linepack.operators.columns import describe_schema, normalized_name
from linepack.operators.dedup import removed_duplicates, with_row_id
from linepack.operators.profiling import duplicate_keys, null_counts, preview, table_shape
from linepack.plans import strict
from linepack.sources.tables import RAW_TABLES, read_table

# Raw numeric columns checked for text that is not a plain number.
NUMERIC_COLUMNS = {
    "segments_raw": ["Segment_Length", "Pipe_Outside_Diameter", "Pipe_Wall_Thickness",
                     "Pipe_Max_Operating_Pressure", "Pipe_Stress_Level", "H2S_Content",
                     "Approx_Lat", "Approx_Lon", "Shape_Length", "Last_Occurrence_Year"],
    "well_failures_raw": ["Failure_Top_Depth_mKB", "Failure_Bottom_Depth_mKB", "Approx_Lat",
                          "Approx_Lon"],
}

# Raw date columns whose text formats are profiled.
DATE_COLUMNS = {
    "segments_raw": ["Permit_Approval_Date"],
    "well_failures_raw": ["Detection_Date", "Report_Date", "Final_Drill_Date"],
}

SLASH_TIME = r"(?s)^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ."


def date_format_class(c):
    """The first format class a raw date text fits."""
    return (F.when(c.isNull(), F.lit("null"))
             .when(F.trim(c) == "", F.lit("blank"))
             .when(c.rlike(SLASH_DATE), F.lit("slash"))
             .when(c.rlike(SLASH_TIME), F.lit("slash_time"))
             .when(c.rlike(SERIAL_DAY), F.lit("serial"))
             .when(c.rlike(ISO_DATE), F.lit("iso"))
             .when(c.rlike(MONTH_NAME_DATE), F.lit("month_name"))
             .otherwise(F.lit("other")))


def _long(df: DataFrame, columns: list[str], value) -> DataFrame:
    """One row per (input row, column): the column name and ``value(column)``."""
    entries = [F.struct(F.lit(c).alias("column"), value(col(c)).alias("value")) for c in columns]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.column", "e.value")


def date_formats(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [_long(df.select(*DATE_COLUMNS[t]), DATE_COLUMNS[t], date_format_class)
             for t, df in tables.items()]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return (long.groupBy("column", F.col("value").alias("class"))
                .agg(F.count(F.lit(1)).alias("rows")))


def invalid_numbers(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for t, df in tables.items():
        cols = NUMERIC_COLUMNS[t]
        long = _long(df.select(*cols), cols, lambda c: c)
        bad = long.filter(F.col("value").isNotNull() & (F.col("value") != "")
                          & ~F.trim(F.col("value")).rlike(SIGNED_NUMBER))
        agg = (bad.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(t).alias("table"), "column", "value", "rows"))
        out = agg if out is None else out.unionByName(agg)
    return out


HEADER_SCHEMA = StructType([
    StructField("table", StringType(), False),
    StructField("position", IntegerType(), False),
    StructField("original", StringType(), False),
    StructField("normalized", StringType(), False),
    StructField("collides", BooleanType(), False),
])


def header_rows(table: str, columns: list[str]) -> list[tuple]:
    names = [normalized_name(c) for c in columns]
    return [(table, i + 1, c, n, names.count(n) > 1) for i, (c, n) in enumerate(zip(columns, names))]


# ---------------------------------------------------------------- jobs


def raw_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stored columns of each raw table."""
    shapes = [table_shape(read_table(spark, data_dir, t), t) for t in RAW_TABLES]
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out


def raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, exact blanks and NA tokens per column of both raw tables."""
    return (null_counts(read_table(spark, data_dir, "segments_raw"), "segments_raw")
            .unionByName(null_counts(read_table(spark, data_dir, "well_failures_raw"),
                                     "well_failures_raw")))


def duplicate_segment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment ids occurring in more than one raw row, with count and first load position."""
    raw = read_table(spark, data_dir, "segments_raw")
    return duplicate_keys(raw, ["Pipeline_Licence_Segment_Id"], "load_seq")


def duplicate_well_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts (NULL one licence) occurring in more than one raw failure row."""
    raw = read_table(spark, data_dir, "well_failures_raw")
    return duplicate_keys(raw, ["Licence_Number"], "load_seq")


def preview_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five and last five raw registry rows in load order; each row once."""
    raw = read_table(spark, data_dir, "segments_raw").select(
        "load_seq", "Pipeline_Licence_Segment_Id", "Licence_Number", "Permit_Approval_Date")
    head = preview(raw, "load_seq", 5, "head").withColumn("end", F.lit("head"))
    tail = (preview(raw, "load_seq", 5, "tail").withColumn("end", F.lit("tail"))
            .join(head.select("load_seq"), "load_seq", "left_anti"))
    cols = ["end", "rank", "load_seq", "Pipeline_Licence_Segment_Id", "Licence_Number",
            "Permit_Approval_Date"]
    return head.select(*cols).unionByName(tail.select(*cols))


def normalized_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw column name normalises, flagging names that collide."""
    rows = []
    for t in ("segments_raw", "well_failures_raw"):
        rows += header_rows(t, read_table(spark, data_dir, t).columns)
    return spark.createDataFrame(rows, HEADER_SCHEMA)


def describe_clean_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and nullability of the strict clean wells columns."""
    typed = strict.typed_wells(read_table(spark, data_dir, "well_failures_raw"))
    return describe_schema(spark, typed.drop(*[c for c in typed.columns if c.startswith("_bad_")]))


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw date texts per column and format class."""
    return date_formats({t: read_table(spark, data_dir, t) for t in DATE_COLUMNS})


def invalid_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-numeric texts in the raw numeric columns, with occurrences."""
    return invalid_numbers({t: read_table(spark, data_dir, t) for t in NUMERIC_COLUMNS})


def invalid_depth_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw failure rows whose bottom depth is shallower than the top depth."""
    raw = read_table(spark, data_dir, "well_failures_raw")
    df = raw.select("load_seq", "Licence_Number",
                    parse_double(null_na_tokens(col("Failure_Top_Depth_mKB"))).alias("top_mkb"),
                    parse_double(null_na_tokens(col("Failure_Bottom_Depth_mKB"))).alias("bottom_mkb"))
    return df.filter(F.col("bottom_mkb") < F.col("top_mkb"))


def removed_segment_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw registry rows that first-in-load-order dedup on segment id removes."""
    raw = read_table(spark, data_dir, "segments_raw").select("load_seq", "Pipeline_Licence_Segment_Id")
    return removed_duplicates(raw, ["Pipeline_Licence_Segment_Id"], "load_seq")


def removed_well_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw failure rows that first-in-load-order dedup on licence text removes."""
    raw = read_table(spark, data_dir, "well_failures_raw").select("load_seq", "Licence_Number")
    return removed_duplicates(raw, ["Licence_Number"], "load_seq")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1..n ids in load order over the whole raw registry."""
    raw = read_table(spark, data_dir, "segments_raw").select("load_seq", "Pipeline_Licence_Segment_Id")
    return with_row_id(raw, "load_seq", "Row_ID")
