"""Reading stored tables and delimited text.

Raw extracts are Parquet files named ``<table>.parquet`` inside a data folder.
Everything the registry and the failure list deliver is text; only the
loader's own columns (``load_seq``, ``Received_At``, ``change_seq``,
``Extract_Time``) are typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampType)

from linepack.functions.text import NA_TOKENS

RAW_TABLES = ("segments_raw", "well_failures_raw", "segment_updates", "licensees")

# Stored column order of the raw registry; all text but the loader's position.
SEGMENTS_RAW_COLUMNS = [
    "load_seq", "Pipeline_Licence_Segment_Id", "Licence_Number", "Segment_Length",
    "Pipe_Outside_Diameter", "Pipe_Wall_Thickness", "Pipe_Max_Operating_Pressure",
    "Pipe_Stress_Level", "H2S_Content", "Approx_Lat", "Approx_Lon", "Shape_Length",
    "Last_Occurrence_Year", "Permit_Approval_Date", "Pipe_Material", "Substance_1",
    "Segment_Status", "Mapped_Unmapped", "H2S_Release_Level", "NEB_Pipeline_Indicator",
    "Segment_Line_Number", "Licence_Line_Number", "BA_Code", "Pipeline_Specification_Id",
    "Segment_From_Facility", "H2S_Release_Volume", "Pipe_Technical_Standard",
    "Pipe_Internal_Protection", "Bidirectional_Pipeline_Ind", "HDD_Bored_Ind", "Liner_Grade",
    "Liner_Type", "Pipeline_External_Protection", "Pipeline_Class_Location", "Substance_2",
    "Substance_3", "Original_Licence_Number", "Original_Pipe_Specification_Id",
    "Original_Segment_Line_Number", "Licence_Approval_Date", "Original_Licence_Issue_Date",
    "Permit_Expiry_Date", "Geometry_Source",
]

# Stored column order of the raw failure list.
WELL_FAILURES_RAW_COLUMNS = [
    "load_seq", "Licence_Number", "Licensee_Name", "Orig_BA_Code", "Detection_Date",
    "Report_Date", "Failure_Top_Depth_mKB", "Failure_Bottom_Depth_mKB", "Final_Drill_Date",
    "Approx_Lat", "Approx_Lon", "Steam_Scheme_Type", "Received_At",
]

# Stored column order of the registry change feed.
SEGMENT_UPDATES_COLUMNS = [
    "Pipeline_Licence_Segment_Id", "change_seq", "Extract_Time", "Change_Type",
    "Licence_Number", "BA_Code", "Segment_Length", "Pipe_Outside_Diameter",
    "Pipe_Wall_Thickness", "Pipe_Max_Operating_Pressure", "Pipe_Stress_Level", "H2S_Content",
    "Approx_Lat", "Approx_Lon", "Permit_Approval_Date", "Pipe_Material", "Segment_Status",
]

LICENSEES_COLUMNS = ["BA_Code", "Licensee_Name", "Licensee_Status", "Status_Date"]

_TYPED = {"load_seq": LongType(), "change_seq": LongType(),
          "Received_At": TimestampType(), "Extract_Time": TimestampType()}


def _text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, _TYPED.get(c, StringType())) for c in columns])


# Declared schemas: every delivered value is read as text, never inferred.
RAW_SCHEMAS = {
    "segments_raw": _text_schema(SEGMENTS_RAW_COLUMNS),
    "well_failures_raw": _text_schema(WELL_FAILURES_RAW_COLUMNS),
    "segment_updates": _text_schema(SEGMENT_UPDATES_COLUMNS),
    "licensees": _text_schema(LICENSEES_COLUMNS),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Every row and column of one stored table (Parquet).

    Columns come as stored, extra ones included. A raw table that lacks a
    declared column, or has it in another type, fails with the column's name.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    stored = {f.name: f.dataType for f in df.schema}
    for field in RAW_SCHEMAS.get(name, ()):
        if field.name not in stored:
            raise ValueError(f"{name}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise ValueError(f"{name}: column {field.name} is {stored[field.name].simpleString()}, "
                             f"not {field.dataType.simpleString()}")
    return df


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a catalog table by name, or a Parquet folder or file by path."""
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def with_load_order(df: DataFrame, name: str = "load_seq") -> DataFrame:
    """Add a dense 1..n position in file order to a freshly read file-source DataFrame.

    Rows are ordered by file path, then split start, then position within the
    split; each split is numbered on its own and offset by the row counts of
    the splits before it, so no task numbers more than one split.
    """
    from linepack.operators.dedup import rank_in_group

    keyed = df.withColumns({"_file": F.col("_metadata.file_path"),
                            "_block": F.col("_metadata.file_block_start"),
                            "_pos": F.monotonically_increasing_id()})
    ranked = rank_in_group(keyed, [], ["_file", "_block", "_pos"], name,
                           sub_bucket=F.struct("_file", "_block"))
    return ranked.drop("_file", "_block", "_pos")


def read_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
             na_values: tuple[str, ...] | None = NA_TOKENS,
             multi_line: bool = True, load_order: str | None = None) -> DataFrame:
    """Load a CSV folder or file with a header line, keeping every value as text.

    No schema is inferred, so identifiers such as ``007`` stay text. Doubled
    quotes inside quoted fields are unescaped. An unquoted empty field reads
    as null and a quoted empty field (``""``) as ``''``. Values exactly equal
    to one of ``na_values`` then become null; pass ``None`` to keep them.
    A line whose fields are all empty is skipped by the CSV reader.
    ``load_order`` names a column to add holding each row's 1-based position
    in file order (files by path); without it no order is kept.
    """
    reader = (spark.read
              .option("header", True)
              .option("quote", '"')
              .option("escape", '"')
              .option("multiLine", multi_line)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", "\u0000")
              .option("emptyValue", "")
              .option("mode", "FAILFAST"))
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
        reader = reader.option("enforceSchema", False)
    df = reader.csv(path)
    if load_order:
        df = with_load_order(df, load_order)
    if na_values:
        df = df.select([
            F.when(F.col(f"`{c}`").isin(list(na_values)), F.lit(None).cast("string"))
             .otherwise(F.col(f"`{c}`")).alias(c)
            if isinstance(t.dataType, StringType) else F.col(f"`{c}`")
            for c, t in zip(df.columns, df.schema.fields)
        ])
    return df
