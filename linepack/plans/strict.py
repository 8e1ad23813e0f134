"""Strict cleaning profile.

Deletes rows instead of nulling values and types the survivors exactly:

* registry: first row per segment id, then rows without a licence or without a
  ``M/d/yyyy`` permit date go; blanks in H2S, wall thickness and stress become
  0; bad shape lengths and years become NULL; numbers become two-place decimals;
* failures: first row per licence, then rows without licence, depths or three
  ``d-MMM-yy`` dates go; coordinates and depths become decimals.

Dedup always comes first, so a key whose first row is invalid is lost even
when a later copy is valid. Any remaining value that does not cast makes the
job fail with the names of the columns; no output is written in that case.
``Row_ID`` is the 1-based position of the row in load order over the whole
raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.functions.dates import (ISO_DATE, MONTH_NAME_DATE, SERIAL_DAY, SLASH_DATE,
                                      STRICT_PIVOT, parse_iso_date, parse_month_name_date,
                                      parse_slash_date, serial_to_date)
from linepack.functions.numbers import (SIGNED_NUMBER, UNSIGNED_NUMBER, to_decimal,
                                        to_rounded_int)
from linepack.functions.text import col, first_token, is_blank, null_invalid, replace_blank
from linepack.operators.columns import describe_schema, drop_columns, rename_columns
from linepack.operators.dedup import keep_first, with_row_id
from linepack.operators.profiling import duplicate_keys, invalid_values
from linepack.session import job_output_dir
from linepack.sources.sinks import write_table
from linepack.sources.tables import read_table

# Registry attributes the strict profile drops.
SEGMENT_DROPPED = [
    "Mapped_Unmapped", "H2S_Release_Level", "NEB_Pipeline_Indicator", "Segment_Line_Number",
    "Licence_Line_Number", "BA_Code", "Pipeline_Specification_Id", "Segment_From_Facility",
    "H2S_Release_Volume", "Pipe_Technical_Standard", "Pipe_Internal_Protection",
    "Bidirectional_Pipeline_Ind", "HDD_Bored_Ind", "Liner_Grade", "Liner_Type",
    "Pipeline_External_Protection", "Pipeline_Class_Location", "Substance_2", "Substance_3",
    "Original_Licence_Number", "Original_Pipe_Specification_Id", "Original_Segment_Line_Number",
    "Licence_Approval_Date", "Original_Licence_Issue_Date", "Permit_Expiry_Date",
    "Geometry_Source",
]

# Unit-labelled names of the strict registry columns.
SEGMENT_RENAMES = {
    "Segment_Length": "Segment_Length_km",
    "Approx_Lat": "Approx_Lat_degrees",
    "Approx_Lon": "Approx_Lon_degrees",
    "H2S_Content": "H2S_Content_mol_percentage",
    "Pipe_Outside_Diameter": "Pipe_Outside_Diameter_mm",
    "Pipe_Wall_Thickness": "Pipe_Wall_Thickness_mm",
    "Pipe_Max_Operating_Pressure": "Pipe_Max_Operating_Pressure_kPa",
    "Pipe_Stress_Level": "Pipe_Stress_Level_Yield_Strength",
    "Shape_Length": "Shape_Length_meters",
}

# Decimal (precision, scale) of each strict registry number.
SEGMENT_DECIMALS = {
    "Segment_Length_km": (9, 2),
    "Approx_Lat_degrees": (9, 2),
    "Approx_Lon_degrees": (9, 2),
    "H2S_Content_mol_percentage": (8, 2),
    "Pipe_Outside_Diameter_mm": (8, 2),
    "Pipe_Wall_Thickness_mm": (8, 2),
    "Pipe_Max_Operating_Pressure_kPa": (10, 2),
    "Pipe_Stress_Level_Yield_Strength": (6, 2),
    "Shape_Length_meters": (14, 2),
}

# Failure-list columns the strict profile drops (depths are re-added last).
WELL_DROPPED = ["Orig_BA_Code", "Steam_Scheme_Type"]
WELL_RENAMES = {
    "Licensee_Name": "Company_Name",
    "Approx_Lat": "Approx_Lat_degrees",
    "Approx_Lon": "Approx_Lon_degrees",
}
WELL_DECIMALS = {
    "Approx_Lat_degrees": (9, 2),
    "Approx_Lon_degrees": (9, 2),
    "Failure_Top_Depth_mKB": (10, 2),
    "Failure_Bottom_Depth_mKB": (10, 2),
}
WELL_DATES = ["Detection_Date", "Report_Date", "Final_Drill_Date"]
WELL_DEPTHS = ["Failure_Top_Depth_mKB", "Failure_Bottom_Depth_mKB"]

# Loader columns that never reach a clean table.
LOADER_COLUMNS = ["load_seq", "Received_At"]


class StrictCastError(ValueError):
    """Raised when values left after the strict deletions do not cast."""

    def __init__(self, table: str, columns: list[str]):
        self.table = table
        self.columns = columns
        super().__init__(f"{table}: values that do not cast in column(s) {', '.join(columns)}")


# ---------------------------------------------------------------- registry


def segment_permit_rule(permit: Column) -> Column:
    """Why the strict permit rules delete a row, or NULL when the row stays.

    ``missing`` (NULL or ''), ``dash`` (a day serial, which becomes an ISO
    date, or text containing '-'), ``shape`` (anything not ``M/d/yyyy``).
    """
    return (F.when(is_blank(permit), F.lit("missing"))
             .when(permit.rlike(SERIAL_DAY) | permit.contains("-"), F.lit("dash"))
             .when(~permit.rlike(SLASH_DATE), F.lit("shape")))


def segments_before_permit_rules(raw: DataFrame, order_by: str = "load_seq",
                                 row_ids: bool = True, within: list[str] | None = None) -> DataFrame:
    """Registry rows after dedup and blank-licence deletion, still as text.

    ``row_ids`` first numbers all raw rows in load order (``Row_ID``); audits
    that never show the id skip that pass. ``within`` names columns whose every
    value is a table of its own for dedup.
    """
    df = with_row_id(raw, order_by, "Row_ID") if row_ids else raw
    df = keep_first(df, [*(within or []), "Pipeline_Licence_Segment_Id"], order_by)
    return df.filter(~is_blank(col("Licence_Number")))


def prepare_segments(raw: DataFrame, rescue_dates: bool = False,
                     order_by: str = "load_seq", row_ids: bool = True,
                     within: list[str] | None = None) -> DataFrame:
    """Registry rows that reach the strict casts, as text, with ``Row_ID``.

    ``rescue_dates`` keeps permit dates written as day serials, ISO dates or
    with a time suffix instead of deleting those rows, and marks them ``_rescued``.
    """
    df = segments_before_permit_rules(raw, order_by, row_ids, within)
    df = drop_columns(df, SEGMENT_DROPPED + ["Licence_Number"])
    df = rename_columns(df, SEGMENT_RENAMES)
    df = df.withColumns({
        "H2S_Content_mol_percentage": replace_blank(col("H2S_Content_mol_percentage"), "0"),
        "Pipe_Wall_Thickness_mm": replace_blank(col("Pipe_Wall_Thickness_mm"), "0"),
        "Pipe_Stress_Level_Yield_Strength": replace_blank(
            col("Pipe_Stress_Level_Yield_Strength"), "0"),
        "Shape_Length_meters": null_invalid(col("Shape_Length_meters"), UNSIGNED_NUMBER),
        "Last_Occurrence_Year": null_invalid(col("Last_Occurrence_Year"), UNSIGNED_NUMBER),
    })
    permit = col("Permit_Approval_Date")
    if rescue_dates:
        cut = first_token(permit)
        keep = cut.rlike(SERIAL_DAY) | cut.rlike(ISO_DATE) | cut.rlike(SLASH_DATE)
        df = (df.withColumns({"_rescued": ~permit.rlike(SLASH_DATE), "Permit_Approval_Date": cut})
                .filter(F.coalesce(keep, F.lit(False))))
    else:
        df = df.filter(permit.isNotNull() & permit.rlike(SLASH_DATE))
    return df


def _segment_casts(rescue_dates: bool) -> dict[str, Column]:
    casts = {c: to_decimal(col(c), p, s) for c, (p, s) in SEGMENT_DECIMALS.items()}
    casts["Last_Occurrence_Year"] = to_rounded_int(col("Last_Occurrence_Year"))
    permit = col("Permit_Approval_Date")
    if rescue_dates:
        casts["Permit_Approval_Date"] = F.coalesce(
            serial_to_date(permit), parse_iso_date(permit), parse_slash_date(permit))
    else:
        casts["Permit_Approval_Date"] = parse_slash_date(permit)
    return casts


def _with_casts(df: DataFrame, casts: dict[str, Column]) -> DataFrame:
    """Replace text columns with their cast values and add ``_bad_<col>`` flags.

    In rows marked ``_rescued`` a value that does not cast is simply null.
    """
    strict_row = ~F.col("_rescued") if "_rescued" in df.columns else F.lit(True)
    flags = {f"_bad_{c}": strict_row & col(c).isNotNull() & e.isNull() for c, e in casts.items()}
    return df.withColumns(flags).withColumns(casts)


def check_casts(df: DataFrame, table: str) -> DataFrame:
    """Fail naming the columns whose ``_bad_`` flag is set anywhere; drop the flags.

    One aggregate pass; only the flag inputs are read.
    """
    flags = [c for c in df.columns if c.startswith("_bad_")]
    counts = df.agg(*[F.max(F.col(f).cast("int")).alias(f) for f in flags]).first()
    failing = [f[len("_bad_"):] for f in flags if counts[f]]
    if failing:
        raise StrictCastError(table, failing)
    return df.drop(*flags)


def _segment_output(df: DataFrame) -> DataFrame:
    cols = [c for c in df.columns if c not in LOADER_COLUMNS + ["Row_ID", "_rescued"]
            and not c.startswith("_bad_")]
    return df.select(*[col(c) for c in cols], "Row_ID",
                     *[c for c in df.columns if c.startswith("_bad_")])


def typed_segments(raw: DataFrame, rescue_dates: bool = False) -> DataFrame:
    """Strict registry rows with their casts applied and ``_bad_`` flags, unchecked."""
    prepared = prepare_segments(raw, rescue_dates)
    return _segment_output(_with_casts(prepared, _segment_casts(rescue_dates)))


def clean_segments(raw: DataFrame, rescue_dates: bool = False) -> DataFrame:
    """Strict registry (checked): fails naming the columns holding uncastable values."""
    return check_casts(typed_segments(raw, rescue_dates), "pipelines")


# ---------------------------------------------------------------- failures


def wells_before_date_rules(raw: DataFrame, order_by: str = "load_seq",
                            row_ids: bool = True, within: list[str] | None = None) -> DataFrame:
    """Failure rows after dedup, blank-licence and blank-depth deletion, as text
    (with load-order ``Row_ID`` unless ``row_ids`` is false)."""
    df = with_row_id(raw, order_by, "Row_ID") if row_ids else raw
    df = keep_first(df, [*(within or []), "Licence_Number"], order_by)
    df = df.filter(~is_blank(col("Licence_Number")))
    for c in WELL_DEPTHS:
        df = df.filter(~is_blank(col(c)))
    return df


def well_date_failure(c: Column) -> Column:
    """True when a strict well date is NULL, '' or not ``d-MMM-yy``."""
    return is_blank(c) | ~c.rlike(MONTH_NAME_DATE)


def prepare_wells(raw: DataFrame, order_by: str = "load_seq", row_ids: bool = True,
                  within: list[str] | None = None) -> DataFrame:
    """Failure rows that reach the strict casts, as text, with ``Row_ID``."""
    df = wells_before_date_rules(raw, order_by, row_ids, within)
    for c in WELL_DATES:
        df = df.filter(~F.coalesce(well_date_failure(col(c)), F.lit(True)))
    df = drop_columns(df, WELL_DROPPED)
    return rename_columns(df, WELL_RENAMES)


def _well_casts() -> dict[str, Column]:
    casts = {c: to_decimal(col(c), p, s) for c, (p, s) in WELL_DECIMALS.items()}
    casts.update({c: parse_month_name_date(col(c), STRICT_PIVOT) for c in WELL_DATES})
    return casts


def typed_wells(raw: DataFrame) -> DataFrame:
    """Strict failure rows with casts applied and ``_bad_`` flags, unchecked."""
    df = _with_casts(prepare_wells(raw), _well_casts())
    head = [c for c in df.columns
            if c not in LOADER_COLUMNS + WELL_DEPTHS + ["Row_ID"] and not c.startswith("_bad_")]
    return df.select(*[col(c) for c in head], "Row_ID", *WELL_DEPTHS,
                     *[c for c in df.columns if c.startswith("_bad_")])


def clean_wells(raw: DataFrame) -> DataFrame:
    """Strict failures (checked): fails naming the columns holding uncastable values."""
    return check_casts(typed_wells(raw), "wells")


# ---------------------------------------------------------------- audits


def _flag_firsts(raw: DataFrame, cols: list[str], key: str, order_by: str) -> DataFrame:
    """Raw rows with ``_first`` true for the first row of each key in load order.

    One dedup pass gives the first rows' positions; a join on the (unique)
    position flags them, so later rows of a key, however many, stay spread.
    """
    rows = raw.select(order_by, *cols)
    firsts = keep_first(rows.select(order_by, key), [key], order_by).select(
        order_by, F.lit(True).alias("_first"))
    return rows.join(firsts, order_by, "left")


def rejected_segments(raw: DataFrame, order_by: str = "load_seq") -> DataFrame:
    """Every raw registry row the strict job does not keep, with the first reason."""
    rows = _flag_firsts(raw, ["Pipeline_Licence_Segment_Id", "Licence_Number",
                              "Permit_Approval_Date"], "Pipeline_Licence_Segment_Id", order_by)
    permit = segment_permit_rule(col("Permit_Approval_Date"))
    reason = (F.when(F.col("_first").isNull(), F.lit("duplicate"))
               .when(is_blank(col("Licence_Number")), F.lit("licence"))
               .otherwise(F.concat(F.lit("permit_"), permit)))
    return (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                .select(order_by, "Pipeline_Licence_Segment_Id", "reason"))


def rejected_wells(raw: DataFrame, order_by: str = "load_seq") -> DataFrame:
    """Every raw failure row the strict job does not keep, with the first reason."""
    rows = _flag_firsts(raw, ["Licence_Number"] + WELL_DEPTHS + WELL_DATES, "Licence_Number",
                        order_by)
    reason = F.when(F.col("_first").isNull(), F.lit("duplicate"))
    reason = reason.when(is_blank(col("Licence_Number")), F.lit("licence"))
    reason = reason.when(is_blank(col("Failure_Top_Depth_mKB")), F.lit("top_depth"))
    reason = reason.when(is_blank(col("Failure_Bottom_Depth_mKB")), F.lit("bottom_depth"))
    for c in WELL_DATES:
        reason = reason.when(well_date_failure(col(c)), F.lit(c.lower()))
    return (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                .select(order_by, "Licence_Number", "reason"))


def audit_permit_dates(raw: DataFrame) -> DataFrame:
    """Rows the strict permit-date rules delete, with the rule that deletes each."""
    df = segments_before_permit_rules(
        raw.select("load_seq", "Pipeline_Licence_Segment_Id", "Licence_Number",
                   "Permit_Approval_Date"), row_ids=False)
    return (df.withColumn("rule", segment_permit_rule(col("Permit_Approval_Date")))
              .filter(F.col("rule").isNotNull())
              .select("Pipeline_Licence_Segment_Id", "load_seq", "Permit_Approval_Date", "rule"))


def audit_well_dates(raw: DataFrame) -> DataFrame:
    """Rows the strict well-date rules delete, naming the first failing date column."""
    df = wells_before_date_rules(
        raw.select("load_seq", "Licence_Number", *WELL_DEPTHS, *WELL_DATES), row_ids=False)
    first_bad = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for c in reversed(WELL_DATES):
        bad = F.coalesce(well_date_failure(col(c)), F.lit(True))
        first_bad = F.when(bad, F.lit(c)).otherwise(first_bad)
        value = F.when(bad, col(c)).otherwise(value)
    return (df.select("Licence_Number", "load_seq", first_bad.alias("column"),
                      value.alias("value"))
              .filter(F.col("column").isNotNull()))


def invalid_wall_thickness(raw: DataFrame) -> DataFrame:
    """Distinct non-numeric wall thickness values the strict decimal cast would reject."""
    df = segments_before_permit_rules(
        raw.select("load_seq", "Pipeline_Licence_Segment_Id", "Licence_Number",
                   "Pipe_Wall_Thickness"), row_ids=False)
    df = df.select(replace_blank(col("Pipe_Wall_Thickness"), "0").alias("Pipe_Wall_Thickness_mm"))
    return invalid_values(df, "Pipe_Wall_Thickness_mm", SIGNED_NUMBER)


def cast_errors(prepared: DataFrame, casts: dict[str, Column], table: str) -> DataFrame:
    """Per (column, value): occurrences of non-null texts whose cast fails."""
    entries = [F.struct(F.lit(c).alias("column"), col(c).alias("value"),
                        (col(c).isNotNull() & e.isNull()).alias("bad"))
               for c, e in casts.items()]
    long = prepared.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return (long.filter("bad").groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table"), "column", "value", "rows"))


def strict_cast_errors_of(segments_raw: DataFrame, wells_raw: DataFrame) -> DataFrame:
    """Values that would make either strict job fail, by table and column."""
    seg = cast_errors(prepare_segments(segments_raw), _segment_casts(False), "pipelines")
    wel = cast_errors(prepare_wells(wells_raw), _well_casts(), "wells")
    return seg.unionByName(wel)


def _cast_failures(prepared: DataFrame, casts: dict[str, Column], within: list[str]) -> DataFrame:
    lost = [(col(c).isNotNull() & e.isNull()).cast("int") for c, e in casts.items()]
    return prepared.select(*within, sum(lost).alias("failed_casts"))


def segment_cast_failures(raw: DataFrame, within: list[str]) -> DataFrame:
    """Registry rows that reach the casts for each value of the columns ``within``, each
    with the number of its values that do not cast."""
    return _cast_failures(prepare_segments(raw, row_ids=False, within=within),
                          _segment_casts(False), within)


def well_cast_failures(raw: DataFrame, within: list[str]) -> DataFrame:
    """As :func:`segment_cast_failures`, for the failure list."""
    return _cast_failures(prepare_wells(raw, row_ids=False, within=within), _well_casts(), within)


def strict_duplicate_count(raw: DataFrame, key: str) -> DataFrame:
    """Number of keys (NULL one key) seen more than once."""
    return duplicate_keys(raw.select(key), [key]).agg(F.count(F.lit(1)).alias("duplicate_keys"))


# ---------------------------------------------------------------- jobs


def stage(spark: SparkSession, typed: DataFrame, out: str) -> DataFrame:
    """Write typed rows with their ``_bad_`` flags to ``<out>_staging`` once and read them back.

    The cast check and the published table then both come from these files,
    so the pipeline runs once and what is published is exactly what was checked.
    """
    write_table(typed, out + "_staging")
    return spark.read.parquet(out + "_staging")


def publish(spark: SparkSession, checked: DataFrame, out: str) -> DataFrame:
    """Replace the table at ``out`` with checked, staged rows and return it."""
    write_table(checked, out)
    return spark.read.parquet(out)


def _write_checked(spark: SparkSession, typed: DataFrame, table: str, out: str) -> DataFrame:
    checked = check_casts(stage(spark, typed, out), table)
    return publish(spark, checked, out)


def clean_segments_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict registry: checked, written (replacing earlier output) and returned.

    Beside the table it writes the duplicate segment ids found before dedup and
    the distinct wall thickness texts the decimal cast would reject.
    """
    raw = read_table(spark, data_dir, "segments_raw")
    out = job_output_dir(spark, "clean_segments_strict", data_dir)
    key = "Pipeline_Licence_Segment_Id"
    write_table(duplicate_keys(raw.select(key, "load_seq"), [key], "load_seq"), out + "_duplicates")
    write_table(invalid_wall_thickness(raw), out + "_invalid_wall_thickness")
    return _write_checked(spark, typed_segments(raw), "pipelines", out)


def clean_segments_strict_rescued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict registry keeping serial, ISO and time-suffixed permit dates.

    Values that do not cast are null in the rows kept that way and fail the job elsewhere.
    """
    raw = read_table(spark, data_dir, "segments_raw")
    out = job_output_dir(spark, "clean_segments_strict_rescued", data_dir)
    return _write_checked(spark, typed_segments(raw, rescue_dates=True), "pipelines", out)


def clean_wells_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict failure list: checked, written (replacing earlier output) and returned.

    Beside the table it writes the duplicate licences found before dedup and
    the description (position, name, type, nullability) of the written table.
    """
    raw = read_table(spark, data_dir, "well_failures_raw")
    out = job_output_dir(spark, "clean_wells_strict", data_dir)
    write_table(duplicate_keys(raw.select("Licence_Number", "load_seq"), ["Licence_Number"],
                               "load_seq"), out + "_duplicates")
    written = _write_checked(spark, typed_wells(raw), "wells", out)
    write_table(describe_schema(spark, written), out + "_schema")
    return written


def strict_rejected_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of raw registry rows the strict job drops, written beside the clean table."""
    out = job_output_dir(spark, "clean_segments_strict", data_dir) + "_rejected"
    write_table(rejected_segments(read_table(spark, data_dir, "segments_raw")), out)
    return spark.read.parquet(out)


def strict_rejected_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of raw failure rows the strict job drops, written beside the clean table."""
    out = job_output_dir(spark, "clean_wells_strict", data_dir) + "_rejected"
    write_table(rejected_wells(read_table(spark, data_dir, "well_failures_raw")), out)
    return spark.read.parquet(out)


def audit_permit_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows the strict permit-date rules delete, with the deleting rule."""
    return audit_permit_dates(read_table(spark, data_dir, "segments_raw"))


def audit_well_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rows the strict date rules delete, with the first failing date column."""
    return audit_well_dates(read_table(spark, data_dir, "well_failures_raw"))


def invalid_wall_thickness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct wall thickness texts the strict decimal cast would reject."""
    return invalid_wall_thickness(read_table(spark, data_dir, "segments_raw"))


def strict_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that would make the strict casts fail, among rows that reach the cast."""
    return strict_cast_errors_of(read_table(spark, data_dir, "segments_raw"),
                                 read_table(spark, data_dir, "well_failures_raw"))
