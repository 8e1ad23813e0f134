"""Lenient cleaning profile.

Keeps every first row per key and turns bad values into nulls, never dropping a
row for a bad value:

1. texts equal to an NA token become null;
2. column names are normalised and the analysis columns kept and renamed;
3. numbers become doubles and dates are parsed; unreadable values are null;
4. the first row per key in load order survives.

Parsing comes before the dedup window on purpose: filters on parsed values
cannot move below a window, so each value is parsed once per row instead of
once per later reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.functions.dates import LENIENT_PIVOT, parse_month_name_date, parse_slash_date
from linepack.functions.numbers import parse_double
from linepack.functions.text import col, first_token, null_na_tokens
from linepack.operators.columns import normalize_columns, rename_columns, select_columns
from linepack.operators.dedup import keep_first
from linepack.session import job_output_dir
from linepack.sources.sinks import write_table
from linepack.sources.tables import read_table

# Registry columns kept by the lenient profile (normalised raw name -> clean name).
SEGMENT_COLUMNS = {
    "pipeline_licence_segment_id": "pipeline_id",
    "segment_length": "segment_length_km",
    "pipe_outside_diameter": "pipe_outside_diameter_mm",
    "pipe_wall_thickness": "pipe_wall_thickness_mm",
    "pipe_max_operating_pressure": "pipe_max_operating_pressure_kpa",
    "pipe_stress_level": "pipe_stress_level_yield_strength",
    "h2s_content": "h2s_content_mol_percentage",
    "approx_lat": "lat",
    "approx_lon": "lon",
    "permit_approval_date": "permit_approval_date",
}
SEGMENT_NUMERIC = [
    "segment_length_km", "pipe_outside_diameter_mm", "pipe_wall_thickness_mm",
    "pipe_max_operating_pressure_kpa", "pipe_stress_level_yield_strength",
    "h2s_content_mol_percentage", "lat", "lon",
]

# Failure-list columns kept by the lenient profile (normalised raw name -> clean name).
WELL_COLUMNS = {
    "licence_number": "licence_number",
    "licensee_name": "company_name",
    "failure_top_depth_mkb": "failure_top_depth_mkb",
    "failure_bottom_depth_mkb": "failure_bottom_depth_mkb",
    "approx_lat": "lat",
    "approx_lon": "lon",
    "detection_date": "detection_date",
    "report_date": "report_date",
    "final_drill_date": "final_drill_date",
}
# Failure-list CSV headers after normalisation, mapped to the table's normalised names.
WELL_CSV_HEADERS = {
    "01.licence_number": "licence_number",
    "03.licensee_name": "licensee_name",
    "10.failure_top_depth_(mkb)": "failure_top_depth_mkb",
    "11.failure_depth_bottom_(mkb)": "failure_bottom_depth_mkb",
    "06.detection_date": "detection_date",
    "07.report_date": "report_date",
    "16.final_drill_date": "final_drill_date",
}
WELL_NUMERIC = ["failure_top_depth_mkb", "failure_bottom_depth_mkb", "lat", "lon"]
WELL_DATES = ["detection_date", "report_date", "final_drill_date"]

SEGMENT_OUTPUT = ["pipeline_id"] + SEGMENT_NUMERIC + ["permit_approval_date"]
WELL_OUTPUT = ["licence_number", "company_name"] + WELL_NUMERIC + WELL_DATES


def _prepare(raw: DataFrame, columns: dict[str, str], order_by: str,
             extra: list[str]) -> DataFrame:
    df = normalize_columns(raw)
    df = rename_columns(df, {c: WELL_CSV_HEADERS[c] for c in df.columns if c in WELL_CSV_HEADERS})
    extra_norm = [c.strip(" ").lower().replace(" ", "_") for c in extra]
    df = select_columns(df, [order_by] + list(columns) + extra_norm)
    df = df.select(col(order_by),
                   *[null_na_tokens(col(c)).alias(c) for c in columns],
                   *[col(c).alias(raw_name) for c, raw_name in zip(extra_norm, extra)])
    return rename_columns(df, {k: v for k, v in columns.items() if k != v})


def parse_segment_values(df: DataFrame) -> DataFrame:
    """Type the lenient registry columns in place (text already NA-nulled)."""
    return df.withColumns({
        **{c: parse_double(col(c)) for c in SEGMENT_NUMERIC},
        "permit_approval_date": parse_slash_date(first_token(col("permit_approval_date"))),
    })


def parse_well_values(df: DataFrame, pivot: int = LENIENT_PIVOT) -> DataFrame:
    """Type the lenient failure columns in place (text already NA-nulled)."""
    return df.withColumns({
        **{c: parse_double(col(c)) for c in WELL_NUMERIC},
        **{c: parse_month_name_date(col(c), pivot) for c in WELL_DATES},
    })


def clean_segments(raw: DataFrame, order_by: str = "load_seq",
                   extra: list[str] | None = None) -> DataFrame:
    """Lenient registry: first row per segment id in load order, ten typed columns.

    ``extra`` raw columns of the surviving row are carried along untouched
    after the ten (used by the risk jobs for operator code and material).
    """
    extra = extra or []
    df = parse_segment_values(_prepare(raw, SEGMENT_COLUMNS, order_by, extra))
    return keep_first(df, ["pipeline_id"], order_by).select(*SEGMENT_OUTPUT, *[col(c) for c in extra])


def clean_wells(raw: DataFrame, order_by: str = "load_seq",
                extra: list[str] | None = None) -> DataFrame:
    """Lenient failures: first row per exact licence text in load order, nine typed columns."""
    extra = extra or []
    df = parse_well_values(_prepare(raw, WELL_COLUMNS, order_by, extra))
    return keep_first(df, ["licence_number"], order_by).select(*WELL_OUTPUT, *[col(c) for c in extra])


def parsed_well_rows(raw: DataFrame, order_by: str = "load_seq") -> DataFrame:
    """Every raw failure row (no dedup) with the lenient NA-token and parsing rules."""
    df = _prepare(raw, WELL_COLUMNS, order_by, [])
    return parse_well_values(df)


def parsed_segment_rows(raw: DataFrame, order_by: str = "load_seq", extra: list[str] | None = None) -> DataFrame:
    """Every raw registry row (no dedup) with the lenient NA-token and parsing rules."""
    return parse_segment_values(_prepare(raw, SEGMENT_COLUMNS, order_by, extra or []))


def _cast_failures(parsed: DataFrame, columns: dict[str, str], key: str, within: list[str],
                   order_by: str) -> DataFrame:
    lost = [(col(f"_text_{c}").isNotNull() & col(c).isNull()).cast("int") for c in columns.values()]
    counted = parsed.select(*within, key, order_by, sum(lost).alias("failed_casts"))
    return keep_first(counted, within + [key], order_by)


def _with_text(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    return df.withColumns({f"_text_{c}": col(c) for c in columns.values()})


def segment_cast_failures(raw: DataFrame, within: list[str], order_by: str = "load_seq") -> DataFrame:
    """The rows :func:`clean_segments` keeps for each value of the columns ``within``, each
    with the number of its values that cleaning turns into nulls."""
    text = _with_text(_prepare(raw, SEGMENT_COLUMNS, order_by, within), SEGMENT_COLUMNS)
    return _cast_failures(parse_segment_values(text), SEGMENT_COLUMNS, "pipeline_id", within, order_by)


def well_cast_failures(raw: DataFrame, within: list[str], order_by: str = "load_seq") -> DataFrame:
    """As :func:`segment_cast_failures`, for the rows that :func:`clean_wells` keeps."""
    text = _with_text(_prepare(raw, WELL_COLUMNS, order_by, within), WELL_COLUMNS)
    return _cast_failures(parse_well_values(text), WELL_COLUMNS, "licence_number", within, order_by)


def failures_by_company(wells: DataFrame) -> DataFrame:
    """Per exact, non-null company name: row count and mean of non-null top depths."""
    return (wells.filter(F.col("company_name").isNotNull())
                 .groupBy("company_name")
                 .agg(F.count(F.lit(1)).alias("failure_count"),
                      F.avg("failure_top_depth_mkb").alias("avg_top_depth")))


# ---------------------------------------------------------------- jobs


def clean_segments_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lenient clean registry (replacing earlier output) and return it."""
    out = job_output_dir(spark, "clean_segments_lenient", data_dir)
    write_table(clean_segments(read_table(spark, data_dir, "segments_raw")), out)
    return spark.read.parquet(out)


def clean_wells_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lenient clean failure list (replacing earlier output) and return it."""
    out = job_output_dir(spark, "clean_wells_lenient", data_dir)
    write_table(clean_wells(read_table(spark, data_dir, "well_failures_raw")), out)
    return spark.read.parquet(out)


def failures_by_company_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure count and mean top depth per company over the lenient clean wells."""
    return failures_by_company(clean_wells(read_table(spark, data_dir, "well_failures_raw")))


def failures_by_company_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company summary over every raw failure row, repeat failures of a well included."""
    rows = parsed_well_rows(read_table(spark, data_dir, "well_failures_raw"))
    return failures_by_company(rows)
