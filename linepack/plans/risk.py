"""Risk analyses: link cleaned well failures to cleaned pipeline segments by
distance and summarise exposure by place, material, operator and time.

Nearby well failures are a proxy for the hazards a segment is exposed to, not
pipeline failures. All inputs are the lenient clean tables; material and
operator code come from the first raw row of each segment id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepack.functions.geo import grid_cell, usable_point
from linepack.operators.nearby import around_points
from linepack.operators.spatial import pairs_within
from linepack.plans import lenient
from linepack.sources.tables import read_table

RADIUS_KM = 10.0
MAX_ABS_LAT = 60.0
HOTSPOT_CELL_DEG = 0.5

# Numeric segment attributes tested against nearby failure counts.
RISK_FACTORS = [
    "segment_length_km", "pipe_outside_diameter_mm", "pipe_wall_thickness_mm",
    "pipe_max_operating_pressure_kpa", "pipe_stress_level_yield_strength",
    "h2s_content_mol_percentage",
]


def _count_if(pred: Column) -> Column:
    return F.sum(F.when(pred, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def segment_well_pairs_of(segments: DataFrame, wells: DataFrame,
                          radius_km: float = RADIUS_KM,
                          max_abs_lat: float = MAX_ABS_LAT) -> DataFrame:
    """Every (segment, well) pair within ``radius_km``, with the distance."""
    s = segments.select("pipeline_id", "lat", "lon")
    w = wells.select("licence_number", F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"))
    return (pairs_within(s, w, radius_km, max_abs_lat=max_abs_lat)
            .select("pipeline_id", "licence_number", "distance_km"))


def link_failures_of(segments: DataFrame, wells: DataFrame, radius_km: float = RADIUS_KM,
                     max_abs_lat: float = MAX_ABS_LAT, keep: list[str] | None = None) -> DataFrame:
    """Per segment: wells within ``radius_km`` (0 if none) and the nearest distance.

    Both are null when the segment has no usable coordinates. ``keep`` names
    further segment columns carried to the output.
    """
    around = around_points(segments, wells, radius_km, max_abs_lat=max_abs_lat)
    usable = usable_point(F.col("lat"), F.col("lon"), max_abs_lat)
    return segments.join(around, ["lat", "lon"], "left").select(
        "pipeline_id", "lat", "lon",
        F.when(usable, F.coalesce(F.col("hits"), F.lit(0))).cast("bigint").alias("nearby_failures"),
        "nearest_km", *(keep or []))


def nearest_segments_of(wells: DataFrame, segments: DataFrame, well_key: str = "load_seq",
                        radius_km: float = RADIUS_KM,
                        max_abs_lat: float = MAX_ABS_LAT) -> DataFrame:
    """Per well row: segments within ``radius_km`` and the nearest one (ties: smallest id)."""
    around = around_points(wells, segments, radius_km, "pipeline_id", max_abs_lat=max_abs_lat)
    usable = usable_point(F.col("lat"), F.col("lon"), max_abs_lat)
    return wells.select(well_key, "lat", "lon").join(around, ["lat", "lon"], "left").select(
        well_key, F.when(usable, F.coalesce(F.col("hits"), F.lit(0))).cast("bigint").alias("nearby_segments"),
        F.col("nearest_key").alias("nearest_pipeline_id"), "nearest_km")


def hotspots_of(segments: DataFrame, wells: DataFrame,
                cell_deg: float = HOTSPOT_CELL_DEG) -> DataFrame:
    """Per grid cell: wells, segments, segment km and failures per 100 km of pipe."""
    def cells(df):
        return (df.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                  .withColumn("cell_lat", grid_cell(F.col("lat"), cell_deg))
                  .withColumn("cell_lon", grid_cell(F.col("lon"), cell_deg)))
    w = cells(wells).groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("failures"))
    s = cells(segments).groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("segment_length_km").alias("total_km"))
    both = w.join(s, ["cell_lat", "cell_lon"], "full_outer")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    total_km = F.coalesce(F.col("total_km"), F.lit(0.0))
    return both.select(
        "cell_lat", "cell_lon", failures.alias("failures"),
        F.coalesce(F.col("segments"), F.lit(0)).cast("bigint").alias("segments"),
        total_km.alias("total_km"),
        F.when(total_km != 0, failures * F.lit(100.0) / total_km).alias("failures_per_100km"))


def top_cells(hotspots: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cells with the most failures per 100 km (distributed top-k)."""
    order = [F.col("failures_per_100km").desc(), F.col("failures").desc(),
             F.col("cell_lat").asc(), F.col("cell_lon").asc()]
    top = hotspots.filter(F.col("failures_per_100km").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "cell_lat", "cell_lon", "failures", "total_km", "failures_per_100km")


def with_environment(linked: DataFrame) -> DataFrame:
    """Sour service when H2S content is above zero, sweet otherwise (null included)."""
    return linked.withColumn(
        "environment",
        F.when(F.col("h2s_content_mol_percentage") > 0, F.lit("sour")).otherwise(F.lit("sweet")))


def risk_by_group(linked: DataFrame, dims: list[str]) -> DataFrame:
    """Segments, km, share with a nearby failure and mean nearby failures per group."""
    known = F.col("nearby_failures").isNotNull()
    exposed = _count_if(F.col("nearby_failures") > 0)
    return linked.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("segments"),
        F.coalesce(F.sum("segment_length_km"), F.lit(0.0)).alias("total_km"),
        F.when(_count_if(known) > 0, exposed / _count_if(known)).alias("share_with_failure"),
        F.avg("nearby_failures").alias("mean_nearby_failures"))


def risk_cube_of(linked: DataFrame) -> DataFrame:
    """Segment counts, km and exposure rolled up over material, environment, diameter."""
    df = linked.withColumn("diameter_mm", F.col("pipe_outside_diameter_mm"))
    cube = df.rollup("material", "environment", "diameter_mm").agg(
        (F.lit(3) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.count(F.lit(1)).alias("segments"),
        F.coalesce(F.sum("segment_length_km"), F.lit(0.0)).alias("total_km"),
        _count_if(F.col("nearby_failures") > 0).alias("exposed"))
    return cube.select("level", "material", "environment", "diameter_mm", "segments",
                       "total_km", "exposed")


def priority_of(linked: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` segments to inspect first (distributed top-k)."""
    order = [F.col("nearby_failures").desc_nulls_last(),
             F.col("h2s_content_mol_percentage").desc_nulls_last(),
             F.col("pipe_stress_level_yield_strength").desc_nulls_last(),
             F.col("pipeline_id").asc()]
    top = linked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "pipeline_id", "nearby_failures", "nearest_km",
                      "h2s_content_mol_percentage", "pipe_stress_level_yield_strength")


def factor_correlation(linked: DataFrame, factors: list[str] = RISK_FACTORS) -> DataFrame:
    """Pearson correlation of nearby failure counts with each numeric attribute."""
    y = F.col("nearby_failures").cast("double")
    rows = []
    for f in factors:
        x = F.col(f).cast("double")
        # Each variance covers the rows that have both values.
        own_x, own_y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        spread = F.sqrt(F.var_pop(own_x) * F.var_pop(own_y))
        rows.append(F.struct(F.lit(f).alias("factor"), F.count(x + y).alias("n"),
                             F.try_divide(F.covar_pop(x, y), spread).alias("r")))
    agg = linked.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))
    ok = (F.col("n") >= 2) & ~F.isnan(F.col("r"))
    return agg.select("factor", "n", F.when(ok, F.col("r")).alias("correlation"))


def trend(wells: DataFrame, period: str = "year") -> DataFrame:
    """Cleaned failures per detection year or decade, with the change from the
    previous period that has failures. The window runs over the per-period
    result, which has one row per period."""
    year = F.year("detection_date")
    key = year if period == "year" else year - F.pmod(year, F.lit(10))
    per = (wells.filter(F.col("detection_date").isNotNull())
                .groupBy(key.cast("int").alias(period))
                .agg(F.count(F.lit(1)).alias("failures")))
    prev = F.lag("failures").over(Window.orderBy(period))
    return per.select(period, "failures", (F.col("failures") - prev).alias("change"))


def permit_trend_of(segments: DataFrame) -> DataFrame:
    """Segments and km permitted per year with the running km total."""
    per = (segments.filter(F.col("permit_approval_date").isNotNull())
                   .groupBy(F.year("permit_approval_date").cast("int").alias("year"))
                   .agg(F.count(F.lit(1)).alias("segments"),
                        F.coalesce(F.sum("segment_length_km"), F.lit(0.0)).alias("km")))
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("year", "segments", "km", F.sum("km").over(running).alias("cumulative_km"))


def report_lag_of(wells: DataFrame) -> DataFrame:
    """Days from detection to report per detection year."""
    df = (wells.filter(F.col("detection_date").isNotNull() & F.col("report_date").isNotNull())
               .withColumn("lag", F.datediff("report_date", "detection_date")))
    return df.groupBy(F.year("detection_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.avg("lag").alias("mean_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        _count_if(F.col("lag") < 0).alias("negative_lags"))


def well_age_of(wells: DataFrame) -> DataFrame:
    """Well age (years) at failure detection per drilling decade."""
    df = (wells.filter(F.col("final_drill_date").isNotNull() & F.col("detection_date").isNotNull())
               .withColumn("age", F.datediff("detection_date", "final_drill_date") / F.lit(365.25)))
    y = F.year("final_drill_date")
    return df.groupBy((y - F.pmod(y, F.lit(10))).cast("int").alias("drill_decade")).agg(
        F.count(F.lit(1)).alias("failures"), F.avg("age").alias("mean_age_years"),
        F.min("age").alias("min_age_years"), F.max("age").alias("max_age_years"))


def exposure_by_material_decade_of(segments: DataFrame, wells: DataFrame,
                                   radius_km: float = RADIUS_KM,
                                   max_abs_lat: float = MAX_ABS_LAT) -> DataFrame:
    """Per pipe material and failure detection decade: segment-failure links within
    ``radius_km`` and how many of the material's located segments they touch.

    ``segments`` carries ``Pipe_Material``; wells without a detection date are left out.
    """
    s = segments.select("pipeline_id", "lat", "lon", F.col("Pipe_Material").alias("material"))
    year = F.year("detection_date")
    w = (wells.filter(F.col("detection_date").isNotNull())
              .select("lat", "lon", (year - F.pmod(year, F.lit(10))).cast("int").alias("decade")))
    links = (s.join(around_points(s, w, radius_km, max_abs_lat=max_abs_lat, near_by=["decade"]), ["lat", "lon"])
             .groupBy("material", "decade")
             .agg(F.sum("hits").alias("failure_links"), F.count(F.lit(1)).alias("exposed_segments")))
    located = (s.filter(usable_point(F.col("lat"), F.col("lon"), max_abs_lat))
                .groupBy("material").agg(F.count(F.lit(1)).alias("segments")))
    return (links.join(located, links["material"].eqNullSafe(located["material"]))
                 .select(links["material"], "decade", "segments", "exposed_segments", "failure_links",
                         (F.col("exposed_segments") / F.col("segments")).alias("exposed_share")))


def operator_scorecard_of(linked: DataFrame, licensees: DataFrame) -> DataFrame:
    """Per registry operator code: segments, km, segment-failure links within 10 km
    per 100 km of pipe, and the licensee's registered name and status.

    The licensee list is a bounded reference table, so it is broadcast; status
    text is trimmed and capitalised so its case and spacing variants agree.
    """
    per = linked.groupBy("BA_Code").agg(
        F.count(F.lit(1)).alias("segments"),
        F.coalesce(F.sum("segment_length_km"), F.lit(0.0)).alias("total_km"),
        F.coalesce(F.sum("nearby_failures"), F.lit(0)).cast("bigint").alias("failure_links"))
    names = F.broadcast(licensees.select(
        "BA_Code", "Licensee_Name", F.initcap(F.trim("Licensee_Status")).alias("licensee_status")))
    km = F.col("total_km")
    return (per.join(names, "BA_Code", "left")
               .select("BA_Code", "Licensee_Name", "licensee_status", "segments", "total_km",
                       "failure_links",
                       F.when(km != 0, F.col("failure_links") * F.lit(100.0) / km)
                       .alias("links_per_100km")))


# ---------------------------------------------------------------- jobs


def _clean(spark: SparkSession, data_dir: str, extra: list[str] | None = None):
    segments = lenient.clean_segments(read_table(spark, data_dir, "segments_raw"), extra=extra)
    wells = lenient.clean_wells(read_table(spark, data_dir, "well_failures_raw"))
    return segments, wells


def linked_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean segment with its link counts, values, material, operator and environment."""
    segments, wells = _clean(spark, data_dir, extra=["Pipe_Material", "BA_Code"])
    keep = RISK_FACTORS + ["Pipe_Material", "BA_Code"]
    linked = link_failures_of(segments, wells, keep=keep)
    return with_environment(linked.withColumnRenamed("Pipe_Material", "material"))


def link_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean segment: failures within 10 km and distance to the nearest one."""
    segments, wells = _clean(spark, data_dir)
    return link_failures_of(segments, wells)


def segment_well_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean segment and clean well failure within 10 km of each other."""
    segments, wells = _clean(spark, data_dir)
    return segment_well_pairs_of(segments, wells)


def nearest_segment_per_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw failure row: clean segments within 10 km and the nearest one."""
    segments = lenient.clean_segments(read_table(spark, data_dir, "segments_raw"))
    rows = lenient.parsed_well_rows(read_table(spark, data_dir, "well_failures_raw"))
    return nearest_segments_of(rows, segments)


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures, segments and km per half-degree cell."""
    segments, wells = _clean(spark, data_dir)
    return hotspots_of(segments, wells)


def top_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 cells with the most failures per 100 km of pipe."""
    return top_cells(failure_hotspots(spark, data_dir))


def risk_by_material_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure per pipe material and sour or sweet service."""
    return risk_by_group(linked_segments(spark, data_dir), ["material", "environment"])


def risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure rolled up over material, environment and diameter."""
    return risk_cube_of(linked_segments(spark, data_dir))


def inspection_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 segments to inspect first."""
    return priority_of(linked_segments(spark, data_dir))


def risk_factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of nearby failure counts with each numeric segment attribute."""
    return factor_correlation(linked_segments(spark, data_dir))


def risk_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments, km and exposed segments per registry operator code, with its name.

    The licensee list is a reference table of bounded size, so it is broadcast.
    """
    linked = linked_segments(spark, data_dir)
    per = linked.groupBy("BA_Code").agg(
        F.count(F.lit(1)).alias("segments"),
        F.coalesce(F.sum("segment_length_km"), F.lit(0.0)).alias("total_km"),
        _count_if(F.col("nearby_failures") > 0).alias("exposed_segments"))
    names = read_table(spark, data_dir, "licensees").select("BA_Code", "Licensee_Name")
    return (per.join(F.broadcast(names), "BA_Code", "left")
               .select("BA_Code", "Licensee_Name", "segments", "total_km", "exposed_segments"))


def exposure_by_material_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure links within 10 km per pipe material and detection decade."""
    segments, wells = _clean(spark, data_dir, extra=["Pipe_Material"])
    return exposure_by_material_decade_of(segments, wells)


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure links per 100 km of pipe for every registry operator code."""
    return operator_scorecard_of(linked_segments(spark, data_dir),
                                 read_table(spark, data_dir, "licensees"))


def failure_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned failures per detection year with the change from the previous year present."""
    _, wells = _clean(spark, data_dir)
    return trend(wells, "year")


def failure_trend_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned failures per detection decade with the change from the previous decade present."""
    _, wells = _clean(spark, data_dir)
    return trend(wells, "decade")


def permit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments and km permitted per year with the running km total."""
    segments = lenient.clean_segments(read_table(spark, data_dir, "segments_raw"))
    return permit_trend_of(segments)


def report_lag_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from detection to report per detection year."""
    _, wells = _clean(spark, data_dir)
    return report_lag_of(wells)


def well_age_at_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well age at failure detection per drilling decade."""
    _, wells = _clean(spark, data_dir)
    return well_age_of(wells)
