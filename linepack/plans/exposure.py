"""Exposure of segments to well failures over time, across registry changes and
within one area, and the job that publishes the risk tables.

Distances, usable points and the 10 km radius are those of
:mod:`linepack.plans.risk`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepack.functions.geo import grid_cell, usable_point
from linepack.operators.dedup import global_rank
from linepack.operators.nearby import around_points
from linepack.plans import lenient, registry, risk
from linepack.session import job_output_dir, stored
from linepack.sources.sinks import write_table
from linepack.sources.tables import read_table


def exposure_history(segments: DataFrame, wells: DataFrame) -> DataFrame:
    """Per segment and detection decade: well failures within the radius.

    Wells without a detection date are left out.
    """
    year = F.year("detection_date")
    dated = wells.filter(F.col("detection_date").isNotNull()).select(
        "lat", "lon", (year - F.pmod(year, F.lit(10))).cast("int").alias("decade"))
    around = around_points(segments, dated, risk.RADIUS_KM, max_abs_lat=risk.MAX_ABS_LAT, near_by=["decade"])
    return segments.select("pipeline_id", "lat", "lon").join(around, ["lat", "lon"]).select(
        "pipeline_id", "decade", F.col("hits").alias("failures"))


def risk_changes(before: DataFrame, after: DataFrame, wells: DataFrame) -> DataFrame:
    """Segments whose count of nearby failures differs between two registries.

    ``before`` and ``after`` have ``pipeline_id`` (unique), ``lat`` and ``lon``.
    Only segments that were added, removed or moved are linked to the wells, so
    the work follows the size of the change, not of the registry.
    """
    old = before.select("pipeline_id", F.struct("lat", "lon").alias("_before"))
    new = after.select("pipeline_id", F.struct("lat", "lon").alias("_after"))
    moved = stored(old.join(new, "pipeline_id", "full_outer")
                      .filter(~F.col("_before").eqNullSafe(F.col("_after"))))
    points = moved.select(F.explode(F.array("_before", "_after")).alias("at")).select("at.lat", "at.lon")
    around = around_points(points, wells, risk.RADIUS_KM, max_abs_lat=risk.MAX_ABS_LAT)

    def hits(at: str, n: str) -> DataFrame:
        return around.select(F.col("lat").alias(f"{at}_lat"), F.col("lon").alias(f"{at}_lon"), F.col("hits").alias(n))

    def there(at: str):
        return (F.col(f"{at}.lat") == F.col(f"{at}_lat")) & (F.col(f"{at}.lon") == F.col(f"{at}_lon"))

    def count(at: str, n: str):
        usable = usable_point(F.col(f"{at}.lat"), F.col(f"{at}.lon"), risk.MAX_ABS_LAT)
        return F.when(usable, F.coalesce(n, F.lit(0))).cast("bigint")

    change = (F.when(F.col("_before").isNull(), "added")
               .when(F.col("_after").isNull(), "removed").otherwise("changed"))
    both = (moved.join(hits("_before", "_old"), there("_before"), "left")
            .join(hits("_after", "_new"), there("_after"), "left"))
    counted = both.select(
        "pipeline_id", change.alias("change"), count("_before", "_old").alias("failures_before"),
        count("_after", "_new").alias("failures_after"))
    same = F.col("failures_before").eqNullSafe(F.col("failures_after"))
    return counted.filter((F.col("change") != "changed") | ~same)


def adjusted_for_place(linked: DataFrame, cell_deg: float = risk.HOTSPOT_CELL_DEG) -> DataFrame:
    """Exposed segments per material and environment against the number to expect
    if every segment had the exposed share of its grid cell.

    Rows are first counted per cell, material and environment; the shares come
    from those counts, so a crowded cell is never gathered in one task.
    """
    located = linked.filter(F.col("nearby_failures").isNotNull())
    counts = located.groupBy(
        grid_cell(F.col("lat"), cell_deg).alias("cell_lat"),
        grid_cell(F.col("lon"), cell_deg).alias("cell_lon"), "material", "environment",
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("nearby_failures") > 0).alias("hit"))
    cell = Window.partitionBy("cell_lat", "cell_lon")
    share = F.sum("hit").over(cell) / F.sum("n").over(cell)
    return (counts.withColumn("expected", F.col("n") * share).groupBy("material", "environment")
                  .agg(F.sum("n").alias("segments"), F.sum("hit").alias("exposed"),
                       F.sum("expected").alias("expected_exposed"))
                  .withColumn("ratio", F.try_divide(F.col("exposed").cast("double"),
                                                    F.col("expected_exposed"))))


def inspection_ranking(linked: DataFrame) -> DataFrame:
    """Every segment's place among those of its operator, most exposed first.

    One global sort ranks all segments; subtracting the rank at which each
    operator starts gives the place, so an operator of any size is split.
    """
    order = [F.col("BA_Code").asc_nulls_first(), F.col("nearby_failures").desc_nulls_last(),
             F.col("h2s_content_mol_percentage").desc_nulls_last(),
             F.col("pipe_stress_level_yield_strength").desc_nulls_last(), F.col("pipeline_id").asc()]
    ranked = global_rank(linked, order, "_place")
    starts = ranked.groupBy(F.col("BA_Code").alias("_code")).agg(F.min("_place").alias("_start"))
    return (ranked.join(starts, F.col("BA_Code").eqNullSafe(F.col("_code")))
                  .select("pipeline_id", "BA_Code",
                          (F.col("_place") - F.col("_start") + 1).alias("inspection_rank"),
                          "material", "environment", "nearby_failures", "nearest_km"))


def run_risk_assessment(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean and link both tables, publish the dashboard tables and return the ranking.

    Each table is replaced as a whole, so running again repairs a stopped run.
    """
    write_table(lenient.clean_wells(read_table(spark, data_dir, "well_failures_raw")),
                f"{out_dir}/wells")
    write_table(risk.linked_segments(spark, data_dir), f"{out_dir}/linked_segments")
    wells = spark.read.parquet(f"{out_dir}/wells")
    linked = spark.read.parquet(f"{out_dir}/linked_segments")
    write_table(risk.hotspots_of(linked, wells), f"{out_dir}/failure_hotspots")
    write_table(risk.risk_by_group(linked, ["material", "environment"]),
                f"{out_dir}/risk_by_material_environment")
    write_table(risk.trend(wells, "year"), f"{out_dir}/failure_trend_by_year")
    write_table(inspection_ranking(linked), f"{out_dir}/inspection_ranking")
    return spark.read.parquet(f"{out_dir}/inspection_ranking")


# ---------------------------------------------------------------- jobs


def segment_exposure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well failures within 10 km of each clean segment, per detection decade."""
    return exposure_history(lenient.clean_segments(read_table(spark, data_dir, "segments_raw")),
                            lenient.clean_wells(read_table(spark, data_dir, "well_failures_raw")))


def registry_risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments whose exposure changes when the registry change feed is applied."""
    before = stored(lenient.clean_segments(read_table(spark, data_dir, "segments_raw")))
    after = registry.visible_registry(
        registry.upsert(before, read_table(spark, data_dir, "segment_updates")))
    wells = lenient.clean_wells(read_table(spark, data_dir, "well_failures_raw"))
    return risk_changes(before, after, wells)


def material_risk_adjusted_for_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure per material and environment beyond what the segments' location explains."""
    return adjusted_for_place(risk.linked_segments(spark, data_dir))


def risk_assessment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole risk job: clean, link, publish the dashboard tables, rank for inspection."""
    return run_risk_assessment(spark, data_dir, job_output_dir(spark, "risk_assessment_run", data_dir))
