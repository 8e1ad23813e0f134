"""Hot keys and dense cells: one key or one cell holding a third of all rows is
split into bounded pieces, and results stay exact."""

from pyspark.sql import functions as F

from linepack.operators import spatial
from linepack.operators.dedup import keep_first, rank_in_group


def test_dense_cell_is_salted_within_the_work_budget(spark):
    # Made-up points: a third of the base rows sit in one spot, the rest spread out.
    base = spark.range(0, 3000).select(
        F.col("id").cast("string").alias("sid"),
        F.when(F.col("id") < 1000, F.lit(53.0)).otherwise(50.0 + F.col("id") / 1000.0).alias("lat"),
        F.when(F.col("id") < 1000, F.lit(-114.0)).otherwise(-120.0 + F.col("id") / 500.0).alias("lon"))
    near = spark.range(0, 300).select(
        F.col("id").cast("string").alias("nid"), (F.lit(53.0) + F.col("id") / 100000.0).alias("n_lat"),
        F.lit(-114.0).alias("n_lon"))
    budget = 20_000
    b = spatial.with_cell(base, "lat", "lon", 10.0, 60.0)
    n = spatial.neighbour_cells(spatial.with_cell(near, "n_lat", "n_lon", 10.0, 60.0), 10.0, 60.0)
    sb, sn = spatial.salted(b, n, budget)
    per_b = sb.groupBy(*spatial.CELL, "_salt").count().withColumnRenamed("count", "nb")
    per_n = sn.groupBy(*spatial.CELL, "_salt").count().withColumnRenamed("count", "nn")
    work = per_b.join(per_n, spatial.CELL + ["_salt"]).select((F.col("nb") * F.col("nn")).alias("w"))
    hot_salts = sb.filter((F.col("lat") == 53.0)).select("_salt").distinct().count()
    assert hot_salts >= (1000 * 300) // budget
    assert work.agg(F.max("w")).first()[0] <= 2 * budget
    salted = spatial.pairs_within(base, near, 10.0, broadcast_rows=0, max_cell_work=budget)
    plain = spatial.pairs_within(base, near, 10.0)
    assert salted.count() == plain.count() >= 1000 * 300
    assert salted.exceptAll(plain).count() == 0


def test_hot_key_rank_is_exact_and_split(spark):
    import linepack.operators.dedup as dedup
    # Made-up rows: key 'hot' holds a third of them.
    df = spark.range(0, 30000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"))
    saved = dedup.SUB_WIDTH
    dedup.SUB_WIDTH = 1024
    try:
        ranked = rank_in_group(df, ["k"], "seq")
        hot = ranked.filter("k = 'hot'")
        assert hot.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first() == (1, 10000, 10000)
        assert hot.filter(F.col("rank") != F.col("seq") / 3 + 1).count() == 0
    finally:
        dedup.SUB_WIDTH = saved
    firsts = keep_first(df, ["k"], "seq")
    assert firsts.count() == 20001
    assert firsts.filter("k = 'hot'").first().seq == 0


def test_global_rank_with_one_huge_tie_group(spark):
    from linepack.operators.dedup import global_rank
    # Made-up scores: a third of the rows share one score.
    df = spark.range(0, 9000).select(
        F.format_string("S%05d", F.col("id")).alias("sid"),
        F.when(F.col("id") % 3 == 0, F.lit(0.5)).otherwise(F.col("id") / 9000.0).alias("score"))
    ranked = global_rank(df, [F.col("score").desc(), F.col("sid").asc()], "r")
    got = [(r.sid, r.r) for r in ranked.collect()]
    expected = sorted(((r.sid, r.score) for r in df.collect()), key=lambda t: (-t[1], t[0]))
    assert sorted(got, key=lambda t: t[1]) == [(sid, i + 1) for i, (sid, _) in enumerate(expected)]


def test_places_of_a_crowded_cell_travel_as_a_few_blocks(spark):
    from linepack.operators import nearby
    # Made-up places, all in one cell and the one beside it.
    places = spark.range(0, 6000).select(
        (F.lit(53.01) + F.col("id") / 1e6).alias("lat"), (F.lit(-114.0) + F.col("id") % 2 / 5).alias("lon"),
        F.lit(1.0).alias("weight"))
    blocks = nearby._blocks(spatial.with_cell(places, "lat", "lon", 10.0, 60.0), [], "b", 4).collect()
    assert len(blocks) <= 8
    assert sum(len(b.bweight) for b in blocks) == 6000
    assert all(len(set(b.blon)) == 1 for b in blocks)


def test_a_crowded_cell_is_compared_by_several_tasks(spark):
    from linepack.operators import nearby
    # Made-up blocks, all in one cell.
    blocks = spark.range(64).select(F.lit(1).alias("_cell_lat"), F.lit(2).alias("_cell_lon"),
                                    F.array(F.lit(53.0) + F.col("id") / 1e4).alias("alat"))
    tasks = {}
    for copied in (False, True):
        dealt = nearby._dealt(blocks, "alat", copied, 32).withColumn("task", F.spark_partition_id())
        tasks[copied] = {(r["_share"], r.task) for r in dealt.collect()}
        assert dealt.count() == 64 * (nearby.SPREAD if copied else 1)
    assert tasks[False] == tasks[True]
    assert len({task for _, task in tasks[False]}) > 1


def test_points_around_are_counted_for_each_value(spark):
    from linepack.operators.nearby import around_points
    # Made-up points: two decades and one row without any, all within 10 km of the first place only.
    base = spark.createDataFrame([(53.0, -114.0), (55.0, -114.0)], "lat double, lon double")
    near = spark.createDataFrame([(53.0, -114.0, 1990), (53.01, -114.0, 1990), (53.02, -114.0, 2000),
                                  (53.02, -114.0, None)], "lat double, lon double, decade int")
    got = around_points(base, near, 10.0, near_by=["decade"]).collect()
    assert {(r.lat, r.decade, r.hits) for r in got} == {(53.0, 1990, 2), (53.0, 2000, 1), (53.0, None, 1)}
