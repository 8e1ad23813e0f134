"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns each unit vector, and the signed axis nearest to it is its bucket. Every
table has a rotation of its own. A query also looks into the buckets of its next
nearest axes (multiprobe), and all vectors found are ranked by their exact
cosine in double precision.

Equal vectors are searched as one, which stands for as many of its smallest ids
as a result can show. Large buckets are dealt out in blocks of vectors and of
queries, so no task holds a whole bucket. A query that finds too few vectors
looks into every bucket of one table. Vectors that are null or zero or hold
null or non-finite numbers take no part; vectors of different lengths do not
meet. Ties go to the smaller id; rows repeated with one id count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepack.llm.textblocks import mix
from linepack.session import stored
from linepack.sources.tables import table_path

NEAREST = 5
TABLES, PROBES = 12, 5
# Most vectors or queries of one bucket that are compared in one go, on average.
BLOCK = 20_000


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotate the rows of ``x``, padded to a power of two."""
    width = 1 << max(x.shape[1] - 1, 0).bit_length()
    y = np.zeros((len(x), width))
    y[:, :x.shape[1]] = x
    for turn in range(3):
        seeds = np.arange(width, dtype=np.uint64) + np.uint64((table * 3 + turn) << 32)
        y *= np.where(mix(seeds) >> np.uint64(63), 1.0, -1.0)
        step = 1
        while step < width:
            pairs = y.reshape(len(x), -1, 2, step)
            y = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            step *= 2
        y = y.reshape(len(x), width)
    return y


def nearest_axes(x: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each rotated row, nearest first."""
    y = rotate(x, table)
    both = np.concatenate([y, -y], 1)
    return np.argsort(-both, 1, kind="stable")[:, :count]


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _same(vector: str) -> list[Column]:
    """Two independent hashes that stand for a vector."""
    return [F.xxhash64(vector).alias("k1"), F.xxhash64(F.lit(17), F.reverse(vector)).alias("k2")]


def _buckets(vectors: DataFrame, tables: int, probes: int | None) -> DataFrame:
    """One row per vector, table and probed axis; ``probes=None`` probes all axes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                some = batch.take(pa.array(rows))
                x = np.array(some.column("vector").flatten()).reshape(-1, size).astype(float)
                for table in range(tables):
                    axes = nearest_axes(x, table, probes or 4 * size)
                    count = axes.shape[1]
                    part = some.take(pa.array(np.repeat(np.arange(len(x)), count)))
                    bucket = (int(size) << 40) + (table << 32) + axes.ravel()
                    yield pa.RecordBatch.from_arrays(
                        part.columns + [pa.array(bucket, pa.int64())],
                        names=[*part.schema.names, "bucket"])

    return vectors.mapInArrow(run, vectors.withColumn("bucket", F.lit(0).cast("long")).schema)


def _dealt(rows: DataFrame, blocks: DataFrame, own: str, other: str) -> DataFrame:
    """Put each row in one block of its own side, and a copy there for each of the other's."""
    return (rows.join(blocks, "bucket")
                .withColumn(f"_{own}", F.pmod(F.xxhash64("k1", "k2"), F.col(own)))
                .withColumn(f"_{other}", F.explode(F.sequence(F.lit(0).cast("long"),
                                                              F.col(other) - 1)))
                .drop(own, other))


def _unit(table: pa.Table) -> np.ndarray:
    x = np.array(table["vector"].combine_chunks().flatten()).reshape(len(table), -1).astype(float)
    return x / np.abs(x).max(1, keepdims=True)


def _best(count: int):
    """Compare a block of queries with a block of vectors; keep the nearest of each query."""

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.table({n: pa.array([], pa.int64()) for n in ("k1", "k2")}
                            | {"id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())),
                               "score": pa.array([], pa.float64())})
        a, b = _unit(queries), _unit(vectors)
        size_a, size_b = np.sqrt((a * a).sum(1)), np.sqrt((b * b).sum(1))
        first = vectors["id"].to_numpy()
        rows, found, scores = [], [], []
        for i in range(0, len(a), 256):
            rough = (a[i:i + 256] @ b.T) / size_b / size_a[i:i + 256, None]
            keep = min(count, len(b))
            least = np.partition(rough, len(b) - keep, 1)[:, len(b) - keep] - 1e-12
            q, v = np.nonzero(rough >= least[:, None])
            exact = (a[i + q] * b[v]).sum(1) / (size_a[i + q] * size_b[v])
            order = np.lexsort((first[v], -exact, q))
            q, v, exact = q[order], v[order], exact[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            top = place < count
            rows.append(i + q[top]), found.append(v[top]), scores.append(exact[top])
        rows, found = np.concatenate(rows), np.concatenate(found)
        asked, hits = queries.take(pa.array(rows)), vectors.take(pa.array(found))
        return pa.table({"k1": asked["k1"], "k2": asked["k2"], "id": hits["id"], "ids": hits["ids"],
                         "score": pa.array(np.concatenate(scores))})

    return compare


def _search(queries: DataFrame, vectors: DataFrame, count: int, tables: int,
            probes: int | None) -> DataFrame:
    """The nearest distinct vectors found for each distinct query vector."""
    looked = _buckets(queries.select("k1", "k2", "vector"), tables, probes)
    held = _buckets(vectors.select("k1", "k2", "vector", "id", "ids"), tables, 1)
    sizes = (held.groupBy("bucket").agg(F.count(F.lit(1)).alias("v"))
                 .join(looked.groupBy("bucket").agg(F.count(F.lit(1)).alias("q")), "bucket")
                 .select("bucket", *[F.ceil(F.col(c) / BLOCK).alias(c) for c in ("v", "q")]))
    sizes = stored(sizes)
    by = ["bucket", "_v", "_q"]
    found = (_dealt(looked, sizes, "q", "v").groupBy(*by)
             .cogroup(_dealt(held, sizes, "v", "q").groupBy(*by))
             .applyInArrow(_best(count), "k1 long, k2 long, id long, ids array<long>, score double"))
    return found.dropDuplicates(["k1", "k2", "id"])


def nearest_vectors(vectors: DataFrame, asked: Column, count: int = NEAREST, tables: int = TABLES,
                    probes: int = PROBES) -> DataFrame:
    """The ``count`` nearest other rows of each row of ``vectors`` (``vec_id``,
    ``embedding``) for which ``asked`` holds."""
    rows = (vectors.filter(F.col("vec_id").isNotNull() & _usable("embedding"))
                   .select("vec_id", F.col("embedding").alias("vector"), *_same("embedding")))
    few = Window.partitionBy("k1", "k2").orderBy("vec_id")
    distinct = stored(rows.withColumn("_n", F.row_number().over(few)).filter(F.col("_n") <= count + 1)
                      .groupBy("k1", "k2").agg(F.min("vec_id").alias("id"),
                                               F.array_sort(F.collect_set("vec_id")).alias("ids"),
                                               F.first("vector").alias("vector")))
    wanted = stored(rows.filter(asked).select("vec_id", "k1", "k2").distinct())
    queries = distinct.join(wanted.select("k1", "k2").distinct(), ["k1", "k2"], "left_semi")
    found = stored(_search(queries, distinct, count + 1, tables, probes))
    short = stored(queries.join(found.groupBy("k1", "k2").agg(F.sum(F.size("ids")).alias("n"))
                                     .filter(F.col("n") > count), ["k1", "k2"], "left_anti"))
    if not short.isEmpty():
        every = _search(short, distinct, count + 1, 1, None)
        found = found.unionByName(every).dropDuplicates(["k1", "k2", "id"])
    near = Window.partitionBy("k1", "k2").orderBy(F.desc("score"), "id")
    top = (found.withColumn("_n", F.row_number().over(near)).filter(F.col("_n") <= count + 1)
                .select("k1", "k2", "score", F.explode("ids").alias("vec_id")))
    answers = (wanted.withColumnRenamed("vec_id", "query_id").join(top, ["k1", "k2"])
                     .filter(F.col("vec_id") != F.col("query_id")))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= count)
                   .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
