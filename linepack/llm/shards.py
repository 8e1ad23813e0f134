"""Deal documents into shards that can be added to later.

A document's shard follows from its key and the number of shards alone, by jump
consistent hashing (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash
Algorithm", 2014): a key walks through ever larger shard numbers, each drawn
from a hash of the key and the shard where it stands, and stays at the last one
that exists. With one more shard, a key therefore moves into the new shard or
not at all, and there is no table of ranges to keep.

Equal keys share a shard, null keys too. Rows are never moved to even out sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.llm.storage import read_documents
from linepack.operators.dedup import rank_in_group
from linepack.session import stored

SHARDS = 24
# A key jumps about ln(shards) times. The walk ends after this many jumps at the latest, for any
# number of shards, so that later shards still only take rows; hardly any key gets that far.
MOST_JUMPS = 128
# Rows that one shard file holds, roughly.
ROWS_PER_FILE = 1_000_000
# Rows numbered in one window at most.
ROWS_PER_WINDOW = 1 << 20


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0, in which ``key`` lies when there are ``shards`` of them."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(here: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, here), 33) + 1  # 1 to 2^31, evenly
        there = F.floor((here + 1) * F.lit(float(1 << 31)) / draw)
        return F.when(there < shards, there).otherwise(here)

    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, F.lit(0).cast("bigint"), jump).cast("int")


def with_slots(rows: DataFrame, shard: str = "shard", name: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    The rows are written once, and those of each stretch of a file are numbered
    on their own. So neither a large shard nor a key with many rows ends up in
    one task.
    """
    placed = stored(rows).withColumns({"_file": F.xxhash64("_metadata.file_path"),
                                       "_row": F.col("_metadata.row_index")})
    stretch = F.struct("_file", F.floor(F.col("_row") / ROWS_PER_WINDOW).alias("part"))
    ranked = rank_in_group(placed, [shard], ["_file", "_row"], name, sub_bucket=stretch)
    return ranked.withColumn(name, F.col(name) - 1).drop("_file", "_row")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """Write ``docs`` to one folder a shard (``shard=0``, ``shard=1``, ...) under ``path``, which
    must not exist, and return them as read from there. Large shards have several files."""
    files = 1 + docs.count() // (shards * ROWS_PER_FILE)
    dealt = docs.withColumn("shard", shard_of(F.col(key), shards))
    dealt = dealt.repartition(shards * files, "shard", F.floor(F.rand(seed=7) * files))
    dealt.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(dealt.schema).parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """The shard of every document, its place there, and its shard once there is one more.

    ``size`` is that of the text in UTF-8 plus eight bytes for a length; a null
    text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                                     "grown_shard")
