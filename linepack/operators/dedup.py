"""Load-order operators: first row per key, rank within a key, dense row ids.

All three hold when one key carries a large share of the rows:

* :func:`keep_first` filters ``row_number() == 1``; Spark turns this into a
  per-partition group limit before the shuffle, so every map task sends at most
  one row per key.
* :func:`rank_in_group` and :func:`with_row_id` split each key further into
  sub-buckets of the order column (``order // SUB_WIDTH`` by default), number
  the rows inside each (key, sub-bucket) and add the row counts of the key's
  earlier sub-buckets. No window ever holds more than one sub-bucket of rows,
  and the offset table has one small row per (key, sub-bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linepack.functions.text import col

# Width of a sub-bucket of the order column: at most this many rows are numbered in one group. It is
# small enough that a table of a million rows is shared by all tasks.
SUB_WIDTH = 1 << 16


def keep_first(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """The first row per key in ``order_by`` order; NULL keys form one group."""
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(order_by))
    return (df.withColumn("_first_rank", F.row_number().over(w))
              .filter(F.col("_first_rank") == 1)
              .drop("_first_rank"))


def _null_safe_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by a non-null value plus a null flag, for plain equi-joins."""
    names, exprs = [], {}
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        default = F.lit("") if isinstance(dtype, StringType) else F.lit(0).cast(dtype)
        exprs[f"_k{i}"] = F.coalesce(col(k), default)
        exprs[f"_n{i}"] = col(k).isNull()
        names += [f"_k{i}", f"_n{i}"]
    return df.withColumns(exprs), names


def rank_in_group(df: DataFrame, keys: list[str], order_by: str | list[str],
                  name: str = "rank", sub_bucket: Column | None = None) -> DataFrame:
    """Add the 1-based position of each row within its key, in ``order_by`` order.

    NULL keys form one group; ``keys=[]`` ranks the whole table. The order must
    be unique within a key. ``sub_bucket`` must not decrease along the order;
    by default it is the (integer) first order column divided by ``SUB_WIDTH``.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    if sub_bucket is None:
        sub_bucket = F.floor(col(order[0]) / F.lit(SUB_WIDTH)).cast("bigint")
    keyed, knames = _null_safe_keys(df, keys)
    keyed = keyed.withColumn("_sub", sub_bucket)
    group = knames + ["_sub"]
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group).orderBy(*[col(o) for o in order])))
    counts = keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*knames).orderBy("_sub")
    offsets = counts.withColumn("_before", F.sum("_n").over(earlier) - F.col("_n")).drop("_n")
    out = local.join(offsets, group, "inner")
    return (out.withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint"))
               .drop(*group, "_local", "_before"))


def with_row_id(df: DataFrame, order_by: str | None, name: str = "Row_ID") -> DataFrame:
    """Add a dense 1..n id following ``order_by`` (an integer column) over the whole table.

    With ``order_by=None`` the id follows file order; ``df`` must then come
    straight from a file source, whose hidden ``_metadata`` column gives it.
    """
    if order_by is None:
        from linepack.sources.tables import with_load_order
        return with_load_order(df, name)
    return rank_in_group(df, [], order_by, name)


def removed_duplicates(df: DataFrame, keys: list[str], order_by: str,
                       name: str = "rank") -> DataFrame:
    """Rows that :func:`keep_first` removes, with their rank (> 1) in their key."""
    ranked = rank_in_group(df, keys, order_by, name)
    return ranked.filter(F.col(name) > 1).withColumn(name, F.col(name).cast("int"))


def dedup_keep_first(df: DataFrame, keys: list[str], order_by: str,
                     return_removed: bool = False) -> DataFrame:
    """Keep the first row per key in ``order_by`` order (NULL keys form one group);
    with ``return_removed`` give instead the rows that dedup removes, with their rank."""
    if return_removed:
        return removed_duplicates(df, keys, order_by)
    return keep_first(df, keys, order_by)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based position of every row in ``order`` (which must be unique).

    For orders with many ties in their leading columns, where sub-buckets
    would not split the work. The rows are sorted once (range partitioning on
    the full, unique order splits even a huge tie group), checkpointed to the
    session's checkpoint folder so partition layout and row order are fixed,
    numbered inside each partition and offset by the sizes of the partitions
    before it (a table of one row per partition, broadcast).
    """
    from linepack.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint()
    numbered = (ordered.withColumn("_mid", F.monotonically_increasing_id())
                       .withColumn("_part", F.shiftright(F.col("_mid"), 33))
                       .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                           .alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
                    .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
                    .drop("_mid", "_part", "_pos", "_offset"))
