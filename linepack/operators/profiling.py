"""Table profiles: shape, missing values, duplicate keys, invalid values, previews.

Each profile is one aggregate pass (partial aggregation on the map side), so it
scales with the table and never gathers rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepack.functions.text import NA_TOKENS, col


def table_shape(df: DataFrame, table: str) -> DataFrame:
    """One row: table name, row count and number of columns as stored."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table"), F.col("rows").cast("bigint"),
        F.lit(len(df.columns)).cast("int").alias("columns"))


def null_counts(df: DataFrame, table: str,
                na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Per column: NULLs, exact '' values, and values read as missing (NULL or a token).

    Non-text columns count only NULLs as missing. One aggregate pass of plain
    counts, turned into one row per column afterwards.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    text = {f.name: f.dataType.simpleString() == "string" for f in df.schema.fields}
    for i, (name, is_text) in enumerate(text.items()):
        c = col(name)
        aggs.append(F.count(c).alias(f"_v{i}"))
        if is_text:
            aggs.append(F.count_if(c == "").alias(f"_b{i}"))
            aggs.append(F.count_if(c.isin(list(na_tokens))).alias(f"_t{i}"))
    one_row = df.agg(*aggs)
    entries = []
    for i, (name, is_text) in enumerate(text.items()):
        nulls = F.col("_n") - F.col(f"_v{i}")
        blanks = F.col(f"_b{i}") if is_text else F.lit(0)
        tokens = F.col(f"_t{i}") if is_text else F.lit(0)
        entries.append(F.struct(F.lit(name).alias("column"), nulls.cast("bigint").alias("nulls"),
                                blanks.cast("bigint").alias("blanks"),
                                (nulls + tokens).cast("bigint").alias("na_tokens")))
    exploded = one_row.select(F.explode(F.array(*entries)).alias("s"))
    return exploded.select(F.lit(table).alias("table"), "s.column", "s.nulls", "s.blanks",
                           "s.na_tokens")


def duplicate_keys(df: DataFrame, keys: list[str], order_by: str | None = None) -> DataFrame:
    """Keys seen more than once, with ``count_dup``; NULL keys form one group."""
    aggs = [F.count(F.lit(1)).alias("count_dup")]
    if order_by:
        aggs.append(F.min(col(order_by)).alias(f"first_{order_by}"))
    return (df.groupBy(*[col(k) for k in keys]).agg(*aggs)
              .filter(F.col("count_dup") > 1))


def invalid_values(df: DataFrame, column: str, regex: str) -> DataFrame:
    """Distinct non-null values whose space-trimmed text fails ``regex``, untrimmed."""
    c = col(column)
    return df.filter(c.isNotNull() & ~F.trim(c).rlike(regex)).select(c).distinct()


def preview(df: DataFrame, order_by: str, n: int = 5, end: str = "head") -> DataFrame:
    """First (``head``) or last (``tail``) ``n`` rows in ``order_by`` order, with a rank.

    A distributed top-k: each task keeps its best ``n`` rows.
    """
    o = col(order_by)
    ordered = df.orderBy(o.asc() if end == "head" else o.desc()).limit(n)
    rank_order = Window.orderBy(o.asc() if end == "head" else o.desc())
    return ordered.withColumn("rank", F.row_number().over(rank_order).cast("int"))
