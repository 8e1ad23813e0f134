"""Key joins that stand in for SQL ``DELETE ... JOIN`` and ``UPDATE ... JOIN``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepack.functions.text import col
from linepack.operators.dedup import keep_first


def delete_matching(df: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other`` (a left anti join)."""
    return df.join(other.select(*on).distinct(), on, "left_anti")


def update_from(df: DataFrame, source: DataFrame, on: str, cols: list[str],
                order_by: str) -> DataFrame:
    """Overwrite ``cols`` from the first matching ``source`` row, even with NULL.

    Rows without a match keep their values; the row count never changes,
    because ``source`` is first reduced to one row per key.
    """
    src = keep_first(source, [on], order_by).select(
        col(on).alias("_upd_key"), F.lit(True).alias("_upd_hit"),
        *[col(c).alias(f"_upd_{c}") for c in cols])
    out = df.join(src, col(on) == F.col("_upd_key"), "left")
    hit = F.col("_upd_hit").isNotNull()
    out = out.withColumns({c: F.when(hit, F.col(f"_upd_{c}")).otherwise(col(c)) for c in cols})
    return out.drop("_upd_key", "_upd_hit", *[f"_upd_{c}" for c in cols])
