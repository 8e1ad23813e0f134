"""Writing tables and CSV exports.

Every write replaces a whole target or refuses to touch an existing one; a job
that stops half way is repaired by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table folder; ``overwrite`` replaces earlier output."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def clone_table(spark: SparkSession, source: DataFrame, target: str) -> int:
    """Copy schema and rows of ``source`` to a new table; fail if ``target`` exists.

    ``target`` is a folder path, or a catalog table name (no ``/``). Returns
    the number of rows in the written table.
    """
    if _is_path(target):
        source.write.mode("errorifexists").parquet(target)
        return spark.read.parquet(target).count()
    source.write.mode("errorifexists").format("parquet").saveAsTable(target)
    return spark.table(target).count()


def reload_table(spark: SparkSession, source: DataFrame, target: str) -> int:
    """Replace the whole content of ``target`` (path or catalog table) with ``source``'s rows."""
    if _is_path(target):
        source.write.mode("overwrite").parquet(target)
        return spark.read.parquet(target).count()
    source.write.mode("overwrite").format("parquet").saveAsTable(target)
    return spark.table(target).count()


def write_csv(df: DataFrame, path: str) -> str:
    """Export ``df`` as a CSV folder with a header line, replacing earlier output.

    Values are written as they are: no trimming, doubled quotes inside quoted
    fields, ``""`` for empty text and an empty field for null, so that
    :func:`linepack.sources.read_csv` gives back the same values.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("quote", '"')
       .option("escape", '"')
       .option("emptyValue", '""')
       .option("nullValue", "")
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("dateFormat", "yyyy-MM-dd")
       .csv(path))
    return path
