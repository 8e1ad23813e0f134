"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def fold_of(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """The fold of a row: CRC-32 of its id's decimal text modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
