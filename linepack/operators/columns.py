"""Projections and schema changes."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, StringType, StructField,
                               StructType)

from linepack.functions.text import col


def normalized_name(name: str) -> str:
    """Strip surrounding spaces, lower-case, and turn each remaining space into ``_``.

    Dots, brackets and digits stay, so ``01.Licence Number`` becomes
    ``01.licence_number``.
    """
    return name.strip(" ").lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; fail when two names collide."""
    names = [normalized_name(c) for c in df.columns]
    clashes = sorted(n for n, k in Counter(names).items() if k > 1)
    if clashes:
        raise ValueError(f"normalised column names collide: {clashes}")
    return df.toDF(*names)


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the listed columns in the listed order."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select([col(c) for c in cols])


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove the listed columns; unknown names are an error, not ignored."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename in bulk; unknown source names are an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.withColumnsRenamed(mapping)


def add_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Append typed, all-null columns."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in types.items()})


DESCRIBE_SCHEMA = StructType([
    StructField("position", IntegerType(), False),
    StructField("name", StringType(), False),
    StructField("type", StringType(), False),
    StructField("nullable", BooleanType(), False),
])


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Position (1-based), name, simple type string and nullability per column.

    Only the schema is read; no data is scanned.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)
