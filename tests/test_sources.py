"""Readers: declared raw schemas are enforced; catalog and path scans."""

import os
import tempfile

import pytest

from linepack.sources.tables import RAW_SCHEMAS, read_table, scan_table


def test_raw_tables_read_with_declared_text_schema(spark, sf001):
    df = read_table(spark, sf001, "segments_raw")
    assert df.schema == RAW_SCHEMAS["segments_raw"]
    assert {f.dataType.simpleString() for f in df.schema.fields} == {"bigint", "string"}


def test_a_retyped_column_fails_instead_of_changing_values(spark):
    folder = tempfile.mkdtemp(prefix="retyped-")
    # A made-up extract whose name column arrived as numbers.
    df = spark.createDataFrame([("X0001", 7, "Active", "2001-01-01")],
                               "BA_Code string, Licensee_Name long, Licensee_Status string, "
                               "Status_Date string")
    df.write.parquet(os.path.join(folder, "licensees.parquet"))
    with pytest.raises(Exception):
        read_table(spark, folder, "licensees").collect()


def test_scan_table_by_path(spark, sf001):
    assert scan_table(spark, os.path.join(sf001, "licensees.parquet")).count() == 40
