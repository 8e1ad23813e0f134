"""Cleaning, profiling, risk and registry jobs.

Each module offers DataFrame-level functions (raw DataFrame in, result out)
and job functions taking ``(spark, data_dir)`` that read the raw tables from
``data_dir`` and return the result as a DataFrame.
"""
