"""Continuous versions of the cleaning, linking and registry jobs.

Feeds are Parquet files arriving in a folder and are read with Structured
Streaming. Every job checkpoints its progress and writes idempotently (a
replayed micro-batch rewrites exactly what it wrote before), so it can be
stopped at any point and restarted without loss or double counting. The
job functions run the stream until no input is left and then return the
stored result.
"""
