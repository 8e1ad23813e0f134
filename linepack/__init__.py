"""linepack: Spark jobs that clean pipeline-registry and well-failure records and rank
pipeline segments by their exposure to nearby well casing failures.

The library is a set of DataFrame -> DataFrame functions (``operators``,
``functions``) composed into cleaning and risk jobs (``plans``) and their
continuous counterparts (``streaming``). Jobs take the folder that holds the
raw tables as an argument and never collect data on the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
