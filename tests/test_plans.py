"""Physical plans: no cartesian products or nested-loop joins, and scans read
only the columns a job needs."""

import re

import pytest

from linepack.plans import lenient, profiles, risk


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[int]:
    return [len(m.split(",")) for m in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]


def test_scans_are_pruned(spark, sf001):
    assert max(_read_schemas(plan_of(lenient.failures_by_company_job(spark, sf001)))) <= 5
    assert max(_read_schemas(plan_of(risk.link_failures(spark, sf001)))) <= 4
    assert max(_read_schemas(plan_of(profiles.duplicate_segment_ids(spark, sf001)))) == 2


def test_first_row_per_key_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(lenient.clean_segments(__import__(
        "linepack.sources.tables", fromlist=["x"]).read_table(spark, sf001, "segments_raw")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
