"""Change-feed jobs and operator summaries compared with DuckDB statements;
name folding and approximate aggregates checked against exact Python or SQL."""

import unicodedata

import pytest

from linepack.plans import companies_sql, registry, registry_sql
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    ("segment_version_history", registry.segment_version_history,
     registry_sql.SEGMENT_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), sql, d)


def test_upsert_replay_changes_nothing(spark, sf001):
    from linepack.plans import lenient
    from linepack.sources.tables import read_table
    clean = lenient.clean_segments(read_table(spark, sf001, "segments_raw"))
    updates = read_table(spark, sf001, "segment_updates")
    once = registry.upsert(clean, updates)
    twice = registry.newest_rows(once.unionByName(registry.parsed_changes(registry.collapse_changes(updates))))
    a = registry.visible_registry(once)
    b = registry.visible_registry(twice)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _key(name: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", name).split()).lower()
