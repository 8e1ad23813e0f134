"""Clusters against brute-force union-find; k-means and the risk model by
their defining properties and held-out accuracy."""

import math
import random

import pytest

from linepack.operators.graph import connected_components
from linepack.plans import clusters, lenient_sql
from tests.helpers import duckdb_rows


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clusters_match_union_find(spark, folder, request):
    d = request.getfixturevalue(folder)
    _, rows = duckdb_rows("SELECT load_seq, lat, lon FROM (" + lenient_sql.PARSED_WELL_ROWS_SQL +
                          ") w WHERE lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) <= 60", d)
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in range(len(rows)):
        for j in range(i + 1, len(rows)):
            if _hav(rows[i][1:], rows[j][1:]) <= 1.0:
                a, b = find(rows[i][0]), find(rows[j][0])
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comp = {}
    for k in parent:
        comp.setdefault(find(k), []).append(k)
    expected = {k: (min(m), len(m)) for m in comp.values() for k in m}
    got = {r.load_seq: (r.cluster_id, r.cluster_size)
           for r in clusters.failure_cluster_components(spark, d).collect()}
    assert got == expected


def test_components_on_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + k) for k in range(1, 300)]
    edges = spark.createDataFrame(chain + star, "u long, v long")
    ids = sorted({x for e in chain + star for x in e} | {5000})
    nodes = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert all(got[i] == 0 for i in range(201))
    assert all(got[1000 + k] == 1000 for k in range(300))
    assert got[5000] == 5000


def _union_find(n, edges):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]


@pytest.mark.parametrize("edges", [
    [(1, 10), (10, 2), (2, 11), (11, 3)],
    [(i, i + 1) for i in range(19)],
    [(0, i) for i in range(1, 20)] + [(3, 3)],
    [],
])
def test_components_match_union_find(spark, edges):
    nodes = spark.range(20)
    frame = spark.createDataFrame(edges, "u long, v long")
    got = {r["id"]: r["component"] for r in connected_components(nodes, frame).collect()}
    assert [got[i] for i in range(20)] == _union_find(20, edges)


def test_components_of_random_graphs(spark):
    rnd = random.Random(5)
    for size in (12, 25):
        edges = [(rnd.randrange(30), rnd.randrange(30)) for _ in range(size)]
        frame = spark.createDataFrame(edges, "u long, v long")
        got = {r["id"]: r["component"] for r in connected_components(spark.range(30), frame).collect()}
        assert [got[i] for i in range(30)] == _union_find(30, edges)


def test_crowded_failures_are_chained_without_their_pairs(spark, monkeypatch):
    rng = random.Random(4)  # made-up places: two crowds about 1 km apart across the date line, and a few between
    rows = [(n, 55 + rng.random() * 0.004, lon + rng.random() * 0.006)
            for n, lon in enumerate([179.98] * 700 + [-179.9865] * 700 + [10.0] * 5)]
    linked, real = [], clusters.connected_components

    def counted(nodes, edges):
        linked.append(edges.count())
        return real(nodes, edges)

    monkeypatch.setattr(clusters, "connected_components", counted)
    df = spark.createDataFrame(rows, "load_seq long, lat double, lon double")
    got = {r.load_seq: (r.cluster_id, r.cluster_size) for r in clusters.failure_clusters(df).collect()}
    near = any(_hav(a[1:], b[1:]) <= 1.0 for a in rows[:700] for b in rows[700:1400])
    first, second = ((0, 1400), (0, 1400)) if near else ((0, 700), (700, 700))
    assert got == {n: first if n < 700 else second if n < 1400 else (1400, 5) for n, _, _ in rows}
    assert linked[0] < 100
