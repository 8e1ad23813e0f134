"""Connected components of a large undirected graph, as DataFrame jobs.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in
O(log^2 n) rounds. Each round is a few aggregations and joins on the edge
list; a node of very high degree is handled by partial aggregation and
adaptive skew-join splitting, never gathered in one task. The edge list is
written to the session's checkpoint folder after every step, so the plan does
not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepack.session import stored

MAX_ROUNDS = 64


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    sym = _symmetric(edges)
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = sym.join(low, "u").filter(F.col("v") > F.col("u")).select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    sym = _symmetric(edges)
    down = sym.filter(F.col("v") < F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    spokes = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = low.select("u", F.col("m").alias("v"))
    out = spokes.unionByName(centre).filter(F.col("u") != F.col("v"))
    norm = out.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    return norm.distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Size and order-free checksums of an edge set without repeats."""
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.shiftright(h, 20))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a column ``id``; ``edges`` has columns ``u`` and ``v`` (ids,
    any direction, repeats allowed). Returns ``id, component``. The edges are
    final once neither step changes them.
    """
    e = stored(edges.filter(F.col("u") != F.col("v"))
                    .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                    .distinct())
    before = _fingerprint(e)
    for _ in range(MAX_ROUNDS):
        start = before
        large = stored(_large_star(e))
        after_large = _fingerprint(large)
        e = stored(_small_star(large))
        before = _fingerprint(e)
        if start == after_large == before:
            break
    else:
        raise RuntimeError("connected components did not converge")
    label = e.groupBy("u").agg(F.min("v").alias("component"))
    return (nodes.select("id").join(label, nodes["id"] == label["u"], "left")
                 .select("id", F.least(F.coalesce(F.col("component"), F.col("id")), F.col("id"))
                         .alias("component")))
