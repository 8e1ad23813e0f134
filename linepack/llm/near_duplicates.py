"""Near-duplicate documents by one-permutation MinHash.

A text's set is its distinct runs of five words. One hash per run fills a row
of bins with minima; an empty bin borrows from a filled one, chosen by a fixed
random order of the bins that all texts share (optimal densification). Groups
of bins form bands, and texts that agree on a band fall into one bucket.

Texts with equal sets are one class, represented by its smallest id, so copies
never meet in a bucket. Each bucket links its members only to its smallest one
(a star), which bounds the candidate links by the number of bucket entries.
Each text is first compared with the smallest of its centres, then with those
that it is still not connected to; links are confirmed on the full sets. Members
of a bucket that are in different components even then are compared with each
other, so a link is found wherever its two texts share a bucket. Small sets also share buckets by
their smallest hashes, in enough number that no link between them can be missed.

Null and empty texts, and rows without an id, are linked with nothing and kept.
Rows with the same id count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.llm.storage import read_documents
from linepack.llm.textblocks import TextBlock, map_texts, mix, weights
from linepack.operators.graph import connected_components
from linepack.session import stored

WORDS = 5
PERCENT = 75
BINS, BAND_ROWS = 512, 8
# A set with fewer runs than this finds all its partners by its smallest hashes.
SMALL_SET = 32

_BIN_BITS = BINS.bit_length() - 1
# _ORDER[i, j]: place of bin j among those from which an empty bin i would borrow.
_ORDER = (np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), 1).argsort(1)
          .astype(np.int16))


def shingle_sets(block: TextBlock, words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; a shorter
    text with words has its whole sequence as the only one."""
    h, first = block.word_hashes, block.word_bounds
    by_place = weights(words, seed=7)
    runs = np.zeros(max(len(h) - words + 1, 0), np.uint64)
    for i in range(words):
        runs += h[i:i + len(runs)] * by_place[i]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            sets.append(np.unique(runs[a:b - words + 1]))
        elif b > a:
            sets.append(mix(np.sum(h[a:b] * by_place[:b - a], keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(h[:0])
    return sets


def signature(hashes: np.ndarray) -> np.ndarray:
    """The densified row of bin minima of a non-empty sorted set."""
    bins = (hashes >> np.uint64(64 - _BIN_BITS)).astype(np.int64)
    lead = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[lead]
    out = np.zeros(BINS, np.uint64)
    out[filled] = hashes[lead]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        out[empty] = hashes[lead][_ORDER[np.ix_(empty, filled)].argmin(1)]
    return out


def bucket_keys(hashes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The buckets of a non-empty sorted set."""
    bands = BINS // BAND_ROWS
    rows = signature(hashes)[:bands * BAND_ROWS].reshape(bands, BAND_ROWS)
    keys = mix((rows * weights(BAND_ROWS, seed=11)).sum(1) + np.arange(bands, dtype=np.uint64))
    if len(hashes) * percent < SMALL_SET * 100:
        # Two sets that overlap enough share one of these many smallest elements.
        lead = len(hashes) - -(-percent * len(hashes) // 100) + 1
        keys = np.concatenate([keys, mix(hashes[:lead] + np.uint64(99))])
    return keys


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(p) for p in parts])
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def sketches(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row: size and checksum of its set (null when empty) and its buckets."""

    def kernel(block: TextBlock) -> list[pa.Array]:
        sets = shingle_sets(block, words)
        sums = [int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets]
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(sums, pa.int64()),
                _lists([bucket_keys(s, percent) if len(s) else s for s in sets])]

    return map_texts(docs, kernel, "doc_id long, n_shingles long, set_sum long, keys array<long>")


def confirm(pairs: DataFrame, docs: DataFrame, words: int = WORDS,
            percent: int = PERCENT) -> DataFrame:
    """The pairs ``u, v`` whose full sets overlap enough."""

    def kernel(block: TextBlock) -> list[pa.Array]:
        return [_lists(shingle_sets(block, words))]

    ids = stored(pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct())
    chosen = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    sets = stored(map_texts(chosen, kernel, "doc_id long, hashes array<long>")
                  .dropDuplicates(["doc_id"]))
    both = (pairs.join(sets.select(F.col("doc_id").alias("v"), F.col("hashes").alias("b")), "v")
                 .join(sets.select(F.col("doc_id").alias("u"), F.col("hashes").alias("a")), "u"))
    common = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - common
    return both.filter(common * 100 >= union * percent).select("u", "v")


def _stars(buckets: DataFrame) -> DataFrame:
    """Link each bucket's members to its smallest one."""
    centres = (buckets.groupBy("key").agg(F.min("id").alias("u"), F.max("id").alias("_last"))
                      .filter(F.col("u") < F.col("_last")).drop("_last"))
    return (buckets.join(centres, "key").filter(F.col("id") > F.col("u"))
                   .select("u", F.col("id").alias("v")).distinct())


def _apart(links: DataFrame, components: DataFrame) -> DataFrame:
    """The links whose ends are still in different components."""
    ends = [components.select(F.col("id").alias(c), F.col("component").alias(f"_{c}")) for c in "uv"]
    return links.join(ends[0], "u").join(ends[1], "v").filter(F.col("_u") != F.col("_v")).select("u", "v")


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` after ``links`` between their nodes, found on the graph of components."""
    ends = [components.select(F.col("id").alias(c), F.col("component").alias(f"_{c}")) for c in "uv"]
    edges = stored(links.join(ends[0], "u").join(ends[1], "v")
                        .select(F.col("_u").alias("u"), F.col("_v").alias("v")).distinct())
    joined = edges.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    labels = connected_components(joined, edges).select(
        F.col("id").alias("component"), F.col("component").alias("_label"))
    return (components.join(labels, "component", "left")
                      .select("id", F.coalesce("_label", "component").alias("component")))


def _across(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs that share a bucket but no component. Members outside a bucket's
    largest component meet all others; the largest one never meets itself."""
    shared = buckets.groupBy("key").agg(F.min("id").alias("_a"), F.max("id").alias("_b"))
    shared = shared.filter(F.col("_a") < F.col("_b")).select("key")
    members = buckets.join(shared, "key").join(components, "id")
    sizes = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("_top"),
                                      F.count(F.lit(1)).alias("_kinds"))
                  .filter(F.col("_kinds") > 1)
                  .select("key", F.col("_top.component").alias("_main")))
    members = stored(members.join(mixed, "key"))
    few = (members.filter(F.col("component") != F.col("_main"))
                  .select("key", F.col("id").alias("_id"), F.col("component").alias("_component")))
    return (members.join(few, "key").filter(F.col("component") != F.col("_component"))
                   .select(F.least("id", "_id").alias("u"), F.greatest("id", "_id").alias("v"))
                   .distinct())


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): the size of its set, the
    smallest id that links lead to, and whether that is its own."""
    docs = docs.select("doc_id", "text")
    sketch = stored(sketches(docs, words, percent))
    usable = sketch.filter(F.col("set_sum").isNotNull() & F.col("doc_id").isNotNull())
    classes = usable.groupBy("set_sum").agg(F.min("doc_id").alias("id"))
    first = stored(classes)
    buckets = stored(usable.join(first.select(F.col("id").alias("doc_id"), "set_sum"),
                                 ["doc_id", "set_sum"], "left_semi")
                           .select(F.explode("keys").alias("key"), F.col("doc_id").alias("id"))
                           .distinct())
    # An id with several texts belongs to several classes and joins them.
    same = (usable.join(first, "set_sum").filter(F.col("doc_id") != F.col("id"))
                  .join(first.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                  .select(F.col("id").alias("u"), F.col("doc_id").alias("v")).distinct())
    nodes = first.select("id").distinct()
    stars = stored(_stars(buckets))
    links = stored(confirm(stored(stars.groupBy("v").agg(F.min("u").alias("u")).select("u", "v")),
                           docs, words, percent).unionByName(same))
    components = stored(connected_components(nodes, links))
    for candidates in (_apart, _across):
        more = stored(candidates(stars if candidates is _apart else buckets, components))
        links = more if more.isEmpty() else stored(confirm(more, docs, words, percent))
        if not links.isEmpty():
            components = stored(_merged(components, links))
    labelled = sketch.join(first, "set_sum", "left").join(components, "id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"),
                           F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of five-word runs overlap by 75 % or more."""
    return near_duplicates(read_documents(spark, data_dir))
