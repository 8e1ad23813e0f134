"""Removing every passage of ``PASSAGE`` bytes that occurs more than once.

Texts are UTF-8 bytes. A byte goes if some string of ``PASSAGE`` bytes over it
also starts elsewhere, in the same text or another; so all copies of a passage
go, the first included. Null texts count as empty.

Sorting all suffixes of a large corpus is out of reach, so content picks them.
Of all short strings inside a window of ``PASSAGE`` bytes, the one with the
smallest hash is its anchor; equal windows have equal anchors in equal places.
The windows of one anchor make up a cell of text. Cells whose anchor occurs once
hold no repeat, and cells that occur twice as a whole are repeats throughout.
What is left lies at the edges of repeats: those cells are brought together by
anchor, and the maximal repeats of each group are read off its enhanced suffix
array. If very many different cells share an anchor, as around a passage that a
large share of the texts quote, their windows are compared one by one through a
distributed count instead, so no task depends on how common a passage is.

Rows alike in id and text are repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.llm.storage import read_documents
from linepack.llm.suffixes import maximal_repeats
from linepack.llm.textblocks import mix, text_blocks
from linepack.session import stored

PASSAGE, ANCHOR = 200, 50
# Most different cells of one anchor that a suffix array is built for, and bytes in one array.
GROUP, ARRAY_BYTES = 1000, 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class RollingHashes:
    """Hashes of any strings inside a run of bytes."""

    def __init__(self, data: np.ndarray):
        powers = _powers(_BASE, len(data))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers[:-1], dtype=np.uint64)])
        self.inverse = _powers(_INVERSE, len(data))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbours."""
    have = 1
    while have * 2 <= width:
        values = best(values[:-have], values[have:])
        have *= 2
    return best(values[:len(values) - (width - have)], values[width - have:]) if have < width else values


def _cells(data: np.ndarray, hashes: RollingHashes, bounds: np.ndarray,
           passage: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Text, anchor hash, first byte and end of every cell of a block."""
    if len(data) < passage:
        return (np.zeros(0, np.int64),) * 4
    starts = np.arange(len(data) - anchor + 1)
    grams = hashes(starts, starts + anchor)
    width = passage - anchor + 1
    # The place breaks ties and comes back out of the minimum.
    bits = np.uint64(max(len(grams) - 1, 1).bit_length())
    ranked = (grams >> bits << bits) | starts.astype(np.uint64)
    lowest = (_sliding(ranked, width, np.minimum) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(bounds, np.arange(len(lowest)), "right") - 1
    inside = np.arange(len(lowest)) + passage <= bounds[text + 1]
    window = np.flatnonzero(inside)
    at = lowest[window]
    lead = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(window) > 1)])) if len(at) else at
    first, last = window[lead], window[np.concatenate([lead[1:], [len(window)]]) - 1] if len(at) else at
    return text[first], grams[at[lead]], first, last + passage


def cell_table(texts: DataFrame, passage: int = PASSAGE, anchor: int = ANCHOR) -> DataFrame:
    """All cells of ``texts`` (``row``, ``text``): anchor, content hash and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column(1)):
                hashes = RollingHashes(block.data)
                text, key, first, end = _cells(block.data, hashes, block.bounds, passage, anchor)
                origin = block.bounds[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.astype(np.uint64).view(np.int64)),
                     pa.array(hashes(first, end).view(np.int64)),
                     batch.column(0).take(pa.array(row + text)),
                     pa.array((first - origin).astype(np.int32)), pa.array((end - origin).astype(np.int32))],
                    names=["anchor", "content", "row", "first", "end"])

    return texts.select("row", "text").mapInArrow(
        run, "anchor long, content long, row long, first int, end int")


def _edge_repeats(cells: DataFrame, passage: int) -> DataFrame:
    """Repeats between different cells of an anchor, by suffix arrays: ``row, first, end``."""

    def search(group: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        found = []
        for length, texts, starts in maximal_repeats([g[2] for g in group], passage):
            found += zip(texts.tolist(), starts.tolist(), [length] * len(texts))
        spans = {(group[t][0], group[t][1] + s, group[t][1] + s + n) for t, s, n in found}
        rows = list(zip(*spans)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int32()),
                                           pa.array(rows[2], pa.int32())], names=["row", "first", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size, last = [], 0, None
        for batch in batches:
            for anchor, row, first, cell in zip(*[c.to_pylist() for c in batch.columns]):
                if anchor != last and size > ARRAY_BYTES:
                    yield search(group)
                    group, size = [], 0
                group.append((row, first, cell))
                size, last = size + len(cell), anchor
        if group:
            yield search(group)

    return (cells.select("anchor", "row", "first", "cell").repartition("anchor")
                 .sortWithinPartitions("anchor").mapInArrow(run, "row long, first int, end int"))


def _window_repeats(cells: DataFrame, passage: int) -> DataFrame:
    """The same for anchors with very many cells, by counting the hashes of all windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column(2)):
                count = np.maximum(np.diff(block.bounds) - passage + 1, 0)
                cell = np.repeat(np.arange(block.size), count)
                inner = np.arange(len(cell)) - np.repeat(np.cumsum(count) - count, count)
                start = block.bounds[cell] + inner
                first = batch.column(1).to_numpy()[row + cell] + inner
                yield pa.RecordBatch.from_arrays(
                    [pa.array(RollingHashes(block.data)(start, start + passage).view(np.int64)),
                     batch.column(0).take(pa.array(row + cell)), pa.array(first.astype(np.int32))],
                    names=["window", "row", "first"])

    windows = cells.select("row", "first", "cell").mapInArrow(run, "window long, row long, first int")
    place = F.struct("row", "first")
    twice = (windows.groupBy("window").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                    .filter(F.col("a") != F.col("b")).select("window"))
    return windows.join(twice, "window", "left_semi").select(
        "row", "first", (F.col("first") + passage).alias("end"))


def _cut_out(texts: DataFrame, cells: DataFrame) -> DataFrame:
    """The bytes of each cell."""
    wanted = cells.groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "end", "many")).alias("cells"))
    raw = texts.join(wanted, "row").select("row", F.col("text").cast("binary").alias("raw"), F.inline("cells"))
    return raw.select("anchor", "many", "row", "first",
                      F.expr("substring(raw, first + 1, end - first)").alias("cell"))


def repeated_passages(texts: DataFrame, passage: int = PASSAGE, anchor: int = ANCHOR,
                      group: int = GROUP) -> DataFrame:
    """``row, first, end`` of byte ranges that together hold all repeated passages of
    ``texts`` (``row``, ``text``)."""
    cells = stored(cell_table(texts, passage, anchor))
    often = cells.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    shared = stored(cells.join(often.select("anchor"), "anchor", "left_semi"))
    kinds = stored(shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "end")).alias("one")))
    whole = (shared.join(kinds.filter("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
                   .select("row", "first", "end"))
    mixed = (kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
                  .filter((F.col("kinds") > 1) & (F.col("least") == 1))
                  .select("anchor", (F.col("kinds") > group).alias("many")))
    edges = stored(_cut_out(texts, kinds.join(mixed, "anchor").select("anchor", "many", "one.*")))
    return (whole.unionByName(_edge_repeats(edges.filter(~F.col("many")), passage))
                 .unionByName(_window_repeats(edges.filter("many"), passage)))


def drop_repeated_passages(docs: DataFrame, passage: int = PASSAGE, anchor: int = ANCHOR,
                           group: int = GROUP) -> DataFrame:
    """Per row: ``doc_id``, its size, what was removed, and the bytes that stay (``left``)."""
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    spans = repeated_passages(texts, passage, anchor, group)
    spans = stored(spans.groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("spans")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, gone in zip(batch.column(1), batch.column(2)):
                raw = text.as_py() or b""
                left, at, removed, runs = [], 0, 0, 0
                end = -1
                for a, b in sorted((s["first"], s["end"]) for s in gone.as_py() or []):
                    if a > end:
                        left.append(raw[at:a])
                        runs += 1
                        removed += b - a
                    else:
                        removed += max(b - end, 0)
                    end = at = max(end, b)
                out.append((len(raw), removed, runs, b"".join(left) + raw[at:]))
            columns = list(zip(*out)) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "left"])

    return (texts.join(spans, "row", "left").select("doc_id", F.col("text").cast("binary"), "spans")
                 .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, left binary"))


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated passage of 200 bytes from all documents."""
    left = drop_repeated_passages(read_documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))
