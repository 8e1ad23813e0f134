"""Numpy work on blocks of UTF-8 texts inside Spark tasks.

Arrow batches hold the texts of many rows in one byte buffer. The helpers here
find words and hash them for a whole buffer at once. A word is a maximal run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def weights(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers; the first ones are the same for every ``n``."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


@dataclass
class TextBlock:
    """Texts ``i`` in ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def lower(self) -> np.ndarray:
        return _LOWER[self.data]

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, in order; no word crosses two texts."""
        inner = ~_SPACE[self.data]
        first = inner.copy()
        first[1:] &= ~inner[:-1]
        last = inner.copy()
        last[:-1] &= ~inner[1:]
        edges = self.bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(inner))]
        first[edges] = inner[edges]
        last[edges - 1] = inner[edges - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Words of text ``i`` are ``word_bounds[i]`` up to ``word_bounds[i + 1]``."""
        return np.searchsorted(self.word_spans[0], self.bounds)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each lower-cased word."""
        starts, ends = self.word_spans
        if not len(starts):
            return np.zeros(0, np.uint64)
        sizes = ends - starts
        inner = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        place = np.arange(len(inner)) + inner
        by_place = weights(int(sizes.max()))
        terms = self.lower[place].astype(np.uint64) + np.uint64(1)
        terms *= by_place[place - np.repeat(starts, sizes)]
        return mix(np.add.reduceat(terms, np.concatenate([[0], np.cumsum(sizes)[:-1]])))


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, TextBlock]]:
    """The column's texts (null as empty) in blocks, each with its first row number."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, TextBlock(data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def map_texts(df: DataFrame, kernel: Callable[[TextBlock], list[pa.Array]],
              schema: StructType | str, keep: tuple[str, ...] = ("doc_id",),
              text: str = "text") -> DataFrame:
    """Apply ``kernel`` to the texts of ``df``; one output row per input row.

    The result has the columns ``keep``, then those the kernel returns, named
    and typed by ``schema`` (which lists ``keep`` first).
    """
    spark = df.sparkSession
    fields = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema

    def run(batches):
        for batch in batches:
            for row, block in text_blocks(batch.column(len(keep))):
                kept = [batch.column(i).slice(row, block.size) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(kept + kernel(block), names=fields.names)

    return df.select(*[F.col(c) for c in keep], F.col(text)).mapInArrow(run, fields)
