"""Maximal repeats of a set of byte strings, from an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def suffix_array(texts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of at least ``least`` bytes in order: their text, their start, the length of
    the prefix shared with the one before, and the byte before them (-1 at a text's start)."""
    sizes = np.array([len(t) for t in texts], np.int64)
    width = max(int(sizes.max(initial=0)), 1)
    count = np.maximum(sizes - least + 1, 0)
    text = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    offset = np.cumsum(sizes) - sizes
    # Bytes count from 1, and 0 pads the end, so a suffix sorts before its extensions.
    data = np.frombuffer(b"".join(texts) + bytes(width), np.uint8).astype(np.uint16) + 1
    data[sizes.sum():] = 0
    wide = bool((data > 255).any())
    data = data if wide else data.astype(np.uint8)
    place = offset[text] + start
    rows = np.lib.stride_tricks.sliding_window_view(data, width)[place]
    rows = np.where(np.arange(width) < (sizes[text] - start)[:, None], rows, 0).astype(data.dtype)
    keys = rows.astype(">u2") if wide else rows
    order = np.argsort(np.ascontiguousarray(keys).view(f"S{keys.shape[1] * keys.itemsize}").ravel(),
                       kind="stable")
    rows, text, start = rows[order], text[order], start[order]
    differ = rows[1:] != rows[:-1]
    ends = np.minimum(sizes[text] - start, width)
    shared = np.where(differ.any(1), differ.argmax(1), ends[1:]) if len(rows) > 1 else np.zeros(0, int)
    shared = np.concatenate([[0], np.minimum(shared, np.minimum(ends[1:], ends[:-1]))]).astype(int)[:len(rows)]
    before = np.where(start > 0, data[np.maximum(offset[text] + start - 1, 0)].astype(int), -1)
    return text, start, shared, before


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every string of at least ``least`` bytes that occurs more than once and that neither
    a byte before nor one after extends in all its places: its length and all occurrences.

    A scan with a stack finds the intervals of suffixes that share a prefix; an
    interval is left out if the same byte stands before all its suffixes.
    """
    text, start, shared, before = suffix_array(texts, least)
    # Suffixes from first[i] on up to i have the same byte before them.
    change = np.concatenate([[True], (before[1:] != before[:-1]) | (before[1:] < 0)]) if len(before) else before
    same_since = np.maximum.accumulate(np.where(change, np.arange(len(before)), 0)) if len(before) else before
    stack: list[tuple[int, int]] = []                    # shared length, first suffix
    close = np.flatnonzero(shared >= least)
    last = -2
    for i in [*close.tolist(), len(shared) + 1]:
        if i != last + 1:                                # a gap ends all open intervals
            while stack:
                length, first = stack.pop()
                if same_since[last] > first:
                    yield length, text[first:last + 1], start[first:last + 1]
            if i > len(shared):
                return
        length, first = int(shared[i]), i - 1
        while stack and stack[-1][0] > length:
            deep, first = stack.pop()
            if same_since[i - 1] > first:
                yield deep, text[first:i], start[first:i]
        if not stack or stack[-1][0] < length:
            stack.append((length, first))
        last = i
