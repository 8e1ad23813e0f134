"""Count the points around each point, and find the nearest, without listing the pairs.

Points are placed in grid cells at least one radius high and wide, and those of the smaller
table are copied to the cells around their own. The places of a cell travel as a few rows of arrays,
and Spark joins these by cell. Within such a pair of blocks, one side is laid out in narrow rows from
west to east. The radius cuts a window out of each row: its middle counts as a whole, by running totals,
and only the few points at its ends are compared one by one. The nearest point is sought in the
same rows. So what is shuffled grows with the places, not with the pairs, and so does most of the work.

Points at the same place are one point with a weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepack.functions.geo import EARTH_RADIUS_KM, haversine_km, usable_point
from linepack.operators.spatial import CELL, neighbour_cells, with_cell
from linepack.session import stored

# Pairs of places that are compared at once: few enough for the processor's cache.
FEW_PAIRS = 1 << 16
# Blocks with at most this many pairs are not laid out in rows.
FEW_IN_ALL = 1 << 14
# Places of a square that are tried first when a close pair is sought.
FEW_TRIED = 128
# Tasks that may share the work of a cell.
SPREAD = 8
# Radians by which windows of longitude are widened against rounding.
MARGIN = 1e-14
# Squared distances on the unit sphere that differ by less are looked at again by Spark, which
# settles ties. It is about the rounding error at 10 km, and 2 cm between points that nearly touch.
TIE = 1e-17


def _places(points: DataFrame, lat: str, lon: str, others: list[str], key: str | None,
            max_abs_lat: float, max_abs_lon: float) -> DataFrame:
    """Distinct usable places with their weight and smallest key."""
    usable = points.filter(usable_point(F.col(lat), F.col(lon), max_abs_lat, max_abs_lon))
    smallest = [] if key is None else [F.min(key).alias("key")]
    return (usable.groupBy(F.col(lat).alias("lat"), F.col(lon).alias("lon"), *others)
            .agg(F.count(F.lit(1)).cast("double").alias("weight"), *smallest))


def _blocks(places: DataFrame, within: list[str], side: str, parts: int) -> DataFrame:
    """The places of each cell (and value of ``within``) as arrays, in one row or a few."""
    keys, values = [*CELL, *within], [c for c in places.columns if c not in (*CELL, *within)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                changed = np.zeros(batch.num_rows - 1, bool)
                for k in keys:
                    codes = batch.column(k).dictionary_encode("encode").indices.to_numpy()
                    changed |= codes[1:] != codes[:-1]
                starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
                ends = pa.array([*starts, batch.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).take(pa.array(starts)) for k in keys]
                    + [pa.ListArray.from_arrays(ends, batch.column(v)) for v in values],
                    names=keys + [side + v for v in values])

    types = {f.name: f.dataType.simpleString() for f in places.schema}
    schema = ", ".join([f"`{k}` {types[k]}" for k in keys] + [f"{side}{v} array<{types[v]}>" for v in values])
    # Ranges of places, not of cells, so that a crowded cell is packed by several tasks.
    ordered = places.repartitionByRange(parts, *keys, "lat", "lon").sortWithinPartitions(*keys, "lat")
    return ordered.select(*keys, *values).mapInArrow(pack, schema)


def _dealt(blocks: DataFrame, lat: str, copied: bool, parts: int) -> DataFrame:
    """Deal the blocks of a cell to several tasks; those of the copied side go to each of them."""
    share = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))) if copied else (
        F.pmod(F.xxhash64(lat), F.lit(SPREAD)).cast("int"))
    # Comparing takes time, not space, so blocks are spread by number and not by size.
    return blocks.withColumn("_share", share).repartition(parts, *CELL, "_share")


def _expand(start: np.ndarray, end: np.ndarray, few: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All positions from ``start`` to ``end`` with the number of their range, a bounded number at once."""
    length = np.maximum(end - start, 0)
    upto = np.cumsum(length)
    cuts = np.searchsorted(upto, np.arange(few, upto[-1] + few, few)) + 1
    for low, high in zip([0, *cuts], cuts):
        n = length[low:high]
        if n.any():
            which = np.repeat(np.arange(low, low + len(n)), n)
            yield which, np.arange(len(which)) + np.repeat(start[low:high] - np.cumsum(n) + n, n)


class _Row(NamedTuple):
    """Points in a narrow band of latitudes, from west to east."""

    points: np.ndarray
    at: np.ndarray  # Their coordinates on the unit sphere.
    lon: np.ndarray
    upto: np.ndarray  # Weight of the points before each one, and of all.
    low: float
    high: float

    def widths(self, lat: np.ndarray, limit: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        """Points of the row closer than the first in longitude are within the squared distance
        ``limit`` of a place at ``lat``, those farther than the second are not."""
        near = np.maximum(0, np.maximum(self.low - lat, lat - self.high))
        far = np.maximum(lat - self.low, self.high - lat)
        ends = np.cos([self.low, self.high])
        largest = 1.0 if self.low < 0 < self.high else ends.max()

        def width(apart: np.ndarray, cos: float, margin: float) -> np.ndarray:
            left = limit / 4 - np.sin(apart / 2) ** 2 + margin
            half = np.sqrt(np.clip(left / np.maximum(np.cos(lat) * cos, 1e-300), 0, 1))
            return np.where(left > 0, 2 * np.arcsin(half), -1.0)

        return width(far, largest, -TIE), width(near, ends.min(), TIE)


def _rows(lat: np.ndarray, lon: np.ndarray, at: np.ndarray, weight: np.ndarray, least: int) -> list[_Row]:
    """The points in rows of about the same number, at least ``least`` of them in each."""
    order = np.argsort(lat, kind="stable")
    shape = (lat[order[-1]] - lat[order[0]]) / max(np.ptp(lon), 1e-9)
    n = int(np.clip(np.sqrt(len(lat) * shape) / 2, 1, max(1, len(lat) // least)))
    rows = []
    for part in np.array_split(order, n):
        ends = lat[part[0]], lat[part[-1]]
        part = part[np.argsort(lon[part], kind="stable")]
        rows.append(_Row(part, at[:, part], lon[part], np.concatenate([[0], np.cumsum(weight[part])]), *ends))
    return rows


def _compare(a_lat: np.ndarray, a_lon: np.ndarray, b_lat: np.ndarray, b_lon: np.ndarray, weight: np.ndarray,
             limit: float, few: int, few_in_all: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For places ``a``: the weight of ``b`` within the squared distance ``limit`` on the unit
    sphere, and the nearest as pairs of positions in ``a`` and ``b``, ties included."""
    west = a_lon[0]
    order = np.argsort((a_lon - west + 180) % 360, kind="stable")
    (a_lat, a_lon), (b_lat, b_lon) = (
        (np.radians(lat), np.radians((lon - west + 180) % 360 - 180))
        for lat, lon in ((a_lat[order], a_lon[order]), (b_lat, b_lon)))
    same = np.arange(len(b_lat))
    widest = _Row(same, same, b_lon, weight, b_lat.min(), b_lat.max()).widths(a_lat, limit)[1].max()
    if np.abs(a_lon).max() + widest > np.pi:  # Windows that reach around the sphere.
        b_lon = np.concatenate([b_lon - 2 * np.pi, b_lon, b_lon + 2 * np.pi])
        same, b_lat, weight = np.tile(same, 3), np.tile(b_lat, 3), np.tile(weight, 3)
    a_at, b_at = (np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
                  for lat, lon in ((a_lat, a_lon), (b_lat, b_lon)))

    def squares(i: np.ndarray, row: _Row, at: np.ndarray) -> np.ndarray:
        total = 0.0
        for a, b in zip(a_at, row.at):
            apart = a.take(i)
            apart -= b.take(at)
            apart *= apart
            total += apart
        return total

    def window(row: _Row, i: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Both ends are the first point not before them, so that a whole circle has no point twice.
        return np.searchsorted(row.lon, a_lon[i] - width), np.searchsorted(row.lon, a_lon[i] + width)

    rows = _rows(b_lat, b_lon, b_at, weight, 1 + few_in_all // len(a_lat))
    hits, best = np.zeros(len(order)), np.full(len(order), limit)
    for row in rows:
        inner, outer = row.widths(a_lat, limit)
        i = np.flatnonzero(outer >= 0)
        if not len(i):
            continue
        start, end = window(row, i, outer[i])
        first, last = window(row, i, np.maximum(inner[i], 0))
        hits[i] += row.upto[last] - row.upto[first]
        twice = np.concatenate([i, i])
        for which, at in _expand(np.concatenate([start, last]), np.concatenate([first, end]), few):
            within = squares(twice.take(which), row, at) <= limit
            hits += np.bincount(twice.take(which[within]), weight.take(row.points.take(at[within])), len(hits))
        # The next to the east and west bound how far the nearest can be.
        at = np.searchsorted(row.lon, a_lon[i])
        for beside in (np.maximum(at - 1, 0), np.minimum(at, len(row.lon) - 1)):
            best[i] = np.minimum(best[i], squares(i, row, beside))
    found = []
    for row in rows:
        outer = row.widths(a_lat, best)[1]
        i = np.flatnonzero(outer >= 0)
        if len(i):
            start, end = window(row, i, outer[i] + MARGIN)
            for which, at in _expand(start, end, few):
                which = i.take(which)
                square = squares(which, row, at)
                firsts = np.flatnonzero(np.diff(which, prepend=-1))
                best[which[firsts]] = np.minimum(best[which[firsts]], np.minimum.reduceat(square, firsts))
                close = square <= best.take(which) + TIE
                found.append((which[close], row.points[at[close]], square[close]))
    if not found:
        i = j = np.zeros(0, int)
    else:
        i, j, square = (np.concatenate(part) for part in zip(*found))
        nearest = square <= best[i] + TIE
        i, j = i[nearest], j[nearest]
    counted = np.zeros(len(order))
    counted[order] = hits
    return counted, order[i], same[j]


def around_points(base: DataFrame, near: DataFrame, radius_km: float, near_key: str | None = None,
                  base_lat: str = "lat", base_lon: str = "lon", near_lat: str = "lat", near_lon: str = "lon",
                  max_abs_lat: float = 60.0, max_abs_lon: float = 180.0,
                  near_by: list[str] | None = None) -> DataFrame:
    """What lies within ``radius_km`` of each distinct place of ``base`` that has anything there.

    Returns ``lat, lon, hits, nearest_km`` and, if ``near_key`` names a column of
    ``near``, ``nearest_key``: that of the nearest row, of several the smallest, null
    last. With ``near_by``, columns of ``near`` with few values, there is a row for each of
    their values. Rows without usable coordinates take no part.
    """
    by = near_by or []
    parts = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a = stored(_places(base, base_lat, base_lon, [], None, max_abs_lat, max_abs_lon).drop("weight"))
    b = stored(_places(near, near_lat, near_lon, by, near_key, max_abs_lat, max_abs_lon))
    copied = a.count() < b.count()
    a, b = (with_cell(places, "lat", "lon", radius_km, max_abs_lat) for places in (a, b))
    if copied:
        a = neighbour_cells(a, radius_km, max_abs_lat)
    else:
        b = neighbour_cells(b, radius_km, max_abs_lat)
    limit = 4 * math.sin(radius_km / EARTH_RADIUS_KM / 2) ** 2
    few, few_in_all = FEW_PAIRS, FEW_IN_ALL
    keys = ["key"] if near_key else []

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lists = {c: batch.column(c)[row].values for c in batch.schema.names if c not in by}
                a_lat, a_lon, b_lat, b_lon, weight = (
                    lists[c].to_numpy() for c in ("alat", "alon", "blat", "blon", "bweight"))
                hits, i, j = _compare(a_lat, a_lon, b_lat, b_lon, weight, limit,
                                      few, few_in_all)
                if len(i):
                    _, first = np.unique(i, return_index=True)
                    once = np.zeros(len(i), np.int64)
                    once[first] = hits[i[first]]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(c).take(pa.array(np.full(len(i), row))) for c in by]
                        + [pa.array(v) for v in (a_lat[i], a_lon[i], once, b_lat[j], b_lon[j])]
                        + [lists[f"b{k}"].take(pa.array(j)) for k in keys],
                        names=[*by, "lat", "lon", "hits", "blat", "blon", *keys])

    blocks = _dealt(_blocks(a, [], "a", parts), "alat", copied, parts)
    near_blocks = _dealt(_blocks(b, by, "b", parts), "blat", not copied, parts)
    pairs = blocks.join(near_blocks, [*CELL, "_share"]).drop(*CELL, "_share")
    types = {f.name: f.dataType.simpleString() for f in b.schema}
    schema = ", ".join([f"`{c}` {types[c]}" for c in by] + ["lat double, lon double, hits bigint, blat double, blon double"]
                       + [f"key {types[k]}" for k in keys])
    found = pairs.mapInArrow(compare, schema).withColumn(
        "km", haversine_km(*[F.col(c) for c in ("lat", "lon", "blat", "blon")]))
    order = F.struct("km", F.col("key").isNull(), "key") if near_key else None
    best = [F.min_by("key", order).alias("nearest_key")] if near_key else []
    return stored(found.groupBy("lat", "lon", *by).agg(
        F.sum("hits").alias("hits"), F.min("km").alias("nearest_km"), *best).filter("hits > 0"))


def _nearest_pair(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray],
                  limit: float) -> tuple[int, int] | None:
    """Positions of a place in ``a`` and one in ``b`` within the squared distance ``limit``, if there are any.

    They are the nearest two unless some are closer than the limit beyond doubt.
    """
    # A few of each are tried first, as crowded neighbours nearly always have a close pair.
    steps = [-(-len(side[0]) // FEW_TRIED) for side in (a, b)]
    (a_lat, a_lon), (b_lat, b_lon) = ([np.radians(v[::step]) for v in side] for side, step in zip((a, b), steps))
    squares = 4 * (np.sin((a_lat[:, None] - b_lat) / 2) ** 2
                   + np.cos(a_lat)[:, None] * np.cos(b_lat) * np.sin((a_lon[:, None] - b_lon) / 2) ** 2)
    i, j = divmod(int(squares.argmin()), len(b_lat))
    if steps == [1, 1] or squares[i, j] < limit * (1 - 1e-6):
        return (i * steps[0], j * steps[1]) if squares[i, j] <= limit * (1 + 1e-6) else None
    _, i, j = _compare(*a, *b, np.ones(len(b[0])), limit * (1 + 1e-6), FEW_PAIRS, FEW_IN_ALL)
    if not len(i):
        return None
    lat, lon, other_lat, other_lon = (np.radians(v) for v in (a[0][i], a[1][i], b[0][j], b[1][j]))
    best = np.argmin(np.sin((lat - other_lat) / 2) ** 2
                     + np.cos(lat) * np.cos(other_lat) * np.sin((lon - other_lon) / 2) ** 2)
    return int(i[best]), int(j[best])


def linked_squares(points: DataFrame, key: str, link_km: float,
                   max_abs_lat: float = 60.0) -> tuple[DataFrame, DataFrame]:
    """Points in squares so small that all in one are within ``link_km`` of each other, and which squares touch.

    Returns ``points`` with ``square``, the smallest ``key`` in the square, and pairs ``u, v`` of
    squares that have two points within ``link_km``. So chains of points are chains of squares,
    and no pairs of points are listed. ``points`` has usable ``lat`` and ``lon`` and a unique ``key``.
    """
    angle = link_km / EARTH_RADIUS_KM
    n_lon = math.ceil(360 / (math.degrees(angle) / math.sqrt(2) * (1 - 1e-6)))
    side = 360 / n_lon
    s = math.sin(angle / 2) / math.cos(math.radians(max_abs_lat))
    across = n_lon // 2 if s >= 1 else min(n_lon // 2, math.floor(math.degrees(2 * math.asin(s)) / side) + 1)
    up = math.floor(math.degrees(angle) / side) + 1
    placed = points.withColumns({
        CELL[0]: F.floor((F.col("lat") + 90.0) / side).cast("bigint"),
        CELL[1]: F.pmod(F.floor((F.col("lon") + 180.0) / side).cast("bigint"), F.lit(n_lon))})
    squares = stored(placed.groupBy(*CELL).agg(F.min(key).alias("square")))
    placed = stored(placed.join(squares, CELL))
    places = placed.select(*CELL, "square", "lat", "lon").distinct()
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(_blocks(places, ["square"], "", parts))
    around = F.array(*[F.struct((F.col(CELL[0]) + i).alias(CELL[0]), F.pmod(F.col(CELL[1]) + j, F.lit(n_lon)).alias(CELL[1]))
                       for i in range(up + 1) for j in range(-across, across + 1) if (i, j) > (0, 0)])
    a = blocks.select(F.inline(F.array_distinct(around)), F.col("square").alias("u"),
                      F.col("lat").alias("alat"), F.col("lon").alias("alon"))
    b = blocks.select(*CELL, F.col("square").alias("v"), F.col("lat").alias("blat"), F.col("lon").alias("blon"))
    limit = 4 * math.sin(angle / 2) ** 2

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            columns = [batch.column(c) for c in ("alat", "alon", "blat", "blon")]
            for row in range(batch.num_rows):
                alat, alon, blat, blon = (c[row].values.to_numpy() for c in columns)
                pair = _nearest_pair((alat, alon), (blat, blon), limit)
                if pair:
                    i, j = pair
                    found.append((row, alat[i], alon[i], blat[j], blon[j]))
            if found:
                rows, *ends = zip(*found)
                rows = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("u").take(rows), batch.column("v").take(rows), *[pa.array(v) for v in ends]],
                    names=["u", "v", "alat", "alon", "blat", "blon"])

    kind = points.schema[key].dataType.simpleString()
    met = (a.join(b, CELL).filter("u <> v").select("u", "v", "alat", "alon", "blat", "blon")
           .mapInArrow(closest, f"u {kind}, v {kind}, alat double, alon double, blat double, blon double"))
    near = haversine_km(*[F.col(c) for c in ("alat", "alon", "blat", "blon")]) <= link_km
    return placed.drop(*CELL), met.filter(near).select("u", "v")
