"""Distance join: every pair of points from two tables lying within a radius.

Instead of comparing all pairs, points are placed in grid cells at least one
radius high and wide. Each point of the ``near`` side is copied to its 3 x 3
cell neighbourhood and joined to the ``base`` side on the cell, then the exact
haversine distance filters the candidates. Cell width grows with latitude so
the neighbourhood always covers the radius for ``|lat| <= max_abs_lat``;
longitudes wrap at the antimeridian.

Two join strategies, chosen by a checked size:

* when the ``near`` side has at most ``broadcast_rows`` usable points, it is
  broadcast once and each ``base`` row probes its nine neighbour cells where
  it lies, spread evenly over the partitions, so dense areas cause no skew;
* otherwise both sides are shuffled on the cell. Dense areas would put all
  their candidate pairs in one task, and such a partition is small in bytes,
  so adaptive skew handling would not notice it. The work of each cell (base
  points times nearby points) is counted first, and cells above
  ``max_cell_work`` are split into salt buckets: base points are spread over
  the buckets by a hash and the nearby points are copied to every bucket of
  their cell.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepack.functions.geo import EARTH_RADIUS_KM, haversine_km, usable_point


def grid_spec(radius_km: float, max_abs_lat: float) -> tuple[float, int, float, int]:
    """Cell height and count in latitude, width and count in longitude."""
    delta = radius_km / EARTH_RADIUS_KM * (1 + 1e-6)
    h_min = math.degrees(delta)
    s = math.sin(delta / 2) / math.cos(math.radians(max_abs_lat))
    w_min = 360.0 if s >= 1 else math.degrees(2 * math.asin(s))
    n_lat = max(1, int(180.0 // h_min))
    n_lon = max(1, int(360.0 // w_min))
    return 180.0 / n_lat, n_lat, 360.0 / n_lon, n_lon


def with_cell(df: DataFrame, lat: str, lon: str, radius_km: float,
              max_abs_lat: float) -> DataFrame:
    h, _, w, n_lon = grid_spec(radius_km, max_abs_lat)
    return df.withColumns({
        "_cell_lat": F.floor((F.col(lat) + 90.0) / h).cast("bigint"),
        "_cell_lon": F.pmod(F.floor((F.col(lon) + 180.0) / w).cast("bigint"), F.lit(n_lon)),
    })


def neighbour_cells(df: DataFrame, radius_km: float, max_abs_lat: float) -> DataFrame:
    """Copy each row to the cells of its 3 x 3 neighbourhood (fewer where cells repeat)."""
    _, _, _, n_lon = grid_spec(radius_km, max_abs_lat)
    cells = F.array_distinct(F.array(*[
        F.struct((F.col("_cell_lat") + dl).alias("la"),
                 F.pmod(F.col("_cell_lon") + dm, F.lit(n_lon)).alias("lo"))
        for dl in (-1, 0, 1) for dm in (-1, 0, 1)]))
    return (df.withColumn("_nb", F.explode(cells))
              .withColumn("_cell_lat", F.col("_nb.la"))
              .withColumn("_cell_lon", F.col("_nb.lo"))
              .drop("_nb"))


# Candidate pairs one task evaluates at most in a dense cell before the cell is split.
MAX_CELL_WORK = 2_000_000
# Usable near-side points up to which the near side is broadcast (a few tens of MB).
BROADCAST_ROWS = 200_000

CELL = ["_cell_lat", "_cell_lon"]


def salted(b: DataFrame, n: DataFrame, max_cell_work: int) -> tuple[DataFrame, DataFrame]:
    """Give both sides a ``_salt`` so no (cell, salt) holds more than ``max_cell_work`` pairs."""
    work = (b.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_nb"))
             .join(n.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_nn")), CELL)
             .withColumn("_salts", F.ceil(F.col("_nb") * F.col("_nn") / F.lit(max_cell_work)))
             .filter(F.col("_salts") > 1)
             .select(*CELL, F.col("_salts").cast("int").alias("_salts")))
    row_hash = F.xxhash64(*[F.col(c) for c in b.columns if c not in CELL])
    b2 = (b.join(work, CELL, "left")
           .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                       .otherwise(F.pmod(row_hash, F.col("_salts")).cast("int")))
           .drop("_salts"))
    n2 = (n.join(work, CELL, "left")
           .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
           .drop("_salts"))
    return b2, n2


def pairs_within(base: DataFrame, near: DataFrame, radius_km: float,
                 base_lat: str = "lat", base_lon: str = "lon",
                 near_lat: str = "n_lat", near_lon: str = "n_lon",
                 max_abs_lat: float = 60.0, max_abs_lon: float = 180.0, distance_col: str = "distance_km",
                 max_cell_work: int = MAX_CELL_WORK,
                 broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """All (base, near) pairs with haversine distance <= ``radius_km``.

    Column names of the two sides must differ. Rows whose coordinates are
    missing or beyond ``max_abs_lat`` or ``max_abs_lon`` never pair. ``near`` should be the
    smaller side: it is the one copied to nine cells. Counting the usable
    ``near`` points (one pass) decides between the broadcast and the salted
    shuffle join; ``broadcast_rows=0`` always shuffles.
    """
    b = with_cell(base.filter(usable_point(F.col(base_lat), F.col(base_lon), max_abs_lat, max_abs_lon)),
                  base_lat, base_lon, radius_km, max_abs_lat)
    near_usable = near.filter(usable_point(F.col(near_lat), F.col(near_lon), max_abs_lat, max_abs_lon))
    n = with_cell(near_usable, near_lat, near_lon, radius_km, max_abs_lat)
    if broadcast_rows > 0 and near_usable.count() <= broadcast_rows:
        # Each near point is broadcast once; every base row probes its nine
        # neighbour cells in place, so nothing is copied over the network
        # nine times. Pair work is CPU-bound and far larger than the rows'
        # bytes, so the probe side is spread evenly over all shuffle
        # partitions rather than left to size-based coalescing.
        parts = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        probes = neighbour_cells(b.repartition(parts), radius_km, max_abs_lat)
        joined = probes.join(F.broadcast(n), CELL, "inner")
    else:
        n = neighbour_cells(n, radius_km, max_abs_lat)
        b, n = salted(b, n, max_cell_work)
        joined = b.join(n, CELL + ["_salt"], "inner")
    d = haversine_km(F.col(base_lat), F.col(base_lon), F.col(near_lat), F.col(near_lon))
    return (joined.withColumn(distance_col, d)
                  .filter(F.col(distance_col) <= F.lit(radius_km))
                  .drop(*[c for c in CELL + ["_salt"] if c in joined.columns]))
