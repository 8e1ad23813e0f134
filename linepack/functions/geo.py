"""Great-circle distance and grid cells for point data."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371.0088 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def usable_point(lat: Column, lon: Column, max_abs_lat: float = 60.0,
                 max_abs_lon: float = 180.0) -> Column:
    """Coordinates that the distance jobs accept."""
    return (lat.isNotNull() & lon.isNotNull() & (F.abs(lat) <= max_abs_lat)
            & (F.abs(lon) <= max_abs_lon))


def grid_cell(coord: Column, cell_deg: float) -> Column:
    """Integer index of the ``cell_deg``-wide band holding ``coord``."""
    return F.floor(coord / F.lit(cell_deg)).cast("bigint")
