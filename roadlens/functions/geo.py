"""Map-grid binning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grid_bin(coordinate: Column | str, decimals: int = 2) -> Column:
    """The centre of the grid cell a coordinate falls in: the value rounded to
    ``decimals`` places, halves away from zero, judged on the decimal text of
    the double (so 1.005 gives 1.01). Null stays null and NaN stays NaN."""
    c = F.col(coordinate) if isinstance(coordinate, str) else coordinate
    return F.round(c, decimals)


EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Kilometres between two positions in degrees, along a sphere (haversine)."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.sin(half_lat) * F.sin(half_lat) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lon) * F.sin(half_lon)
    return F.asin(F.least(F.lit(1.0), F.sqrt(h))) * (2 * EARTH_RADIUS_KM)


def earth_point(lat: Column, lon: Column) -> list[Column]:
    """x, y and z in kilometres of a position on the sphere. No two points differ by
    more in one of them than their distance, also across the date line and the poles."""
    a, b = F.radians(lat), F.radians(lon)
    return [F.cos(a) * F.cos(b) * EARTH_RADIUS_KM, F.cos(a) * F.sin(b) * EARTH_RADIUS_KM, F.sin(a) * EARTH_RADIUS_KM]


def cell_of(lat: Column, lon: Column, side_km: float) -> Column:
    """The cube of ``side_km`` in space that holds a position."""
    return F.struct(*[F.floor(c / side_km).alias(name) for name, c in zip("xyz", earth_point(lat, lon))])


#: Cells along each axis that numbers of 64 bits can tell apart.
CELLS_NUMBERED = 1 << 21


def cell_number(cell: Column) -> Column:
    """One number for a cell, which is cheaper to move and compare than its three.
    Cells that share one lie at least ``CELLS_NUMBERED`` cells apart."""
    x, y, z = [F.pmod(cell[c], F.lit(CELLS_NUMBERED)) for c in "xyz"]
    return (x * CELLS_NUMBERED + y) * CELLS_NUMBERED + z


def cells_within(lat: Column, lon: Column, reach_km: float, side_km: float) -> Column:
    """The cubes that hold every position up to ``reach_km`` away, as an array."""
    # A hair more than the reach, so that rounding loses no position at its very end.
    reach = reach_km * (1 + 1e-6) + 1e-6
    x, y, z = [F.sequence(F.floor((c - reach) / side_km), F.floor((c + reach) / side_km)) for c in earth_point(lat, lon)]
    return F.flatten(F.transform(x, lambda i: F.flatten(F.transform(y, lambda j: F.transform(
        z, lambda k: F.struct(i.alias("x"), j.alias("y"), k.alias("z")))))))
