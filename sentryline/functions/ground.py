"""Distances on the ground, and square cells of a given side in which to look for near points.

A cell has a row, counted from the equator, and a column.  Each row has as many
columns as keep its cells no wider than the side, so any two points of a cell are
less than ``sqrt(2)`` sides apart, at every latitude.  Columns close the circle:
the last one lies beside the first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two points in degrees."""
    def half_square(a: Column, b: Column) -> Column:
        sine = F.sin(F.radians(a - b) / 2)
        return sine * sine

    chord = half_square(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_square(lon, other_lon)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _row_degrees(side_km: float) -> float:
    return math.degrees(side_km / EARTH_RADIUS_KM)


def _columns(row: Column, side_km: float) -> Column:
    """Number of cells in a row, by its edge nearest to the equator, where it is widest."""
    edge = F.when(row >= 0, row).otherwise(-row - 1) * F.lit(_row_degrees(side_km))
    return F.greatest(F.ceil(F.cos(F.radians(edge)) * F.lit(360 / _row_degrees(side_km))), F.lit(1)).cast("bigint")


def cell(lat: Column, lon: Column, side_km: float) -> Column:
    """The cell that holds a point, as one number."""
    row = F.floor(lat / F.lit(_row_degrees(side_km))).cast("bigint")
    columns = _columns(row, side_km)
    return _number(row, F.pmod(F.floor(lon / 360 * columns).cast("bigint"), columns))


def _number(row: Column, column: Column) -> Column:
    return F.shiftleft(row, 32) + column


def cells_in_reach(lat: Column, lon: Column, reach_km: float, side_km: float) -> Column:
    """An array of the cells that points within ``reach_km`` can lie in."""
    degrees, step = math.degrees(reach_km / EARTH_RADIUS_KM) * (1 + 1e-9), _row_degrees(side_km)
    rows = F.sequence(F.floor((lat - F.lit(degrees)) / F.lit(step)), F.floor((lat + F.lit(degrees)) / F.lit(step)))
    # The circle's reach in longitude; one that holds a pole reaches around the earth.
    ratio = F.lit(math.sin(math.radians(degrees))) / F.cos(F.radians(lat))
    wide = F.when(F.abs(lat) + F.lit(degrees) < 90, F.degrees(F.asin(F.least(ratio, F.lit(1.0))))).otherwise(180.0)

    def of_row(row: Column) -> Column:
        columns = _columns(row, side_km)
        first = F.floor((lon - wide) / 360 * columns).cast("bigint")
        last = F.least(F.floor((lon + wide) / 360 * columns).cast("bigint"), first + columns - 1)
        return F.transform(F.sequence(first, last), lambda c: _number(row, F.pmod(c, columns)))

    return F.flatten(F.transform(rows, of_row))
