"""Web-Mercator pixel cells for density layers and marker clusters.

With ``W = 256 * 2**zoom`` world pixels, longitude maps to
``x = (lon + 180) / 360 * W`` and latitude, clamped to the Mercator limit,
to ``y = (1 - asinh(tan(lat)) / pi) / 2 * W``.  A cell is
``(floor(x / cell_px), floor(y / cell_px))``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MERCATOR_LIMIT = 85.0511


def world_pixels(zoom) -> Column:
    z = zoom if isinstance(zoom, Column) else F.lit(int(zoom))
    return F.lit(256.0) * F.pow(F.lit(2.0), z)


def pixel_x(lon: Column, zoom) -> Column:
    return (lon + F.lit(180.0)) / F.lit(360.0) * world_pixels(zoom)


def pixel_y(lat: Column, zoom) -> Column:
    clamped = F.least(F.greatest(lat, F.lit(-MERCATOR_LIMIT)), F.lit(MERCATOR_LIMIT))
    return ((F.lit(1.0) - F.asinh(F.tan(F.radians(clamped))) / F.lit(math.pi))
            / F.lit(2.0) * world_pixels(zoom))


def cell_x(lon: Column, zoom, cell_px: int) -> Column:
    return F.floor(pixel_x(lon, zoom) / F.lit(float(cell_px))).cast("bigint")


def cell_y(lat: Column, zoom, cell_px: int) -> Column:
    return F.floor(pixel_y(lat, zoom) / F.lit(float(cell_px))).cast("bigint")
