"""Reproducible uniform draws from a seed, a salt and a row key.

``u = int(first 13 hex digits of md5("seed:salt:key"), 16) / 2**52`` lies in
[0, 1) and depends only on its inputs, never on partitioning or file order.
Different salts give independent draws for the same row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, salt: str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
            / F.lit(float(2 ** 52)))


def choose(labels: list[str], u: Column) -> Column:
    """Pick one label uniformly with a draw ``u`` in [0, 1)."""
    idx = (F.floor(u * F.lit(len(labels))) + F.lit(1)).cast("int")
    return F.element_at(F.array(*[F.lit(x) for x in labels]), idx)


def jitter(center: Column, u: Column, radius: float) -> Column:
    """Centre plus noise uniform in [-radius, radius)."""
    return center + (F.lit(2.0) * u - F.lit(1.0)) * F.lit(radius)
