"""Confirmed and crowded reports against a comparison of all pairs, on made-up points."""

import datetime as dt
import math
import random

import pytest

from sentryline.plans import nearby

START = dt.datetime(2025, 6, 1)
# Centres at usual latitudes, at the date line, and close to a pole.
CENTRES = [(28.6, 77.2), (0.0, 180.0), (-33.9, 151.2), (89.99, 10.0)]


def km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(h, 1)))


def made_points(n, spread_km, seed):
    rng = random.Random(seed)
    points = []
    for k in range(n):
        lat, lon = CENTRES[k % len(CENTRES)]
        north, east = (rng.gauss(0, spread_km / 111.2) for _ in range(2))
        lat = min(lat + north, 90.0)
        lon = lon + east / max(math.cos(math.radians(lat)), 1e-4)
        points.append((lat, (lon + 180) % 360 - 180))
    return points


@pytest.mark.parametrize("spread_km", [0.4, 3])
def test_confirmed(spark, spread_km):
    rng = random.Random(5)
    rows = [("t", 0, k, START + dt.timedelta(seconds=rng.randint(0, 5400)), "Delhi", lat, lon,
             rng.choices(["cctv", "police", "sos", "other"], [20, 4, 1, 1])[0])
            for k, (lat, lon) in enumerate(made_points(900, spread_km, 1))]
    rows += [("t", 1, 0, START, "Delhi", 10.0, 10.0, "sos"), ("t", 1, 1, START + dt.timedelta(minutes=10), "Pune", 10.0, 10.0, "cctv"),
             ("t", 1, 2, START + dt.timedelta(minutes=10, microseconds=1), "Pune", 10.0, 10.0, "police")]
    expected = {}
    for a in rows:
        by = {b[7] for b in rows if b[7] != a[7] and abs(b[3] - a[3]) <= dt.timedelta(minutes=10) and km(a[5:7], b[5:7]) <= 1}
        if by:
            expected[a[:3]] = sorted(by)
    reports = spark.createDataFrame(rows, "topic string, partition int, offset bigint, event_time timestamp, city string, "
                                          "latitude double, longitude double, source_class string")
    found = {tuple(r)[:3]: r["confirmed_by"] for r in nearby.confirmed(reports, 1.0, 10).collect()}
    assert found == expected
    assert expected["t", 1, 0] == ["cctv"] and 100 < len(expected)


def plain_areas(points, reach, least):
    near = [[j for j, q in enumerate(points) if km(p, q) <= reach] for p in points]
    core = {i for i, js in enumerate(near) if len(js) >= least}
    seen, areas = set(), set()
    for i in sorted(core):
        if i in seen:
            continue
        area, waiting = set(), [i]
        while waiting:
            k = waiting.pop()
            if k not in area:
                area.add(k)
                waiting += [j for j in near[k] if j in core]
        seen |= area
        reports = {j for k in area for j in near[k]}
        lats, lons = zip(*(points[k] for k in area))
        areas.add((i, len(area), len(reports), min(lats), max(lats), min(lons), max(lons)))
    return areas


@pytest.mark.parametrize("spread_km,least", [(0.5, 10), (1.5, 10), (3, 3), (3, 1)])
def test_dense_areas(spark, spread_km, least):
    points = made_points(800, spread_km, 2) + [(12.0, 12.0)] * 12 + [(12.0 + 0.0044, 12.0)] * 12 + [(12.0 + 0.0092, 12.0)] * 3
    reports = spark.createDataFrame([("t", 0, k, lat, lon) for k, (lat, lon) in enumerate(points)],
                                    "topic string, partition int, offset bigint, latitude double, longitude double")
    found = nearby.dense_areas(reports, 0.5, least)
    assert found.columns == ["topic", "partition", "offset", "core_reports", "reports", "min_lat", "max_lat", "min_lon", "max_lon"]
    expected = plain_areas(points, 0.5, least)
    assert {tuple(r)[2:] for r in found.collect()} == expected and len(expected) > 1
