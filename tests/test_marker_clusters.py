"""Distance-based marker clusters on made-up reports a few pixels apart."""

import json
import math

from landing import land, messages
from sentryline.plans.maps import greedy_marker_clusters

RADIUS = 80


def place(x: float, y: float, zoom: int) -> dict:
    """Coordinates of a world pixel."""
    size = 256 * 2 ** zoom
    return {"longitude": x / size * 360 - 180,
            "latitude": math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * y / size))))}


def clusters(spark, folder, points, zoom=5):
    table = messages([("City", "2024-01-01 00:00:00")] * len(points))
    values = [json.dumps(place(x + 0.5, y + 0.5, zoom)).encode() for x, y in points]
    land(f"{folder}/report_messages.parquet", [table.set_column(1, "value", [values])])
    rows = greedy_marker_clusters(spark, folder, [zoom], RADIUS).collect()
    return {(r["seed_x"], r["seed_y"]): r["reports"] for r in rows}


def test_markers_join_across_cell_borders(spark, scratch):
    found = clusters(spark, scratch, [(4079, 4000), (4080, 4000), (4080, 4000), (4300, 4000)])
    assert sorted(found.values()) == [1, 3]


def test_seeds_keep_apart_and_cover_all_markers(spark, scratch):
    points = [(4000 + i * 37 % 500, 4000 + i * 91 % 430) for i in range(400)]
    found = clusters(spark, scratch, points)
    assert sum(found.values()) == len(points)
    assert all(math.dist(a, b) > RADIUS for a in found for b in found if a != b)
    expected = dict.fromkeys(found, 0)
    for point in points:
        nearest = min(found, key=lambda seed: (math.dist(seed, point) ** 2, seed))
        assert math.dist(nearest, point) <= RADIUS
        expected[nearest] += 1
    assert found == expected
