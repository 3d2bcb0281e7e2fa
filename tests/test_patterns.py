"""Hotspots, rate shifts, linked surges and source states against plain calculations, on made-up rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import NormalDist, pstdev

import pytest

from sentryline import model
from sentryline.plans import helpline, maps, surges

START = dt.datetime(2025, 5, 4)
MINUTE, HOUR = dt.timedelta(minutes=1), dt.timedelta(hours=1)


def test_hot_cells(spark):
    rng = random.Random(1)
    counts = {(x, y): rng.randint(1, 9) for x in range(-15, 15) for y in range(15) if rng.random() < 0.7}
    counts |= {(x, y): 60 for x in (3, 4) for y in (5, 6)} | {(100, 100): 70, (200, 200): 90}
    n, m, s = len(counts), sum(counts.values()) / len(counts), pstdev(counts.values())
    expected = {}
    for x, y in counts:
        near = [counts[p] for p in ((x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)) if p in counts]
        score = (sum(near) - len(near) * m) / (s * math.sqrt(len(near) * (n - len(near)) / (n - 1)))
        if n * NormalDist().cdf(-score) < 0.05:
            expected[x, y] = (counts[x, y], sum(near), pytest.approx(score))
    cells = spark.createDataFrame([(*c, k) for c, k in counts.items()], "cell_x bigint, cell_y bigint, reports bigint")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in maps.hot_cells(cells, 0.05).collect()}
    assert found == expected and (4, 5) in expected and (200, 200) in expected and len(expected) < 40


@pytest.mark.parametrize("rows", [[], [(1, 1, 5)], [(1, 1, 5), (1, 2, 5)], [(1, 1, 5), (9, 9, 5), (20, 1, 5)], [(1, 1, 5), (1, 2, 6)]])
def test_no_hot_cells(spark, rows):
    cells = spark.createDataFrame(rows, "cell_x bigint, cell_y bigint, reports bigint")
    assert maps.hot_cells(cells, 0.05).collect() == []


def plain_shift(counts, least):
    usual = [sum(counts[h::24]) / len(counts[h::24]) for h in range(24)]
    x = [c - usual[h % 24] for h, c in enumerate(counts)]
    best = None
    for h in range(least, len(x) - least + 1):
        sides = x[:h], x[h:]
        means = [sum(s) / len(s) for s in sides]
        v = sum((a - m) ** 2 for s, m in zip(sides, means) for a in s) / (len(x) - 2)
        score = abs(means[1] - means[0]) / math.sqrt(v * (1 / h + 1 / (len(x) - h))) if v > 1e-12 else 0
        if best is None or round(score, 8) > round(best[1], 8):
            best = h, score
    return best


def test_rate_shifts(spark):
    rng = random.Random(2)
    hours = 24 * 21 + 5
    cities = {"steady": lambda h: rng.randint(0, 4), "more": lambda h: rng.randint(0, 4) + 2 * (h >= 300) + h % 24 // 12,
              "fewer": lambda h: rng.randint(3, 6) - 3 * (h >= 200), "early": lambda h: 5 if h < 100 else 0, "same": lambda h: 1 + h % 24 // 20}
    counts = {city: [calls(h) for h in range(hours)] for city, calls in cities.items()}
    counts["more"][0] = counts["more"][-1] = 1
    rows = [(k, START + h * HOUR + k % 3600 * dt.timedelta(seconds=1), city) for city, per_hour in counts.items()
            for h, n in enumerate(per_hour) for k in range(n)] + [(0, START - 99 * HOUR, None)]
    found = helpline.rate_shifts(spark.createDataFrame(rows, "call_id bigint, called_at timestamp, city string"), 168, 5.0)
    expected = {}
    for city, per_hour in counts.items():
        h, score = plain_shift(per_hour, 168)
        if score > 5:
            expected[city] = tuple(map(pytest.approx, (sum(per_hour[:h]) / h, sum(per_hour[h:]) / (hours - h), score))), START + h * HOUR
    assert {r["city"]: (tuple(r)[2:], r["shift_hour"]) for r in found.collect()} == expected
    assert set(expected) == {"more", "fewer", "early"}


def test_linked_surges(spark):
    rng = random.Random(3)
    critical = {("A", m) for m in range(0, 3000, 97)} | {("B", m + rng.randint(1, 10)) for m in range(0, 2000, 97)}
    critical |= {(rng.choice("CDA"), rng.randrange(3000)) for _ in range(200)} | {(None, m) for m in range(0, 3000, 97)}
    rows = [(START + m * MINUTE, city, model.CRITICAL) for city, m in critical]
    rows += [(START - 5 * MINUTE, "A", model.MODERATE), (START + 3100 * MINUTE, "B", model.MODERATE)]
    by_city = defaultdict(set)
    for city, m in critical:
        if city:
            by_city[city].add(m)
    expected = {}
    for a in by_city:
        for b in set(by_city) - {a}:
            ahead = [m for m in range(-5, 3101) if by_city[b] & set(range(m + 1, m + 11))]
            followed, chance = len(by_city[a] & set(ahead)), len(ahead) / 3106
            usual = len(by_city[a]) * chance
            if followed >= 3 and followed - usual > 3 * math.sqrt(usual * (1 - chance)):
                expected[a, b] = (len(by_city[a]), followed, pytest.approx(usual), pytest.approx(followed / usual))
    alerts = spark.createDataFrame(rows, "window_start timestamp, city string, threat_level string")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in surges.linked_surges(alerts, 10, 3.0, 3).collect()} == expected
    assert ("A", "B") in expected and ("B", "A") not in expected
    assert surges.linked_surges(alerts.limit(0), 10, 3.0, 3).collect() == []


def test_last_reports_before(spark):
    rng = random.Random(4)
    reports = [(START + rng.randint(0, 200) * dt.timedelta(seconds=30), START + rng.randint(0, 9) * HOUR, "t", 0, k,
                rng.choice(["A", "B", None]), rng.choice(["s1", "s2", "S1", "x", None]), rng.random(), None) for k in range(300)]
    critical = [(START + m * MINUTE, city) for m, city in [(0, "A"), (20, "A"), (20, None), (21, "B"), (500, "B")]]
    sources = ["s1", "s2", "silent"]
    expected = []
    for when, city in critical:
        for source in sources:
            r = max((r for r in reports if r[6] == source and r[0] < when), default=[None] * 9, key=lambda r: r[:5])
            expected.append((when, city, source, r[0], r[5], r[7], r[8], r[0] and (when - r[0]).total_seconds()))
    found = surges.last_reports_before(
        spark.createDataFrame(critical, "window_start timestamp, city string"),
        spark.createDataFrame(reports, "event_time timestamp, arrival_time timestamp, topic string, partition int, offset bigint, "
                                       "city string, source_id string, latitude double, longitude double"),
        spark.createDataFrame([(s,) for s in sources], "source_id string"))
    assert Counter(tuple(r) for r in found.collect()) == Counter(expected)
