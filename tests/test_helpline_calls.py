"""Callers' places and call forecasts against plain calculations, on made-up calls."""

import datetime as dt
import math
import random
import unicodedata

import pytest

from sentryline.operators.similar import near_texts, possible_pairs
from sentryline.plans import helpline

START = dt.datetime(2025, 5, 4)
HOUR = dt.timedelta(hours=1)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_near_texts(spark, most):
    rng = random.Random(most)
    texts, names = ({"".join(rng.choices("abā😀", k=rng.randint(0, 9))) for _ in range(150)} for _ in range(2))
    found = near_texts(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"),
                       spark.createDataFrame([(n,) for n in [*names, None]], "name string"), most).collect()
    expected = {(t, n, d) for t in texts for n in names if (d := edits(t, n)) <= most}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_callers_are_located(spark):
    rng = random.Random(7)
    stems = ["Orlagaon", "Orlagan", "Velyata", "Hālsel", "Hālsela", "Ox", "Purpa Marna"]
    places = [(k, rng.choice(stems), rng.choice("AB"), float(k), -float(k)) for k in range(12)]

    def typed():
        text = list(rng.choice(stems))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(["", "x", "aa"])
        return rng.choice([str.upper, str, lambda t: f" {t}\n", lambda t: unicodedata.normalize("NFD", t)])("".join(text))

    calls = [(k, START, rng.choice(["A", "B", "C", None]), rng.choice([typed(), typed(), typed(), None, "", " "])) for k in range(300)]

    def plain(text):
        return unicodedata.normalize("NFC", text or "").strip().lower()

    expected = {}
    for call, _, city, text in calls:
        near = [(edits(plain(text), plain(p[1])), p[2] != city, p) for p in places] if plain(text) else []
        least = min(near, default=(9,))[0]
        best = [n for n in near if n[0] == least]
        p = min(best)[2] if least <= 2 else None
        expected[call] = (p[0], p[1], p[3], p[4], least, len(best)) if p else (None, None, None, None, None, 0)
    called = spark.createDataFrame(calls, "call_id bigint, called_at timestamp, city string, place_text string")
    known = spark.createDataFrame(places, "locality_id bigint, name string, city string, lat double, lon double")
    found = helpline.locate_calls(called, known, 2)
    assert found.columns == ["call_id", "locality_id", "name", "lat", "lon", "distance", "candidates"]
    rows = found.collect()
    assert len(rows) == 300 and {r["call_id"]: tuple(r)[1:] for r in rows} == expected
    assert {r["distance"] for r in rows} == {0, 1, 2, None}
    assert [r["candidates"] for r in helpline.locate_calls(called, known.limit(0), 2).collect()] == [0] * 300
    assert helpline.locate_calls(called.limit(0), known, 2).collect() == []


def test_forecasts(spark):
    rng = random.Random(8)
    hours = 24 * 28

    def called(city, h):
        rate = {"busy": 6, "quiet": 2}[city] * (1 + 0.8 * math.sin(h % 24 / 24 * 2 * math.pi)) * (1.3 if h // 24 % 7 > 4 else 0.9)
        return sum(rng.random() < rate / 20 for _ in range(20))

    counts = {(c, h): called(c, h) for c in ("busy", "quiet") for h in range(hours)}
    counts["busy", 0] = counts["busy", hours - 1] = 1
    split = hours - 168

    def forecast(counts):
        rows = [(START + h * HOUR, city) for (city, h), n in counts.items() for _ in range(n)] + [(START, None)]
        found = helpline.forecast_calls(spark.createDataFrame(rows, "called_at timestamp, city string")).collect()
        return {(r["city"], (r["hour_start"] - START) // HOUR): (r["forecast"], r["calls"]) for r in found}, len(found)

    found, rows = forecast(counts)
    assert rows == len(found) and set(found) == {(c, h) for c in ("busy", "quiet") for h in range(split, hours + 168)}
    past = {k: v for k, v in found.items() if k[1] < hours}
    assert {k: v[1] for k, v in past.items()} == {k: counts[k] for k in past}
    assert all(v[1] is None for k, v in found.items() if k[1] >= hours) and min(v[0] for v in found.values()) >= 0
    mean = {c: sum(counts[c, h] for h in range(split)) / split for c in ("busy", "quiet")}
    assert sum((n - f) ** 2 for f, n in past.values()) < 0.7 * sum((n - mean[c]) ** 2 for (c, _), (_, n) in past.items())
    # Later calls, those of a new city included, don't change what was forecast before them.
    changed, _ = forecast({k: n + (k[1] >= split) * 3 for k, n in counts.items()} | {("new", split + 5): 4})
    assert all(changed[k][0] == pytest.approx(v[0]) for k, v in past.items())
    assert changed["new", split][0] == 0 and changed["new", hours][0] > 0


def test_no_calls_no_forecasts(spark):
    assert helpline.forecast_calls(spark.createDataFrame([], "called_at timestamp, city string")).collect() == []


def test_names_that_end_alike_do_not_all_meet(spark):
    """Long texts and short ones find their names, and a shared ending alone makes no pair to compare."""
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdefghij", k=5)) + " Colony" for _ in range(300)] + ["x" * 60 + "y" * 60]
    typed = [n[:2] + n[3:] for n in names[:50]] + ["x" * 59 + "y" * 61]
    texts = spark.createDataFrame([(t,) for t in sorted(set(typed))], "text string")
    known = spark.createDataFrame([(n,) for n in sorted(set(names))], "name string")
    expected = {(t, n, d) for t in set(typed) for n in set(names) if (d := edits(t, n)) <= 2}
    assert {tuple(r) for r in near_texts(texts, known, 2).collect()} == expected
    assert possible_pairs(texts, known, 2).distinct().count() < 10 * len(typed)
    assert ("x" * 59 + "y" * 61, names[-1], 1) in expected
