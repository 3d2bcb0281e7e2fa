"""Packing of groups, and shards as written, on made-up rows."""

import random
from collections import Counter, defaultdict

import pytest

from sentryline.llm import sharding


def best_fit(sizes, capacity):
    """Plain packing: each group, the largest first, into the fullest shard with room."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= size]
        if fitting:
            k = min(fitting, key=lambda k: (rooms[k], k))
        else:
            k = len(rooms)
            rooms.append(capacity)
        rooms[k] -= size
    return rooms


@pytest.mark.parametrize("seed", range(5))
def test_packs_like_a_search_over_all_shards(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 2, 3, 7, 20, rng.randint(1, 90)]) for _ in range(500)]
    placed, left_over = sharding.pack(sorted(Counter(sizes).items(), reverse=True), 100)
    rooms = defaultdict(lambda: 100)
    for size, shard, groups in placed:
        rooms[shard] -= size * groups
    assert left_over == 0 and Counter(rooms.values()) == Counter(best_fit(sizes, 100))


def test_even_shards_with_a_group_above_the_share():
    placed = sharding.pack_evenly([(1000, 1), (10, 30), (1, 20)], 5)
    totals = Counter()
    for size, shard, groups in placed:
        totals[shard] += size * groups
    assert sorted(totals.values()) == [80, 80, 80, 80, 1000]


def test_shards_hold_everything_once(spark, scratch):
    rng = random.Random(2)
    texts = [None, "", "é" * 50_000] + ["copy"] * 3000 + [rng.choice("abcß") * rng.randint(1, 60) for _ in range(900)]
    rows = [(i % 3500 if i else None, text, "own", -i, {"a": i}) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string, _k1 int, more map<string,int>")
    written = sharding.write_shards(sharding.assign_shards(docs, shards=3), f"{scratch}/shards")
    assert set(written.columns) == {"doc_id", "text", "_k1", "more", "shard", "slot"}
    found = written.collect()
    assert sorted((repr(r["doc_id"]), r["text"] or "", r["_k1"], r["more"]["a"]) for r in found) == sorted(
        (repr(r[0]), r[1] or "", r[3], r[4]["a"]) for r in rows)
    homes, slots = defaultdict(set), defaultdict(list)
    for r in found:
        homes[r["text"] or ""].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(len(shards) == 1 for shards in homes.values())
    assert sorted(slots) == [0, 1, 2] and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fixed_capacity(spark):
    docs = spark.createDataFrame([(c * 9,) for c in "abcdefg"], "text string")
    shards = Counter(r["shard"] for r in sharding.assign_shards(docs, capacity=30).collect())
    assert sorted(shards.values()) == [1, 3, 3]
    with pytest.raises(ValueError, match="10 bytes exceed"):
        sharding.assign_shards(docs, capacity=9)


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert sharding.write_shards(sharding.assign_shards(docs, shards=3), f"{scratch}/none").collect() == []
